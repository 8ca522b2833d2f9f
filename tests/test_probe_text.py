"""Reading captured membership responses: status, site id, unknown login and outcome."""

from __future__ import annotations

from siteward.operators.triage import classify_probes, extract_unknown_users, parse_probe_responses

TRAILER = "\n{status} https://lms.example.org/direct/site/{site}/memberships.json"


def _responses(spark, bodies):
    rows = [(i, body) for i, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "probe_id bigint, response string")


def _logins(spark, bodies):
    rows = extract_unknown_users(_responses(spark, bodies)).orderBy("probe_id").collect()
    return [r.login for r in rows]


def test_login_forms_and_character_classes(spark):
    # Made-up error texts in the two forms the membership API uses.
    bodies = [
        "x eid=id=o'b@x.edu::site:s1 y",
        "bad id (a&b/c) z",
        "eid=id=a+b",
        "none",
        "id (a+b)",
        "first eid=id=abc then id (xyz)",
        "id (p]q) and id (r)",
        "eid=id=::site:s1",
    ]
    assert _logins(spark, bodies) == ["o'b@x.edu", "a&b/c", "a", None, None, "abc", "p]q", None]


def test_status_and_site_come_from_the_last_line_only(spark):
    bodies = [
        '{"x": "200 http://a/site/zz/memberships.json"}' + TRAILER.format(status="400", site="s1"),
        "" + TRAILER.format(status="000", site="proj0712"),
        "<html>501</html>\n",
        "body" + TRAILER.format(status="200", site="a/site/b"),
        "body\n1234 https://lms.example.org/direct/site/s1/memberships.json",
    ]
    rows = parse_probe_responses(_responses(spark, bodies)).orderBy("probe_id").collect()
    assert [(r.status, r.site_id) for r in rows] == [
        ("400", "s1"), ("000", "proj0712"), (None, None), ("200", "b"), (None, None),
    ]


def test_first_rule_wins(spark):
    # Made-up responses: a login mentioned in ok and unknown-site bodies is ignored.
    bodies = [
        "eid=id=ghost" + TRAILER.format(status="200", site="s1"),
        "Could not find site with id (s2)" + TRAILER.format(status="501", site="s2"),
        "UserNotDefined eid=id=ghost::site:s3" + TRAILER.format(status="400", site="s3"),
        "Bad request" + TRAILER.format(status="400", site="s4"),
        "<html>oops</html>" + TRAILER.format(status="500", site="s5"),
        TRAILER.format(status="000", site="s6").lstrip("\n"),
    ]
    rows = classify_probes(_responses(spark, bodies)).orderBy("probe_id").collect()
    assert [(r.outcome, r.login) for r in rows] == [
        ("ok", None), ("unknown site", None), ("unknown user", "ghost"),
        ("unknown error", None), ("unknown error", None), ("unknown error", None),
    ]
