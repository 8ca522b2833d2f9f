"""Suggested logins against a comparison of all pairs; the logins are made up for the test."""

from __future__ import annotations

from siteward.operators import logins


def edits_between(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_all_logins_within_two_edits(spark):
    known = ["", "a", "aab", "anna01", "anna10", "Anna01", "bob", "bbbb", "zo\u00eb7"]
    unknown = ["b", "ab", "aabb", "ana01", "anna0", "bbb", "zoe7", "anna01 ", "nobody99"]
    got = logins.suggest_corrections(
        spark.createDataFrame([(x,) for x in [*unknown, "bbb", None]], "login string"),
        spark.createDataFrame([(x,) for x in [*known, "bob", None]], "eid string"),
    )
    expected = [(a, b, edits_between(a, b)) for a in unknown for b in known if edits_between(a, b) <= 2]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_shortened_logins_are_not_gathered_in_memory(spark):
    index = logins._neighbourhood(spark.createDataFrame([("anna",)], "eid string"), "eid", 2)
    assert "Aggregate" not in index._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(r.left for r in index.collect()) == sorted(["anna", "nna", "ana", "ann", "na", "an", "aa", "nn"])
