"""As-of joins, failure periods and login suggestions against plain versions of themselves."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from siteward.operators.as_of import latest_event
from siteward.operators.logins import suggest_corrections
from siteward.operators.triage import explain_failures, failure_periods

START = datetime(2016, 1, 1)


def some_probes(n: int) -> list[tuple]:
    """Made-up probes of a busy site, a quiet one, and odd rows; several at a time, over some days."""
    rng = random.Random(n)
    rows = []
    for probe_id in range(n):
        at = START + timedelta(hours=rng.randrange(150))
        rows.append((probe_id, rng.choice(["busy"] * 8 + ["quiet", None, ""]), at, rng.choice(["ok", "ok", "unknown user", "unknown site"])))
    return rows


@pytest.fixture(scope="module")
def probes(spark):
    rows = some_probes(400)
    return rows, spark.createDataFrame(rows, "probe_id bigint, site_id string, captured_at timestamp_ntz, outcome string")


@pytest.mark.parametrize("equal", [True, False])
def test_latest_event(spark, probes, equal):
    rows, events = probes
    got = latest_event(events.select("site_id", "captured_at", "probe_id"), events, "site_id", "captured_at", "probe_id", equal)
    found = {r.probe_id: r.event and r.event.probe_id for r in got.collect()}
    assert len(found) == len(rows)
    for probe_id, site, at, _ in rows:
        earlier = [(t, i) for i, s, t, _ in rows if s is not None and s == site and ((t, i) < (at, probe_id) or (equal and i == probe_id))]
        assert found[probe_id] == (max(earlier)[1] if earlier else None)


def test_explained_failures(spark, probes):
    rows, events = probes
    starts = [("busy", START + timedelta(hours=h)) for h in range(-1, 160, 7)] + [("gone", START), (None, START), ("busy", None)]
    failures = spark.createDataFrame(starts, "site_id string, started_at timestamp_ntz")
    got = explain_failures(failures, events.selectExpr("*", "upper(outcome) AS login")).collect()
    assert len(got) == len(starts)
    for r in got:
        before = [(t, i, o) for i, s, t, o in rows if s is not None and s == r.site_id and r.started_at and t <= r.started_at]
        expected = max(before) if before else (None, None, None)
        assert (r.captured_at, r.probe_id, r.outcome) == expected


def test_failure_periods(spark, probes):
    rows, events = probes
    expected = []
    for site in ("busy", "quiet"):
        run = []
        for at, probe_id, outcome in sorted((t, i, o) for i, s, t, o in rows if s == site) + [(None, None, "ok")]:
            if outcome != "ok":
                run.append((at, probe_id))
            elif run:
                expected.append((site, run[0][1], run[0][0], run[-1][0], len(run), at))
                run = []
    assert sorted(map(tuple, failure_periods(events).collect()), key=str) == sorted(expected, key=str)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_login_suggestions_equal_all_pairs(spark):
    rng = random.Random(8)
    known = ["", "a", "ab", "É1", "jane.doe@example.org", "Jane", "jane "] + ["".join(rng.choices("abé", k=rng.randrange(1, 7))) for _ in range(60)]
    logins = ["", "b", "jane", "jnae", "jane.do@exmple.org", "zzzzzzzz"] + ["".join(rng.choices("abé", k=rng.randrange(1, 7))) for _ in range(60)]
    users = spark.createDataFrame([(x,) for x in known + known[:9] + [None]], "eid string")
    got = suggest_corrections(spark.createDataFrame([(x,) for x in logins + logins + [None]], "login string"), users)
    expected = {(a, b, edits(a, b)) for a in set(logins) - set(known) for b in known if edits(a, b) <= 2}
    assert sorted(map(tuple, got.collect())) == sorted(expected)
