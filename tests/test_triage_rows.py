"""Triage jobs on a few captured responses with hand-worked results."""

from __future__ import annotations

from datetime import datetime

import pytest

from siteward import jobs
from siteward.sources.schemas import SOURCE_TABLES

# Responses, logins and sites made up for the test.
RESPONSES = [
    (1, 1, "200", "s1", '{"members": ["eid=id=ghost"]}'),
    (2, 2, "400", "s1", "error eid=id=o'neil+x::site:s1 end"),
    (3, 1, "400", "s2", "unknown id (g.h@example.org) here"),
    (4, 5, "501", "s3", "no such site"),
    (5, 4, "400", "s3", "another error"),
    (6, 1, "000", "s4", ""),
    (7, 1, "400", "s5", "error eid=id=Ann::site:s5"),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("triage")
    rows = {
        "probe_response": [
            (i, datetime(2017, 1, day), f"{body}\n{status} https://lms.example.org/direct/site/{site}/memberships.json")
            for i, day, status, site, body in RESPONSES
        ],
        "user_id_map": [("u1", "Ann"), ("u2", "ann"), ("u3", "o'neil")],
        "realm_rl_gr": [(1, "u1", 1, "1", "0"), (1, "u2", 1, "1", "0"), (2, "u3", 1, None, "0"), (2, "u9", 1, "1", "0")],
    }
    for name, values in rows.items():
        spark.createDataFrame(values, SOURCE_TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return str(root)


def test_outcomes(spark, tables):
    got = {r.probe_id: r for r in jobs.classify_probes(spark, tables).collect()}
    assert [got[i].outcome for i in range(1, 8)] == [
        "ok", "unknown user", "unknown user", "unknown site", "unknown error", "unknown error", "unknown user"]


def test_repair_lists(spark, tables):
    assert [r[0] for r in jobs.sites_to_repair(spark, tables).collect()] == ["s1", "s2", "s5"]
    assert [r[0] for r in jobs.users_to_repair(spark, tables).collect()] == ["Ann", "g.h@example.org", "o'neil"]


def test_purge(spark, tables):
    jobs.purge_unknown_users(spark, tables).collect()
    latest = {r.site_id: r.probe_id for r in jobs.latest_probe_per_site(spark, tables).collect()}
    assert latest == {"s1": 2, "s2": 3, "s3": 4, "s4": 6, "s5": 7}
