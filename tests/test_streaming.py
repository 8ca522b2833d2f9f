"""Continuous triage: a stopped and restarted stream ends with each probe classified exactly once."""

from __future__ import annotations

from datetime import datetime, timedelta

from siteward.operators.triage import classify_probes
from siteward.streaming.probe_stream import ProbeStreamPaths, await_all, read_classified, read_repair_lists, start_probe_triage

TRAILER = "\n{status} https://lms.example.org/direct/site/{site}/memberships.json"


def _captures(spark, start, n, late=False):
    # Made-up captures: every third one names an unknown login; late ones carry old timestamps.
    base = datetime(2016, 3, 1)
    rows = []
    for i in range(start, start + n):
        site = f"s{i % 5}"
        body = f"eid=id=user{i % 4}" if i % 3 == 0 else "fine"
        status = "400" if i % 3 == 0 else "200"
        ts = base - timedelta(days=30) if late else base + timedelta(minutes=i)
        rows.append((i, ts, body + TRAILER.format(status=status, site=site)))
    return spark.createDataFrame(rows, "probe_id bigint, captured_at timestamp_ntz, response string")


def test_restart_neither_loses_nor_repeats(spark, work_dir):
    source = f"{work_dir}/captures"
    paths = ProbeStreamPaths(f"{work_dir}/out", f"{work_dir}/ckpt")
    first = _captures(spark, 0, 12)
    first.repartition(3).write.parquet(f"{source}/a")
    await_all(start_probe_triage(spark, f"{source}/*", paths, max_files_per_trigger=1))
    late = _captures(spark, 12, 9, late=True)
    late.repartition(2).write.parquet(f"{source}/b")
    await_all(start_probe_triage(spark, f"{source}/*", paths, max_files_per_trigger=1))
    await_all(start_probe_triage(spark, f"{source}/*", paths, max_files_per_trigger=1))

    got = sorted(tuple(r) for r in read_classified(spark, paths).collect())
    expected = sorted(tuple(r) for r in classify_probes(first.unionByName(late)).collect())
    assert got == expected
    sites, users = read_repair_lists(spark, paths)
    assert [r.login for r in users.collect()] == ["user0", "user1", "user2", "user3"]
    assert len({r.site_id for r in sites.collect()}) == sites.count()
