"""Incremental snapshots give back every table they were taken of, and store only what changed."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from siteward.sources.incremental import IncrementalSnapshots
from siteward.sources.sinks import MissingSnapshot, SnapshotExists

SCHEMA = "realm_key bigint, flag string"


def test_snapshots_are_rebuilt_by_name(spark, work_dir):
    rng = random.Random(3)
    rows = [(rng.randrange(5), rng.choice(["a", None, ""])) for _ in range(40)]
    states = {"17010100": rows, "17010200": rows, "17010300": rows[10:] + [(9, None)] * 3, "17010400": [], "17010500": rows[:5]}
    snapshots = IncrementalSnapshots(spark, work_dir)
    with pytest.raises(MissingSnapshot):
        snapshots.changes()
    for name, state in states.items():
        snapshots.save(spark.createDataFrame(state, SCHEMA), name)
    assert snapshots.names() == list(states)
    for name, state in states.items():
        assert Counter(map(tuple, snapshots.read(name).collect())) == Counter(state), name
    expected, before = [], Counter(rows)
    for name, state in list(states.items())[1:]:
        now = Counter(state)
        expected += [(name, *row, now[row] - before[row]) for row in now | before if now[row] != before[row]]
        before = now
    assert Counter(map(tuple, snapshots.changes().collect())) == Counter(expected)


def test_names_are_never_reused(spark, work_dir):
    snapshots = IncrementalSnapshots(spark, work_dir)
    table = spark.createDataFrame([(1, "a")], SCHEMA)
    snapshots.save(table, "first")
    with pytest.raises(SnapshotExists):
        snapshots.save(table.limit(0), "first")
    with pytest.raises(MissingSnapshot):
        snapshots.read("second")
    # A folder that a broken write left behind doesn't count.
    table.write.parquet(f"{work_dir}/00000002-second/broken")
    spark._jvm.java.io.File(f"{work_dir}/00000002-second/broken/_SUCCESS").delete()
    assert snapshots.names() == ["first"]
    snapshots.save(table.limit(0), "second")
    assert snapshots.read("second").isEmpty() and snapshots.read("first").count() == 1
