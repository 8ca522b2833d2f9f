"""Differences of two tables equal a full comparison, and rows of equal key ranges are never compared."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from siteward.operators.differences import differing_rows

SCHEMA = "realm_key bigint, role string, flag string"


def _found(spark, before, after, work, width=4):
    tables = [spark.createDataFrame(rows, SCHEMA) for rows in (before, after)]
    return {tuple(r[:3]): (r.n_before, r.n_after) for r in differing_rows(*tables, "realm_key", work, width).collect()}


def _expected(before, after):
    a, b = Counter(before), Counter(after)
    return {row: (a[row], b[row]) for row in a | b if a[row] != b[row]}


@pytest.mark.parametrize("seed", range(4))
def test_equals_a_full_comparison(spark, work_dir, seed):
    rng = random.Random(seed)
    keys = [None, -9, -1, 0, *range(1, 60), 2**62]
    before = [(rng.choice(keys), rng.choice(["a", "b", None]), rng.choice(["a", None, ""])) for _ in range(400)]
    after = list(before)
    for _ in range(seed * 4):
        after[rng.randrange(400)] = (rng.choice(keys), "c", None)
    after += before[:seed]
    rng.shuffle(after)
    assert _found(spark, before, after, f"{work_dir}/new") == _expected(before, after)


@pytest.mark.parametrize(("before", "after"), [
    ([], []),
    ([(1, "a", None)], []),
    ([], [(None, None, None)] * 2),
    ([(1, "a", None)], [(1, None, "a")]),  # the same values, with the NULL elsewhere
    ([(1, "a", "b"), (2, "a", "c")], [(1, "a", "c"), (2, "a", "b")]),
    ([(7, "a", "b")] * 3, [(7, "a", "b")]),
])
def test_small_tables(spark, work_dir, before, after):
    assert _found(spark, before, after, f"{work_dir}/new") == _expected(before, after)


def test_only_differing_keys_are_kept(spark, work_dir):
    before = [(k, "a", None) for k in range(1000)]
    after = [r for r in before if r[0] not in (17, 900)]
    assert set(_found(spark, before, after, f"{work_dir}/new", width=10)) == {(17, "a", None), (900, "a", None)}
    ranges = spark.read.parquet(f"{work_dir}/new/ranges").collect()
    assert {(r.part, r.first, r.last) for r in ranges} == {(1, 10, 19), (90, 900, 909)}
    assert {r.part for r in spark.read.parquet(f"{work_dir}/new/keys").collect()} == {17, 900}
