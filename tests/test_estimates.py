"""Sizing estimates against exact answers computed the plain way."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from siteward import jobs
from siteward.sources.tables import SourceTables


@pytest.mark.parametrize("tables", ["sf0.01", "sf0.1"])
def test_realm_member_estimates_are_close(spark, tables):
    root = data_dir(tables)
    db = SourceTables(spark, root)
    exact = {r.realm_key: r.n for r in db.realm_rl_gr.groupBy("realm_key").agg(F.count_distinct("user_id").alias("n")).collect()}
    est = {r.realm_key: r.members for r in jobs.approx_realm_member_counts(spark, root).collect()}
    assert set(est) == set(exact)
    errors = [abs(est[k] - n) / n for k, n in exact.items()]
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_member_count_quantiles_are_ranked_values(spark):
    root = data_dir("sf0.01")
    db = SourceTables(spark, root)
    members = db.site_user.groupBy("site_id").agg(F.count_distinct("user_id").alias("n"))
    per_site = (
        db.site.filter(F.col("type").isNotNull()).join(members, "site_id", "left")
        .select("type", F.coalesce("n", F.lit(0)).alias("n")).collect()
    )
    by_type: dict[str, list[int]] = {}
    for r in per_site:
        by_type.setdefault(r.type, []).append(r.n)
    got = {r.type: r for r in jobs.approx_member_count_quantiles(spark, root).collect()}
    assert set(got) == set(by_type)
    for t, values in by_type.items():
        values.sort()
        size = len(values)
        for q, col in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = getattr(got[t], col)
            assert v in values
            target = max(0, math.ceil(q * size) - 1)
            lo = values.index(v)
            hi = size - 1 - values[::-1].index(v)
            tolerance = math.ceil(0.01 * size)
            assert lo - tolerance <= target <= hi + tolerance, (t, col, v)
