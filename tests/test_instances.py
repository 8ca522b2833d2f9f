"""Instances in catalog namespaces: the same results as from folders, no shuffle of grants, and checks before any write."""

from __future__ import annotations

import re
import uuid

import pytest
from pyspark.sql import functions as F

from siteward.operators.permissions import grant_set_diff, matching_grants
from siteward.plans import freeze
from siteward.policy import PERMISSION_TABLE
from siteward.sources.catalog import CatalogTables, MissingTable, UnknownInstance, register_instance
from siteward.sources.sinks import MissingSnapshot, SnapshotExists
from siteward.sources.tables import SourceTables

TS = "2017-01-01 00:00:00"
TABLES = ("site", "realm", "realm_role", "realm_function", "realm_rl_fn")


@pytest.fixture()
def saved(spark, small_dir, work_dir):
    """The small tables, as files and as an instance of their own."""
    files = SourceTables(spark, small_dir)
    prefix = f"t{uuid.uuid4().hex[:8]}_"
    return files, register_instance({t: files.table(t) for t in TABLES}, spark, "prod", prefix, f"{work_dir}/prod", 4), prefix


def counts(result):
    return {r.output: r.n for r in result.counts.collect()}


def test_freeze_and_thaw_in_a_namespace(spark, saved, work_dir):
    files, prod, _ = saved
    exempt = files.site.filter(F.col("title").contains("Archive")).select("site_id")
    by_file = freeze.freeze_by_type(files, exempt, TS, f"{work_dir}/freeze")
    frozen = freeze.freeze_by_type(prod, exempt, TS, prod.store("freeze"))
    assert counts(frozen) == counts(by_file)
    assert all(place.startswith(f"{prod.root}.") for place in frozen.paths.values())
    after = prod.with_paths(realm_rl_fn=frozen.paths[PERMISSION_TABLE])
    assert grant_set_diff(after.realm_rl_fn, spark.read.parquet(by_file.paths[PERMISSION_TABLE])).isEmpty()

    with pytest.raises(SnapshotExists):
        freeze.freeze_by_type(after, exempt, TS, prod.store("again"))
    with pytest.raises(MissingSnapshot):
        freeze.thaw_sites(after, f"{prod.root}.no_such_snapshot", exempt, TS, prod.store("never"))
    targets = spark.table(frozen.paths["targets"])
    thawed = freeze.thaw_sites(after, frozen.paths["snapshot"], targets, TS, prod.store("thaw"), mode="contains")
    assert grant_set_diff(prod.realm_rl_fn, spark.table(thawed.paths[PERMISSION_TABLE])).isEmpty()
    assert spark.table(f"{prod.root}.action_log").count() == 2 * targets.count()


def test_realm_join_does_not_shuffle_grants(spark, saved, capsys):
    files, prod, _ = saved
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        shuffled = []
        for db in (files, prod):
            keys = db.realm.where(F.col("realm_id").contains("/group/"))
            capsys.readouterr()
            matching_grants(db.realm_rl_fn, db.realm_role, db.realm_function, keys).explain()
            plan = capsys.readouterr().out
            # The lines from the realm join down to the scan of the grants, which is its first input.
            below = plan[re.search(r"SortMergeJoin \[realm_key", plan).end() : plan.index("role_key#", plan.index("FileScan"))]
            shuffled.append("Exchange hashpartitioning(realm_key" in below)
        assert shuffled == [True, False]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_unknown_names_stop_before_any_write(spark, saved):
    files, prod, prefix = saved
    with pytest.raises(UnknownInstance):
        CatalogTables(spark, "qa", prefix)
    spark.sql(f"DROP TABLE {prod.root}.realm_function")
    before = {t.name for t in spark.catalog.listTables(prod.root)}
    with pytest.raises(MissingTable):
        freeze.freeze_by_type(CatalogTables(spark, "prod", prefix), None, TS, prod.store("freeze"))
    assert {t.name for t in spark.catalog.listTables(prod.root)} == before
