"""Reading tables with declared schemas, id-list dialects and the tab-separated report."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from siteward.operators.triage import classify_probes
from siteward.sources.schemas import REALM
from siteward.sources.sinks import MissingSnapshot, SnapshotExists, read_snapshot, snapshot_name, write_snapshot
from siteward.sources.tables import SchemaMismatch, SourceTables, read_table, validate_source_tables


def test_schema_mismatch_is_an_error(spark, work_dir):
    spark.createDataFrame([(1, "/site/a")], "realm_key int, realm_id string").write.parquet(f"{work_dir}/realm.parquet")
    with pytest.raises(SchemaMismatch, match="realm_key"):
        read_table(spark, work_dir, "realm")
    spark.createDataFrame([(1,)], "realm_key bigint").write.parquet(f"{work_dir}/x/realm.parquet")
    with pytest.raises(SchemaMismatch, match="missing column realm_id"):
        read_table(spark, f"{work_dir}/x", "realm")


def test_extra_columns_pass_and_blanks_read_as_null(spark, work_dir):
    spark.createDataFrame(
        [("a", "", "project", 1, "keep")],
        "site_id string, title string, type string, published int, note string",
    ).withColumn("createdon", F.lit(None).cast("timestamp_ntz")).withColumn(
        "modifiedon", F.lit(None).cast("timestamp_ntz")
    ).write.parquet(f"{work_dir}/site.parquet")
    row = read_table(spark, work_dir, "site").collect()[0]
    assert row.title is None and row.note == "keep" and row.type == "project"


def test_validate_counts_every_table(spark, small_dir):
    counts = {r.table_name: r.rows for r in validate_source_tables(spark, small_dir).collect()}
    assert len(counts) == 12 and all(n > 0 for n in counts.values())


def test_snapshot_is_written_once(spark, work_dir):
    from datetime import datetime

    when = datetime(2017, 1, 1)
    assert snapshot_name("realm_rl_fn", when, "list") == "realm_rl_fn_20170101"
    assert snapshot_name("realm_rl_fn", when, "batch") == "realm_rl_fn_17010100"
    grants = spark.createDataFrame([(1, 2, 3), (1, 2, 3)], "realm_key bigint, role_key bigint, function_key bigint")
    path, snap = write_snapshot(grants, work_dir, "realm_rl_fn", when, "batch")
    assert snap.count() == 2
    with pytest.raises(SnapshotExists):
        write_snapshot(grants, work_dir, "realm_rl_fn", when, "batch")
    with pytest.raises(MissingSnapshot):
        read_snapshot(spark, None, REALM)
    with pytest.raises(MissingSnapshot):
        read_snapshot(spark, f"{work_dir}/nothing", REALM)


def test_with_paths_reads_next_states_with_checked_schemas(spark, small_dir, work_dir):
    db = SourceTables(spark, small_dir)
    db.realm_rl_fn.limit(5).write.parquet(f"{work_dir}/next")
    assert db.with_paths(realm_rl_fn=f"{work_dir}/next").realm_rl_fn.count() == 5
    spark.createDataFrame([(1, 2)], "realm_key bigint, role_key bigint").write.parquet(f"{work_dir}/bad")
    with pytest.raises(SchemaMismatch):
        db.with_paths(realm_rl_fn=f"{work_dir}/bad")
