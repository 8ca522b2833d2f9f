"""Where a workflow keeps its tables: a folder of Parquet tables, or a namespace of the catalog.

Both have the same methods.  A *place* is what a table is later read by: a path, or ``namespace.table``.
No store ever overwrites a table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from siteward.sources.sinks import (
    MissingSnapshot,
    SnapshotExists,
    append_rows,
    read_snapshot,
    snapshot_name,
    write_new,
    write_snapshot,
)

# Tables that hold this column are bucketed by it, so that joins with realms don't shuffle them.
BUCKET_COLUMN = "realm_key"


class FolderStore:
    """Tables as Parquet folders under one root, which is new for each run."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def place(self, name: str) -> str:
        return f"{self.root}/{name}"

    log_place = place

    def create(self, df: DataFrame, name: str) -> DataFrame:
        return write_new(df, self.place(name))

    def append(self, df: DataFrame, place: str) -> None:
        append_rows(df, place)

    def snapshot(self, df: DataFrame, table: str, ts: datetime, mode: str) -> tuple[str, DataFrame]:
        return write_snapshot(df, self.root, table, ts, mode)

    def read_snapshot(self, place: str | None, schema: StructType) -> DataFrame:
        return read_snapshot(self.spark, place, schema)


class NamespaceStore:
    """Tables of one catalog namespace, named after the run that makes them.

    The action log and the snapshots have no run in their names: all runs share one log, and a
    snapshot is named by its date.
    """

    def __init__(self, spark: SparkSession, namespace: str, run: str, buckets: int | None = None):
        self.spark = spark
        self.namespace = namespace
        self.run = run
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def place(self, name: str) -> str:
        return f"{self.namespace}.{name}_{self.run}"

    def log_place(self, name: str) -> str:
        return f"{self.namespace}.{name}"

    def save(self, df: DataFrame, place: str) -> DataFrame:
        """Save ``df`` as the new table ``place``, bucketed by realm if it has realms."""
        if BUCKET_COLUMN in df.columns:
            # Dealt out like the buckets, so that each is written as one file.
            writer = df.repartition(self.buckets, BUCKET_COLUMN).write.bucketBy(self.buckets, BUCKET_COLUMN).sortBy(BUCKET_COLUMN)
        else:
            writer = df.write
        writer.format("parquet").mode("errorifexists").saveAsTable(place)
        return self.spark.table(place)

    def create(self, df: DataFrame, name: str) -> DataFrame:
        return self.save(df, self.place(name))

    def append(self, df: DataFrame, place: str) -> None:
        df.write.format("parquet").mode("append").saveAsTable(place)

    def snapshot(self, df: DataFrame, table: str, ts: datetime, mode: str) -> tuple[str, DataFrame]:
        place = f"{self.namespace}.{snapshot_name(table, ts, mode)}"
        if self.spark.catalog.tableExists(place):
            raise SnapshotExists(f"snapshot {place} already exists")
        return place, self.save(df, place)

    def read_snapshot(self, place: str | None, schema: StructType) -> DataFrame:
        if not place or not self.spark.catalog.tableExists(place):
            raise MissingSnapshot(f"a thaw needs the name of an existing snapshot, not {place!r}")
        return self.spark.table(place).select(*schema.fieldNames())


TableStore = FolderStore | NamespaceStore


def store_at(spark: SparkSession, out: str | TableStore) -> TableStore:
    """The store itself, or one for the folder that ``out`` names."""
    return FolderStore(spark, out) if isinstance(out, str) else out
