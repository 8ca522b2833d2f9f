"""Dated snapshots of a table that store only what changed since the one before.

A snapshot is kept as signed row counts: ``change`` says how many more or fewer copies of a row it holds than the
snapshot before it.  The first one starts from nothing, so it is stored in full.  Adding up all changes to a name gives
that snapshot, repeated rows included.

Finding the changes needs no join: rows of the current table count +1, all stored changes count with their sign turned,
and one aggregation over the union leaves what is new or gone.  NULL equals NULL, as in any grouping.

Each snapshot is a folder ``<number>-<name>/<attempt>``.  Only finished writes count, so a snapshot whose writing broke
off can be taken again.  One writer at a time may use a root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteward.sources.sinks import MissingSnapshot, SnapshotExists, finished_writes


class IncrementalSnapshots:
    """The snapshots under one root, all of tables with the same columns; none may be called ``change``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _folders(self) -> dict[str, str]:
        """Folders by snapshot name, oldest first."""
        finished = finished_writes(self.spark, f"{self.root}/*-*/*")
        return {path.split("/")[-2].split("-", 1)[1]: path for path in finished}

    def names(self) -> list[str]:
        return list(self._folders())

    def _stored(self, folders: list[str]) -> DataFrame:
        schema = self.spark.read.parquet(folders[0]).schema
        return self.spark.read.schema(schema).parquet(*folders)

    def save(self, df: DataFrame, name: str) -> None:
        """Add a snapshot of ``df``; a name is never used twice."""
        folders = self._folders()
        if name in folders:
            raise SnapshotExists(f"snapshot {name} already exists under {self.root}")
        if not name or "/" in name:
            raise ValueError(f"{name!r} can't name a snapshot")
        rows = df.withColumn("change", F.lit(1).cast("bigint"))
        if folders:
            rows = rows.unionByName(self._stored(list(folders.values())).withColumn("change", -F.col("change")))
        changes = rows.groupBy(*df.columns).agg(F.sum("change").alias("change")).where("change <> 0")
        changes.write.parquet(f"{self.root}/{len(folders) + 1:08d}-{name}/{uuid.uuid4().hex}")

    def read(self, name: str) -> DataFrame:
        """The whole table as it was when the snapshot was taken."""
        folders = self._folders()
        if name not in folders:
            raise MissingSnapshot(f"snapshot {name} does not exist under {self.root}")
        until = list(folders.values())[: list(folders).index(name) + 1]
        stored = self._stored(until)
        columns = [c for c in stored.columns if c != "change"]
        copies = stored.groupBy(*columns).agg(F.sum("change").alias("change")).where("change > 0")
        return copies.select(*columns, F.explode(F.expr("sequence(1L, change)")).alias("change")).select(*columns)

    def changes(self) -> DataFrame:
        """``snapshot``, the table's columns and ``change``, for every snapshot but the first."""
        folders = list(self._folders().items())
        if not folders:
            raise MissingSnapshot(f"there is no snapshot under {self.root}")
        rows = self._stored([folders[0][1]]).limit(0).select(F.lit("").alias("snapshot"), "*")
        for name, folder in folders[1:]:
            rows = rows.unionByName(self._stored([folder]).select(F.lit(name).alias("snapshot"), "*"))
        return rows
