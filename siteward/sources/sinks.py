"""Writing snapshots, archives, logs, next table states and reports.

Nothing is changed in place.  Every next state goes to a new location chosen by the caller
and written with ``errorifexists``; archives and the action log are only ever appended to.
Each write is one Spark job, committed as a whole by the output committer (which leaves a
``_SUCCESS`` marker), so a rerun after a failure can tell a finished write from an
unfinished one.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SNAPSHOT_SUFFIX = {"list": "%Y%m%d", "batch": "%y%m%d%H"}


class SnapshotExists(RuntimeError):
    """A snapshot of that name was already taken; snapshots are never overwritten."""


class MissingSnapshot(ValueError):
    """A thaw was asked to restore from a snapshot that was not named or does not exist."""


def write_new(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet to a path that must not exist yet, and read it back."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def append_rows(df: DataFrame, path: str) -> DataFrame:
    """Append ``df`` to the Parquet table at ``path`` (created when missing); earlier rows stay."""
    df.write.mode("append").parquet(path)
    return df


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``."""
    try:
        spark.read.format("binaryFile").load(path).schema
        return True
    except AnalysisException:
        return False


def finished_writes(spark: SparkSession, pattern: str) -> list[str]:
    """Folders matching a glob pattern whose Spark write finished (with a ``_SUCCESS`` marker), by name."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = marker.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marker)
    return sorted(status.getPath().getParent().toString() for status in found or [])


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """An empty DataFrame of ``schema``, planned in the JVM (no Python-side rows)."""
    return spark.range(0).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty table of ``schema`` when nothing was written yet."""
    if exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return empty_frame(spark, schema)


def snapshot_name(table: str, ts: datetime, mode: str) -> str:
    """Table name plus the UTC suffix: ``yyyyMMdd`` in list mode, ``yyMMddHH`` in batch mode."""
    if mode not in SNAPSHOT_SUFFIX:
        raise ValueError(f"unknown snapshot mode {mode!r}; expected one of {tuple(SNAPSHOT_SUFFIX)}")
    return f"{table}_{ts.strftime(SNAPSHOT_SUFFIX[mode])}"


def write_snapshot(df: DataFrame, root: str, table: str, ts: datetime, mode: str) -> tuple[str, DataFrame]:
    """Write a dated full copy of ``df`` under ``root``; refuse if that snapshot exists.

    Returns the snapshot's path and the snapshot read back, for a later thaw by name.
    """
    path = f"{root.rstrip('/')}/{snapshot_name(table, ts, mode)}"
    if exists(df.sparkSession, path):
        raise SnapshotExists(f"snapshot {path} already exists")
    return path, write_new(df, path)


def read_snapshot(spark: SparkSession, path: str | None, schema: StructType) -> DataFrame:
    """A snapshot by path; a missing name or path is an error, raised before any write."""
    if not path:
        raise MissingSnapshot("a thaw needs the name of the snapshot to restore from")
    if not exists(spark, path):
        raise MissingSnapshot(f"snapshot {path} does not exist")
    return spark.read.schema(schema).parquet(path)


TSV_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_tsv(df: DataFrame, path: str) -> None:
    """Tab-separated text with a header; every value quoted so tabs and newlines survive."""
    df.write.mode("errorifexists").options(**TSV_OPTIONS).csv(path)


def read_tsv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a file written by :func:`write_tsv`."""
    return spark.read.schema(schema).options(**TSV_OPTIONS).option("multiLine", "true").csv(path)


def write_lines(df: DataFrame, column: str, path: str) -> None:
    """One value per line of a plain text file (a repair list)."""
    df.select(column).write.mode("errorifexists").text(path)
