"""Helpers that the text operators share: table reading, shared work files and plain words.

All operators read two columns of a document table, ``doc_id`` and ``text``; a NULL text counts
as an empty one, and further columns, whatever their names, don't matter.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteward.session import new_run_dir

# Upper-case ASCII letters become lower-case ones; every other ASCII character that is neither a
# letter nor a digit becomes a space.  Bytes from 0x80 on belong to other letters and stay.
_PLAIN = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
# Documents handled at a time inside a task, so that what a step builds stays small.
SLICE_ROWS = 512


def read_documents(spark: SparkSession, root: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under ``spark.checkpoint.dir``.

    Only a local session without that setting gets a temporary folder; a cluster must name one
    that its executors share.
    """
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="siteward-"))
    return new_run_dir(spark, label)


def settled(frame: DataFrame, label: str) -> DataFrame:
    """``frame``, written to the shared work folder and read back.

    Later steps then don't repeat its work, and a lost executor costs only the running tasks.
    """
    spark = frame.sparkSession
    path = work_dir(spark, label)
    frame.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def text_bytes(name: str = "text") -> Column:
    """A text column as UTF-8 bytes, with NULL as empty."""
    return F.coalesce(F.col(name), F.lit("")).cast("binary")


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(at, SLICE_ROWS)


def map_slices(frame: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``function`` to small Arrow batches of ``frame``."""
    return frame.mapInArrow(lambda batches: map(function, slices(batches)), schema)


def plain_words(text: bytes) -> list[bytes]:
    """Runs of letters and digits, with A-Z in lower case; all non-ASCII characters count as letters."""
    return text.translate(_PLAIN).split()


def spaced_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case."""
    return text.translate(_LOWER).split()
