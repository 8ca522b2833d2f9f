"""Compress vectors to one byte for each part, with codebooks learned from all vectors.

Each vector of integers is cut into equal parts, and each part is replaced by the number of the nearest entry in
that part's codebook.  The codebooks start as the vectors with the smallest ids.  A round assigns every part to its
nearest entry and moves each entry to the mean of its parts, rounded down.

Components take few different values, so no difference is squared twice.  For a batch of vectors, each dimension
gets a dictionary of its distinct integers and a table of their squared differences to all entries.  The distances
of all parts are then sums of table rows, picked by dictionary code.  A dictionary never holds more values than its
batch has rows, however widely the values range.

Ties go to the entry with the lower number.  Repeated rows each count and each get a result.  Rows that share a
``vec_id`` start the codebooks in the order of their vectors, and rows without one come last.  Rows without a usable
vector have no result (see ``integer_vectors``); without any vector the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteward.llm.common import read_documents, settled
from siteward.llm.integer_vectors import DIMENSIONS, as_matrix, integer_vectors

SCALE = 1024
PARTS = 4
ENTRIES = 256
ROUNDS = 4


def nearest_entries(vectors: np.ndarray, codebooks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each vector and part, the nearest entry and its squared distance.

    ``codebooks`` has the axes part, entry and position within the part.
    """
    parts, entries, width = codebooks.shape
    chosen = np.empty((len(vectors), parts), np.int64)
    errors = np.empty((len(vectors), parts), np.int64)
    span = max(int(vectors.max(initial=0)), int(codebooks.max())) - min(int(vectors.min(initial=0)), int(codebooks.min()))
    exact = np.int32 if width * span**2 < 1 << 31 else np.int64
    for part in range(parts):
        distances = np.zeros((len(vectors), entries), exact)
        for position in range(width):
            values, codes = np.unique(vectors[:, part * width + position], return_inverse=True)
            table = (values[:, None].astype(exact) - codebooks[part, :, position].astype(exact)) ** 2
            distances += table[codes]
        chosen[:, part] = distances.argmin(1)
        errors[:, part] = np.take_along_axis(distances, chosen[:, part, None], 1)[:, 0]
    return chosen, errors


def _part_sums(batches: Iterator[pa.RecordBatch], codebooks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One row for each part and entry that a task's vectors use: how many parts it has, and their sums."""
    parts, entries, width = codebooks.shape
    counts = np.zeros((parts, entries), np.int64)
    sums = np.zeros((parts, entries, width), np.int64)
    for batch in batches:
        vectors = as_matrix(batch.column(0), parts * width)
        chosen, _ = nearest_entries(vectors, codebooks)
        for part in range(parts):
            counts[part] += np.bincount(chosen[:, part], minlength=entries)
            for position in range(width):
                column = vectors[:, part * width + position]
                sums[part, :, position] += np.bincount(chosen[:, part], column, entries).astype(np.int64)
    part, entry = np.nonzero(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
         pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
        ["part", "entry", "n", "sums"],
    )


def improved(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks after every part has moved its nearest entry; unused entries stay."""
    width = codebooks.shape[2]
    sums = (
        vectors.select("vector")
        .mapInArrow(lambda batches: _part_sums(batches, codebooks), "part int, entry int, n bigint, sums array<bigint>")
        .groupBy("part", "entry")
        .agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(width))).alias("sums"))
    )
    moved = codebooks.copy()
    for row in sums.collect():  # at most one row for each codebook entry
        moved[row.part, row.entry] = np.array(row.sums) // row.n
    return moved


def first_codebooks(vectors: DataFrame, parts: int, entries: int, width: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids; fewer vectors make smaller codebooks."""
    rows = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(entries).select("vector").collect()
    return np.array([row.vector for row in rows], np.int64).reshape(len(rows), parts, width).swapaxes(0, 1)


def _encode(batch: pa.RecordBatch, codebooks: np.ndarray) -> pa.RecordBatch:
    chosen, errors = nearest_entries(as_matrix(batch.column(2), codebooks.shape[0] * codebooks.shape[2]), codebooks)
    codes = [row.tobytes() for row in chosen.astype(np.uint8)]
    return pa.RecordBatch.from_arrays(
        [batch.column(0), batch.column(1), pa.array(codes, pa.binary()), pa.array(errors.sum(1))],
        ["vec_id", "label", "code", "error"],
    )


def compress_vectors(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
                     scale: int = SCALE, dimensions: int = DIMENSIONS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) for every usable vector, and the codebooks that decode it.

    ``code`` has a byte for each part.  ``dimensions`` must be a multiple of ``parts``, and ``entries`` at most 256.
    """
    if dimensions % parts or not 0 < entries <= 256:
        raise ValueError("parts must divide the dimensions, and a codebook holds 1 to 256 entries")
    rows = settled(integer_vectors(vectors, scale, dimensions).select("vec_id", "label", "vector"), "integer-vectors")
    codebooks = first_codebooks(rows, parts, entries, dimensions // parts)
    for _ in range(rounds if codebooks.size else 0):
        codebooks = improved(rows, codebooks)
    types = {field.name: field.dataType.simpleString() for field in rows.schema}
    schema = f"vec_id {types['vec_id']}, label {types['label']}, code binary, error bigint"
    return rows.mapInArrow(lambda batches: (_encode(batch, codebooks) for batch in batches), schema), codebooks


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The code and error of every embedding, the error of all embeddings with its label, and a digest of the codebooks."""
    codes, codebooks = compress_vectors(read_documents(spark, root, "embeddings"))
    codes = settled(codes, "vector-codes")
    # Stored first, so that Spark knows their size: it broadcasts a few labels and splits a frequent one among many.
    labels = settled(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    return codes.join(labels, codes.label.eqNullSafe(labels.of)).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
