"""Benchmark decontamination: which words of each document repeat a passage of a benchmark item.

A passage is a window of consecutive item words; an item with fewer words is one shorter window.
The search is a prefix-filtered set join.  Words are ordered by how often the documents use them,
and each window is looked up by its rarest word alone: a document can't hold the window without
that word.  The word's place in the window fixes where the window would start, which must lie
inside the document, and the words there are then compared one by one.

Everything runs as DataFrame expressions.  The window table is broadcast in blocks of bounded
size, so a benchmark of any size works and documents are never shuffled.

Words are runs of ASCII letters and digits and of all non-ASCII characters, with A-Z in lower
case.  NULL and empty texts have no words and hit nothing.  Rows that share a ``doc_id`` share their
findings; repeated benchmark rows count once.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteward.llm.common import read_documents, settled

WINDOW_WORDS = 10
# Rows of a lookup table that are broadcast at once: at most some 30 MB.
BLOCK_ROWS = 100_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_GAPS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _split_words(documents: DataFrame) -> DataFrame:
    """doc_id and its words as written; the first and last may be empty."""
    return documents.select("doc_id", F.split(F.coalesce("text", F.lit("")), _GAPS, -1).alias("words"))


def _in_blocks(table: DataFrame, key: str) -> list[DataFrame]:
    """Parts of a stored table that are small enough to broadcast, split by ``key``."""
    parts = max(1, math.ceil(table.count() / BLOCK_ROWS))
    block = F.pmod(F.xxhash64(key), F.lit(parts))
    return [F.broadcast(table.where(block == i) if parts > 1 else table) for i in range(parts)]


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionAll(frame)
    return out


def benchmark_windows(benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window, words): the distinct windows of each item, as text and as an array."""
    lowered = F.translate(F.coalesce("text", F.lit("")), _UPPER, _LOWER)
    words = benchmark.select("item_id", F.array_remove(F.split(lowered, _GAPS, -1), "").alias("item_words"))
    starts = F.expr(f"sequence(1, greatest(1, size(item_words) - {window_words - 1}))")
    return (
        words.where(F.size("item_words") > 0)
        .select("item_id", "item_words", F.explode(starts).alias("at"))
        .select("item_id", F.expr(f"slice(item_words, at, {window_words})").alias("words"))
        .select("item_id", F.array_join("words", " ").alias("window"), "words")
        .distinct()
    )


def _anchored(windows: DataFrame, documents: DataFrame) -> DataFrame:
    """Each distinct window with its rarest word over all documents and that word's place in it."""
    words = windows.select(F.explode("words").alias("word")).select(F.lower("word").alias("word")).distinct()
    seen = _split_words(documents).select(F.explode_outer("words").alias("seen"))
    counts = _union([
        seen.join(block, F.lower("seen") == F.col("word")).groupBy("word").agg(F.count(F.lit(1)).alias("uses"))
        for block in _in_blocks(settled(words, "benchmark-words"), "word")
    ])
    places = windows.select("window", "words").distinct().select("window", F.posexplode("words").alias("place", "w"))
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "place", "word"))
    return (
        places.select("window", "place", F.lower("w").alias("word"))
        .join(counts, "word", "left")
        .groupBy("window")
        .agg(rarest.alias("rarest"))
        .where("rarest.uses > 0")
        .select("window", F.col("rarest.word").alias("anchor"), F.col("rarest.place").alias("place"),
                (F.size(F.split("window", " "))).alias("length"))
    )


def find_windows(documents: DataFrame, windows: DataFrame) -> DataFrame:
    """(doc_id, start, length, window): every place where a window stands in a document, words from 0."""
    anchored = settled(_anchored(windows, documents), "benchmark-anchors")
    words = _split_words(documents).select(
        "doc_id", "words", F.when(F.element_at("words", 1) == "", 1).otherwise(0).alias("skipped"),
        F.posexplode_outer("words").alias("at", "word"),
    )
    found = []
    for block in _in_blocks(anchored, "window"):
        start = F.col("at") - F.col("place")
        there = F.array_join(F.slice("words", start + 1, F.col("length")), " ")
        fits = (start >= F.col("skipped")) & (start + F.col("length") <= F.size("words"))
        same = F.when(fits, F.translate(there, _UPPER, _LOWER) == F.col("window")).otherwise(False)
        found.append(
            words.join(block, (F.lower("word") == F.col("anchor")) & same)
            .select("doc_id", (start - F.col("skipped")).alias("start"), "length", "window")
        )
    return _union(found)


def contamination(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_hit, items) for the documents that hold a window.

    ``n_hit`` counts the words inside any window, and ``items`` lists the items as sorted strings.
    """
    windows = settled(benchmark_windows(benchmark, window_words), "benchmark-windows")
    found = settled(find_windows(documents, windows), "benchmark-hits")
    hit = (
        found.select("doc_id", F.explode(F.expr("sequence(start, start + length - 1)")).alias("word"))
        .distinct()
        .groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("n_hit"))
    )
    items = (
        found.select("doc_id", "window").distinct()
        .join(windows.select("window", F.col("item_id").cast("string").alias("item")), "window")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    return hit.join(items.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document: its words, how many of them repeat benchmark passages, and the items concerned."""
    documents = read_documents(spark, root)
    hits = contamination(documents, read_documents(spark, root, "benchmark")).withColumnRenamed("doc_id", "_id")
    last_empty = F.when((F.size("words") > 1) & (F.element_at("words", -1) == ""), 1).otherwise(0)
    first_empty = F.when(F.element_at("words", 1) == "", 1).otherwise(0)
    counted = _split_words(documents).select(
        "doc_id", (F.size("words") - first_empty - last_empty).cast("bigint").alias("n_words")
    )
    items = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(hits, F.col("doc_id").eqNullSafe(F.col("_id")), "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("bigint").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
    )
