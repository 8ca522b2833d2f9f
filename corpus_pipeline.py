"""From raw documents to packed training sequences, in five stages.

``STAGES`` lists the stages in order.  Each takes ``(spark, docs, sf_dir)``: the documents that its
predecessor kept, and the folder of the other tables.  All but the last return documents with the
columns they came with.  ``run`` applies them to the ``documents`` table and stores every stage's
result in the shared work folder, so a lost executor never repeats an earlier stage.

Rows are told apart by a key of their own, so a missing or repeated ``doc_id`` neither drops nor keeps a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteward.llm import decontamination, quality_classifier, secret_scan, sequence_packing, shingle_join
from siteward.llm.common import read_documents, settled
from siteward.llm.tokens import tokenizer_text

# Texts are near copies if their runs of so many words are similar to so many percent.
COPY_WORDS = 5
COPY_PERCENT = 80


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    # The model learns from the labelled rows of the whole table, whatever an earlier stage dropped.
    model = quality_classifier.train(read_documents(spark, sf_dir), read_documents(spark, sf_dir, "labels"))
    scored = quality_classifier.with_score(docs, model, "_quality_score")
    return scored.where(F.col("_quality_score") >= quality_classifier.ACCEPT_AT).select(*docs.columns)


def _with_row_keys(docs: DataFrame, label: str) -> DataFrame:
    """``docs`` with a stored ``_row`` for each row, which stays the same however often it is read."""
    return settled(docs.withColumn("_row", F.monotonically_increasing_id()), label)


def _by_row(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("_row").alias("doc_id"), "text")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id of each group of near copies, and all texts without words."""
    keyed = _with_row_keys(docs, "rows-to-group")
    groups = shingle_join.similar_documents(_by_row(keyed), percent=COPY_PERCENT, words_each=COPY_WORDS)
    groups = groups.select(F.col("doc_id").alias("_row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = keyed.select("_row", "doc_id").join(groups, "_row").groupBy("component_id").agg(first.alias("_row"))
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the rows that repeat a passage of a benchmark item."""
    keyed = _with_row_keys(docs, "rows-to-compare")
    hits = decontamination.contamination(_by_row(keyed), read_documents(spark, sf_dir, "benchmark"))
    return keyed.join(hits.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the secrets in each text."""
    return docs.withColumn("text", secret_scan.redact_secrets("text")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, with their place in the packed sequences."""
    return sequence_packing.packed_sequences(docs, tokenizer_text(sequence_packing.TOKENIZER))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_copies),
    ("secret scans", redact_secrets),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed pieces of all documents that every stage kept."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
