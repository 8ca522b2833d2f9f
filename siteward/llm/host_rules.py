"""Quality rules for documents and for the hosts that they come from.

Each document is measured and held against ``RULES``.  Failures are then counted for each host
(the ``source`` column).  A host with few documents says little about itself, so its failure rate
is shrunk towards the rate of all hosts: a beta prior is fitted to the hosts' rates by moments, and
the host's own counts are added to it.  A host whose shrunk rate passes ``MAX_HOST_RATE`` for any
rule loses all its documents.

Hosts are counted with partial sums before any shuffle, and the verdicts are stored before they are
joined back, so that Spark can broadcast them or split a large host.

Words stand between ASCII white space.  NULL and empty texts have no words and fail as too short.
Documents without a host are judged by their own text alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siteward.llm.common import map_slices, read_documents, settled, text_bytes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")
WINDOW_WORDS = 8
# Names of the rules and when a document fails them.  The first two reject a document by themselves.
RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "word_length": "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 15 * n_words)",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
}
DOCUMENT_RULES = ("too_short", "repetitive")
MAX_HOST_RATE = 0.6

_SYMBOLS = b"#*$%&|<>"
_CONTINUED = bytes(range(0x80, 0xC0))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``WINDOW_WORDS`` that occur at two or more places of the text."""
    n = len(words) - WINDOW_WORDS + 1
    if n < 2:
        return 0
    # Equal words get equal 64-bit hashes, and a window's hash depends on the order of its words.
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    windows = np.zeros(n, np.uint64)
    for i in range(WINDOW_WORDS):
        windows = (windows ^ codes[i : i + n]) * _MIX
        windows ^= windows >> np.uint64(29)
    order = np.argsort(windows)
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    twice = np.zeros(n, bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    edges[:n] += twice
    edges[WINDOW_WORDS:] -= twice
    return int((np.cumsum(edges) > 0).sum())


def measure_text(text: bytes) -> tuple[int, int, int, int, int, int]:
    """The values of ``MEASURES`` for a text in UTF-8; only lines with a word count."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(words),
        len(b"".join(words).translate(None, _CONTINUED)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def _measure(batch: pa.RecordBatch) -> pa.RecordBatch:
    values = np.array([measure_text(x.as_py()) for x in batch.column(2)], np.int64).reshape(-1, len(MEASURES))
    return pa.RecordBatch.from_arrays(
        [batch.column(0), batch.column(1), *(pa.array(column) for column in values.T)], ["doc_id", "host", *MEASURES]
    )


def measured(documents: DataFrame, host: str = "source") -> DataFrame:
    """doc_id, host and the measures of each document."""
    rows = documents.select("doc_id", F.col(host).cast("string").alias("host"), text_bytes().alias("text"))
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return map_slices(rows, _measure, f"doc_id {id_type}, host string, " + ", ".join(f"{m} bigint" for m in MEASURES))


def host_rates(documents: DataFrame) -> DataFrame:
    """(host, n, <rule>...): documents and the shrunk failure rate of every rule, for each host."""
    counts = settled(
        documents.where("host IS NOT NULL").groupBy("host").agg(
            F.count(F.lit(1)).alias("n"), *(F.count_if(F.expr(test)).alias(rule) for rule, test in RULES.items())
        ),
        "host-counts",
    )
    # Over all hosts: the mean failure rate and how far the hosts' rates spread.
    spread = counts.agg(
        *(F.avg(F.col(r) / F.col("n")).alias(f"{r}_mean") for r in RULES),
        *(F.var_pop(F.col(r) / F.col("n")).alias(f"{r}_var") for r in RULES),
        F.avg(1 / F.col("n")).alias("chance"),
    ).first()
    shrunk = []
    for rule in RULES:
        mean, var = spread[f"{rule}_mean"] or 0.0, spread[f"{rule}_var"] or 0.0
        # Hosts with few documents differ by chance alone; only what goes beyond that says how far apart hosts are.
        var -= mean * (1 - mean) * (spread["chance"] or 0.0)
        # A beta distribution with this mean and variance; equal rates would make it infinitely narrow.
        weight = min(max(mean * (1 - mean) / max(var, 1e-9) - 1, 2.0), 1000.0)
        shrunk.append(((F.col(rule) + mean * weight) / (F.col("n") + weight)).alias(rule))
    return counts.select("host", "n", *shrunk)


def judge_documents(documents: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """The measures of each document with ``base_failed``, ``host_failed`` and ``kept``."""
    rows = settled(measured(documents, host), "document-measures")
    worst = F.greatest(*(F.col(rule) for rule in RULES))
    hosts = settled(
        host_rates(rows).where(worst > max_host_rate).select("host", F.lit(True).alias("host_failed")), "failed-hosts"
    )
    failed = F.expr(" OR ".join(f"({RULES[rule]})" for rule in DOCUMENT_RULES))
    return (
        rows.join(hosts, "host", "left")
        .withColumns({"base_failed": failed, "host_failed": F.coalesce("host_failed", F.lit(False))})
        .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
    )


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict for every document."""
    return judge_documents(read_documents(spark, root)).select(
        "doc_id", *(m for m in MEASURES if m != "n_lines"), "base_failed", "kept", "host_failed"
    )
