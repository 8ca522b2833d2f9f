"""Text quality classifier: naive Bayes features under a linear support vector machine.

Features tell which n-grams a text has, however often: byte n-grams, and runs of four marks that say
whether a word repeats the one before it.  A hash puts each into one of ``BUCKETS``.  Each is scaled by its log-count ratio, that is, by how much likelier the n-gram is in
good texts than in bad ones.  A linear model with hinge loss is then fitted by dual coordinate
descent, and a logistic curve over texts that the fit did not see turns its margin into a score.

The fit uses at most ``TRAINING_ROWS`` labelled texts, chosen by a hash of their id; scoring reads every
text in full.  Ids, labels and all other columns play no part in a score.

NULL and empty texts have no n-grams and get the score of the curve at margin zero.  Rows with a NULL
label are not learned from.  Without texts of both labels, every score is the share of label 1, or 1
if there are no labels at all.
"""

from __future__ import annotations

from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siteward.llm.common import map_slices, read_documents, text_bytes

TRAINING_ROWS = 6000
BUCKETS = 1 << 18
GRAMS = (1, 2, 4)
EPOCHS = 12
COST = 1.0
ACCEPT_AT = 0.3
HELD_OUT_FOLDS = 5

# The n-grams of a longer text are gathered piece by piece.
_PIECE = 1 << 20
_MARKS = 4


def features(text: bytes) -> np.ndarray:
    """The distinct n-gram buckets of a text, in order."""
    found = []
    for start in range(0, len(text), _PIECE):
        codes = np.frombuffer(text, np.uint8, min(_PIECE + max(GRAMS) - 1, len(text) - start), start).astype(np.uint32)
        for size in GRAMS:
            if len(codes) >= size:
                grams = np.full(len(codes) - size + 1, size, np.uint32)
                for i in range(size):
                    grams = grams * np.uint32(0x01000193) ^ codes[i : i + len(grams)]
                grams = (grams ^ grams >> np.uint32(15)) * np.uint32(0x2C1B3C6D)
                found.append(grams >> np.uint32(32 - 18))
    if not found:
        return np.empty(0, np.uint32)
    words = text.split()
    repeats = np.fromiter(map(eq, words[1:], words), np.uint32, max(0, len(words) - 1))
    if len(repeats) >= _MARKS:
        found.append(sum(repeats[i : len(repeats) - _MARKS + 1 + i] << np.uint32(i) for i in range(_MARKS)))
    has = np.zeros(BUCKETS, bool)
    for grams in found:
        has[grams] = True
    return np.flatnonzero(has).astype(np.uint32)


@dataclass(frozen=True)
class QualityModel:
    """Weights for a text's n-grams before and after length normalisation, and the score's curve."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    middle: float

    def margin(self, found: np.ndarray) -> float:
        length = np.sqrt(np.square(self.ratios[found], dtype=np.float64).sum())
        return float(self.weights[found].sum(dtype=np.float64) / length + self.bias) if length else 0.0

    def score(self, text: bytes) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.middle, -30, 30))))


def log_count_ratios(rows: list[np.ndarray], good: np.ndarray) -> np.ndarray:
    """How much likelier each n-gram is in good texts than in bad ones, as a smoothed log ratio."""
    counts = np.ones((2, BUCKETS))
    for found, label in zip(rows, good):
        counts[int(label), found] += 1
    shares = counts / counts.sum(1, keepdims=True)
    return np.log(shares[1] / shares[0]).astype(np.float32)


def dual_coordinate_descent(rows: list[np.ndarray], values: list[np.ndarray], good: np.ndarray,
                            cost: float = COST, epochs: int = EPOCHS) -> tuple[np.ndarray, float]:
    """Weights and bias of the linear model with least hinge loss; rarer labels cost more."""
    signs = np.where(good, 1.0, -1.0)
    limits = cost * len(good) / (2 * np.where(good, good.sum(), (~good).sum()))
    weights, bias = np.zeros(BUCKETS), 0.0
    alphas, lengths = np.zeros(len(rows)), np.array([float(v @ v) + 1 for v in values])
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(rows)):
            slack = signs[i] * (weights[rows[i]] @ values[i] + bias) - 1
            alpha = min(max(alphas[i] - slack / lengths[i], 0.0), limits[i])
            if step := (alpha - alphas[i]) * signs[i]:
                weights[rows[i]] += step * values[i]
                bias += step
                alphas[i] = alpha
    return weights, bias


def _curve(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from margins to labels, by Newton steps."""
    slope, middle = 1.0, 0.0
    # Softened targets keep the curve finite where the labels part cleanly.
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(slope * margins + middle, -30, 30)))
        spread, wrong = p * (1 - p) + 1e-9, p - target
        a, b, c = (spread * margins**2).sum() + 1e-3, (spread * margins).sum(), spread.sum() + 1e-3
        x, y = (wrong * margins).sum() + 1e-3 * (slope - 1), wrong.sum()
        slope -= (c * x - b * y) / (a * c - b * b)
        middle -= (a * y - b * x) / (a * c - b * b)
    return max(float(slope), 1e-3), float(middle)


def fit(rows: list[np.ndarray], good: np.ndarray) -> QualityModel:
    """Fit on four of five texts and set the score's curve by the fifth."""
    if not len(good) or good.all() or not good.any():
        share = float(good.mean()) if len(good) else 1.0
        none = np.zeros(BUCKETS, np.float32)
        return QualityModel(none, none, 0.0, 1.0, float(np.clip(np.log((share + 1e-9) / (1 - share + 1e-9)), -30, 30)))
    unseen = np.arange(len(good)) % 5 == 4
    if not (good[unseen].any() and (~good[unseen]).any() and good[~unseen].any() and (~good[~unseen]).any()):
        unseen = np.zeros(len(good), bool)
    seen = np.flatnonzero(~unseen)
    ratios = log_count_ratios([rows[i] for i in seen], good[seen])
    values = [ratios[r] / max(float(np.linalg.norm(ratios[r])), 1e-9) for r in rows]
    weights, bias = dual_coordinate_descent([rows[i] for i in seen], [values[i] for i in seen], good[seen])
    model = QualityModel(ratios, (weights * ratios).astype(np.float32), bias, 1.0, 0.0)
    check = np.flatnonzero(unseen) if unseen.any() else seen
    slope, middle = _curve(np.array([model.margin(rows[i]) for i in check]), good[check])
    return QualityModel(ratios, model.weights, bias, slope, middle)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training, by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % HELD_OUT_FOLDS == 0, F.lit(True))


def _features(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [features(value.as_py()).tobytes() for value in batch.column(1)]
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["label", "found"])


def train(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on up to ``rows`` labelled documents outside the held-out fold."""
    usable = labels.where(~held_out() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    texts = documents.select("doc_id", text_bytes().alias("text")).join(F.broadcast(chosen), "doc_id")
    table = map_slices(texts.select(F.col("label").cast("int"), "text"), _features, "label int, found binary").toArrow()
    found = sorted(zip(table["found"].to_pylist(), table["label"].to_pylist()))
    order = np.random.default_rng(0).permutation(len(found))
    return fit([np.frombuffer(found[i][0], np.uint32) for i in order], np.array([found[i][1] == 1 for i in order], bool))


def with_score(documents: DataFrame, model: QualityModel, name: str = "score") -> DataFrame:
    """``documents`` with a further column: how likely each text is a good one, from 0 to 1."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(text.as_py()) for text in texts], pa.float64())

    return documents.withColumn(name, score(text_bytes()))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score and verdict for every document, with a model trained on the labels table."""
    documents = read_documents(spark, root)
    model = train(documents, read_documents(spark, root, "labels"))
    return with_score(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPT_AT).cast("int").alias("predicted")
    )
