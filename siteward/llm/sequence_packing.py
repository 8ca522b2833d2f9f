"""Packing token pieces into sequences of fixed length, by patterns fitted to the length histogram.

Only the histogram of piece lengths comes to the driver; its size is bounded by the sequence length.
There, patterns of two or three lengths that fill a sequence exactly are enumerated, and non-negative
least squares finds how often to repeat each so that together they use up the histogram.  Most of each
count is used, rounded down, and what remains is packed best-fit, longest first, again by counts.

The plan says how many sequences follow each pattern, not which piece goes where.  Every piece then takes
the next free place for its length: its rank among the pieces of its length, found in two levels so that
no task holds all pieces of a common length.

A document is its token ids and an end token.  Longer ones are cut into full pieces from the end, so the
first piece may be shorter.  NULL and empty texts are the end token alone.  Rows that repeat a
``doc_id`` are packed once each.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from siteward.llm.common import map_slices, read_documents, settled
from siteward.llm.tokens import encoder, tokenizer_text

MAX_TOKENS = 1024
END_ID = 2
TOKENIZER = "byte_bpe_50k.json"
# Of more patterns, an even share is fitted, so that each is repeated often enough to survive rounding.
MAX_PATTERNS = 6000
FIT_STEPS = 1500
# Share of the fitted repeats that is used; the rest stays free to fill what the patterns leave open.
USED_SHARE = 0.8
# Groups that share the ranking of one length.
RANK_GROUPS = 1024

_PIECES = "doc_id {}, piece int, start bigint, length bigint, ids binary"


# --- pieces -------------------------------------------------------------------------------

def _cut(batch: pa.RecordBatch, definition: str, end_id: int, max_tokens: int, special_tokens: bool) -> pa.RecordBatch:
    rows, piece, start, length, ids = [], [], [], [], []
    end = end_id.to_bytes(4, "little")
    for row, text in enumerate(encoder(definition, special_tokens).encode([t or "" for t in batch.column(1).to_pylist()])):
        text += end
        n = len(text) // 4
        cuts = [0, *range(n % max_tokens or max_tokens, n + 1, max_tokens)]
        for i, (a, b) in enumerate(zip(cuts, cuts[1:])):
            rows.append(row)
            piece.append(i)
            start.append(a)
            length.append(b - a)
            ids.append(text[4 * a : 4 * b])
    return pa.RecordBatch.from_arrays(
        [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
         pa.array(length, pa.int64()), pa.array(ids, pa.binary())],
        ["doc_id", "piece", "start", "length", "ids"],
    )


def token_pieces(documents: DataFrame, definition: str, end_id: int = END_ID, max_tokens: int = MAX_TOKENS,
                 special_tokens: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids): ids as little-endian unsigned 32-bit integers."""
    schema = _PIECES.format(documents.schema["doc_id"].dataType.simpleString())
    return map_slices(documents.select("doc_id", "text"), lambda b: _cut(b, definition, end_id, max_tokens, special_tokens), schema)


# --- the plan, from counts alone ----------------------------------------------------------

def fitting_patterns(counts: np.ndarray, size: int) -> np.ndarray:
    """Sorted triples of the lengths in use that add up to ``size``; a pair has a 0 in front."""
    used = np.r_[0, np.flatnonzero(counts[1:size]) + 1]
    there = np.zeros(size + 1, bool)
    there[used] = True
    a, b = np.meshgrid(used, used, indexing="ij")
    c = size - a - b
    ok = (a <= b) & (b <= c) & (b > 0)
    ok[ok] &= there[c[ok]]
    patterns = np.stack([a[ok], b[ok], c[ok]], 1)
    pairs, triples = patterns[patterns[:, 0] == 0], patterns[patterns[:, 0] > 0]
    return np.concatenate([pairs, triples[:: 1 + len(triples) // MAX_PATTERNS]])


def fit_repeats(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Repeats of each pattern that come closest to ``counts`` in least squares, none of them negative.

    Projected gradient steps with Nesterov's momentum, which starts anew when it leads uphill.
    """
    if not len(patterns):
        return np.zeros(0)
    target = counts.astype(float)
    target[0] = 0
    uses = np.bincount(patterns.ravel(), minlength=len(counts))
    uses[0] = 0
    step = 1 / (patterns.shape[1] * uses.max())
    repeats = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(FIT_STEPS):
        filled = np.bincount(patterns.ravel(), np.repeat(ahead, patterns.shape[1]), len(counts))
        left = target - filled
        left[0] = 0
        gain = left[patterns].sum(1)
        new = np.maximum(ahead + step * gain, 0)
        if gain @ (new - repeats) < 0:
            momentum = 1.0
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / after * (new - repeats)
        repeats, momentum = new, after
    return repeats


def best_fit(counts: np.ndarray, size: int) -> Counter:
    """Best-fit packing, longest first: how many sequences hold each (sorted) tuple of lengths."""
    open_by_room: list[Counter] = [Counter() for _ in range(size + 1)]
    done: Counter = Counter()
    for length in range(size, 0, -1):
        left, room = int(counts[length]), length
        while left:
            while room <= size and not open_by_room[room]:
                room += 1
            if room > size:
                each = size // length
                full, rest = divmod(left, each)
                for n, times in ((each, full), (rest, 1)):
                    if n and times:
                        open_by_room[size - n * length][(length,) * n] += times
                break
            pattern, times = open_by_room[room].popitem()
            each = min(room // length, left)
            take = min(times, left // each)
            if times > take:
                open_by_room[room][pattern] += times - take
            open_by_room[room - each * length][pattern + (length,) * each] += take
            left -= take * each
            room = length
    for patterns in open_by_room:
        done.update(patterns)
    return done


def plan_sequences(counts: np.ndarray, size: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, repeats) pairs that together hold ``counts[n]`` pieces of each length n, each sum at most ``size``."""
    left = counts.astype(np.int64).copy()
    plan: Counter = Counter()
    patterns = fitting_patterns(left, size)
    repeats = np.floor(USED_SHARE * fit_repeats(patterns, left)).astype(np.int64)
    for i in np.argsort(-repeats, kind="stable"):
        if not repeats[i]:
            break
        need = Counter(int(n) for n in patterns[i] if n)
        times = min(int(repeats[i]), *(int(left[n]) // k for n, k in need.items()))
        if times > 0:
            plan[tuple(sorted(need.elements(), reverse=True))] += times
            for n, k in need.items():
                left[n] -= times * k
    plan.update(best_fit(left, size))
    return sorted(plan.items(), reverse=True)


# --- places -------------------------------------------------------------------------------

def _places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, np.ndarray]:
    """For each length, rows (first rank, places in each sequence, first sequence, offset), by rank."""
    rows: dict[int, list] = {}
    ranks: Counter = Counter()
    sequence = 0
    for lengths, times in plan:
        offset = 0
        for length, each in Counter(lengths).items():
            rows.setdefault(length, []).append((ranks[length], each, sequence, offset))
            ranks[length] += each * times
            offset += each * length
        sequence += times
    return {length: np.array(r, np.int64) for length, r in rows.items()}


def place_pieces(pieces: DataFrame, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; ``pieces`` is stored and has a ``length`` from 1 to ``max_tokens``."""
    group = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_GROUPS)).cast("int")
    grouped = pieces.withColumn("_group", group)
    sizes = settled(grouped.groupBy("length", "_group").agg(F.count(F.lit(1)).alias("_n")), "length-counts")
    counts = np.zeros(max_tokens + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(counts, max_tokens)))

    @F.arrow_udf(StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())]))
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(zero_copy_only=False), ranks.to_numpy(zero_copy_only=False)
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        order = np.argsort(length, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
            if len(rows):
                table = places.value[int(length[rows[0]])]
                first, each, start, at = table[np.searchsorted(table[:, 0], rank[rows], "right") - 1].T
                turn, place = np.divmod(rank[rows] - first, each)
                sequence[rows], offset[rows] = start + turn, at + place * length[rows]
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_first"))
    inside = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    ranked = grouped.withColumn("_rank", F.row_number().over(inside) - 1).join(firsts, ["length", "_group"])
    placed = ranked.withColumn("_place", place("length", F.col("_rank") + F.col("_first")))
    return placed.select(*pieces.columns, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, root: str, tokenizer: str = TOKENIZER) -> DataFrame:
    """Every piece of every document with a checksum of its ids and its place."""
    pieces = token_pieces(read_documents(spark, root), tokenizer_text(tokenizer))
    checked = settled(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return place_pieces(checked)


def packed_sequences(documents: DataFrame, definition: str, end_id: int = END_ID, max_tokens: int = MAX_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids, sequence_id, offset): the pieces with their ids, ready to be laid out.

    Special tokens that a text spells out are ordinary text here, so that no document can end a sequence.
    """
    pieces = token_pieces(documents, definition, end_id, max_tokens, special_tokens=False)
    return place_pieces(settled(pieces, "pieces"), max_tokens)
