"""Token ids in compressed files: canonical Huffman codes, cut into blocks that decode by themselves.

``write_token_files`` makes a folder with two Parquet tables:

* ``codes`` (token_id, bits): the length of each id's code.  Lengths come from the counts over all
  documents and are limited by the package-merge method; codes are canonical, so lengths are enough;
* ``documents`` (part, before, doc_id, n_tokens, blocks, code): one row for each document in ascending
  ``doc_id`` order, over files in the same order.  ``code`` is the bit string, ``blocks`` holds the bit
  offset of every ``BLOCK_TOKENS``-th id in it, and ``before`` counts the ids before the document in its part.

``read_token_files`` decodes with one table lookup for each id, in all blocks of a batch side by side.

NULL and empty texts are the end token alone.  Rows that repeat a ``doc_id`` are kept, next to each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteward.llm.common import map_slices, read_documents, settled, slices, work_dir
from siteward.llm.tokens import encoder, tokenizer_text

END_ID = 1
TOKENIZER = "word_bpe_49k.json"
BLOCK_TOKENS = 256
MAX_CODE_BITS = 18

_WORD = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)


# --- codes --------------------------------------------------------------------------------

def code_lengths(counts: np.ndarray, max_bits: int = MAX_CODE_BITS) -> np.ndarray:
    """Bits for each symbol with a count above 0, at most ``max_bits`` or as many as the symbols need.

    Package-merge: on each level, pairs of the level below compete with the symbols themselves.  A
    symbol's length is the number of levels on which it is chosen.
    """
    used = np.flatnonzero(counts)
    bits = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        bits[used] = 1
        return bits
    max_bits = max(max_bits, int(len(used) - 1).bit_length())
    symbols = used[np.argsort(counts[used], kind="stable")]
    weights = counts[symbols].astype(np.float64)
    levels, packages = [], np.empty(0)
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        levels.append(order < len(weights))
        merged = merged[order]
        packages = merged[0 : len(merged) // 2 * 2 : 2] + merged[1::2]
    chosen = 2 * len(used) - 2
    for is_symbol in reversed(levels):
        n = int(is_symbol[:chosen].sum())
        bits[symbols[:n]] += 1
        chosen = 2 * (chosen - n)
    return bits


def canonical_codes(bits: np.ndarray) -> np.ndarray:
    """Codes in order of length and then symbol, each the next free one of its length."""
    codes = np.zeros(len(bits), np.uint64)
    used = np.flatnonzero(bits)
    order = used[np.lexsort((used, bits[used]))]
    if len(order):
        longest = int(bits.max())
        room = np.uint64(1) << (longest - bits[order]).astype(np.uint64)
        codes[order] = np.cumsum(np.r_[np.uint64(0), room[:-1]]) >> (longest - bits[order]).astype(np.uint64)
    return codes


def lookup_table(bits: np.ndarray) -> np.ndarray:
    """For every string of the longest code's bits: the symbol it starts with and that code's length."""
    used = np.flatnonzero(bits)
    order = used[np.lexsort((used, bits[used]))]
    longest = int(bits.max()) if len(used) else 1
    table = np.zeros(1 << longest, np.uint64)
    filled = np.repeat((order.astype(np.uint64) << np.uint64(6)) | bits[order].astype(np.uint64), 1 << (longest - bits[order]))
    table[: len(filled)] = filled
    return table


# --- bit strings --------------------------------------------------------------------------

def encode_ids(documents: list[np.ndarray], codes: np.ndarray, bits: np.ndarray) -> tuple[list[bytes], list[np.ndarray]]:
    """Each document's bit string and its block offsets."""
    sizes = np.array([len(ids) for ids in documents])
    ids = np.concatenate(documents) if len(documents) else np.empty(0, np.int64)
    length = bits[ids]
    ends = np.cumsum(length)
    firsts = np.r_[0, np.cumsum(sizes)]
    total = np.r_[0, ends][firsts]
    words = -(-np.diff(total) // 32)  # every document starts with a new 32-bit word
    word_at = np.r_[0, np.cumsum(words)]
    at = ends - length - np.repeat(total[:-1], sizes)
    place = at + 32 * np.repeat(word_at[:-1], sizes)
    shifted = codes[ids] << (64 - (place & 31) - length).astype(np.uint64)
    word = place >> 5
    # Codes never overlap, so their sums stay below 2^32 and are exact in floating point.
    packed = np.bincount(word, (shifted >> _WORD).astype(np.float64), word_at[-1] + 1)
    packed += np.bincount(word + 1, (shifted & _LOW).astype(np.float64), word_at[-1] + 1)[: len(packed)]
    packed = packed.astype(">u4")
    return (
        [packed[a:b].tobytes() for a, b in zip(word_at, word_at[1:])],
        [at[a:b:BLOCK_TOKENS] for a, b in zip(firsts, firsts[1:])],
    )


def decode_ids(strings: list[bytes], blocks: list[np.ndarray], sizes: np.ndarray, table: np.ndarray) -> np.ndarray:
    """The ids of all documents in a row; every block is decoded at the same time."""
    longest = np.uint64(len(table).bit_length() - 1)
    word_at = np.r_[0, np.cumsum([len(s) // 4 for s in strings])]
    packed = np.frombuffer(b"".join([*strings, b"\0" * 8]), ">u4").astype(np.uint64)
    packed = (packed[:-1] << _WORD) | packed[1:]
    n_blocks = np.array([len(b) for b in blocks])
    first = np.r_[0, np.cumsum(sizes)]
    number = np.arange(n_blocks.sum()) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks)
    at = np.concatenate(blocks) + 32 * np.repeat(word_at[:-1], n_blocks)
    out_at = np.repeat(first[:-1], n_blocks) + number * BLOCK_TOKENS
    left = np.minimum(BLOCK_TOKENS, np.repeat(sizes, n_blocks) - number * BLOCK_TOKENS)
    order = np.argsort(-left, kind="stable")
    at, out_at, left = at[order].astype(np.uint64), out_at[order], left[order]
    out = np.zeros(first[-1], np.uint32)
    for i in range(int(left[0]) if len(left) else 0):
        active = int(np.searchsorted(-left, -i))
        at, out_at = at[:active], out_at[:active]
        window = packed[at >> np.uint64(5)] << (at & np.uint64(31)) >> (np.uint64(64) - longest)
        entry = table[window]
        out[out_at + i] = entry >> np.uint64(6)
        at = at + (entry & np.uint64(63))
    return out


# --- tables -------------------------------------------------------------------------------

def _tokenise(batch: pa.RecordBatch, definition: str, end_id: int) -> pa.RecordBatch:
    end = end_id.to_bytes(4, "little")
    ids = [x + end for x in encoder(definition).encode([t or "" for t in batch.column(1).to_pylist()])]
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(_narrow, ids), pa.binary())], ["doc_id", "ids"])


def _narrow(ids: bytes) -> bytes:
    """Ids in two bytes each where all of them fit, after a byte that tells the width."""
    wide = np.frombuffer(ids, "<u4")
    return b"\2" + wide.astype("<u2").tobytes() if wide.max() < 1 << 16 else b"\4" + ids


def _widened(ids: bytes) -> np.ndarray:
    return np.frombuffer(ids, f"<u{ids[0]}", offset=1).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in slices(batches):
        more = np.bincount(np.concatenate([_widened(ids.as_py()) for ids in batch.column(0)]))
        if len(more) > len(counts):
            counts, more = more, counts
        counts[: len(more)] += more
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["token_id", "n"])


def write_token_files(documents: DataFrame, definition: str, end_id: int, path: str) -> None:
    """Encode every text and write the folder ``path``, which must not exist yet."""
    spark = documents.sparkSession
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, ids binary"
    tokens = settled(map_slices(documents.select("doc_id", "text"), lambda b: _tokenise(b, definition, end_id), schema),
                     "token-ids")
    counted = tokens.select("ids").mapInArrow(_count, "token_id bigint, n bigint").groupBy("token_id").agg(
        F.sum("n").alias("n")
    ).toArrow()  # at most one row for each id of the vocabulary
    counts = np.zeros(max(counted["token_id"].to_pylist(), default=0) + 1, np.int64)
    counts[counted["token_id"].to_numpy()] = counted["n"].to_numpy()
    bits = code_lengths(counts)
    spark.createDataFrame([(int(i), int(bits[i])) for i in np.flatnonzero(bits)], "token_id bigint, bits int").coalesce(
        1).write.parquet(f"{path}/codes")
    shared = spark.sparkContext.broadcast((canonical_codes(bits), bits))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = 0
        for batch in slices(batches):
            ids = [_widened(x.as_py()) for x in batch.column(2)]
            code, blocks = encode_ids(ids, *shared.value)
            sizes = np.array([len(x) for x in ids], np.int64)
            starts = before + np.cumsum(sizes) - sizes
            before += int(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(starts, pa.int64()), batch.column(1), pa.array(sizes),
                 pa.array(blocks, pa.list_(pa.int64())), pa.array(code, pa.binary())],
                ["part", "before", "doc_id", "n_tokens", "blocks", "code"],
            )

    ordered = tokens.repartitionByRange("doc_id").sortWithinPartitions("doc_id", F.crc32("ids"))
    ordered.select(F.spark_partition_id().alias("part"), "doc_id", "ids").mapInArrow(
        encode, f"part int, before bigint, {schema.replace('ids binary', 'n_tokens bigint')}, blocks array<bigint>, code binary"
    ).write.option("compression", "uncompressed").parquet(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids): ``start`` counts the ids of all documents before this one."""
    codes = spark.read.parquet(f"{path}/codes").toArrow()
    bits = np.zeros(max(codes["token_id"].to_pylist(), default=0) + 1, np.int64)
    bits[codes["token_id"].to_numpy()] = codes["bits"].to_numpy()
    table = spark.sparkContext.broadcast(lookup_table(bits))

    def decode(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes = batch.column(3).to_numpy()
        blocks = [np.array(b.as_py(), np.int64) for b in batch.column(4)]
        ids = decode_ids(batch.column(5).to_pylist(), blocks, sizes, table.value).astype("<u4")
        ends = np.cumsum(sizes)
        found = [ids[end - n : end].tobytes() for end, n in zip(ends, sizes)]
        return pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(found, pa.binary())],
                                          ["part", "before", "doc_id", "n_tokens", "ids"])

    stored = spark.read.parquet(f"{path}/documents")
    id_type = stored.schema["doc_id"].dataType.simpleString()
    # One row for each part, so the running sum over all of them is small.
    sizes = stored.groupBy("part").agg(F.max(F.col("before") + F.col("n_tokens")).alias("size"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = settled(sizes.select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("first")), "part-starts")
    decoded = map_slices(stored.select("part", "before", "doc_id", "n_tokens", "blocks", "code"), decode,
                         f"part int, before bigint, doc_id {id_type}, n_tokens bigint, ids binary")
    return decoded.join(F.broadcast(firsts), "part").select(
        "doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids"
    )


def stored_token_ids(spark: SparkSession, root: str, tokenizer: str = TOKENIZER) -> DataFrame:
    """Write the ids of all documents and return, from the files, where each document stands and a checksum."""
    path = work_dir(spark, "token-files")
    write_token_files(read_documents(spark, root), tokenizer_text(tokenizer), END_ID, path)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
