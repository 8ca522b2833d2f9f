"""Set similarity join of documents on word n-grams, with PartEnum signatures.

A document's set holds its distinct runs of ``SHINGLE_WORDS`` words; a shorter text is one run.  Two
documents link if the Jaccard similarity of their sets reaches ``PERCENT`` percent.

Two sets that similar, with at most r elements each, differ in at most k = 2r (100 - t) / (100 + t)
elements.  Sizes are therefore grouped into bands.  In each band the feature domain is split into more than k / 2 parts,
and each part into three.  Two linked sets then have a part in which at most one element differs, so they agree on two
of its thirds.  A signature is the hash of a set's elements in two thirds of one part; each part has three of them, and
every linked pair shares one.  A set also signs for the next bands if a partner there could still be similar enough.

Thirds without elements would make sets share signatures that are not alike.  Each band therefore has some parts to spare,
and a set leaves out the empty signatures of as many parts, the first ones that have any.  A linked pair agrees on more parts
than that, so the last of them is signed by both sets.

The steps are:

1. equal sets become one node;
2. signatures are shuffled as a few bits each, without their sets, to find the repeated ones.  Most occur only once and
   are left out from there on;
3. sets that share a signature, and whose sketches don't rule out a link, are gathered into clusters (connected
   components, no pairs);
4. inside each cluster, sets of similar size are compared: pairs that share one of their rarest elements
   are verified by exact intersection.  Many sets of one size are split into blocks, and each pair of
   blocks is its own task;
5. the links found give the final components.

Words stand between ASCII white space, with A-Z in lower case.  NULL and empty texts have an empty
set and no links.  Rows that share a ``doc_id`` count as one document.

Word hashes use Python's ``hash``, which Spark seeds alike on all its workers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siteward.llm.common import map_slices, read_documents, settled, slices, spaced_words, text_bytes
from siteward.llm.components import connected_components

SHINGLE_WORDS = 4
PERCENT = 85
# Sets of one cluster and size that are compared at once; more are split into blocks, and each two of them meet in a task.
BLOCK_SETS = 1024
# Each set is shuffled once for each block, so there are never more; larger blocks are compared in parts.
MAX_BLOCKS = 16
# Up to so many ids are broadcast to pick documents (some 20 MB); more are joined by a shuffle.
BROADCAST_IDS = 1_000_000

# Elements that are compared in one task, unless a single group has more; small groups share a task.
TASK_ELEMENTS = 4_000_000
# Signatures are searched for repeated ones in ranges; one holds those of so many elements.
RANGE_ELEMENTS = 1_000_000
# Bits that tell the repeated signatures of a range, and of all ranges (32 MB).  Fewer bits only let more signatures through.
RANGE_BITS = 1 << 18
FILTER_BITS = 1 << 28
# Sets whose sketches are compared in one task, unless a single hub has more.
TASK_SPOKES = 50_000

_BAND_WIDTH = 1.35
_THIRDS = 3
_COLUMNS = 4096
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)
_HALF = np.uint64(32)
_LOW = np.uint64(0xFFFFFFFF)
# Signatures keep 48 bits, so that fewer bytes are shuffled; sets that collide are told apart later.
_KEPT = np.uint64((1 << 48) - 1)
# Of these, the last ones tell signatures of one range apart.
_PRINT_BITS = np.uint64(26)
_PRINT = np.uint64((1 << 26) - 1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _A
    x = (x ^ (x >> np.uint64(29))) * _B
    return x ^ (x >> _HALF)


def shingle_set(text: bytes, words_each: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word runs."""
    words = spaced_words(text)
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    each = min(words_each, len(words))
    runs = np.full(len(words) - each + 1, each, np.uint64)
    for i in range(each):
        runs = _mixed(runs + codes[i : i + len(runs)])
    runs.sort()
    return runs[np.r_[True, runs[1:] != runs[:-1]]]


@cache
def _bands(percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each band of set sizes: its first size, the least partner size, its parts, and how many are to spare."""
    first, last = [1], []
    while first[-1] < 1 << 40:
        last.append(max(first[-1], int(first[-1] * _BAND_WIDTH)))
        first.append(last[-1] + 1)
    low, high = np.array(first[:-1]), np.array(last)
    differ = 2 * high * (100 - percent) // (100 + percent)
    spare = np.where(differ > 4, 1 + 6 * differ // 100, 0)
    return low, -(-low * percent // 100), differ // 2 + 1 + spare, spare


def signatures(elements: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    """The signatures of one non-empty set of hashes."""
    low, partner, parts, spare = _bands(percent)
    out = []
    band = int(np.searchsorted(low, len(elements), "right")) - 1
    values = _mixed(elements + _B)
    # Sums of the two halves stay exact in floating point.
    halves = (values >> _HALF).astype(np.float64), (values & _LOW).astype(np.float64)
    while partner[band] <= len(elements):
        n = int(parts[band]) * _THIRDS
        third = ((elements >> _HALF) * np.uint64(n) >> _HALF).astype(np.int64)
        high_sums, low_sums = (np.bincount(third, half, n).astype(np.uint64).reshape(-1, _THIRDS) for half in halves)
        sums = (high_sums << _HALF) + low_sums
        filled = np.bincount(third, minlength=n).reshape(-1, _THIRDS)
        # What is left of each part without each of its thirds.
        rest = sums.sum(1, dtype=np.uint64)[:, None] - sums
        empty = filled.sum(1)[:, None] == filled
        signed = _mixed(rest + _mixed(np.arange(n, dtype=np.uint64) + np.uint64(band << 40)).reshape(-1, _THIRDS))
        some_empty = empty.any(1)
        left_out = empty & (some_empty & (np.cumsum(some_empty) <= spare[band]))[:, None]
        out.append(signed[~left_out])
        band += 1
    return np.concatenate(out) & _KEPT


def sketch(elements: np.ndarray) -> bytes:
    """A bit for each class of elements that tells whether the set holds an odd number of them.

    Two sets differ in at least as many elements as their sketches do in bits.  A sketch has 1.5 to 3 bits for each
    element; laying its second half over the first gives the one of half the length.
    """
    bits = max(64, 1 << (3 * len(elements) // 2).bit_length())
    odd = np.bincount((elements & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def _describe(batch: pa.RecordBatch, words_each: int) -> pa.RecordBatch:
    """Each document's set: its size, two hashes of all its elements, and its sketch."""
    sets = [shingle_set(value.as_py(), words_each) for value in batch.column(1)]
    first = np.array([elements.sum(dtype=np.uint64) for elements in sets], np.uint64)
    second = np.array([_mixed(elements).sum(dtype=np.uint64) for elements in sets], np.uint64)
    return pa.RecordBatch.from_arrays(
        [batch.column(0), pa.array([len(elements) for elements in sets], pa.int64()), pa.array(first.view(np.int64)),
         pa.array(second.view(np.int64)), pa.array([sketch(elements) for elements in sets], pa.binary())],
        ["doc_id", "n_shingles", "set_a", "set_b", "sketch"],
    )


def _signed(batch: pa.RecordBatch, percent: int, words_each: int) -> tuple[np.ndarray, np.ndarray]:
    """For each signature of each document's set: the hash that stands for the set, and the signature."""
    sets = [elements for value in batch.column(1) if len(elements := shingle_set(value.as_py(), words_each))]
    signed = [signatures(elements, percent) for elements in sets]
    node = np.array([elements.sum(dtype=np.uint64) for elements in sets], np.uint64)
    return np.repeat(node, [len(s) for s in signed]), np.concatenate([np.empty(0, np.uint64), *signed])


def _ranges(signed: np.ndarray, ranges: int) -> np.ndarray:
    return (signed >> np.uint64(16)) * np.uint64(ranges) >> _HALF


def packed_prints(signed: np.ndarray, ranges: int) -> Iterator[tuple[int, int, bytes]]:
    """(range, how many, prints): the last bits of the signatures in each range, as compressed gaps between sorted values."""
    prints = np.sort((_ranges(signed, ranges) << _PRINT_BITS) | (signed & _PRINT))
    prints = prints[np.r_[True, True, prints[2:] != prints[:-2]][: len(prints)]]  # twice is enough to be repeated
    of = (prints >> _PRINT_BITS).astype(np.int64)
    starts = np.flatnonzero(np.diff(of, prepend=-1))
    for start, end in zip(starts, np.r_[starts[1:], len(prints)]):
        gaps = np.diff(prints[start:end] & _PRINT, prepend=np.uint64(0)).astype("<u4")
        planes = gaps.view(np.uint8).reshape(-1, 4).T.tobytes()
        yield int(of[start]), int(end - start), pa.compress(planes, "zstd", asbytes=True)


def unpacked_prints(n: int, packed: bytes) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(4, -1).T).view("<u4").ravel(), dtype=np.int64)


def _prints(batches: Iterator[pa.RecordBatch], percent: int, words_each: int, ranges: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        signed = [_signed(part, percent, words_each)[1] for part in slices(iter([batch]))]
        rows = list(packed_prints(np.concatenate([np.empty(0, np.uint64), *signed]), ranges))
        yield pa.RecordBatch.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int32(), pa.int32(), pa.binary()))],
            ["range", "n", "prints"],
        )


def _repeated(table: pa.Table, bits: int) -> pa.Table:
    """The filter of one range: a bit is set if a print that falls on it occurs more than once."""
    prints = np.concatenate([unpacked_prints(n, p) for n, p in zip(table["n"].to_pylist(), table["prints"].to_pylist())])
    prints.sort()
    hit = np.zeros(bits, bool)
    hit[prints[1:][prints[1:] == prints[:-1]] % bits] = True
    return pa.table({"range": table["range"][:1], "bits": pa.array([np.packbits(hit, bitorder="little").tobytes()], pa.binary())})


def maybe_repeated(signed: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """Which signatures might occur more than once; none that does is missed."""
    ranges, width = repeated.shape
    bit = (signed & _PRINT) % np.uint64(8 * width)
    found = repeated[_ranges(signed, ranges).astype(np.int64), (bit >> np.uint64(3)).astype(np.int64)]
    return (found >> (bit & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _repeated_signatures(documents: DataFrame, elements: int, percent: int, words_each: int) -> np.ndarray:
    """A row of filter bits for each range of signatures."""
    ranges = 1 + elements // RANGE_ELEMENTS
    width = max(1, min(RANGE_BITS, FILTER_BITS // ranges) // 8)
    found = (
        documents.mapInArrow(lambda b: _prints(b, percent, words_each, ranges), "range int, n int, prints binary")
        .groupBy("range").applyInArrow(lambda t: _repeated(t, 8 * width), "range int, bits binary")
    )
    repeated = np.zeros((ranges, width), np.uint8)
    for row in found.collect():
        repeated[row["range"]] = np.frombuffer(row["bits"], np.uint8)
    return repeated


def _sign(batch: pa.RecordBatch, percent: int, words_each: int, repeated: np.ndarray) -> pa.RecordBatch:
    """One row for each signature that another set might share; ``set_a`` stands for the set."""
    node, signed = _signed(batch, percent, words_each)
    kept = maybe_repeated(signed, repeated)
    return pa.RecordBatch.from_arrays(
        [pa.array(node[kept].view(np.int64)), pa.array(signed[kept].view(np.int64))], ["node", "signature"]
    )


def near_groups(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """A group number for each set, so that sets are in one group if their sketches allow a link or a chain of links."""
    width = min(map(len, sketches))
    folded = np.empty((len(sketches), width), np.uint8)
    for i, bits in enumerate(sketches):
        folded[i] = np.bitwise_xor.reduce(np.frombuffer(bits, np.uint8).reshape(-1, width), 0)
    words = folded.view(np.uint64)
    group = np.empty(len(sketches), np.int64)
    left = np.arange(len(sketches))
    found, groups = [], 0
    while len(left):
        if not found:  # nobody left is near the last group
            found, groups = [left[0]], groups + 1
            group[left[0]], left = groups - 1, left[1:]
        at = found.pop()
        apart = np.bitwise_count(words[left] ^ words[at]).sum(1, dtype=np.int64)
        near = apart * (100 + percent) <= (sizes[left] + sizes[at]) * (100 - percent)
        group[left[near]] = groups - 1
        found.extend(left[near])
        left = left[~near]
    return group


def _near(table: pa.Table, percent: int) -> pa.Table:
    """(node, hub): the sets of each hub that might be linked, each with the smallest one of its group."""
    hubs, nodes, sizes = (table[c].to_numpy() for c in ("hub", "node", "n_shingles"))
    sketches = table["sketch"].to_pylist()
    order = np.lexsort((nodes != hubs, hubs))  # each hub comes first among its sets
    out_node, out_hub = [nodes[:0]], [nodes[:0]]
    for rows in np.split(order, np.flatnonzero(np.diff(hubs[order])) + 1):
        group = near_groups([sketches[i] for i in rows], sizes[rows], percent)
        least = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(least, group, nodes[rows])
        out_node.append(nodes[rows])
        out_hub.append(least[group])
    node, hub = np.concatenate(out_node), np.concatenate(out_hub)
    return pa.table({"node": node[node != hub], "hub": hub[node != hub]})


def _one_of_each(documents: DataFrame, sets: DataFrame, classes: DataFrame) -> DataFrame:
    """``documents`` without those that have no set or one that another document stands for.

    If these are too many to broadcast they stay, which only makes more signatures.
    """
    copies = settled(
        sets.select("doc_id").where("doc_id IS NOT NULL")
        .join(classes.select(F.col("id").alias("doc_id")), "doc_id", "left_anti").distinct(),
        "copies",
    )
    return documents.join(F.broadcast(copies), "doc_id", "left_anti") if copies.count() <= BROADCAST_IDS else documents


def _clusters(documents: DataFrame, classes: DataFrame, percent: int, words_each: int) -> DataFrame:
    """(set_a, cluster): sets that might have a partner, by the cluster that holds them both.

    Repeated signatures cross one shuffle and are never stored; each is led by its smallest set.  Sets that share a leader
    are compared by their sketches first.  Otherwise texts with passages in common would chain most sets into one cluster.
    """
    elements = classes.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    repeated = documents.sparkSession.sparkContext.broadcast(_repeated_signatures(documents, elements, percent, words_each))
    signed = map_slices(documents, lambda b: _sign(b, percent, words_each, repeated.value), "node bigint, signature bigint")
    leader = F.first("node").over(Window.partitionBy("signature").orderBy("node"))
    shared = signed.withColumn("hub", leader).where("node <> hub").select("node", "hub").distinct()
    spokes = settled(shared, "shared-signatures")
    spokes = spokes.unionAll(spokes.select(F.col("hub").alias("node"), "hub").distinct())
    tasks = 1 + spokes.count() // TASK_SPOKES
    near = (
        spokes.join(classes.select(F.col("set_a").alias("node"), "n_shingles", "sketch"), "node")
        .groupBy(F.pmod(F.xxhash64("hub"), F.lit(tasks)).alias("task"))
        .applyInArrow(lambda t: _near(t, percent), "node bigint, hub bigint")
    )
    hubs = connected_components(near)
    members = hubs.select(F.col("node").alias("set_a"), F.col("hub").alias("cluster"))
    return members.unionAll(members.select(F.col("cluster").alias("set_a"), "cluster").distinct())


def _elements(batch: pa.RecordBatch, words_each: int) -> pa.RecordBatch:
    hashed = [shingle_set(value.as_py(), words_each).tobytes() for value in batch.column(1)]
    return pa.RecordBatch.from_arrays([batch.column(0), pa.array(hashed, pa.binary())], ["id", "elements"])


def _overlaps(column: np.ndarray, owner: np.ndarray, n: int) -> np.ndarray:
    """How many columns each two of ``n`` owners have in common, from (column, owner) pairs sorted by column."""
    several = np.bincount(column)[column] > 1
    column, owner = column[several], owner[several]
    column = np.cumsum(np.r_[False, column[1:] != column[:-1]]) if len(column) else column
    common = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, _COLUMNS):
        a, b = np.searchsorted(column, [start, start + _COLUMNS])
        has = np.zeros((n, int(column[b - 1]) + 1 - start), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has @ has.T
    return common


def linked(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A matrix that tells which two of the sets are similar enough.

    With their elements in order of rarity, two such sets share one of their first ones, so only pairs
    that do are intersected.
    """
    n, sizes = len(sets), np.array([len(s) for s in sets])
    values, owner = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    column = np.cumsum(np.r_[False, values[1:] != values[:-1]])
    by_rarity = np.lexsort((column, np.bincount(column)[column], owner))
    place = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    first = np.zeros(len(values), bool)
    first[by_rarity] = place < np.repeat(sizes - -(-sizes * percent // 100) + 1, sizes)
    maybe = np.triu(_overlaps(column[first], owner[first], n) > 0, 1)
    out = np.zeros((n, n), bool)
    a, b = np.nonzero(maybe)
    near = 100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])
    a, b = a[near], b[near]
    if len(a) > 4 * n:  # many pairs among few sets: all their intersections at once
        some = np.unique(np.r_[a, b])
        number = np.zeros(n, np.int64)
        number[some] = np.arange(len(some))
        chosen = np.isin(owner, some)
        both = _overlaps(column[chosen], number[owner[chosen]], len(some))[number[a], number[b]]
    else:
        both = np.array([len(np.intersect1d(sets[i], sets[j], assume_unique=True)) for i, j in zip(a, b)], np.float64)
    similar = 100 * both.astype(np.float64) >= percent * (sizes[a] + sizes[b] - both.astype(np.float64))
    out[a[similar], b[similar]] = True
    return out | out.T


def _parts(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, max(1, round(len(rows) / BLOCK_SETS)))


def _verify(table: pa.Table, percent: int) -> pa.Table:
    """One row for each linked set of a task: the smallest set it is connected with here, and its links."""
    group = table["group"].to_numpy()
    order = np.argsort(group, kind="stable")
    ids, copies, block, apart, larger = (table[c].to_numpy() for c in ("id", "copies", "block", "apart", "larger"))
    elements = table["elements"]
    out_id, out_hub, out_links = [ids[:0]], [ids[:0]], [copies[:0]]
    label, links = ids.copy(), np.zeros(len(ids), np.int64)
    for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        # Rows that repeat a doc_id with another text belong to another set.
        rows = rows[np.unique(ids[rows], return_index=True)[1]]
        parts = [part for b in np.unique(block[rows]) for part in _parts(rows[block[rows] == b])]
        for i, j in combinations_with_replacement(range(len(parts)), 2):
            if apart[rows[0]] and block[parts[i][0]] == block[parts[j][0]]:
                continue  # pairs inside a block have a task of their own
            both = parts[i] if i == j else np.r_[parts[i], parts[j]]
            link = linked([np.frombuffer(elements[int(k)].as_buffer(), np.uint64) for k in both], percent)
            link &= ~(larger[both][:, None] & larger[both][None, :])  # these meet in the next size's group
            if i != j:
                first = np.arange(len(both)) < len(parts[i])
                link &= first[:, None] != first[None, :]
            before = now = label[both]
            while True:
                least = np.minimum(now, np.where(link, now[None, :], np.iinfo(np.int64).max).min(1))
                if (least == now).all():
                    break
                now = least
            # Sets of other parts may still have the label that is replaced here.
            moved = (now != before) & (before != ids[both])
            out_id.append(before[moved])
            out_hub.append(now[moved])
            out_links.append(np.zeros(moved.sum(), np.int64))
            label[both] = now
            links[both] += link @ copies[both]
    found = links > 0
    return pa.table({
        "id": np.concatenate([*out_id, ids[found]]), "hub": np.concatenate([*out_hub, label[found]]),
        "links": np.concatenate([*out_links, links[found]]),
    })


def _groups(members: DataFrame, percent: int) -> DataFrame:
    """The groups in which each set is compared, its block there, and how many blocks there are.

    Linked sets are of the same size class or of neighbouring ones, so each class forms a group with the
    next larger class.
    """
    size = F.floor(F.log("n_shingles") / F.lit(1.01 * np.log(100 / percent))).cast("int")
    grouped = members.select(
        "id", "copies", "cluster",
        F.explode(F.array(F.struct(size.alias("size"), F.lit(False).alias("larger")),
                          F.struct((size - 1).alias("size"), F.lit(True).alias("larger")))).alias("g"),
    ).select("id", "copies", F.xxhash64("cluster", "g.size").alias("group"), "g.larger")
    sizes = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("n"), F.count_if(~F.col("larger")).alias("own"))
    blocks = F.least(F.ceil(F.col("n") / BLOCK_SETS), F.lit(MAX_BLOCKS)).cast("int")
    sizes = settled(sizes.where("n > 1 AND own > 0").select("group", blocks.alias("blocks")), "group-sizes")
    return grouped.join(sizes, "group").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))


def _links(documents: DataFrame, members: DataFrame, percent: int, words_each: int) -> DataFrame:
    """(id, hub, links) from the exact comparison of the sets in each cluster."""
    n, elements = members.agg(F.count(F.lit(1)), F.coalesce(F.sum("n_shingles"), F.lit(0))).first()
    groups = _groups(members, percent)
    ids = members.select("id").distinct()
    texts = documents.select(F.col("doc_id").alias("id"), text_bytes().alias("text"))
    chosen = texts.join(F.broadcast(ids) if n <= BROADCAST_IDS else ids, "id", "left_semi")
    hashed = map_slices(chosen, lambda b: _elements(b, words_each), "id bigint, elements binary")
    # Each set is compared in its own size class and in the one below.  Small groups share a task.
    tasks = 1 + 2 * elements // TASK_ELEMENTS
    low, high = F.least("block", "other"), F.greatest("block", "other")
    rows = (
        hashed.join(F.broadcast(groups) if 4 * n <= BROADCAST_IDS else groups, "id")
        .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
        .withColumn("apart", F.col("block") != F.col("other"))
        .withColumn("task", F.when(F.col("blocks") == 1, F.pmod("group", F.lit(tasks))).otherwise(F.xxhash64("group", low, high)))
        .select("task", "group", "id", "copies", "block", "apart", "larger", "elements")
    )
    return rows.groupBy("task").applyInArrow(lambda t: _verify(t, percent), "id bigint, hub bigint, links bigint")


def similar_documents(documents: DataFrame, percent: int = PERCENT, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) for every document.

    ``component_id`` is the smallest ``doc_id`` that links lead to, and ``n_links`` counts the
    documents directly linked.
    """
    rows = documents.select(F.col("doc_id").cast("bigint"), text_bytes().alias("text"))
    sets = settled(
        map_slices(rows, lambda b: _describe(b, words_each),
                   "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, sketch binary"),
        "document-sets",
    )
    classes = settled(
        sets.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
        .agg(F.min("doc_id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("sketch").alias("sketch")),
        "equal-sets",
    )
    different = _one_of_each(rows.where("doc_id IS NOT NULL"), sets, classes)
    # Clusters that hold copies of a single set fall out again when their groups are counted.
    members = settled(
        classes.join(_clusters(different, classes, percent, words_each), "set_a")
        .select("id", "copies", "n_shingles", "cluster"),
        "cluster-members",
    )
    links = settled(_links(documents, members, percent, words_each), "set-links")
    hubs = connected_components(links.select("id", "hub")).select(F.col("node").alias("id"), F.col("hub").alias("found"))
    counts = links.groupBy("id").agg(F.sum("links").alias("links"))
    results = settled(
        classes.join(counts, "id", "left").join(hubs, "id", "left").select(
            "set_a", "set_b", F.coalesce("found", "id").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        ),
        "set-components",
    )
    return (
        sets.select("doc_id", "n_shingles", "set_a", "set_b").join(results, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"),
                F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    return similar_documents(read_documents(spark, root))
