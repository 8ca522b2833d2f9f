"""Pairing site ids with realm ids by the four matching rules, as equi-joins.

A realm id such as ``/site/<site_id>/group/<uuid>`` names a site inside a path.  The rules are

* ``exact``:    realm_id equals ``/site/<id>``;
* ``prefix``:   realm_id starts with ``/site/<id>`` (no end boundary, so ``s1`` also catches
  ``/site/s10`` and group realms);
* ``segment``:  realm_id contains ``/<id>`` anywhere;
* ``contains``: realm_id contains ``<id>`` anywhere.

Matching is literal and case-sensitive.  Written as ``LIKE`` with a pattern built from a
column, Spark can only plan a nested loop over sites times realms.  Instead, each realm is
cut into the substrings that could equal an id -- at each allowed start, of each length that
some id has -- and those pieces are equi-joined to the ids.  The work is linear in the number
of realms (realm length times distinct id lengths, both bounded by the column width), and
the join is a plain equi-join.  Under ``contains``, where every position is a start, starts
are first narrowed to those whose leading characters begin some id (see ``_pieces``).

The pieces side is many times larger than the realm table, and Spark's size estimate does not
see that growth (it estimates from the realm file), so the join side is chosen here, not by
the planner: the id set's row count and total characters are measured with its lengths in
one aggregate, and the ids are broadcast only when both are under fixed bounds.  Larger id
sets use a sort-merge join, where AQE splits partitions of frequent pieces.

With ``whole_segment=True`` an id must fill a whole ``/``-separated path segment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODES = ("exact", "prefix", "segment", "contains")
SITE_REALM_PREFIX = "/site/"

# Length of the id beginnings used to pre-filter starts under ``contains``.
GRAM = 6

# Bounds under which an id set is broadcast to every task: rows and total characters.
BROADCAST_MAX_IDS = 1_000_000
BROADCAST_MAX_CHARS = 64 * 1024 * 1024


def listed_ids(ids: DataFrame, column: str = "site_id") -> DataFrame:
    """Non-null, non-blank ids as a one-column ``site_id`` DataFrame, repeats kept.

    Semi and anti joins take these: an aggregate on that side would keep Spark from splitting a hot key.
    """
    col = F.col(column)
    return ids.select(col.alias("site_id")).filter(col.isNotNull() & (F.trim(col) != F.lit("")))


def clean_ids(ids: DataFrame, column: str = "site_id") -> DataFrame:
    """The distinct :func:`listed_ids`."""
    return listed_ids(ids, column).distinct()


@dataclass(frozen=True)
class IdStats:
    """Size of an id set: distinct lengths, row count and total characters."""

    lengths: list[int]
    count: int
    chars: int

    @property
    def broadcastable(self) -> bool:
        return self.count <= BROADCAST_MAX_IDS and self.chars <= BROADCAST_MAX_CHARS


def id_stats(ids: DataFrame) -> IdStats:
    """Measure an id set in one aggregate that returns one row.

    The set of lengths has at most one entry per possible string length of an id column, so
    the row is bounded by the column width (ids are at most 99 characters), whatever the count.
    """
    row = ids.agg(
        F.collect_set(F.length("site_id")).alias("lengths"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum(F.length("site_id")), F.lit(0)).alias("chars"),
    ).collect()[0]
    return IdStats(sorted(v for v in row["lengths"] if v and v > 0), row["n"], row["chars"])


def _id_side(listed: DataFrame, stats: IdStats) -> DataFrame:
    """The id side of a piece join: broadcast when its measured size is bounded, else sort-merge."""
    return F.broadcast(listed) if stats.broadcastable else listed.hint("merge")


def _start_positions(realms: DataFrame, mode: str) -> DataFrame:
    """``realms`` with one row per position ``_s`` (1-based) where an id may begin.

    Built from ``explode(sequence(...))`` and plain column expressions, all of which run in
    generated code; a start follows ``/site/`` (prefix), any ``/`` (segment) or is any position.
    """
    rid = F.col("realm_id")
    n = F.length(rid)
    if mode == "prefix":
        return realms.filter(rid.startswith(SITE_REALM_PREFIX)).withColumn(
            "_s", F.lit(len(SITE_REALM_PREFIX) + 1)
        )
    if mode == "segment":
        # sequence(a, b) counts down when b < a, so realm ids shorter than 2 are filtered out first.
        return (
            realms.filter(n >= 2)
            .select("*", F.explode(F.sequence(F.lit(2), n)).alias("_s"))
            .filter(F.expr("substring(realm_id, _s - 1, 1)") == F.lit("/"))
        )
    if mode == "contains":
        return realms.filter(n >= 1).select("*", F.explode(F.sequence(F.lit(1), n)).alias("_s"))
    raise ValueError(f"unknown match mode {mode!r}")


def _expansion_partitions(realms: DataFrame) -> int:
    """Tasks for the ``contains`` expansion: the session's shuffle partition count.

    Under ``contains`` each realm row expands into one row per character before the start
    filter, so realm rows are hash-spread by realm_key over that many tasks whatever the file
    layout (one small file is one task).  The other rules expand a row a few times only.
    The explicit count keeps AQE from coalescing the tiny realm shuffle back into one task,
    and the realm_key partitioning also serves the final deduplication.
    """
    return int(realms.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _cut(starts: DataFrame, lengths: list[int]) -> DataFrame:
    """``(realm_key, realm_id, site_id)``: the piece of each length at each start that fits."""
    sized = starts.select("realm_key", "realm_id", "_s", F.explode(F.array(*[F.lit(v) for v in lengths])).alias("_l"))
    return sized.filter(F.col("_s") + F.col("_l") - 1 <= F.length("realm_id")).select(
        "realm_key", "realm_id", F.expr("substring(realm_id, _s, _l)").alias("site_id")
    )


def _pieces(realms: DataFrame, mode: str, stats: IdStats, listed: DataFrame, gram: int = GRAM) -> DataFrame:
    """``(realm_key, realm_id, site_id)``: each substring that an id could equal.

    A piece cut short by the end of the realm id is dropped.  The same piece can occur at two
    starts of one realm; the caller deduplicates the (much smaller) join result.

    Under ``contains`` a realm has a start at every position.  For ids of at least ``gram``
    characters, a start is kept only when the ``gram`` characters there equal the beginning
    of some id (a semi join against the distinct id beginnings), and pieces are cut at the
    kept starts only.  That removes almost every start before the expansion by id length; the
    final equi-join still compares whole ids, so the result is exact.  Shorter ids are cut at
    every start.
    """
    lengths = stats.lengths
    if not lengths:
        return realms.select("realm_key", "realm_id", F.lit(None).cast("string").alias("site_id")).limit(0)
    narrow = realms.select("realm_key", "realm_id")
    if mode == "contains":
        narrow = narrow.repartition(_expansion_partitions(realms), "realm_key")
    starts = _start_positions(narrow, mode)
    if mode != "contains" or gram < 1:
        return _cut(starts, lengths)
    short = [v for v in lengths if v < gram]
    long = [v for v in lengths if v >= gram]
    parts = []
    if short:
        parts.append(_cut(starts, short))
    if long:
        beginnings = (
            listed.filter(F.length("site_id") >= gram)
            .select(F.substring("site_id", 1, gram).alias("_g"))
            .distinct()
        )
        kept = (
            starts.filter(F.col("_s") + gram - 1 <= F.length("realm_id"))
            .withColumn("_g", F.expr(f"substring(realm_id, _s, {gram})"))
            .join(_id_side(beginnings, stats), "_g", "left_semi")
        )
        parts.append(_cut(kept, long))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def _segments(realm_id: Column, mode: str) -> Column:
    """Whole path segments of ``realm_id`` that an id must equal under ``whole_segment``."""
    if mode == "prefix":
        after = F.element_at(F.split(realm_id, "/"), 3)
        return F.when(realm_id.startswith(SITE_REALM_PREFIX), F.array(after)).otherwise(F.array().cast("array<string>"))
    segments = F.split(realm_id, "/")
    if mode == "segment":
        # Segments that follow a '/': every piece but the first.
        segments = F.slice(segments, 2, F.greatest(F.size(segments) - 1, F.lit(0)))
    return F.array_distinct(F.filter(segments, lambda s: s != F.lit("")))


def match_realms(realms: DataFrame, ids: DataFrame, mode: str = "contains", whole_segment: bool = False,
                 gram: int = GRAM) -> DataFrame:
    """Distinct ``(site_id, realm_key, realm_id)`` pairs where the realm matches the id.

    ``ids`` needs a ``site_id`` column; NULL and blank ids are ignored and repeats count once.
    A realm appears once per id it matches.
    """
    if mode not in MODES:
        raise ValueError(f"unknown match mode {mode!r}; expected one of {MODES}")
    listed = clean_ids(ids)
    realm_cols = realms.select("realm_key", "realm_id")
    if mode == "exact":
        keyed = listed.withColumn("realm_id", F.concat(F.lit(SITE_REALM_PREFIX), F.col("site_id")))
        return keyed.join(realm_cols, "realm_id").select("site_id", "realm_key", "realm_id")
    stats = id_stats(listed)
    if whole_segment:
        exploded = realm_cols.select("realm_key", "realm_id", F.explode(_segments(F.col("realm_id"), mode)).alias("site_id"))
        return exploded.join(_id_side(listed, stats), "site_id").select("site_id", "realm_key", "realm_id")
    pieces = _pieces(realm_cols, mode, stats, listed, gram)
    return pieces.join(_id_side(listed, stats), "site_id").select("site_id", "realm_key", "realm_id").distinct()


def matched_realm_keys(pairs: DataFrame) -> DataFrame:
    """The distinct realm keys of a pairing, each once however many ids matched it."""
    return pairs.select("realm_key").distinct()
