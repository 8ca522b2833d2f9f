"""Where two large tables differ, without joining or shuffling the parts in which they are equal.

Both tables are cut into ranges of a key.  A range's digest adds up a hash of each row, in whatever order the rows come;
one table's rows count with their sign turned, so the digest is zero where the tables hold the same rows, repeated rows
included.  Only one number for each range and task is shuffled.  Ranges with another digest are cut into single keys,
and only the rows of keys that still differ are compared.  Hashes have 64 bits, so a range that differs passes for equal
about once in 10^19 times.

Each step reads only the spans of keys that the one before left open, which Parquet files sorted by the key, or written
in its order, answer from few row groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Keys in a range of the first step.
RANGE = 1024
# Spans of keys that a scan is limited to; more differing ranges share a span with their neighbours.
SPANS = 64


def _differing_parts(rows: DataFrame, part: Column, key: str, columns: list[str]) -> DataFrame:
    """``(part, first, last)``: the parts whose digest isn't zero, with their smallest and largest key."""
    # A NULL leaves a hash as it was, so the hash also covers which columns are NULL.
    row = F.xxhash64(*columns, *(F.isnull(c) for c in columns)).cast("decimal(38,0)")
    return (
        rows.groupBy(part.alias("part"))
        .agg(F.sum(row * F.col("_sign")).alias("digest"), F.min(key).alias("first"), F.max(key).alias("last"))
        .where("digest <> 0").drop("digest")
    )


def _in_open_spans(parts: DataFrame, key: str) -> Column:
    """A condition that every key of ``parts`` meets, made of some ``SPANS`` spans at most; NULL keys always meet it."""
    low, high = parts.agg(F.min("first"), F.max("last")).first()
    condition = F.col(key).isNull()
    if low is not None:
        size = (high - low) // SPANS + 1
        spans = parts.where("first IS NOT NULL").groupBy(F.floor(F.col("first") / size)).agg(
            F.min("first").alias("first"), F.max("last").alias("last")
        )
        for span in spans.collect():
            condition = condition | F.col(key).between(span.first, span.last)
    return condition


def differing_rows(before: DataFrame, after: DataFrame, key: str, work: str, width: int = RANGE) -> DataFrame:
    """The tables' columns and ``n_before``, ``n_after``: every row of which they hold different numbers of copies.

    Both tables have the same columns; ``key`` is a whole number.  NULL equals NULL.  ``work`` is a new folder for the
    keys found to differ.
    """
    columns = before.columns

    def both(condition: Column) -> DataFrame:
        sides = [side.where(condition).select(*columns, F.lit(sign).alias("_sign")) for side, sign in ((before, 1), (after, -1))]
        return sides[0].unionByName(sides[1])

    rows = both(F.lit(True))
    for step, part in (("ranges", F.expr(f"`{key}` div {width}")), ("keys", F.col(key))):
        path = f"{work}/{step}"
        _differing_parts(rows, part, key, columns).write.parquet(path)
        parts = before.sparkSession.read.parquet(path)
        rows = both(_in_open_spans(parts, key))
        rows = rows.join(parts.select("part"), part.eqNullSafe(F.col("part")), "left_semi")
    return rows.groupBy(*columns).agg(
        F.count_if(F.col("_sign") == 1).alias("n_before"), F.count_if(F.col("_sign") == -1).alias("n_after")
    ).where("n_before <> n_after")
