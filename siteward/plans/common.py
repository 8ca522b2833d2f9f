"""What every workflow returns: the counts it reports and where it wrote its tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class WorkflowResult:
    """``counts`` is an ``(output, n)`` DataFrame; ``paths`` names each table the run wrote."""

    counts: DataFrame
    paths: dict[str, str] = field(default_factory=dict)


def count_row(name: str, df: DataFrame) -> DataFrame:
    """One ``(output, n)`` row with the row count of ``df``."""
    return df.agg(F.count(F.lit(1)).cast("bigint").alias("n")).select(F.lit(name).alias("output"), "n")


def difference_row(name: str, larger: DataFrame, smaller: DataFrame) -> DataFrame:
    """One ``(output, n)`` row with ``count(larger) - count(smaller)``."""
    signed = larger.select(F.lit(1).alias("_s")).unionByName(smaller.select(F.lit(-1).alias("_s")))
    return signed.agg(F.coalesce(F.sum("_s"), F.lit(0)).cast("bigint").alias("n")).select(
        F.lit(name).alias("output"), "n"
    )


def stack_counts(rows: list[DataFrame]) -> DataFrame:
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out
