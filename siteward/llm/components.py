"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteward.llm.common import settled

MAX_ROUNDS = 60


def _star(edges: DataFrame, large: bool) -> DataFrame:
    """Point each node's larger (or not larger) neighbours at the smallest node it sees."""
    if large:
        edges = edges.unionAll(edges.select(F.col("hub").alias("node"), F.col("node").alias("hub")))
    least = settled(edges.groupBy("node").agg(F.min("hub").alias("least")), "component-hubs")
    least = least.select(F.col("node").alias("at"), F.least("node", "least").alias("least"))
    near = edges.join(least, F.col("node") == F.col("at"))
    if large:
        out = near.where(F.col("hub") > F.col("node")).select(F.col("hub").alias("node"), F.col("least").alias("hub"))
    else:
        out = near.where(F.col("hub") != F.col("least")).select(F.col("hub").alias("node"), F.col("least").alias("hub"))
        out = out.unionAll(least.select(F.col("at").alias("node"), F.col("least").alias("hub")))
    return out.where("node <> hub").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, hub): every linked node, except the smallest of its component, with that smallest node.

    ``edges`` has two columns of comparable ids.  Large-star and small-star rounds alternate until
    every component is a star; neither ever makes more edges than there are.  Each round is
    written to the shared work folder.  NULL ids and loops link nothing.
    """
    a, b = edges.columns
    current = settled(
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(F.greatest(a, b).alias("node"), F.least(a, b).alias("hub"))
        .distinct(),
        "component-edges",
    )
    before = None
    for _ in range(MAX_ROUNDS):
        state = current.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "hub").cast("decimal(38,0)"))
        ).first()
        if state == before:
            return current
        before = state
        current = settled(_star(settled(_star(current, large=True), "component-edges"), large=False), "component-edges")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")
