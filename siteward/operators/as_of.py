"""As-of joins: for each row, the latest earlier event of the same key.

Both sides are merged into one ordered sequence and the latest event is carried forward, so no row is ever paired with
all events of its key.  A key is cut into spans of time: within a span the events are carried in order, and the last
event before it comes from a summary with one row for each span.  A key with very many rows is thus spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPAN = "day"


def latest_event(rows: DataFrame, events: DataFrame, key: str, time: str, tie: str, equal: bool = True,
                 span: str = SPAN) -> DataFrame:
    """``rows`` with ``event``: a struct of the latest row of ``events`` with the same key, or NULL.

    Both sides have the columns ``key`` and ``time``.  ``tie`` orders events of one time; rows without that column
    stand after all of these.  ``equal`` tells whether an event at a row's own place counts.  Rows and events
    with a NULL key or time match nothing.
    """
    def place(frame: DataFrame, side: int) -> Column:
        ties = F.col(tie) if tie in frame.columns else F.lit(None).cast(events.schema[tie].dataType)
        return F.struct(F.col(time).alias("time"), F.lit(tie not in frame.columns).alias("last"), ties.alias("tie"),
                        F.lit(side).alias("side"))

    def keyed(frame: DataFrame, side: int, name: str) -> DataFrame:
        return frame.select(F.col(key).alias("_key"), F.date_trunc(span, time).alias("_span"),
                            place(frame, side).alias("_place"), F.struct(*frame.columns).alias(name))

    usable = events.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    merged = keyed(rows, 1 if equal else -1, "_row").unionByName(keyed(usable, 0, "_event"), allowMissingColumns=True)
    so_far = Window.partitionBy("_key", "_span").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    carried = merged.withColumn("_latest", F.last("_event", ignorenulls=True).over(so_far)).where("_row IS NOT NULL")
    # One row for each key and span with its last event, which is carried to the spans after it.
    spans = merged.groupBy("_key", "_span").agg(
        F.max(F.when(F.col("_event").isNotNull(), F.struct("_place", "_event")))["_event"].alias("_last")
    )
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    before = spans.select("_key", "_span", F.last("_last", ignorenulls=True).over(earlier).alias("_before"))
    return carried.join(before, ["_key", "_span"], "left").select(
        "_row.*", F.coalesce("_latest", "_before").alias("event")
    )
