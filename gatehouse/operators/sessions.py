"""Sessionise events by inactivity gap."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from gatehouse.functions.times import to_period_index, shift_timestamp


def merge_spans(
    spans_df: DataFrame, keys: Sequence[str], gap: timedelta, **aggregates: Column
) -> DataFrame:
    """Merge each key's intervals (``started_at`` to ``ended_at``) into sessions if they are at most ``gap`` apart.

    A single event is a zero-length interval. Each of ``aggregates`` must be valid when reapplied
    to its own output, such as ``calls=sum("calls")``, so that partial results can be merged.

    Intervals that start in the same ``gap``-sized time bucket always share a session and are pre-aggregated.
    The window therefore processes one row per bucket, regardless of how many events a key has.
    """
    agg_exprs = [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    ]
    window = Window.partitionBy(*keys).orderBy("started_at")
    session_expiry = F.max(shift_timestamp("ended_at", gap)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.groupBy(*keys, to_period_index("started_at", gap).alias("_period"))
        .agg(*agg_exprs)
        .withColumn("_breaks", col("started_at") > session_expiry)
        .withColumn("_session", count_if("_breaks").over(window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )
