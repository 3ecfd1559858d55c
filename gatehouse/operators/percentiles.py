"""Compute exact percentiles without sorting or collecting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
)

from gatehouse.operators.skew import lookup_join
from gatehouse.sources.storage import stage

# Each bucket has a relative width of 0.024%, so all 64-bit integers fit into 180,000 buckets.
_BUCKETS_PER_LOG_UNIT = 4096


def exact_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute per-group summary statistics for a non-negative integer column, ignoring nulls.

    Returns the keys, ``count``, ``min``, ``mean``, ``max`` and one column per entry in ``percents``.
    Percentiles use the nearest-rank method: the smallest value with at least that percentage of
    the values at or below it.

    The first pass builds a log-scale histogram and finds the bucket containing each target rank.
    The second pass counts the rows per distinct value in those buckets only.
    """
    bucket = floor(log1p(column) * _BUCKETS_PER_LOG_UNIT)
    bucketed_df = df.filter(isnotnull(column)).select(
        struct(*keys).alias("key"), bucket.alias("bucket"), column
    )
    targets_df = stage(_target_buckets(bucketed_df, column, set(percents.values())))
    candidates_df = (
        lookup_join(
            bucketed_df,
            targets_df.select("key", "bucket"),
            ["key", "bucket"],
            "left_semi",
        )
        .groupBy("key", "bucket", column)
        .agg(F.count("*").alias("rows"))
        .withColumn(
            "reached",
            F.sum("rows").over(Window.partitionBy("key", "bucket").orderBy(column)),
        )
    )
    agg_exprs = (
        F.min(when(col("percent") == pct, col(column))).alias(name)
        for name, pct in percents.items()
    )
    return (
        candidates_df.join(targets_df, ["key", "bucket"])
        .filter(col("reached") >= col("rank_in_bucket"))
        .groupBy("key", "count", "min", "mean", "max")
        .agg(*agg_exprs)
        .select("key.*", "count", "min", "mean", "max", *percents)
    )


def _target_buckets(
    bucketed_df: DataFrame, column: str, percents: set[int]
) -> DataFrame:
    """Return the bucket and in-bucket rank for each group and percentile, with the group's summary statistics."""
    key_window = Window.partitionBy("key")
    histogram_df = bucketed_df.groupBy("key", "bucket").agg(
        F.count("*").alias("rows"),
        F.min(column).alias("low"),
        F.max(column).alias("high"),
        F.sum(col(column).cast("double")).alias("total"),
    )
    cumulative_df = histogram_df.select(
        "key",
        "bucket",
        "rows",
        (F.sum("rows").over(key_window.orderBy("bucket")) - col("rows")).alias("below"),
        F.sum("rows").over(key_window).alias("count"),
        F.min("low").over(key_window).alias("min"),
        (F.sum("total").over(key_window) / F.sum("rows").over(key_window)).alias(
            "mean"
        ),
        F.max("high").over(key_window).alias("max"),
    )
    return (
        cumulative_df.withColumn("percent", explode(lit(sorted(percents))))
        .withColumn(
            "rank_in_bucket",
            _percentile_rank(col("count"), col("percent")) - col("below"),
        )
        .filter(col("rank_in_bucket").between(1, col("rows")))
    )


def _percentile_rank(count: Column, percent: Column) -> Column:
    """Return the ceiling of ``count * percent / 100`` using integer arithmetic, with a minimum of 1."""
    return greatest(call_function("div", count * percent + 99, lit(100)), lit(1))
