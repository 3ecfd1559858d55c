"""Detect first-seen keys using keyed state, at a cost proportional to the batch size rather than the history.

A streaming aggregation pre-aggregates each task's rows by key before the shuffle, then looks up only those keys in the
state store. In update mode it emits their cumulative counts. A key is new if and only if its cumulative count does not
exceed its count in the current batch, which is independent of processing time and arrival order. The full rows are
multiplexed with the counts and never enter the state store or a Python worker.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    first,
    isnotnull,
    struct,
    window,
)

from gatehouse.streaming.runner import StreamOptions


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union streams so that they share micro-batches. Each row populates the struct column named after its stream."""
    struct_streams = (
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        struct_streams,
    )


def demultiplex_batch(batch_df: DataFrame) -> list[DataFrame]:
    """Split a multiplexed micro-batch into one DataFrame per stream, in the order the streams were passed."""
    return [
        batch_df.filter(isnotnull(name)).select(f"{name}.*")
        for name in batch_df.columns
    ]


def shuffle_for_reuse(stream: DataFrame) -> DataFrame:
    """Add a shuffle after expensive work, so that query branches using the same columns can reuse the exchange."""
    return stream.repartition(
        int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def count_occurrences(
    stream: DataFrame, row_id: str, options: StreamOptions
) -> DataFrame:
    """Return the cumulative count of each id in a micro-batch as ``sightings``.

    With ``remember_days``, ids are counted in two overlapping sliding windows of arrival time, the older of which
    reaches back at least that many days. Spark evicts a window's state once the watermark passes its end.
    """
    ids_df = stream.select(row_id)
    group_keys = [col(row_id)]
    if (days := options.remember_days) is not None:
        ids_df = ids_df.withColumn("arrived_at", current_timestamp()).withWatermark(
            "arrived_at", "1 day"
        )
        group_keys.append(window("arrived_at", f"{2 * days} days", f"{days} days"))
    return (
        ids_df.groupBy(*group_keys)
        .agg(count("*").alias("sightings"))
        .select(row_id, "sightings")
    )


def select_first_seen_rows(
    batch_df: DataFrame, counts_df: DataFrame, row_id: str
) -> DataFrame:
    """Return one row for each id not seen in an earlier batch. Duplicates are combined map-side, before the shuffle."""
    return (
        batch_df.select(row_id, struct("*").alias("row"))
        .unionByName(counts_df, allowMissingColumns=True)
        .groupBy(row_id)
        .agg(
            first("row", ignorenulls=True).alias("row"),
            (count("row") == F.max("sightings")).alias("is_new"),
        )
        .filter("is_new")
        .select("row.*")
    )
