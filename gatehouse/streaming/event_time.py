"""Watermarking and end-of-log handling for logs that arrive in ``logged_at`` order."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit
from pyspark.sql.streaming import DataStreamWriter

from gatehouse.functions.times import format_interval, logged_late
from gatehouse.sources.storage import exists
from gatehouse.streaming.runner import (
    StreamOptions,
    run_queries,
    deduplicate_within_partitions,
)

_SENTINEL_TIMESTAMP = datetime(9000, 1, 1, tzinfo=timezone.utc)
# Spark drops rows exactly at the watermark, but those rows are still on time.
_WATERMARK_MARGIN = timedelta(seconds=1)


def filter_late_rows(
    stream_df: DataFrame, id_col: str, allowed_lateness: timedelta, output_dir: str
) -> DataFrame:
    """Keep rows logged within ``allowed_lateness`` of their ``ts``, with a watermark that drops none of them.

    Spark uses the minimum of a query's watermarks, so a second watermark on ``logged_at``
    prevents a future-dated row from closing windows early. The end-of-log sentinel row advances
    both watermarks and is never emitted, because no watermark moves past it.
    """
    sentinel_df = stream_df.sparkSession.readStream.schema(stream_df.schema).parquet(
        f"{output_dir}/end_of_log/*.parquet"
    )
    delay = format_interval(allowed_lateness + _WATERMARK_MARGIN)
    on_time_df = (
        deduplicate_within_partitions(
            stream_df.filter(~logged_late(allowed_lateness)), id_col
        )
        .unionByName(sentinel_df)
        .withWatermark("ts", delay)
    )
    log_time_df = (
        stream_df.unionByName(sentinel_df)
        .withColumn("ts", col("logged_at"))
        .withWatermark("ts", delay)
    )
    return on_time_df.unionByName(log_time_df.filter(isnull("ts")))


def validate_close_option(options: StreamOptions, close: bool) -> None:
    """Raise ``ValueError`` if ``close`` is set for a job that polls continuously."""
    if close and options.poll_seconds is not None:
        raise ValueError("A job that keeps polling cannot also close its log.")


def run_and_finalize(
    spark: SparkSession,
    output_dir: str,
    options: StreamOptions,
    close: bool,
    **writers: DataStreamWriter,
) -> None:
    """Run queries built on ``filter_late_rows``. With ``close``, mark the log complete and flush all open windows.

    Closing is irreversible: rows that arrive afterwards are behind the watermark.
    """
    validate_close_option(options, close)
    if not close or options.files_per_batch is not None:
        run_queries(spark, output_dir, options, **writers)
    if close:
        if not exists(spark, f"{output_dir}/end_of_log/_SUCCESS"):
            _build_sentinel_row(spark).write.mode("append").parquet(
                f"{output_dir}/end_of_log"
            )
        run_queries(spark, output_dir, options, **writers)


def _build_sentinel_row(spark: SparkSession) -> DataFrame:
    """Build a single row with far-future timestamps that marks the end of the log."""
    sentinel_ts = lit(_SENTINEL_TIMESTAMP)
    return spark.range(1, numPartitions=1).select(
        sentinel_ts.alias("ts"), sentinel_ts.alias("logged_at")
    )
