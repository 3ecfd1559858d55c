"""Streaming jobs for provider monitoring: exchanges, metrics, alarms and incidents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, isnotnull, lit

from gatehouse.functions.numbers import safe_divide
from gatehouse.functions.times import HOUR, MINUTE, format_interval
from gatehouse.operators.metrics import extract_measurements
from gatehouse.operators.sessions import merge_spans
from gatehouse.records.exchange import provider, is_provider_failure
from gatehouse.sources.sinks import read_output_table
from gatehouse.sources.tables import read_stream
from gatehouse.sources.versioned import VersionedTable
from gatehouse.streaming.event_time import (
    validate_close_option,
    filter_late_rows,
    run_and_finalize,
)
from gatehouse.streaming.pairing import StreamingExchangeJoiner
from gatehouse.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    build_append_writer,
    for_each_batch,
    run_queries,
    without_copies,
)

EXCHANGE_LATENESS = HOUR
ALARM_LATENESS = 10 * MINUTE
INCIDENT_GAP = 15 * MINUTE

_METRICS_SCHEMA = """
    window_start timestamp, operation string, replies bigint, errors bigint, mean_ns double, max_ns bigint"""
_INCIDENTS_SCHEMA = (
    "alert string, started_at timestamp, last_at timestamp, alerts bigint"
)


def stream_exchanges(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    close: bool = False,
) -> DataFrame:
    """Join the call and reply streams, appending each call once to ``exchanges``, as a timeout if it has no valid reply.

    A call is emitted and evicted from state once no on-time reply can change it. The cost of a batch depends on its
    input and the calls it finalises, not on the number of pending calls. Rows logged over an hour late go to
    ``too_late``, as do out-of-order rows that are behind the watermark. ``close`` marks both logs complete, which
    flushes the remaining calls.
    """
    validate_close_option(options, close)
    joiner = StreamingExchangeJoiner(spark, output_dir, EXCHANGE_LATENESS)
    multiplexed_df = joiner.arrivals(
        read_stream(spark, input_dir, "provider_calls", options.files_per_batch),
        read_stream(spark, input_dir, "provider_replies", options.files_per_batch),
    )
    run_queries(
        spark,
        output_dir,
        options,
        exchanges=for_each_batch(multiplexed_df, joiner.advance),
    )
    if close:
        joiner.close()
    return joiner.settled()


def stream_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    window_minutes: int = 5,
    slide_minutes: int | None = None,
) -> DataFrame:
    """Maintain the ``metrics`` table of reply counts, error counts and latency per operation and window.

    There is no watermark, so a late reply always updates its window. Each batch upserts only the
    affected windows. Windows are tumbling unless ``slide_minutes`` is given.
    """
    table = VersionedTable(
        spark, f"{output_dir}/metrics", _METRICS_SCHEMA, ("window_start", "operation")
    )
    window = F.window(
        "ts", f"{window_minutes} minutes", f"{slide_minutes or window_minutes} minutes"
    )
    metrics_df = (
        extract_measurements(
            read_stream(spark, input_dir, "provider_replies", options.files_per_batch)
        )
        .select("reply_id", "ts", "operation", "alert", "elapsed_ns")
        .transform(without_copies, "reply_id", options)
        .groupBy(window["start"].alias("window_start"), "operation")
        .agg(
            count("*").alias("replies"),
            count("alert").alias("errors"),
            avg("elapsed_ns").alias("mean_ns"),
            F.max("elapsed_ns").alias("max_ns"),
        )
    )
    run_queries(
        spark,
        output_dir,
        options,
        metrics=for_each_batch(metrics_df, table.upsert).outputMode("update"),
    )
    return table.read()


def stream_error_alarms(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    close: bool = False,
) -> DataFrame:
    """Append to ``alarms`` when a provider has at least two failures and a failure rate of 20% or more in a window.

    Windows are one hour long and slide every 15 minutes. An alarm is emitted once, when its window is final. Replies
    logged over ten minutes late are ignored. ``close`` marks the log complete, which finalises the remaining windows.
    """
    replies_df = read_stream(
        spark, input_dir, "provider_replies", options.files_per_batch
    ).select("reply_id", "ts", "logged_at", "operation", "upstream_status")
    sliding_window = F.window("ts", format_interval(HOUR), format_interval(15 * MINUTE))
    alarms_df = (
        filter_late_rows(replies_df, "reply_id", ALARM_LATENESS, output_dir)
        .dropDuplicates(["reply_id", "ts"])
        .groupBy(sliding_window, provider().alias("provider"))
        .agg(
            count("*").alias("replies"),
            count_if(is_provider_failure()).alias("failures"),
        )
        .filter((col("failures") >= 2) & (col("failures") * 5 >= col("replies")))
        .select(
            col("window.start").alias("window_start"), "provider", "replies", "failures"
        )
        .withColumn("failure_rate", safe_divide("failures", "replies"))
    )
    run_and_finalize(
        spark,
        output_dir,
        options,
        close,
        alarms=build_append_writer(alarms_df, f"{output_dir}/alarms"),
    )
    return read_output_table(spark, f"{output_dir}/alarms", alarms_df.schema)


def stream_alert_incidents(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    *,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Sessionise pager alerts into ``incidents``, so that each outage pages only once.

    Alerts of the same type form one incident until there is a gap of over 15 minutes. Each batch is merged
    with the stored incidents, so a late alert can extend an incident or merge two. The table stays small:
    each alert type has fewer than a hundred incidents a day, regardless of alert volume.
    """
    table = VersionedTable(
        spark, f"{output_dir}/incidents", _INCIDENTS_SCHEMA, ("alert", "started_at")
    )

    def merge_incidents(batch_df: DataFrame, batch_id: int) -> None:
        spans_df = (
            table.read()
            .withColumnRenamed("last_at", "ended_at")
            .union(batch_df.select("alert", "ts", "ts", lit(1)))
        )
        incidents_df = merge_spans(
            spans_df, ["alert"], INCIDENT_GAP, alerts=F.sum("alerts")
        )
        table.replace(incidents_df.withColumnRenamed("ended_at", "last_at"), batch_id)

    alerts_df = (
        extract_measurements(
            read_stream(spark, input_dir, "provider_replies", options.files_per_batch)
        )
        .filter(isnotnull("alert"))
        .select("reply_id", "ts", "alert")
        .transform(without_copies, "reply_id", options)
    )
    run_queries(
        spark, output_dir, options, incidents=for_each_batch(alerts_df, merge_incidents)
    )
    return table.read()
