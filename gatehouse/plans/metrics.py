"""Provider metrics: error counts, latency statistics and top-N rankings."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    regr_intercept,
    regr_r2,
    regr_slope,
    row_number,
    substring,
    unix_date,
    when,
    xxhash64,
    zeroifnull,
)

from gatehouse.functions.durations import DURATION_PATTERN, duration_nanos
from gatehouse.functions.nino import mask
from gatehouse.functions.text import clean
from gatehouse.functions.times import DAY, start_of_day, utc_day
from gatehouse.operators import metrics
from gatehouse.operators.metrics import ALL, PERCENTILES
from gatehouse.operators.privacy import correlation_ids
from gatehouse.operators.skew import lookup_join
from gatehouse.plans.inputs import deduplicate_replies
from gatehouse.records.exchange import (
    OPERATIONS,
    reply_error_text,
    is_error_reply,
    is_operation,
    reply_latency_ns,
)
from gatehouse.sources.sinks import (
    resolve_output_dir,
    overwrite_partitions,
    run_writes_concurrently,
)
from gatehouse.sources.storage import checkpoint_df, stage
from gatehouse.sources.tables import read_table

_FEATURE_TIMING_PATTERN = rf"Feature ([A-Za-z0-9-]+) \(enabled: (true|false)\) executed in ({DURATION_PATTERN})\z"

# 2^14 registers give a standard error of 0.8% and take 8 KB.
_HLL_PRECISION = 14


def _read_measurements(spark: SparkSession, input_dir: str) -> DataFrame:
    return metrics.extract_measurements(
        read_table(spark, input_dir, "provider_replies")
    )


def _read_timed_replies(
    spark: SparkSession, input_dir: str, *columns: Column | str
) -> DataFrame:
    """Read deduplicated replies with a non-negative ``elapsed_ns``, including failures."""
    timed_replies = read_table(spark, input_dir, "provider_replies").filter(
        col("elapsed_ns") >= 0
    )
    return deduplicate_replies(timed_replies, "operation", "elapsed_ns", *columns)


def count_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the four error counters and reply totals by operation and upstream status, with subtotals."""
    upstream = coalesce(col("upstream_status").cast("string"), lit("none"))
    replies = deduplicate_replies(
        _read_measurements(spark, input_dir),
        "operation",
        upstream.alias("upstream"),
        "alert",
    )
    return metrics.count_errors(replies, by=["operation", "upstream"])


def summarize_alerts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the count and the first and last firing times of each of the seven pager alerts."""
    alerts = _read_measurements(spark, input_dir).filter(isnotnull("alert"))
    return metrics.summarize_alerts(deduplicate_replies(alerts, "alert", "nino", "ts"))


def summarize_latency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute exact latency statistics per operation, including failed calls, with human-readable durations."""
    return metrics.summarize_latency(
        _read_timed_replies(spark, input_dir), ["operation"], exact=True
    )


def approx_latency_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate latency percentiles per operation in a single pass, both daily and overall (period ``all``)."""
    timed_replies = _read_timed_replies(spark, input_dir, utc_day("ts").alias("day"))
    with_period = timed_replies.withColumn(
        "period", explode(array(col("day").cast("string"), lit(ALL)))
    )
    return metrics.summarize_latency(with_period, ["operation", "period"]).select(
        "operation", "period", "timed", *PERCENTILES
    )


def approx_active_people(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate daily and rolling 7-day distinct NINO counts, per operation and overall (operation ``all``).

    Builds one HyperLogLog sketch per day and operation, then unions the sketches for the overall and 7-day counts.
    """
    calls = (
        read_table(spark, input_dir, "provider_calls")
        .filter(is_operation(*OPERATIONS) & isnotnull("nino"))
        # Hash the NINO first, because the sketch ignores empty strings.
        .select(
            "request_id",
            utc_day("ts").alias("day"),
            "operation",
            xxhash64("nino").alias("person"),
        )
        .distinct()
    )
    daily_sketches = (
        calls.groupBy("day", "operation")
        .agg(
            count("*").alias("calls"),
            hll_sketch_agg("person", _HLL_PRECISION).alias("sketch"),
        )
        .withColumn("operation", explode(array("operation", lit(ALL))))
        .groupBy("day", "operation")
        .agg(F.sum("calls").alias("calls"), hll_union_agg("sketch").alias("sketch"))
    )
    window_7d = (
        Window.partitionBy("operation").orderBy(unix_date("day")).rangeBetween(-6, 0)
    )
    return daily_sketches.select(
        "day",
        "operation",
        "calls",
        hll_sketch_estimate("sketch").alias("people"),
        hll_sketch_estimate(hll_union_agg("sketch").over(window_7d)).alias("people_7d"),
    )


def heavy_hitter_ninos(
    spark: SparkSession, input_dir: str, *, one_in: int = 1000
) -> DataFrame:
    """Find NINOs that account for at least ``1 / one_in`` of provider calls, such as monitors and looping clients."""
    calls = read_table(spark, input_dir, "provider_calls").filter(isnotnull("nino"))
    call_counts = (
        calls.select("request_id", "nino")
        .distinct()
        .groupBy("nino")
        .agg(count("*").alias("calls"))
    )
    with_total = call_counts.withColumn(
        "total_calls", call_counts.agg(F.sum("calls")).scalar()
    )
    return with_total.filter(col("calls") * one_in >= col("total_calls"))


def feature_switch_timings(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate execution times from the service log by feature switch and enabled state."""
    feature, enabled, duration = (
        regexp_extract("message", _FEATURE_TIMING_PATTERN, group) for group in (1, 2, 3)
    )
    timings = (
        read_table(spark, input_dir, "service_logs")
        .filter(
            col("message").contains(") executed in ")
            & col("message").rlike(_FEATURE_TIMING_PATTERN)
        )
        .select(
            "log_id",
            "ts",
            feature.alias("feature"),
            (enabled == "true").alias("enabled"),
            duration.alias("duration"),
        )
        .distinct()
        .withColumn("nanos", duration_nanos(col("duration")))
    )
    return timings.groupBy("feature", "enabled").agg(
        count("*").alias("runs"),
        F.min("nanos").alias("min_ns"),
        avg("nanos").alias("mean_ns"),
        F.max("nanos").alias("max_ns"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def slowest_calls(spark: SparkSession, input_dir: str, *, top: int = 10) -> DataFrame:
    """Return the ``top`` slowest replies per day and operation, with correlation IDs for tracing."""
    timed_replies = _read_timed_replies(
        spark, input_dir, utc_day("ts").alias("day"), "request_id", "upstream_status"
    )
    rank_window = Window.partitionBy("day", "operation").orderBy(
        desc("elapsed_ns"), "reply_id"
    )
    slowest = stage(
        timed_replies.withColumn("place", row_number().over(rank_window)).filter(
            col("place") <= top
        )
    )
    matched_requests = lookup_join(
        read_table(spark, input_dir, "access_log"), slowest, ["request_id"], "left_semi"
    )
    return slowest.join(correlation_ids(matched_requests), "request_id", "left").select(
        "day",
        "operation",
        "place",
        "reply_id",
        "request_id",
        "elapsed_ns",
        "upstream_status",
        "correlation_id",
    )


def top_provider_errors(
    spark: SparkSession, input_dir: str, *, top: int = 10, signature_length: int = 120
) -> DataFrame:
    """Group provider error messages by redacted signature and return the ``top`` most frequent per operation."""
    signature = substring(
        clean(regexp_replace(mask(reply_error_text()), "[0-9]+", "#")),
        1,
        signature_length,
    )
    errors = read_table(spark, input_dir, "provider_replies").filter(is_error_reply())
    rank_window = Window.partitionBy("operation").orderBy(desc("replies"), "signature")
    return (
        deduplicate_replies(errors, "operation", "ts", signature.alias("signature"))
        .groupBy("operation", "signature")
        .agg(
            count("*").alias("replies"),
            F.max("ts").alias("last_ts"),
            F.min("reply_id").alias("example_reply_id"),
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top)
        .select(
            "operation", "place", "signature", "replies", "last_ts", "example_reply_id"
        )
    )


def fit_latency_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Fit a least-squares regression of latency on reply size (in thousands of characters) for each operation."""
    replies = read_table(spark, input_dir, "provider_replies")
    samples = deduplicate_replies(
        replies.filter(
            col("upstream_status").isin(200, 201) & reply_latency_ns().isNotNull()
        ),
        "operation",
        (zeroifnull(length("response_body")) / 1000).alias("size"),
        (col("elapsed_ns") / 1_000_000).alias("millis"),
    )
    # Compare min and max, because the floating-point variance of identical values may not be exactly zero.
    size_varies, latency_varies = (
        F.min(name) < F.max(name) for name in ("size", "millis")
    )
    return samples.groupBy("operation").agg(
        count("*").alias("replies"),
        when(size_varies, regr_intercept("millis", "size"))
        .otherwise(avg("millis"))
        .alias("base_ms"),
        when(size_varies, regr_slope("millis", "size")).alias("ms_per_thousand"),
        when(size_varies & latency_varies, regr_r2("millis", "size")).alias(
            "r_squared"
        ),
    )


def publish_service_metrics(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    days: Sequence[date] = (),
) -> DataFrame:
    """Write daily latency statistics and cumulative error counts to ``metrics``, and the counted errors to ``alerts``.

    Both tables are partitioned by day and contain no personal identifiers. Only the partitions for ``days``
    (default: all days in the input) are overwritten. Cumulative counts include all earlier days in the input.
    """
    base_dir = resolve_output_dir(spark, output_dir, "metrics")
    measurements, day_filter = _read_measurements(spark, input_dir), lit(True)
    if days:
        measurements, day_filter = measurements.filter(
            col("ts") < start_of_day(max(days) + DAY)
        ), col("day").isin(*days)
    replies = deduplicate_replies(
        measurements,
        "request_id",
        "ts",
        "operation",
        "upstream_status",
        "alert",
        "elapsed_ns",
    )
    replies = checkpoint_df(replies).withColumn("day", utc_day("ts"))
    cumulative_window = Window.partitionBy("operation").orderBy("day")
    daily_metrics = replies.groupBy("day", "operation").agg(
        count("*").alias("replies"),
        count("alert").alias("errors"),
        F.sum(count("alert")).over(cumulative_window).alias("errors_to_date"),
        count("elapsed_ns").alias("timed"),
        F.min("elapsed_ns").alias("min_ns"),
        avg("elapsed_ns").alias("mean_ns"),
        F.max("elapsed_ns").alias("max_ns"),
    )
    published_metrics, _ = run_writes_concurrently(
        spark,
        lambda: overwrite_partitions(
            daily_metrics.filter(day_filter), f"{base_dir}/metrics", ["day"]
        ),
        lambda: overwrite_partitions(
            replies.filter(day_filter & isnotnull("alert")),
            f"{base_dir}/alerts",
            ["day"],
        ),
    )
    return published_metrics
