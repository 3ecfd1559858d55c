"""Reliability reports: timeouts, outages, concurrency, retries, request traces and log delivery delays."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    when,
    zeroifnull,
)

from gatehouse.functions.numbers import safe_divide
from gatehouse.functions.times import (
    HOUR,
    MINUTE,
    logged_late,
    micros_between,
    to_period_index,
    get_period_start,
    utc_day,
)
from gatehouse.operators import exchanges as pairing
from gatehouse.operators.access import classify_access
from gatehouse.operators.ordered import count_overlaps, peak_overlap
from gatehouse.operators.outcomes import has_status
from gatehouse.operators.privacy import attach_correlation_id
from gatehouse.operators.sessions import merge_spans
from gatehouse.operators.skew import lookup_join
from gatehouse.plans.inputs import (
    deduplicate_replies,
    deduplicate_requests,
    read_exchanges,
)
from gatehouse.records.exchange import (
    CREATE,
    SUBMISSION_OPERATIONS,
    UPDATE_EMAIL,
    is_operation,
    provider,
    is_provider_failure,
    request_sort_key,
    reply_latency_ns,
)
from gatehouse.sources.sinks import resolve_output_dir, replace_table
from gatehouse.sources.storage import checkpoint_df
from gatehouse.sources.tables import read_table

OUTAGE_SLOT = 5 * MINUTE


def pair_exchanges(spark: SparkSession, input_dir: str) -> DataFrame:
    """Match each outgoing call to its first reply within the timeout and compute the wait time."""
    return read_exchanges(spark, input_dir).select(*pairing.EXCHANGE_COLUMNS)


def _read_submission_exchanges(spark: SparkSession, input_dir: str) -> DataFrame:
    calls = read_table(spark, input_dir, "provider_calls").filter(
        is_operation(*SUBMISSION_OPERATIONS)
    )
    return pairing.pair_exchanges(
        calls, read_table(spark, input_dir, "provider_replies")
    )


def retry_backlog(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite ``backlog`` with the account provider submissions that need to be retried.

    A submission needs a retry when the latest call for its NINO and operation timed out or hit a
    server error. Any other reply, including a rejection, clears it from the backlog.
    """
    key_columns = ["nino", "operation"]
    exchanges = _read_submission_exchanges(spark, input_dir).filter(isnotnull("nino"))
    attempts = checkpoint_df(
        exchanges.select(
            *key_columns, "ts", "request_id", is_provider_failure().alias("failed")
        )
    )
    last_settled = (
        attempts.filter(~col("failed"))
        .groupBy(*key_columns)
        .agg(F.max(request_sort_key()).alias("last_settled"))
    )
    backlog = (
        lookup_join(attempts.filter("failed"), last_settled, key_columns)
        .filter(isnull("last_settled") | (request_sort_key() > col("last_settled")))
        .groupBy(*key_columns)
        .agg(
            max_by("request_id", request_sort_key()).alias("request_id"),
            count("*").alias("failures"),
            F.min("ts").alias("failing_since"),
            F.max("ts").alias("last_ts"),
        )
    )
    return replace_table(
        backlog, f"{resolve_output_dir(spark, output_dir, 'retries')}/backlog"
    )


def late_confirmations(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find submissions that were reported to the caller as failed but later confirmed by the provider.

    The account was created or the email updated without the user knowing, so these calls need no retry.
    ``late_us`` is the time from the gateway reporting the failure to the first confirmation.
    """
    failed_calls = _read_submission_exchanges(spark, input_dir).filter(
        is_provider_failure()
    )
    is_confirmation = (is_operation(CREATE) & has_status(201)) | (
        is_operation(UPDATE_EMAIL) & has_status(200)
    )
    with_confirmation = pairing.attach_first_reply(
        failed_calls.select(
            "request_id", "operation", "nino", "state", col("settled_at").alias("ts")
        ),
        read_table(spark, input_dir, "provider_replies").filter(is_confirmation),
        fields=[],
        timeout=None,
    )
    return with_confirmation.filter(isnotnull("reply")).select(
        "request_id",
        "operation",
        "nino",
        "state",
        "reply.reply_id",
        micros_between("ts", "reply.ts").alias("late_us"),
    )


def provider_outages(
    spark: SparkSession, input_dir: str, *, min_failures: int = 3
) -> DataFrame:
    """Detect outages per provider, with their start and end times and the number of people affected.

    A five-minute slot is unhealthy when at least half of its replies failed. An outage is a run of
    unhealthy slots that ends only at a healthy slot; slots with no replies do not end it.
    """
    is_failure = is_provider_failure()
    replies = deduplicate_replies(
        read_table(spark, input_dir, "provider_replies"),
        provider().alias("provider"),
        to_period_index("ts", OUTAGE_SLOT).alias("slot"),
        is_failure.alias("failed"),
        when(is_failure, col("nino")).alias("person_hit"),
    )
    reply_counts = checkpoint_df(
        replies.groupBy("provider", "slot", "person_hit").agg(
            count("*").alias("replies"), count_if("failed").alias("failures")
        )
    )
    unhealthy_slots = (
        reply_counts.groupBy("provider", "slot")
        .agg((F.sum("failures") * 2 < F.sum("replies")).alias("healthy"))
        .withColumn(
            "outage",
            count_if("healthy").over(Window.partitionBy("provider").orderBy("slot")),
        )
        .filter(~col("healthy"))
    )
    return (
        lookup_join(reply_counts, unhealthy_slots, ["provider", "slot"], "inner")
        .groupBy("provider", "outage")
        .agg(
            get_period_start(F.min("slot"), OUTAGE_SLOT).alias("started_at"),
            get_period_start(F.max("slot") + 1, OUTAGE_SLOT).alias("ended_at"),
            F.sum("replies").alias("replies"),
            F.sum("failures").alias("failures"),
            count_distinct("person_hit").alias("people"),
        )
        .filter(col("failures") >= min_failures)
        .drop("outage")
    )


def rolling_availability(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute hourly call counts and rolling 24-hour availability per operation. Timeouts count as failures."""
    hourly_counts = checkpoint_df(
        read_exchanges(spark, input_dir)
        .groupBy("operation", to_period_index("ts", HOUR).alias("hour"))
        .agg(count("*").alias("calls"), count_if(~is_provider_failure()).alias("good"))
    )
    hour_range = hourly_counts.agg(sequence(F.min("hour"), F.max("hour"))).scalar()
    time_spine = (
        hourly_counts.select("operation").distinct().withColumn("hours", hour_range)
    )
    window_24h = Window.partitionBy("operation").orderBy("hour").rangeBetween(-23, 0)
    return (
        time_spine.select("operation", explode("hours").alias("hour"))
        .join(hourly_counts, ["operation", "hour"], "left")
        .fillna(0, ["calls", "good"])
        .select(
            "operation",
            get_period_start(col("hour"), HOUR).alias("hour_start"),
            "calls",
            "good",
            F.sum("calls").over(window_24h).alias("calls_24h"),
            safe_divide(
                F.sum("good").over(window_24h), F.sum("calls").over(window_24h)
            ).alias("availability_24h"),
        )
    )


def peak_concurrency(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the peak number of concurrent calls per operation and day, for sizing connection pools."""
    calls = read_table(spark, input_dir, "provider_calls")
    in_flight = count_overlaps(
        read_exchanges(spark, input_dir),
        ["operation"],
        col("ts"),
        col("settled_at"),
        like=calls,
    )
    return peak_overlap(
        in_flight, [utc_day("at").alias("day"), "operation"]
    ).withColumnRenamed("started", "calls")


def retry_bursts(
    spark: SparkSession, input_dir: str, *, gap_minutes: int = 5, min_calls: int = 3
) -> DataFrame:
    """Find bursts of repeated calls for the same NINO and operation, such as double clicks and retry storms."""
    calls = (
        read_table(spark, input_dir, "provider_calls")
        .filter(isnotnull("nino"))
        .select("nino", "operation", "request_id", col("ts").alias("started_at"))
        .distinct()
        .withColumns({"ended_at": col("started_at"), "calls": lit(1)})
    )
    first_id = min_by("request_id", struct("started_at", "request_id"))
    bursts = merge_spans(
        calls,
        ["nino", "operation"],
        gap_minutes * MINUTE,
        request_id=first_id,
        calls=F.sum("calls"),
    )
    return bursts.filter(col("calls") >= min_calls).select(
        col("request_id").alias("first_request_id"),
        "nino",
        "operation",
        "started_at",
        "ended_at",
        "calls",
    )


def correlation_traces(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate requests, access denials, provider failures and total provider latency by correlation ID."""
    access_log = classify_access(
        attach_correlation_id(read_table(spark, input_dir, "access_log"))
    )
    requests = deduplicate_requests(
        access_log.filter(col("correlation_id") != ""),
        "correlation_id",
        "ts",
        "path",
        "allowed",
    )
    replies = deduplicate_replies(
        read_table(spark, input_dir, "provider_replies"),
        "request_id",
        is_provider_failure().alias("failed"),
        reply_latency_ns().alias("ns"),
    )
    reply_stats = replies.groupBy("request_id").agg(
        count("*").alias("replies"),
        count_if("failed").alias("failures"),
        F.sum("ns").alias("provider_ns"),
    )
    return (
        requests.join(reply_stats, "request_id", "left")
        .groupBy("correlation_id")
        .agg(
            count("*").alias("requests"),
            count_if(~col("allowed")).alias("refused"),
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            min_by("path", request_sort_key()).alias("first_path"),
            max_by("path", request_sort_key()).alias("last_path"),
            *(
                zeroifnull(F.sum(name)).alias(name)
                for name in ("replies", "failures", "provider_ns")
            ),
        )
    )


def log_delivery_delays(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure late-arriving and duplicate rows per log and day, to show what the streaming jobs drop."""
    id_columns = {
        "access_log": "request_id",
        "applications": "request_id",
        "provider_calls": "request_id",
        "provider_replies": "reply_id",
    }
    deliveries = (
        read_table(spark, input_dir, table).select(
            lit(table).alias("log"), col(id_column).alias("id"), "ts", "logged_at"
        )
        for table, id_column in id_columns.items()
    )
    return (
        reduce(DataFrame.unionByName, deliveries)
        .groupBy("log", "id", "ts", "logged_at")
        .agg((count("*") - 1).alias("copies"))
        .groupBy("log", utc_day("ts").alias("day"))
        .agg(
            count("*").alias("events"),
            F.sum("copies").alias("copies"),
            count_if(logged_late(10 * MINUTE)).alias("over_ten_minutes"),
            count_if(logged_late(HOUR)).alias("over_an_hour"),
            F.max(micros_between("ts", "logged_at")).alias("max_delay_us"),
        )
    )
