"""Unsupervised anomaly detection: new log message templates and outlier callers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    lit,
    log,
    log1p,
    percentile_approx,
    sqrt,
    struct,
    when,
)

from gatehouse.functions.nino import person_key
from gatehouse.functions.numbers import safe_divide
from gatehouse.functions.times import (
    DAY,
    MINUTE,
    to_period_index,
    shift_timestamp,
    utc_hour_of_day,
)
from gatehouse.operators.access import classify_access
from gatehouse.operators.ordered import ordered_scan, total_before
from gatehouse.operators.registry import queried_ninos
from gatehouse.operators.skew import fan_out, lookup_join
from gatehouse.operators.templates import learn_templates, extract_skeleton
from gatehouse.plans.inputs import deduplicate_requests
from gatehouse.records.exchange import reply_error_text, is_error_reply
from gatehouse.sources.storage import checkpoint_df
from gatehouse.sources.tables import read_table

_BURST_PERIOD = 10 * MINUTE
_FEATURES = ("rhythm", "bursts", "refusals", "spread")
# Most callers behave alike, so a feature's baseline range can be zero. This is its lower bound.
_MIN_BASELINE_RANGE = 0.5


def cluster_log_messages(
    spark: SparkSession, input_dir: str, *, min_variants: int = 5, new_days: int = 7
) -> DataFrame:
    """Cluster redacted log messages and provider errors by template to surface new failure types.

    Returns one row per source and template, with its count of ``messages``, their ``share`` of the total, and the
    number of ``variants`` merged into it. ``is_new`` flags templates first seen in the input's last ``new_days``.
    """
    logs = read_table(spark, input_dir, "service_logs").select(
        lit("service_log").alias("source"),
        col("log_id").alias("id"),
        "ts",
        col("message").alias("text"),
    )
    errors = (
        read_table(spark, input_dir, "provider_replies")
        .filter(is_error_reply())
        .select(
            lit("provider_error").alias("source"),
            col("reply_id").alias("id"),
            "ts",
            reply_error_text().alias("text"),
        )
    )
    skeletons = checkpoint_df(
        fan_out(logs.unionByName(errors).filter(col("text") != ""))
        .select("source", "id", "ts", extract_skeleton(col("text")).alias("skeleton"))
        .distinct()
        .groupBy("source", "skeleton")
        .agg(
            count("*").alias("messages"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    cutoff_ts = skeletons.agg(
        shift_timestamp(F.max("last_ts"), -new_days * DAY)
    ).scalar()
    return (
        learn_templates(skeletons, min_variants)
        .groupBy("source", "template")
        .agg(
            F.sum("messages").alias("messages"),
            count("*").alias("variants"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        .withColumn(
            "share", safe_divide("messages", skeletons.agg(F.sum("messages")).scalar())
        )
        .withColumn("is_new", col("first_ts") > cutoff_ts)
    )


def score_unusual_callers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rank callers by anomaly score, based on hourly distribution, bursts, refusals and distinct NINOs queried.

    Each feature is scored by its excess over the median caller, scaled by the distance from that
    median to the 95th percentile. ``score`` is the L2 norm of the feature scores, ``main_reason``
    is the highest-scoring feature, and ``place`` is the rank, with the most anomalous caller first.
    """
    profiles = checkpoint_df(_build_caller_profiles(spark, input_dir))
    percentiles = profiles.agg(
        *(
            percentile_approx(feature, [0.5, 0.95]).alias(feature)
            for feature in _FEATURES
        )
    ).first()

    def score_feature(feature: str) -> Column:
        median, p95 = percentiles[feature] or (0.0, 0.0)
        return greatest(col(feature) - median, lit(0.0)) / max(
            p95 - median, _MIN_BASELINE_RANGE
        )

    components = {feature: score_feature(feature) for feature in _FEATURES}
    score = F.round(
        sqrt(sum(component * component for component in components.values())), 6
    )
    top_feature = greatest(
        *(
            struct(component.alias("size"), lit(feature).alias("trait"))
            for feature, component in components.items()
        )
    )
    scored = profiles.select(
        *profiles.drop(*_FEATURES).columns,
        *(
            F.round(component, 6).alias(f"{feature}_score")
            for feature, component in components.items()
        ),
        score.alias("score"),
        when(score > 0, top_feature["trait"]).alias("main_reason"),
    )
    with_rank_keys = scored.withColumns(
        {"everyone": lit(True), "highest_first": -col("score")}
    )
    ranked = ordered_scan(
        with_rank_keys,
        ["everyone"],
        ["highest_first", "caller"],
        ahead=total_before(lit(1)),
    )
    return ranked.select((col("ahead") + 1).alias("place"), *scored.columns)


def _build_caller_profiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each caller's counts and four log-scaled features.

    ``rhythm`` and ``refusals`` are log-likelihood ratios against the all-caller baseline, so a deviation
    weighs more as more requests support it, and a single night-time request does not make a caller an outlier.
    """
    access_log = classify_access(read_table(spark, input_dir, "access_log")).filter(
        isnotnull("caller")
    )
    unique_requests = checkpoint_df(
        deduplicate_requests(access_log, "caller", "ts", "allowed")
    ).withColumn("hour", utc_hour_of_day("ts"))
    hour_shares, refusal_rate = _compute_baseline(unique_requests)
    requests = col("requests")
    refused = col("refused")
    totals = [F.sum(requests).alias("requests"), F.sum(refused).alias("refused")]
    callers = (
        unique_requests.groupBy("caller", "hour", to_period_index("ts", _BURST_PERIOD))
        .agg(*_request_counts())
        .groupBy("caller", "hour")
        .agg(*totals, F.max(requests).alias("peak_burst"))
        .groupBy("caller")
        .agg(
            *totals,
            F.max("peak_burst").alias("peak_burst"),
            F.sum(requests * log(requests / lit(hour_shares)[col("hour")])).alias(
                "rhythm"
            ),
        )
    )
    expected = requests * refusal_rate
    refusal_log_ratio = when(
        refused > expected, refused * log(refused / expected) - refused + expected
    )
    features = {
        "rhythm": log1p(col("rhythm") - requests * log(requests)),
        "bursts": log("peak_burst"),
        "refusals": log1p(refusal_log_ratio.otherwise(0)),
        "spread": log1p("people"),
    }
    people_counts = _count_queried_people(spark, input_dir, unique_requests)
    return (
        callers.join(people_counts, "caller", "left")
        .fillna(0, ["people"])
        .withColumns(features)
    )


def _request_counts() -> list[Column]:
    return [count("*").alias("requests"), count_if(~col("allowed")).alias("refused")]


def _compute_baseline(requests: DataFrame) -> tuple[list[float], float]:
    """Return the share of requests in each of the 24 hours of the day, and the overall refusal rate."""
    hourly_counts = {
        row.hour: row
        for row in requests.groupBy("hour").agg(*_request_counts()).collect()
    }
    total = sum(row.requests for row in hourly_counts.values()) or 1
    shares = [
        hourly_counts[hour].requests / total if hour in hourly_counts else 0.0
        for hour in range(24)
    ]
    return shares, sum(row.refused for row in hourly_counts.values()) / total


def _count_queried_people(
    spark: SparkSession, input_dir: str, requests: DataFrame
) -> DataFrame:
    queries = read_table(spark, input_dir, "account_queries").select(
        "request_id", explode(queried_ninos()).alias("nino")
    )
    checks = read_table(spark, input_dir, "claimant_checks").select(
        "request_id", "nino"
    )
    return (
        lookup_join(
            queries.unionByName(checks),
            requests.select("request_id", "caller"),
            ["request_id"],
            "inner",
        )
        .groupBy("caller")
        .agg(count_distinct(person_key(col("nino"))).alias("people"))
    )
