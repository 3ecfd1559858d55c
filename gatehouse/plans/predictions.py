"""Predictive models with a time-based split: train on data before a cutoff and test on data from the cutoff onward."""

from collections.abc import Sequence
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    floor,
    inline,
    lit,
    min_by,
    months_between,
    pmod,
    sequence,
    struct,
    when,
)

from gatehouse.functions.numbers import safe_divide
from gatehouse.functions.times import (
    HOUR,
    MINUTE,
    to_period_index,
    get_period_start,
    start_of_day,
    utc_day,
    utc_hour_of_day,
)
from gatehouse.operators.classifier import fit_classifier, with_probability
from gatehouse.operators.skew import lookup_join
from gatehouse.plans.inputs import read_accepted_requests, read_exchanges
from gatehouse.records.application import FIELD_RULES
from gatehouse.records.exchange import (
    CREATE,
    REPLY_TIMEOUT,
    provider,
    is_provider_failure,
)
from gatehouse.records.rules import Rule
from gatehouse.sources.sinks import resolve_output_dir
from gatehouse.sources.storage import checkpoint_df, stage
from gatehouse.sources.tables import read_table

DEFAULT_CUTOFF = date(2025, 2, 24)

_HOURS_IN_WEEK = 168
_LOOKBACK_MINUTES = (2, 10, 45)
# Smoothing prior: with this many expected calls, a seasonal factor is shrunk halfway towards 1.
_SEASONAL_PRIOR_CALLS = 20


def _application_features() -> dict[str, Column]:
    """Return categorical feature expressions derived from the application record, keyed by name."""
    record = col("record")
    contact = col("record.contactDetails")
    age = floor(months_between(utc_day("ts"), record["dateOfBirth"]) / 12)
    features = {
        "age_by_two_years": floor(age / 2),
        "age_by_five_years": floor(age / 5),
        "country": contact["countryCode"],
        "lives_abroad": contact["countryCode"] != "GB",
        "contact": struct(
            contact["communicationPreference"], contact["email"].isNotNull()
        ),
        "has_phone": contact["phoneNumber"].isNotNull(),
        "channel": record["registrationChannel"],
        "sender_and_bank": struct(record["systemId"], record["nbaDetails"].isNotNull()),
    }
    return {name: value.cast("string") for name, value in features.items()}


def predict_provider_rejection(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = DEFAULT_CUTOFF,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Predict which applications pass screening but are rejected by the provider, so they can be caught earlier.

    The label is 1 when the first reply is a 400 and 0 when it is a 201. The fitted model is saved
    to ``model``, then reloaded to score applications from the cutoff onward.
    """
    features = _application_features()
    labels = (
        read_table(spark, input_dir, "provider_replies")
        .groupBy("request_id")
        .agg(min_by("upstream_status", struct("ts", "reply_id")).alias("status"))
        .filter(col("status").isin(201, 400))
        .select("request_id", (col("status") == 400).cast("int").alias("label"))
    )
    accepted = read_accepted_requests(
        spark, input_dir, CREATE, validate=validate, rules=rules, **features
    )
    examples = checkpoint_df(accepted.drop("nino").join(labels, "request_id"))
    is_train = col("ts") < start_of_day(cutoff)
    model_path = f"{resolve_output_dir(spark, output_dir, 'rejection-model')}/model"
    fit_classifier(examples.filter(is_train), list(features)).write().overwrite().save(
        model_path
    )
    scored = with_probability(
        PipelineModel.load(model_path), examples.filter(~is_train)
    )
    return scored.select("request_id", "label", "probability")


def _recent_health_features(calls: DataFrame) -> DataFrame:
    """Compute bucketed failure rates over trailing windows, for each provider and minute with call activity.

    Windows only include calls settled in earlier minutes. A call never settles before it is sent,
    so its own label cannot leak into its features.
    """
    sent_event = struct(col("minute"), lit(0).alias("settled"), lit(0).alias("failed"))
    settled_event = struct(
        to_period_index("settled_at", MINUTE).alias("minute"),
        lit(1).alias("settled"),
        col("label").alias("failed"),
    )
    minute_counts = (
        calls.select("provider", inline(array(sent_event, settled_event)))
        .groupBy("provider", "minute")
        .agg(F.sum("settled").alias("settled"), F.sum("failed").alias("failed"))
    )

    def bucket_failure_rate(lookback_minutes: int) -> Column:
        lookback_window = (
            Window.partitionBy("provider")
            .orderBy("minute")
            .rangeBetween(-lookback_minutes, -1)
        )
        failure_rate = F.sum("failed").over(lookback_window) / (
            F.sum("settled").over(lookback_window) + 1
        )
        return (
            floor(failure_rate * 8)
            .cast("string")
            .alias(f"failures_in_{lookback_minutes}_minutes")
        )

    return minute_counts.select(
        "provider", "minute", *map(bucket_failure_rate, _LOOKBACK_MINUTES)
    )


def predict_call_failure(
    spark: SparkSession, input_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict a call's failure probability at send time from its operation, hour and recent provider failure rates."""
    calls = checkpoint_df(
        read_exchanges(spark, input_dir).select(
            "request_id",
            "operation",
            "ts",
            "settled_at",
            provider().alias("provider"),
            to_period_index("ts", MINUTE).alias("minute"),
            is_provider_failure().cast("int").alias("label"),
        )
    )
    health_features = stage(_recent_health_features(calls))
    examples = lookup_join(calls, health_features, ["provider", "minute"]).withColumn(
        "provider_hour", concat_ws(" ", "provider", utc_hour_of_day("ts"))
    )
    features = [
        "operation",
        "provider_hour",
        *health_features.drop("provider", "minute").columns,
    ]
    # Exclude calls that could still be in flight at the cutoff, as their labels would leak future information.
    train_df = examples.filter(col("ts") < start_of_day(cutoff) - REPLY_TIMEOUT)
    scored = with_probability(
        fit_classifier(train_df, features),
        examples.filter(col("ts") >= start_of_day(cutoff)),
    )
    return scored.select("request_id", "operation", "label", "probability")


def forecast_hourly_calls(
    spark: SparkSession, input_dir: str, *, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast hourly call volume per operation for the week starting at the cutoff, alongside the actual counts.

    The baseline is the operation's hourly mean. Multiplicative seasonal factors are then applied in turn,
    each the ratio of historical calls to the calls expected under the current forecast. Factors based on
    few calls are shrunk towards 1, so low-volume operations fall back on the overall seasonality.
    """
    cutoff_hour = to_period_index(lit(start_of_day(cutoff)), HOUR)
    offset = col("offset")
    hourly_counts = checkpoint_df(
        read_table(spark, input_dir, "provider_calls")
        .filter(col("ts") < start_of_day(cutoff) + _HOURS_IN_WEEK * HOUR)
        .select(
            "request_id",
            "operation",
            (to_period_index("ts", HOUR) - cutoff_hour).alias("offset"),
        )
        .distinct()
        .groupBy("operation", "offset")
        .agg(count("*").alias("calls"))
    )
    slot_counts = hourly_counts.groupBy(
        "operation", pmod(offset, lit(_HOURS_IN_WEEK)).alias("slot")
    ).agg(
        F.sum(when(offset < 0, col("calls"))).alias("past_calls"),
        F.sum(when(offset >= 0, col("calls"))).alias("actual"),
    )
    slot = col("slot")
    forecasts = (
        hourly_counts.filter(offset < 0)
        .groupBy("operation")
        .agg(F.sum("calls").alias("history_calls"))
        .withColumn("history_hours", hourly_counts.agg(-F.min("offset")).scalar())
        .withColumn("slot", explode(sequence(lit(0), lit(_HOURS_IN_WEEK - 1))))
        .join(slot_counts, ["operation", "slot"], "left")
        .fillna(0, ["past_calls", "actual"])
        .withColumns(
            {
                "past_weeks": floor((col("history_hours") + slot) / _HOURS_IN_WEEK),
                "hour": slot % 24,
                "weekday": floor(slot / 24),
                "forecast": safe_divide("history_calls", "history_hours"),
            }
        )
    )
    for seasonal_keys in (
        ["hour"],
        ["weekday"],
        ["operation", "hour"],
        ["operation", "weekday"],
    ):
        window = Window.partitionBy(*seasonal_keys)
        observed = F.sum("past_calls").over(window)
        expected = F.sum(col("forecast") * col("past_weeks")).over(window)
        seasonal_factor = (observed + _SEASONAL_PRIOR_CALLS) / (
            expected + _SEASONAL_PRIOR_CALLS
        )
        forecasts = forecasts.withColumn("forecast", col("forecast") * seasonal_factor)
    hour_start = get_period_start(cutoff_hour + slot, HOUR)
    return forecasts.select(
        "operation",
        hour_start.alias("hour_start"),
        "actual",
        F.round("forecast", 6).alias("forecast"),
    )
