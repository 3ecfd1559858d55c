"""Scheme eligibility: claimant checks, live provider answers, and earnings threshold analysis."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from gatehouse.functions.numbers import safe_divide
from gatehouse.functions.times import micros_between
from gatehouse.operators import claimants
from gatehouse.operators.ordered import last_before, ordered_scan
from gatehouse.operators.outcomes import filter_claimant_answers
from gatehouse.plans.inputs import (
    read_accepted_requests,
    deduplicate_replies,
    deduplicate_requests,
)
from gatehouse.records.application import FIELD_RULES
from gatehouse.records.exchange import CREATE
from gatehouse.records.rules import Rule
from gatehouse.sources.storage import stage
from gatehouse.sources.tables import read_table


def _snapshot_answers(spark: SparkSession, input_dir: str) -> DataFrame:
    return claimants.check_claimants(
        read_table(spark, input_dir, "claimant_checks"),
        read_table(spark, input_dir, "claimants"),
    )


def _live_answers(spark: SparkSession, input_dir: str) -> DataFrame:
    return filter_claimant_answers(read_table(spark, input_dir, "provider_replies"))


def check_claimants(spark: SparkSession, input_dir: str) -> DataFrame:
    """Evaluate claimant checks in bulk against the claimant snapshot, using each check's own threshold."""
    return _snapshot_answers(spark, input_dir).select(
        "request_id", "claimant", "within_threshold"
    )


def _answer_text() -> Column:
    return concat_ws(
        "/", *(coalesce(name, lit("-")) for name in ("claimant", "within_threshold"))
    )


def audit_claimant_answers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Cross-tabulate the provider's first live answer to each check against the answer derived from the snapshot."""
    expected = deduplicate_requests(
        _snapshot_answers(spark, input_dir),
        "nino",
        _answer_text().alias("snapshot_answer"),
    )
    first_answer = min_by(_answer_text(), struct("ts", "reply_id")).alias(
        "provider_answer"
    )
    return (
        expected.join(
            _live_answers(spark, input_dir).groupBy("request_id").agg(first_answer),
            "request_id",
        )
        .groupBy("provider_answer", "snapshot_answer")
        .agg(
            (col("provider_answer") == col("snapshot_answer")).alias("agree"),
            count("*").alias("checks"),
            count_distinct("nino").alias("people"),
        )
    )


def eligibility_at_application(
    spark: SparkSession,
    input_dir: str,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES
) -> DataFrame:
    """As-of join each accepted application to the latest claimant answer available at application time."""
    answers_with_nino = _live_answers(spark, input_dir).filter(isnotnull("nino"))
    answers = deduplicate_replies(
        answers_with_nino, "nino", "ts", "claimant", "within_threshold"
    )
    answer_struct = when(
        isnotnull("reply_id"), struct("ts", "reply_id", "claimant", "within_threshold")
    )
    accepted = read_accepted_requests(
        spark, input_dir, CREATE, validate=validate, rules=rules
    )
    timeline = stage(accepted.unionByName(answers, allowMissingColumns=True))
    # Answers have a null request_id here and nulls sort first, so they precede applications with the same timestamp.
    return (
        ordered_scan(
            timeline,
            ["nino"],
            ["ts", "request_id", "reply_id"],
            known=last_before(answer_struct),
        )
        .filter(isnotnull("request_id"))
        .select(
            "request_id",
            "nino",
            "known.reply_id",
            "known.claimant",
            "known.within_threshold",
            micros_between("known.ts", "ts").alias("age_us"),
        )
    )


def threshold_sweep(
    spark: SparkSession, input_dir: str, *, highest: int = 2000, step: int = 25
) -> DataFrame:
    """Count the claimants who qualify at each candidate earnings threshold, and how many of them have no account."""
    earners = read_table(spark, input_dir, "claimants").filter(isnotnull("earnings"))
    account_holders = read_table(spark, input_dir, "accounts").select(
        "nino", lit(True).alias("registered")
    )
    min_qualifying_threshold = (
        greatest(ceil(col("earnings") / step), lit(0)) * step
    ).cast("int")
    band_counts = (
        earners.filter(col("earnings") <= highest - highest % step)
        .join(account_holders, "nino", "left")
        .groupBy(min_qualifying_threshold.alias("band"))
        .agg(
            count("*").alias("claimants"),
            count_if(isnull("registered")).alias("unregistered"),
        )
    )
    zero_band = spark.range(1).select(
        lit(0).alias("band"), lit(0).alias("claimants"), lit(0).alias("unregistered")
    )
    return (
        band_counts.unionByName(zero_band)
        .withColumn("threshold", explode(sequence("band", lit(highest), lit(step))))
        .groupBy("threshold")
        .agg(
            F.sum("claimants").alias("admitted"),
            F.sum("unregistered").alias("without_account"),
            F.sum(
                when(col("band") == col("threshold"), col("claimants")).otherwise(0)
            ).alias("added"),
        )
        .withColumn("share", safe_divide("admitted", earners.agg(count("*")).scalar()))
    )
