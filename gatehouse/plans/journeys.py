"""User journey analysis: resubmissions, changes between applications, and the enrolment funnel."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    col,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from gatehouse.functions.nino import person_key
from gatehouse.functions.times import micros_between, utc_day
from gatehouse.operators.ordered import (
    first_after,
    last_before,
    ordered_scan,
    total_before,
)
from gatehouse.operators.outcomes import has_status
from gatehouse.operators.screen import is_accepted
from gatehouse.operators.skew import lookup_join
from gatehouse.plans.inputs import (
    read_accepted_requests,
    deduplicate_requests,
    read_replies,
    read_screened_rows,
    raw_string_field,
)
from gatehouse.records.application import APPLICATION_FIELDS, FIELD_RULES
from gatehouse.records.exchange import CREATE, QUERY
from gatehouse.records.rules import Rule
from gatehouse.records.shape import get_leaf_strings
from gatehouse.sources.storage import checkpoint_df, stage
from gatehouse.sources.tables import read_table

# These fields describe the sending system rather than the applicant.
_SENDER_PATHS = ("/version", "/systemId")
_REQUEST_ORDER = ("ts", "request_id")


def resubmission_outcomes(
    spark: SparkSession,
    input_dir: str,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Match each rejected application to the person's next accepted one, with the delay and rejections in between."""
    person = person_key(raw_string_field("nino")).alias("person")
    screened = read_screened_rows(spark, input_dir, validate=validate, rules=rules)
    attempts = stage(
        deduplicate_requests(screened, "ts", "operation", "verdict", person).filter(
            col("person") != ""
        )
    )
    partition_keys = ["person", "operation"]
    numbered_attempts = ordered_scan(
        attempts, partition_keys, _REQUEST_ORDER, number=total_before(lit(1))
    )
    accepted_attempt = when(is_accepted(), struct("request_id", "ts", "number"))
    return (
        ordered_scan(
            numbered_attempts,
            partition_keys,
            _REQUEST_ORDER,
            like=attempts,
            fix=first_after(accepted_attempt),
        )
        .filter(~is_accepted())
        .select(
            "request_id",
            "person",
            "verdict",
            col("fix.request_id").alias("fixed_by"),
            micros_between("ts", "fix.ts").alias("wait_us"),
            (col("fix.number") - col("number") - 1).alias("rejections_between"),
        )
    )


def application_changes(
    spark: SparkSession,
    input_dir: str,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """List the fields that changed between a person's consecutive accepted submissions, such as a new bank account."""
    tracked_fields = {
        path: value
        for path, value in get_leaf_strings(col("record"), APPLICATION_FIELDS).items()
        if path not in _SENDER_PATHS
    }
    records = read_accepted_requests(
        spark,
        input_dir,
        validate=validate,
        rules=rules,
        details=array(*tracked_fields.values()),
    )
    field_comparisons = arrays_zip(
        lit(list(tracked_fields)).alias("path"),
        col("previous.details").alias("old_value"),
        col("details").alias("new_value"),
    )
    return (
        ordered_scan(
            stage(records),
            ["nino"],
            _REQUEST_ORDER,
            previous=last_before(struct("request_id", "details")),
        )
        .filter(col("details") != col("previous.details"))
        .select(
            "request_id",
            "nino",
            col("previous.request_id").alias("previous_id"),
            inline(field_comparisons),
        )
        .filter(~col("old_value").eqNullSafe(col("new_value")))
        .select("request_id", "path", "nino", "previous_id", "old_value", "new_value")
    )


def enrolment_funnel(
    spark: SparkSession,
    input_dir: str,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Count new users per daily cohort at each step: first claimant check, application, account opened, first query."""
    new_users = (
        read_table(spark, input_dir, "claimant_checks")
        .filter(isnotnull("nino"))
        .groupBy("nino")
        .agg(F.min("ts").alias("checked_at"), F.min("ts").alias("reached_at"))
        .join(read_table(spark, input_dir, "accounts"), "nino", "left_anti")
    )
    events_by_step = {
        "applied": checkpoint_df(
            read_accepted_requests(
                spark, input_dir, CREATE, validate=validate, rules=rules
            )
        ),
        "opened": read_replies(spark, input_dir, CREATE).filter(has_status(201)),
        "queried": read_replies(spark, input_dir, QUERY).filter(has_status(200)),
    }
    people = checkpoint_df(new_users)
    people_by_step = {"checked": people}
    for step, events in events_by_step.items():
        people_by_step[step] = people = checkpoint_df(_advance_funnel(people, events))

    funnel = reduce(
        DataFrame.unionByName,
        (df.withColumn("step", lit(step)) for step, df in people_by_step.items()),
    )
    seconds_to_open = when(
        col("step") == "opened", micros_between("checked_at", "reached_at") / 1_000_000
    )
    return funnel.groupBy(utc_day("checked_at").alias("cohort_day")).agg(
        *(count_if(col("step") == step).alias(step) for step in people_by_step),
        avg(seconds_to_open).alias("mean_seconds_to_open"),
    )


def _advance_funnel(people: DataFrame, events: DataFrame) -> DataFrame:
    """Advance each person to their earliest event at or after ``reached_at``, dropping those with no such event."""
    return (
        lookup_join(events.select("nino", "ts"), people, ["nino"], "inner")
        .filter(col("ts") >= col("reached_at"))
        .groupBy("nino", "checked_at")
        .agg(F.min("ts").alias("reached_at"))
    )
