"""Screen raw applications: decode, normalise and validate each one, then assign a verdict."""

from collections.abc import Sequence
from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    isnotnull,
    lit,
    size,
    struct,
    to_json,
    when,
)

from gatehouse.functions.times import utc_day
from gatehouse.functions.violations import format_violation_message
from gatehouse.operators.cleanse import normalize_records
from gatehouse.operators.decode import DECODED, NO_JSON, UNDECODABLE, ingest_records
from gatehouse.operators.evaluation import with_columns_no_pushdown
from gatehouse.operators.validate import date_bounds_violation, validate_fields
from gatehouse.records.application import (
    APPLICATION_FIELDS,
    APPLICATION_CLEANERS,
    MIN_BIRTH_YEAR,
    FIELD_RULES,
)
from gatehouse.records.rules import Rule

ACCEPTED = "accepted"
CONTRACT_VIOLATION = "contract"
BORN_IN_FUTURE = "dob_future"
BORN_TOO_EARLY = "dob_too_early"


def normalize_applications(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Decode and cleanse raw applications.

    Adds ``result`` and ``errors`` from ``ingest_records``, plus ``sent`` (the decoded application before
    normalisation) and ``record`` (the normalised application). Both are null if the body fails to decode.
    """
    decoded_df = ingest_records(df, col(body_col), APPLICATION_FIELDS).withColumn(
        "sent", col("record")
    )
    return normalize_records(decoded_df, {"record": APPLICATION_CLEANERS})


def screen_applications(
    df: DataFrame,
    as_of: date | None = None,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Validate the ``body`` of each row in a batch or streaming DataFrame, without a shuffle.

    The first failing stage sets the ``verdict``: ``no_json``, ``decode``, ``contract``,
    ``dob_future`` or ``dob_too_early``; otherwise it is ``accepted``. Birth dates are checked against
    ``as_of``, which defaults to the UTC date of the row's ``ts`` so that reruns are deterministic.
    If ``validate`` is false, every row that decodes is accepted.

    Also adds ``sent`` and ``record`` from ``normalize_applications``, the normalised ``nino``,
    the failing stage's ``violations``, and the ``error_message`` and ``error_detail`` for the caller.
    """
    validated_df = validate_fields(
        normalize_applications(df), rules if validate else ()
    )
    verdict = when(col("result") != DECODED, col("result"))
    if validate:
        dob_error = date_bounds_violation(
            col("record.dateOfBirth"), utc_day("ts") if as_of is None else lit(as_of)
        )
        verdict = (
            verdict.when(size("violations") > 0, CONTRACT_VIOLATION)
            .when(dob_error == "future", BORN_IN_FUTURE)
            .when(dob_error == "too_early", BORN_TOO_EARLY)
        )
    violations = concat("errors", "violations")
    screened_df = with_columns_no_pushdown(
        validated_df, verdict=verdict.otherwise(ACCEPTED), violations=violations
    )
    return screened_df.drop("result", "errors").withColumns(
        {
            "nino": col("record.nino"),
            "error_message": _error_message(),
            "error_detail": _error_detail(),
        }
    )


def is_accepted() -> Column:
    """Return whether a screened row was accepted."""
    return col("verdict") == ACCEPTED


def submitted_email() -> Column:
    """Return the email address of a screened row, exactly as submitted."""
    return col("record.contactDetails.email")


def failure_envelope(message_id: Column | str = "") -> Column:
    """Build the JSON error body from ``error_message`` and ``error_detail``, or null if the row has no error."""
    envelope = struct(
        lit(message_id).alias("errorMessageId"),
        col("error_message").alias("errorMessage"),
        col("error_detail").alias("errorDetail"),
    )
    return when(
        isnotnull("error_message"), to_json(envelope, {"ignoreNullFields": "true"})
    )


@cache
def _error_message() -> Column:
    verdict = col("verdict")
    return (
        when(verdict == NO_JSON, "No JSON found in request")
        .when(verdict == UNDECODABLE, "Could not parse JSON in request")
        .when(verdict != ACCEPTED, "Invalid data found in request")
    )


@cache
def _error_detail() -> Column:
    verdict = col("verdict")
    return (
        when(verdict == NO_JSON, "JSON body required")
        .when(verdict == BORN_IN_FUTURE, "Date of birth in the future")
        .when(verdict == BORN_TOO_EARLY, f"Date of birth before {MIN_BIRTH_YEAR}")
        .when(verdict != ACCEPTED, format_violation_message(col("violations")))
    )
