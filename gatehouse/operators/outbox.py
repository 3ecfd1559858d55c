"""Format accepted requests for the provider outboxes and rejected requests for quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    flatten,
    lit,
    map_entries,
    posexplode,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from gatehouse.functions.numbers import shortest_text
from gatehouse.operators.claimants import is_well_formed_check
from gatehouse.operators.screen import ACCEPTED, failure_envelope, is_accepted
from gatehouse.records.exchange import (
    CREATE,
    SUBMISSION_OPERATIONS,
    UPDATE_EMAIL,
    is_operation,
)

REJECTED = "rejected"

# System ID that identifies the gateway to the claimant provider.
CLAIMANT_SYSTEM_ID = "607"
CLAIMANT_PATH = "/claimants/"


def canonical_json(record: Column) -> Column:
    """Serialise a record to the provider's JSON format: schema field order, no nulls or spacing, ``yyyyMMdd`` dates."""
    return to_json(record, {"dateFormat": "yyyyMMdd", "ignoreNullFields": "true"})


def submission_method() -> Column:
    """Return the HTTP method for a row's operation. Creates and updates use the same provider endpoint."""
    return when(is_operation(CREATE), "POST").when(is_operation(UPDATE_EMAIL), "PUT")


def export_submissions(screened: DataFrame) -> DataFrame:
    """Build outbox rows for accepted applications. Both creates and updates send the full record."""
    return screened.filter(is_accepted() & is_operation(*SUBMISSION_OPERATIONS)).select(
        "request_id",
        "ts",
        "operation",
        submission_method().alias("method"),
        canonical_json(col("record")).alias("payload"),
    )


def query_pairs(params: Column) -> Column:
    """Flatten query parameters into an array of ``name``, ``position`` and ``value``, keeping repeated values."""

    def expand_entry(entry: Column) -> Column:
        return transform(
            coalesce(entry["value"], array()),
            lambda value, position: struct(
                entry["key"].alias("name"),
                position.alias("position"),
                value.alias("value"),
            ),
        )

    return flatten(transform(map_entries(params), expand_entry))


def export_query_params(queries_df: DataFrame) -> DataFrame:
    """Explode the forwarded query parameters into one row per name and value."""
    return queries_df.select(
        "request_id", "resource", explode("params").alias("name", "values")
    ).select(
        "request_id",
        "resource",
        "name",
        posexplode("values").alias("position", "value"),
    )


def claimant_request(system_id: str = CLAIMANT_SYSTEM_ID) -> dict[str, Column]:
    """Return the provider request columns for a claimant check. The NINO is sent without normalisation."""
    return {
        "path": concat(lit(CLAIMANT_PATH), "nino"),
        "system_id": lit(system_id),
        "threshold_amount": shortest_text(col("threshold")),
        "transaction_id": translate("transaction_id", "ABCDEF", "abcdef"),
    }


def export_claimant_checks(
    checks_df: DataFrame, system_id: str = CLAIMANT_SYSTEM_ID
) -> DataFrame:
    """Build outbox rows for well-formed claimant checks."""
    request_cols = (
        column.alias(name) for name, column in claimant_request(system_id).items()
    )
    return checks_df.filter(is_well_formed_check()).select(
        "request_id", "ts", *request_cols
    )


def split_for_quarantine(screened: DataFrame) -> DataFrame:
    """Add ``disposition``, keeping the normalised record if accepted, or the raw body and ``failure`` if rejected."""
    accepted = is_accepted()
    return screened.select(
        "request_id",
        "ts",
        "operation",
        "verdict",
        when(accepted, ACCEPTED).otherwise(REJECTED).alias("disposition"),
        when(accepted, col("nino")).alias("nino"),
        when(accepted, col("record")).alias("record"),
        "error_message",
        "error_detail",
        failure_envelope().alias("failure"),
        when(~accepted, col("body")).alias("raw_body"),
    )
