"""Operations the gateway sends to its two providers, and column expressions for interpreting their responses."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from gatehouse.records.shape import TextField

CREATE = "create"
UPDATE_EMAIL = "update_email"
QUERY = "query"
CLAIMANT_CHECK = "claimant_check"

SUBMISSION_OPERATIONS = (CREATE, UPDATE_EMAIL)
OPERATIONS = (CREATE, UPDATE_EMAIL, QUERY, CLAIMANT_CHECK)

REPLY_TIMEOUT = timedelta(seconds=60)

# Account provider response schemas: the body for a new account, and the "error" object of a rejection.
NEW_ACCOUNT_FIELDS = (TextField("accountNumber"),)
PROVIDER_ERROR_FIELDS = (
    TextField("errorMessageId", required=False),
    TextField("errorMessage"),
    TextField("errorDetail"),
)


def is_operation(*operations: str) -> Column:
    """Return whether a row's operation is one of ``operations``."""
    return col("operation").isin(*operations)


def provider() -> Column:
    """Return the provider that handles a row's operation."""
    return when(is_operation(CLAIMANT_CHECK), "claimant").otherwise("account")


def is_provider_failure() -> Column:
    """Return whether the provider failed: the status is missing or is a server error."""
    return col("upstream_status").isNull() | (col("upstream_status") >= 500)


def is_error_reply() -> Column:
    """Return whether a response is an error: the status is missing or at least 400."""
    return col("upstream_status").isNull() | (col("upstream_status") >= 400)


def reply_error_text() -> Column:
    """Return the response body, or the transport error if there is no status. Null becomes an empty string."""
    error_text = when(isnull("upstream_status"), col("transport_error")).otherwise(
        col("response_body")
    )
    return coalesce(error_text, lit(""))


def reply_latency_ns() -> Column:
    """Return the response latency in nanoseconds, or null if it is missing or negative."""
    return when(col("elapsed_ns") >= 0, col("elapsed_ns"))


def request_sort_key() -> Column:
    """Return a sort key that totally orders requests by timestamp, then by id."""
    return struct("ts", "request_id")
