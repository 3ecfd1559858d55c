"""Map provider replies to gateway responses, alerts and error counts.

Each classifier takes the replies for one operation, with ``upstream_status``, ``response_body`` and
``transport_error`` columns. It adds ``outcome``, the HTTP ``status`` returned to the caller, a nullable
pager ``alert``, ``counted_error``, and operation-specific result columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    try_parse_json,
    when,
)

from gatehouse.functions.json_values import as_string, is_json, get_json_field
from gatehouse.functions.nino import mask
from gatehouse.functions.text import concat_message
from gatehouse.operators.decode import ingest_replies
from gatehouse.operators.evaluation import with_columns_no_pushdown
from gatehouse.records.exchange import (
    CLAIMANT_CHECK,
    CREATE,
    NEW_ACCOUNT_FIELDS,
    PROVIDER_ERROR_FIELDS,
    QUERY,
    UPDATE_EMAIL,
    is_operation,
)

CREATED = "created"
CONFLICT = "conflict"
UPDATED = "updated"
PASSED = "passed"
ANSWERED = "answered"
TRANSPORT_ERROR = "transport_error"
UNEXPECTED_STATUS = "unexpected_status"


def has_status(*codes: int) -> Column:
    """Return whether the upstream status is one of ``codes``, or null if the provider did not reply."""
    return col("upstream_status").isin(*codes)


def _has_no_status() -> Column:
    return isnull("upstream_status")


def _body_if_status(code: int) -> Column:
    return when(has_status(code), col("response_body"))


def _creation_alert() -> Column:
    return when(_has_no_status(), "create_call").when(
        ~has_status(201, 409), "create_status"
    )


def _update_alert() -> Column:
    return when(_has_no_status(), "update_call").when(~has_status(200), "update_status")


def _query_alert() -> Column:
    return when(_has_no_status(), "query_call")


def _claimant_alert(is_valid_json: Column) -> Column:
    return when(~has_status(200), "claimant_status").when(
        _has_no_status() | ~is_valid_json, "claimant_call"
    )


def alert() -> Column:
    """Return the pager alert for a reply to any operation, or null. Each alert also counts as one error."""
    return (
        when(is_operation(CREATE), _creation_alert())
        .when(is_operation(UPDATE_EMAIL), _update_alert())
        .when(is_operation(QUERY), _query_alert())
        .when(
            is_operation(CLAIMANT_CHECK), _claimant_alert(is_json(col("response_body")))
        )
    )


def _alert_columns(alert_name: Column) -> dict[str, Column]:
    return {"alert": alert_name, "counted_error": alert_name.isNotNull()}


def _failure_message(action: str) -> Column:
    """Build the error message for a failed call from the unmasked transport error or the NINO-masked body."""
    status_message = concat_message(
        "Received unexpected status ",
        col("upstream_status"),
        f" from provider while trying to {action}. Body was ",
        mask(col("response_body")),
    )
    transport_message = concat_message(
        f"Encountered error while trying to {action}: ", col("transport_error")
    )
    return when(_has_no_status(), transport_message).otherwise(status_message)


def parse_new_accounts(replies: DataFrame) -> DataFrame:
    """Parse the body of each 201 reply into ``new_account`` using ``ingest_replies``."""
    return ingest_replies(
        replies, _body_if_status(201), NEW_ACCOUNT_FIELDS, into="new_account"
    )


def parse_refusals(replies: DataFrame) -> DataFrame:
    """Parse the error object in the body of each 400 reply into ``declined`` using ``ingest_replies``."""
    return ingest_replies(
        replies,
        _body_if_status(400),
        PROVIDER_ERROR_FIELDS,
        key="error",
        into="declined",
    )


def classify_creations(replies: DataFrame) -> DataFrame:
    """Classify account creation replies as ``created``, ``conflict`` or one of five failure types."""

    def build_error(
        message_id: str | None, message: str, detail: Column | str
    ) -> Column:
        pairs = zip((message_id, message, detail), PROVIDER_ERROR_FIELDS, strict=True)
        return struct(
            *(lit(value).cast("string").alias(field.name) for value, field in pairs)
        )

    outcome_expr = (
        when(_has_no_status(), TRANSPORT_ERROR)
        .when(isnotnull("new_account.value"), CREATED)
        .when(has_status(201), "missing_account_number")
        .when(has_status(409), CONFLICT)
        .when(isnotnull("declined.value"), "rejected")
        .when(has_status(400), "bad_request")
        .otherwise(UNEXPECTED_STATUS)
    )
    errors = {
        TRANSPORT_ERROR: build_error(
            None,
            "Encountered error while trying to create account",
            col("transport_error"),
        ),
        "missing_account_number": build_error(
            None, "account created but no account number was returned", ""
        ),
        "rejected": col("declined.value"),
        "bad_request": build_error("", "Bad request", ""),
        UNEXPECTED_STATUS: build_error("", "Server error", ""),
    }
    outcome = col("outcome")
    return (
        parse_refusals(parse_new_accounts(replies))
        .withColumn("outcome", outcome_expr)
        .withColumn(
            "failure",
            coalesce(*(when(outcome == name, value) for name, value in errors.items())),
        )
        .withColumns(
            {
                "status": when(outcome == CREATED, 201)
                .when(outcome == CONFLICT, 409)
                .otherwise(500),
                "account_number": col("new_account.value.accountNumber"),
                "error_message_id": col("failure.errorMessageId"),
                "error_message": col("failure.errorMessage"),
                "error_detail": col("failure.errorDetail"),
                **_alert_columns(_creation_alert()),
            }
        )
        .drop("new_account", "declined", "failure")
    )


def classify_email_updates(replies: DataFrame) -> DataFrame:
    """Classify email update replies. Only 200 counts as success; even 204 is a failure."""
    failed = _has_no_status() | ~has_status(200)
    return replies.withColumns(
        {
            "outcome": when(_has_no_status(), TRANSPORT_ERROR)
            .when(failed, UNEXPECTED_STATUS)
            .otherwise(UPDATED),
            "status": when(failed, 500).otherwise(200),
            "error_message_id": when(failed, ""),
            "error_message": when(failed, _failure_message("update email")),
            "error_detail": when(failed, "Could not update email"),
            **_alert_columns(_update_alert()),
        }
    )


def classify_queries(replies: DataFrame) -> DataFrame:
    """Classify query replies, passing 200 and 400 through with ``body`` unchanged. Anything else maps to 500."""
    failed = _has_no_status() | ~has_status(200, 400)
    return replies.withColumns(
        {
            "outcome": when(_has_no_status(), TRANSPORT_ERROR)
            .when(failed, UNEXPECTED_STATUS)
            .otherwise(PASSED),
            "status": when(failed, 500).otherwise(col("upstream_status")),
            "body": when(~failed, col("response_body")),
            "error_message": when(failed, _failure_message("query account")),
            **_alert_columns(_query_alert()),
        }
    )


def classify_claimant_checks(replies: DataFrame) -> DataFrame:
    """Extract ``claimant`` and ``within_threshold`` from 200 replies with any valid JSON. Anything else maps to 500."""
    parsed_body = col("_answer")
    is_answered = parsed_body.isNotNull()
    outcome = (
        when(is_answered, ANSWERED)
        .when(~has_status(200), UNEXPECTED_STATUS)
        .otherwise(TRANSPORT_ERROR)
    )
    return (
        with_columns_no_pushdown(replies, _answer=try_parse_json(_body_if_status(200)))
        .withColumns(
            {
                "outcome": outcome,
                "status": when(is_answered, 200).otherwise(500),
                "claimant": as_string(get_json_field(parsed_body, "ucClaimant")),
                "within_threshold": as_string(
                    get_json_field(parsed_body, "withinThreshold")
                ),
                **_alert_columns(_claimant_alert(is_answered)),
            }
        )
        .drop("_answer")
    )


def filter_claimant_answers(replies: DataFrame) -> DataFrame:
    """Filter replies of any operation to the claimant checks classified as ``answered``."""
    candidates_df = replies.filter(is_operation(CLAIMANT_CHECK) & has_status(200))
    return classify_claimant_checks(candidates_df).filter(col("outcome") == ANSWERED)
