"""The gateway's four endpoints, each defined as three transformations of a request table.

``admit`` deduplicates requests and adds ``stop``: the gateway's own early response, or null when
the request is forwarded to a provider. ``outbox`` formats the forwarded requests, each with its
``correlation_id``. ``respond`` joins their replies and adds ``outcome``, ``status`` and the
response ``body`` to every request.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
)

from gatehouse.functions.text import concat_message, anchor_pattern
from gatehouse.operators import outcomes
from gatehouse.operators.access import authorise
from gatehouse.operators.claimants import is_well_formed_check
from gatehouse.operators.exchanges import attach_first_reply
from gatehouse.operators.outbox import (
    canonical_json,
    claimant_request,
    query_pairs,
    submission_method,
)
from gatehouse.operators.privacy import attach_correlation_id
from gatehouse.operators.screen import failure_envelope, is_accepted, submitted_email
from gatehouse.records.exchange import (
    CLAIMANT_CHECK,
    CREATE,
    QUERY,
    UPDATE_EMAIL,
    is_operation,
)

REFUSED = "refused"
NO_ENDPOINT = "none"

_ERROR_COLUMNS = ("error_message_id", "error_message", "error_detail")
REPLY_FIELDS = ("upstream_status", "response_body", "transport_error")


def is_forwarded() -> Column:
    """Return whether an admitted request is forwarded to its provider."""
    return isnull("stop")


def _early_response(
    outcome: Column | str, status: Column | int, **errors: Column | str
) -> Column:
    error_fields = (
        lit(errors.get(name)).cast("string").alias(name) for name in _ERROR_COLUMNS
    )
    return struct(
        lit(outcome).alias("outcome"), lit(status).alias("status"), *error_fields
    )


def _early_response_if_refused() -> Column:
    return when(isnotnull("refusal"), _early_response(REFUSED, col("refusal")))


def authorise_requests(requests: DataFrame, access_log: DataFrame) -> DataFrame:
    """Add ``refusal`` and ``correlation_id``, reading the id from the standard header if the log lacks that column."""
    if "correlation_id" not in access_log.columns:
        access_log = attach_correlation_id(access_log)
    return authorise(requests, access_log, ["correlation_id"])


def admit_submissions(screened: DataFrame, access_log: DataFrame) -> DataFrame:
    """Deduplicate applications and set ``stop`` on those that fail authorisation or screening, in that order."""
    accepted = is_accepted()
    requests = screened.select(
        "request_id",
        "ts",
        "operation",
        "verdict",
        "nino",
        "error_message",
        "error_detail",
        submitted_email().alias("email"),
        when(accepted, canonical_json(col("record"))).alias("payload"),
        when(~accepted, col("body")).alias("raw_body"),
    ).dropDuplicates(["request_id"])
    rejection = _early_response(
        col("verdict"),
        400,
        error_message_id="",
        error_message=col("error_message"),
        error_detail=col("error_detail"),
    )
    return (
        authorise_requests(requests, access_log)
        .withColumns(
            {
                "stop": coalesce(
                    _early_response_if_refused(), when(~accepted, rejection)
                ),
                "failure": failure_envelope(),
            }
        )
        .drop("error_message", "error_detail")
    )


def admit_queries(queries: DataFrame, access_log: DataFrame) -> DataFrame:
    """Deduplicate account queries and set ``stop`` on unauthorised ones. Resource and parameters are not validated."""
    return authorise_requests(
        queries.dropDuplicates(["request_id"]), access_log
    ).withColumn("stop", _early_response_if_refused())


def admit_claimant_checks(checks: DataFrame, access_log: DataFrame) -> DataFrame:
    """Deduplicate claimant checks and set ``stop`` on those that fail validation or authorisation, in that order."""
    early_response = when(
        ~is_well_formed_check(), _early_response("invalid", 400)
    ).otherwise(_early_response_if_refused())
    return authorise_requests(
        checks.dropDuplicates(["request_id"]), access_log
    ).withColumn("stop", early_response)


def _select_forwarded(admitted: DataFrame, **sent: Column) -> DataFrame:
    return (
        admitted.filter(is_forwarded())
        .withColumns(sent)
        .select("request_id", "ts", *sent, "correlation_id")
    )


def submission_outbox(admitted: DataFrame) -> DataFrame:
    """Return the forwarded applications with their canonical JSON payloads."""
    return _select_forwarded(
        admitted, method=submission_method(), payload=col("payload")
    )


def query_outbox(admitted: DataFrame) -> DataFrame:
    """Return the forwarded queries with all of their parameters as name-value pairs."""
    return _select_forwarded(
        admitted, resource=col("resource"), pairs=query_pairs(col("params"))
    )


def claimant_outbox(admitted: DataFrame) -> DataFrame:
    """Return the forwarded claimant checks, formatted as provider requests."""
    return _select_forwarded(admitted, **claimant_request())


def select_quarantined(admitted: DataFrame) -> DataFrame:
    """Return the authorised applications that failed screening, with their raw body and failure envelope."""
    rejected = admitted.filter(isnull("refusal") & ~is_accepted())
    return rejected.select(
        "request_id", "ts", "operation", "verdict", "failure", "raw_body"
    )


def _creation_body() -> Column:
    account_json = to_json(struct(col("account_number").alias("accountNumber")))
    return when(col("outcome") == outcomes.CREATED, account_json).otherwise(
        failure_envelope(col("error_message_id"))
    )


def _query_body() -> Column:
    failure_message = concat_message(
        "Could not retrieve ", col("resource"), " due to : ", col("error_message")
    )
    return when(col("outcome") == outcomes.PASSED, col("response_body")).when(
        is_forwarded(), failure_message
    )


def _claimant_body() -> Column:
    return when(col("outcome") == outcomes.ANSWERED, col("response_body"))


@dataclass(frozen=True)
class Endpoint:
    """An endpoint definition: its route, payload table and processing steps.

    ``echoes`` columns are copied from request to response. ``results`` columns are populated from the reply only for
    forwarded requests.
    """

    operation: str
    method: str
    path_pattern: str
    table: str
    admit: Callable[[DataFrame, DataFrame], DataFrame]
    outbox: Callable[[DataFrame], DataFrame]
    classify: Callable[[DataFrame], DataFrame]
    body: Callable[[], Column]
    results: tuple[str, ...] = ()
    echoes: tuple[str, ...] = ()

    @property
    def response_columns(self) -> tuple[str, ...]:
        """The columns of this endpoint's response table."""
        return ("request_id", *self.echoes, "outcome", "status", *self.results, "body")

    def is_addressed(self) -> Column:
        """Return whether a logged ``method`` and ``path`` match this route. Case and trailing slashes matter."""
        return (col("method") == self.method) & col("path").rlike(
            anchor_pattern(self.path_pattern)
        )

    def respond(self, admitted: DataFrame, replies: DataFrame) -> DataFrame:
        """Add the response columns to admitted requests, given the provider replies to all operations."""
        return self.answer(
            attach_first_reply(
                admitted, replies.filter(is_operation(self.operation)), REPLY_FIELDS
            )
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Add the response columns to admitted requests that already have a ``reply`` column.

        A timeout is treated as a transport failure. A non-null ``stop`` takes precedence over the reply.
        """
        classified = self.classify(
            requests.withColumns({name: col("reply")[name] for name in REPLY_FIELDS})
        )
        early_response_fields = {
            name: col("stop")[name] for name in ("outcome", "status", *_ERROR_COLUMNS)
        }
        response_fields = {
            name: when(is_forwarded(), col(name)).otherwise(
                early_response_fields.get(name)
            )
            for name in ("outcome", "status", *self.results)
        }
        return classified.withColumns(response_fields).withColumn("body", self.body())


CREATE_ACCOUNT = Endpoint(
    operation=CREATE,
    method="POST",
    path_pattern="/create-account",
    table="applications",
    admit=admit_submissions,
    outbox=submission_outbox,
    classify=outcomes.classify_creations,
    body=_creation_body,
    results=("account_number", *_ERROR_COLUMNS),
)
UPDATE_ACCOUNT_EMAIL = Endpoint(
    operation=UPDATE_EMAIL,
    method="PUT",
    path_pattern="/update-email",
    table="applications",
    admit=admit_submissions,
    outbox=submission_outbox,
    classify=outcomes.classify_email_updates,
    body=failure_envelope,
    results=("email", "error_message", "error_detail"),
)
QUERY_ACCOUNT = Endpoint(
    operation=QUERY,
    method="GET",
    path_pattern="/account-services/(?s).+",
    table="account_queries",
    admit=admit_queries,
    outbox=query_outbox,
    classify=outcomes.classify_queries,
    body=_query_body,
    echoes=("resource",),
)
CHECK_CLAIMANT = Endpoint(
    operation=CLAIMANT_CHECK,
    method="GET",
    path_pattern="/claimant-check",
    table="claimant_checks",
    admit=admit_claimant_checks,
    outbox=claimant_outbox,
    classify=outcomes.classify_claimant_checks,
    body=_claimant_body,
    results=("claimant", "within_threshold"),
)
ENDPOINTS = (CREATE_ACCOUNT, UPDATE_ACCOUNT_EMAIL, QUERY_ACCOUNT, CHECK_CLAIMANT)


def route_operation() -> Column:
    """Return the operation whose route matches a logged ``method`` and ``path``, or ``none``."""
    matches = (
        when(endpoint.is_addressed(), endpoint.operation) for endpoint in ENDPOINTS
    )
    return coalesce(*matches, lit(NO_ENDPOINT))
