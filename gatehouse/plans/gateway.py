"""End-to-end gateway jobs, from raw request to response: one per endpoint, and one that runs all four.

Each job writes forwarded requests to ``outbox`` as JSON Lines, and writes ``responses``, which includes
the ``body`` returned to each caller. Jobs that handle applications also write ``quarantine``.
Outbox rows retain the value of the request's ``correlation_header`` and no other header.
Tables are fully overwritten, so an interrupted job can simply be rerun.
"""

from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from gatehouse.operators.endpoints import (
    CHECK_CLAIMANT,
    CREATE_ACCOUNT,
    ENDPOINTS,
    NO_ENDPOINT,
    QUERY_ACCOUNT,
    REPLY_FIELDS,
    UPDATE_ACCOUNT_EMAIL,
    Endpoint,
    select_quarantined,
    route_operation,
)
from gatehouse.operators.exchanges import attach_first_reply
from gatehouse.operators.privacy import CORRELATION_HEADER
from gatehouse.plans.inputs import (
    read_admitted_requests,
    read_correlated_access_log,
    deduplicate_requests,
)
from gatehouse.records.application import FIELD_RULES
from gatehouse.records.exchange import SUBMISSION_OPERATIONS, is_operation
from gatehouse.records.rules import Rule
from gatehouse.sources.sinks import (
    JSON_LINES,
    resolve_output_dir,
    replace_table,
    run_writes_concurrently,
)
from gatehouse.sources.storage import checkpoint_df
from gatehouse.sources.tables import read_table


def _build_side_output_writers(
    endpoint: Endpoint, admitted: DataFrame, outbox: str, quarantine_path: str
) -> list[Callable[[], DataFrame]]:
    writers = [
        partial(
            replace_table, endpoint.outbox(admitted), outbox, file_format=JSON_LINES
        )
    ]
    if endpoint.operation in SUBMISSION_OPERATIONS:
        writers.append(
            partial(replace_table, select_quarantined(admitted), quarantine_path)
        )
    return writers


def _run_endpoint(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    endpoint: Endpoint,
    header: str,
    *screening,
) -> DataFrame:
    output_root = resolve_output_dir(spark, output_dir, endpoint.operation)
    admitted = checkpoint_df(
        read_admitted_requests(
            endpoint,
            input_dir,
            read_correlated_access_log(spark, input_dir, header),
            *screening,
        )
    )
    responses = endpoint.respond(
        admitted, read_table(spark, input_dir, "provider_replies")
    )
    stored_responses, *_ = run_writes_concurrently(
        spark,
        partial(
            replace_table,
            responses.select(*endpoint.response_columns),
            f"{output_root}/responses",
        ),
        *_build_side_output_writers(
            endpoint, admitted, f"{output_root}/outbox", f"{output_root}/quarantine"
        ),
    )
    return stored_responses


def create_accounts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
    correlation_header: str = CORRELATION_HEADER,
) -> DataFrame:
    """Handle account applications: authorise, screen, submit, and classify the provider's reply."""
    responses = _run_endpoint(
        spark,
        input_dir,
        output_dir,
        CREATE_ACCOUNT,
        correlation_header,
        validate,
        rules,
    )
    return responses.drop("body")


def update_emails(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
    correlation_header: str = CORRELATION_HEADER,
) -> DataFrame:
    """Handle email updates: authorise, screen the whole record, submit, and classify the provider's reply."""
    responses = _run_endpoint(
        spark,
        input_dir,
        output_dir,
        UPDATE_ACCOUNT_EMAIL,
        correlation_header,
        validate,
        rules,
    )
    return responses.drop("body")


def query_resources(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    correlation_header: str = CORRELATION_HEADER,
) -> DataFrame:
    """Handle account queries: authorise, forward the parameters, and return the provider's reply or report a failure."""
    return _run_endpoint(
        spark, input_dir, output_dir, QUERY_ACCOUNT, correlation_header
    )


def answer_claimant_checks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    correlation_header: str = CORRELATION_HEADER,
) -> DataFrame:
    """Handle claimant checks: validate the parameters, authorise, forward, and classify the provider's reply."""
    return _run_endpoint(
        spark, input_dir, output_dir, CHECK_CLAIMANT, correlation_header
    ).drop("body")


def dispatch_requests(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
    correlation_header: str = CORRELATION_HEADER,
) -> DataFrame:
    """Run the whole gateway: route every logged request to its endpoint and record the response.

    ``outbox`` and ``quarantine`` have one subdirectory per endpoint, and ``responses`` is partitioned by endpoint.
    The outcome is ``not_found`` if a request matches no route, and ``payload_lost`` if its payload is missing.
    """
    output_root = resolve_output_dir(spark, output_dir, "gateway")
    access_log = read_correlated_access_log(
        spark, input_dir, correlation_header
    ).withColumn("endpoint", route_operation())
    routed = checkpoint_df(
        deduplicate_requests(
            access_log, "endpoint", "auth_provider", "auth_reason", "correlation_id"
        )
    )
    replies = read_table(spark, input_dir, "provider_replies")

    def admit_requests(endpoint: Endpoint) -> DataFrame:
        operation = endpoint.operation
        endpoint_log = routed.filter(col("endpoint") == operation)
        admitted = checkpoint_df(
            read_admitted_requests(endpoint, input_dir, endpoint_log, validate, rules)
        )
        run_writes_concurrently(
            spark,
            *_build_side_output_writers(
                endpoint,
                admitted,
                f"{output_root}/outbox/{operation}",
                f"{output_root}/quarantine/{operation}",
            ),
        )
        passthrough_columns = [
            column for column in endpoint.response_columns if column in admitted.columns
        ]
        return admitted.select(
            *passthrough_columns, "ts", "stop", lit(operation).alias("operation")
        )

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    payloads = reduce(
        union_by_name,
        run_writes_concurrently(
            spark, *(partial(admit_requests, endpoint) for endpoint in ENDPOINTS)
        ),
    )
    matched = routed.filter(col("endpoint") != NO_ENDPOINT).select(
        "request_id", col("endpoint").alias("operation")
    )
    requests = matched.join(payloads, ["request_id", "operation"], "left")
    with_replies = checkpoint_df(
        attach_first_reply(requests, replies, REPLY_FIELDS, same=["operation"])
    )

    def build_responses(endpoint: Endpoint) -> DataFrame:
        endpoint_responses = endpoint.answer(
            with_replies.filter(is_operation(endpoint.operation) & isnotnull("ts"))
        )
        return endpoint_responses.select(
            col("operation").alias("endpoint"), *endpoint.response_columns
        )

    missing_payload = with_replies.filter(isnull("ts")).select(
        "request_id",
        col("operation").alias("endpoint"),
        lit("payload_lost").alias("outcome"),
    )
    unmatched = routed.filter(col("endpoint") == NO_ENDPOINT).select(
        "request_id",
        "endpoint",
        lit("not_found").alias("outcome"),
        lit(404).alias("status"),
    )
    responses = reduce(
        union_by_name, [unmatched, missing_payload, *map(build_responses, ENDPOINTS)]
    )
    return replace_table(responses, f"{output_root}/responses", ["endpoint"]).select(
        *unmatched.columns
    )
