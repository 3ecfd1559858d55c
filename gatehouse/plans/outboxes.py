"""Export provider outboxes and reconcile submissions against provider calls."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, isnotnull, isnull, struct, when

from gatehouse.operators import outbox
from gatehouse.operators.access import authorise
from gatehouse.operators.claimants import is_well_formed_check
from gatehouse.operators.screen import is_accepted
from gatehouse.plans.inputs import deduplicate_requests, read_screened_rows
from gatehouse.records.application import FIELD_RULES
from gatehouse.records.exchange import SUBMISSION_OPERATIONS, is_operation
from gatehouse.records.rules import Rule
from gatehouse.sources.sinks import (
    JSON_LINES,
    resolve_output_dir,
    replace_table,
    run_writes_concurrently,
)
from gatehouse.sources.tables import read_table


def export_submissions(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Write accepted applications as canonical JSON to the account provider's ``outbox``.

    The output is JSON Lines, partitioned by operation.
    """
    screened = read_screened_rows(
        spark, input_dir, *SUBMISSION_OPERATIONS, validate=validate, rules=rules
    )
    submissions = outbox.export_submissions(screened).dropDuplicates(["request_id"])
    written = replace_table(
        submissions,
        f"{resolve_output_dir(spark, output_dir, 'submissions')}/outbox",
        ["operation"],
        JSON_LINES,
    )
    return written.select("request_id", "method", "payload")


def export_query_params(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the name-value parameters that account queries forward to the provider to ``outbox``."""
    queries = deduplicate_requests(
        read_table(spark, input_dir, "account_queries"), "resource", "params"
    )
    return replace_table(
        outbox.export_query_params(queries),
        f"{resolve_output_dir(spark, output_dir, 'query-params')}/outbox",
    )


def export_claimant_checks(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    system_id: str = outbox.CLAIMANT_SYSTEM_ID,
) -> DataFrame:
    """Write well-formed checks to the claimant provider's ``outbox`` as JSON Lines, and the rest to ``malformed``."""
    base_dir = resolve_output_dir(spark, output_dir, "claimant-checks")
    checks = read_table(spark, input_dir, "claimant_checks").dropDuplicates(
        ["request_id"]
    )
    exported, _ = run_writes_concurrently(
        spark,
        lambda: replace_table(
            outbox.export_claimant_checks(checks, system_id),
            f"{base_dir}/outbox",
            file_format=JSON_LINES,
        ),
        lambda: replace_table(
            checks.filter(~is_well_formed_check()), f"{base_dir}/malformed"
        ),
    )
    return exported.drop("ts")


def reconcile_outbox(
    spark: SparkSession,
    input_dir: str,
    *,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
) -> DataFrame:
    """Reconcile submissions against account provider calls, returning missing and unexpected calls."""
    screened = read_screened_rows(
        spark, input_dir, *SUBMISSION_OPERATIONS, validate=validate, rules=rules
    )
    screened = deduplicate_requests(screened, "operation", "ts", "verdict")
    requests = authorise(screened, read_table(spark, input_dir, "access_log"))
    calls = deduplicate_requests(
        read_table(spark, input_dir, "provider_calls").filter(
            is_operation(*SUBMISSION_OPERATIONS)
        ),
        struct("operation", "ts").alias("call"),
    )
    is_sent = isnotnull("call")
    is_refused = isnotnull("refusal")
    finding = (
        when(isnull("verdict"), "no_request")
        .when(is_sent & is_refused, "sent_though_refused")
        .when(is_sent & ~is_accepted(), "sent_though_rejected")
        .when(~is_sent & ~is_refused & is_accepted(), "not_sent")
    )
    return (
        requests.join(calls, "request_id", "full")
        .select(
            "request_id",
            coalesce("operation", "call.operation").alias("operation"),
            coalesce("ts", "call.ts").alias("ts"),
            finding.alias("finding"),
            "verdict",
        )
        .filter(isnotnull("finding"))
    )
