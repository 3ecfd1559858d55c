"""Jobs that deliver outbox rows to the providers."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from gatehouse.operators.delivery import (
    PLAN_SCHEMA,
    union_outbox_calls,
    build_ledger,
    plan_calls,
    send_calls,
    with_recorded_replies,
)
from gatehouse.operators.endpoints import ENDPOINTS, Endpoint, authorise_requests
from gatehouse.operators.privacy import CORRELATION_HEADER
from gatehouse.plans.inputs import read_admitted_requests, read_correlated_access_log
from gatehouse.records.application import FIELD_RULES
from gatehouse.records.exchange import CLAIMANT_CHECK, QUERY, SUBMISSION_OPERATIONS
from gatehouse.records.rules import Rule
from gatehouse.sources.sinks import (
    JSON_LINES,
    resolve_output_dir,
    read_output_table,
    replace_table,
    run_writes_concurrently,
)
from gatehouse.sources.storage import create_empty_df, exists, write_text
from gatehouse.sources.tables import read_table, table_path
from gatehouse.sources.transport import Transport

_SUBMISSION_OUTBOX_SCHEMA = (
    "request_id bigint, ts timestamp, method string, payload string"
)
_QUERY_OUTBOX_SCHEMA = "request_id bigint, ts timestamp, resource string, pairs array<struct<name: string, value: string>>"
_CHECK_OUTBOX_SCHEMA = """
    request_id bigint, ts timestamp, path string, system_id string, threshold_amount string, transaction_id string"""


def deliver_outbox(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    transport: Transport | None = None,
    dispatch_dir: str | None = None,
    replay_dir: str | None = None,
    connections: int | None = None,
    claim_size: int = 100,
    max_claims: int | None = None,
    validate: bool = True,
    rules: Sequence[Rule] = FIELD_RULES,
    correlation_header: str = CORRELATION_HEADER,
) -> DataFrame:
    """Send each outbox row to its provider at most once, and record every reply or failure in a ledger.

    ``dispatch_dir`` is the output directory of ``dispatch_requests``. If omitted, outboxes are first built from the
    input using ``validate`` and ``rules``. ``replay_dir`` adds the authorized requests that ``replay_quarantine``
    released. Without a ``transport`` this is a dry run that simulates the providers from the input's reply log. Use a
    separate output directory for a dry run, because its calls are recorded as sent.

    Each person's submissions are sent sequentially in timestamp order. Each of the ``connections`` claims batches of
    ``claim_size`` calls and stops after ``max_claims`` batches. A crashed connection leaves at most one batch
    ``in_doubt``. Rerunning the job resumes it. The ledger is ``provider_replies.parquet``, which the endpoint jobs
    can read as their replies. ``correlation_header`` is the only request header that is forwarded.
    """
    folder = resolve_output_dir(spark, output_dir, "delivery")
    if exists(spark, f"{folder}/journal/claims"):
        raise ValueError(
            f"The journal in {folder} has no high-water marks, so resuming it would repeat its calls."
        )
    journal_dir, plan_paths = f"{folder}/journal", []
    while exists(spark, f"{folder}/plans/{len(plan_paths)}/_SUCCESS"):
        plan_paths.append(f"{folder}/plans/{len(plan_paths)}")

    def read_plans(*paths: str) -> DataFrame:
        return (
            spark.read.schema(PLAN_SCHEMA).parquet(*paths)
            if paths
            else create_empty_df(spark, PLAN_SCHEMA)
        )

    def send_last_plan() -> bool:
        if exists(spark, f"{plan_paths[-1]}/_SENT"):
            return True
        plan = read_plans(plan_paths[-1])
        if transport is None:
            plan = with_recorded_replies(
                plan, read_table(spark, input_dir, "provider_replies")
            )
        finished = send_calls(
            plan,
            f"{journal_dir}/plan={len(plan_paths) - 1}",
            transport,
            max_claims,
            correlation_header,
        )
        if finished:
            write_text(spark, f"{plan_paths[-1]}/_SENT", "")
        return finished

    # Plan new rows only after the previous plan completes, to preserve the order of each person's submissions.
    if not plan_paths or send_last_plan():
        if dispatch_dir is None:
            _write_outboxes(
                spark, input_dir, folder, validate, rules, correlation_header
            )
        calls = _read_outboxes(
            spark, input_dir, dispatch_dir or folder, replay_dir, correlation_header
        )
        plan = plan_calls(
            calls,
            read_plans(*plan_paths),
            connections or spark.sparkContext.defaultParallelism,
            claim_size,
        )
        plan_paths.append(f"{folder}/plans/{len(plan_paths)}")
        plan.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(plan_paths[-1], "overwrite")
        send_last_plan()
    ledger = replace_table(
        build_ledger(spark, read_plans(*plan_paths), journal_dir),
        table_path(folder, "provider_replies"),
    )
    return ledger.drop("reply_id", "ts", "logged_at", "correlation_id", "elapsed_ns")


def trace_forwarded_calls(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    transport: Transport | None = None,
    dispatch_dir: str | None = None,
    max_claims: int | None = None,
    correlation_header: str = CORRELATION_HEADER,
) -> DataFrame:
    """Run ``deliver_outbox`` and link each outbound call to its inbound request by the correlation ID it was sent with.

    The ID is the request's first ``correlation_header`` value, forwarded unchanged even if empty. It is stored in the
    outbox row, so no access log is needed when ``dispatch_dir`` is set. Running this on the directory of a completed
    delivery does not resend any calls.
    """
    folder = resolve_output_dir(spark, output_dir, "delivery")
    options = {
        "transport": transport,
        "dispatch_dir": dispatch_dir,
        "max_claims": max_claims,
    }
    deliver_outbox(
        spark, input_dir, folder, correlation_header=correlation_header, **options
    )
    schema = "operation string, request_id bigint, correlation_id string, state string"
    return read_output_table(spark, table_path(folder, "provider_replies"), schema)


def _write_outboxes(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    validate: bool,
    rules: Sequence[Rule],
    header: str,
) -> None:
    access_log = read_correlated_access_log(spark, input_dir, header)

    def write_outbox(endpoint: Endpoint) -> DataFrame:
        admitted = read_admitted_requests(
            endpoint, input_dir, access_log, validate, rules
        )
        return replace_table(
            endpoint.outbox(admitted),
            f"{folder}/outbox/{endpoint.operation}",
            file_format=JSON_LINES,
        )

    run_writes_concurrently(
        spark, *(partial(write_outbox, endpoint) for endpoint in ENDPOINTS)
    )


def _read_outboxes(
    spark: SparkSession,
    input_dir: str,
    dispatch_dir: str,
    replay_dir: str | None,
    header: str,
) -> DataFrame:
    def read_outbox(path: str, schema: str) -> DataFrame:
        if not exists(spark, path):
            raise FileNotFoundError(f"There is no outbox at {path}")
        return read_output_table(
            spark, path, f"{schema}, correlation_id string", JSON_LINES
        )

    submissions = [
        read_outbox(f"{dispatch_dir}/outbox/{operation}", _SUBMISSION_OUTBOX_SCHEMA)
        for operation in SUBMISSION_OPERATIONS
    ]
    if replay_dir is not None:
        released = read_outbox(f"{replay_dir}/outbox", _SUBMISSION_OUTBOX_SCHEMA)
        released = authorise_requests(
            released.drop("correlation_id"),
            read_correlated_access_log(spark, input_dir, header),
        )
        submissions.append(released.filter("refusal IS NULL").drop("refusal"))
    return union_outbox_calls(
        reduce(DataFrame.unionByName, submissions),
        read_outbox(f"{dispatch_dir}/outbox/{QUERY}", _QUERY_OUTBOX_SCHEMA),
        read_outbox(f"{dispatch_dir}/outbox/{CLAIMANT_CHECK}", _CHECK_OUTBOX_SCHEMA),
    )
