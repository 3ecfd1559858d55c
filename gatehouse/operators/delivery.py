"""At-most-once delivery of outbox rows to providers from Spark tasks.

Spark may run a task twice, so tasks keep a journal on shared storage. A task claims a small batch of calls in the
journal before sending them and records their responses afterwards. A retry resumes after the last claim. A claim lacks
a response only if its attempt crashed or was superseded by another, and that call is reported as in doubt.
"""

import sys
import time
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    desc,
    get,
    get_json_object,
    greatest,
    isnotnull,
    lit,
    pmod,
    row_number,
    size,
    struct,
    substr,
    timestamp_micros,
    transform,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gatehouse.functions.times import micros_between, shift_timestamp
from gatehouse.operators.exchanges import REPLIED, TIMEOUT, attach_first_reply
from gatehouse.operators.journal import ENTRY_SCHEMA, IN_DOUBT, LaneJournal
from gatehouse.operators.ordered import ordered_scan, total_before
from gatehouse.operators.outbox import CLAIMANT_PATH
from gatehouse.operators.outcomes import TRANSPORT_ERROR
from gatehouse.operators.privacy import CORRELATION_HEADER, validate_forwardable_header
from gatehouse.operators.skew import lookup_join
from gatehouse.records.exchange import (
    CLAIMANT_CHECK,
    CREATE,
    QUERY,
    REPLY_TIMEOUT,
    UPDATE_EMAIL,
    is_operation,
    provider,
)
from gatehouse.sources.sinks import read_output_table
from gatehouse.sources.storage import to_arrow_uri, stage
from gatehouse.sources.transport import ProviderRequest, Transport

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CALL_KEY = ["operation", "request_id"]
PLAN_SCHEMA = """
    request_id bigint, ts timestamp, operation string, nino string, method string, path string, correlation_id string,
    query array<struct<name: string, value: string>>, body string, turn bigint, lane int, claim_size int"""

# Spark sorts quickly only when the leading column has high cardinality, so join and grouping keys put the id first.
_CALL_JOIN_KEYS = ["request_id", "operation"]
_REPLY_FIELDS = ["upstream_status", "response_body", "transport_error", "elapsed_ns"]


def union_outbox_calls(
    submissions: DataFrame, queries: DataFrame, checks: DataFrame
) -> DataFrame:
    """Union the three outboxes into a common schema and deduplicate the calls."""

    def query_param(name: Column | str, value: Column) -> Column:
        return struct(lit(name).alias("name"), value.alias("value"))

    def select_calls(outbox: DataFrame, **columns: Column | str) -> DataFrame:
        call_columns = (lit(value).alias(name) for name, value in columns.items())
        return outbox.select("request_id", "ts", "correlation_id", *call_columns)

    check_params = {
        "systemId": "system_id",
        "thresholdAmount": "threshold_amount",
        "transactionId": "transaction_id",
    }
    call_dfs = [
        select_calls(
            submissions,
            operation=when(col("method") == "POST", CREATE).otherwise(UPDATE_EMAIL),
            nino=get_json_object("payload", "$.nino"),
            method=col("method"),
            path="/account",
            body=col("payload"),
        ),
        select_calls(
            queries,
            operation=QUERY,
            nino=get(F.filter("pairs", lambda param: param["name"] == "nino"), 0)[
                "value"
            ],
            method="GET",
            path=concat(lit("/"), "resource"),
            query=transform(
                "pairs", lambda param: query_param(param["name"], param["value"])
            ),
        ),
        select_calls(
            checks,
            operation=CLAIMANT_CHECK,
            nino=substr("path", lit(len(CLAIMANT_PATH) + 1)),
            method="GET",
            path=col("path"),
            query=array(
                *(
                    query_param(name, col(column))
                    for name, column in check_params.items()
                )
            ),
        ),
    ]
    # Outboxes have few duplicates, so deduplicating before the shuffle would add a needless sort of every payload.
    all_calls = reduce(
        lambda left, right: left.unionByName(right, True), call_dfs
    ).repartition(*_CALL_JOIN_KEYS)
    return all_calls.dropDuplicates(_CALL_JOIN_KEYS)


def plan_calls(
    calls: DataFrame, planned: DataFrame, num_lanes: int, claim_size: int
) -> DataFrame:
    """Partition the calls that are not yet ``planned`` into lanes, each sent by one task in timestamp order.

    A person's submissions share a ``lane``, and ``turn`` is their sequence number. Queries and checks are partitioned
    by request id to avoid skew, since one person may be the subject of very many.
    """
    new_calls = calls.join(planned, _CALL_JOIN_KEYS, "left_anti")
    # A separate predicate for each operation lets the optimiser prune the outboxes that cannot match.
    is_submission = is_operation(CREATE) | is_operation(UPDATE_EMAIL)
    prior_counts = (
        planned.where(is_submission).groupBy("nino").agg(count("*").alias("earlier"))
    )
    numbered = ordered_scan(
        stage(new_calls.where(is_submission)),
        ["nino"],
        ["ts", "request_id"],
        turn=total_before(lit(1)),
    )
    numbered = lookup_join(numbered, prior_counts, ["nino"]).withColumn(
        "turn", col("turn") + zeroifnull("earlier") + 1
    )
    lane = pmod(
        when(is_submission, F.hash("nino")).otherwise(F.hash("request_id")),
        lit(num_lanes),
    )
    return (
        numbered.drop("earlier")
        .unionByName(new_calls.where(~is_submission), allowMissingColumns=True)
        .withColumns({"lane": lane, "claim_size": lit(claim_size)})
    )


def with_recorded_replies(plan: DataFrame, replies: DataFrame) -> DataFrame:
    """Add each call's first logged ``reply`` within the timeout, including ``waited_us``, for a delivery dry run.

    Only keys and timestamps are joined to the replies, so a call's payload is not duplicated for each reply.
    """
    matched = attach_first_reply(
        plan.select(*_CALL_JOIN_KEYS, "ts"), replies, _REPLY_FIELDS, key=_CALL_JOIN_KEYS
    )
    fields = (col("reply")[name].alias(name) for name in _REPLY_FIELDS)
    reply = when(
        isnotnull("reply"),
        struct(*fields, micros_between("ts", "reply.ts").alias("waited_us")),
    )
    return plan.join(
        matched.select(*_CALL_JOIN_KEYS, reply.alias("reply")), _CALL_JOIN_KEYS, "left"
    )


def send_calls(
    plan: DataFrame,
    journal_path: str,
    transport: Transport | None,
    max_claims: int | None = None,
    correlation_header: str = CORRELATION_HEADER,
) -> bool:
    """Send the planned calls that are not yet claimed in the journal, and return True if none remain.

    Each lane stops after ``max_claims`` claims. A call's correlation id, if any, is sent in ``correlation_header``.
    If ``transport`` is None, each call's recorded ``reply`` is replayed instead.
    """
    spark = plan.sparkSession
    if spark.sparkContext.getConf().get("spark.speculation", "false").lower() == "true":
        raise ValueError(
            "Turn spark.speculation off: two attempts at one task could send its calls out of order."
        )
    header, journal_path = validate_forwardable_header(
        correlation_header
    ), to_arrow_uri(spark, journal_path)
    max_lane, claim_size = plan.agg(F.max("lane"), F.max("claim_size")).first()

    def get_response(call: dict) -> dict:
        return (
            _replay_response(call)
            if transport is None
            else _fetch_live_response(call, transport, header)
        )

    def send_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, journal_dir = FileSystem.from_uri(journal_path)
        rows = (
            row for batch in batches for row in _to_python_list(batch.to_struct_array())
        )
        try:
            for lane, lane_calls in groupby(rows, itemgetter("lane")):
                lane_journal = LaneJournal(filesystem, f"{journal_dir}/lane={lane}")
                yield pa.record_batch(
                    {
                        "finished": [
                            _send_lane(
                                lane_calls,
                                lane_journal,
                                get_response,
                                claim_size,
                                max_claims,
                            )
                        ]
                    }
                )
        finally:
            if transport is not None:
                transport.close()

    # Use one partition per lane.
    partitioned = plan.repartitionById(
        (max_lane or 0) + 1, "lane"
    ).sortWithinPartitions("ts", "request_id", "operation")
    calls = partitioned.drop("ts", "nino", "turn", "claim_size").withColumn(
        "provider", provider()
    )
    return (
        calls.mapInArrow(send_partition, "finished boolean")
        .where(~col("finished"))
        .count()
        == 0
    )


def build_ledger(
    spark: SparkSession, planned: DataFrame, journals_path: str
) -> DataFrame:
    """Return one row per claimed call in the reply log schema, plus its ``turn``, ``sends`` and ``state``.

    ``ts`` is in event time: the request timestamp plus the wait for the reply. ``logged_at`` is the wall-clock send
    time, and ``correlation_id`` is the id that was actually sent.
    """
    entries = read_output_table(spark, journals_path, from_arrow_schema(ENTRY_SCHEMA))
    is_resolved = col("state") != IN_DOUBT
    # An attempt writes at most three entries per call: the claim, the response, and that response in a segment.
    resolved_first_window = Window.partitionBy(*_CALL_JOIN_KEYS).orderBy(
        desc("answered_by")
    )
    full_window = resolved_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    send_count = greatest(
        size(collect_set("answered_by").over(full_window)), lit(1)
    ).cast("bigint")
    outcomes = (
        entries.withColumn("answered_by", when(is_resolved, col("attempt")))
        .withColumns(
            {"place": row_number().over(resolved_first_window), "sends": send_count}
        )
        .where(col("place") == 1)
    )
    reply_ts = timestamp_micros(unix_micros("ts") + col("waited_us"))
    return (
        planned.drop("correlation_id")
        .join(outcomes, _CALL_JOIN_KEYS)
        .select(
            xxhash64(*CALL_KEY).alias("reply_id"),
            coalesce(reply_ts, shift_timestamp("ts", REPLY_TIMEOUT)).alias("ts"),
            "logged_at",
            *CALL_KEY,
            "correlation_id",
            "nino",
            "turn",
            "sends",
            "state",
            *_REPLY_FIELDS,
        )
    )


def _to_python_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list like ``to_pylist``, but without creating an Arrow scalar for every value."""
    if pa.types.is_struct(column.type):
        names = [field.name for field in column.type]
        values = [
            dict(zip(names, row))
            for row in zip(*map(_to_python_list, column.flatten()))
        ]
    elif pa.types.is_list(column.type):
        items = _to_python_list(column.values)
        values = [
            items[start:end]
            for start, end in pairwise(column.offsets.to_numpy().tolist())
        ]
    elif pa.types.is_integer(column.type):
        values = column.fill_null(0).to_numpy().tolist()
    elif pa.types.is_string(column.type):
        return column.to_numpy(zero_copy_only=False).tolist()
    else:
        return column.to_pylist()
    for null_index in (
        column.is_null().to_numpy(zero_copy_only=False).nonzero()[0].tolist()
    ):
        values[null_index] = None
    return values


def _send_lane(
    rows: Iterator[dict],
    journal: LaneJournal,
    get_response: Callable[[dict], dict],
    claim_size: int,
    max_claims: int | None,
) -> bool:
    pending_calls = islice(rows, journal.mark, None)
    claim_count = 0
    try:
        while calls := list(islice(pending_calls, claim_size)):
            if claim_count == max_claims:
                return False
            claim_count += 1
            entries = journal.claim(
                [
                    {name: call[name] for name in (*CALL_KEY, "correlation_id")}
                    for call in calls
                ]
            )
            for call, entry in zip(calls, entries):
                entry.update(get_response(call))
    finally:
        journal.compact()
    return True


def _replay_response(call: dict) -> dict:
    if (reply := call["reply"]) is None:
        return {"state": TIMEOUT}
    state = TRANSPORT_ERROR if reply["upstream_status"] is None else REPLIED
    return {**reply, "state": state}


def _fetch_live_response(call: dict, transport: Transport, header: str) -> dict:
    query = [(param["name"], param["value"] or "") for param in call["query"] or ()]
    headers = (
        () if call["correlation_id"] is None else ((header, call["correlation_id"]),)
    )
    request = ProviderRequest(
        call["request_id"],
        call["provider"],
        call["method"],
        call["path"],
        query,
        call["body"],
        headers,
    )
    start_ns = time.perf_counter_ns()
    try:
        status, body = transport.send(request)
        response = {"state": REPLIED, "upstream_status": status, "response_body": body}
    except TimeoutError:
        return {"state": TIMEOUT}
    except Exception as exc:
        response = {
            "state": TRANSPORT_ERROR,
            "transport_error": f"{type(exc).__name__}: {exc}",
        }
    elapsed_ns = time.perf_counter_ns() - start_ns
    return {**response, "elapsed_ns": elapsed_ns, "waited_us": elapsed_ns // 1000}
