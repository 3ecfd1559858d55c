"""Match each provider call to its first reply."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first, isnull, struct, when

from gatehouse.functions.times import micros_between, shift_timestamp
from gatehouse.operators.outcomes import TRANSPORT_ERROR
from gatehouse.operators.skew import salt_hot_keys
from gatehouse.records.exchange import REPLY_TIMEOUT

REPLIED = "replied"
TIMEOUT = "timeout"

EXCHANGE_COLUMNS = (
    "request_id",
    "operation",
    "state",
    "reply_id",
    "upstream_status",
    "wait_us",
)


def attach_first_reply(
    requests: DataFrame,
    replies: DataFrame,
    fields: Sequence[str],
    timeout: timedelta | None = REPLY_TIMEOUT,
    same: Sequence[str] = (),
    key: Sequence[str] = ("request_id",),
) -> DataFrame:
    """Add ``reply`` to deduplicated requests: the earliest reply between the request's ``ts`` and the timeout.

    ``reply`` is a struct of ``ts``, ``reply_id`` and ``fields``, or null if none arrived in time. Both
    bounds are inclusive, and ties are broken by lowest id. Duplicate replies do not affect the result.
    A reply matches only if it equals the request on the columns listed in ``same``.
    ``key`` is the join key, which must uniquely identify a request.
    """
    reply_df = replies.select(
        *key, struct("ts", "reply_id", *fields, *same).alias("reply")
    )
    reply_df, request_df, join_keys = salt_hot_keys(reply_df, requests, key)
    is_match = col("reply.ts") >= col("ts")
    if timeout is not None:
        is_match &= col("reply.ts") <= shift_timestamp("ts", timeout)
    for name in same:
        is_match &= col("reply")[name] == col(name)
    request_columns = (
        first(name).alias(name) for name in requests.columns if name not in key
    )
    first_reply = F.min(when(is_match, col("reply")))
    return (
        request_df.join(reply_df, join_keys, "left")
        .groupBy(*key)
        .agg(*request_columns, first_reply.alias("reply"))
    )


def exchange_columns() -> dict[str, Column]:
    """Return the exchange columns derived from a call's ``ts`` and ``reply``."""
    state = (
        when(isnull("reply"), TIMEOUT)
        .when(isnull("reply.upstream_status"), TRANSPORT_ERROR)
        .otherwise(REPLIED)
    )
    return {
        "state": state,
        "reply_id": col("reply.reply_id"),
        "upstream_status": col("reply.upstream_status"),
        "wait_us": micros_between("ts", "reply.ts"),
    }


def pair_exchanges(
    calls: DataFrame, replies: DataFrame, timeout: timedelta = REPLY_TIMEOUT
) -> DataFrame:
    """Deduplicate calls and match each to its first reply within the timeout.

    Adds ``state`` (``replied``, ``transport_error`` or ``timeout``), the reply's ``reply_id`` and
    ``upstream_status``, the wait in ``wait_us``, and ``settled_at``, the time of the reply or timeout.
    """
    matched = attach_first_reply(
        calls.dropDuplicates(["request_id"]), replies, ["upstream_status"], timeout
    )
    settled_at = coalesce("reply.ts", shift_timestamp("ts", timeout))
    return matched.withColumns({**exchange_columns(), "settled_at": settled_at}).drop(
        "reply"
    )
