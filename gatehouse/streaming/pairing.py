"""Stateful join of provider calls and replies across micro-batches.

A native stream-stream join stores every reply in its request's partition, which skews on hot keys. The call is needed
to tell which reply matters, so this module joins calls onto replies and each task keeps only the earliest valid one.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_micros,
    when,
)

from gatehouse.functions.times import MICROSECOND, logged_late, shift_timestamp
from gatehouse.operators.exchanges import EXCHANGE_COLUMNS, exchange_columns
from gatehouse.operators.skew import lookup_join
from gatehouse.records.exchange import REPLY_TIMEOUT
from gatehouse.sources.backlog import DONE, DUE, Backlog, BacklogPart
from gatehouse.sources.manifests import read_latest_manifest, write_manifest
from gatehouse.sources.sinks import read_output_table, run_writes_concurrently
from gatehouse.sources.storage import drop_temp_tables, stage
from gatehouse.streaming.runner import write_batch
from gatehouse.streaming.sightings import multiplex_streams, demultiplex_batch

# If a request has more replies than this in one batch, its call is looked up immediately instead of when it is due.
HOT_KEY_REPLY_THRESHOLD = 8

# Call rows have a ``ts`` and the earliest valid ``reply`` so far. Unmatched reply rows have a ``reply`` but no ``ts``.
_PENDING_CALLS_SCHEMA = """
    request_id bigint, operation string, ts timestamp,
    reply struct<ts: timestamp, reply_id: bigint, upstream_status: int>"""
_BEFORE_ALL, _AFTER_ALL = -(2**62), 2**62
_FINAL_BATCH_ID = -1


@dataclass(frozen=True)
class _JoinProgress:
    """The last committed batch id, the backlog parts holding pending rows, and each log's maximum ``logged_at``."""

    batch: int = -1
    parts: Sequence[BacklogPart] = ()
    calls_clock: int = _BEFORE_ALL
    replies_clock: int = _BEFORE_ALL


@dataclass(frozen=True)
class StreamingExchangeJoiner:
    """Joins call and reply logs that arrive in ``logged_at`` order, storing its tables in ``folder``.

    Pending calls are buffered in the ``open`` backlog, which a batch appends to but does not rewrite. Unmatched replies
    are buffered there too, one per request and timestamp, until they match a call or no on-time call could match them.
    Buffered rows are joined when their parts are merged, or otherwise when they are due. For a hot key, the call is
    copied from the backlog into the batch so that its replies reduce to one row.
    """

    spark: SparkSession
    folder: str
    lateness: timedelta

    def arrivals(self, calls: DataFrame, replies: DataFrame) -> DataFrame:
        """Build the multiplexed input stream for ``advance``. Only late replies keep their body and error text."""
        is_late = logged_late(self.lateness)
        text_columns = {
            name: when(is_late, col(name))
            for name in ("response_body", "transport_error")
        }
        return multiplex_streams(calls=calls, replies=replies.withColumns(text_columns))

    def advance(self, batch: DataFrame, number: int) -> None:
        """Process a micro-batch, appending finalised calls to ``exchanges`` and rejected rows to ``too_late``."""
        previous_progress = self._progress()
        if number <= previous_progress.batch:
            return
        row_count, calls_clock, replies_clock = batch.agg(
            count("*"),
            greatest(
                F.max(unix_micros("calls.logged_at")),
                lit(previous_progress.calls_clock),
            ),
            greatest(
                F.max(unix_micros("replies.logged_at")),
                lit(previous_progress.replies_clock),
            ),
        ).first()
        next_progress = replace(
            previous_progress,
            batch=number,
            calls_clock=calls_clock,
            replies_clock=replies_clock,
        )
        is_behind_watermark = unix_micros("ts") < self._horizon(previous_progress)
        rejection_reason = when(logged_late(self.lateness), "logged_late").when(
            is_behind_watermark, "out_of_order"
        )
        calls_df, replies_df = (
            df.withColumn("reason", rejection_reason) for df in demultiplex_batch(batch)
        )
        rejected_df = calls_df.unionByName(replies_df, allowMissingColumns=True).filter(
            isnotnull("reason")
        )

        reply_struct = struct("ts", "reply_id", "upstream_status").alias("reply")
        valid_calls_df = calls_df.filter(isnull("reason")).select(
            "request_id", "operation", "ts"
        )
        valid_replies_df = replies_df.filter(isnull("reason")).select(
            "request_id", reply_struct
        )
        parts, _ = run_writes_concurrently(
            self.spark,
            lambda: self._pair(
                valid_calls_df, valid_replies_df, row_count, next_progress
            ),
            lambda: write_batch(rejected_df, f"{self.folder}/too_late", number),
        )
        self._commit(replace(next_progress, parts=parts))

    def close(self) -> None:
        """Mark both logs complete and finalise all pending calls. Rows that arrive afterwards are out of order."""
        previous_progress = self._progress()
        if previous_progress.calls_clock != _AFTER_ALL:
            next_progress = replace(
                previous_progress, calls_clock=_AFTER_ALL, replies_clock=_AFTER_ALL
            )
            pending_df = self._backlog.read(previous_progress.parts)
            joined_df = (
                _select_earliest_replies(pending_df)
                if len(previous_progress.parts) > 1
                else pending_df
            )
            self._commit(
                replace(
                    next_progress,
                    parts=self._settle(joined_df, next_progress, _FINAL_BATCH_ID),
                )
            )

    def open_rows(self) -> DataFrame:
        """Return the pending calls and replies as stored in the backlog."""
        return self._backlog.read(self._progress().parts)

    def settled(self) -> DataFrame:
        """Return the exchanges emitted so far."""
        return read_output_table(
            self.spark,
            f"{self.folder}/exchanges",
            _to_exchanges(self._backlog.read([])).schema,
        )

    @property
    def _backlog(self) -> Backlog:
        return Backlog(self.spark, f"{self.folder}/open", _PENDING_CALLS_SCHEMA)

    def _pair(
        self, sent: DataFrame, received: DataFrame, size: int, progress: _JoinProgress
    ) -> list[BacklogPart]:
        """Join a batch with the backlog rows selected for it, emit finalised calls, and return the pending parts."""
        backlog_df, remaining_parts = self._backlog.take(
            progress.parts, size, self._horizon(progress)
        )
        combined_df = backlog_df.unionByName(
            sent, allowMissingColumns=True
        ).unionByName(received, allowMissingColumns=True)
        hot_keys_df = (
            received.groupBy("request_id")
            .count()
            .filter(col("count") > HOT_KEY_REPLY_THRESHOLD)
            .select("request_id")
        )
        try:
            if remaining_parts and not hot_keys_df.isEmpty():
                hot_keys_df = stage(hot_keys_df)
                pending_calls_df = self._backlog.read(remaining_parts).filter(
                    isnotnull("ts")
                )
                combined_df = combined_df.unionByName(
                    lookup_join(
                        pending_calls_df, hot_keys_df, ["request_id"], "left_semi"
                    )
                )
            return remaining_parts + self._settle(
                _select_earliest_replies(combined_df), progress, progress.batch
            )
        finally:
            drop_temp_tables(hot_keys_df)

    def _settle(
        self, rows: DataFrame, progress: _JoinProgress, number: int
    ) -> list[BacklogPart]:
        """Emit calls whose reply deadline is behind the watermark, and write any pending rows as a new backlog part."""
        watermark = self._horizon(progress)
        is_call = isnotnull("ts")
        due_micros = unix_micros(coalesce("ts", "reply.ts"))
        is_final = is_call & (due_micros + REPLY_TIMEOUT // MICROSECOND < watermark)
        retained_df = rows.filter(is_call | (due_micros >= watermark)).withColumns(
            {DUE: due_micros, DONE: is_final}
        )
        finalized_df, part_dir = self._backlog.write(retained_df, progress.parts)
        parts, _ = run_writes_concurrently(
            self.spark,
            lambda: self._backlog.parts_in(part_dir),
            lambda: write_batch(
                _to_exchanges(finalized_df), f"{self.folder}/exchanges", number
            ),
        )
        return parts

    def _horizon(self, progress: _JoinProgress) -> int:
        """Return the watermark in epoch microseconds: the earliest ``ts`` that a future on-time row can have."""
        return (
            min(progress.calls_clock, progress.replies_clock)
            - self.lateness // MICROSECOND
        )

    def _progress(self) -> _JoinProgress:
        stored_progress = _JoinProgress(
            **read_latest_manifest(self.spark, f"{self.folder}/open") or {}
        )
        return replace(
            stored_progress,
            parts=[BacklogPart(*part) for part in stored_progress.parts],
        )

    def _commit(self, progress: _JoinProgress) -> None:
        write_manifest(self.spark, f"{self.folder}/open", asdict(progress))


def _select_earliest_replies(rows: DataFrame) -> DataFrame:
    """Return each call with its earliest reply within the timeout, plus one unmatched reply per request and timestamp."""
    is_unmatched = isnull("ts")
    calls_df = rows.filter(~is_unmatched)
    replies_df = rows.filter(is_unmatched).select("request_id", "reply")
    joined_df = lookup_join(
        replies_df, calls_df.select("request_id", "ts").distinct(), ["request_id"]
    )
    candidates_df = joined_df.filter(
        is_unmatched
        | col("reply.ts").between(col("ts"), shift_timestamp("ts", REPLY_TIMEOUT))
    )
    return (
        calls_df.unionByName(candidates_df, allowMissingColumns=True)
        .groupBy("request_id", "ts", when(is_unmatched, col("reply.ts")))
        .agg(F.max("operation").alias("operation"), F.min("reply").alias("reply"))
        .select(*calls_df.columns)
    )


def _to_exchanges(calls: DataFrame) -> DataFrame:
    return calls.withColumns(exchange_columns()).select(*EXCHANGE_COLUMNS)
