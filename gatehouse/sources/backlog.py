"""Storage for pending rows, laid out so that a batch processes new and due rows without scanning the whole backlog."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gatehouse.sources.bucketed import pop_parts_to_compact
from gatehouse.sources.sinks import replace_table
from gatehouse.sources.storage import create_empty_df

DUE = "due"
DONE = "done"


class BacklogPart(NamedTuple):
    """Metadata for the ``rows`` one batch left pending. Those due from ``first`` to ``last`` are still unconsumed."""

    folder: int
    rows: int
    first: int
    last: int


@dataclass(frozen=True)
class Backlog:
    """A stack of parts, oldest first, whose rows follow ``schema`` and are sorted by an integer ``due`` column.

    Each batch compacts the newest parts as long as they are not much larger than the batch. From the other parts it
    reads only the due rows, using Parquet's page index to skip the rest. It then writes one new part. The part count
    and the write amplification therefore grow logarithmically with the number of batches a row stays pending.

    The caller tracks the list of parts in its manifest. A new part reuses a directory that this list does not
    reference, so storage stays bounded and a replayed batch finds its input state intact.
    """

    spark: SparkSession
    path: str
    schema: str

    def read(self, parts: Sequence[BacklogPart]) -> DataFrame:
        """Read the pending rows of the given parts."""
        return self._read(parts).drop(DUE)

    def take(
        self, parts: Sequence[BacklogPart], incoming_count: int, horizon: int
    ) -> tuple[DataFrame, list[BacklogPart]]:
        """Return the rows a batch should process, including all due before ``horizon``, and the remaining parts."""
        large_parts = list(parts)
        small_parts = pop_parts_to_compact(large_parts, incoming_count)
        due_df = self._read(
            [part for part in large_parts if part.first < horizon]
        ).filter(col(DUE) < horizon)
        remaining_parts = [
            part._replace(first=max(part.first, horizon))
            for part in large_parts
            if part.last >= horizon
        ]
        return self._read(small_parts).union(due_df).drop(DUE), remaining_parts

    def write(
        self, rows: DataFrame, active_parts: Sequence[BacklogPart]
    ) -> tuple[DataFrame, int]:
        """Write rows with additional ``due`` and ``done`` columns. Return the done rows and the directory id."""
        folder_id = next(
            candidate
            for candidate in count()
            if all(part.folder != candidate for part in active_parts)
        )
        sorted_df = rows.withColumn(DONE, col(DONE).cast("int")).sortWithinPartitions(
            DONE, DUE
        )
        stored_df = replace_table(sorted_df, f"{self.path}/{folder_id}", [DONE])
        return stored_df.filter(col(DONE) == 1).drop(DONE, DUE), folder_id

    def parts_in(self, folder_id: int) -> list[BacklogPart]:
        """Return a list with the part written to a directory, or an empty list if all its rows are done."""
        row_count, min_due, max_due = (
            self._waiting(folder_id).agg(F.count("*"), F.min(DUE), F.max(DUE)).first()
        )
        return (
            [BacklogPart(folder_id, row_count, min_due, max_due)] if row_count else []
        )

    def _read(self, parts: Sequence[BacklogPart]) -> DataFrame:
        pending_dfs = (
            self._waiting(part.folder).filter(col(DUE) >= part.first) for part in parts
        )
        return reduce(
            lambda left, right: left.union(right),
            pending_dfs,
            create_empty_df(self.spark, self._stored_schema),
        )

    def _waiting(self, folder_id: int) -> DataFrame:
        stored_df = self.spark.read.schema(
            f"{self._stored_schema}, {DONE} int"
        ).parquet(f"{self.path}/{folder_id}")
        return stored_df.filter(col(DONE) == 0).drop(DONE)

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, {DUE} bigint"
