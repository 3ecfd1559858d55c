"""Shuffle large numbers of small records by packing them into a few large rows.

A packet is a row holding all of one batch's records for one destination, with a binary array per field. The number of
buckets grows with the corpus while the batch size does not, so with direct routing packets would shrink to a single
record each. Above ``fan_out`` buckets, records are therefore shuffled in two hops over a square grid of buckets: first
to a relay in their target bucket's row, in a column chosen per batch, and then along that row. On each hop a sender
addresses only the square root of the bucket count, and a receiver gets about one bucket's worth of records.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from gatehouse.llm.arrays import (
    to_binary_array,
    from_binary_array,
    mark_run_starts,
    splitmix64_mix,
)

FAN_OUT = 4096
# Above this many buckets, each task processes several buckets sequentially.
MAX_TASKS = 200_000

_COLUMN_DTYPE = "<u2"

FieldArrays = dict[str, np.ndarray]
RecordLayout = Mapping[str, str]


def group_by_bucket(df: DataFrame, bucket_col: str, num_buckets: int) -> GroupedData:
    """Group rows by an int bucket id, spreading buckets evenly over tasks to avoid the skew of hash partitioning."""
    return df.repartitionById(min(num_buckets, MAX_TASKS), bucket_col).groupBy(
        bucket_col
    )


def unpack_records(packets: pa.Table, layout: RecordLayout) -> FieldArrays:
    """Unpack all records of the given layout into one array per field."""
    return {
        field: from_binary_array(packets[field], dtype)
        for field, dtype in layout.items()
    }


@dataclass(frozen=True)
class PacketRouter:
    """Routes records to ``buckets``. Each entry in ``layouts`` maps the fields of one record type to NumPy dtypes."""

    layouts: tuple[RecordLayout, ...]
    buckets: int
    fan_out: int = FAN_OUT

    @property
    def schema(self) -> str:
        """The packet schema as a DDL string."""
        return ", ".join(["key int", *(f"{field} binary" for field in self._types)])

    def pack(self, fields: FieldArrays, routing_keys: np.ndarray) -> pa.RecordBatch:
        """Pack records of one layout so that those with equal ``routing_keys`` are routed to the same bucket."""
        bucket = splitmix64_mix(routing_keys) % np.uint64(self.buckets)
        if self._width == 1:
            return self._packets(fields, bucket)
        target_column = bucket % np.uint64(self._width)
        # The relay does not depend on record order, so a retried task routes its records the same way.
        relay_column = (
            sum(int(splitmix64_mix(values).sum()) for values in fields.values())
            % self._width
        )
        return self._packets(
            fields | {"column": target_column},
            bucket - target_column + np.uint64(relay_column),
        )

    def deliver(
        self,
        packets: DataFrame,
        process_bucket: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Shuffle packets and call ``process_bucket`` once per bucket with all of that bucket's packets."""
        if self._width > 1:
            relay_groups = group_by_bucket(packets, "key", self.buckets)
            packets = relay_groups.applyInArrow(
                lambda relay_packets: self._pass_on(relay_packets), self.schema
            )
        return group_by_bucket(packets, "key", self.buckets).applyInArrow(
            process_bucket, schema
        )

    @property
    def _width(self) -> int:
        """The number of buckets in a row of the grid."""
        return 1 if self.buckets <= self.fan_out else math.isqrt(self.buckets - 1) + 1

    @property
    def _types(self) -> RecordLayout:
        return {
            field: dtype for layout in self.layouts for field, dtype in layout.items()
        } | {"column": _COLUMN_DTYPE}

    def _pass_on(self, packets: pa.Table) -> pa.Table:
        """Repack the packets received by one relay for the target buckets in its grid row."""
        row_start = packets["key"][0].as_py() // self._width * self._width
        batches = []
        for layout in self.layouts:
            layout_packets = packets.filter(packets[next(iter(layout))].is_valid())
            target_columns = from_binary_array(
                layout_packets["column"], _COLUMN_DTYPE
            ).astype(np.int64)
            batches.append(
                self._packets(
                    unpack_records(layout_packets, layout), row_start + target_columns
                )
            )
        return pa.Table.from_batches(batches)

    def _packets(self, fields: FieldArrays, keys: np.ndarray) -> pa.RecordBatch:
        keys = keys.astype(np.min_scalar_type(self.buckets + self._width))
        order = np.argsort(keys, kind="stable")
        run_starts = np.flatnonzero(mark_run_starts(keys[order]))
        offsets = np.append(run_starts, len(order))
        packets = {"key": keys[order[run_starts]].astype(np.int32)}
        for field, dtype in self._types.items():
            if field in fields:
                packets[field] = to_binary_array(
                    fields[field].astype(dtype, copy=False)[order], offsets
                )
            else:
                packets[field] = pa.nulls(len(run_starts), pa.binary())
        return pa.record_batch(packets)
