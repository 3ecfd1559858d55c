"""Skew-resistant running totals and previous/next values over each key's ordered rows.

A plain window sorts all rows of a key in one task. This module samples keys and sort values to detect
hot keys and range-partition them into evenly sized runs. Window functions are evaluated within each run
after a single shuffle, and a small broadcast table propagates each run's aggregate to the key's other runs.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from gatehouse.operators.skew import fits_broadcast

_KEY = "_key"
_RUN = "_run"
_CUTS = "_cuts"
_RUNS_PER_PARTITION = 8
_SAMPLES_PER_RUN = 20


@dataclass(frozen=True)
class Measure:
    """A window aggregate over the rows of a key that strictly precede, or strictly follow, the current row."""

    value: Column
    adds_up: bool
    looks_ahead: bool

    def beyond(
        self, column: str, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        """Evaluate the measure over the preceding rows, or the following rows if ``looks_ahead`` is set."""
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
        frame = window.rowsBetween(Window.unboundedPreceding, -1)
        return (F.sum(column) if self.adds_up else last(column, ignorenulls=True)).over(
            frame
        )

    def of_run(self, column: str, order: Sequence[str]) -> Column:
        """Return the partial aggregate of a whole run, to be propagated to other runs."""
        if self.adds_up:
            return F.sum(column)
        agg_func = min_by if self.looks_ahead else max_by
        return agg_func(column, when(isnotnull(column), struct(*order)))

    def combine(self, local: Column, carry: Column) -> Column:
        """Merge the result within a run with the value carried over from other runs."""
        return (
            zeroifnull(local) + zeroifnull(carry)
            if self.adds_up
            else coalesce(local, carry)
        )


def total_before(value: Column) -> Measure:
    """Return a measure that sums the preceding rows, defaulting to 0."""
    return Measure(value, adds_up=True, looks_ahead=False)


def total_after(value: Column) -> Measure:
    """Return a measure that sums the following rows, defaulting to 0."""
    return Measure(value, adds_up=True, looks_ahead=True)


def last_before(value: Column) -> Measure:
    """Return a measure for the last non-null value in the preceding rows."""
    return Measure(value, adds_up=False, looks_ahead=False)


def first_after(value: Column) -> Measure:
    """Return a measure for the first non-null value in the following rows."""
    return Measure(value, adds_up=False, looks_ahead=True)


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    like: DataFrame | None = None,
    **measures: Measure,
) -> DataFrame:
    """Add a column for each measure. ``order`` must uniquely identify the rows within a key.

    Nothing is persisted. Only ``keys`` and ``order`` are sampled, and if any key is hot, the measure inputs are read
    twice. ``df`` must therefore be deterministic, and should be staged if it is expensive to compute. The result does
    not depend on the split points, so ``like`` can supply a cheaper table with a similar distribution to sample, such
    as the source log. If the key and order columns are small enough to broadcast, no key is split.
    """
    values_df = df.withColumns(
        {name: measure.value for name, measure in measures.items()}
    )
    sort_key = struct(*order)
    sort_keys_df = (df if like is None else like).select(
        struct(*keys).alias(_KEY), sort_key.alias("moment")
    )
    if (
        fits_broadcast(sort_keys_df)
        or not (split_points := _compute_split_points(sort_keys_df)).num_rows
    ):
        window_cols = {
            name: m.combine(m.beyond(name, keys, order), lit(None))
            for name, m in measures.items()
        }
        return values_df.withColumns(window_cols)
    runs_df = _assign_run_ids(
        values_df.withColumn(_KEY, struct(*keys)), sort_key, split_points
    )
    carry_cols = (
        m.beyond(name, [_KEY], [_RUN]).alias(_carry_column_name(name))
        for name, m in measures.items()
    )
    # Safe to broadcast: this table has at most two rows per split point.
    carry_df = (
        runs_df.filter(isnotnull(_CUTS))
        .groupBy(_KEY, _RUN)
        .agg(*(m.of_run(name, order).alias(name) for name, m in measures.items()))
        .select(_KEY, _RUN, *carry_cols)
    )
    return (
        runs_df.drop(_KEY, _CUTS)
        .withColumns(
            {name: m.beyond(name, [_RUN, *keys], order) for name, m in measures.items()}
        )
        .withColumn(_KEY, struct(*keys))
        .join(broadcast(carry_df), [_KEY, _RUN], "left")
        .withColumns(
            {
                name: m.combine(col(name), col(_carry_column_name(name)))
                for name, m in measures.items()
            }
        )
        .select(*values_df.columns)
    )


def _carry_column_name(name: str) -> str:
    return f"_carried_{name}"


def _compute_split_points(sort_keys_df: DataFrame) -> pa.Table:
    """Return the sorted run boundaries of each hot key, targeting a few runs per shuffle partition."""
    num_runs = _RUNS_PER_PARTITION * int(
        sort_keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return (
        sort_keys_df.sample(
            min(1.0, _SAMPLES_PER_RUN * num_runs / max(sort_keys_df.count(), 1)), seed=0
        )
        .withColumn(
            "rank", row_number().over(Window.partitionBy(_KEY).orderBy("moment"))
        )
        .filter(col("rank") % _SAMPLES_PER_RUN == 0)
        .groupBy(_KEY)
        .agg(sort_array(collect_list("moment")).alias(_CUTS))
        .toArrow()
    )


def _assign_run_ids(df: DataFrame, sort_key: Column, splits: pa.Table) -> DataFrame:
    """Assign each row a run ID: the number of its key's split points at or before it, found by binary search."""
    runs_df = df.join(
        broadcast(df.sparkSession.createDataFrame(splits)), _KEY, "left"
    ).withColumn(_RUN, lit(0))
    for bit in reversed(range(max(map(len, splits[_CUTS])).bit_length())):
        probe = col(_RUN) + (1 << bit)
        runs_df = runs_df.withColumn(
            _RUN, when(get(_CUTS, probe - 1) <= sort_key, probe).otherwise(col(_RUN))
        )
    return runs_df


def count_overlaps(
    df: DataFrame,
    keys: Sequence[str],
    start: Column,
    end: Column,
    like: DataFrame | None = None,
) -> DataFrame:
    """Count the concurrent intervals per key at each interval start time. ``end`` is exclusive.

    Returns the keys, the time ``at``, and the number of intervals ``started`` and ``open`` at that time.
    ``like`` works as in ``ordered_scan``, and only needs the keys and ``start``.
    """
    endpoints = array(
        struct(start.alias("at"), lit(1).alias("step")),
        struct(end.alias("at"), lit(-1).alias("step")),
    )
    deltas_df = (
        df.select(*keys, inline(endpoints))
        .groupBy(*keys, "at")
        .agg(F.sum("step").alias("change"), count_if(col("step") > 0).alias("started"))
    )
    starts_df = (df if like is None else like).select(*keys, start.alias("at"))
    return (
        ordered_scan(
            deltas_df, keys, ["at"], starts_df, already_open=total_before(col("change"))
        )
        .filter(col("started") > 0)
        .select(
            *keys, "at", "started", (col("already_open") + col("change")).alias("open")
        )
    )


def peak_overlap(overlaps_df: DataFrame, by: Sequence[Column | str]) -> DataFrame:
    """Aggregate ``count_overlaps`` output per group: total ``started``, ``peak`` and the earliest ``peak_at``."""
    return overlaps_df.groupBy(*by).agg(
        F.sum("started").alias("started"),
        F.max("open").alias("peak"),
        min_by("at", struct(-col("open"), "at")).alias("peak_at"),
    )
