"""Tests that skew-aware operators match their standard equivalents and distribute hot keys across partitions."""

import math
import random
from datetime import timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, last, lit, when, zeroifnull

from gatehouse.operators.ordered import (
    count_overlaps,
    first_after,
    last_before,
    ordered_scan,
    total_after,
    total_before,
)
from gatehouse.operators.percentiles import exact_percentiles
from gatehouse.operators.sessions import merge_spans
from gatehouse.operators.skew import fits_broadcast, lookup_join, salt_hot_keys
from gatehouse.session import session_settings
from tests.builders import timestamp_at, create_df, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

ROWS = 24_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where half the rows share one key and instant. Some keys and values are null."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 500).when(row_id % 11 > 0, row_id % 1000)
    columns = {
        "key": key,
        "instant": row_id % 2 * (row_id % 7),
        "value": when(row_id % 5000 < 9, row_id),
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        yield spark.range(ROWS, numPartitions=16).withColumns(columns)


def largest_partition_share(df) -> float:
    return (
        max(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()) / ROWS
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_standard_join(spark, skewed, how):
    lookup_df = spark.range(0, 1000, 5).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    assert collect_sorted_rows(
        lookup_join(skewed, lookup_df, ["key"], how)
    ) == collect_sorted_rows(skewed.join(lookup_df, "key", how))


def test_lookup_join_reduces_partition_skew(spark, skewed):
    lookup_df = spark.range(1000).select(col("id").alias("key"), lit(1).alias("found"))
    assert largest_partition_share(skewed.join(lookup_df, "key", "left")) >= 0.5
    assert largest_partition_share(lookup_join(skewed, lookup_df, ["key"])) < 0.25


def test_salting_is_skipped_without_hot_keys(spark):
    uniform_df = spark.range(100_000)
    assert salt_hot_keys(uniform_df, uniform_df, ["id"]) == (
        uniform_df,
        uniform_df,
        ["id"],
    )


def test_fits_broadcast_respects_threshold(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1MB"}):
        assert fits_broadcast(spark.range(1000))
        assert not fits_broadcast(spark.range(1_000_000))


def test_ordered_scan_matches_window_functions_and_reduces_skew(skewed):
    value = col("value")
    scanned_df = ordered_scan(
        skewed,
        ["key"],
        ["instant", "id"],
        before=total_before(value),
        after=total_after(value),
        previous=last_before(value),
        following=first_after(value),
    )
    preceding_window, following_window = (
        Window.partitionBy("key")
        .orderBy(direction("instant"), direction("id"))
        .rowsBetween(Window.unboundedPreceding, -1)
        for direction in (asc, desc)
    )
    expected_df = skewed.select(
        "*",
        *(
            zeroifnull(F.sum(value).over(window))
            for window in (preceding_window, following_window)
        ),
        *(
            last(value, ignorenulls=True).over(window)
            for window in (preceding_window, following_window)
        ),
    )
    assert collect_sorted_rows(scanned_df) == collect_sorted_rows(expected_df)
    assert largest_partition_share(scanned_df) < 0.15


def test_ordered_scan_result_is_independent_of_range_boundaries(spark, skewed):
    def collect_running_totals(sample_df):
        return collect_sorted_rows(
            ordered_scan(
                skewed, ["key"], ["id"], sample_df, before=total_before(col("value"))
            )
        )

    unrepresentative_df = spark.range(-5000, 5000).withColumn(
        "key", when(col("id") % 3 > 0, 499 + col("id") % 3)
    )
    assert collect_running_totals(unrepresentative_df) == collect_running_totals(
        unrepresentative_df.limit(0)
    )


def test_salted_join_and_scan_are_deterministic_after_shuffle_output_loss(
    spark, skewed
):
    lookup_df = spark.range(1000).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    result_df = lookup_join(
        ordered_scan(skewed, ["key"], ["id"], before=total_before(col("value"))),
        lookup_df,
        ["key"],
    )
    expected_rows = collect_sorted_rows(result_df)
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_sorted_rows(result_df) == expected_rows


def test_count_overlaps_matches_brute_force(spark):
    rng = random.Random(1)
    spans = [
        ("k", start, start + rng.choice([0, 1, 30]))
        for start in rng.choices(range(200), k=300)
    ]
    overlaps_df = count_overlaps(
        create_df(spark, "key string, start int, end int", spans),
        ["key"],
        col("start"),
        col("end"),
    )
    expected = {
        (instant, sum(start <= instant < end for _, start, end in spans))
        for _, instant, _ in spans
    }
    assert collect_sorted_rows(overlaps_df, "at", "open") == sorted(expected)


def test_merge_spans_gap_threshold_is_inclusive(spark):
    span_seconds = [
        (0, 0),
        (60, 60),
        (120.000001, 900),
        (300, 300),
        (960, 960),
        (1021, 1021),
    ]
    rows = [
        ("k", timestamp_at(start), timestamp_at(end), 1) for start, end in span_seconds
    ]
    spans_df = create_df(
        spark,
        "key string, started_at timestamp, ended_at timestamp, events bigint",
        rows,
    )
    assert collect_sorted_rows(
        merge_spans(spans_df, ["key"], timedelta(minutes=1), events=F.sum("events"))
    ) == [
        ("k", timestamp_at(0), timestamp_at(60), 2),
        ("k", timestamp_at(120.000001), timestamp_at(960), 3),
        ("k", timestamp_at(1021), timestamp_at(1021), 1),
    ]


def test_exact_percentiles_match_nearest_rank_method(spark):
    rng = random.Random(2)
    groups = {
        None: [5],
        "all equal": [7] * 50,
        "one bucket": [2**62 + offset for offset in range(100)],
        "wide": [0, *(rng.randrange(10 ** rng.randrange(1, 18)) for _ in range(999))],
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    result_df = exact_percentiles(
        create_df(spark, "name string, value bigint", rows),
        ["name"],
        "value",
        percentiles,
    )
    assert collect_sorted_rows(result_df, "name", "count", *percentiles) == [
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, values in groups.items()
    ]
