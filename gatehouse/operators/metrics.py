"""Gateway latency, error and alert metrics, aggregated from provider replies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    isnotnull,
    percentile_approx,
    zeroifnull,
)

from gatehouse.functions.durations import duration_text
from gatehouse.functions.numbers import safe_divide
from gatehouse.operators.outcomes import alert
from gatehouse.operators.percentiles import exact_percentiles
from gatehouse.records.exchange import OPERATIONS, is_operation, reply_latency_ns

ALL = "all"
PERCENTILES = {"p50_ns": 50, "p95_ns": 95, "p99_ns": 99}

# The sketch's rank error is the inverse of this: 0.02 percentage points.
_SKETCH_ACCURACY = 5000


def extract_measurements(replies: DataFrame) -> DataFrame:
    """Filter replies to the four known operations and derive ``alert`` and a validated ``elapsed_ns``."""
    return replies.filter(is_operation(*OPERATIONS)).select(
        "reply_id",
        "request_id",
        "ts",
        "operation",
        "nino",
        "upstream_status",
        alert().alias("alert"),
        reply_latency_ns().alias("elapsed_ns"),
    )


def summarize_latency(
    measurements: DataFrame, by: Sequence[str], exact: bool = False
) -> DataFrame:
    """Compute the count, min, max, mean and percentiles of ``elapsed_ns`` per group, with human-readable durations.

    Approximate percentiles take one pass, using a mergeable sketch. Exact percentiles take two.
    """
    if exact:
        summary = exact_percentiles(
            measurements, by, "elapsed_ns", PERCENTILES
        ).withColumnsRenamed(
            {"count": "timed", "min": "min_ns", "mean": "mean_ns", "max": "max_ns"}
        )
    else:
        quantiles = [percent / 100 for percent in PERCENTILES.values()]
        summary = (
            measurements.groupBy(*by)
            .agg(
                count("elapsed_ns").alias("timed"),
                F.min("elapsed_ns").alias("min_ns"),
                avg("elapsed_ns").alias("mean_ns"),
                F.max("elapsed_ns").alias("max_ns"),
                percentile_approx("elapsed_ns", quantiles, _SKETCH_ACCURACY).alias(
                    "estimates"
                ),
            )
            .withColumns(
                {
                    name: col("estimates")[index]
                    for index, name in enumerate(PERCENTILES)
                }
            )
            .drop("estimates")
        )
    return summary.withColumns(
        {
            "p50_text": duration_text(col("p50_ns")),
            "max_text": duration_text(col("max_ns")),
        }
    )


def count_errors(measurements: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute reply count, error count and error rate by non-null string columns, with subtotals labelled ``all``."""
    counts = measurements.groupBy(*by).agg(
        count("*").alias("replies"), count("alert").alias("errors")
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in ("replies", "errors")]
    # A rollup would give no grand total when there are no replies.
    subtotals = counts.groupingSets(
        [by[:depth] for depth in range(1, len(by) + 1)], *by
    ).agg(*sums)
    totals = subtotals.unionByName(counts.agg(*sums), allowMissingColumns=True)
    return totals.fillna(ALL, list(by)).withColumn(
        "error_rate", safe_divide("errors", "replies")
    )


def summarize_alerts(measurements: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each alert's count, number of distinct people affected, and first and last timestamps."""
    return (
        measurements.filter(isnotnull("alert"))
        .groupBy(*by, "alert")
        .agg(
            count("*").alias("alerts"),
            count_distinct("nino").alias("people"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
