"""Per-group minimum covariance determinant (MCD) estimation in pure Spark SQL.

Concentration steps (Rousseeuw and Van Driessen, 1999) refit each group on the points nearest to its current estimate,
which never increases the determinant. Each step is one pass over all points. Points are aggregated into narrow distance
bins, so selecting the nearest needs no sort, and a group of any size reduces to a few hundred rows before the shuffle.
"""

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    floor,
    greatest,
    least,
    lit,
    log2,
    min_by,
    nanvl,
    percentile,
    posexplode,
    struct,
    transform,
)

from gatehouse.operators.skew import lookup_join
from gatehouse.sources.storage import drop_temp_tables, stage

# The reweighting step refits on all points whose squared distance is within this chi-squared quantile.
REWEIGHTING_QUANTILE = 0.975

_BANDS_PER_DOUBLING = 32
_CONVERGENCE_TOLERANCE = 0.01
_RIDGE = 0.01
_NORMAL_IQR = 1.349
_SEARCH_COLUMNS = ("group", "start", "ridge", "log_determinant")


def chi_squared_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-squared CDF using the series expansion of the incomplete gamma function."""
    shape, x = dof / 2, value / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(1000)
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert the chi-squared CDF by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-6:
        mid = (low + high) / 2
        low, high = (
            (mid, high) if chi_squared_cdf(mid, dof) < probability else (low, mid)
        )
    return high


def squared_mahalanobis_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of ``point``, using the same row's ``centre`` and ``precision``."""
    axes = range(dimensions)
    deltas = [f"(point[{i}] - centre[{i}])" for i in axes]
    row_products = [
        " + ".join(f"precision[{i * dimensions + j}] * {deltas[j]}" for j in axes)
        for i in axes
    ]
    return greatest(
        F.expr(
            " + ".join(
                f"{delta} * ({product})" for delta, product in zip(deltas, row_products)
            )
        ),
        lit(0.0),
    )


def fit_robust_covariance(
    points: DataFrame,
    dimensions: int,
    support_fraction: float,
    tie_scale: float,
    reweight: bool = True,
) -> DataFrame:
    """Estimate each ``group``'s ``centre`` and ``precision`` from the tightest ``support_fraction`` of its ``point`` arrays.

    The search runs from two initial estimates, the mean and the median, with each axis scaled by its interquartile range.
    Both iterate until the determinant converges, and the one with the smaller determinant is selected. With ``reweight``,
    the final estimate is refitted on all inliers of that estimate.

    Each variance is regularised with a 1% ridge. An axis with many tied values, such as a mostly zero count, would still
    make the estimate singular, so its ridge also includes the square of ``tie_scale`` times the fraction of points tied
    at the median. Coordinates must be finite, and should be quantised to bound the memory used by the exact quartiles.
    """
    estimates = stage(_initialise_estimates(points, dimensions, tie_scale))
    # The ridge gives the determinant a lower bound, so the gain eventually drops to the tolerance and the loop ends.
    while not (
        unconverged := estimates.filter(col("gain") > _CONVERGENCE_TOLERANCE)
    ).isEmpty():
        converged = estimates.filter(col("gain") <= _CONVERGENCE_TOLERANCE)
        previous = estimates
        estimates = stage(
            converged.unionByName(
                _run_concentration_step(
                    points, unconverged, dimensions, support_fraction
                )
            )
        )
        drop_temp_tables(previous)
    best = min_by(struct(*estimates.columns), struct("log_determinant", "start"))
    estimates = stage(
        estimates.groupBy("group").agg(best.alias("best")).select("best.*")
    )
    if reweight:
        is_inlier = squared_mahalanobis_distance(dimensions) <= chi_squared_quantile(
            REWEIGHTING_QUANTILE, dimensions
        )
        inlier_moments = _aggregate_moments(
            lookup_join(points, estimates, ["group"], "inner").filter(is_inlier),
            dimensions,
        )
        estimates = stage(
            _estimate_from_moments(
                inlier_moments.withColumn("weight", lit(1)),
                dimensions,
                REWEIGHTING_QUANTILE,
            )
        )
    return estimates.select("group", "centre", "precision")


def _initialise_estimates(
    points: DataFrame, dimensions: int, tie_scale: float
) -> DataFrame:
    axes = range(dimensions)
    means = array(*(avg(col("point")[i]) for i in axes)).alias("means")
    quartiles = array(
        *(percentile(col("point")[i], [0.25, 0.5, 0.75]) for i in axes)
    ).alias("quartiles")
    group_stats = stage(points.groupBy("group").agg(means, quartiles))
    medians = [col("quartiles")[i][1] for i in axes]
    tie_fractions = array(
        *(avg((col("point")[i] == medians[i]).cast("int")) for i in axes)
    ).alias("tied")
    variances = [
        ((col("quartiles")[i][2] - col("quartiles")[i][0]) / _NORMAL_IQR) ** 2
        for i in axes
    ]
    ridge = [_RIDGE * variances[i] + (tie_scale * col("tied")[i]) ** 2 for i in axes]
    return (
        lookup_join(points, group_stats, ["group"], "inner")
        .groupBy(*group_stats.columns)
        .agg(tie_fractions)
        .select(
            "group",
            posexplode(array("means", array(*medians))).alias("start", "centre"),
            array(
                *(int(i == j) / (variances[i] + ridge[i]) for i in axes for j in axes)
            ).alias("precision"),
            array(*ridge).alias("ridge"),
            *(lit(math.inf).alias(name) for name in ("log_determinant", "gain")),
        )
    )


def _aggregate_moments(
    points: DataFrame, dimensions: int, extra_keys: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate the point count, sums and cross-product sums for each group and initial estimate."""
    axes = range(dimensions)
    moments = {"n": "1", **{f"s{i}": f"point[{i}]" for i in axes}}
    moments |= {
        f"s{i}_{j}": f"point[{i}] * point[{j}]"
        for i, j in combinations_with_replacement(axes, 2)
    }
    return points.groupBy(*_SEARCH_COLUMNS, *extra_keys).agg(
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in moments.items())
    )


def _run_concentration_step(
    points: DataFrame, estimates: DataFrame, dimensions: int, support_fraction: float
) -> DataFrame:
    distance_bin = floor(
        log2(1 + squared_mahalanobis_distance(dimensions)) * _BANDS_PER_DOUBLING
    ).alias("band")
    bin_moments = _aggregate_moments(
        lookup_join(points, estimates, ["group"], "inner"), dimensions, [distance_bin]
    )
    window = Window.partitionBy("group", "start")
    remaining_support = (
        support_fraction * F.sum("n").over(window)
        - F.sum("n").over(window.orderBy("band"))
        + col("n")
    )
    weighted_moments = bin_moments.withColumn(
        "weight", greatest(lit(0.0), least(lit(1.0), remaining_support / col("n")))
    )
    return _estimate_from_moments(
        weighted_moments.drop("band"), dimensions, support_fraction
    )


def _estimate_from_moments(
    moments: DataFrame, dimensions: int, fraction: float
) -> DataFrame:
    """Compute the next estimates from the weighted moments of the nearest ``fraction`` of points."""
    axes = range(dimensions)
    moment_cols = moments.drop(*_SEARCH_COLUMNS, "n", "weight").columns
    means = moments.groupBy(*_SEARCH_COLUMNS).agg(
        *(
            F.expr(f"sum(weight * {name}) / sum(weight * n) AS {name}")
            for name in moment_cols
        )
    )
    # Trimming a normal sample to its nearest points underestimates the covariance by this factor.
    consistency_factor = fraction / chi_squared_cdf(
        chi_squared_quantile(fraction, dimensions), dimensions + 2
    )
    covariance_exprs = [
        f"{consistency_factor}D * (s{min(i, j)}_{max(i, j)} - s{i} * s{j})"
        + f" + ridge[{i}]" * (i == j)
        for i in axes
        for j in axes
    ]
    swept = col("swept")
    return means.withColumn(
        "swept", _sweep_matrix(f"array({', '.join(covariance_exprs)})", dimensions)
    ).select(
        "group",
        "start",
        "ridge",
        array(*(f"s{i}" for i in axes)).alias("centre"),
        transform(swept["cells"], lambda x: -x).alias("precision"),
        swept["log_determinant"].alias("log_determinant"),
        nanvl(col("log_determinant") - swept["log_determinant"], lit(0.0)).alias(
            "gain"
        ),
    )


def _sweep_matrix(matrix_expr: str, size: int) -> Column:
    """Apply the sweep operator to every pivot of a symmetric matrix, returning its negated inverse and log-determinant."""
    pivot = f"m.cells[k * {size + 1}]"
    row = f"int(i div {size})"
    column = f"i % {size}"
    return F.expr(f"""
        aggregate(sequence(0, {size - 1}), named_struct('cells', {matrix_expr}, 'log_determinant', 0D), (m, k) ->
            named_struct(
                'cells', transform(m.cells, (cell, i) -> CASE
                    WHEN {row} = k AND {column} = k THEN -1 / {pivot}
                    WHEN {row} = k OR {column} = k THEN cell / {pivot}
                    ELSE cell - m.cells[{row} * {size} + k] * m.cells[k * {size} + {column}] / {pivot} END),
                'log_determinant', m.log_determinant + ln({pivot})))""")
