"""Check whether a person is a benefit claimant with earnings within a threshold."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnan, isnotnull, lit, when

from gatehouse.functions.text import anchor_pattern
from gatehouse.operators.skew import lookup_join

UUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"

# Maximum number of NINOs to inline in an IN filter. A longer list would prune few buckets or pages.
_MAX_FILTER_NINOS = 256


def is_well_formed_check() -> Column:
    """Return whether a check has a non-null NINO and threshold, and a UUID as its transaction id."""
    has_uuid = (
        col("transaction_id").rlike(anchor_pattern(UUID_PATTERN)).eqNullSafe(True)
    )
    return isnotnull("nino") & isnotnull("threshold") & has_uuid


def check_claimants(checks: DataFrame, claimants: DataFrame) -> DataFrame:
    """Add the Y/N flags ``claimant`` and ``within_threshold``, comparing earnings with each check's own threshold.

    The threshold is inclusive. ``within_threshold`` is null when earnings are missing or the
    threshold is null or NaN.
    """
    snapshot_df = claimants.select(
        "nino", col("earnings").cast("double"), lit("Y").alias("claimant")
    )
    threshold = when(~isnan("threshold"), col("threshold"))
    within_threshold = when(col("earnings") <= threshold, "Y").when(
        col("earnings") > threshold, "N"
    )
    return (
        lookup_join(checks, snapshot_df, ["nino"])
        .withColumns(
            {
                "claimant": coalesce("claimant", lit("N")),
                "within_threshold": within_threshold,
            }
        )
        .drop("earnings")
    )


def filter_requested_claimants(checks: DataFrame, claimants: DataFrame) -> DataFrame:
    """Return the claimants whose NINO is in ``checks``. A snapshot bucketed by NINO is neither shuffled nor sorted."""
    ninos_df = checks.select("nino").distinct()
    collected_ninos = [nino for (nino,) in ninos_df.take(_MAX_FILTER_NINOS + 1)]
    if len(collected_ninos) <= _MAX_FILTER_NINOS:
        return claimants.filter(col("nino").isin(collected_ninos))
    return claimants.join(ninos_df.hint("shuffle_hash"), "nino", "left_semi")
