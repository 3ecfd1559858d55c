"""Skew-resistant joins for data where one key holds a large share of the rows.

Adaptive query execution only splits a skewed join when both sides come directly from a shuffle, and
one side here is usually an aggregate. Hot keys are therefore detected by sampling and salted explicitly.
"""

import math
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

SALT = "_salt"

_KEY = "_hot_key"
_SALTS = "_salts"
_SAMPLE_FRACTION = 0.01
_MIN_SAMPLED_ROWS = 5
_SMALLEST_FILE_SPLIT = 4 << 20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimiser's size estimate in bytes. For stored tables, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame) -> bool:
    """Whether a DataFrame is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fan_out(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small for one file split per core, to parallelise expensive per-row work."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores)
        if estimated_bytes(df) < num_cores * _SMALLEST_FILE_SPLIT
        else df
    )


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a potentially skewed ``df`` to ``lookup_df``, which has few rows per key.

    Uses a broadcast join if the lookup table is small enough, otherwise a shuffle join with hot keys salted.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(keys), how)
    df, lookup_df, join_keys = salt_hot_keys(df, lookup_df, keys)
    return df.join(lookup_df, join_keys, how).drop(SALT)


def salt_hot_keys(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a shuffle join and return them with the join keys.

    Rows with hot keys in ``skewed_df`` are distributed across several salts, and the matching rows in
    ``lookup_df`` are replicated once per salt. If there are no hot keys, both sides are returned unchanged.

    By default the salt is derived from the input partition ID. If the join greatly expands the data, even a
    small input with few partitions needs salting: use ``spread_by`` to hash the given columns instead.
    """
    salts = (
        {}
        if fits_broadcast(skewed_df) and not spread_by
        else _compute_salt_counts(skewed_df, keys)
    )
    if not salts:
        return skewed_df, lookup_df, list(keys)
    hot_keys_df = broadcast(
        skewed_df.sparkSession.createDataFrame(
            pa.table({_KEY: list(salts), _SALTS: list(salts.values())})
        )
    )
    num_salts = coalesce(_SALTS, lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, xxhash64(*keys) == col(_KEY), "left")
            .withColumn(SALT, salt)
            .drop(_KEY, _SALTS)
        )

    # Unlike a random salt, both options give a row the same salt when its task is retried.
    salt_source = xxhash64(*spread_by) if spread_by else spark_partition_id()
    all_salts = explode(sequence(lit(0), num_salts - 1))
    return (
        add_salt(skewed_df, pmod(salt_source, num_salts)),
        add_salt(lookup_df, all_salts),
        [*keys, SALT],
    )


def _compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Map each hot key's hash to the number of salts that splits it into chunks of at most half an average partition.

    Fewer than ``num_chunks`` keys can be larger than one chunk, which bounds the size of the result.
    """
    num_chunks = 2 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = dict(
        df.select(xxhash64(*keys).alias("key"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .agg(F.count("*").alias("sampled"))
        .filter(col("sampled") >= _MIN_SAMPLED_ROWS)
        .orderBy(desc("sampled"))
        .take(num_chunks + 1)
    )
    total = counts.pop(None, 0)
    return {
        key: math.ceil(num_chunks * count / total)
        for key, count in counts.items()
        if num_chunks * count > total
    }
