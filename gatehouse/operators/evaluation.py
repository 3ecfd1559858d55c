"""Prevent repeated evaluation of expensive per-row expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def with_columns_no_pushdown(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but block predicate pushdown for later filters on them.

    Spark pushes a filter below a projection by inlining the projected expressions, which would
    re-parse a JSON body for every field the filter depends on. It does not push such a filter
    below a generator, and a single-row generator has negligible overhead.
    """
    passthrough_columns = (f"`{name}`" for name in df.columns if name not in columns)
    return df.withColumns(columns).select(
        *passthrough_columns, inline(array(struct(*columns)))
    )
