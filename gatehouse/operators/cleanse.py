"""Cleansing columns in place. A dotted name, such as ``record.surname``, reaches into a struct."""

from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from gatehouse.functions.dates import lenient_date, strict_date
from gatehouse.functions.text import clean, compact, country_code
from gatehouse.operators.evaluation import with_columns_no_pushdown
from gatehouse.records.application import BANK_DETAILS_CLEANERS

Cleanser = Callable[[Column], Column]
CleansingSpec = Mapping[str, "Cleanser | Cleansing"]


def normalize_records(df: DataFrame, cleansing: CleansingSpec) -> DataFrame:
    """Apply each field's cleanser in a single projection.

    ``cleansing`` maps a field name to a column function, or to a nested mapping for the fields
    of a struct. Other fields are unchanged, and a null struct stays null.
    """
    cleansers = _flatten_cleansers(cleansing)
    unknown_fields = set(cleansers) - set(_iter_field_paths(df.schema))
    if unknown_fields:
        raise ValueError(
            f"No such field to cleanse: {', '.join(sorted(unknown_fields))}"
        )
    # After a plain projection, the optimiser derives a constraint for each subset of the raw fields selected later.
    return (
        with_columns_no_pushdown(
            df, **_build_field_updates(df.schema, tuple(cleansers.items()))
        )
        if cleansers
        else df
    )


def clean_text(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Normalise free-text columns to clean, single-line strings."""
    return normalize_records(df, dict.fromkeys(columns, clean))


def compact_identifiers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Remove whitespace from user-entered identifiers so that they can be used as join keys."""
    return normalize_records(df, dict.fromkeys(columns, compact))


def standardize_countries(df: DataFrame, column: str) -> DataFrame:
    """Normalise country values to country codes. Not idempotent: each run strips another suffix."""
    return normalize_records(df, {column: country_code})


def standardize_bank_details(df: DataFrame, column: str) -> DataFrame:
    """Normalise a struct of bank details to the format that the account provider expects."""
    return normalize_records(df, {column: BANK_DETAILS_CLEANERS})


def standardize_dates(
    df: DataFrame, column: str, into: str, clamp: bool = True
) -> DataFrame:
    """Parse ``yyyyMMdd`` strings into the date column ``into``, with the parse status in ``<into>_state``.

    The status is ``exact``, ``clamped`` for a day past the end of its month, or ``invalid``. A clamped
    date becomes the last day of the month, or null when ``clamp`` is false.
    """
    date = lenient_date(col(column))
    is_exact = date == strict_date(col(column))
    state = (
        when(is_exact, "exact").when(date.isNotNull(), "clamped").otherwise("invalid")
    )
    return df.withColumns(
        {into: date if clamp else when(is_exact, date), f"{into}_state": state}
    )


def _flatten_cleansers(
    cleansing: CleansingSpec, prefix: str = ""
) -> dict[str, Cleanser]:
    flattened = {}
    for name, entry in cleansing.items():
        flattened |= (
            _flatten_cleansers(entry, f"{prefix}{name}.")
            if isinstance(entry, Mapping)
            else {prefix + name: entry}
        )
    return flattened


def _iter_field_paths(struct: StructType, prefix: str = "") -> Iterable[str]:
    for field in struct:
        yield prefix + field.name
        if isinstance(field.dataType, StructType):
            yield from _iter_field_paths(field.dataType, f"{prefix}{field.name}.")


@cache
def _build_field_updates(
    struct: StructType, cleansers: tuple[tuple[str, Cleanser], ...], prefix: str = ""
) -> dict[str, Column]:
    """Build a replacement expression for each struct field that changes. Cached per schema and set of cleansers."""
    cleansers_by_path, updates = dict(cleansers), {}
    for field in struct:
        path = prefix + field.name
        if path in cleansers_by_path:
            updates[field.name] = cleansers_by_path[path](col(path))
        elif any(
            cleanser_path.startswith(f"{path}.") for cleanser_path in cleansers_by_path
        ):
            value, nested_updates = col(path), _build_field_updates(
                field.dataType, cleansers, f"{path}."
            )
            field_columns = (
                nested_updates.get(name, value[name]).alias(name)
                for name in field.dataType.names
            )
            updates[field.name] = when(value.isNotNull(), F.struct(*field_columns))
    return updates
