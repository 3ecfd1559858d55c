"""Parse and format dates in the ``yyyyMMdd`` wire format, using the proleptic Gregorian calendar."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    last_day,
    least,
    lit,
    make_date,
    replace,
    substring,
    when,
)

from gatehouse.functions.text import anchor_pattern

_DATE_PATTERN = "[0-9]{4}(0[1-9]|1[0-2])(0[1-9]|[12][0-9]|3[01])"


def _parse_date_and_month_end(text: Column) -> tuple[Column, Column]:
    """Return the parsed date, which may overflow into the next month, and the last day of the specified month."""
    year, month, day = (
        substring(text, start, length).cast("int")
        for start, length in ((1, 4), (5, 2), (7, 2))
    )
    month_start = make_date(year, month, lit(1))
    return date_add(month_start, day - 1), last_day(month_start)


def is_parseable_date(text: Column) -> Column:
    """Check whether a string is eight digits with year 0001 or later, month 01-12 and day 01-31."""
    return text.rlike(anchor_pattern(f"(?!0000){_DATE_PATTERN}"))


def lenient_date(text: Column) -> Column:
    """Parse a date, clamping the day to the end of the month. Return null if it is not parseable."""
    return when(is_parseable_date(text), least(*_parse_date_and_month_end(text)))


def strict_date(text: Column) -> Column:
    """Parse a valid calendar date, allowing year 0. Return null if it is invalid."""
    parsed_date, month_end = _parse_date_and_month_end(text)
    return when(
        text.rlike(anchor_pattern(_DATE_PATTERN)),
        when(parsed_date <= month_end, parsed_date),
    )


def date_text(date: Column) -> Column:
    """Format a date as ``yyyyMMdd``."""
    return replace(date.cast("string"), lit("-"))
