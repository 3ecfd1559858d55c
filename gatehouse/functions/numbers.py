"""Safe division and floating-point formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    lit,
    printf,
    regexp_replace,
    transform,
    try_divide,
    when,
)

_MAX_DECIMAL_PLACES = 16


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide ``numerator`` by ``denominator``, returning null if the denominator is zero."""
    return try_divide(numerator, denominator)


def shortest_text(number: Column) -> Column:
    """Format a double as the shortest string that round-trips: ``650.0``, ``604.17``, ``1.0E7``, ``NaN``.

    A plain cast is not enough, because Java before version 19 prints some numbers in scientific
    notation with extra digits, such as 2.0E23 as 1.9999999999999998E23.
    """
    default_text = number.cast("string")
    candidates = transform(
        lit([f"%.{decimals}E" for decimals in range(1, _MAX_DECIMAL_PLACES + 1)]),
        lambda fmt: printf(fmt, number),
    )
    shortest = get(F.filter(candidates, lambda text: text.cast("double") == number), 0)
    return when(
        default_text.rlike("[0-9]{14}E"), regexp_replace(shortest, r"E\+?(-?)0*", "E$1")
    ).otherwise(default_text)
