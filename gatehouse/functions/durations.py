"""Convert between nanoseconds and human-readable durations such as ``1s 234ms``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    regexp_extract,
    split_part,
    substring_index,
    try_element_at,
    when,
)

# Nanoseconds in each unit, largest first.
NANOS_PER_UNIT = {
    "d": 86_400_000_000_000,
    "h": 3_600_000_000_000,
    "m": 60_000_000_000,
    "s": 1_000_000_000,
    "ms": 1_000_000,
    "μs": 1_000,
    "ns": 1,
}

_TERM_PATTERN = f"[0-9]{{1,3}}(?:{'|'.join(NANOS_PER_UNIT)})"
DURATION_PATTERN = f"{_TERM_PATTERN}(?: {_TERM_PATTERN})?"


def duration_text(nanos: Column) -> Column:
    """Format a duration using its two largest non-zero units, truncating the rest. The day count is unbounded."""
    terms, remainder = [], nanos
    for unit, unit_nanos in NANOS_PER_UNIT.items():
        amount = call_function("div", remainder, lit(unit_nanos))
        terms.append(when(amount > 0, concat(amount.cast("string"), lit(unit))))
        remainder = nanos % unit_nanos
    return when(nanos == 0, "0ns").when(
        nanos > 0, substring_index(concat_ws(" ", *terms), " ", 2)
    )


def duration_nanos(text: Column) -> Column:
    """Parse a string matching ``DURATION_PATTERN`` into nanoseconds by summing its one or two terms."""
    nanos_per_unit = create_map(
        *(lit(item) for pair in NANOS_PER_UNIT.items() for item in pair)
    )

    def parse_term(position: int) -> Column:
        term = split_part(text, lit(" "), lit(position))
        amount = regexp_extract(term, "[0-9]+", 0).try_cast("long")
        return amount * try_element_at(
            nanos_per_unit, regexp_extract(term, "[^0-9]+", 0)
        )

    return parse_term(1) + coalesce(parse_term(2), lit(0))
