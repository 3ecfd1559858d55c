"""Build and format violation arrays of type ``array<struct<path, rule>>``. They never contain field values."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    concat,
    concat_ws,
    lit,
    named_struct,
    sort_array,
    transform,
    when,
)


def empty_violations() -> Column:
    """Return an empty violation array."""
    return array().cast("array<struct<path: string, rule: string>>")


def make_violation(path: Column | str, rule: Column | str) -> Column:
    """Build a single violation struct."""
    return named_struct(lit("path"), lit(path), lit("rule"), lit(rule))


def collect_violations(checks: Iterable[tuple[str, str, Column]]) -> Column:
    """Return a violation for each ``(path, rule, is_violated)`` check whose condition is true. Null conditions pass."""
    empty = empty_violations()
    return concat(
        empty,
        *(
            when(is_violated, array(make_violation(path, rule))).otherwise(empty)
            for path, rule, is_violated in checks
        )
    )


def format_violation_codes(violations: Column) -> Column:
    """Format violations as a sorted ``path:rule,path:rule`` string."""
    codes = transform(
        violations, lambda item: concat_ws(":", item["path"], item["rule"])
    )
    return array_join(sort_array(codes), ",")


def format_violation_message(violations: Column) -> Column:
    """Format violations as a sorted ``path: [rule,rule]; path: [rule]`` message for the sender."""
    sorted_violations = sort_array(violations)

    def format_entry(path: Column) -> Column:
        rules = F.filter(sorted_violations, lambda item: item["path"] == path)["rule"]
        return concat(path, lit(": ["), array_join(rules, ","), lit("]"))

    return array_join(
        transform(array_distinct(sorted_violations["path"]), format_entry), "; "
    )
