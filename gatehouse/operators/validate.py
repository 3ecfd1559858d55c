"""Record validation against the account provider's contract: field rules, structure and date bounds."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    size,
    try_parse_json,
    when,
    year,
)

from gatehouse.functions.dates import strict_date
from gatehouse.functions.json_values import as_string, get_json_field
from gatehouse.functions.shape_faults import find_schema_violations
from gatehouse.functions.violations import collect_violations
from gatehouse.operators.evaluation import with_columns_no_pushdown
from gatehouse.records.application import (
    APPLICATION_FIELDS,
    MIN_BIRTH_YEAR,
    FIELD_RULES,
)
from gatehouse.records.rules import FieldRule, KeyRule, Rule
from gatehouse.records.shape import (
    ObjectField,
    RecordSchema,
    get_leaf_strings,
    format_path,
    get_nested_field,
    walk_fields,
)


def validate_fields(
    df: DataFrame,
    rules: Sequence[Rule] = FIELD_RULES,
    shape: RecordSchema = APPLICATION_FIELDS,
) -> DataFrame:
    """Add a ``violations`` column listing every rule that the ``record`` column violates.

    Rules whose path does not match a leaf or object of the expected kind in the schema are skipped.
    """
    return df.withColumn("violations", _rule_violations(tuple(rules), tuple(shape)))


@cache
def _rule_violations(rules: tuple[Rule, ...], shape: RecordSchema) -> Column:
    record, checks = col("record"), []
    values = get_leaf_strings(record, shape)
    objects = {"": (record, shape)}
    objects |= {
        format_path(keys): (get_nested_field(record, keys), field.fields)
        for keys, field in walk_fields(shape)
        if isinstance(field, ObjectField)
    }
    for rule in rules:
        if isinstance(rule, FieldRule) and rule.path in values:
            checks += rule.checks(values[rule.path])
        elif isinstance(rule, KeyRule) and rule.path in objects:
            parent, fields = objects[rule.path]
            checks += rule.checks(
                parent, {field.name: parent[field.name] for field in fields}
            )
    return collect_violations(checks)


def parse_documents(df: DataFrame, body: str = "body") -> DataFrame:
    """Parse the body into a ``document`` column, dropping rows that are not well-formed JSON."""
    return with_columns_no_pushdown(df, document=try_parse_json(body)).filter(
        isnotnull("document")
    )


def validate_structure(
    documents: DataFrame, shape: RecordSchema = APPLICATION_FIELDS
) -> DataFrame:
    """Add a ``violations`` column listing the schema violations in each parsed ``document``, as submitted.

    This is stricter than decoding, so it detects client schema drift before anything breaks: an
    undeclared key violates ``additionalProperties``, and null violates ``type`` even in an optional field.
    """
    return with_columns_no_pushdown(
        documents,
        violations=find_schema_violations(col("document"), shape, strict=True),
    )


def date_bounds_violation(
    date: Column, as_of: Column, min_year: int = MIN_BIRTH_YEAR
) -> Column:
    """Return ``future`` for a date after ``as_of``, ``too_early`` for one before ``min_year``, otherwise null."""
    return when(date > as_of, "future").when(year(date) < min_year, "too_early")


def validate_date_bounds(
    documents: DataFrame, key: str, as_of: Column, min_year: int = MIN_BIRTH_YEAR
) -> DataFrame:
    """Strictly validate the date under a top-level key of each ``document`` and add a ``result`` column.

    The result is ``missing``, ``not_string``, ``unparseable``, ``future``, ``too_early`` or ``ok``.
    """
    result = (
        when(isnull("_value"), "missing")
        .when(isnull("_text"), "not_string")
        .when(isnull("_date"), "unparseable")
        .otherwise(
            coalesce(date_bounds_violation(col("_date"), as_of, min_year), lit("ok"))
        )
    )
    return (
        documents.withColumn("_value", get_json_field(col("document"), key))
        .withColumn("_text", as_string(col("_value")))
        .withColumn("_date", strict_date(col("_text")))
        .withColumn("result", result)
        .drop("_value", "_text", "_date")
    )


def summarize_violations(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``violations`` by path and rule: row count, sole-cause count, and first and last timestamps."""
    return (
        df.select(
            *by, "ts", (size("violations") == 1).alias("alone"), inline("violations")
        )
        .groupBy(*by, "path", "rule")
        .agg(
            count("*").alias("requests"),
            count_if("alone").alias("sole_cause"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
