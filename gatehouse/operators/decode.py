"""Decode JSON strings into typed records. Invalid rows are reported in the output and never raise an exception."""

import re
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    coalesce,
    col,
    from_json,
    isnull,
    lit,
    size,
    struct,
    try_parse_json,
    when,
)

from gatehouse.functions.binding import bind_once
from gatehouse.functions.dates import is_parseable_date, lenient_date
from gatehouse.functions.nino import mask
from gatehouse.functions.shape_faults import find_schema_violations
from gatehouse.functions.violations import empty_violations, make_violation
from gatehouse.operators.evaluation import with_columns_no_pushdown
from gatehouse.records.shape import (
    Date,
    ObjectField,
    RecordSchema,
    get_nested_field,
    walk_fields,
)

NO_JSON = "no_json"
UNDECODABLE = "decode"
DECODED = "decoded"

_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def ingest_records(df: DataFrame, body: Column, shape: RecordSchema) -> DataFrame:
    """Decode a column of JSON strings against the schema ``shape``. Unknown keys are ignored.

    Adds three columns:

    - ``result``: ``no_json`` for null, blank or malformed JSON, ``decode`` when there are errors,
      otherwise ``decoded``.
    - ``record``: the typed struct, or null if decoding failed.
    - ``errors``: every ``required``, ``type`` and ``date`` violation.

    Each string is parsed once with ``from_json``. Only rows that fail the fast-path checks go through
    the slower, type-aware validation that identifies their violations.
    """
    errors, record = _build_decode_columns(tuple(shape))
    parsed_df = df.withColumns(
        {
            "_text": body,
            "_strings": from_json(
                body,
                _build_string_schema(shape, _CORRUPT_RECORD_COLUMN),
                _STRICT_JSON_OPTIONS,
            ),
        }
    )
    validated_df = with_columns_no_pushdown(parsed_df, _errors=errors)
    result = (
        when(isnull("_errors"), NO_JSON)
        .when(size("_errors") > 0, UNDECODABLE)
        .otherwise(DECODED)
    )
    return validated_df.withColumns(
        {
            "result": result,
            "record": when(size("_errors") == 0, record),
            "errors": coalesce("_errors", empty_violations()),
        }
    ).drop("_text", "_strings", "_errors")


def ingest_replies(
    df: DataFrame,
    body: Column,
    shape: RecordSchema,
    key: str | None = None,
    into: str = "reply",
) -> DataFrame:
    """Decode a typed value from each response body, either at the root or under a top-level ``key``.

    Adds the struct ``into`` with three fields: ``result`` is ``ok``, ``unreadable``, ``key_absent``
    or ``wrong_shape``; ``value`` is set when the result is ``ok``; ``quoted_body`` is the redacted body when
    the result is ``unreadable`` or ``wrong_shape``.
    """
    value, key_absent = col("record"), lit(False)
    if key is not None:
        shape = (ObjectField(key, shape),)
        value = value[key]
        key_absent = arrays_overlap(
            "errors",
            array(make_violation("/", "type"), make_violation(f"/{key}", "required")),
        )
    is_decoded = col("result") == DECODED
    result = (
        when(is_decoded, "ok")
        .when(col("result") == NO_JSON, "unreadable")
        .when(key_absent, "key_absent")
        .otherwise("wrong_shape")
    )
    reply = struct(
        result.alias("result"),
        when(is_decoded, value).alias("value"),
        when(~is_decoded & ~key_absent, mask(body)).alias("quoted_body"),
    )
    return (
        ingest_records(df, body, shape)
        .withColumn(into, reply)
        .drop("result", "record", "errors")
    )


def _build_string_schema(shape: RecordSchema, *extra_fields: str) -> str:
    """Build a DDL struct type with the same nesting as ``shape`` and every leaf typed as a string."""
    field_types = {
        field.name: (
            _build_string_schema(field.fields)
            if isinstance(field, ObjectField)
            else "string"
        )
        for field in shape
    }
    field_types |= dict.fromkeys(extra_fields, "string")
    return (
        "struct<"
        + ", ".join(f"`{name}`: {data_type}" for name, data_type in field_types.items())
        + ">"
    )


@cache
def _build_decode_columns(shape: RecordSchema) -> tuple[Column, Column]:
    """Build the expressions for the errors and the typed record. Cached per schema."""
    json_text = col("_text")
    string_struct = col("_strings")
    violations = bind_once(
        try_parse_json(json_text),
        lambda document: find_schema_violations(document, shape, strict=False),
    )
    passes_fast_check = _is_complete(string_struct, shape) & ~_may_be_mistyped(
        json_text, shape
    )
    return when(passes_fast_check, empty_violations()).otherwise(
        violations
    ), _build_typed_struct(string_struct, shape)


def _is_complete(string_struct: Column, shape: RecordSchema) -> Column:
    """Return whether the JSON parsed, every required field is non-null and every date is parseable."""
    is_complete = (
        string_struct.isNotNull() & string_struct[_CORRUPT_RECORD_COLUMN].isNull()
    )
    for path, field in walk_fields(shape):
        if field.required:
            is_complete &= (
                get_nested_field(string_struct, path).isNotNull()
                | get_nested_field(string_struct, path[:-1]).isNull()
            )
        if isinstance(field, Date):
            is_complete &= get_nested_field(
                string_struct, path
            ).isNull() | is_parseable_date(get_nested_field(string_struct, path))
    return is_complete


def _may_be_mistyped(json_text: Column, shape: RecordSchema) -> Column:
    """Return whether a leaf might hold a non-string, non-null value, which ``from_json`` would silently coerce.

    Such a value follows a colon. It is ignored if its key has only word characters and is not a leaf field name.
    """
    leaf_names_pattern = "|".join(
        re.escape(field.name)
        for _, field in walk_fields(shape)
        if not isinstance(field, ObjectField)
    )
    non_string_value_pattern = r':(?=\s*+[^"n])'
    ignored_key_pattern = rf'"(?!(?:{leaf_names_pattern})")\w{{1,40}}":'
    return json_text.rlike(f"{non_string_value_pattern}(?<!{ignored_key_pattern})")


def _build_typed_struct(string_struct: Column, shape: RecordSchema) -> Column:
    field_columns = []
    for field in shape:
        value = string_struct[field.name]
        if isinstance(field, Date):
            value = lenient_date(value)
        elif isinstance(field, ObjectField) and any(
            isinstance(nested_field, Date)
            for _, nested_field in walk_fields(field.fields)
        ):
            value = when(value.isNotNull(), _build_typed_struct(value, field.fields))
        field_columns.append(value.alias(field.name))
    return struct(*field_columns)
