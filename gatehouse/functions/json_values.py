"""Type-safe JSON access using Spark variants.

``from_json`` and variant casts both silently coerce numbers and objects to strings.
These helpers check the JSON type first, so that ``12`` is never mistaken for ``"12"``.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    schema_of_variant,
    substring_index,
    try_parse_json,
    try_variant_get,
    when,
)

from gatehouse.functions.binding import bind_once


def is_json(text: Column) -> Column:
    """Check whether a string is well-formed JSON of any type."""
    return try_parse_json(text).isNotNull()


def json_type(value: Column) -> Column:
    """Return a variant's type name, such as ``STRING``, ``OBJECT`` or ``VOID`` (JSON null), or null if missing."""
    return substring_index(schema_of_variant(value), "<", 1)


def get_json_field(document: Column, *keys: str, as_type: str = "variant") -> Column:
    """Return the value at a case-sensitive key path, or null if it is missing or cannot be cast to ``as_type``."""
    return try_variant_get(
        document, "$" + "".join(f'["{key}"]' for key in keys), as_type
    )


def as_string(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other JSON type."""
    return when(json_type(value) == "STRING", value.cast("string"))


def get_top_level_string(text: Column, key: str) -> Column:
    """Extract a top-level string field from JSON text, ignoring other fields. Return null if there is none."""
    return bind_once(get_json_field(try_parse_json(text), key), as_string)
