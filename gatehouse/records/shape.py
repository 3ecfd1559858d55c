"""Schema definitions for JSON records: nested objects with text and date leaf fields.

A path identifies a key from the root, as in ``/contactDetails/postcode``. The root path is ``/``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column

from gatehouse.functions.dates import date_text

KeyPath = tuple[str, ...]


@dataclass(frozen=True)
class TextField:
    """A JSON string field."""

    name: str
    required: bool = True


@dataclass(frozen=True)
class Date:
    """A ``yyyyMMdd`` string field that is decoded to a date."""

    name: str
    required: bool = True


@dataclass(frozen=True)
class ObjectField:
    """A JSON object field with nested fields."""

    name: str
    fields: "Shape"
    required: bool = True


Field = TextField | Date | ObjectField
RecordSchema = tuple[Field, ...]


def walk_fields(
    schema: RecordSchema, parent: KeyPath = ()
) -> Iterator[tuple[KeyPath, Field]]:
    """Yield every field with its key path, in declaration order, parents before their children."""
    for field in schema:
        keys = (*parent, field.name)
        yield keys, field
        if isinstance(field, ObjectField):
            yield from walk_fields(field.fields, keys)


def format_path(keys: KeyPath) -> str:
    """Format a key path as a slash-separated string."""
    return "/" + "/".join(keys)


def get_nested_field(record: Column, keys: KeyPath) -> Column:
    """Return the nested field of a struct column at the given key path."""
    return reduce(lambda struct, key: struct[key], keys, record)


def get_leaf_strings(record: Column, schema: RecordSchema) -> dict[str, Column]:
    """Map each leaf path to its value in a decoded record, converting dates back to their wire format."""
    return {
        format_path(keys): (
            date_text(get_nested_field(record, keys))
            if isinstance(field, Date)
            else get_nested_field(record, keys)
        )
        for keys, field in walk_fields(schema)
        if not isinstance(field, ObjectField)
    }
