"""Validate parsed JSON documents against a record schema."""

from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    concat,
    is_variant_null,
    lit,
    map_keys,
    transform,
    when,
)

from gatehouse.functions.binding import bind_once
from gatehouse.functions.dates import is_parseable_date
from gatehouse.functions.json_values import json_type, get_json_field
from gatehouse.functions.violations import make_violation
from gatehouse.records.shape import (
    Date,
    ObjectField,
    KeyPath,
    RecordSchema,
    format_path,
    walk_fields,
)


def find_schema_violations(
    document: Column, schema: RecordSchema, strict: bool
) -> Column:
    """Return a document's schema violations, or null for a null document. Fields of an invalid object are skipped.

    Both modes report ``required`` and ``type``. Lenient mode matches decoding: a null optional
    field counts as absent, and an unparseable date is reported as ``date``. Strict mode enforces
    the provider's contract: null is always a type violation, an undeclared key is reported as
    ``additionalProperties``, and string contents are not validated.
    """
    object_schemas = {(): schema} | {
        keys: field.fields
        for keys, field in walk_fields(schema)
        if isinstance(field, ObjectField)
    }
    violations = (
        bind_once(
            get_json_field(document, *keys, as_type="map<string, variant>"),
            partial(_find_object_violations, keys, fields, strict),
        )
        for keys, fields in object_schemas.items()
    )
    return when(document.isNotNull(), array_distinct(concat(*violations)))


def _find_object_violations(
    keys: KeyPath, fields: RecordSchema, strict: bool, entries: Column
) -> Column:
    """Return the violations for one object's keys. ``entries`` is null if the value is missing or not an object."""
    declared_keys = lit([field.name for field in fields])
    keys_to_check = (
        array_union(declared_keys, map_keys(entries)) if strict else declared_keys
    )
    prefix = lit(format_path((*keys, "")))
    results = transform(
        keys_to_check,
        lambda key: make_violation(
            concat(prefix, key), _get_violated_rule(key, entries[key], fields, strict)
        ),
    )
    # A nested non-object value is reported by its parent. The root has no parent, so it is reported here.
    non_object_violations = array() if keys else array(make_violation("/", "type"))
    return when(entries.isNull(), non_object_violations).otherwise(
        F.filter(results, lambda item: item["rule"].isNotNull())
    )


def _get_violated_rule(
    key: Column, value: Column, fields: RecordSchema, strict: bool
) -> Column:
    is_required = key.isin([field.name for field in fields if field.required])
    is_object = key.isin(
        [field.name for field in fields if isinstance(field, ObjectField)]
    )
    has_wrong_type = json_type(value) != when(is_object, "OBJECT").otherwise("STRING")
    rule = when(value.isNull(), when(is_required, "required"))
    if strict:
        return rule.when(
            ~key.isin([field.name for field in fields]), "additionalProperties"
        ).when(has_wrong_type, "type")
    is_date = key.isin([field.name for field in fields if isinstance(field, Date)])
    return (
        rule.when(~is_required & is_variant_null(value), None)
        .when(has_wrong_type, "type")
        .when(is_date & ~is_parseable_date(value.cast("string")), "date")
    )
