"""Configurable validation rules for a record's text fields and keys."""

import json
import re
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import length, lit

from gatehouse.records.shape import ObjectField, RecordSchema

_LIMIT_KEYWORDS = ("minLength", "maxLength", "pattern")
# Matches a dollar sign, or a regex construct in which one is literal: a quoted span, an escape or a character class.
_DOLLAR_OR_LITERAL = re.compile(
    r"\\Q.*?(?:\\E|\Z)|\\.|\[\^?\]?(?:\\.|\[[^\[\]]*\](?=.*\])|[^\]\\])*\]|\$",
    re.DOTALL,
)


@dataclass(frozen=True)
class FieldRule:
    """Constraints on the string at one path. Constraints set to None are skipped, and null values pass.

    Lengths are in code points. ``pattern`` is a regular expression that may match anywhere in
    the value; ``^`` and ``$`` anchor to the absolute start and end.
    """

    path: str
    min_length: int | None = None
    max_length: int | None = None
    pattern: str | None = None

    def checks(self, value: Column) -> Iterator[tuple[str, str, Column]]:
        """Yield ``(path, rule_name, is_violated)`` for each constraint that is set."""
        if self.min_length is not None:
            yield self.path, "minLength", length(value) < self.min_length
        if self.max_length is not None:
            yield self.path, "maxLength", length(value) > self.max_length
        if self.pattern is not None:
            yield self.path, "pattern", ~value.rlike(
                with_strict_end_anchor(self.pattern)
            )


@dataclass(frozen=True)
class KeyRule:
    """Required keys for the object at one path and, if ``allowed`` is set, the only keys permitted.

    The root path is empty. Nulls count as missing, as in the forwarded JSON, and a missing object passes.
    """

    path: str
    required: tuple[str, ...] = ()
    allowed: tuple[str, ...] | None = None

    def checks(
        self, parent: Column, members: Mapping[str, Column]
    ) -> Iterator[tuple[str, str, Column]]:
        """Yield ``(path, rule_name, is_violated)`` for each required or disallowed key."""
        for key in self.required:
            yield f"{self.path}/{key}", "required", parent.isNotNull() & members.get(
                key, lit(None)
            ).isNull()
        for key, value in members.items():
            if self.allowed is not None and key not in self.allowed:
                yield f"{self.path}/{key}", "additionalProperties", value.isNotNull()


Rule = FieldRule | KeyRule


def with_strict_end_anchor(pattern: str) -> str:
    """Make ``$`` match only at the end of the input. In Java it also matches before a trailing line break."""
    return _DOLLAR_OR_LITERAL.sub(
        lambda match: r"\z" if match.group() == "$" else match.group(), pattern
    )


def build_json_schema(
    record_schema: RecordSchema, rules: Sequence[FieldRule], path: str = ""
) -> dict:
    """Convert a record schema and its field rules to a JSON Schema, for use as a template for custom rules."""
    limits_by_path = {
        rule.path: (rule.min_length, rule.max_length, rule.pattern) for rule in rules
    }
    properties = {}
    for field in record_schema:
        field_path = f"{path}/{field.name}"
        constraints = {
            keyword: limit
            for keyword, limit in zip(
                _LIMIT_KEYWORDS, limits_by_path.get(field_path, ())
            )
            if limit is not None
        }
        is_object = isinstance(field, ObjectField)
        properties[field.name] = (
            build_json_schema(field.fields, rules, field_path)
            if is_object
            else {"type": "string", **constraints}
        )
    required = [field.name for field in record_schema if field.required]
    return {
        "type": "object",
        "properties": properties,
        "required": required,
        "additionalProperties": False,
    }


def rules_from_json_schema(schema: dict, path: str = "") -> Iterator[Rule]:
    """Extract length, pattern, ``required`` and ``additionalProperties: false`` rules from a nested JSON Schema."""
    limits = [schema.get(keyword) for keyword in _LIMIT_KEYWORDS]
    if any(limit is not None for limit in limits):
        yield FieldRule(path, *limits)
    allowed = (
        tuple(schema.get("properties", ()))
        if schema.get("additionalProperties") is False
        else None
    )
    if schema.get("required") or allowed is not None:
        yield KeyRule(path, tuple(schema.get("required", ())), allowed)
    for key, subschema in schema.get("properties", {}).items():
        yield from rules_from_json_schema(subschema, f"{path}/{key}")


def load_rules(file: str | Path) -> tuple[Rule, ...]:
    """Load rules from a JSON file containing either a list of ``FieldRule`` objects or a JSON Schema."""
    content = json.loads(Path(file).read_text(encoding="utf-8"))
    if isinstance(content, dict):
        return tuple(rules_from_json_schema(content))
    return tuple(FieldRule(**entry) for entry in content)
