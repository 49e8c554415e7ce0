"""Validate VARIANT values against the subset of JSON Schema used by tool definitions."""

from __future__ import annotations

import json
import operator
from collections.abc import Iterator, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    concat,
    exists,
    flatten,
    left,
    length,
    lit,
    map_contains_key,
    map_keys,
    parse_json,
    size,
    to_json,
    transform,
    when,
)

_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
_STRUCTURAL_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
}
# Maps each bound to the JSON type it applies to and the comparison that detects a violation.
_BOUND_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
# Possible first characters of each type's serialized JSON.
_FIRST_CHARACTERS = {
    "object": "{",
    "array": "[",
    "string": '"',
    "boolean": "tf",
    "null": "n",
    "number": "-0123456789",
}


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Return a value's schema violations as ``path: keyword`` strings. A missing value has none.

    Unsupported keywords raise ``ValueError``, so no constraint is silently skipped.
    """
    if (
        unsupported := set(schema)
        - _ANNOTATION_KEYWORDS
        - _STRUCTURAL_KEYWORDS
        - set(_BOUND_KEYWORDS)
    ):
        raise ValueError(
            f"unsupported keywords at {path}: {', '.join(sorted(unsupported))}"
        )
    messages = [
        when(is_violated, f"{path}{suffix}")
        for suffix, is_violated in _build_keyword_checks(value, schema)
    ]
    violations = [array_compact(array(*messages).cast("array<string>"))]
    for name, subschema in schema.get("properties", {}).items():
        violations.append(
            find_violations(_variant_to_map(value)[name], subschema, f"{path}.{name}")
        )
    if "items" in schema:
        item_violations = transform(
            _items(value),
            lambda item: find_violations(item, schema["items"], f"{path}[]"),
        )
        violations.append(coalesce(array_distinct(flatten(item_violations)), array()))
    return concat(*violations)


def _build_keyword_checks(
    value: Column, schema: Mapping
) -> Iterator[tuple[str, Column]]:
    text = value.try_cast("string")
    number = value.try_cast("double")
    if "type" in schema:
        matches_type = lit(False)
        for json_type in (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        ):
            is_integer = _is_json_type("number", value) & (number % 1 == 0)
            matches_type |= (
                is_integer
                if json_type == "integer"
                else _is_json_type(json_type, value)
            )
        yield ": type", ~matches_type
    if "enum" in schema:
        choices = [
            to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]
        ]
        yield ": enum", ~to_json(value).isin(choices)
    if "pattern" in schema:
        yield ": pattern", _is_json_type("string", value) & ~text.rlike(
            schema["pattern"]
        )

    operands = {"number": number, "string": length(text), "array": size(_items(value))}
    for keyword, (json_type, violates) in _BOUND_KEYWORDS.items():
        if keyword in schema:
            yield f": {keyword}", _is_json_type(json_type, value) & violates(
                operands[json_type], schema[keyword]
            )

    for name in schema.get("required", ()):
        yield f".{name}: required", ~map_contains_key(_variant_to_map(value), name)
    allow_additional = schema.get("additionalProperties", True)
    if not isinstance(allow_additional, bool):
        raise ValueError("additionalProperties must be true or false")
    if not allow_additional:
        allowed_keys = list(schema.get("properties", ()))
        keys = map_keys(_variant_to_map(value))
        yield ": additionalProperties", exists(
            keys, lambda key: ~key.isin(allowed_keys)
        )


def _is_json_type(json_type: str, value: Column) -> Column:
    return left(to_json(value), lit(1)).isin(*_FIRST_CHARACTERS[json_type])


def _variant_to_map(value: Column) -> Column:
    return value.try_cast("map<string, variant>")


def _items(value: Column) -> Column:
    return value.try_cast("array<variant>")
