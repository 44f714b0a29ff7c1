"""Parse, validate and serialize arbitrary JSON values using column expressions on variants."""

from __future__ import annotations

import json
from collections.abc import Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_size,
    coalesce,
    concat,
    exists,
    flatten,
    left,
    length,
    lit,
    map_contains_key,
    map_keys,
    md5,
    parse_json,
    rint,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from spokework.llm.frames import matching_labels, let

Schema = Mapping[str, Any]

# The characters that a value of each JSON type can start with.
_FIRST_CHARS_BY_TYPE = {
    "null": "n",
    "boolean": "tf",
    "number": "-0123456789",
    "string": '"',
    "array": "[",
    "object": "{",
}
# The (min, max) keywords for numeric value, string length and array length, in that order.
_BOUND_KEYWORDS = (
    ("minimum", "maximum"),
    ("minLength", "maxLength"),
    ("minItems", "maxItems"),
)
_VALIDATION_KEYWORDS = (
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
)
_ANNOTATION_KEYWORDS = (
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
)
_SUPPORTED_KEYWORDS = {
    *_VALIDATION_KEYWORDS,
    *_ANNOTATION_KEYWORDS,
    *(keyword for pair in _BOUND_KEYWORDS for keyword in pair),
}


def parse(text: Column) -> Column:
    """Parse `text` as a variant; null unless it is exactly one JSON value with unique keys."""
    # Spark ignores trailing content after a value, so wrap the text in an array with a sentinel.
    # The sentinel is the text's own digest, which the text cannot forge to close the array early.
    sentinel = md5(text)
    wrapped = try_parse_json(concat(lit("["), text, lit(',"'), sentinel, lit('"]')))
    return let(
        wrapped,
        lambda pair: when(
            try_variant_get(pair, "$[1]", "string") == sentinel,
            try_variant_get(pair, "$[0]", "variant"),
        ),
    )


def canonical_object(**members: Column) -> Column:
    """Serialize `members` as compact JSON with recursively sorted keys and normalized escapes.

    Decimals lose their trailing zeros. Numbers given with an exponent are written as doubles.
    """
    sorted_struct = struct(*[members[name].alias(name) for name in sorted(members)])
    return to_json(sorted_struct, {"ignoreNullFields": "false"})


def find_schema_violations(value: Column, schema: Schema, path: str) -> Column:
    """Return a variant's JSON Schema violations as `path:keyword` strings; empty for SQL NULL.

    Raises `ValueError` for an unsupported keyword rather than silently accepting every value.
    """
    unsupported = sorted(set(schema) - _SUPPORTED_KEYWORDS)
    if unsupported or not isinstance(schema.get("additionalProperties", True), bool):
        raise ValueError(
            f"unsupported in the schema of {path}: {unsupported or 'additionalProperties'}"
        )

    return let(
        value,
        lambda variant: let(
            to_json(variant), lambda text: _validate_value(variant, text, schema, path)
        ),
    )


def _validate_value(value: Column, text: Column, schema: Schema, path: str) -> Column:
    def has_type(json_type: str) -> Column:
        if json_type == "integer":
            return has_type("number") & (rint(number) == number)
        return left(text, lit(1)).isin(*_FIRST_CHARS_BY_TYPE[json_type])

    def cast_if_type(json_type: str, sql_type: str) -> Column:
        return when(has_type(json_type), value.try_cast(sql_type))

    number = cast_if_type("number", "double")
    string = cast_if_type("string", "string")
    items = cast_if_type("array", "array<variant>")
    failure_conditions: dict[str, Column] = {}
    if "type" in schema:
        allowed_types = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        failure_conditions["type"] = ~reduce(or_, map(has_type, allowed_types))
    if "enum" in schema:
        choices = [
            to_json(parse_json(lit(json.dumps(choice)))) for choice in schema["enum"]
        ]
        failure_conditions["enum"] = ~text.isin(choices)
    if "pattern" in schema:
        failure_conditions["pattern"] = ~string.rlike(schema["pattern"])
    for (min_keyword, max_keyword), actual in zip(
        _BOUND_KEYWORDS, (number, length(string), array_size(items))
    ):
        if min_keyword in schema:
            failure_conditions[min_keyword] = actual < schema[min_keyword]
        if max_keyword in schema:
            failure_conditions[max_keyword] = actual > schema[max_keyword]

    violations = [
        matching_labels(
            {
                f"{path}:{keyword}": condition
                for keyword, condition in failure_conditions.items()
            }
        )
    ]
    if schema.keys() & {"properties", "required", "additionalProperties"}:
        members = cast_if_type("object", "map<string,variant>")
        violations.append(
            let(members, lambda member_map: _validate_members(member_map, schema, path))
        )
    if "items" in schema:
        item_violations = transform(
            items,
            lambda item: find_schema_violations(item, schema["items"], f"{path}[]"),
        )
        violations.append(coalesce(array_distinct(flatten(item_violations)), array()))
    return concat(*violations)


def _validate_members(members: Column, schema: Schema, path: str) -> Column:
    properties = schema.get("properties", {})
    failure_conditions = {
        f"{path}.{name}:required": ~map_contains_key(members, name)
        for name in schema.get("required", ())
    }
    if not schema.get("additionalProperties", True):
        has_extra_keys = exists(
            map_keys(members), lambda name: ~name.isin(list(properties))
        )
        failure_conditions[f"{path}:additionalProperties"] = has_extra_keys
    nested_violations = [
        find_schema_violations(members[name], subschema, f"{path}.{name}")
        for name, subschema in properties.items()
    ]
    return concat(matching_labels(failure_conditions), *nested_violations)
