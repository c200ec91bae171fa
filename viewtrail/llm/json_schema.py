"""A validator for the subset of JSON Schema used in tool definitions."""

import json
import operator
import re
from collections.abc import Iterator
from decimal import Decimal
from typing import Any

from viewtrail.llm.canonical_json import canonical_json, parse_json

Schema = dict[str, Any] | bool

_TYPES = {
    "null": type(None),
    "boolean": bool,
    "number": Decimal,
    "integer": Decimal,
    "string": str,
    "array": list,
    "object": dict,
}


def _has_type(value: Any, names: str | list[str]) -> bool:
    return any(
        isinstance(value, _TYPES[name])
        and (name != "integer" or value == value.to_integral())
        for name in ([names] if isinstance(names, str) else names)
    )


def _is_in_enum(value: Any, choices: list[Any]) -> bool:
    return canonical_json(value) in map(canonical_json, choices)


# Maps each keyword to the value type it applies to and its validation predicate.
_KEYWORD_VALIDATORS = {
    "type": (object, _has_type),
    "enum": (object, _is_in_enum),
    "const": (object, lambda value, expected: _is_in_enum(value, [expected])),
    "anyOf": (
        object,
        lambda value, schemas: not all(any(iter_violations(value, s)) for s in schemas),
    ),
    "minimum": (Decimal, operator.ge),
    "maximum": (Decimal, operator.le),
    "exclusiveMinimum": (Decimal, operator.gt),
    "exclusiveMaximum": (Decimal, operator.lt),
    "minLength": (str, lambda value, bound: len(value) >= bound),
    "maxLength": (str, lambda value, bound: len(value) <= bound),
    "pattern": (str, lambda value, pattern: re.search(pattern, value)),
    "minItems": (list, lambda value, bound: len(value) >= bound),
    "maxItems": (list, lambda value, bound: len(value) <= bound),
    "required": (dict, lambda value, names: value.keys() >= set(names)),
}
_SUBSCHEMA_KEYWORDS = ("properties", "additionalProperties", "items")
_ANNOTATION_KEYWORDS = (
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
)


def prepare_schema(schema: Schema) -> Schema:
    """Return the schema with ``Decimal`` numbers. Raises ValueError for unsupported keywords."""
    _check_keywords(schema)
    return parse_json(json.dumps(schema))


def iter_violations(value: Any, schema: Schema, path: str = "$") -> Iterator[str]:
    """Yield the path and keyword of each schema violation in a value from :func:`parse_json`."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path} is not allowed"]
        return
    for keyword, (value_type, is_valid) in _KEYWORD_VALIDATORS.items():
        if (
            keyword in schema
            and isinstance(value, value_type)
            and not is_valid(value, schema[keyword])
        ):
            yield f"{path} breaks {keyword}"
    if isinstance(value, dict):
        properties = schema.get("properties", {})
        additional = schema.get("additionalProperties", True)
        for key in sorted(value):
            yield from iter_violations(
                value[key], properties.get(key, additional), f"{path}.{key}"
            )
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )


def _check_keywords(schema: Schema) -> None:
    if isinstance(schema, bool):
        return
    if unknown := schema.keys() - {
        *_KEYWORD_VALIDATORS,
        *_SUBSCHEMA_KEYWORDS,
        *_ANNOTATION_KEYWORDS,
    }:
        raise ValueError(f"unsupported schema keywords: {', '.join(sorted(unknown))}")
    direct_subschemas = (
        schema[keyword]
        for keyword in ("additionalProperties", "items")
        if keyword in schema
    )
    for subschema in (
        *schema.get("properties", {}).values(),
        *schema.get("anyOf", ()),
        *direct_subschemas,
    ):
        _check_keywords(subschema)
