"""Strict parsing of JSON objects without loss of numeric precision."""

import secrets
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Distinguishes text inserted during parsing from client data. Random, so clients cannot forge it.
_NUMBER_MARKER = f"~{secrets.token_hex(8)}~"

_CORRUPT_RECORD_COLUMN = "damage"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# Matches a well-formed number with a fraction or an exponent. Integers already parse losslessly.
_FLOAT_PATTERN = (
    r"-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?(?=\s*+[,}\]])"
)
_NEXT_FLOAT_PATTERN = rf'\G((?:[^"\d-]++|{_STRING_PATTERN}|(?!{_FLOAT_PATTERN})[\d-]++)*+)({_FLOAT_PATTERN})'
_FLOAT_PREFILTER_PATTERN = r"[:,\[]\s*+-?\d++[.eE]"

_PLAIN_NUMBER_PATTERN = r"\A[+-]?\d++(?:\.\d*+)?\z"
# Capture groups: sign, integer digits, fractional digits and exponent.
_NUMBER_PATTERN = r"\A([+-]?)(?=\.?\d)(\d*+)\.?(\d*+)(?:[eE]([+-]?\d++))?\z"
_INTEGRAL_TYPES = ("tinyint", "smallint", "int", "bigint")
_MAX_DECIMAL_PRECISION = 38


def _parse_single_value(
    json_str: Column, value_type: str, postprocess: Callable[[Column], Column]
) -> Column:
    """Parse a string that must contain exactly one JSON value of the given type.

    ``from_json`` ignores anything after the first value, so the input is wrapped in an array and
    accepted only if the parser reaches a trailing sentinel. It would also lose precision by
    parsing floats as doubles, so they are first quoted and tagged with a marker.
    """
    marked_json = F.regexp_replace(
        json_str, _NEXT_FLOAT_PATTERN, f'$1"{_NUMBER_MARKER}$2{_NUMBER_MARKER}"'
    )
    lossless_json = F.when(
        json_str.rlike(_FLOAT_PREFILTER_PATTERN), marked_json
    ).otherwise(json_str)
    wrapped_json = F.concat(
        F.lit(f'{{"{_NUMBER_MARKER}":['),
        lossless_json,
        F.lit(f',{{"{_NUMBER_MARKER}":""}}]}}'),
    )
    schema = f"`{_NUMBER_MARKER}` array<{value_type}>, {_CORRUPT_RECORD_COLUMN} string"

    def unwrap(document: Column) -> Column:
        items = document[_NUMBER_MARKER]
        is_well_formed = (
            document[_CORRUPT_RECORD_COLUMN].isNull()
            & F.get(items, 1)[_NUMBER_MARKER].isNotNull()
        )
        is_single_value = (F.size(items) == 2) & F.get(items, 0).isNotNull()
        return F.when(is_well_formed & is_single_value, postprocess(F.get(items, 0)))

    # Bind the parsed document to a lambda variable so that repeated references do not re-parse it.
    return F.transform(
        F.array(F.from_json(wrapped_json, schema, _STRICT_JSON_OPTIONS)), unwrap
    )[0]


def _restore_marked_numbers(value: Column) -> Column:
    """Strip the markers and their quotes from a value to restore the original numeric literals."""
    restored = F.regexp_replace(value, f'"?{_NUMBER_MARKER}"?', "")
    return F.when(value.contains(_NUMBER_MARKER), restored).otherwise(value)


def parse_json_fields(json_str: Column, field_names: Iterable[str]) -> Column:
    """Parse top-level fields into a struct; return null unless the input is one valid JSON object.

    Strings are unquoted and other values are returned as JSON text at full precision, so a type
    mismatch in one field never affects the others.
    """
    field_names = list(field_names)

    def restore_fields(fields: Column) -> Column:
        return F.struct(
            *(_restore_marked_numbers(fields[name]).alias(name) for name in field_names)
        )

    fields_ddl = ",".join(f"`{name}`:string" for name in [*field_names, _NUMBER_MARKER])
    return _parse_single_value(json_str, f"struct<{fields_ddl}>", restore_fields)


def parse_json_map(json_str: Column) -> Column:
    """Parse all top-level fields into a map; return null unless the input is one valid JSON object."""

    def restore_values(entries: Column) -> Column:
        return F.transform_values(
            entries, lambda _, value: _restore_marked_numbers(value)
        )

    return _parse_single_value(json_str, "map<string,string>", restore_values)


def cast_json_value(raw_value: Column, data_type: str) -> Column:
    """Cast the text of a JSON value to ``data_type``; return null if it is invalid or overflows.

    Integral types truncate the fraction, and decimals round half away from zero. Both use the
    exact value, regardless of how many digits the mantissa or exponent has.
    """
    if data_type == "string":
        return raw_value
    if data_type in ("double", "float"):
        return F.when(raw_value.rlike(_NUMBER_PATTERN), raw_value).try_cast(data_type)
    if data_type not in _INTEGRAL_TYPES and not data_type.startswith("decimal"):
        return raw_value.try_cast(data_type)
    plain_number = F.when(raw_value.rlike(_PLAIN_NUMBER_PATTERN), raw_value).when(
        raw_value.rlike(_NUMBER_PATTERN), _expand_scientific_notation(raw_value)
    )
    normalized = (
        F.substring_index(plain_number, ".", 1)
        if data_type in _INTEGRAL_TYPES
        else plain_number
    )
    return normalized.try_cast(data_type)


def _expand_scientific_notation(number: Column) -> Column:
    """Convert a number from scientific to plain decimal notation.

    The decimal point is clamped to the position at which the value would overflow or round to
    zero in every decimal type.
    """
    sign, integer_part, fraction, exponent = (
        F.regexp_extract(number, _NUMBER_PATTERN, n) for n in (1, 2, 3, 4)
    )
    padding = "0" * (_MAX_DECIMAL_PRECISION + 2)
    digits = F.concat(F.lit(padding), integer_part, fraction, F.lit(padding))
    point_pos = (
        len(padding)
        + F.length(integer_part)
        + F.zeroifnull(exponent.try_cast("double"))
    )
    clamped_pos = F.least(
        F.greatest(point_pos, F.lit(1)), F.length(number) + 2 * len(padding)
    ).cast("int")
    return F.concat(sign, F.overlay(digits, F.lit("."), clamped_pos + 1, 0))
