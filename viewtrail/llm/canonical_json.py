"""Strict JSON parsing and canonical serialization.

The output follows RFC 8785, except that numbers keep full precision instead of being rounded to a
double, since tool arguments often contain long ids.
"""

import json
import math
from decimal import Decimal
from functools import partial
from typing import Any, NoReturn

MAX_DEPTH = 100

_ENCODER = json.JSONEncoder(ensure_ascii=False)


def parse_json(text: str) -> Any:
    """Parse JSON strictly, decoding all numbers as ``Decimal``.

    Raises ValueError for malformed text, duplicate keys, NaN, infinities, unpaired surrogates and
    nesting deeper than ``MAX_DEPTH``.
    """
    hooks = {
        "parse_float": Decimal,
        "parse_int": Decimal,
        "parse_constant": _raise_not_allowed,
    }
    try:
        value = json.loads(text, object_pairs_hook=_reject_duplicate_keys, **hooks)
        canonical_json(value, MAX_DEPTH).encode()
    except (RecursionError, ArithmeticError) as error:
        raise ValueError("a value is out of range") from error
    return value


def canonical_json(value: Any, max_depth: float = math.inf) -> str:
    """Serialize with no whitespace, keys in UTF-16 order, minimal escapes and canonical numbers."""
    if max_depth < 0:
        raise ValueError("the value is nested too deeply")
    encode = partial(canonical_json, max_depth=max_depth - 1)
    match value:
        case Decimal():
            return _format_number(value)
        case list():
            return "[" + ",".join(map(encode, value)) + "]"
        case dict():
            keys = sorted(value, key=lambda key: key.encode("utf-16-be"))
            return (
                "{"
                + ",".join(f"{_ENCODER.encode(k)}:{encode(value[k])}" for k in keys)
                + "}"
            )
        case _:
            return _ENCODER.encode(value)


def _format_number(value: Decimal) -> str:
    if not value:
        return "0"
    sign, digits, _ = value.as_tuple()
    first, *rest = "".join(map(str, digits)).rstrip("0")
    normalized = Decimal(f"{'-' * sign}{first}.{''.join(rest)}e{value.adjusted()}")
    return format(normalized, "f" if -7 < value.adjusted() < 21 else "e")


def _reject_duplicate_keys(pairs: list[tuple[str, Any]]) -> dict[str, Any]:
    members = dict(pairs)
    return (
        members if len(members) == len(pairs) else _raise_not_allowed("a repeated key")
    )


def _raise_not_allowed(description: str) -> NoReturn:
    raise ValueError(f"{description} is not allowed")
