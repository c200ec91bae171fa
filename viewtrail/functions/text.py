"""Predicates and helpers for string columns."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_null_or_empty(col_name: str) -> Column:
    """Return true for null or the empty string. Whitespace does not count as empty."""
    return F.expr(f"`{col_name}` IS NULL OR `{col_name}` = ''")


def empty_to_null(col_name: str) -> Column:
    """Replace empty strings with null so that aggregates skip them."""
    return F.nullif(F.col(col_name), F.lit(""))


def classify_missing_value(col_name: str) -> Column:
    """Label values 'null', 'empty' or 'present'; null and empty have different upstream causes."""
    value = F.col(col_name)
    return (
        F.when(value.isNull(), "null").when(value == "", "empty").otherwise("present")
    )


def has_token(col_name: str, token: str) -> Column:
    """True where ``token`` is a whole run of ASCII letters and digits in the text, in any case.

    The text is not lower-cased first, because that turns some non-ASCII letters into ASCII ones.
    """
    if not re.fullmatch(r"[A-Za-z0-9]+", token):
        raise ValueError(f"a token consists of ASCII letters and digits, not {token!r}")
    return F.col(col_name).rlike(f"(?i)(?<![a-z0-9]){token}(?![a-z0-9])")
