"""Exact ratios and means.

Published metrics avoid floating-point arithmetic, so they are deterministic regardless of
partitioning. Every ratio is null when its denominator is 0 or null.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def integer_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient truncated toward zero, as a bigint."""
    return F.call_function("div", _to_column(numerator), F.nullifzero(denominator))


def decimal_ratio(
    numerator: Column | str,
    denominator: Column | str,
    precision: int = 18,
    scale: int = 1,
) -> Column:
    """Return the quotient as ``decimal(precision, scale)``, or null on overflow.

    Rounds half away from zero. Truncating to one extra digit first avoids double rounding.
    """
    intermediate_scale = scale + 1
    scaled_numerator = _to_column(numerator) * F.lit(Decimal(10**intermediate_scale))
    truncated = integer_divide(scaled_numerator, denominator) * F.lit(
        Decimal(1).scaleb(-intermediate_scale)
    )
    return truncated.try_cast(f"decimal({precision},{scale})")


def percent(
    part: Column | str, total: Column | str, precision: int = 5, scale: int = 2
) -> Column:
    """Return ``part`` as a percentage of ``total``; see :func:`decimal_ratio`."""
    return decimal_ratio(
        _to_column(part) * F.lit(Decimal(100)), total, precision, scale
    )


def exact_mean(col_name: str, precision: int = 18, scale: int = 1) -> Column:
    """Return the mean of the non-null values in each group; see :func:`decimal_ratio`."""
    return decimal_ratio(F.sum(col_name), F.count(col_name), precision, scale)


def truncated_mean(col_name: str) -> Column:
    """Return the mean of the non-null values in each group, truncated toward zero."""
    return integer_divide(F.sum(col_name), F.count(col_name)).cast("int")


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0, preserving decimal precision."""
    return F.coalesce(value, F.lit(0).cast("tinyint"))


def is_finite(col_name: str) -> Column:
    """Return true for a double that is neither infinite nor NaN, and null for null input."""
    return F.abs(col_name) < float("inf")


def finite_or_null(col_name: str) -> Column:
    """Replace infinite and NaN values with null."""
    return F.when(is_finite(col_name), F.col(col_name))
