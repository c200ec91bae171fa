"""Helpers for nested column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body iterates over an array."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def array_sum(values: Column) -> Column:
    """Sum an array of integers."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)
