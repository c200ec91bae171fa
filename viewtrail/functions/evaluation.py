"""Helpers that prevent Spark from re-evaluating expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression for ``withColumn`` so that it is evaluated only once per row.

    The optimizer inlines a regular column's expression into every downstream filter and join
    condition that uses it, which doubles the parsing cost. A generator blocks this inlining.
    """
    return F.explode(F.array(expr))
