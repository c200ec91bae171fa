"""Row filters for ad hoc queries. Their predicates are pushed down to the table scan."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.clock import TimestampLike, add_duration
from viewtrail.functions.text import has_token


def filter_events(
    df: DataFrame,
    columns: Sequence[str] = ("*",),
    not_null: Sequence[str] = (),
    **equals: object
) -> DataFrame:
    """Select ``columns`` from rows matching every keyword filter, each a value or list of values."""
    for name in not_null:
        df = df.where(F.col(name).isNotNull())
    for name, value in equals.items():
        allowed_values = value if isinstance(value, list | tuple | set) else [value]
        df = df.where(F.col(name).isin(*allowed_values))
    return df.select(*columns)


def filter_recent(
    df: DataFrame, ts_col: str, lookback: timedelta, as_of: TimestampLike
) -> DataFrame:
    """Keep rows strictly later than ``as_of - lookback``, including those after ``as_of``."""
    return df.where(F.col(ts_col) > add_duration(F.lit(as_of), -lookback))


def filter_between(
    df: DataFrame, ts_col: str, start: TimestampLike, end: TimestampLike
) -> DataFrame:
    """Keep rows with a timestamp between ``start`` and ``end``, inclusive."""
    return df.where(F.col(ts_col).between(F.lit(start), F.lit(end)))


def filter_token(df: DataFrame, column: str, token: str) -> DataFrame:
    """Keep rows containing the whole token: 'night' matches 'late-night' but not 'midnight'."""
    return df.where(has_token(column, token))


def preview(df: DataFrame, n: int = 10, order_by: Sequence[str] = ()) -> DataFrame:
    """Return ``n`` arbitrary rows without a full scan, or the first ``n`` if ``order_by`` is set."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)
