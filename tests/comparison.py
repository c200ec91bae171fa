"""Helpers for comparing Spark results with each other and with the reference SQL definitions."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from viewtrail.queries.definitions import build_sql_statement
from viewtrail.sources.inputs import BRONZE_COLUMNS


def run_duckdb_query(
    statement: str, data_dir: str, **table_overrides: pa.Table
) -> pa.Table:
    """Run a statement in DuckDB, with a view for each table in ``data_dir`` or its override."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in table_overrides:
                connection.register(path.stem, table_overrides[path.stem])
            else:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def defined(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB and return its result."""
    return run_duckdb_query(build_sql_statement(name), data_dir)


def defined_with_messages(name: str, data_dir: str) -> pa.Table:
    """Like :func:`defined`, but with the message bus events appended to the bronze table."""
    combined_events = defined("arrivals", data_dir).select(BRONZE_COLUMNS)
    return run_duckdb_query(
        build_sql_statement(name), data_dir, bronze_events=combined_events
    )


def to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    """Convert a result to an Arrow table with timezone-naive UTC timestamps."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return pa.table(columns, names=table.column_names)


def _sort_key(row: tuple) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows deterministically, tolerating nulls and small floating-point differences."""
    return sorted(rows, key=_sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return sort_rows(zip(*to_arrow_table(result).to_pydict().values()))


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-8, abs_tol=1e-8)
    return left == right


def assert_results_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same schema and rows, ignoring row order."""
    actual = to_arrow_table(actual)
    expected = to_arrow_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def values(df: DataFrame, column: str, *order_by: str) -> list:
    """Collect a column as a list, sorted by ``order_by`` (default: the column itself)."""
    return to_arrow_table(df.orderBy(*(order_by or [column])).select(column))[
        column
    ].to_pylist()


def get_single_row(df: DataFrame) -> dict:
    """Return the only row of a DataFrame as a dict."""
    (row,) = to_arrow_table(df).to_pylist()
    return row
