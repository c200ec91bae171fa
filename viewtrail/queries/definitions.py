"""Reference SQL definitions of the queries, in the DuckDB dialect.

The files in ``sql/`` define the expected results without regard for scale, and the tests compare
the Spark jobs against them. Files declare their dependencies in header lines: ``-- uses: a, b``.
"""

from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"
_USES_PREFIX = "-- uses:"


def list_statement_names() -> set[str]:
    """Return the names of all SQL statements, including queries and their shared CTEs."""
    return {file.name.removesuffix(".sql") for file in _SQL_DIR.iterdir()}


def _load_with_dependencies(name: str) -> dict[str, str]:
    """Load the SQL for a statement and its transitive dependencies, in dependency order."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    dependencies: dict[str, str] = {}
    while sql.startswith(_USES_PREFIX):
        header, sql = sql.split("\n", 1)
        for dependency in header.removeprefix(_USES_PREFIX).split(","):
            dependencies |= _load_with_dependencies(dependency.strip())
    return {**dependencies, name: sql}


def build_sql_statement(name: str) -> str:
    """Build a complete SQL statement that reads from views named after the input tables."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _load_with_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
