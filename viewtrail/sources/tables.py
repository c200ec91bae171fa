"""Utilities for reading, writing and inspecting tables by catalog name or path."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def is_path(table: str) -> bool:
    """Return whether a table identifier is a path, meaning that it contains a slash."""
    return "/" in table


def scan_table(
    spark: SparkSession, table: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table by catalog name or path."""
    return spark.read.load(table, file_format) if is_path(table) else spark.table(table)


def write_table(
    df: DataFrame,
    table: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
    **options: str,
) -> None:
    """Overwrite a table, including its schema and all of its partitions."""
    writer = df.write.format(file_format).mode("overwrite").partitionBy(*partition_by)
    writer = writer.options(partitionOverwriteMode="static", **options)
    if is_path(table):
        writer.save(table)
    else:
        writer.saveAsTable(table)


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop a table from the catalog if it exists."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})


def list_visible_entries(spark: SparkSession, directory: str) -> Iterator[str]:
    """List the entry names that Spark's readers don't skip. A missing directory yields none."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(directory)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    entries = fs.listStatus(path) if fs.exists(path) else []
    names = (entry.getPath().getName() for entry in entries)
    return (name for name in names if not name.startswith(("_", ".")))


def list_tables(spark: SparkSession, location: str) -> DataFrame:
    """Return the sorted names of the tables in a database or directory."""
    if is_path(location):
        entries = list_visible_entries(spark, location)
        non_empty_dirs = [
            name
            for name in entries
            if any(list_visible_entries(spark, f"{location}/{name}"))
        ]
        names_df = spark.range(1).select(
            F.explode(F.lit(non_empty_dirs).cast("array<string>"))
        )
    else:
        tables_df = spark.sql(
            "SHOW TABLES IN IDENTIFIER(:database)", {"database": location}
        )
        names_df = tables_df.where("NOT isTemporary").select("tableName")
    return names_df.toDF("table_name").orderBy("table_name")


def create_empty_df(spark: SparkSession, columns: Mapping[str, str]) -> DataFrame:
    """Create an empty DataFrame with the given column names and SQL types."""
    null_columns = (
        F.lit(None).cast(data_type).alias(name) for name, data_type in columns.items()
    )
    return spark.range(0).select(*null_columns)


def describe_schema(df: DataFrame) -> DataFrame:
    """Return one row per column, with its position, name and data type."""
    names, data_types = zip(*df.dtypes)
    schema_map = F.map_from_arrays(F.lit(list(names)), F.lit(list(data_types)))
    exploded = F.posexplode(schema_map).alias("position", "column_name", "data_type")
    return df.sparkSession.range(1, numPartitions=1).select(exploded)
