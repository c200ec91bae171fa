"""Readers for the input tables, each a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.events import EVENT_FIELDS
from viewtrail.sources.tables import scan_table

BRONZE_COLUMNS = (*EVENT_FIELDS, "ingest_ts")
BRONZE_SCHEMA = ", ".join(
    [*(f"{name} string" for name in EVENT_FIELDS), "ingest_ts timestamp"]
)
MESSAGE_SCHEMA = "message_id bigint, enqueued_at timestamp, body string"

# Use explicit schemas for the feeds, so types are never inferred from an atypical first file.
_FEED_SCHEMAS = {"bronze_events": BRONZE_SCHEMA, "event_messages": MESSAGE_SCHEMA}


def _escape_glob(path: str) -> str:
    """Escape the characters that Hadoop would interpret as a glob pattern."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    reader = (
        spark.read.schema(_FEED_SCHEMAS[name]) if name in _FEED_SCHEMAS else spark.read
    )
    return reader.parquet(f"{_escape_glob(str(data_dir))}/{name}.parquet")


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw events as the clients sent them."""
    return read_input(spark, data_dir, "bronze_events")


class WarehouseInputs(NamedTuple):
    """The three source tables of the star schema."""

    bronze: DataFrame
    titles: DataFrame
    campaigns: DataFrame


def read_warehouse_inputs(
    spark: SparkSession, data_dir: str, bronze_table: str | None = None
) -> WarehouseInputs:
    """Read raw events and catalogs. ``bronze_table`` (name or path) overrides the event source."""
    bronze = (
        scan_table(spark, bronze_table)
        if bronze_table
        else read_bronze(spark, data_dir)
    )
    return WarehouseInputs(
        bronze.select(*BRONZE_COLUMNS),
        read_input(spark, data_dir, "content_catalog"),
        read_input(spark, data_dir, "campaign_catalog"),
    )


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``bronze_events`` or ``event_messages`` as a stream of existing and new files."""
    reader = spark.readStream.schema(_FEED_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A plain path must be a directory, whereas a glob also matches a single-file table.
    return reader.parquet(f"{_escape_glob(str(data_dir))}/{{{name}.parquet}}")


def earliest_ingest_ts(bronze: DataFrame) -> Column:
    """Return the earliest ingest time as a scalar subquery."""
    return bronze.agg(F.min("ingest_ts")).scalar()


def latest_ingest_ts(bronze: DataFrame) -> Column:
    """Return the latest ingest time as a scalar subquery. Recorded feeds use it as current time."""
    return bronze.agg(F.max("ingest_ts")).scalar()
