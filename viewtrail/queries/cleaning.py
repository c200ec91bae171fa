"""Ingestion, validation and deduplication."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.operators import cleaning, payloads
from viewtrail.operators.reports import union_with_labels, union_by_name
from viewtrail.plans import incremental, ingestion, silver
from viewtrail.queries import derived
from viewtrail.sources.inputs import latest_ingest_ts, read_bronze, read_input
from viewtrail.sources.store import Store

_BRONZE_TABLES = ("bronze_events", "legacy_events")


def ingest_messages_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest bus messages into a bronze table and return the outcome for each message."""
    store = Store.scratch(spark)
    ingestion.ingest_messages(store, read_input(spark, data_dir, "event_messages"))
    return ingestion.message_outcomes(store)


def bronze_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify row counts, keys, time range and title coverage of the current and legacy bronze tables."""
    tables = {name: read_input(spark, data_dir, name) for name in _BRONZE_TABLES}
    return ingestion.verify_bronze(Store.scratch(spark), tables)


def validate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bronze into valid rows and dead letters, and return both with their validation status."""
    valid, dead = silver.validate(Store.scratch(spark), read_bronze(spark, data_dir))
    passed = valid.withColumn(cleaning.STATUS_COLUMN, F.lit(cleaning.PASS))
    return union_by_name([passed, dead.drop("quarantined_at")])


def dead_letter_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid rows with their failure reason, quarantined as of the latest ingest timestamp."""
    bronze = read_bronze(spark, data_dir)
    return cleaning.dead_letter_events(
        cleaning.validate_events(bronze), latest_ingest_ts(bronze)
    )


def validation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bronze rows that pass validation and those that fail, by reason."""
    return cleaning.summarize_validation(
        cleaning.validate_events(read_bronze(spark, data_dir))
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean events, keeping the earliest valid record for each event id."""
    return silver.deduplicate(
        Store.scratch(spark), derived.read_valid_rows(spark, data_dir)
    )


def duplicate_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of valid events that were delivered more than once."""
    return cleaning.duplicate_ids(derived.read_valid_rows(spark, data_dir))


def dedup_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate rate of valid rows and whether it is within the expected range."""
    return cleaning.summarize_dedup(derived.read_valid_rows(spark, data_dir))


def merge_new_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean events, merge in the bus messages, and return each event's merge action."""
    store = Store.scratch(spark)
    silver.write_clean_events(store, derived.read_valid_rows(spark, data_dir))
    changes = incremental.merge_messages(
        store, read_input(spark, data_dir, "event_messages")
    )
    return incremental.merge_outcome(store, changes).select(
        "event_id", "user_id", "event_type", "event_ts", "ingest_ts", "merge_action"
    )


def extract_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the same typed fields from the current (JSON) and legacy (struct) payloads."""
    field_types = {
        "content_id": "string",
        "genre": "string",
        "content_quality": "string",
        "campaign_id": "string",
        "position_seconds": "int",
        "conversion_value": "decimal(10,2)",
    }

    def extract_fields(table_name: str) -> DataFrame:
        events = read_input(spark, data_dir, table_name).select(
            "event_id", "event_type", "properties"
        )
        return payloads.extract_properties(events, field_types)

    return union_with_labels(
        "source_table", {name: extract_fields(name) for name in _BRONZE_TABLES}
    )
