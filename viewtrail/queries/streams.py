"""Queries that run a streaming job over an entire input table and return its stored output."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtrail import layers
from viewtrail.operators.alerts import build_violation_alert_history
from viewtrail.operators.rollups import estimate_sessions
from viewtrail.plans.refresh import refresh_impression_outcomes, refresh_live_sessions
from viewtrail.sources.clean_table import CleanEventTable
from viewtrail.sources.inputs import read_bronze, stream_input
from viewtrail.sources.messages import ingest_events
from viewtrail.sources.store import Store
from viewtrail.streaming import hot_path, ingestion, rollups
from viewtrail.streaming.clean_events import maintain_clean_events
from viewtrail.streaming.runner import await_stream


def _run_stream_to_completion(
    spark: SparkSession,
    data_dir: str,
    start: Callable[..., StreamingQuery],
    *arguments: object,
    feed: str = "bronze_events",
) -> Store:
    """Run a streaming job until it has consumed the feed, and return the new store it wrote to."""
    store = Store.scratch(spark)
    await_stream(
        start(stream_input(spark, data_dir, feed), store, *arguments), store, feed
    )
    return store


def stream_ingest_hot_and_cold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the message bus into bronze and the real-time counts, then reconcile the two."""
    realtime_rollups = [rollups.VIOLATIONS_ROLLUP]
    store = _run_stream_to_completion(
        spark,
        data_dir,
        ingestion.stream_ingest,
        realtime_rollups,
        feed="event_messages",
    )
    return ingestion.reconcile_bronze_and_realtime_counts(store)


def stream_hot_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the four rollups and both alerts from bronze, then update from the message bus."""
    store = Store.scratch(spark)
    messages = stream_input(spark, data_dir, "event_messages")
    hot_path.run_hot_path(store, read_bronze(spark, data_dir), messages)
    return hot_path.read_hot_path_outputs(store)


def stream_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per five-minute bucket."""
    return rollups.VOLUME_ROLLUP.read(
        _run_stream_to_completion(
            spark, data_dir, rollups.maintain_rollup, rollups.VOLUME_ROLLUP
        )
    )


def stream_violation_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and malformed events per five-minute bucket."""
    store = _run_stream_to_completion(
        spark, data_dir, rollups.maintain_rollup, rollups.VIOLATIONS_ROLLUP
    )
    return rollups.VIOLATIONS_ROLLUP.read(store)


def stream_ad_funnel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count impressions, clicks and conversions per five-minute bucket."""
    store = _run_stream_to_completion(
        spark, data_dir, rollups.maintain_rollup, rollups.AD_FUNNEL_ROLLUP
    )
    return rollups.AD_FUNNEL_ROLLUP.read(store)


def stream_user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate client session counts and exact event counts per user and day."""
    store = _run_stream_to_completion(
        spark, data_dir, rollups.accumulate_rollup, rollups.USER_DAILY_ROLLUP
    )
    return estimate_sessions(rollups.USER_DAILY_ROLLUP.read(store))


def stream_violation_alert_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sliding ten-minute window in which over 2% of the events were malformed."""
    return build_violation_alert_history(stream_violation_rollup(spark, data_dir))


def stream_volume_with_lateness_limit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late events per five-minute bucket, allowing four hours of lateness."""
    return rollups.count_on_time_and_late_rows(
        _run_stream_to_completion(spark, data_dir, rollups.maintain_on_time_volume)
    )


def rollup_backfill_and_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a violation rollup from bronze, then update it from the message bus."""

    def start_query(messages: DataFrame, store: Store) -> StreamingQuery:
        history = read_bronze(spark, data_dir)
        return rollups.backfill_and_start_stream(
            history, ingest_events(messages), store
        )

    return rollups.BACKFILLED_VIOLATIONS_ROLLUP.read(
        _run_stream_to_completion(spark, data_dir, start_query, feed="event_messages")
    )


def stream_validate_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate raw events as they arrive, and return the clean events."""
    clean_events = CleanEventTable(
        _run_stream_to_completion(spark, data_dir, maintain_clean_events)
    ).read()
    return clean_events.select(
        "event_id",
        "user_id",
        "session_id",
        "event_type",
        "properties",
        "event_ts",
        "ingest_ts",
    )


def stream_aware_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain activity-aware sessions, recomputing those affected by late events."""
    store = _run_stream_to_completion(
        spark, data_dir, maintain_clean_events, [refresh_live_sessions]
    )
    metric_columns = ("duration_seconds", "event_count", "content_plays")
    sessions = store.read(layers.LIVE_SESSIONS)
    return sessions.select("user_id", "session_start", "session_end", *metric_columns)


def stream_ad_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each impression to its first click and conversion, regardless of arrival order."""
    store = _run_stream_to_completion(
        spark, data_dir, maintain_clean_events, [refresh_impression_outcomes]
    )
    return store.read(layers.IMPRESSION_OUTCOMES).drop("attribution_date")
