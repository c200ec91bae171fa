"""Health checks and alerts for the raw feed. The latest ingest time is used as the current time."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.events import AD_TYPES
from viewtrail.functions.clock import DAY, HOUR, MINUTE, utc_date
from viewtrail.functions.text import is_null_or_empty
from viewtrail.operators import alerts, dimensions, health, rollups
from viewtrail.operators.filters import filter_events
from viewtrail.operators.profiling import compute_value_distribution
from viewtrail.operators.reports import filter_to_top_keys, union_by_name
from viewtrail.queries import derived
from viewtrail.sources.inputs import earliest_ingest_ts, latest_ingest_ts, read_bronze


def _read_rows_with_user_id(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bronze(spark, data_dir).where(~is_null_or_empty("user_id"))


def violation_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert if over 2% of the events in the last ten minutes are malformed."""
    bronze = read_bronze(spark, data_dir)
    return alerts.violation_alert(
        rollups.violation_rollup(bronze), latest_ingest_ts(bronze)
    )


def volume_drop_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute buckets in which event volume dropped out."""
    bronze = read_bronze(spark, data_dir)
    volume = rollups.volume_rollup(bronze)
    return alerts.volume_drop_alerts(
        volume, earliest_ingest_ts(bronze), latest_ingest_ts(bronze)
    )


def churn_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose session count in the last week fell below half of the previous week's."""
    bronze = read_bronze(spark, data_dir)
    return alerts.detect_churn_signals(
        rollups.user_daily_activity(bronze), latest_ingest_ts(bronze)
    )


def realtime_dashboard_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data for the six monitoring dashboard tiles."""
    bronze = read_bronze(spark, data_dir)
    return health.dashboard_tiles(bronze, rollups.violation_rollup(bronze))


def ingestion_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the feed's size, time range, data quality issues and raw ad funnel in one row."""
    return health.verify_ingestion(read_bronze(spark, data_dir))


def feed_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violation counts by type and the duplicate rate in one row."""
    return health.build_feed_health_report(read_bronze(spark, data_dir))


def daily_event_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events per day, by event time."""
    volume = health.compute_event_volume(read_bronze(spark, data_dir), DAY)
    return volume.select(utc_date("ts").alias("event_date"), "event_count")


def recent_minute_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events per minute over the last hour."""
    bronze = read_bronze(spark, data_dir)
    return health.compute_event_volume(bronze, MINUTE, HOUR, latest_ingest_ts(bronze))


def value_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distributions of event types, app versions, user archetypes and tiers."""
    users = dimensions.assign_user_bands(derived.derive_session_fact(spark, data_dir))
    return union_by_name(
        [
            compute_value_distribution(
                read_bronze(spark, data_dir), ["event_type", "app_version"]
            ),
            compute_value_distribution(
                users, ["behavioral_archetype", "subscription_tier"]
            ),
        ]
    )


def top_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty user IDs with the most raw events."""
    return health.get_top_users(read_bronze(spark, data_dir))


def user_activity_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the skew of raw event counts across users."""
    return health.profile_user_activity_skew(read_bronze(spark, data_dir))


def malformed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows that count as violations: those missing a user ID or an event type."""
    return health.filter_malformed_events(read_bronze(spark, data_dir))


def raw_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw impressions, clicks and conversions with a user ID, for tracing attribution."""
    columns = ("event_id", "user_id", "event_type", "event_timestamp", "properties")
    return filter_events(
        _read_rows_with_user_id(spark, data_dir), columns, event_type=AD_TYPES
    )


def null_pattern_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw events by whether their user ID and event type are null, empty or present."""
    return health.count_null_patterns(read_bronze(spark, data_dir))


def latest_violation_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest five-minute buckets that contain malformed events."""
    rollup = rollups.violation_rollup(read_bronze(spark, data_dir))
    return rollups.get_latest_buckets(rollup, 20, "violations > 0")


def latest_ad_funnel_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the twenty latest rows of the five-minute ad funnel rollup."""
    return rollups.get_latest_buckets(
        rollups.ad_funnel_rollup(read_bronze(spark, data_dir))
    )


def busiest_user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client sessions and raw events per day for the user ID with the most rows."""
    top_user_events = filter_to_top_keys(
        _read_rows_with_user_id(spark, data_dir), "user_id", 1
    )
    return rollups.user_daily_activity(top_user_events).orderBy("ts")


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the events that arrived at least an hour late, by day."""
    return health.profile_late_arrivals(read_bronze(spark, data_dir))
