"""Business metrics on sessions, content and ads."""

from pyspark.sql import DataFrame, SparkSession

from viewtrail.operators import (
    attribution,
    dimensions,
    facts,
    metrics,
    sessions,
    streaks,
)
from viewtrail.operators.filters import filter_token
from viewtrail.operators.payloads import extract_properties
from viewtrail.operators.profiling import summarize_distributions, compute_histogram
from viewtrail.operators.session_rules import ACTIVITY_AWARE_RULE, FLAT_RULE
from viewtrail.queries import derived
from viewtrail.runtime import materialize


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active users, sessions and bounces per day."""
    return metrics.daily_active_users(derived.derive_session_fact(spark, data_dir))


def session_duration_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of session durations."""
    return metrics.session_duration_distribution(
        derived.derive_session_fact(spark, data_dir)
    )


def funnel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sessions at each funnel stage: search, play, completion and conversion."""
    return metrics.funnel_conversion(derived.derive_session_fact(spark, data_dir))


def session_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute top-level session metrics."""
    return metrics.session_overview(derived.derive_session_fact(spark, data_dir))


def device_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session counts, duration and bounces per device type."""
    fact = derived.derive_session_fact(
        spark, data_dir, (*derived.ACTIVITY_COLUMNS, "device_type")
    )
    return metrics.device_engagement(fact)


def user_engagement_by_archetype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session duration, depth and bounces per user archetype and tier."""
    columns = (
        "user_id",
        "duration_seconds",
        "event_count",
        "content_plays",
        "is_bounce",
    )
    fact = materialize(derived.derive_session_fact(spark, data_dir).select(*columns))
    return metrics.user_engagement_by_archetype(
        fact, dimensions.assign_user_bands(fact)
    )


def sessions_by_tier_at_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily engagement by each user's subscription tier as of session start."""
    columns = (
        "user_id",
        "session_start",
        "session_date",
        "content_plays",
        "duration_seconds",
    )
    fact = materialize(derived.derive_session_fact(spark, data_dir).select(*columns))
    changes = derived.read_events_by_type(spark, data_dir, "subscription_change")
    tier_history = dimensions.build_tier_timeline(
        dimensions.assign_user_bands(fact), dimensions.extract_tier_changes(changes)
    )
    return metrics.daily_engagement_by_tier(
        dimensions.with_tier_at_start(fact, tier_history)
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for user cohorts grouped by first active date."""
    return metrics.retention_cohorts(derived.derive_session_fact(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions and distinct users over a trailing seven-day window for each active day."""
    return metrics.rolling_active_users(derived.derive_session_fact(spark, data_dir))


def time_of_day_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session activity by day of week and hour."""
    fact = derived.derive_session_fact(spark, data_dir)
    return metrics.time_of_day_engagement(
        fact, derived.derive_date_dimension(spark, data_dir)
    )


def content_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute completion and watch time per genre and content tier."""
    fact = derived.derive_engagement_fact(spark, data_dir)
    return metrics.content_completion(fact, derived.titles(spark, data_dir))


def genre_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten genres by completion rate."""
    fact = derived.derive_engagement_fact(spark, data_dir)
    return metrics.genre_completion(fact, derived.titles(spark, data_dir))


def campaign_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics, revenue and latencies per campaign."""
    fact = derived.derive_attribution_fact(spark, data_dir)
    return metrics.campaign_attribution(fact, derived.campaigns(spark, data_dir))


def campaign_type_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute funnel metrics and revenue per campaign type."""
    fact = derived.derive_attribution_fact(spark, data_dir)
    return metrics.campaign_type_performance(fact, derived.campaigns(spark, data_dir))


def attribution_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ad attribution funnel and its mean latencies."""
    return metrics.attribution_funnel(derived.derive_attribution_fact(spark, data_dir))


def search_token_filter(
    spark: SparkSession, data_dir: str, word: str = "night"
) -> DataFrame:
    """Return search events whose query text contains ``word`` as a whole token."""
    searches = derived.read_events_by_type(spark, data_dir, "search")
    matches = filter_token(
        extract_properties(searches, {"query_text": "string"}), "query_text", word
    )
    return matches.select("event_id", "user_id", "event_ts", "query_text")


def measure_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact quartiles, min, max and mean for nine session, streak, content and ad measures."""
    clean = derived.read_detailed_events(spark, data_dir)
    slices = materialize(
        sessions.build_numbered_slices(clean, FLAT_RULE, ACTIVITY_AWARE_RULE)
    )
    flat_sessions = sessions.merge_slices(slices, FLAT_RULE)
    aware_sessions = sessions.merge_slices(slices, ACTIVITY_AWARE_RULE)
    streak_measures = {
        "streak_duration": "streak_duration_seconds",
        "streak_plays": "titles_played",
        "streak_completion": "completion_rate",
    }
    chains = attribution.build_ad_chains(
        materialize(attribution.extract_ad_events(clean))
    )
    return summarize_distributions(
        compute_histogram(
            flat_sessions,
            {"flat_duration": "duration_seconds", "flat_events": "event_count"},
        ),
        compute_histogram(
            flat_sessions.groupBy("user_id").count(),
            {"flat_sessions_per_user": "count"},
        ),
        compute_histogram(aware_sessions, {"aware_duration": "duration_seconds"}),
        compute_histogram(streaks.find_streaks(clean), streak_measures),
        compute_histogram(
            facts.extract_engagements(clean),
            {"engagement_completion": "completion_rate"},
        ),
        compute_histogram(chains, {"conversion_value": "conversion_value"}),
    )
