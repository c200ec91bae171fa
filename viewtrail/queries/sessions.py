"""Queries for sessions, viewing streaks and user timelines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.events import ENGAGEMENT_TYPES
from viewtrail.operators import sensitivity, sessions, streaks
from viewtrail.operators.reports import (
    count_rows,
    union_with_labels,
    filter_to_top_keys,
    combine_single_rows,
)
from viewtrail.operators.session_comparison import compare_rules, get_top_sessions_saved
from viewtrail.operators.session_rules import (
    ACTIVITY_AWARE_RULE,
    FLAT_RULE,
    SessionRule,
)
from viewtrail.plans import silver
from viewtrail.queries import derived
from viewtrail.runtime import materialize
from viewtrail.sources.store import Store


def _read_labelled_events(
    spark: SparkSession, data_dir: str, rule: SessionRule
) -> DataFrame:
    clean_events = derived.read_detailed_events(spark, data_dir)
    sessionized = silver.sessionize(Store.scratch(spark), clean_events, rule)
    return sessionized.select(
        "event_id", "user_id", "event_type", "event_ts", *rule.label_columns
    )


def sessionize_flat_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events with a flat 30-minute inactivity timeout."""
    return _read_labelled_events(spark, data_dir, FLAT_RULE)


def sessionize_aware_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events, extending the inactivity timeout to an hour during playback."""
    return _read_labelled_events(spark, data_dir, ACTIVITY_AWARE_RULE)


def session_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each session's boundaries, duration, size and event variety under both rules."""
    flat, aware = silver.summarize_sessions(
        Store.scratch(spark), derived.read_clean_events(spark, data_dir)
    )
    return union_with_labels("session_rule", {"flat": flat, "aware": aware})


def viewing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run of consecutive content events with its play, complete and abandon counts."""
    return silver.write_streaks(
        Store.scratch(spark), materialize(derived.read_clean_events(spark, data_dir))
    )


def dual_layer_sessionization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all five session tables, and compare the two rules and the streaks in one row."""
    clean_events = derived.read_detailed_events(spark, data_dir)
    tables = silver.build_session_tables(Store.scratch(spark), clean_events)
    return combine_single_rows(
        count_rows(clean_events, "input_events"), silver.compare_session_tables(tables)
    )


def timeout_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session metrics under flat timeouts of 15, 30 and 60 minutes."""
    return silver.write_sensitivity(
        Store.scratch(spark), derived.read_clean_events(spark, data_dir)
    )


def timeout_sensitivity_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the percentage change in session metrics relative to the 30-minute timeout."""
    metrics = sensitivity.compute_timeout_sensitivity(
        derived.read_clean_events(spark, data_dir)
    )
    return sensitivity.compute_sensitivity_deltas(metrics)


def event_gap_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of the gaps between a user's events, during and outside playback."""
    return sensitivity.compute_gap_histogram(
        materialize(derived.read_clean_events(spark, data_dir))
    )


def session_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's sessions under both rules, ranking the ten users who differ most."""
    comparison = materialize(compare_rules(derived.read_clean_events(spark, data_dir)))
    top_users = get_top_sessions_saved(comparison).select("user_id", "top_rank")
    return comparison.join(F.broadcast(top_users), "user_id", "left")


def longest_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten longest sessions under the flat rule."""
    return sessions.get_longest_sessions(
        sessions.find_sessions(derived.read_clean_events(spark, data_dir), FLAT_RULE)
    )


def top_binges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten viewing streaks with the most plays."""
    return streaks.top_binges(
        streaks.find_streaks(materialize(derived.read_clean_events(spark, data_dir)))
    )


def playback_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each play with the event that ended it, or mark it as still open."""
    return streaks.playback_spans(
        derived.read_events_by_type(spark, data_dir, *ENGAGEMENT_TYPES)
    )


def busiest_user_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events of the most active user, with sequence numbers."""
    clean_events = materialize(
        derived.read_clean_events(
            spark, data_dir, (*derived.ACTIVITY_COLUMNS, "device_type")
        )
    )
    return sessions.number_events(filter_to_top_keys(clean_events, "user_id", 1))
