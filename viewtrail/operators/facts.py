"""Build the three fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.events import ENGAGEMENT_TYPES
from viewtrail.functions.clock import utc_date, utc_hour
from viewtrail.functions.numbers import decimal_ratio
from viewtrail.operators.attribution import with_latencies
from viewtrail.operators.payloads import extract_properties
from viewtrail.operators.session_rules import ACTIVITY_AWARE_RULE
from viewtrail.star import FACT_AD_ATTRIBUTION, FACT_CONTENT_ENGAGEMENT, StarTable

_ENGAGEMENT_FIELDS = {
    "content_id": "string",
    "content_quality": "string",
    "content_duration_seconds": "int",
    "watch_duration_seconds": "int",
    "position_seconds": "int",
}


def fact_sessions(sessions: DataFrame) -> DataFrame:
    """Add each session's start date, start hour and bounce flag."""
    return sessions.withColumns(
        {
            "session_date": utc_date("session_start"),
            "session_hour": utc_hour("session_start"),
            "is_bounce": (F.col("event_count") == 1).cast("int"),
        }
    )


def extract_engagements(events: DataFrame) -> DataFrame:
    """Extract play, complete and abandon events from clean events, with watch metrics.

    Watch duration is the seconds watched for completes and the playback position for abandons.
    Completion rate is watch duration over content duration, capped at 1. Negative values are kept
    so that audits can detect them.
    """
    playback_events = events.where(F.col("event_type").isin(*ENGAGEMENT_TYPES))
    is_completed = F.col("event_type") == "content_complete"
    is_abandoned = F.col("event_type") == "content_abandon"
    watch_duration = F.col("watch_duration_seconds")
    content_duration = F.col("content_duration_seconds")
    completion_rate = decimal_ratio(
        F.when(watch_duration > content_duration, content_duration).otherwise(
            watch_duration
        ),
        content_duration,
        5,
        2,
    )
    return (
        extract_properties(playback_events, _ENGAGEMENT_FIELDS)
        .withColumn(
            "watch_duration_seconds",
            F.when(is_completed, watch_duration).when(
                is_abandoned, F.col("position_seconds")
            ),
        )
        .withColumns(
            {
                "completion_rate": F.when(content_duration > 0, completion_rate),
                "is_completed": is_completed.cast("int"),
                "is_abandoned": is_abandoned.cast("int"),
                "engagement_date": utc_date("event_ts"),
            }
        )
        .withColumnsRenamed({"event_id": "engagement_id", "event_ts": "play_timestamp"})
        .drop("position_seconds")
    )


def use_aware_session_id(df: DataFrame, table: StarTable) -> DataFrame:
    """Select the table's columns, replacing the client's session ID with the computed one."""
    return df.withColumn("session_id", F.col(ACTIVITY_AWARE_RULE.id_column)).select(
        *table.columns
    )


def fact_content_engagement(sessionized: DataFrame) -> DataFrame:
    """Build the engagement fact table from events with an activity-aware session ID."""
    return use_aware_session_id(
        extract_engagements(sessionized), FACT_CONTENT_ENGAGEMENT
    )


def fact_ad_attribution(chains: DataFrame) -> DataFrame:
    """Build the attribution fact table from ad chains with an activity-aware session ID."""
    return use_aware_session_id(with_latencies(chains), FACT_AD_ATTRIBUTION)
