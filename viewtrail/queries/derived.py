"""Warehouse tables derived directly from the inputs, for queries that don't persist results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from viewtrail import layers
from viewtrail.events import AD_TYPES, ENGAGEMENT_TYPES
from viewtrail.operators import attribution, dimensions, facts, sessions
from viewtrail.operators.cleaning import (
    clean_events,
    filter_valid_events,
    validate_events,
)
from viewtrail.operators.session_rules import ACTIVITY_AWARE_RULE
from viewtrail.plans.silver import EVENT_DETAIL_COLUMNS
from viewtrail.runtime import run_concurrently, materialize
from viewtrail.sources.inputs import read_bronze, read_input
from viewtrail.sources.store import Store

ACTIVITY_COLUMNS = ("user_id", "event_type")
ACTIVITY_AND_CLIENT_COLUMNS = (*ACTIVITY_COLUMNS, *sessions.CLIENT_COLUMNS)


def read_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze rows that pass validation, including duplicates."""
    return filter_valid_events(validate_events(read_bronze(spark, data_dir)))


def read_clean_events(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ACTIVITY_COLUMNS
) -> DataFrame:
    """Read all clean events, selecting the event id, timestamp and ``columns``."""
    return clean_events(read_bronze(spark, data_dir), columns)


def read_events_by_type(
    spark: SparkSession, data_dir: str, *event_types: str
) -> DataFrame:
    """Read clean events of the given types, including their payloads."""
    return clean_events(read_bronze(spark, data_dir), EVENT_DETAIL_COLUMNS, event_types)


def derive_session_fact(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = ACTIVITY_COLUMNS
) -> DataFrame:
    """Build the session fact, including device type and app version only if listed in ``columns``."""
    return facts.fact_sessions(
        sessions.find_sessions(read_clean_events(spark, data_dir, columns))
    )


def derive_engagement_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the engagement fact without session ids."""
    return facts.extract_engagements(
        read_events_by_type(spark, data_dir, *ENGAGEMENT_TYPES)
    )


def derive_ad_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and materialize the clean ad events with their payload fields."""
    return materialize(
        attribution.extract_ad_events(read_events_by_type(spark, data_dir, *AD_TYPES))
    )


def derive_attribution_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the attribution fact without session ids."""
    return attribution.with_latencies(
        attribution.build_ad_chains(derive_ad_events(spark, data_dir))
    )


def titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the content dimension."""
    return dimensions.build_dim_content(read_input(spark, data_dir, "content_catalog"))


def campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the campaign dimension."""
    return dimensions.build_dim_campaign(
        read_input(spark, data_dir, "campaign_catalog")
    )


def derive_date_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the date dimension."""
    return dimensions.build_arrival_calendar(read_bronze(spark, data_dir))


def read_detailed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return clean events with client and payload columns, via a scratch table to allow column pruning."""
    return Store.scratch(spark).work_table(
        "events", read_clean_events(spark, data_dir, EVENT_DETAIL_COLUMNS)
    )


def derive_aware_slices(clean: DataFrame) -> DataFrame:
    """Build and materialize per-user time slices with activity-aware session numbers."""
    return materialize(sessions.build_numbered_slices(clean, ACTIVITY_AWARE_RULE))


def derive_events_and_sessions(clean: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Add activity-aware session ids to materialized clean events; return the events and sessions."""
    slices = derive_aware_slices(clean)
    return sessions.with_session_ids(clean, slices), sessions.merge_slices(slices)


def derive_event_tables(clean: DataFrame) -> dict[str, DataFrame]:
    """Build the three facts, the user dimension, and the upstream sessionized and ad events."""
    sessionized, aware_sessions = derive_events_and_sessions(clean)
    session_fact, engagement_fact, ad_events = run_concurrently(
        clean.sparkSession,
        lambda: materialize(facts.fact_sessions(aware_sessions)),
        lambda: materialize(facts.fact_content_engagement(sessionized)),
        lambda: materialize(attribution.extract_ad_events(sessionized)),
    )
    users, attribution_fact = run_concurrently(
        clean.sparkSession,
        lambda: materialize(dimensions.dim_users(clean, session_fact)),
        lambda: materialize(
            facts.fact_ad_attribution(attribution.build_ad_chains(ad_events))
        ),
    )
    return {
        layers.AWARE_EVENTS: sessionized,
        "fact_sessions": session_fact,
        "fact_content_engagement": engagement_fact,
        "fact_ad_attribution": attribution_fact,
        "dim_users": users,
        "ad_clicks": attribution.select_clicks(ad_events),
        "ad_impressions": attribution.select_impressions(ad_events),
    }
