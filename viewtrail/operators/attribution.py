"""Ad attribution chains: clicks reference impressions, and conversions reference clicks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.events import AD_TYPES
from viewtrail.functions.clock import utc_date, whole_seconds_between
from viewtrail.functions.numbers import null_to_zero
from viewtrail.operators.cleaning import get_first_per_key
from viewtrail.operators.payloads import extract_properties
from viewtrail.operators.reports import union_by_name
from viewtrail.operators.skew import detect_hot_keys, lookup_join

_AD_FIELDS = {
    "campaign_id": "string",
    "advertiser_id": "string",
    "ad_format": "string",
    "placement": "string",
    "impression_event_id": "string",
    "click_event_id": "string",
    "conversion_value": "decimal(10,2)",
}


def extract_ad_events(events: DataFrame) -> DataFrame:
    """Filter clean events to impressions, clicks and conversions, and parse their payload fields.

    Consider materializing the result: other functions in this module scan it once per event type.
    """
    return extract_properties(
        events.where(F.col("event_type").isin(*AD_TYPES)), _AD_FIELDS
    )


def select_impressions(ad_events: DataFrame) -> DataFrame:
    """Select impression events with all of their attributes."""
    return (
        ad_events.where("event_type = 'ad_impression'")
        .drop("event_type", "impression_event_id", "click_event_id", "conversion_value")
        .withColumnsRenamed(
            {"event_id": "impression_event_id", "event_ts": "impression_timestamp"}
        )
    )


def select_clicks(ad_events: DataFrame) -> DataFrame:
    """Select click events with the ID of the impression each one references."""
    return ad_events.where("event_type = 'ad_click'").selectExpr(
        "impression_event_id",
        "event_id AS click_event_id",
        "event_ts AS click_timestamp",
        "user_id AS click_user_id",
        "campaign_id AS click_campaign_id",
    )


def select_conversions(ad_events: DataFrame) -> DataFrame:
    """Select conversion events with the ID of the click each one references."""
    return ad_events.where("event_type = 'conversion'").selectExpr(
        "click_event_id",
        "event_id AS conversion_event_id",
        "event_ts AS conversion_timestamp",
        "campaign_id AS conversion_campaign_id",
        "conversion_value",
    )


def get_parent_id() -> Column:
    """Return the parent event ID: the impression ID for a click, the click ID for a conversion."""
    event_type = F.col("event_type")
    click_parent_id = F.when(event_type == "ad_click", F.col("impression_event_id"))
    return click_parent_id.when(event_type == "conversion", F.col("click_event_id"))


def _join_chains(
    impressions: DataFrame, clicks: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Join conversions to clicks first, to avoid null-key skew from unclicked impressions."""
    outcomes = clicks.join(conversions, "click_event_id", "left")
    return impressions.join(outcomes, "impression_event_id", "left")


def _find_unmatched_parents(
    parents: DataFrame, children: DataFrame, key: str
) -> DataFrame:
    return parents.join(children.select(key).distinct(), key, "left_anti")


def _join_to_parents(
    children: DataFrame, parents: DataFrame, join_key: str, how: str
) -> DataFrame:
    return lookup_join(
        children, parents, [join_key], detect_hot_keys(children, [join_key]), how
    )


def _join_skewed_chains(
    impressions: DataFrame, clicks: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Perform the two left joins in a way that handles skew from hot parent IDs.

    Children are inner-joined to their parents, then unmatched parents are unioned back in.
    """
    matched_clicks = _join_to_parents(
        clicks, impressions, "impression_event_id", "inner"
    )
    converted = _join_to_parents(conversions, matched_clicks, "click_event_id", "inner")
    unconverted = _find_unmatched_parents(matched_clicks, conversions, "click_event_id")
    return union_by_name(
        [
            converted,
            unconverted,
            _find_unmatched_parents(impressions, clicks, "impression_event_id"),
        ]
    )


def _join_first_chains(
    impressions: DataFrame, clicks: DataFrame, conversions: DataFrame
) -> DataFrame:
    first_clicks = get_first_per_key(
        clicks, ["impression_event_id"], ["click_timestamp", "click_event_id"]
    )
    first_conversions = get_first_per_key(
        conversions, ["click_event_id"], ["conversion_timestamp", "conversion_event_id"]
    )
    return _join_chains(impressions, first_clicks, first_conversions)


def build_ad_chains(ad_events: DataFrame, first_only: bool = False) -> DataFrame:
    """Return one row per impression-click-conversion chain, with nulls for missing stages.

    Joins use event IDs only; timestamps, users and campaigns need not match. ``first_only`` keeps
    the earliest click and that click's earliest conversion, giving one row per impression.
    """
    stages = (
        select_impressions(ad_events),
        select_clicks(ad_events),
        select_conversions(ad_events),
    )
    if first_only:
        return _join_first_chains(*stages)
    is_hot_key = detect_hot_keys(
        ad_events.select(get_parent_id().alias("parent")).dropna(), ["parent"]
    )
    return _join_chains(*stages) if is_hot_key is None else _join_skewed_chains(*stages)


def with_latencies(chains: DataFrame) -> DataFrame:
    """Add the attribution ID and date, and the click and conversion latencies in whole seconds."""

    def latency_seconds(start_col: str, end_col: str) -> Column:
        return whole_seconds_between(start_col, end_col).try_cast("int")

    return chains.withColumns(
        {
            "attribution_id": F.col("impression_event_id"),
            "time_to_click_seconds": latency_seconds(
                "impression_timestamp", "click_timestamp"
            ),
            "time_to_conversion_seconds": latency_seconds(
                "click_timestamp", "conversion_timestamp"
            ),
            "attribution_date": utc_date("impression_timestamp"),
        }
    )


def build_impression_outcomes(ad_events: DataFrame) -> DataFrame:
    """Return one row per impression, with its first click and that click's first conversion."""
    return with_latencies(build_ad_chains(ad_events, first_only=True)).select(
        "impression_event_id",
        "user_id",
        "campaign_id",
        "impression_timestamp",
        "click_event_id",
        "conversion_event_id",
        "conversion_value",
        "attribution_date",
    )


def find_campaign_mismatches(chains: DataFrame) -> DataFrame:
    """Return chains whose click or conversion campaign differs from the impression's."""
    return chains.where(
        "click_campaign_id <> campaign_id OR conversion_campaign_id <> campaign_id"
    ).select(
        "impression_event_id",
        "click_event_id",
        "conversion_event_id",
        "campaign_id",
        "click_campaign_id",
        "conversion_campaign_id",
    )


def find_orphan_clicks(ad_events: DataFrame) -> DataFrame:
    """Return clicks with no matching impression, each with its unattributed conversion count."""
    impression_ids = select_impressions(ad_events).select("impression_event_id")
    conversion_counts = select_conversions(ad_events).groupBy("click_event_id").count()
    return (
        _join_to_parents(
            select_clicks(ad_events), impression_ids, "impression_event_id", "left_anti"
        )
        .join(conversion_counts, "click_event_id", "left")
        .select(
            "click_event_id",
            F.col("click_user_id").alias("user_id"),
            "click_timestamp",
            "impression_event_id",
            null_to_zero("count").alias("lost_conversions"),
        )
    )
