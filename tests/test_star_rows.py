"""Test dimension and fact table contents and metric edge cases."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import functions as F

from tests.comparison import (
    assert_results_equal,
    get_single_row,
    collect_sorted_rows,
    values,
)
from tests.samples import create_clean_events_df, make_event, frame, naive_timestamp_at
from viewtrail.operators import attribution, dimensions, facts, metrics, sessions
from viewtrail.runtime import materialize


def test_dim_date_uses_iso_weeks_and_calendar_years(spark):
    dim_date_df = dimensions.build_dim_date(spark, date(2026, 12, 31), date(2027, 1, 3))
    assert collect_sorted_rows(dim_date_df.drop("calendar_date")) == [
        (20261231, "Thursday", 4, 0, 53, "December", 2026),
        (20270101, "Friday", 5, 0, 53, "January", 2027),
        (20270102, "Saturday", 6, 1, 53, "January", 2027),
        (20270103, "Sunday", 7, 1, 53, "January", 2027),
    ]


def test_activity_band_boundaries(spark):
    counts_df = frame(spark, "n int", *((n,) for n in (2, 3, 9, 10, 19, 20, 39, 40)))
    risks_df = counts_df.withColumn(
        "risk", dimensions.get_activity_band(F.col("n"))["churn_risk_score"]
    )
    assert [risk * 100 for risk in values(risks_df, "risk", "n")] == [
        90,
        65,
        65,
        35,
        35,
        15,
        15,
        5,
    ]


def test_missing_catalog_columns_are_filled_with_nulls(spark):
    content_df = frame(
        spark, "content_id string, duration_seconds bigint", ("c", 2**40), ("c", 2**40)
    )
    assert collect_sorted_rows(dimensions.build_dim_content(content_df)) == [
        ("c", None, None, None, None, None)
    ]
    campaigns_df = dimensions.build_dim_campaign(
        frame(spark, "campaign_id string", ("k",))
    )
    assert collect_sorted_rows(campaigns_df) == [("k", None, None, None, None, None)]


def test_surrogate_keys_are_unique_despite_hash_collisions(spark):
    version_row = ("u", datetime(2026, 7, 1, tzinfo=UTC), None)
    duplicates_df = frame(
        spark,
        "user_id string, valid_from timestamp, user_key bigint",
        version_row,
        version_row,
    )
    keyed_df = dimensions.assign_user_keys(duplicates_df)
    initial_keys = set(values(keyed_df, "user_key"))
    all_keys = set(
        values(dimensions.assign_user_keys(keyed_df.union(duplicates_df)), "user_key")
    )
    assert (len(initial_keys), len(all_keys)) == (2, 4)
    assert initial_keys < all_keys


def test_scd2_tier_history_preserves_keys_is_idempotent_and_counts_sessions_once(spark):
    def make_tier_change(seconds: int, tier: str) -> dict:
        return make_event(seconds, "subscription_change", new_tier=tier)

    # Five sessions put the user in the free tier at the initial load, a day before the base time.
    events_df = create_clean_events_df(
        spark,
        make_tier_change(-86_400, "basic"),
        make_tier_change(0, "free"),
        make_tier_change(10_000, "basic"),
        make_tier_change(10_000, "premium"),
        make_tier_change(20_000, "trial"),
        make_tier_change(30_000, "basic"),
    )
    fact_df = materialize(facts.fact_sessions(sessions.find_sessions(events_df)))
    users_df = dimensions.dim_users(events_df, fact_df)
    changes_df = dimensions.extract_tier_changes(events_df)
    history_df = materialize(dimensions.apply_scd2_changes(users_df, changes_df))

    assert values(history_df, "subscription_tier", "valid_from") == [
        "free",
        "premium",
        "basic",
    ]
    assert values(history_df, "valid_to", "valid_from") == [
        naive_timestamp_at(10_000),
        naive_timestamp_at(30_000),
        None,
    ]
    assert (
        values(history_df, "user_key", "valid_from")[0]
        == get_single_row(users_df)["user_key"]
    )
    assert_results_equal(
        dimensions.apply_scd2_changes(history_df, changes_df), history_df
    )
    assert_results_equal(
        dimensions.apply_scd2_changes(history_df, changes_df.limit(0)), history_df
    )
    assert (
        get_single_row(metrics.user_engagement_by_archetype(fact_df, history_df))[
            "total_sessions"
        ]
        == 5
    )
    sessions_with_tier_df = dimensions.with_tier_at_start(fact_df, history_df)
    tiers = values(sessions_with_tier_df, "subscription_tier", "session_start")
    assert tiers == ["free", "free", "premium", "premium", "basic"]


def test_completion_rate_is_capped_and_requires_positive_duration(spark):
    events_df = create_clean_events_df(
        spark,
        make_event(
            0,
            "content_complete",
            watch_duration_seconds=57,
            content_duration_seconds=200,
        ),
        make_event(
            1, "content_abandon", position_seconds="300", content_duration_seconds=200
        ),
        make_event(
            2, "content_abandon", position_seconds=-50, content_duration_seconds=200
        ),
        make_event(
            3, "content_abandon", position_seconds=5, content_duration_seconds=0
        ),
        make_event(4, "content_complete", content_duration_seconds=200),
        make_event(5, "content_play", position_seconds=5, content_duration_seconds=200),
    )
    rates = values(
        facts.extract_engagements(events_df), "completion_rate", "play_timestamp"
    )
    assert rates == [Decimal("0.29"), 1, Decimal("-0.25"), None, None, None]


def create_ad_events_df(spark, *events):
    return materialize(
        attribution.extract_ad_events(create_clean_events_df(spark, *events))
    )


def test_ad_chains_keep_every_click_and_impression_outcomes_keep_first(spark):
    events_df = create_ad_events_df(
        spark,
        make_event(10, "ad_impression", event_id="i", campaign_id="k"),
        make_event(
            5, "ad_click", event_id="early", impression_event_id="i", user_id="other"
        ),
        make_event(
            20, "ad_click", event_id="late", impression_event_id="i", campaign_id="j"
        ),
        make_event(50, "conversion", event_id="v", click_event_id="late"),
    )
    chains_df = attribution.with_latencies(attribution.build_ad_chains(events_df))
    latency_cols = (
        "click_event_id",
        "time_to_click_seconds",
        "time_to_conversion_seconds",
    )
    assert collect_sorted_rows(chains_df.select(*latency_cols)) == [
        ("early", -5, None),
        ("late", 10, 30),
    ]
    assert values(
        attribution.find_campaign_mismatches(chains_df), "click_event_id"
    ) == ["late"]
    outcome = get_single_row(attribution.build_impression_outcomes(events_df))
    assert (outcome["click_event_id"], outcome["conversion_event_id"]) == (
        "early",
        None,
    )


def test_orphan_click_and_its_conversions_are_excluded_from_ad_chains(spark):
    events_df = create_ad_events_df(
        spark,
        make_event(0, "page_view", event_id="not-an-ad"),
        make_event(1, "ad_click", event_id="c", impression_event_id="not-an-ad"),
        make_event(2, "conversion", click_event_id="c"),
    )
    assert attribution.build_ad_chains(events_df).isEmpty()
    assert (
        get_single_row(attribution.find_orphan_clicks(events_df))["lost_conversions"]
        == 1
    )


def test_campaign_without_clicks_has_null_conversion_rate_and_revenue(spark):
    chains_df = attribution.build_ad_chains(
        create_ad_events_df(spark, make_event(0, "ad_impression", campaign_id="k"))
    )
    campaigns_df = dimensions.build_dim_campaign(
        frame(spark, "campaign_id string", ("k",))
    )
    result = get_single_row(
        metrics.campaign_attribution(
            attribution.with_latencies(chains_df), campaigns_df
        )
    )
    assert result["click_through_rate_pct"] == 0
    assert result["conversion_rate_pct"] is result["total_conversion_value"] is None
