"""Test business metrics and raw-feed queries against hand-calculated expected values."""

import json
from datetime import date
from decimal import Decimal

import pytest

from tests.comparison import collect_sorted_rows
from tests.samples import (
    timestamp_at,
    bronze,
    make_event,
    frame,
    naive_timestamp_at,
    write_tables,
)
from viewtrail.operators import dimensions, health, metrics
from viewtrail.queries import cleaning, monitoring


def july_date(day: int) -> date:
    return date(2026, 7, day)


def parse_decimals(text: str) -> tuple[Decimal, ...]:
    return tuple(map(Decimal, text.split()))


@pytest.fixture(scope="module")
def sessions(spark):
    schema = (
        "user_id string, session_date date, session_hour int, device_type string, "
        "duration_seconds int, event_count int, is_bounce int, "
        "searches int, content_plays int, content_completes int, conversions int"
    )
    rows = [
        ("a", july_date(3), 23, "tv", 0, 1, 1, 1, 0, 0, 0),
        ("a", july_date(3), 23, "tv", 59, 2, 0, 0, 1, 0, 0),
        ("a", july_date(4), 0, None, 60, 2, 0, 2, 0, 1, 0),
        ("a", july_date(11), 0, "tv", 899, 3, 0, 0, 2, 0, 0),
        ("b", july_date(3), 23, "", 900, 2, 0, 0, 0, 0, 0),
        ("b", july_date(10), 5, None, 1801, 2, 0, 0, 0, 0, 1),
        ("c", july_date(3), 5, "", 3599, 4, 0, 0, 3, 0, 0),
        ("d", july_date(9), 5, "", 3600, 2, 0, 0, 0, 0, 0),
    ]
    return frame(spark, schema, *rows)


@pytest.fixture(scope="module")
def watching(spark):
    """Return an engagement fact table and its content dimension."""
    engagement_df = frame(
        spark,
        "content_id string, is_completed int, is_abandoned int, "
        "completion_rate decimal(5,2), watch_duration_seconds int",
        ("c1", 1, 0, Decimal("1.00"), 100),
        ("c1", 0, 0, None, None),
        ("c2", 0, 1, Decimal("0.01"), 3),
        ("c3", 0, 1, Decimal("0.51"), 7),
        ("c4", 0, 0, None, None),
        ("unlisted", 1, 0, Decimal("1.00"), 1),
        (None, 1, 0, Decimal("1.00"), 1),
    )
    content_rows = [
        ("c1", "drama", "free"),
        ("c2", "drama", "free"),
        ("c3", "comedy", None),
        ("c4", None, None),
    ]
    return engagement_df, frame(
        spark, "content_id string, genre string, content_tier string", *content_rows
    )


@pytest.fixture(scope="module")
def chains(spark):
    return frame(
        spark,
        "campaign_id string, impression_event_id string, click_event_id string, "
        "conversion_event_id string, conversion_value decimal(10,2), "
        "time_to_click_seconds int, time_to_conversion_seconds int",
        ("k1", "i1", "c1", "v1", Decimal("9.99"), 4, 60),
        ("k1", "i2", "c2", None, None, -1, None),
        ("k2", "i3", None, None, None, None, None),
        ("k3", "i4", None, None, None, None, None),
        (None, "i5", "c5", "v5", Decimal("1.00"), 3, 1),
    )


def test_duration_buckets_include_lower_bound(sessions):
    assert collect_sorted_rows(metrics.session_duration_distribution(sessions)) == [
        ("01: 0-1 min", 2, 29, 1),
        ("02: 1-5 min", 1, 60, 1),
        ("03: 5-15 min", 1, 899, 1),
        ("04: 15-30 min", 1, 900, 1),
        ("05: 30-60 min", 2, 2700, 2),
        ("06: 60+ min", 1, 3600, 1),
    ]


def test_funnel_stages_are_independent(sessions):
    assert collect_sorted_rows(metrics.funnel_conversion(sessions)) == [
        (8, 2, 3, 1, 1, 25, 37.5, 12.5, 12.5)
    ]


def test_session_overview_rounds_half_up(sessions):
    assert collect_sorted_rows(metrics.session_overview(sessions)) == [
        (8, 1, *parse_decimals("12.5 1364.8 2.3"))
    ]


def test_null_and_empty_device_types_are_grouped_separately(sessions):
    assert collect_sorted_rows(metrics.device_engagement(sessions)) == [
        ("", 3, 2699, 0),
        ("tv", 3, 319, Decimal("33.33")),
        (None, 2, 930, 0),
    ]


def test_retention_cohorts_count_distinct_users_per_day(sessions):
    one_third_pct = Decimal("33.33")
    assert collect_sorted_rows(metrics.retention_cohorts(sessions)) == [
        (july_date(3), 0, 3, 3, 100),
        (july_date(3), 1, 1, 3, one_third_pct),
        (july_date(3), 7, 1, 3, one_third_pct),
        (july_date(3), 8, 1, 3, one_third_pct),
        (july_date(9), 0, 1, 1, 100),
    ]


def test_rolling_active_users_uses_seven_day_window(sessions):
    assert sorted(collect_sorted_rows(metrics.rolling_active_users(sessions))) == [
        (july_date(3), 4, 3),
        (july_date(4), 5, 3),
        (july_date(9), 6, 4),
        (july_date(10), 3, 3),
        (july_date(11), 3, 3),
    ]


def test_time_of_day_engagement_excludes_dates_outside_date_dimension(spark, sessions):
    dim_date_df = dimensions.build_dim_date(spark, july_date(1), july_date(10))
    assert sorted(
        collect_sorted_rows(metrics.time_of_day_engagement(sessions, dim_date_df))
    ) == [
        (4, 5, 0, 1, 1, 0, 3600),
        (5, 5, 0, 2, 2, 3, 2700),
        (5, 23, 0, 3, 2, 1, 319),
        (6, 0, 1, 1, 1, 0, 60),
    ]


def test_content_completion_skips_nulls_and_unmatched_content(watching):
    assert collect_sorted_rows(metrics.content_completion(*watching)) == [
        ("comedy", None, 1, 0, 1, 0, Decimal("0.51"), 7),
        ("drama", "free", 3, 1, 1, 1, Decimal("0.51"), 51),
        (None, None, 1, 0, 0, 1, None, None),
    ]


def test_genre_ranking_breaks_ties_by_name_and_puts_null_rates_last(watching):
    assert collect_sorted_rows(metrics.genre_completion(*watching)) == [
        (1, "comedy", 1, 0, 1, Decimal("0.51")),
        (2, "drama", 3, 1, 1, Decimal("0.51")),
        (3, None, 1, 0, 0, None),
    ]


def test_campaign_type_without_clicks_has_null_conversion_rate(spark, chains):
    campaign_rows = [
        ("k1", "install"),
        ("k2", "install"),
        ("k3", None),
        ("idle", "brand"),
    ]
    campaigns_df = frame(
        spark, "campaign_id string, campaign_type string", *campaign_rows
    )
    assert collect_sorted_rows(
        metrics.campaign_type_performance(chains, campaigns_df)
    ) == [
        ("install", 3, 2, 1, *parse_decimals("66.67 50 9.99")),
        (None, 1, 0, 0, 0, None, None),
    ]


def test_attribution_funnel_keeps_negative_latencies(chains):
    assert collect_sorted_rows(metrics.attribution_funnel(chains)) == [
        (5, 3, 2, 2, 2.0, 30.5)
    ]


def test_raw_feed_event_count_and_time_span(spark):
    bronze_df = bronze(
        spark, make_event(9), make_event(-5), make_event(99, event_timestamp="soon")
    )
    assert collect_sorted_rows(health.count_total_events(bronze_df)) == [(3,)]
    assert collect_sorted_rows(health.get_event_time_span(bronze_df)) == [
        (naive_timestamp_at(-5), naive_timestamp_at(9))
    ]


def test_empty_user_id_is_treated_as_missing(spark, tmp_path):
    rows = [
        make_event(0, "ad_click", user_id=user_id)
        for user_id in ("", "", None, None, " ")
    ]
    input_dir = write_tables(tmp_path, {"bronze_events": rows})
    for query in (monitoring.raw_ad_events, monitoring.busiest_user_daily_activity):
        assert collect_sorted_rows(query(spark, input_dir).select("user_id")) == [
            (" ",)
        ]


def test_payload_parsing_preserves_numeric_precision(spark, tmp_path):
    # Synthetic malformed JSON that closes the object early.
    malformed_json = '{"event_id": "x", "position_seconds": 1},null]} junk'
    expected_by_payload = {
        '{"conversion_value": 1.0049999999999999}': (None, Decimal("1.00")),
        '{"conversion_value": 2.6749999999999998}': (None, Decimal("2.67")),
        '{"position_seconds": 11.99999999999999999}': (11, None),
        '{"position_seconds": "1e00002"}': (100, None),
        malformed_json: (None, None),
    }
    nested_json = '{"v":12345678901234567.89,"w":1e999}'
    bodies = [
        malformed_json,
        f'{{"properties": {nested_json}}}',
        json.dumps({"properties": nested_json}),
    ]
    tables = {
        "bronze_events": [
            make_event(event_id=payload, properties=payload)
            for payload in expected_by_payload
        ],
        "event_messages": [
            {"message_id": i, "enqueued_at": timestamp_at(0), "body": body}
            for i, body in enumerate(bodies)
        ],
        "legacy_events": [],
    }
    input_dir = write_tables(tmp_path, tables)
    parsed_rows = cleaning.extract_payload_fields(spark, input_dir).collect()
    assert {
        row.event_id: (row.position_seconds, row.conversion_value)
        for row in parsed_rows
    } == expected_by_payload
    ingested_df = cleaning.ingest_messages_to_bronze(spark, input_dir).select(
        "status", "properties"
    )
    assert collect_sorted_rows(ingested_df) == [
        ("corrupt", None),
        ("loaded", nested_json),
        ("loaded", nested_json),
    ]
