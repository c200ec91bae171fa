"""Test feed health checks, filters and alerts."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tests.comparison import get_single_row, collect_sorted_rows, values
from tests.samples import timestamp_at, bronze, make_event, frame, naive_timestamp_at
from viewtrail.operators import alerts, filters, health, rollups
from viewtrail.streaming.alerting import evaluate_current_alerts


def create_violation_buckets_df(spark, *buckets: tuple[int, int, int]):
    rows = (
        (timestamp_at(seconds), total, violations)
        for seconds, total, violations in buckets
    )
    return frame(spark, "ts timestamp, total bigint, violations bigint", *rows)


def test_invalid_timestamps_are_profiled_but_excluded_from_rollup(spark):
    invalid_events = [
        make_event(user_id=None, event_id="probe-1"),
        make_event(0, None),
        make_event(event_timestamp="x"),
    ]
    bronze_df = bronze(spark, *invalid_events, *(make_event() for _ in range(5)))
    assert get_single_row(health.profile_violations(bronze_df))[
        "violation_rate_pct"
    ] == Decimal("37.5")
    assert collect_sorted_rows(rollups.violation_rollup(bronze_df)) == [
        (naive_timestamp_at(0), 7, 2)
    ]
    assert collect_sorted_rows(health.count_null_patterns(bronze_df, "probe-")) == [
        ("null", "present", 1, True)
    ]
    assert values(health.get_top_users(bronze_df, drop_blank=True), "user_id") == ["u1"]


def test_raw_ad_rates_are_zero_when_denominator_is_zero(spark):
    bronze_df = bronze(
        spark,
        make_event(0, "ad_click"),
        make_event(1, "conversion"),
        make_event(2, "conversion"),
    )
    assert collect_sorted_rows(health.compute_raw_ad_funnel(bronze_df)) == [
        (0, 1, 2, 0, 200)
    ]


def test_filter_recent_excludes_lower_bound_and_filter_between_is_inclusive(spark):
    bronze_df = bronze(spark, *(make_event(seconds) for seconds in (0, 60, 120, 999)))
    recent_df = filters.filter_recent(
        bronze_df, "ingest_ts", timedelta(minutes=1), timestamp_at(120)
    )
    assert values(recent_df, "ingest_ts") == [
        naive_timestamp_at(120),
        naive_timestamp_at(999),
    ]
    between_df = filters.filter_between(
        bronze_df, "ingest_ts", timestamp_at(60), timestamp_at(120)
    )
    assert values(between_df, "ingest_ts") == [
        naive_timestamp_at(60),
        naive_timestamp_at(120),
    ]
    assert values(filters.preview(bronze_df, 1, ["ingest_ts"]), "ingest_ts") == [
        naive_timestamp_at(0)
    ]


@pytest.mark.parametrize(
    ("buckets", "expected"),
    [
        ([], []),
        ([(300, 100, 2)], []),
        ([(300, 100_000, 2001)], [(100_000, 2001, 2)]),
        ([(0, 1000, 0), (300, 50, 30), (9000, 50, 30)], [(100, 60, 60)]),
    ],
)
def test_violation_alert_fires_strictly_above_threshold(spark, buckets, expected):
    alert_df = alerts.violation_alert(
        create_violation_buckets_df(spark, *buckets), as_of=timestamp_at(600)
    )
    assert collect_sorted_rows(alert_df.drop("alert_message")) == expected


def test_volume_drop_is_reported_once_after_bucket_closes(spark):
    volume_df = rollups.volume_rollup(
        bronze(spark, *(make_event(250) for _ in range(50)), make_event(1500))
    )

    def collect_volume_drops(as_of_seconds: int, **options) -> list[tuple]:
        return collect_sorted_rows(
            alerts.volume_drop_alerts(
                volume_df, timestamp_at(0), timestamp_at(as_of_seconds), **options
            )
        )

    assert collect_volume_drops(599) == []
    assert (
        collect_volume_drops(600)
        == collect_volume_drops(2099)
        == [(naive_timestamp_at(300), 50)]
    )
    assert len(collect_volume_drops(9000)) == 2
    assert len(collect_volume_drops(9000, min_events=10)) == 1


def test_current_alerts_ignore_buckets_outside_lookback_window(spark):
    rollup_df = create_violation_buckets_df(spark, (0, 10, 0), (600, 10, 5))
    assert values(evaluate_current_alerts(rollup_df, timestamp_at(700)), "alert") == [
        "silence",
        "violations",
    ]
    assert evaluate_current_alerts(rollup_df, timestamp_at(7200)).isEmpty()


def test_churn_signal_requires_sessions_to_drop_by_more_than_half(spark):
    session_counts_by_user = {
        "halved": (4, 2),
        "fading": (5, 2),
        "gone": (1, 0),
        "new": (0, 3),
    }
    daily_rows = [
        (user_id, timestamp_at(-86_400 * days_ago), count)
        for user_id, counts in session_counts_by_user.items()
        for days_ago, count in zip((7, 6), counts)
    ]
    daily_df = frame(
        spark, "user_id string, ts timestamp, session_count bigint", *daily_rows
    )
    assert values(
        alerts.detect_churn_signals(daily_df, timestamp_at(3600)), "user_id"
    ) == ["fading", "gone"]
