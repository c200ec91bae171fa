"""Test the boundaries of sessions, streaks and playback spans."""

import hashlib
from datetime import date

import pytest

from tests.comparison import (
    assert_results_equal,
    get_single_row,
    collect_sorted_rows,
    values,
)
from tests.samples import (
    bronze,
    create_clean_events_df,
    make_event,
    make_edge_case_events,
)
from viewtrail.operators import facts, metrics, sensitivity, sessions
from viewtrail.operators.cleaning import clean_events
from viewtrail.operators.session_rules import (
    ACTIVITY_AWARE_RULE,
    FLAT_RULE,
    SessionRule,
)
from viewtrail.runtime import materialize

PLAY = "content_play"
COMPLETE = "content_complete"
ABANDON = "content_abandon"


@pytest.mark.parametrize(
    ("rule", "timeline", "numbers"),
    [
        (FLAT_RULE, [(0, PLAY), (1800, PLAY), (3601, PLAY)], [1, 1, 2]),
        (FLAT_RULE, [(0, PLAY), (1800.9, PLAY)], [1, 1]),
        (FLAT_RULE, [(0.9, PLAY), (1801, PLAY)], [1, 2]),
        (ACTIVITY_AWARE_RULE, [(0, PLAY), (3600, COMPLETE), (7201, PLAY)], [1, 1, 2]),
        (ACTIVITY_AWARE_RULE, [(0, PLAY), (1801, "search")], [1, 2]),
        (ACTIVITY_AWARE_RULE, [(0, PLAY), (2000, PLAY), (2000, "search")], [1, 1, 1]),
        (ACTIVITY_AWARE_RULE, [(0, PLAY), (2000, "search"), (2000, PLAY)], [1, 2, 2]),
    ],
)
def test_session_boundaries(spark, rule, timeline, numbers):
    events_df = create_clean_events_df(
        spark, *(make_event(*event_args) for event_args in timeline)
    )
    sessionized_df = sessions.sessionize(events_df, rule)
    assert values(sessionized_df, rule.number_column, "event_id") == numbers
    event_counts = values(
        sessions.find_sessions(events_df, rule), "event_count", "session_number"
    )
    assert event_counts == [numbers.count(number) for number in sorted(set(numbers))]


def test_session_id_is_md5_of_user_id_and_session_number(spark):
    events_df = create_clean_events_df(spark, make_event(user_id="ü"))
    for rule, hash_input in {
        FLAT_RULE: "ü_1",
        ACTIVITY_AWARE_RULE: "ü_aware_1",
    }.items():
        session_row = get_single_row(sessions.find_sessions(events_df, rule))
        assert session_row["session_id"] == hashlib.md5(hash_input.encode()).hexdigest()


@pytest.mark.parametrize(
    "rule",
    [ACTIVITY_AWARE_RULE, SessionRule(1), SessionRule(2700, content_timeout=900)],
)
def test_slice_based_and_event_based_sessionization_match(awkward_spark, rule):
    events_df = materialize(
        clean_events(bronze(awkward_spark, *make_edge_case_events(seed=2, size=500)))
    )
    sessionized_df = materialize(sessions.sessionize(events_df, rule))
    sessions_df = sessions.find_sessions(events_df, rule)
    assert_results_equal(
        sessions_df,
        sessions.aggregate_sessions(sessionized_df, rule).select(*sessions_df.columns),
    )
    events_with_ids_df = sessions.with_session_ids(
        events_df, sessions.build_numbered_slices(events_df, rule), rule
    )
    assert_results_equal(
        events_with_ids_df, sessionized_df.select(*events_with_ids_df.columns)
    )


def test_session_rule_requires_positive_timeout():
    with pytest.raises(ValueError, match="at least one second"):
        SessionRule(1800, content_timeout=0)


def test_session_spanning_midnight_counts_on_start_date(spark):
    fact_df = facts.fact_sessions(
        sessions.find_sessions(
            create_clean_events_df(spark, make_event(-600), make_event(600))
        )
    )
    assert collect_sorted_rows(metrics.daily_active_users(fact_df)) == [
        (date(2026, 7, 1), 1, 1, 0, 0)
    ]


def test_multiple_events_with_same_timestamp_are_not_a_bounce(spark):
    fact_row = get_single_row(
        facts.fact_sessions(
            sessions.find_sessions(
                create_clean_events_df(spark, make_event(), make_event())
            )
        )
    )
    assert (fact_row["duration_seconds"], fact_row["is_bounce"]) == (0, 0)


def test_sensitivity_accepts_custom_timeouts_and_baseline(spark):
    events_df = create_clean_events_df(
        spark, make_event(0), make_event(240), make_event(840)
    )
    sensitivity_df = sensitivity.compute_timeout_sensitivity(
        events_df, minutes=(1, 5, 10)
    )
    assert values(sensitivity_df, "total_sessions", "timeout_minutes") == [3, 2, 1]
    deltas_df = sensitivity.compute_sensitivity_deltas(
        sensitivity_df, baseline_minutes=5
    )
    assert values(deltas_df, "sessions_change_pct", "timeout_minutes") == [50, 0, -50]
