"""Sessionization: split each user's events into sessions using an inactivity timeout.

The two entry points produce the same sessions:

* :func:`sessionize` sorts each user's events and labels every event with its gap and session.
* :func:`find_sessions` returns one row per session without sorting events. It pre-aggregates them
  into time slices too short to contain a session boundary, then merges the slices. A user has at
  most 48 half-hour slices a day, which limits skew from high-volume shared accounts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from viewtrail.functions.clock import whole_seconds_between
from viewtrail.functions.event_types import (
    count_events_of_type,
    is_content_event,
    event_type_bitmask,
)
from viewtrail.operators.ordering import OrderedRows
from viewtrail.operators.reports import get_top_rows
from viewtrail.operators.session_rules import (
    ACTIVITY_AWARE_RULE,
    FLAT_RULE,
    SessionRule,
)
from viewtrail.operators.skew import detect_hot_keys, lookup_join

# Maps each session counter column to the event type it counts.
EVENT_COUNTERS = {
    "content_plays": "content_play",
    "content_completes": "content_complete",
    "content_abandons": "content_abandon",
    "searches": "search",
    "ad_impressions": "ad_impression",
    "ad_clicks": "ad_click",
    "conversions": "conversion",
}
CLIENT_COLUMNS = ("device_type", "app_version")
SUMMARY_COLUMNS = (
    "user_id",
    "session_number",
    "session_id",
    "session_start",
    "session_end",
    "duration_seconds",
    "event_count",
    "distinct_event_types",
)


def build_user_timelines(events: DataFrame) -> OrderedRows:
    """Partition clean events by user and order them by event time, then event id."""
    return OrderedRows.of(events, ["user_id"], ["event_ts", "event_id"])


def number_events(events: DataFrame) -> DataFrame:
    """Prepend ``event_number``, a 1-based row number within each user's events."""
    numbered = build_user_timelines(events).running_totals(event_number=F.lit(1))
    return numbered.frame().select("event_number", *events.columns)


def compute_event_gaps(events: DataFrame) -> OrderedRows:
    """Return user timelines with ``gap_seconds`` and ``is_content_continuation`` on each event."""
    gap_cols = {
        "gap_seconds": whole_seconds_between("previous.event_ts", "event_ts"),
        "is_content_continuation": is_content_event()
        & F.coalesce("previous.is_content", F.lit(False)),
    }
    return (
        build_user_timelines(events)
        .previous("previous", "event_ts", is_content_event().alias("is_content"))
        .transform(lambda rows: rows.withColumns(gap_cols).drop("previous"))
    )


def label_sessions(
    gaps: OrderedRows, rules: Sequence[SessionRule], **extra_start_flags: Column
) -> DataFrame:
    """Add each rule's label columns to the output of :func:`compute_event_gaps`.

    ``rules`` may hold a flat rule, an activity-aware rule or one of each. ``extra_start_flags``
    are additional 0/1 flags whose runs are numbered in the same pass. If a user's first row is
    already numbered, numbering resumes from those values.
    """
    if len({rule.suffix for rule in rules}) != len(rules):
        raise ValueError("two rules of the same kind would write the same columns")
    flag_cols = {rule.flag_column: rule.starts_session() for rule in rules}
    timeout_cols = {
        "effective_timeout": rule.allowed_gap() for rule in rules if rule.is_aware
    }
    increments = {
        rule.number_column: F.col(rule.flag_column) for rule in rules
    } | extra_start_flags
    increments |= {
        name: F.coalesce(name, increments[name])
        for name in increments
        if name in gaps.rows.columns
    }
    return (
        gaps.transform(lambda rows: rows.withColumns(flag_cols | timeout_cols))
        .running_totals(**increments)
        .frame()
        .withColumns(
            {rule.id_column: rule.session_id(rule.number_column) for rule in rules}
        )
    )


def sessionize(events: DataFrame, rule: SessionRule = FLAT_RULE) -> DataFrame:
    """Label each clean event with its gap and session. The input must be stored or materialized."""
    labelled = label_sessions(compute_event_gaps(events), [rule])
    return labelled.select(*events.columns, *rule.label_columns)


def _event_aggregates(events: DataFrame) -> list[Column]:
    """Return aggregate expressions over one session's events. Spark prunes any that are unused."""
    return [
        F.min("event_ts").alias("session_start"),
        F.max("event_ts").alias("session_end"),
        F.count("*").alias("event_count"),
        event_type_bitmask().alias("type_set"),
        *(
            count_events_of_type(event_type).alias(name)
            for name, event_type in EVENT_COUNTERS.items()
        ),
        *(F.min(name).alias(name) for name in CLIENT_COLUMNS if name in events.columns),
    ]


def _slice_aggregates(slices: DataFrame) -> list[Column]:
    """Return aggregate expressions that merge the slices of one session."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.bit_or("type_set").alias("type_set"),
        *(F.sum(name).alias(name) for name in ("event_count", *EVENT_COUNTERS)),
        *(F.min(name).alias(name) for name in CLIENT_COLUMNS if name in slices.columns),
    ]


def _user_slice_window() -> WindowSpec:
    return Window.partitionBy("user_id").orderBy("slice")


def _get_slice_index(rules: Sequence[SessionRule]) -> Column:
    return F.floor(
        F.unix_seconds("event_ts") / min(min(rule.timeouts) for rule in rules)
    )


def build_activity_slices(events: DataFrame, rules: Sequence[SessionRule]) -> DataFrame:
    """Aggregate events per user and time slice, and add the gap since the user's previous slice.

    The slice length is the shortest timeout in ``rules``, so a slice never spans a session
    boundary under any of them.
    """
    event_struct = F.struct(
        "event_ts", "event_id", is_content_event().alias("is_content")
    )
    slices = events.groupBy(_get_slice_index(rules).alias("slice"), "user_id").agg(
        *_event_aggregates(events),
        F.min(event_struct)["is_content"].alias("opens_with_content"),
        F.max(event_struct)["is_content"].alias("ends_with_content"),
    )
    prev_ends_with_content = F.lag("ends_with_content", default=False).over(
        _user_slice_window()
    )
    prev_end_ts = F.lag("session_end").over(_user_slice_window())
    return slices.select(
        "*",
        whole_seconds_between(prev_end_ts, "session_start").alias("gap_seconds"),
        (prev_ends_with_content & F.col("opens_with_content")).alias(
            "is_content_continuation"
        ),
    )


def slice_session_number(rule: SessionRule) -> Column:
    """Return the session number for each row of :func:`build_activity_slices`."""
    cumulative_window = _user_slice_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return F.sum(rule.starts_session()).over(cumulative_window)


def _aggregate_by_session(
    rows: DataFrame, rule: SessionRule, agg_exprs: Sequence[Column]
) -> DataFrame:
    derived_cols = {
        "session_id": rule.session_id("session_number"),
        "duration_seconds": whole_seconds_between("session_start", "session_end"),
        "distinct_event_types": F.bit_count("type_set").cast("bigint"),
    }
    grouped = rows.groupBy("user_id", F.col(rule.number_column).alias("session_number"))
    return grouped.agg(*agg_exprs).withColumns(derived_cols).drop("type_set")


def build_numbered_slices(events: DataFrame, *rules: SessionRule) -> DataFrame:
    """Return the output of :func:`build_activity_slices` with a session number column per rule."""
    number_cols = {rule.number_column: slice_session_number(rule) for rule in rules}
    return build_activity_slices(events, rules).withColumns(number_cols)


def merge_slices(
    slices: DataFrame, rule: SessionRule = ACTIVITY_AWARE_RULE
) -> DataFrame:
    """Merge the output of :func:`build_numbered_slices` into one row per session."""
    return _aggregate_by_session(slices, rule, _slice_aggregates(slices))


def find_sessions(
    events: DataFrame, rule: SessionRule = ACTIVITY_AWARE_RULE
) -> DataFrame:
    """Aggregate clean events to one row per session: ``SUMMARY_COLUMNS`` and ``EVENT_COUNTERS``.

    If the events have device type or app version columns, each session takes the minimum of each.
    """
    return merge_slices(build_numbered_slices(events, rule), rule)


def aggregate_sessions(sessionized: DataFrame, rule: SessionRule) -> DataFrame:
    """Aggregate the output of :func:`sessionize` into the same rows as :func:`find_sessions`."""
    return _aggregate_by_session(sessionized, rule, _event_aggregates(sessionized))


def with_session_ids(
    events: DataFrame, slices: DataFrame, rule: SessionRule = ACTIVITY_AWARE_RULE
) -> DataFrame:
    """Add the same session number and id as :func:`sessionize`, without sorting the events.

    ``slices`` must be the materialized output of :func:`build_numbered_slices` for this rule over
    all clean events, while ``events`` can be any subset of them.
    """
    join_keys = ["slice", "user_id"]
    session_numbers = slices.select(*join_keys, rule.number_column)
    sliced_events = events.withColumn("slice", _get_slice_index([rule]))
    numbered = lookup_join(
        sliced_events,
        session_numbers,
        join_keys,
        detect_hot_keys(slices, join_keys, "event_count"),
        "left",
    )
    return numbered.withColumn(
        rule.id_column, rule.session_id(rule.number_column)
    ).drop("slice")


def get_longest_sessions(sessions: DataFrame, n: int = 10) -> DataFrame:
    """Return the ``n`` longest sessions, ranked, breaking ties by user id and then start time."""
    projected = sessions.select(
        "user_id",
        "session_id",
        "session_start",
        "session_end",
        "duration_seconds",
        "event_count",
    )
    order_by = [F.desc("duration_seconds"), "user_id", "session_start"]
    return get_top_rows(projected, order_by, n, "session_rank")
