"""Jobs that write the silver tables. Each overwrites its tables and returns them as read back."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from viewtrail import layers
from viewtrail.functions.clock import TimestampLike, utc_date
from viewtrail.operators import attribution, cleaning, sensitivity, sessions, streaks
from viewtrail.operators.reports import count_rows, combine_single_rows
from viewtrail.operators.session_comparison import summarize_sessionization
from viewtrail.operators.session_rules import (
    ACTIVITY_AWARE_RULE,
    FLAT_RULE,
    SessionRule,
)
from viewtrail.plans.checks import require, collect_row_counts
from viewtrail.runtime import run_concurrently, materialize
from viewtrail.sources import user_tables
from viewtrail.sources.clean_table import CleanEventTable
from viewtrail.sources.store import LOAD_PARTITION_COLUMNS, Store, new_load_id
from viewtrail.sources.user_tables import UserTable

# Event columns retained in the sessionized tables, in addition to the event id and timestamp.
EVENT_DETAIL_COLUMNS = (
    "user_id",
    "event_type",
    "device_type",
    "app_version",
    "properties",
)
EVENT_COLUMNS = ("event_id", *EVENT_DETAIL_COLUMNS, "event_ts")


def _split_by_validity(
    bronze: DataFrame, as_of: TimestampLike | None = None
) -> dict[str, DataFrame]:
    validated = cleaning.validate_events(bronze)
    return {
        layers.VALIDATED: cleaning.filter_valid_events(validated),
        layers.DEAD_LETTERS: cleaning.dead_letter_events(validated, as_of),
    }


def write_validated(
    store: Store, bronze: DataFrame, as_of: TimestampLike | None = None
) -> list[DataFrame]:
    """Write the validated events table and the dead-letter table."""
    splits = _split_by_validity(bronze.withColumn("load_id", F.lit("full")), as_of)
    writes = (partial(store.write, *split, ["load_id"]) for split in splits.items())
    return [df.drop("load_id") for df in run_concurrently(store.spark, *writes)]


def append_validated(store: Store, new_bronze: DataFrame) -> DataFrame:
    """Append valid rows and dead letters, partitioned by ``load_id``, and return the valid rows."""
    splits = _split_by_validity(new_bronze)
    writes = (
        partial(store.write_partitions, *split, ["load_id"]) for split in splits.items()
    )
    run_concurrently(store.spark, *writes)
    return splits[layers.VALIDATED]


def check_split_counts(bronze: int, valid: int, dead: int) -> None:
    """Fail the job unless the valid and dead-letter row counts sum to the bronze row count."""
    require(
        valid + dead == bronze, f"validation made {valid} + {dead} rows of {bronze}"
    )


def validate(
    store: Store, bronze: DataFrame, as_of: TimestampLike | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split bronze into validated events and dead letters, and reconcile the row counts."""
    valid, dead = write_validated(store, bronze, as_of)
    check_split_counts(**collect_row_counts(bronze=bronze, valid=valid, dead=dead))
    return valid, dead


def write_clean_events(store: Store, valid: DataFrame) -> DataFrame:
    """Deduplicate valid events, keeping the earliest record for each id, and write them."""
    stored = CleanEventTable(store).overwrite(
        cleaning.dedup_stored_events(valid), new_load_id()
    )
    return stored.drop(*LOAD_PARTITION_COLUMNS)


def deduplicate(store: Store, valid: DataFrame) -> DataFrame:
    """Write the clean events and report how many duplicates were removed."""
    clean = write_clean_events(store, valid)
    counts = combine_single_rows(
        count_rows(valid, "rows_in"), count_rows(clean, "rows_out")
    )
    store.report("deduplication", cleaning.check_dedup_rate(counts))
    return clean


def _compute_count_and_checksum(clean: DataFrame) -> Row:
    """Return the event count and a checksum of the event ids."""
    return clean.selectExpr("count(*)", "bit_xor(xxhash64(event_id))").first()


def _check_sessionized(table_name: str, stored: DataFrame, expected_stats: Row) -> None:
    """Check the row count and id checksum, and that only each user's first event has a null gap."""
    user_stats = stored.groupBy("user_id").agg(
        F.count("*").alias("events"),
        F.bit_xor(F.xxhash64("event_id")).alias("ids"),
        F.expr(
            "count(*) - count(gap_seconds) = 1 "
            "AND min(event_ts) FILTER (WHERE gap_seconds IS NULL) = min(event_ts)"
        ).alias("starts_once"),
    )
    *actual_stats, invalid_user_count = user_stats.selectExpr(
        "zeroifnull(sum(events))", "bit_xor(ids)", "count_if(NOT starts_once)"
    ).first()
    require(
        actual_stats == list(expected_stats),
        f"{table_name} doesn't hold every clean event once",
    )
    require(
        invalid_user_count == 0,
        f"{table_name} has missing gaps for {invalid_user_count} users",
    )


def sessionize(store: Store, clean: DataFrame, rule: SessionRule) -> DataFrame:
    """Sessionize stored or materialized clean events using ``rule`` and write the result."""
    table_name = layers.AWARE_EVENTS if rule.is_aware else layers.FLAT_EVENTS
    stored, expected_stats = run_concurrently(
        store.spark,
        lambda: store.write(
            table_name, sessions.sessionize(clean.select(*EVENT_COLUMNS), rule)
        ),
        lambda: _compute_count_and_checksum(clean),
    )
    _check_sessionized(table_name, stored, expected_stats)
    return stored


def write_sessions(
    store: Store, sessions_df: DataFrame, rule: SessionRule
) -> DataFrame:
    """Write one summary row per session to the session table for ``rule``."""
    table_name = layers.AWARE_SESSIONS if rule.is_aware else layers.SESSIONS
    return store.write(table_name, sessions_df.select(*sessions.SUMMARY_COLUMNS))


def summarize_sessions(store: Store, clean: DataFrame) -> list[DataFrame]:
    """Write the flat and activity-aware session summaries without labelling individual events."""
    slices = materialize(
        sessions.build_numbered_slices(clean, FLAT_RULE, ACTIVITY_AWARE_RULE)
    )
    return run_concurrently(
        store.spark,
        lambda: write_sessions(
            store, sessions.merge_slices(slices, FLAT_RULE), FLAT_RULE
        ),
        lambda: write_sessions(
            store,
            sessions.merge_slices(slices, ACTIVITY_AWARE_RULE),
            ACTIVITY_AWARE_RULE,
        ),
    )


def write_streaks(store: Store, clean: DataFrame) -> DataFrame:
    """Compute and write viewing streaks from stored or materialized clean events."""
    return store.write(layers.STREAKS, streaks.find_streaks(clean))


def write_sensitivity(store: Store, clean: DataFrame) -> DataFrame:
    """Write session metrics for each candidate timeout."""
    return store.write(
        layers.SENSITIVITY, sensitivity.compute_timeout_sensitivity(clean)
    )


def label_events(events: DataFrame) -> DataFrame:
    """Add session labels for both rules and streak numbers to stored events in a single sort."""
    streak_starts = {streaks.STREAK_NUMBER: streaks.starts_streak()}
    return sessions.label_sessions(
        sessions.compute_event_gaps(events),
        [FLAT_RULE, ACTIVITY_AWARE_RULE],
        **streak_starts,
    )


def _build_session_summaries(rule: SessionRule, labelled: DataFrame) -> DataFrame:
    return sessions.aggregate_sessions(labelled, rule).select(*sessions.SUMMARY_COLUMNS)


# The activity-aware events table contains all labels, so these four tables are derived from it.
SESSION_TABLES: dict[UserTable, Callable[[DataFrame], DataFrame]] = {
    user_tables.FLAT_EVENTS: lambda labelled: labelled.select(
        *EVENT_COLUMNS, *FLAT_RULE.label_columns
    ),
    user_tables.SESSIONS: partial(_build_session_summaries, FLAT_RULE),
    user_tables.AWARE_SESSIONS: partial(_build_session_summaries, ACTIVITY_AWARE_RULE),
    user_tables.STREAKS: streaks.viewing_streaks,
}

# Tables that incremental merges and streaming jobs maintain alongside the warehouse, each mapped
# to the function that rebuilds it from all clean events.
LIVE_TABLES: dict[UserTable, Callable[[DataFrame], DataFrame]] = {
    user_tables.LIVE_SESSIONS: sessions.find_sessions,
    user_tables.IMPRESSION_OUTCOMES: lambda clean: attribution.build_impression_outcomes(
        attribution.extract_ad_events(clean)
    ),
}


def write_live_table(store: Store, table: UserTable, clean: DataFrame) -> DataFrame:
    """Rebuild one of ``LIVE_TABLES`` from clean events."""
    return table.of(store).overwrite(table.dated(LIVE_TABLES[table](clean)))


def _spans_many_partitions(store: Store, events: DataFrame) -> bool:
    """Return whether events span many date and user-bucket partitions, ignoring clock-skew outliers."""
    day_percentiles = F.percentile_approx(
        F.unix_date(utc_date("event_ts")), [0.01, 0.99], 1000
    )
    first_day, last_day = events.agg(day_percentiles).first()[0] or (0, 0)
    return store.needs_gathering(last_day - first_day + 1)


def build_session_tables(store: Store, clean: DataFrame) -> dict[str, DataFrame]:
    """Write the labelled events and session summaries for both rules, and the viewing streaks.

    When there are few output partitions, rows are written without repartitioning to avoid a shuffle.
    """
    aware_table = user_tables.AWARE_EVENTS
    repartition = _spans_many_partitions(store, clean)
    events = clean.select(*EVENT_COLUMNS)
    labelled, expected_stats = run_concurrently(
        store.spark,
        lambda: aware_table.of(store).overwrite(
            aware_table.dated(label_events(events)), repartition
        ),
        lambda: _compute_count_and_checksum(clean),
    )

    def write_derived_table(table: UserTable) -> DataFrame:
        is_event_table = table == user_tables.FLAT_EVENTS
        rows = table.dated(SESSION_TABLES[table](labelled))
        stored = table.of(store).overwrite(rows, repartition and not is_event_table)
        if is_event_table:
            _check_sessionized(table.name, stored, expected_stats)
        return stored

    *derived, _ = run_concurrently(
        store.spark,
        *(partial(write_derived_table, table) for table in SESSION_TABLES),
        lambda: _check_sessionized(aware_table.name, labelled, expected_stats),
    )
    return {aware_table.name: labelled} | {
        table.name: df for table, df in zip(SESSION_TABLES, derived)
    }


def compare_session_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return a single-row summary of the tables from :func:`build_session_tables`."""
    table_names = (layers.SESSIONS, layers.AWARE_SESSIONS, layers.STREAKS)
    return summarize_sessionization(*(tables[name] for name in table_names))
