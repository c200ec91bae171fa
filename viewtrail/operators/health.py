"""Health reports on the raw feed. Duplicate and invalid rows are kept so they can be measured."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.clock import (
    DAY,
    HOUR,
    TimestampLike,
    parse_iso_timestamp,
    utc_date,
    format_utc_minute,
    whole_seconds_between,
)
from viewtrail.functions.event_types import count_events_of_type
from viewtrail.functions.numbers import exact_mean, null_to_zero, percent
from viewtrail.functions.text import (
    empty_to_null,
    classify_missing_value,
    is_null_or_empty,
)
from viewtrail.operators.cleaning import duplicate_ids, count_id_occurrences
from viewtrail.operators.filters import filter_events, filter_recent
from viewtrail.operators.payloads import extract_properties
from viewtrail.operators.reports import (
    count_rows,
    get_most_frequent,
    combine_single_rows,
    union_by_name,
)
from viewtrail.operators.rollups import is_malformed, filter_timed_events, volume_rollup


def count_total_events(bronze: DataFrame) -> DataFrame:
    """Return the total event count as a single row."""
    return count_rows(bronze, "total_events")


def get_event_time_span(bronze: DataFrame) -> DataFrame:
    """Return the earliest and latest valid event timestamps as a single row."""
    return filter_timed_events(bronze).agg(
        F.min("event_ts").alias("earliest"), F.max("event_ts").alias("latest")
    )


def compute_event_volume(
    bronze: DataFrame,
    step: timedelta = DAY,
    lookback: timedelta | None = None,
    as_of: TimestampLike | None = None,
) -> DataFrame:
    """Count rows per event-time bucket, optionally within ``lookback`` of ``as_of`` or now."""
    events = filter_timed_events(bronze)
    if lookback is not None:
        reference_ts = F.current_timestamp() if as_of is None else as_of
        events = filter_recent(events, "event_ts", lookback, reference_ts)
    return volume_rollup(events, step)


def filter_malformed_events(bronze: DataFrame) -> DataFrame:
    """Return the rows with a null or empty user ID or event type."""
    return bronze.where(is_malformed())


def count_null_patterns(bronze: DataFrame, id_prefix: str | None = None) -> DataFrame:
    """Count rows by whether the user ID and event type are null, empty or present.

    ``id_prefix`` filters by event ID prefix to isolate one producer, such as a probe.
    """
    events = (
        bronze
        if id_prefix is None
        else bronze.where(F.col("event_id").startswith(id_prefix))
    )
    state_cols = classify_missing_value("user_id").alias(
        "user_state"
    ), classify_missing_value("event_type").alias("type_state")
    return (
        events.groupBy(*state_cols)
        .agg(F.count("*").alias("row_count"))
        .withColumn(
            "is_malformed", F.expr("user_state <> 'present' OR type_state <> 'present'")
        )
    )


def profile_violations(bronze: DataFrame) -> DataFrame:
    """Return one row of violation counts by type. A row counts once for each rule it violates."""
    return (
        bronze.agg(
            F.count("*").alias("total"),
            F.count_if(is_null_or_empty("user_id")).alias("null_user"),
            F.count_if(is_null_or_empty("event_type")).alias("null_event_type"),
            F.count_if(parse_iso_timestamp().isNull()).alias("bad_timestamp"),
        )
        .withColumn(
            "violation_total", F.expr("null_user + null_event_type + bad_timestamp")
        )
        .withColumn("violation_rate_pct", percent("violation_total", "total", 6, 3))
    )


def profile_duplicates(bronze: DataFrame) -> DataFrame:
    """Return one row with the number of duplicated IDs, their row count and the duplicate rate.

    The rate is the number of duplicated IDs as a percentage of all rows.
    """
    duplicate_occurrences = F.when(F.col("occurrence") > 1, F.col("occurrence"))
    return count_id_occurrences(bronze).agg(
        F.count(duplicate_occurrences).alias("duplicate_event_ids"),
        null_to_zero(F.sum(duplicate_occurrences)).alias("total_duplicate_rows"),
        percent(F.count(duplicate_occurrences), F.sum("occurrence")).alias(
            "duplicate_rate_pct"
        ),
    )


def build_feed_health_report(bronze: DataFrame) -> DataFrame:
    """Combine :func:`profile_violations` and :func:`profile_duplicates` into a single row."""
    return combine_single_rows(profile_violations(bronze), profile_duplicates(bronze))


def _raw_ad_aggregates() -> list[Column]:
    impressions = count_events_of_type("ad_impression")
    clicks = count_events_of_type("ad_click")
    conversions = count_events_of_type("conversion")
    return [
        impressions.alias("ad_impressions"),
        clicks.alias("ad_clicks"),
        conversions.alias("conversions"),
        null_to_zero(percent(clicks, impressions, 18)).alias("click_through_rate_pct"),
        null_to_zero(percent(conversions, clicks, 18)).alias("conversion_rate_pct"),
    ]


def compute_raw_ad_funnel(events: DataFrame) -> DataFrame:
    """Return one row of impression, click and conversion counts and rates, before attribution."""
    return events.agg(*_raw_ad_aggregates())


def verify_ingestion(bronze: DataFrame) -> DataFrame:
    """Summarize a load in one row: row count, time range, data quality counts and ad funnel."""
    stats_df = bronze.agg(
        F.count("*").alias("total_events"),
        F.min(parse_iso_timestamp()).alias("min_ts"),
        F.max(parse_iso_timestamp()).alias("max_ts"),
        F.count_if(is_malformed()).alias("malformed_count"),
        *_raw_ad_aggregates(),
    )
    duplicate_count_df = count_rows(duplicate_ids(bronze), "duplicate_event_count")
    leading_cols = stats_df.columns[:3]
    trailing_cols = stats_df.columns[3:]
    return combine_single_rows(stats_df, duplicate_count_df).select(
        *leading_cols, "duplicate_event_count", *trailing_cols
    )


def compute_property_coverage(
    events: DataFrame, field: str, event_type: str | None = None
) -> DataFrame:
    """Return one row with the non-null coverage and distinct value count of a payload field."""
    filtered_df = (
        events if event_type is None else filter_events(events, event_type=event_type)
    )
    values_df = extract_properties(
        filtered_df.select("properties"), {field: "string"}
    ).toDF("value")
    return values_df.agg(
        F.count("*").alias("row_count"),
        F.count("value").alias("with_field"),
        F.count_if(F.isnull("value")).alias("without_field"),
        null_to_zero(percent(F.count("value"), F.count("*"), 4, 1)).alias(
            "present_pct"
        ),
        F.count_distinct("value").alias("distinct_values"),
    )


def summarize_bronze(bronze: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct key counts, duplicate count and time range.

    The input is scanned once. Null counts as a distinct key value, and the duplicate count
    excludes the first occurrence of each event ID.
    """
    key_labels = {"user_id": "users", "session_id": "sessions", "event_id": "event_ids"}
    event_ts = F.when(F.col("key") == "user_id", F.col("ts"))
    occurrences = F.when(F.col("key") == "event_id", F.col("n"))
    return (
        bronze.withColumn("ts", parse_iso_timestamp())
        .unpivot("ts", list(key_labels), "key", "value")
        .groupBy("key", "value")
        .agg(
            F.count("*").alias("n"),
            F.min(event_ts).alias("low"),
            F.max(event_ts).alias("high"),
        )
        .select(
            null_to_zero(F.sum(occurrences)).alias("total_rows"),
            *(
                F.count_if(F.col("key") == key).alias(f"distinct_{label}")
                for key, label in key_labels.items()
            ),
            null_to_zero(F.sum(occurrences - 1)).alias("duplicate_rows"),
            null_to_zero(percent(F.sum(occurrences - 1), F.sum(occurrences))).alias(
                "duplicate_pct"
            ),
            F.min("low").alias("earliest"),
            F.max("high").alias("latest"),
        )
    )


def verify_bronze(bronze: DataFrame) -> DataFrame:
    """Extend :func:`summarize_bronze` with the ``content_id`` coverage of play events."""
    coverage_df = compute_property_coverage(
        bronze, "content_id", "content_play"
    ).selectExpr(
        "row_count AS content_plays",
        "with_field AS plays_with_content_id",
        "present_pct AS content_id_pct",
        "distinct_values AS distinct_content_ids",
    )
    return combine_single_rows(summarize_bronze(bronze), coverage_df)


def profile_user_activity_skew(bronze: DataFrame) -> DataFrame:
    """Return one row with the mean, approximate percentiles and maximum of events per user."""
    percentiles = F.percentile_approx("count", [0.5, 0.9, 0.99], 10_000)
    user_counts = bronze.groupBy("user_id").count()
    return user_counts.agg(
        F.count("*").alias("user_groups"),
        exact_mean("count", 18, 2).alias("avg_events"),
        percentiles[0].alias("p50"),
        percentiles[1].alias("p90"),
        percentiles[2].alias("p99"),
        F.max("count").alias("max_events"),
    )


def get_top_users(
    bronze: DataFrame, n: int = 20, drop_blank: bool = False
) -> DataFrame:
    """Return the top ``n`` users by row count, with distinct client session and event type counts.

    Users are ranked by a plain count first, so the distinct counts only run on their rows.
    """
    events = bronze.where(~is_null_or_empty("user_id")) if drop_blank else bronze
    top_users_df = get_most_frequent(events, "user_id", n, "user_rank").selectExpr(
        "user_rank", "user_id AS top"
    )
    return (
        events.join(F.broadcast(top_users_df), F.expr("user_id <=> top"))
        .groupBy("user_rank", "user_id")
        .agg(
            F.count("*").alias("event_count"),
            F.count_distinct(empty_to_null("session_id")).alias("session_count"),
            F.count_distinct(empty_to_null("event_type")).alias("event_types"),
        )
    )


def profile_late_arrivals(bronze: DataFrame, threshold: timedelta = HOUR) -> DataFrame:
    """Count rows delayed by at least ``threshold`` per ingestion date, with the maximum delay."""
    delay_seconds = whole_seconds_between("event_ts", "ingest_ts")
    return (
        filter_timed_events(bronze)
        .groupBy(utc_date("ingest_ts").alias("arrival_date"))
        .agg(
            F.count("*").alias("event_count"),
            F.count_if(delay_seconds >= threshold.total_seconds()).alias("late_count"),
            F.max(delay_seconds).alias("max_delay_seconds"),
        )
        .withColumn("late_pct", percent("late_count", "event_count"))
        .select(
            "arrival_date", "event_count", "late_count", "late_pct", "max_delay_seconds"
        )
    )


def dashboard_tiles(bronze: DataFrame, rollup: DataFrame) -> DataFrame:
    """Build the six monitoring tiles as (tile, label, value) rows, given the violation rollup.

    The overall violation rate and event count come from the grand total rows of the volume and
    event type breakdowns.
    """

    def tile_columns(
        name: Column | str, label: Column | None, value: Column
    ) -> list[Column]:
        return [
            F.lit(name).alias("tile"),
            F.lit(label).cast("string").alias("label"),
            value.cast("decimal(20,2)").alias("tile_value"),
        ]

    def if_grand_total(
        total_value: Column | str | None, group_value: Column | str
    ) -> Column:
        return F.when(F.grouping_id() == 1, total_value).otherwise(group_value)

    rate_or_volume = if_grand_total(
        percent(F.sum("violations"), F.sum("total")), F.sum("total")
    )
    minute_label = if_grand_total(None, format_utc_minute("ts"))
    time_cols = tile_columns(
        if_grand_total("violation_rate_pct", "volume"), minute_label, rate_or_volume
    )
    type_cols = tile_columns(
        if_grand_total("total_events", "event_types"), F.col("event_type"), F.count("*")
    )
    top_users_df = get_most_frequent(
        bronze.where(~is_null_or_empty("user_id")), "user_id", 10
    )
    # Empty input produces no grand total rows, so add defaults for the two overall tiles.
    single_row_df = bronze.sparkSession.range(1, numPartitions=1)
    tile_dfs = [
        rollup.rollup("ts").agg(*time_cols),
        bronze.rollup("event_type").agg(*type_cols),
        duplicate_ids(bronze).agg(*tile_columns("duplicate_ids", None, F.count("*"))),
        top_users_df.select(
            *tile_columns("top_users", F.col("user_id"), F.col("row_count"))
        ),
        single_row_df.select(*tile_columns("total_events", None, F.lit(0))),
        single_row_df.select(*tile_columns("violation_rate_pct", None, F.lit(None))),
    ]
    return (
        union_by_name(tile_dfs)
        .groupBy("tile", "label")
        .agg(F.max("tile_value").alias("tile_value"))
    )
