"""Reconciliation and data quality checks. Failures are reported as rows rather than raised.

Throughout this module, ``tables`` maps table names to DataFrames, and ``row_counts`` maps table
names to precomputed row counts, which avoids counting those tables again.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail import layers
from viewtrail.events import ENGAGEMENT_TYPES
from viewtrail.functions.clock import parse_iso_timestamp, utc_date
from viewtrail.functions.event_types import count_events_of_type
from viewtrail.functions.numbers import null_to_zero
from viewtrail.functions.text import is_null_or_empty
from viewtrail.operators.cleaning import PASS, STATUS_COLUMN
from viewtrail.operators.reports import (
    count_rows,
    union_with_labels,
    combine_single_rows,
    union_by_name,
    pass_or_fail,
)
from viewtrail.operators.sieve import split_possible_duplicates
from viewtrail.star import FACTS, STAR_TABLES

Tables = Mapping[str, DataFrame]
RowCounts = Mapping[str, int]

# Tables produced by a full build, in pipeline order.
LAYERS = (
    layers.BRONZE,
    layers.DEAD_LETTERS,
    layers.VALIDATED,
    layers.DEDUPED,
    layers.SESSIONS,
    *(table.name for table in STAR_TABLES),
)

# SQL predicates that identify invalid rows in each fact table.
INVALID_VALUE_RULES = {
    "fact_sessions": {
        "negative_duration": "duration_seconds < 0",
        "bounce_event_mismatch": "is_bounce = 1 AND event_count <> 1",
    },
    "fact_content_engagement": {
        "completion_rate_out_of_range": "completion_rate NOT BETWEEN 0 AND 1",
        "null_content_id": "content_id IS NULL",
    },
    "fact_ad_attribution": {
        "negative_time_to_click": "time_to_click_seconds < 0",
        "negative_time_to_conv": "time_to_conversion_seconds < 0",
        "negative_conversion_value": "conversion_value < 0",
        "null_campaign_id": "campaign_id IS NULL",
    },
}


class ForeignKey(NamedTuple):
    """A foreign key constraint. If ``parent_key`` is omitted, the parent column is also ``key``."""

    child: str
    key: str
    parent: str
    parent_key: str | None = None
    ignore_null: bool = False


FOREIGN_KEYS = {
    "sessions_to_users": ForeignKey("fact_sessions", "user_id", "dim_users"),
    "engagement_to_users": ForeignKey(
        "fact_content_engagement", "user_id", "dim_users"
    ),
    "attribution_to_users": ForeignKey("fact_ad_attribution", "user_id", "dim_users"),
    "engagement_to_sessions": ForeignKey(
        "fact_content_engagement", "session_id", "fact_sessions"
    ),
    "attribution_to_sessions": ForeignKey(
        "fact_ad_attribution", "session_id", "fact_sessions"
    ),
    "engagement_to_content": ForeignKey(
        "fact_content_engagement", "content_id", "dim_content", ignore_null=True
    ),
    "attribution_to_campaign": ForeignKey(
        "fact_ad_attribution", "campaign_id", "dim_campaign"
    ),
    "sessions_to_date": ForeignKey(
        "fact_sessions", "session_date", "dim_date", "calendar_date"
    ),
    "clicks_to_impressions": ForeignKey(
        "ad_clicks", "impression_event_id", "ad_impressions"
    ),
}

QUALITY_FOREIGN_KEYS = {
    "orphan_content_id": ForeignKey(
        "fact_content_engagement", "content_id", "dim_content"
    ),
    "orphan_user_sessions": FOREIGN_KEYS["sessions_to_users"],
    "orphan_user_engagement": FOREIGN_KEYS["engagement_to_users"],
    "orphan_user_attribution": FOREIGN_KEYS["attribution_to_users"],
}


def _sum_column(df: DataFrame, column: str, alias: str = "row_count") -> DataFrame:
    return df.agg(null_to_zero(F.sum(column)).alias(alias))


def _count_distinct(df: DataFrame, key: str) -> DataFrame:
    """Compute an exact distinct count, optimized for keys with few duplicates."""
    candidates, unique_rows = split_possible_duplicates(df.select(key), [key])
    return count_rows(unique_rows.union(candidates.distinct()))


def _get_row_count(
    tables: Tables, row_counts: RowCounts | None, table_name: str
) -> DataFrame:
    if table_name not in (row_counts or {}):
        return count_rows(tables[table_name])
    row_count = F.lit(row_counts[table_name]).cast("bigint").alias("row_count")
    return tables[table_name].sparkSession.range(1, numPartitions=1).select(row_count)


def _build_layer_report(spark: SparkSession, **metrics: RowCounts) -> DataFrame:
    """Build one row per layer in ``LAYERS`` and one column per metric; missing values are null."""
    layers_df = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(list(LAYERS)))
    )
    columns = (
        F.lit([row_counts.get(layer) for layer in LAYERS])[F.col("pos")]
        .cast("bigint")
        .alias(name)
        for name, row_counts in metrics.items()
    )
    return layers_df.select(
        F.expr("pos + 1 AS layer_order"), F.col("col").alias("layer"), *columns
    )


def _reconcile_counts(checks: Mapping[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Compare each check's source and target counts, given as single-value DataFrames."""
    counts_by_check = {
        name: union_by_name([source.toDF("source_count"), target.toDF("target_count")])
        for name, (source, target) in checks.items()
    }
    return (
        union_with_labels("check_name", counts_by_check)
        .groupBy("check_name")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("source_count", "target_count")
            )
        )
        .withColumn(
            "status", pass_or_fail(F.col("source_count") == F.col("target_count"))
        )
    )


def check_layer_row_counts(
    spark: SparkSession, row_counts: RowCounts, expected: RowCounts | None = None
) -> DataFrame:
    """Report each layer's row count, with a pass/fail status where ``expected`` has a count."""
    if not expected:
        return _build_layer_report(spark, row_count=row_counts)
    status = F.when(
        F.isnotnull("expected_count"),
        pass_or_fail(F.expr("row_count = expected_count")),
    )
    return _build_layer_report(
        spark, row_count=row_counts, expected_count=expected
    ).withColumn("status", status)


def summarize_layer_changes(
    spark: SparkSession, before: RowCounts, after: RowCounts, removed: RowCounts
) -> DataFrame:
    """Report each layer's row count before and after a batch, and the rows added and removed."""
    removed = {layer: removed.get(layer, 0) for layer in LAYERS}
    added = {layer: after[layer] - before[layer] + removed[layer] for layer in LAYERS}
    return _build_layer_report(
        spark,
        rows_before=before,
        rows_after=after,
        rows_added=added,
        rows_removed=removed,
    )


def check_layer_balance(
    tables: Tables, row_counts: RowCounts | None = None
) -> DataFrame:
    """Return one row with event layer counts, duplicates removed and whether bronze reconciles."""
    layer_by_column = {
        "bronze_rows": layers.BRONZE,
        "validated_rows": layers.VALIDATED,
        "dead_letter_rows": layers.DEAD_LETTERS,
        "clean_events": layers.DEDUPED,
    }
    return (
        combine_single_rows(
            *(
                _get_row_count(tables, row_counts, layer).toDF(name)
                for name, layer in layer_by_column.items()
            )
        )
        .withColumn("duplicates_removed", F.expr("validated_rows - clean_events"))
        .withColumn(
            "status",
            pass_or_fail(F.expr("bronze_rows = validated_rows + dead_letter_rows")),
        )
    )


def check_event_conservation(
    tables: Tables, row_counts: RowCounts | None = None
) -> DataFrame:
    """Check that event counts reconcile across validation, deduplication and sessionization."""
    deduped_count = _get_row_count(tables, row_counts, layers.DEDUPED)
    split_counts = union_by_name(
        _get_row_count(tables, row_counts, name)
        for name in (layers.VALIDATED, layers.DEAD_LETTERS)
    )
    sessionized_count = _sum_column(tables["fact_sessions"], "event_count")
    return _reconcile_counts(
        {
            "bronze_split": (
                _get_row_count(tables, row_counts, layers.BRONZE),
                _sum_column(split_counts, "row_count"),
            ),
            "dedup_grain": (
                _count_distinct(tables[layers.VALIDATED], "event_id"),
                deduped_count,
            ),
            "event_conservation": (deduped_count, sessionized_count),
        }
    )


def check_fact_grain(tables: Tables, row_counts: RowCounts | None = None) -> DataFrame:
    """Whether each fact has one row per session, per engagement event and per impression."""
    deduped = tables[layers.DEDUPED]
    event_type = F.col("event_type")
    grains = {
        "session_grain": tables[layers.AWARE_EVENTS]
        .select("computed_session_id_aware")
        .distinct(),
        "engagement_grain": deduped.where(event_type.isin(*ENGAGEMENT_TYPES)),
        "attribution_grain": deduped.where(event_type == "ad_impression"),
    }
    return _reconcile_counts(
        {
            name: (count_rows(source), _get_row_count(tables, row_counts, fact.name))
            for (name, source), fact in zip(grains.items(), FACTS, strict=True)
        }
    )


def reconcile_across_layers(
    tables: Tables, row_counts: RowCounts | None = None
) -> DataFrame:
    """Union the results of :func:`check_event_conservation` and :func:`check_fact_grain`."""
    return union_by_name(
        [
            check_event_conservation(tables, row_counts),
            check_fact_grain(tables, row_counts),
        ]
    )


def check_invalid_values(tables: Tables) -> DataFrame:
    """Count violations of ``INVALID_VALUE_RULES``, scanning each fact table in ``tables`` once."""
    return union_by_name(
        tables[fact]
        .selectExpr(
            *(f"count_if({predicate}) AS {name}" for name, predicate in rules.items())
        )
        .unpivot([], list(rules), "check_name", "violations")
        for fact, rules in INVALID_VALUE_RULES.items()
        if fact in tables
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur more than once, with their counts."""
    candidates = split_possible_duplicates(df.select(key), [key]).candidates
    return candidates.groupBy(key).count().where("count > 1")


def check_key_uniqueness(tables: Tables) -> DataFrame:
    """Count the duplicated IDs in each fact table in ``tables``."""
    duplicates = {
        f"repeated_{fact.id_column}": find_duplicate_keys(
            tables[fact.name], fact.id_column
        )
        for fact in FACTS
        if fact.name in tables
    }
    counts = {name: count_rows(ids, "violations") for name, ids in duplicates.items()}
    return union_with_labels("check_name", counts)


def check_referential_integrity(
    tables: Tables, foreign_keys: Mapping[str, ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the orphaned child rows for each foreign key.

    Child rows are aggregated by key before the join, so hot keys cannot skew it.
    """

    def count_orphans(fk: ForeignKey) -> DataFrame:
        children = tables[fk.child].groupBy(F.col(fk.key).alias("key")).count()
        if fk.ignore_null:
            children = children.where("key IS NOT NULL")
        parents = tables[fk.parent].select(F.col(fk.parent_key or fk.key).alias("key"))
        return _sum_column(
            children.join(parents.distinct(), "key", "left_anti"), "count", "orphans"
        )

    return union_with_labels(
        "check_name", {name: count_orphans(fk) for name, fk in foreign_keys.items()}
    )


def check_fact_quality(
    tables: Tables, foreign_keys: Mapping[str, ForeignKey] = QUALITY_FOREIGN_KEYS
) -> DataFrame:
    """Count violations per check: invalid values, duplicate IDs, orphaned user and content IDs."""
    orphans = check_referential_integrity(tables, foreign_keys).withColumnRenamed(
        "orphans", "violations"
    )
    return union_by_name(
        [check_invalid_values(tables), check_key_uniqueness(tables), orphans]
    )


def audit_warehouse(tables: Tables, table_listing: DataFrame) -> DataFrame:
    """Run four audits and report expected and actual values, given a listing of stored tables."""
    table_names = (table.name for table in STAR_TABLES)
    table_counts = table_listing.agg(
        *(F.count_if(F.col("table_name") == name).alias(name) for name in table_names)
    )
    existence_checks = table_counts.unpivot([], None, "check_name", "found")
    audits = {
        "star_tables": (existence_checks, "1L", "found"),
        "cross_layer_reconciliation": (
            reconcile_across_layers(tables),
            "source_count",
            "target_count",
        ),
        "fact_quality_checks": (check_fact_quality(tables), "0L", "violations"),
        "referential_integrity": (check_referential_integrity(tables), "0L", "orphans"),
    }
    checks = {
        audit: df.selectExpr(
            "check_name", f"{expected} AS expected", f"{actual} AS found"
        )
        for audit, (df, expected, actual) in audits.items()
    }
    return union_with_labels("audit", checks).withColumn(
        "status", pass_or_fail(F.expr("found = expected"))
    )


def reconcile_view(view: DataFrame, count_column: str, fact: DataFrame) -> DataFrame:
    """Return one row comparing the sum of a view's counts with its fact table's row count."""
    view_totals = view.agg(
        F.count("*").alias("row_count"),
        null_to_zero(F.sum(count_column)).alias("rows_covered"),
    )
    metrics = combine_single_rows(view_totals, count_rows(fact, "fact_rows"))
    return metrics.withColumn(
        "status", pass_or_fail(F.col("rows_covered") == F.col("fact_rows"))
    )


def profile_columns(df: DataFrame, required: Sequence[str] = ()) -> DataFrame:
    """Return one row per column with its data type, required flag and null count."""
    column_profiles = [
        F.expr(
            f"named_struct('column_name', '{name}', 'data_type', '{dtype}', "
            f"'is_required', {name in required}, 'null_rows', count_if(`{name}` IS NULL))"
        )
        for name, dtype in df.dtypes
    ]
    return df.agg(F.array(*column_profiles).alias("columns")).select(
        F.inline("columns")
    )


def profile_engagement_nulls(engagement: DataFrame) -> DataFrame:
    """Count non-null values in each optional column of the engagement fact, by event type."""
    return engagement.groupBy("event_type").agg(
        F.count("*").alias("row_count"),
        F.count("content_id").alias("with_content_id"),
        F.count("watch_duration_seconds").alias("with_watch_duration"),
        F.count("content_duration_seconds").alias("with_content_duration"),
        F.count("completion_rate").alias("with_completion_rate"),
        F.count("content_quality").alias("with_content_quality"),
    )


def audit_client_sessions(events: DataFrame) -> DataFrame:
    """Report whether each client session starts with a page view, and its unmatched plays/pauses."""
    is_page_view = F.col("event_type") == "page_view"
    playback_end_count = count_events_of_type(
        "content_complete"
    ) + count_events_of_type("content_abandon")
    return (
        events.where(~is_null_or_empty("session_id"))
        .groupBy("session_id")
        .agg(
            F.count("*").alias("event_count"),
            F.min_by(is_page_view, F.struct("event_ts", "event_id")).alias(
                "opens_with_page_view"
            ),
            (count_events_of_type("content_play") - playback_end_count).alias(
                "play_balance"
            ),
            (
                count_events_of_type("content_pause")
                - count_events_of_type("content_resume")
            ).alias("pause_balance"),
        )
    )


def reconcile_hot_cold_paths(
    hot_volume: DataFrame, validated: DataFrame, deduped: DataFrame
) -> DataFrame:
    """Report daily hot-path counts alongside cold-path dead-letter, duplicate and clean counts."""
    is_valid = F.col(STATUS_COLUMN) == PASS

    def aggregate_daily(df: DataFrame, ts: Column | str, **counts: Column) -> DataFrame:
        agg_exprs = (count.alias(name) for name, count in counts.items())
        return df.groupBy(utc_date(ts).alias("event_date")).agg(*agg_exprs)

    daily_counts = [
        aggregate_daily(hot_volume, "ts", hot=F.sum("event_count")),
        aggregate_daily(
            validated,
            parse_iso_timestamp(),
            dead=F.count_if(~is_valid),
            valid=F.count_if(is_valid),
        ),
        aggregate_daily(deduped, "event_ts", kept=F.count("*")),
    ]
    hot_count, dead_letter_count, valid_count, deduped_count = (
        null_to_zero(F.sum(name)) for name in ("hot", "dead", "valid", "kept")
    )
    return (
        union_by_name(daily_counts)
        .groupBy("event_date")
        .agg(
            hot_count.alias("hot_events"),
            dead_letter_count.alias("dead_letter_rows"),
            (valid_count - deduped_count).alias("duplicate_rows"),
            deduped_count.alias("clean_events"),
        )
    )
