"""Test the physical plan properties that determine whether the jobs scale."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.operators import health, sessions
from viewtrail.operators.session_rules import ACTIVITY_AWARE_RULE, FLAT_RULE
from viewtrail.queries import derived, metrics, monitoring, series
from viewtrail.queries.catalog import get_all_queries
from viewtrail.runtime import materialize
from viewtrail.sources.inputs import read_bronze

LAZY_QUERY_MODULES = (monitoring.__name__, series.__name__)


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_session_metrics_scan_once_and_prune_payload_column(spark, odd_dir, plan_of):
    plan = plan_of(metrics.daily_active_users(spark, odd_dir))
    assert count_plan_nodes(plan, "Scan parquet") == 1
    assert "properties" not in plan


def test_hot_key_counts_slices_and_checksums_prune_payload_column(
    spark, odd_dir, plan_of
):
    events_df = derived.read_detailed_events(spark, odd_dir)
    downstream_dfs = (
        events_df.groupBy(F.xxhash64("user_id")).count(),
        sessions.build_numbered_slices(events_df, ACTIVITY_AWARE_RULE),
        events_df.selectExpr("count(*)", "bit_xor(xxhash64(event_id))"),
    )
    for df in downstream_dfs:
        (read_schema,) = re.findall("ReadSchema: .*", plan_of(df))
        assert "properties" not in read_schema


def test_single_row_aggregates_share_scans(spark, odd_dir, plan_of):
    assert (
        count_plan_nodes(
            plan_of(health.verify_bronze(read_bronze(spark, odd_dir))), "Scan parquet"
        )
        == 2
    )
    assert (
        count_plan_nodes(
            plan_of(monitoring.realtime_dashboard_tiles(spark, odd_dir)), "Scan parquet"
        )
        == 4
    )


def test_deduplication_and_slice_aggregation_reduce_rows_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(derived.derive_session_fact(spark, odd_dir))
    before_dedup_shuffle, before_slice_shuffle, *_ = re.split(
        r"^\(\d+\) Exchange", plan, flags=re.MULTILINE
    )
    assert "row_number(), 1, Partial" in before_dedup_shuffle
    assert "partial_count" in before_slice_shuffle


def test_both_session_rules_share_one_shuffle_and_one_sort(spark, odd_dir, plan_of):
    gaps_df = sessions.compute_event_gaps(
        materialize(derived.read_clean_events(spark, odd_dir))
    )
    plan = plan_of(sessions.label_sessions(gaps_df, [FLAT_RULE, ACTIVITY_AWARE_RULE]))
    assert (count_plan_nodes(plan, "Exchange"), count_plan_nodes(plan, "Sort")) == (
        1,
        1,
    )


def test_payload_is_parsed_once_even_when_used_in_filter(spark, odd_dir, plan_of):
    for query in (metrics.search_token_filter, metrics.content_completion):
        assert plan_of(query(spark, odd_dir)).count("from_json") == 1


def test_time_range_filter_is_pushed_down_to_scan(spark, odd_dir, plan_of):
    plan = plan_of(series.price_period_average(spark, odd_dir))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert "GreaterThanOrEqual(price_date" in pushed_filters
    assert "LessThanOrEqual(price_date" in pushed_filters


def test_reports_avoid_python_udfs_and_cross_joins(spark, odd_dir, plan_of):
    for name, query in get_all_queries().items():
        if query.__module__ in LAZY_QUERY_MODULES:
            plan = plan_of(query(spark, odd_dir))
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|EvalPython", plan
            ), name
