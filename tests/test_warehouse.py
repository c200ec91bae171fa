"""Tests for the full warehouse build, its checks, and audits of deliberately corrupted tables."""

import os

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_results_equal, defined, collect_sorted_rows, values
from tests.faults import stopped_at
from tests.samples import bronze, create_clean_events_df, make_event, write_tables
from viewtrail import layers, star
from viewtrail.operators import attribution, audits, sessions
from viewtrail.operators.session_rules import FLAT_RULE
from viewtrail.plans import publishing, silver, warehouse
from viewtrail.plans.checks import CheckFailed
from viewtrail.sources.inputs import read_bronze, read_warehouse_inputs
from viewtrail.sources.store import Store
from viewtrail.sources.tables import list_tables


@pytest.fixture(scope="module")
def healthy_dir(tmp_path_factory) -> str:
    watch_properties = {
        "content_id": "c",
        "watch_duration_seconds": 5,
        "content_duration_seconds": 10,
    }
    rows = [
        make_event(0, "ad_impression", event_id="i", campaign_id="k"),
        *[make_event(1, "ad_click", event_id="c", impression_event_id="i")] * 2,
        make_event(2, "conversion", click_event_id="c", conversion_value=3),
        make_event(9000, "content_complete", user_id="u2", **watch_properties),
        make_event(user_id=None),
    ]
    tables = {
        "bronze_events": rows,
        "event_messages": [],
        "content_catalog": [{"content_id": "c"}],
        "campaign_catalog": [{"campaign_id": "k"}],
    }
    return write_tables(tmp_path_factory.mktemp("healthy"), tables)


@pytest.fixture(scope="module")
def built(spark, odd_dir, healthy_dir, tmp_path_factory) -> Store:
    """Build the warehouse over the partial output of an interrupted build of different data."""
    store = Store(spark, str(tmp_path_factory.mktemp("warehouse")))
    with stopped_at("write", "fact_ad_attribution", after=True):
        warehouse.create_star_schema(store)
    with stopped_at("write", "fact_ad_attribution"):
        warehouse.build_warehouse(store, read_warehouse_inputs(spark, odd_dir))
    warehouse.build_warehouse(store, read_warehouse_inputs(spark, healthy_dir))
    return store


@pytest.fixture(scope="module")
def tables(spark, built, healthy_dir):
    stored_tables = {name: built.read(name) for name in built.tables()}
    ad_events = attribution.extract_ad_events(stored_tables[layers.DEDUPED])
    return {
        **stored_tables,
        layers.BRONZE: read_bronze(spark, healthy_dir),
        "ad_clicks": attribution.select_clicks(ad_events),
        "ad_impressions": attribution.select_impressions(ad_events),
    }


@pytest.mark.parametrize("fact", star.FACTS, ids=lambda fact: fact.name)
def test_rebuild_leaves_no_stale_rows(tables, healthy_dir, fact):
    assert_results_equal(
        tables[fact.name].select(*fact.columns),
        defined(f"load_{fact.name}", healthy_dir),
    )


def test_build_writes_audit_reports(built):
    assert values(built.read("_reports/reconciliation"), "status") == ["PASS"] * 6
    assert collect_sorted_rows(built.read("_reports/layer_balance")) == [
        (6, 5, 1, 4, 1, "PASS")
    ]
    assert set(values(built.read("_reports/fact_ad_attribution"), "violations")) == {0}


def test_layer_row_counts_are_checked_against_expected_counts(spark, tables):
    row_counts = {layer: tables[layer].count() for layer in audits.LAYERS}
    report = audits.check_layer_row_counts(
        spark, row_counts, {"bronze_events": 6, "dim_users": 3}
    )
    assert collect_sorted_rows(report.dropna().select("layer", "status")) == [
        ("bronze_events", "PASS"),
        ("dim_users", "FAIL"),
    ]


def test_every_reconciliation_check_detects_duplicate_rows(tables):
    table_names = (
        layers.DEAD_LETTERS,
        layers.DEDUPED,
        *[fact.name for fact in star.FACTS] * 2,
    )
    corrupted_tables = dict(tables)
    for name in table_names:
        corrupted_tables[name] = corrupted_tables[name].union(tables[name])
    assert (
        values(audits.reconcile_across_layers(corrupted_tables), "status")
        == ["FAIL"] * 6
    )


def test_every_quality_check_detects_violations(tables):
    invalid_values_by_table = {
        "fact_sessions": {"duration_seconds": -1, "is_bounce": 1},
        "fact_content_engagement": {"completion_rate": 2, "content_id": None},
        "fact_ad_attribution": {
            "time_to_click_seconds": -1,
            "time_to_conversion_seconds": -1,
            "conversion_value": -1,
            "campaign_id": None,
        },
    }
    corrupted_tables = dict(tables)
    for name, invalid_values in invalid_values_by_table.items():
        columns = {
            column: F.lit(value)
            for column, value in {**invalid_values, "user_id": "?"}.items()
        }
        corrupted_tables[name] = tables[name].union(tables[name]).withColumns(columns)
    assert values(audits.check_fact_quality(tables), "violations") == [0] * 15
    assert min(values(audits.check_fact_quality(corrupted_tables), "violations")) > 0


def test_every_foreign_key_check_detects_orphans(tables):
    assert values(audits.check_referential_integrity(tables), "orphans") == [0] * 9
    for name, foreign_key in audits.FOREIGN_KEYS.items():
        corrupted_tables = {
            **tables,
            foreign_key.parent: tables[foreign_key.parent].limit(0),
        }
        assert values(
            audits.check_referential_integrity(corrupted_tables, {name: foreign_key}),
            "orphans",
        ) > [0]


def test_publishing_is_idempotent_and_tables_and_views_are_queryable(
    spark, built, tmp_path
):
    session = spark.newSession()
    session.sql(f"CREATE DATABASE published LOCATION '{tmp_path}'")
    store = Store(session, os.path.relpath(built.root))
    for _ in range(2):
        publishing.register_star_schema(store, "published")
        publishing.register_views(warehouse.read_star_tables(store))
    assert list_tables(session, "published").count() == 7
    assert (
        session.sql("SELECT sum(event_count) FROM published.fact_sessions").first()[0]
        == 4
    )
    assert session.sql("SELECT dau FROM vw_daily_active_users").first()[0] == 2


def test_missing_tables_are_created_with_declared_schema(store):
    warehouse.create_star_schema(store)
    for table in star.STAR_TABLES:
        assert dict(store.read(table.name).dtypes) == table.columns


@pytest.mark.parametrize(
    ("column", "problem"),
    [("event_id", "every clean event once"), ("gap_seconds", "missing gaps")],
)
def test_corrupted_sessionized_table_fails_the_job(
    spark, store, monkeypatch, column, problem
):
    events = create_clean_events_df(spark, make_event(0), make_event(5))
    sessionized_df = sessions.sessionize(events)
    corrupted_df = sessionized_df.withColumn(column, F.nullif(column, column))
    monkeypatch.setattr(sessions, "sessionize", lambda *_: corrupted_df)
    with pytest.raises(CheckFailed, match=problem):
        silver.sessionize(store, events, FLAT_RULE)


def test_tier_changes_require_loaded_user_dimension(spark, store):
    with pytest.raises(FileNotFoundError, match="dim_users"):
        warehouse.apply_tier_changes(store, create_clean_events_df(spark, make_event()))


def test_invalid_staged_rows_are_not_loaded(spark, store):
    sessions_df = sessions.find_sessions(
        create_clean_events_df(spark, make_event(0), make_event(9000))
    )
    warehouse.load_sessions(store, sessions_df)
    with pytest.raises(CheckFailed, match="one row per session"):
        warehouse.load_sessions(store, sessions_df.union(sessions_df))
    with pytest.raises(CheckFailed, match="staged rows lack"):
        warehouse.load_sessions(
            store, sessions_df.withColumn("session_id", F.lit(None))
        )
    assert store.read("fact_sessions").count() == 2
