"""Test catalog and path-based tables, upserts, and the shared checkpoint directory."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.comparison import assert_results_equal, collect_sorted_rows, values
from tests.faults import stopped_at
from tests.samples import bronze, make_event, frame
from viewtrail.runtime import get_checkpoint_dir
from viewtrail.sources import tables
from viewtrail.sources.store import Store
from viewtrail.sources.upserts import KeyedTable

SCHEMA = "id string, amount int, part string"


@pytest.fixture
def database(spark, tmp_path):
    database_name = f"db_{tmp_path.name}"
    spark.sql(f"CREATE DATABASE {database_name} LOCATION '{tmp_path}/database'")
    return database_name


def test_catalog_table_can_be_overwritten_listed_and_dropped(spark, database):
    table_name = f"{database}.events"
    events_df = bronze(spark, make_event(), make_event())
    tables.write_table(spark.range(3), table_name)
    tables.write_table(events_df, table_name)
    assert_results_equal(tables.scan_table(spark, table_name), events_df)
    assert values(tables.list_tables(spark, database), "table_name") == ["events"]
    tables.drop_table(spark, table_name)
    tables.drop_table(spark, table_name)
    assert tables.list_tables(spark, database).isEmpty()


def test_table_round_trips_in_non_default_format(spark, tmp_path):
    source_df = frame(spark, SCHEMA, ("a", 1, "x"))
    tables.write_table(source_df, f"{tmp_path}/t", "orc")
    stored_df = tables.scan_table(spark, f"{tmp_path}/t", "orc")
    assert_results_equal(stored_df, source_df)
    assert collect_sorted_rows(tables.describe_schema(stored_df))[1] == (
        1,
        "amount",
        "int",
    )


@pytest.fixture
def table(spark, store):
    keyed_table = KeyedTable(store, "amounts", ("id",), ("part",))
    keyed_table.upsert(
        frame(
            spark, SCHEMA, ("a", 1, "x"), (None, 2, "x"), ("b", 3, "y"), ("c", 4, "z")
        )
    )
    return keyed_table


def change(spark, table: KeyedTable) -> None:
    """Update the row with the null key, and move the only row of one partition to a new one."""
    table.upsert(
        frame(spark, SCHEMA, (None, 20, "x"), ("b", 30, "w")),
        frame(spark, SCHEMA, ("b", 3, "y")),
    )


EXPECTED_UPDATED_ROWS = {("a", 1, "x"), (None, 20, "x"), ("b", 30, "w"), ("c", 4, "z")}


def test_upsert_does_not_rewrite_unaffected_partitions(spark, table):
    unaffected_partition = Path(table.store.path("amounts/part=z"))
    files_before = set(unaffected_partition.iterdir())
    change(spark, table)
    assert set(collect_sorted_rows(table.open())) == EXPECTED_UPDATED_ROWS
    assert set(unaffected_partition.iterdir()) == files_before


def test_interrupted_upsert_recovers_even_after_partition_loss(spark, table):
    with stopped_at("write_partitions", "amounts"):
        change(spark, table)
    table.store.write("amounts/part=x", frame(spark, "id string, amount int"))
    assert set(collect_sorted_rows(table.open())) == EXPECTED_UPDATED_ROWS


def test_interrupted_load_recovers_from_staging_table(spark, table):
    with stopped_at("write", "amounts"):
        table.replace_with(table.stage(frame(spark, SCHEMA, ("a", 9, "x"))))
    assert collect_sorted_rows(table.open()) == [("a", 9, "x")]


def test_table_with_interrupted_initial_write_is_treated_as_missing(spark, store):
    table = KeyedTable(store, "amounts", ("id",), ("part",))
    with stopped_at("write", "amounts", after=True):
        table.upsert(frame(spark, SCHEMA, ("a", 1, "x")))
    assert table.open() is None


def test_interrupted_overwrite_blocks_upserts_until_rerun(spark, table):
    replacement_df = frame(spark, SCHEMA, ("a", 9, "x"))
    with stopped_at("write", "amounts"):
        table.overwrite(replacement_df)
    with pytest.raises(RuntimeError, match="run it again"):
        change(spark, table)
    table.overwrite(replacement_df)
    assert collect_sorted_rows(table.open()) == [("a", 9, "x")]


def test_scratch_stores_use_unique_paths_under_checkpoint_dir(spark):
    first_store = Store.scratch(spark)
    second_store = Store.scratch(spark)
    assert first_store.root != second_store.root
    assert first_store.root.startswith(get_checkpoint_dir(spark))
    assert first_store.tables() == []


def test_cluster_without_checkpoint_dir_raises_error():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
