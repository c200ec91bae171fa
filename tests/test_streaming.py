"""Streaming results must match batch results across micro-batches, late data and restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.comparison import (
    assert_results_equal,
    defined,
    defined_with_messages,
    collect_sorted_rows,
    values,
)
from tests.expectations import check_hot_path
from tests.faults import stopped_at
from tests.samples import to_input_table, make_event, naive_timestamp_at
from viewtrail import layers
from viewtrail.operators.alerts import build_violation_alert_history
from viewtrail.operators.rollups import estimate_sessions
from viewtrail.sources.inputs import read_bronze, stream_input
from viewtrail.streaming import hot_path, ingestion, rollups
from viewtrail.streaming.runner import start_stream

StreamStarter = Callable[[DataFrame], StreamingQuery]


@dataclass
class FileStreamSource:
    """A file-based streaming source in which each new file is one micro-batch."""

    spark: SparkSession
    folder: Path
    name: str = "bronze_events"

    def deliver(self, rows) -> None:
        table_dir = self.folder / f"{self.name}.parquet"
        table_dir.mkdir(exist_ok=True)
        pq.write_table(rows, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")

    def drain(self, start_query: StreamStarter) -> StreamingQuery:
        query = start_query(
            stream_input(self.spark, str(self.folder), self.name, files_per_batch=1)
        )
        query.awaitTermination()
        return query

    def replay(
        self, data_dir: str, start_query: StreamStarter, table_name: str
    ) -> StreamingQuery:
        """Replay the input in three batches; the second fails once after writing ``table_name``."""
        rows = pq.read_table(f"{data_dir}/{self.name}.parquet")
        batch_size = len(rows) // 3
        self.deliver(rows[:batch_size])
        self.drain(start_query)
        self.deliver(rows[batch_size : 2 * batch_size])
        with stopped_at("write_partitions", table_name, after=True):
            self.drain(start_query)
        self.deliver(rows[2 * batch_size :])
        return self.drain(start_query)


@pytest.fixture
def feed(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path)


@pytest.fixture
def bus(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path, "event_messages")


@pytest.mark.parametrize(
    ("rollup", "name"),
    [
        (rollups.VIOLATIONS_ROLLUP, "stream_violation_rollup"),
        (rollups.AD_FUNNEL_ROLLUP, "stream_ad_funnel_rollup"),
    ],
)
def test_stateful_rollups_match_batch_results(feed, store, odd_dir, rollup, name):
    feed.replay(
        odd_dir, lambda df: rollups.maintain_rollup(df, store, rollup), rollup.name
    )
    assert_results_equal(rollup.read(store), defined(name, odd_dir))


def test_session_spanning_batches_is_counted_once_per_day(feed, store, odd_dir):
    rollup = rollups.USER_DAILY_ROLLUP
    feed.replay(
        odd_dir, lambda df: rollups.accumulate_rollup(df, store, rollup), rollup.name
    )
    assert_results_equal(
        estimate_sessions(rollup.read(store)), defined("user_days", odd_dir)
    )
    rollup.compact(store)
    assert len(set(values(store.read(rollup.name), "load_id"))) == 2
    assert_results_equal(
        estimate_sessions(rollup.read(store)), defined("user_days", odd_dir)
    )


def test_lateness_limit_separates_on_time_and_late_rows(feed, store, odd_dir):
    table_name = rollups.ON_TIME_VOLUME_ROLLUP.name
    feed.replay(
        odd_dir, lambda df: rollups.maintain_on_time_volume(df, store), table_name
    )
    expected = defined("stream_volume_with_lateness_limit", odd_dir)
    assert_results_equal(rollups.count_on_time_and_late_rows(store), expected)


def test_ingestion_writes_hot_and_cold_paths(bus, store, odd_dir):
    bus.replay(odd_dir, lambda df: ingestion.stream_ingest(df, store), layers.BRONZE)
    assert_results_equal(
        ingestion.reconcile_bronze_and_realtime_counts(store),
        defined("stream_ingest_hot_and_cold", odd_dir),
    )
    assert store.read(layers.CORRUPT_MESSAGES).count() == 6


def test_load_ids_are_unique_across_streams(feed, store):
    feed.deliver(to_input_table(feed.name, [make_event()]))
    load_ids = []
    for name in ("one", "two"):
        feed.drain(
            lambda df: start_stream(
                df, store, name, lambda *args: load_ids.append(args[2])
            )
        )
    assert len(set(load_ids)) == 2


def test_hot_path_rollups_are_correct_after_backfill_and_restarts(
    spark, bus, store, odd_dir
):
    def run_pipeline() -> None:
        messages = stream_input(spark, str(bus.folder), bus.name, files_per_batch=1)
        hot_path.run_hot_path(store, read_bronze(spark, odd_dir), messages)

    rows = pq.read_table(f"{odd_dir}/{bus.name}.parquet")
    bus.deliver(rows[100:])
    with stopped_at("write_note", f"_backfills/{rollups.VOLUME_ROLLUP.name}.json"):
        run_pipeline()
    with stopped_at("write_partitions", rollups.AD_FUNNEL_ROLLUP.name, after=True):
        run_pipeline()
    bus.deliver(rows[:100])
    run_pipeline()
    check_hot_path(hot_path.read_hot_path_outputs(store), odd_dir)
    expected_tiles = defined_with_messages("realtime_dashboard_tiles", odd_dir)
    assert_results_equal(store.read("_reports/dashboard_tiles"), expected_tiles)
    assert values(store.read("_reports/rollup_progress"), "is_healthy") == [True] * 4


def test_late_rows_can_retract_alert_windows(feed, store):
    def ingest_and_count_alerts(*rows: dict) -> int:
        feed.deliver(to_input_table(feed.name, list(rows)))
        feed.drain(
            lambda df: rollups.maintain_rollup(df, store, rollups.VIOLATIONS_ROLLUP)
        )
        return build_violation_alert_history(
            rollups.VIOLATIONS_ROLLUP.read(store)
        ).count()

    assert ingest_and_count_alerts(make_event(0, user_id=None), make_event(90_000)) == 2
    assert ingest_and_count_alerts(*(make_event(1) for _ in range(49))) == 0


def test_rollup_limits_state_partitions_without_changing_session_conf(
    spark, store, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "500")
    source = FileStreamSource(session, tmp_path)
    source.deliver(to_input_table(source.name, [make_event()]))
    query = source.drain(
        lambda df: rollups.maintain_rollup(df, store, rollups.VOLUME_ROLLUP)
    )
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 16
    assert session.conf.get("spark.sql.shuffle.partitions") == "500"


def test_watermark_drops_late_rows(feed, store):
    for seconds in (0, 90_000, 90_001, 1):
        feed.deliver(to_input_table(feed.name, [make_event(seconds)]))
    watermark_delay = timedelta(hours=1)
    feed.drain(
        lambda df: rollups.maintain_rollup(
            df, store, rollups.VOLUME_ROLLUP, watermark=watermark_delay
        )
    )
    assert collect_sorted_rows(rollups.VOLUME_ROLLUP.read(store)) == [
        (naive_timestamp_at(0), 1),
        (naive_timestamp_at(90_000), 2),
    ]
