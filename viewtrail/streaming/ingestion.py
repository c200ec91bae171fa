"""Ingest bus messages into both the bronze table and the real-time rollups with a single stream."""

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtrail import layers
from viewtrail.functions.clock import FIVE_MINUTES, bucket_start, parse_iso_timestamp
from viewtrail.functions.numbers import null_to_zero
from viewtrail.operators.reports import union_by_name
from viewtrail.runtime import run_concurrently
from viewtrail.sources import messages as bus
from viewtrail.sources.store import Store
from viewtrail.streaming.rollups import (
    HOT_PATH_ROLLUPS,
    VIOLATIONS_ROLLUP,
    StoredRollup,
)
from viewtrail.streaming.runner import start_stream

PROGRESS_MARKER_PATH = "_progress/ingestion.json"


def stream_ingest(
    messages: DataFrame,
    store: Store,
    rollups: Sequence[StoredRollup] = HOT_PATH_ROLLUPS,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Parse each message once for bronze and the rollups. A shared checkpoint keeps them in sync."""

    def process_batch(batch_store: Store, batch: DataFrame, load_id: str) -> None:
        batch_store.write_note(PROGRESS_MARKER_PATH, load_id=load_id)
        with bus.parsed_batch(batch) as (events, corrupt_messages):
            run_concurrently(
                batch_store.spark,
                lambda: batch_store.add_load(layers.BRONZE, events, load_id),
                lambda: batch_store.add_load(
                    layers.CORRUPT_MESSAGES, corrupt_messages, load_id
                ),
                *(
                    partial(rollup.add, batch_store, events, load_id)
                    for rollup in rollups
                ),
            )

    return start_stream(messages, store, "ingestion", process_batch, every)


def reconcile_bronze_and_realtime_counts(store: Store) -> DataFrame:
    """Compare bronze and real-time counts per bucket; the latter exclude unparseable timestamps."""
    bucket = bucket_start(parse_iso_timestamp(), FIVE_MINUTES)
    bronze_counts = store.read(layers.BRONZE).groupBy(bucket.alias("ts")).count()
    return (
        union_by_name([bronze_counts, VIOLATIONS_ROLLUP.read(store)])
        .groupBy("ts")
        .agg(
            null_to_zero(F.sum("count")).alias("bronze_rows"),
            null_to_zero(F.sum("total")).alias("hot_events"),
            null_to_zero(F.sum("violations")).alias("hot_violations"),
        )
    )
