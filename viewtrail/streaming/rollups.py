"""Rollup tables maintained by streams. A late row updates its event-time bucket, however old.

Five-minute rollups are stateful streaming aggregations: their state grows only with time, by
288 buckets a day. If a table includes counts from outside the stream, such as a backfill, each
micro-batch is merged into the stored rows with no streaming state. If the row count grows with the
number of users, each micro-batch is appended and the partial aggregates are merged on read. Each
rollup table has a single writer.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from viewtrail import layers
from viewtrail.functions.clock import to_interval_string, utc_date
from viewtrail.operators import rollups
from viewtrail.runtime import run_concurrently
from viewtrail.sources.store import Store
from viewtrail.sources.upserts import KeyedTable
from viewtrail.streaming.runner import start_stream, state_partitions

LATENESS_LIMIT = timedelta(hours=4)

_STATE_PARTITIONS = 16


@dataclass(frozen=True)
class StoredRollup:
    """A rollup of raw events, stored in a table partitioned by month.

    If set, ``aggregate_history`` is used instead of ``aggregate`` during a backfill.
    """

    name: str
    aggregate: Callable[[DataFrame], DataFrame]
    key: tuple[str, ...] = ("ts",)
    aggregate_history: Callable[[DataFrame], DataFrame] | None = None

    def table(self, store: Store) -> KeyedTable:
        """Return the table handle used for writes."""
        return KeyedTable(store, self.name, self.key, ("period",))

    def read(self, store: Store) -> DataFrame:
        """Read the stored buckets."""
        return store.read(self.name).drop("period", "load_id")

    def buckets(self, bronze: DataFrame) -> DataFrame:
        """Aggregate events into buckets and add the ``period`` partition column."""
        return self.aggregate(bronze).withColumn(
            "period", F.trunc(utc_date("ts"), "month")
        )

    def last_load(self, store: Store) -> str | None:
        """Return the ID of the last fully applied load."""
        return store.read_note(f"_progress/{self.name}.json").get("load_id")

    def add(self, store: Store, bronze: DataFrame, load_id: str) -> None:
        """Add a batch of events to the rollup. Replaying the latest batch is idempotent."""
        self._store(
            store, self.buckets(bronze).withColumn("load_id", F.lit(load_id)), load_id
        )
        store.write_note(f"_progress/{self.name}.json", load_id=load_id)

    def backfill(self, store: Store, history: DataFrame) -> None:
        """Add historical events to the rollup, unless it has already been backfilled."""
        marker_path = f"_backfills/{self.name}.json"
        if not store.read_note(marker_path):
            rollup = replace(self, aggregate=self.aggregate_history or self.aggregate)
            rollup.add(store, history, "backfill")
            store.write_note(marker_path, done=True)

    def _store(self, store: Store, batch: DataFrame, load_id: str) -> None:
        """Upsert the new totals. Each bucket records its last load ID to prevent double counting."""
        table = self.table(store)
        if not table.is_loaded():
            table.overwrite(batch)
            return
        batch = store.work_table(f"{self.name}_batch", batch)
        existing = table.rows_like(batch)
        if existing.where(F.col("load_id") == load_id).isEmpty():
            totals = self._totals(existing.unionByName(batch)).withColumn(
                "load_id", F.lit(load_id)
            )
            table.upsert(store.work_table(f"{self.name}_totals", totals))

    def _totals(self, partials: DataFrame) -> DataFrame:
        group_cols = (*self.key, "period")
        return partials.groupBy(*group_cols).agg(
            *map(_merge_measure, partials.drop(*group_cols, "load_id").dtypes)
        )


class AppendOnlyRollup(StoredRollup):
    """A rollup that appends partial aggregates per load, so a batch never reads existing rows."""

    def table(self, store: Store) -> KeyedTable:
        """Return the table handle used for writes."""
        return KeyedTable(
            store, self.name, (*self.key, "load_id"), ("period", "load_id")
        )

    def read(self, store: Store) -> DataFrame:
        """Read the stored buckets, merging their partial aggregates."""
        return self._totals(store.read(self.name)).drop("period")

    def compact(self, store: Store) -> None:
        """Compact the partial aggregates, except for the latest load, which may still be replayed."""
        table = self.table(store)
        if (partials := table.open()) is not None:
            is_latest = F.col("load_id") == store.read_note(self._newest).get(
                "load_id", ""
            )
            totals = self._totals(partials.where(~is_latest)).withColumn(
                "load_id", F.lit("compacted")
            )
            table.replace_with(
                table.stage(totals.unionByName(partials.where(is_latest)))
            )

    def _store(self, store: Store, batch: DataFrame, load_id: str) -> None:
        table = self.table(store)
        table.finish_staged_change()
        store.write_note(self._newest, load_id=load_id)
        store.write_partitions(self.name, batch, table.partition_by)

    @property
    def _newest(self) -> str:
        return f"_progress/{self.name}_newest.json"


def _merge_measure(measure: tuple[str, str]) -> Column:
    """Return the aggregate that merges a measure: a union for HLL sketches, a sum for counts."""
    name, dtype = measure
    return (F.hll_union_agg(name) if dtype == "binary" else F.sum(name)).alias(name)


def _count_violations_by_origin(
    bronze: DataFrame, is_history: bool = False
) -> DataFrame:
    backfilled = F.col("total") if is_history else F.lit(0).cast("bigint")
    counts = rollups.violation_rollup(bronze)
    return counts.select("ts", "total", backfilled.alias("backfilled"), "violations")


VOLUME_ROLLUP = StoredRollup("event_volume_5min", rollups.volume_rollup)
VIOLATIONS_ROLLUP = StoredRollup("violations_5min", rollups.violation_rollup)
AD_FUNNEL_ROLLUP = StoredRollup(
    "ad_funnel_5min", rollups.ad_funnel_rollup, ("event_type", "ts")
)
USER_DAILY_ROLLUP = AppendOnlyRollup(
    "user_daily_activity", rollups.user_daily_sketches, ("user_id", "ts")
)
HOT_PATH_ROLLUPS = (
    VOLUME_ROLLUP,
    VIOLATIONS_ROLLUP,
    USER_DAILY_ROLLUP,
    AD_FUNNEL_ROLLUP,
)

ON_TIME_VOLUME_ROLLUP = StoredRollup("on_time_volume_5min", rollups.volume_rollup)
BACKFILLED_VIOLATIONS_ROLLUP = StoredRollup(
    "backfilled_violations_5min",
    _count_violations_by_origin,
    aggregate_history=lambda history: _count_violations_by_origin(
        history, is_history=True
    ),
)


def maintain_rollup(
    events: DataFrame,
    store: Store,
    rollup: StoredRollup,
    every: timedelta | None = None,
    watermark: timedelta | None = None,
) -> StreamingQuery:
    """Run a stateful streaming aggregation and upsert the buckets updated by each micro-batch.

    A ``watermark`` evicts the state of old buckets, at the cost of dropping late rows for them.
    It advances with the client clock furthest ahead, so use one only if event times are reliable.
    """
    timed_events = rollups.filter_timed_events(events)
    if watermark:
        timed_events = timed_events.withWatermark(
            "event_ts", to_interval_string(watermark)
        )

    def upsert_totals(batch_store: Store, updates: DataFrame, _load_id: str) -> None:
        rollup.table(batch_store).upsert(
            batch_store.work_table(f"{rollup.name}_totals", updates)
        )

    with state_partitions(events.sparkSession, _STATE_PARTITIONS):
        return start_stream(
            rollup.buckets(timed_events), store, rollup.name, upsert_totals, every
        )


def accumulate_rollup(
    events: DataFrame,
    store: Store,
    rollup: StoredRollup,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Add each micro-batch to the stored rollup without using Spark's state store."""
    return start_stream(events, store, rollup.name, rollup.add, every)


def backfill_and_start_stream(
    history: DataFrame,
    live_events: DataFrame,
    store: Store,
    rollup: StoredRollup = BACKFILLED_VIOLATIONS_ROLLUP,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Backfill a rollup from historical events if not already done, then update it from a stream."""
    rollup.backfill(store, history)
    return accumulate_rollup(live_events, store, rollup, every)


def maintain_on_time_volume(
    events: DataFrame,
    store: Store,
    allowed_lateness: timedelta = LATENESS_LIMIT,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Count rows within ``allowed_lateness`` so buckets become final; store late rows separately."""

    def process_batch(batch_store: Store, batch: DataFrame, load_id: str) -> None:
        timed_events = rollups.filter_timed_events(batch)
        is_late = rollups.is_too_late(allowed_lateness)
        run_concurrently(
            batch_store.spark,
            lambda: ON_TIME_VOLUME_ROLLUP.add(
                batch_store, timed_events.where(~is_late), load_id
            ),
            lambda: batch_store.add_load(
                layers.LATE_EVENTS, timed_events.where(is_late), load_id
            ),
        )

    return start_stream(events, store, ON_TIME_VOLUME_ROLLUP.name, process_batch, every)


def count_on_time_and_late_rows(store: Store) -> DataFrame:
    """Return the on-time and late row counts for each bucket."""
    on_time = ON_TIME_VOLUME_ROLLUP.read(store).withColumnRenamed(
        "event_count", "accepted_count"
    )
    late = rollups.volume_rollup(store.read(layers.LATE_EVENTS))
    joined = on_time.join(
        late.withColumnRenamed("event_count", "too_late_count"), "ts", "full"
    )
    return joined.fillna(0)
