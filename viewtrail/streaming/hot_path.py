"""End-to-end real-time pipeline on one store: bronze, four rollups, alerts and dashboard tiles."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail import layers
from viewtrail.operators import alerts, health
from viewtrail.operators.reports import union_with_labels, union_by_name
from viewtrail.operators.rollups import estimate_sessions
from viewtrail.plans.ingestion import store_history
from viewtrail.runtime import run_concurrently
from viewtrail.sources.inputs import earliest_ingest_ts, latest_ingest_ts
from viewtrail.sources.store import Store
from viewtrail.streaming.ingestion import PROGRESS_MARKER_PATH, stream_ingest
from viewtrail.streaming.rollups import (
    AD_FUNNEL_ROLLUP,
    HOT_PATH_ROLLUPS,
    USER_DAILY_ROLLUP,
    VIOLATIONS_ROLLUP,
    VOLUME_ROLLUP,
    StoredRollup,
)
from viewtrail.streaming.runner import await_stream

_BACKFILL_MARKER_PATH = "_backfills/hot_path.json"


def run_hot_path(
    store: Store,
    history: DataFrame,
    messages: DataFrame,
    every: timedelta | None = None,
) -> None:
    """Backfill historical events once, then consume the message bus from the last checkpoint.

    Both alerts are evaluated after the backfill and each time the stream finishes processing the
    available messages. The alerts, dashboard tiles and rollup progress are saved as reports.
    """
    if not store.read_note(_BACKFILL_MARKER_PATH):
        backfills = (
            partial(rollup.backfill, store, history) for rollup in HOT_PATH_ROLLUPS
        )
        run_concurrently(
            store.spark, partial(store_history, store, history), *backfills
        )
        store.report("alerts_backfill", read_alerts(store))
        store.write_note(_BACKFILL_MARKER_PATH, done=True)
    await_stream(stream_ingest(messages, store, every=every), store, "ingestion")
    run_concurrently(
        store.spark,
        lambda: store.report("alerts_feed", read_alerts(store)),
        lambda: store.report("dashboard_tiles", read_dashboard_tiles(store)),
        lambda: store.report("rollup_progress", get_rollup_progress(store)),
    )


def read_alerts(store: Store) -> DataFrame:
    """Evaluate both alerts against the stored rollups, as of the latest ingestion timestamp."""
    bronze = store.read(layers.BRONZE)
    since = earliest_ingest_ts(bronze)
    as_of = latest_ingest_ts(bronze)
    violations = alerts.violation_alert(
        VIOLATIONS_ROLLUP.read(store), as_of
    ).withColumn("ts", as_of)
    volume_drops = alerts.volume_drop_alerts(VOLUME_ROLLUP.read(store), since, as_of)
    return union_with_labels(
        "alert", {"violation_alert": violations, "volume_drop_alerts": volume_drops}
    )


def read_dashboard_tiles(store: Store) -> DataFrame:
    """Build the six dashboard tiles from bronze and the stored violation rollup."""
    return health.dashboard_tiles(
        store.read(layers.BRONZE), VIOLATIONS_ROLLUP.read(store)
    )


def get_rollup_progress(store: Store) -> DataFrame:
    """Return the row count, latest bucket and last applied load ID for each rollup.

    A rollup is healthy if its last load matches the last one started by the ingestion stream.
    """
    latest_load_id = store.read_note(PROGRESS_MARKER_PATH).get("load_id", "backfill")

    def summarize_progress(rollup: StoredRollup) -> DataFrame:
        return rollup.read(store).agg(
            F.count("*").alias("row_count"),
            F.max("ts").alias("latest_bucket"),
            F.lit(rollup.last_load(store)).alias("last_load"),
            F.lit(rollup.last_load(store) == latest_load_id).alias("is_healthy"),
        )

    return union_with_labels(
        "rollup",
        {rollup.name: summarize_progress(rollup) for rollup in HOT_PATH_ROLLUPS},
    )


def read_hot_path_outputs(store: Store) -> DataFrame:
    """Union all stored rollups and alerts into one schema, tagged by ``output_name`` and ``label``."""
    column_mapping = {"total": "event_count", "user_id": "label", "event_type": "label"}
    rollups = {
        "stream_volume_rollup": VOLUME_ROLLUP.read(store),
        "stream_violation_rollup": VIOLATIONS_ROLLUP.read(store),
        "stream_user_daily_activity": estimate_sessions(USER_DAILY_ROLLUP.read(store)),
        "stream_ad_funnel_rollup": AD_FUNNEL_ROLLUP.read(store),
    }
    counts = {
        name: df.withColumnsRenamed(column_mapping) for name, df in rollups.items()
    }
    reports = {
        label: store.read(f"_reports/alerts_{label}") for label in ("backfill", "feed")
    }
    fired_alerts = union_with_labels("label", reports).selectExpr(
        "alert AS output_name",
        "label",
        "ts",
        "coalesce(total_events, previous_count) AS event_count",
        "total_violations AS violations",
    )
    columns = (
        "output_name",
        "label",
        "ts",
        "event_count",
        "violations",
        "session_count",
    )
    return union_by_name(
        [union_with_labels("output_name", counts), fired_alerts]
    ).select(*columns)
