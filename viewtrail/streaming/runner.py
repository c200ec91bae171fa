"""Start and monitor streaming queries that write their micro-batches to stored tables."""

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewtrail.functions.clock import to_interval_string
from viewtrail.sources.store import Store

BatchHandler = Callable[[Store, DataFrame, str], None]

_SETTINGS_LOCK = threading.Lock()


def start_stream(
    stream: DataFrame,
    store: Store,
    name: str,
    handler: BatchHandler,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with the store, each micro-batch and its load ID.

    The checkpoint is kept in the store. On restart, Spark replays the uncommitted batch with the
    same rows and load ID. ``every`` sets the trigger interval; without it, the query processes
    all available data and stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Batch IDs reset with a new checkpoint, but the query ID changes too, so load IDs stay unique.
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(
            Store(batch.sparkSession, store.root), batch, f"batch-{batch_id}-{query_id}"
        )

    trigger = (
        {"processingTime": to_interval_string(every)}
        if every
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", store.path(f"_checkpoints/{name}"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def state_partitions(spark: SparkSession, max_partitions: int) -> Iterator[None]:
    """Cap the number of state store partitions for a stream first started in this context.

    Every state partition is committed in every micro-batch. Their number is fixed at first start
    from the session's shuffle partition count, which is tuned for much larger data.
    """
    conf_key = "spark.sql.shuffle.partitions"
    with _SETTINGS_LOCK:
        original_value = spark.conf.get(conf_key)
        spark.conf.set(conf_key, min(int(original_value), max_partitions))
        try:
            yield
        finally:
            spark.conf.set(conf_key, original_value)


def get_stream_health(query: StreamingQuery) -> dict[str, object]:
    """Return a streaming query's health status and recent progress metrics."""
    batches = [progress for progress in query.recentProgress if progress.numInputRows]
    error = query.exception()
    return {
        "checked_at": datetime.now(UTC).isoformat(),
        "is_active": query.isActive,
        "is_healthy": error is None,
        "failure": str(error) if error else None,
        "recent_batches": len(batches),
        "recent_input_rows": sum(progress.numInputRows for progress in batches),
        "last_batch_id": batches[-1].batchId if batches else None,
        "last_batch_at": batches[-1].timestamp if batches else None,
    }


def await_stream(query: StreamingQuery, store: Store, name: str) -> None:
    """Wait for a query to terminate, periodically writing ``_reports/<name>_health.json``."""
    report_path = f"_reports/{name}_health.json"
    try:
        while not query.awaitTermination(60):
            store.write_note(report_path, **get_stream_health(query))
    finally:
        store.write_note(report_path, **get_stream_health(query))
