"""Incrementally update clean events, and the sessions and ad chains derived from them.

A duplicate can arrive days later and can even replace the stored record, so no watermark could
bound the state of a streaming deduplication, session window or join. The stored tables serve as
the state instead.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from viewtrail import layers
from viewtrail.operators import cleaning
from viewtrail.plans.incremental import Follower, merge_events
from viewtrail.runtime import run_concurrently
from viewtrail.sources.store import Store
from viewtrail.streaming.runner import start_stream


def maintain_clean_events(
    events: DataFrame,
    store: Store,
    downstream_updaters: Sequence[Follower] = (),
    every: timedelta | None = None,
) -> StreamingQuery:
    """Validate and merge each micro-batch of raw events, and update the downstream tables.

    An updater can be added to ``downstream_updaters`` at any restart and then backfills its table
    from all stored events. Once its table exists, it must be included in every later run.
    """

    def process_batch(batch_store: Store, batch: DataFrame, load_id: str) -> None:
        validated = cleaning.validate_events(batch)
        valid = cleaning.filter_valid_events(validated)
        dead_letters = cleaning.dead_letter_events(validated)
        run_concurrently(
            batch_store.spark,
            lambda: merge_events(batch_store, valid, load_id, downstream_updaters),
            lambda: batch_store.add_load(
                layers.STREAM_DEAD_LETTERS, dead_letters, load_id
            ),
        )

    return start_stream(events, store, "clean_events", process_batch, every)
