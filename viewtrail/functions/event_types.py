"""Predicates and aggregates on the ``event_type`` column."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from viewtrail.events import CONTENT_TYPES, EVENT_TYPES


def is_content_event() -> Column:
    """Return true for content play, pause, resume, complete and abandon events."""
    return F.col("event_type").isin(*CONTENT_TYPES)


def event_type_bitmask() -> Column:
    """Aggregate event types into a bitmask. Unlike distinct counts, bitmasks can be merged."""
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {1 << bit}" for bit, name in enumerate(EVENT_TYPES)
    )
    return F.expr(f"bit_or(CASE event_type {when_clauses} END)")


def count_events_of_type(event_type: str) -> Column:
    """Count the events of the given type in each group."""
    return F.count_if(F.col("event_type") == event_type)
