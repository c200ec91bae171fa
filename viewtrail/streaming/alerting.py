"""Alert checks that a scheduler runs every few minutes against the stored violation rollup."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtrail.functions.clock import (
    FIVE_MINUTES,
    TimestampLike,
    add_duration,
    format_utc_minute,
)
from viewtrail.operators.alerts import (
    ALERT_LOOKBACK,
    violation_alert,
    volume_drop_alerts,
)
from viewtrail.operators.reports import union_with_labels


def evaluate_current_alerts(rollup: DataFrame, as_of: TimestampLike) -> DataFrame:
    """Return the ``alert`` type and message for malformed events and recent drops to zero volume.

    This can't run inside the streaming query, because an idle source triggers no micro-batch.
    """
    since = add_duration(F.lit(as_of), -ALERT_LOOKBACK - FIVE_MINUTES)
    volume_drops = volume_drop_alerts(
        rollup.withColumnRenamed("total", "event_count"), since, as_of
    )
    message = F.format_string(
        "No events in the five minutes from %s UTC, after %d in the five before.",
        format_utc_minute("ts"),
        "previous_count",
    )
    alerts = {
        "violations": violation_alert(rollup, as_of).select("alert_message"),
        "silence": volume_drops.select(message.alias("alert_message")),
    }
    return union_with_labels("alert", alerts)
