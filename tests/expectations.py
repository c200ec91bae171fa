"""Assertions for results that compare full bronze runs with and without message bus events."""

from collections import Counter

import pyarrow as pa
import pytest

from tests.comparison import defined, defined_with_messages, collect_sorted_rows
from viewtrail import layers, star

# Maps each warehouse layer to the SQL definition that produces its rows.
LAYER_DEFINITIONS = {
    layers.BRONZE: "validate_events",
    layers.DEAD_LETTERS: "validate_events",
    layers.VALIDATED: "validate_events",
    layers.DEDUPED: "dedup_events",
    layers.SESSIONS: "session_summaries",
    **{table.name: f"load_{table.name}" for table in star.STAR_TABLES},
    star.DIM_USERS.name: "user_rows",
}
_LAYER_FILTERS = {
    layers.DEAD_LETTERS: lambda row: row["validation_status"] != "PASS",
    layers.VALIDATED: lambda row: row["validation_status"] == "PASS",
    layers.SESSIONS: lambda row: row["session_rule"] == "flat",
}


def check_layer_changes(result: pa.Table, data_dir: str) -> None:
    def count_layer_rows(run_query, layer: str) -> Counter:
        rows = run_query(LAYER_DEFINITIONS[layer], data_dir).to_pylist()
        return Counter(
            tuple(row.values()) for row in filter(_LAYER_FILTERS.get(layer), rows)
        )

    expected = []
    for layer_order, layer in enumerate(LAYER_DEFINITIONS, start=1):
        before = count_layer_rows(defined, layer)
        after = count_layer_rows(defined_with_messages, layer)
        counts = map(Counter.total, (before, after, after - before, before - after))
        expected.append((layer_order, layer, *counts))
    assert sorted(collect_sorted_rows(result)) == expected


def _expected_hot_path_rows(data_dir: str):
    rollups = {
        f"stream_{metric}_rollup": f"stream_{metric}_rollup"
        for metric in ("volume", "violation", "ad_funnel")
    }
    for output_name, query_name in (
        rollups | {"stream_user_daily_activity": "user_days"}
    ).items():
        for row in defined_with_messages(query_name, data_dir).to_pylist():
            key = (output_name, row.get("user_id", row.get("event_type")), row["ts"])
            event_count = row.get("event_count", row.get("total"))
            session_count = row.get("session_count") and pytest.approx(
                row["session_count"], rel=0.04
            )
            yield key, (event_count, row.get("violations"), session_count)
    for label, run_query in (("backfill", defined), ("feed", defined_with_messages)):
        for event_count, violation_count, _ in collect_sorted_rows(
            run_query("violation_alert_figures", data_dir)
        ):
            max_ingest_ts = max(
                run_query("raw_rows", data_dir)["ingest_ts"].to_pylist()
            )
            yield ("violation_alert", label, max_ingest_ts), (
                event_count,
                violation_count,
                None,
            )
        for ts, event_count in collect_sorted_rows(
            run_query("volume_drop_alerts", data_dir)
        ):
            yield ("volume_drop_alerts", label, ts), (event_count, None, None)


def check_hot_path(result: pa.Table, data_dir: str) -> None:
    rows = collect_sorted_rows(result)
    expected = dict(_expected_hot_path_rows(data_dir))
    assert len(rows) == len(expected)
    assert {row[:3]: row[3:] for row in rows} == expected
