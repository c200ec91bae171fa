"""Tests for event validation, deduplication and payload field extraction."""

from decimal import Decimal

import pytest

from tests.comparison import (
    assert_results_equal,
    get_single_row,
    collect_sorted_rows,
    values,
)
from tests.samples import (
    timestamp_at,
    bronze,
    make_event,
    frame,
    make_edge_case_events,
    naive_timestamp_at,
)
from viewtrail.events import AD_TYPES
from viewtrail.operators import cleaning, health
from viewtrail.operators.payloads import extract_properties, audit_payload_contract


def get_validation_statuses(events_df, **options) -> list[str]:
    return values(
        cleaning.validate_events(events_df, **options), "validation_status", "ingest_ts"
    )


def test_first_failed_rule_determines_status(spark):
    # Synthetic malformed rows.
    events_df = bronze(
        spark,
        make_event(0, event_id="", user_id=None),
        make_event(1, None, user_id=""),
        make_event(2, "", event_timestamp=None),
        make_event(3, "heartbeat", event_timestamp="2026"),
        make_event(4, "Search"),
        make_event(5, user_id=" ", session_id=None, properties="{"),
    )
    assert get_validation_statuses(events_df) == [
        "FAIL: null event_id",
        "FAIL: null user_id",
        "FAIL: null event_type",
        "FAIL: invalid timestamp",
        "FAIL: unknown event_type",
        "PASS",
    ]


def test_lenient_validation_rejects_only_blank_and_placeholder_timestamps(spark):
    timestamps = ["garbage", "", "not-a-timestamp"]
    events_df = bronze(
        spark, *(make_event(n, event_timestamp=ts) for n, ts in enumerate(timestamps))
    )
    assert get_validation_statuses(events_df, strict=False) == [
        "PASS",
        *["FAIL: invalid timestamp"] * 2,
    ]


def test_dedup_keeps_earliest_valid_record_by_parsed_timestamp(spark):
    duplicates_df = bronze(
        spark,
        make_event(-9, event_id="x", user_id=None),
        make_event(5, event_id="x"),
        make_event(
            event_id="x",
            event_timestamp="2026-07-02T05:30:00+05:30",
            ingest_ts=timestamp_at(60),
        ),
        make_event(event_id="x", ingest_ts=timestamp_at(61)),
    )
    deduped_row = get_single_row(cleaning.clean_events(duplicates_df, ["ingest_ts"]))
    assert deduped_row == {
        "event_id": "x",
        "ingest_ts": naive_timestamp_at(60),
        "event_ts": naive_timestamp_at(0),
    }


def test_dedup_rate_differs_from_duplicate_rate(spark):
    events_df = bronze(spark, *[make_event(event_id="x")] * 3, make_event())
    assert get_single_row(cleaning.summarize_dedup(events_df))["dedup_rate_pct"] == 50
    assert (
        get_single_row(health.profile_duplicates(events_df))["duplicate_rate_pct"] == 25
    )


@pytest.fixture(scope="module")
def raw(spark):
    return bronze(spark, *make_edge_case_events(seed=5, size=600))


def test_dedup_ignores_row_order_and_is_idempotent(raw):
    valid_df = cleaning.filter_valid_events(cleaning.validate_events(raw))
    deduped_df = cleaning.dedup_events(valid_df)
    assert_results_equal(cleaning.dedup_events(valid_df.repartition(5)), deduped_df)
    assert_results_equal(cleaning.dedup_events(deduped_df), deduped_df)


@pytest.mark.parametrize(
    ("columns", "types"), [([], None), (["user_id"], None), (["properties"], AD_TYPES)]
)
def test_column_pruning_preserves_dedup_result(raw, columns, types):
    full_df = cleaning.dedup_events(
        cleaning.filter_valid_events(cleaning.validate_events(raw))
    )
    expected_df = full_df.where(full_df.event_type.isin(*types)) if types else full_df
    pruned_df = cleaning.clean_events(raw, columns, types)
    assert_results_equal(
        pruned_df, expected_df.select("event_id", *columns, "event_ts")
    )


def test_handles_mixed_event_type_ids_above_broadcast_limit(raw, monkeypatch):
    expected_df = cleaning.clean_events(raw, types=AD_TYPES)
    monkeypatch.setattr(cleaning, "_MAX_BROADCAST_HASHES", 1)
    assert_results_equal(cleaning.clean_events(raw, types=AD_TYPES), expected_df)


@pytest.mark.parametrize(
    "payload",
    [
        """'{"title": "t", "seconds": "12.9", "GENRE": "g"}'""",
        "map('title', 't', 'seconds', '12.9', 'GENRE', 'g')",
        "named_struct('title', 't', 'seconds', 12.9, 'GENRE', 'g')",
    ],
)
def test_extracts_same_fields_from_json_map_and_struct_payloads(spark, payload):
    events_df = spark.range(1).selectExpr(f"{payload} AS properties")
    fields_df = extract_properties(
        events_df, {"title": "string", "seconds": "int", "genre": "string"}
    )
    assert get_single_row(fields_df) == {"title": "t", "seconds": 12, "genre": None}


def test_invalid_value_does_not_affect_other_fields(spark):
    events_df = bronze(spark, make_event(length={"a": 1}, price="2.675")).select(
        "properties"
    )
    fields_df = extract_properties(
        events_df, {"length": "int", "price": "decimal(10,2)"}
    )
    assert get_single_row(fields_df) == {"length": None, "price": Decimal("2.68")}


def test_versioned_key_is_required_in_its_version_and_unexpected_in_others(spark):
    rules_df = frame(
        spark,
        "event_type string, payload_key string, only_version string",
        ("content_play", "content_quality", "2.3.0"),
    )
    events_df = bronze(
        spark,
        make_event(0, "content_play", content_quality=None),
        make_event(1, "content_play"),
        make_event(2, "content_play", app_version="2.2.0", content_quality="hd"),
        make_event(3, "content_play", properties="[]"),
        make_event(4, "search", app_version=None, properties='{"k": 1, "k": 2}'),
    )
    assert set(collect_sorted_rows(audit_payload_contract(events_df, rules_df))) == {
        ("content_play", "2.3.0", "content_quality", "missing", 1),
        ("content_play", "2.2.0", "content_quality", "unexpected", 1),
        ("content_play", "2.3.0", None, "unreadable", 1),
        ("search", None, "k", "unexpected", 1),
    }
