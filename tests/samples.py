"""Test data builders. All data here is synthetic, including the corrupted text."""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from viewtrail.events import CONTENT_TYPES, EVENT_FIELDS, EVENT_TYPES
from viewtrail.operators.cleaning import dedup_events

START = datetime(2026, 7, 2, tzinfo=UTC)

_TEXT = pa.string()
_TIME = pa.timestamp("us", "UTC")
_LONG = pa.int64()
_LEGACY_PAYLOAD = {
    "content_id": _TEXT,
    "genre": _TEXT,
    "position_seconds": _LONG,
    "content_quality": _TEXT,
}
_PRICES = ("open_price", "high_price", "low_price", "close_price", "adj_close")


def _string_fields(*names: str) -> dict[str, pa.DataType]:
    return dict.fromkeys(names, _TEXT)


SCHEMAS = {
    "bronze_events": {**_string_fields(*EVENT_FIELDS), "ingest_ts": _TIME},
    "event_messages": {"message_id": _LONG, "enqueued_at": _TIME, "body": _TEXT},
    "legacy_events": {
        **_string_fields(*EVENT_FIELDS),
        "properties": pa.struct(_LEGACY_PAYLOAD),
    },
    "content_catalog": {
        **_string_fields("content_id", "title", "genre", "content_tier"),
        "duration_seconds": _LONG,
        "release_year": _LONG,
    },
    "campaign_catalog": {
        **_string_fields(
            "campaign_id",
            "advertiser_id",
            "advertiser_name",
            "campaign_type",
            "budget_tier",
        ),
        "target_genres": pa.list_(_TEXT),
    },
    "payload_rules": _string_fields("event_type", "payload_key", "only_version"),
    "viewer_labels": {**_string_fields("user_id", "archetype"), "churned": pa.int32()},
    "ticker_prices": {
        **_string_fields("ticker", "volume"),
        "price_date": _TIME,
        **dict.fromkeys(_PRICES, pa.float64()),
    },
    "commodity_prices": {
        "ticker": _TEXT,
        "price_date": _TIME,
        "close_price": pa.float64(),
    },
}

_id_counter = count()


def timestamp_at(seconds: float) -> datetime:
    """Return the UTC timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def naive_timestamp_at(seconds: float) -> datetime:
    """Return :func:`timestamp_at` as a naive datetime, for comparison with collected results."""
    return timestamp_at(seconds).replace(tzinfo=None)


def make_event(
    seconds: float = 0, event_type: str | None = "page_view", **fields: object
) -> dict:
    """Build a valid bronze row. Fields outside the bronze schema go into the JSON payload."""
    overrides = {
        name: fields.pop(name) for name in SCHEMAS["bronze_events"] if name in fields
    }
    return {
        "event_id": f"e{next(_id_counter):06d}",
        "user_id": "u1",
        "session_id": "s1",
        "event_type": event_type,
        "event_timestamp": timestamp_at(seconds).isoformat(),
        "device_type": "desktop",
        "app_version": "2.3.0",
        "properties": json.dumps(fields),
        "ingest_ts": timestamp_at(seconds),
        **overrides,
    }


def make_message(row: dict | str | None) -> dict:
    """Build a bus message from a bronze row. A string or None is used as the raw body."""
    if not isinstance(row, dict):
        return {"message_id": next(_id_counter), "enqueued_at": START, "body": row}
    body = json.dumps(
        {name: value for name, value in row.items() if name != "ingest_ts"}
    )
    return {
        "message_id": next(_id_counter),
        "enqueued_at": row["ingest_ts"],
        "body": body,
    }


def to_input_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the named input table."""
    return pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table_name]))


def bronze(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of bronze events."""
    return spark.createDataFrame(to_input_table("bronze_events", list(rows)))


def create_clean_events_df(spark: SparkSession, *rows: dict) -> DataFrame:
    """Create a DataFrame of deduplicated events from valid bronze rows."""
    return dedup_events(bronze(spark, *rows))


def create_messages_df(spark: SparkSession, *rows: dict | str | None) -> DataFrame:
    """Create a DataFrame of bus messages."""
    return spark.createDataFrame(
        to_input_table("event_messages", [make_message(row) for row in rows])
    )


def frame(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a small DataFrame from a DDL schema, using Arrow to avoid starting Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write input tables to a directory as Parquet files and return its path."""
    for table_name, rows in tables.items():
        pq.write_table(
            to_input_table(table_name, rows), directory / f"{table_name}.parquet"
        )
    return str(directory)


def _random_payload(
    rng: random.Random, ids_by_type: dict[str, list[str]]
) -> str | None:
    if rng.random() < 0.08:
        # Synthetic malformed payloads.
        return rng.choice(
            [None, "", "null", "[]", '{"content_id": "c1"', '{"content_id": "c1"} x']
        )
    seconds = [
        0,
        57,
        200,
        300,
        -240,
        12.9,
        "75",
        "n/a",
        9_999_999_999,
        -2_000_000,
        None,
    ]
    choices = {
        "content_id": ["c1", "c1", "c2", "c3", "unlisted", "", None],
        "content_quality": ["hd", None],
        "position_seconds": seconds,
        "watch_duration_seconds": seconds,
        "content_duration_seconds": [200, 200, 1, 0, -1, "400", None],
        "campaign_id": ["k1", "k1", "k1", "k2", "k3", "unlisted", None],
        "advertiser_id": ["a1"],
        "impression_event_id": [
            *ids_by_type["ad_impression"][:1] * 8,
            *ids_by_type["ad_impression"],
            "gone",
            None,
        ],
        "click_event_id": [
            *ids_by_type["ad_click"][:1] * 8,
            *ids_by_type["ad_click"],
            "gone",
            None,
        ],
        "conversion_value": [1.005, "19.99", -14.5, "12,50", 1e9, None],
        "new_tier": ["free", "basic", "premium", "Premium"],
        "query_text": [
            "late-night",
            "NIGHT",
            "night_2",
            "midnight",
            "night2",
            "énighté",
            None,
        ],
    }
    return json.dumps(
        {key: rng.choice(choices[key]) for key in choices if rng.random() < 0.9}
    )


def _random_timestamps(rng: random.Random) -> tuple[str | None, datetime]:
    """Return a random event timestamp string and ingestion time.

    Times fall on a coarse grid so that ties and gaps exactly equal to a timeout are common.
    """
    day = rng.choice([0, 0, 0, 1, 8, 9])
    seconds = (
        86400 * day + 900 * rng.randrange(-12, 12) + rng.choice([0, 0, 0.5, 1, 299.999])
    )
    tz = timezone(timedelta(minutes=rng.choice([0, 330, -240])))
    clock_skew = rng.choice([0] * 30 + [-40, 50]) * 86400
    event_timestamp = timestamp_at(seconds + clock_skew).astimezone(tz).isoformat()
    if rng.random() < 0.05:
        event_timestamp = rng.choice(
            [
                None,
                "",
                "2026",
                "2026-02-30T00:00:00Z",
                event_timestamp[:19],
                f"{event_timestamp}\n",
            ]
        )
    return event_timestamp, timestamp_at(
        seconds + rng.choice([0, 0, 2, 3600, 14400, 14400.001])
    )


def make_edge_case_events(seed: int, size: int) -> list[dict]:
    """Generate raw events in random order, with key skew and duplicates.

    About a third belong to one user. About a fifth reuse an event ID, often with different values.
    """
    rng = random.Random(seed)
    user_ids = ["hot"] * 7 + [f"u{n}" for n in range(9)] + ["U1", " ", "ü", "", None]
    event_types = [
        *EVENT_TYPES,
        *CONTENT_TYPES,
        *["content_play"] * 6,
        "ad_impression",
        "Search",
        None,
    ]
    ids_by_type: dict[str, list[str]] = {"ad_impression": [], "ad_click": []}
    rows: list[dict] = []
    for _ in range(size):
        event_timestamp, ingest_ts = _random_timestamps(rng)
        row = {
            "event_id": rng.choice([f"{rng.getrandbits(40):x}"] * 40 + ["", None]),
            "user_id": rng.choice(user_ids),
            "session_id": rng.choice([*(f"s{n}" for n in range(12)), "", None]),
            "event_type": rng.choice(event_types),
            "event_timestamp": event_timestamp,
            "device_type": rng.choice(["desktop", "smart_tv", "Smart_TV", "", None]),
            "app_version": rng.choice(["2.2.0", "2.3.0", "2.10.0", None]),
            "properties": _random_payload(rng, ids_by_type),
            "ingest_ts": ingest_ts,
        }
        if rows and rng.random() < 0.2:
            changed_columns = rng.sample(
                sorted(set(row) - {"event_id"}), rng.choice([0, 1, 3, 8])
            )
            row = {**rng.choice(rows), **{name: row[name] for name in changed_columns}}
        ids_by_type.get(row["event_type"], []).append(row["event_id"])
        rows.append(row)
    return rng.sample(rows, len(rows))


def _random_price_rows(rng: random.Random) -> list[dict]:
    def random_price() -> float | None:
        return rng.choice(
            [rng.uniform(5, 50)] * 20 + [None, float("nan"), float("inf")]
        )

    dates = [timestamp_at(-86400 * n) for n in range(20, 420)]
    rows = [
        {
            "ticker": ticker,
            "price_date": rng.choice([*dates, None]),
            **{p: random_price() for p in _PRICES},
        }
        for ticker in rng.choices(["A", "A", "A", "a", "B", "C", "D", "", None], k=400)
    ]
    pre_epoch_row = {
        "ticker": "OLD",
        "price_date": datetime(1969, 3, 5, tzinfo=UTC),
        "close_price": 7.0,
    }
    return [*rows, *rows[:30], pre_epoch_row]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate a full set of input tables based on :func:`make_edge_case_events`."""
    rows = make_edge_case_events(seed, 900)
    # Synthetic corrupt message bodies.
    corrupt_bodies = [None, "", "42", "[]", '{"event_id": "cut', '{"event_id": "x"}{}']
    titles = [
        {
            "content_id": "c1",
            "title": " É ",
            "genre": "drama",
            "duration_seconds": 2**40,
        },
        {
            "content_id": "c2",
            "genre": "Drama",
            "content_tier": "free",
            "release_year": 2020,
        },
        {"content_id": "c3"},
    ]
    campaigns = [
        {
            "campaign_id": "k1",
            "campaign_type": "app_install",
            "target_genres": ["a", None, "a"],
        },
        {"campaign_id": "k2", "advertiser_name": "Two", "target_genres": [None]},
        {"campaign_id": "k3"},
    ]
    rules = [
        ("content_play", "content_id", None),
        ("content_play", "content_quality", "2.3.0"),
        ("search", "result_count", None),
    ]
    payloads = [
        None,
        {},
        {"content_id": "c1", "position_seconds": 2**40},
        {"position_seconds": 5},
    ]
    return {
        "bronze_events": rows[:700],
        "event_messages": [make_message(row) for row in [*rows[690:], *corrupt_bodies]],
        "legacy_events": [
            {**rows[n], "properties": payloads[n % 4]} for n in range(90)
        ],
        "content_catalog": titles * 2,
        "campaign_catalog": campaigns * 2,
        "payload_rules": [dict(zip(SCHEMAS["payload_rules"], rule)) for rule in rules],
        "viewer_labels": [
            {
                "user_id": f"u{n}",
                "archetype": ["new", "power", "New"][n % 3],
                "churned": n % 3,
            }
            for n in range(12)
        ],
        "ticker_prices": _random_price_rows(random.Random(seed)),
        "commodity_prices": _random_price_rows(random.Random(seed + 1)),
    }
