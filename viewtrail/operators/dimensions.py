"""Build the four dimension tables and the SCD Type 2 history of user subscription tiers."""

from datetime import UTC, date, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from viewtrail.events import SUBSCRIPTION_TIERS
from viewtrail.functions.clock import TimestampLike, utc_date
from viewtrail.operators.cleaning import get_first_per_key
from viewtrail.operators.ordering import OrderedRows
from viewtrail.operators.payloads import extract_properties
from viewtrail.operators.reports import union_by_name
from viewtrail.operators.sessions import CLIENT_COLUMNS
from viewtrail.runtime import materialize
from viewtrail.star import (
    DIM_CAMPAIGN,
    DIM_CONTENT,
    DIM_USERS,
    MAX_BUCKET_BITS,
    StarTable,
)

INITIAL_LOAD_TS = datetime(2026, 7, 1, tzinfo=UTC)

# Bands for two weeks of activity: (minimum session count, archetype, tier, churn risk).
ACTIVITY_BANDS = (
    (40, "power", "premium", "0.05"),
    (20, "regular", "basic", "0.15"),
    (10, "regular", "basic", "0.35"),
    (3, "casual", "free", "0.65"),
    (0, "low_activity", "basic", "0.90"),
)

_PROFILE_COLUMNS = (*CLIENT_COLUMNS, "behavioral_archetype", "churn_risk_score")
_KEY_SERIAL_BITS = 8


def _expand_calendar_months(date_range: DataFrame) -> DataFrame:
    """Generate one calendar row per day for the full months from ``first_day`` to ``last_day``."""
    month_starts = F.expr(
        "sequence(trunc(first_day, 'MM'), trunc(last_day, 'MM'), INTERVAL 1 MONTH)"
    )
    day = F.col("calendar_date")
    return (
        date_range.select(F.explode(month_starts).alias("month"))
        .select(
            F.explode(F.sequence("month", F.last_day("month"))).alias("calendar_date")
        )
        .select(
            (F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)).alias(
                "date_key"
            ),
            day,
            F.date_format(day, "EEEE").alias("day_of_week"),
            (F.weekday(day) + 1).alias("day_of_week_num"),
            (F.weekday(day) >= 5).cast("int").alias("is_weekend"),
            F.weekofyear(day).alias("week_number"),
            F.date_format(day, "MMMM").alias("month_name"),
            F.year(day).alias("year_num"),
        )
    )


def build_dim_date(spark: SparkSession, start: date, end: date) -> DataFrame:
    """Build one row per day from ``start`` to ``end``, with ISO weekday and week numbers."""
    if end < start:
        raise ValueError(f"the calendar ends on {end}, before its start on {start}")
    date_range = spark.range(1).select(
        F.lit(start).alias("first_day"), F.lit(end).alias("last_day")
    )
    return _expand_calendar_months(date_range).where(
        F.col("calendar_date").between(start, end)
    )


def build_arrival_calendar(
    events: DataFrame, existing_calendar: DataFrame | None = None
) -> DataFrame:
    """Build the date dimension for the full months spanning all events and any existing calendar.

    The range is based on ingestion time because client clocks can be off by years.
    """
    days = events.select(utc_date("ingest_ts").alias("day"))
    if existing_calendar is not None:
        days = days.union(existing_calendar.select("calendar_date"))
    return _expand_calendar_months(
        days.selectExpr("min(day) AS first_day", "max(day) AS last_day")
    )


def _conform_to_schema(catalog: DataFrame, table: StarTable) -> DataFrame:
    """Cast to the table schema and deduplicate by ID; missing columns and failed casts are null."""
    typed = catalog.select(
        *(
            (F.col(name) if name in catalog.columns else F.lit(None))
            .try_cast(dtype)
            .alias(name)
            for name, dtype in table.columns.items()
        )
    )
    return get_first_per_key(typed, [table.id_column], list(table.columns))


def build_dim_content(catalog: DataFrame) -> DataFrame:
    """Build the content dimension, with one row per catalog title."""
    return _conform_to_schema(catalog, DIM_CONTENT)


def build_dim_campaign(catalog: DataFrame) -> DataFrame:
    """Build the campaign dimension, with one row per campaign and comma-separated target genres."""
    genres_col = "target_genres"
    if genres_col in catalog.columns and isinstance(
        catalog.schema[genres_col].dataType, ArrayType
    ):
        catalog = catalog.withColumn(genres_col, F.array_join(genres_col, ","))
    return _conform_to_schema(catalog, DIM_CAMPAIGN)


def get_activity_band(session_count: Column) -> Column:
    """Map a session count to a struct of archetype, subscription tier and churn risk."""
    bands = [
        F.when(
            session_count >= min_sessions,
            F.struct(
                F.lit(archetype).alias("behavioral_archetype"),
                F.lit(tier).alias("subscription_tier"),
                F.lit(Decimal(churn_risk))
                .cast("decimal(5,2)")
                .alias("churn_risk_score"),
            ),
        )
        for min_sessions, archetype, tier, churn_risk in ACTIVITY_BANDS
    ]
    return F.coalesce(*bands)


def assign_user_bands(
    sessions: DataFrame, valid_from: datetime = INITIAL_LOAD_TS
) -> DataFrame:
    """Build each user's initial version with the attributes derived from their session count."""
    return (
        sessions.groupBy("user_id")
        .agg(get_activity_band(F.count("*")).alias("band"))
        .select(
            "user_id",
            "band.*",
            F.lit(1).alias("is_current"),
            F.lit(valid_from).alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
        )
    )


def dim_users(
    events: DataFrame, sessions: DataFrame, valid_from: datetime = INITIAL_LOAD_TS
) -> DataFrame:
    """Build the initial load: activity bands, surrogate keys and first-event client attributes."""
    client_attributes = events.select(
        "user_id", "event_ts", "event_id", *CLIENT_COLUMNS
    )
    first_events = get_first_per_key(
        client_attributes, ["user_id"], ["event_ts", "event_id"]
    )
    users = assign_user_bands(sessions, valid_from).join(
        first_events, "user_id", "left"
    )
    unkeyed_users = users.withColumn("user_key", F.lit(None).cast("bigint"))
    return assign_user_keys(unkeyed_users.select(*DIM_USERS.columns))


def assign_user_keys(versions: DataFrame) -> DataFrame:
    """Assign a surrogate ``user_key`` where it is null, preserving existing keys.

    The high bits hash ``user_id`` and ``valid_from``, so reloads produce the same keys. The low
    bits are a sequence number that resolves hash collisions, which do occur with billions of users.
    The hash ends with the user's bucket, so callers need only pass buckets with new versions.
    """
    reserved_bits = MAX_BUCKET_BITS + _KEY_SERIAL_BITS + 1
    version_hash = F.shiftrightunsigned(
        F.xxhash64("user_id", "valid_from"), reserved_bits
    )
    bucket = F.pmod(F.xxhash64("user_id"), 1 << MAX_BUCKET_BITS)
    key_prefix = F.shiftleft(version_hash, MAX_BUCKET_BITS) + bucket
    base_window = Window.partitionBy("_base")
    nulls_first_window = base_window.orderBy(
        F.asc_nulls_first("user_key"), "user_id", "valid_from"
    )
    max_existing_key = F.coalesce(F.max("user_key").over(base_window), F.col("_base"))
    new_key = max_existing_key + F.row_number().over(nulls_first_window)
    return (
        versions.withColumn("_base", F.shiftleft(key_prefix, _KEY_SERIAL_BITS))
        .withColumn("user_key", F.coalesce("user_key", new_key))
        .drop("_base")
    )


def extract_tier_changes(
    events: DataFrame, after: TimestampLike = INITIAL_LOAD_TS
) -> DataFrame:
    """Extract changes to a known subscription tier from clean events later than ``after``."""
    changes = events.where("event_type = 'subscription_change'").where(
        F.col("event_ts") > after
    )
    return (
        extract_properties(changes, {"new_tier": "string"})
        .where(F.col("new_tier").isin(*SUBSCRIPTION_TIERS))
        .select("user_id", "new_tier", "event_ts", "event_id")
        .toDF("user_id", "subscription_tier", "valid_from", "event_id")
    )


def build_tier_timeline(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Return each user's tier at every timestamp it was set, including consecutive repeats.

    Timestamp ties go to the change with the highest event ID, which also overrides a stored version.
    """
    candidates = union_by_name(
        [users.select("user_id", "subscription_tier", "valid_from"), changes]
    )
    deduped = get_first_per_key(
        candidates, ["user_id", "valid_from"], [F.desc_nulls_last("event_id")]
    )
    return deduped.drop("event_id")


def apply_scd2_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply the output of :func:`extract_tier_changes` to the user dimension as SCD Type 2.

    Each new tier opens a version valid over ``[valid_from, valid_to)``. Existing versions keep
    their key, new ones inherit the previous profile, and the operation is idempotent. Changes
    before a user's first version are ignored. Changes that repeat the tier in effect are not
    stored, so a late-arriving change must be passed together with all subsequent changes.
    """
    existing_versions = users.select(
        "user_id",
        "valid_from",
        "user_key",
        F.struct(*_PROFILE_COLUMNS).alias("stored_profile"),
    )
    timeline = build_tier_timeline(users, changes).join(
        existing_versions, ["user_id", "valid_from"], "left"
    )
    is_new_tier = (
        "before IS NULL OR NOT (before.subscription_tier <=> subscription_tier)"
    )
    versions = (
        OrderedRows.of(materialize(timeline), ["user_id"], ["valid_from"])
        .carry_forward(profile=F.col("stored_profile"))
        .transform(lambda df: df.where("profile IS NOT NULL"))
        .previous("before", "subscription_tier")
        .transform(lambda df: df.where(is_new_tier))
        .following("after", "valid_from")
        .frame()
        .selectExpr(
            "*",
            "profile.*",
            "after.valid_from AS valid_to",
            "int(after IS NULL) AS is_current",
        )
    )
    return assign_user_keys(versions.select(*DIM_USERS.columns))


def with_tier_at_start(sessions: DataFrame, tier_history: DataFrame) -> DataFrame:
    """Add the ``subscription_tier`` as of each session's start; null before the first version.

    This as-of join unions sessions and tier versions into one timeline per user and forward-fills
    the tier. A range join would pair each of a user's sessions with each of their versions.
    """
    tier_versions = tier_history.selectExpr(
        "user_id",
        "valid_from AS at",
        "false AS is_session",
        "struct(subscription_tier) AS tier",
    )
    session_starts = sessions.selectExpr(
        "*", "session_start AS at", "true AS is_session"
    )
    return (
        OrderedRows.of(
            materialize(union_by_name([session_starts, tier_versions])),
            ["user_id"],
            ["at", "is_session"],
        )
        .carry_forward(in_force=F.col("tier"))
        .frame()
        .where("is_session")
        .select(*sessions.columns, "in_force.subscription_tier")
    )
