"""Table definitions for the star schema: four dimension tables and three fact tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Partition column holding the low bits of the user ID hash, up to MAX_BUCKET_BITS bits.
USER_BUCKET_COLUMN = "user_bucket"
MAX_BUCKET_BITS = 12


@dataclass(frozen=True, eq=False)
class StarTable:
    """Schema of a warehouse table: column names, SQL types and non-nullable columns."""

    name: str
    columns: Mapping[str, str]
    id_column: str
    required: tuple[str, ...]
    partition_by: tuple[str, ...] = ()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the schema's columns in order. Values that fail the cast become null."""
        return df.selectExpr(
            *(
                f"TRY_CAST({name} AS {dtype}) AS {name}"
                for name, dtype in self.columns.items()
            )
        )


DIM_USERS = StarTable(
    "dim_users",
    {
        "user_key": "bigint",
        "user_id": "string",
        "subscription_tier": "string",
        "device_type": "string",
        "app_version": "string",
        "behavioral_archetype": "string",
        "churn_risk_score": "decimal(5,2)",
        "is_current": "int",
        "valid_from": "timestamp",
        "valid_to": "timestamp",
    },
    id_column="user_key",
    required=("user_id", "valid_from"),
    partition_by=(USER_BUCKET_COLUMN,),
)

DIM_CONTENT = StarTable(
    "dim_content",
    {
        "content_id": "string",
        "title": "string",
        "genre": "string",
        "content_tier": "string",
        "duration_seconds": "int",
        "release_year": "int",
    },
    id_column="content_id",
    required=("content_id",),
)

DIM_CAMPAIGN = StarTable(
    "dim_campaign",
    {
        "campaign_id": "string",
        "advertiser_id": "string",
        "advertiser_name": "string",
        "campaign_type": "string",
        "budget_tier": "string",
        "target_genres": "string",
    },
    id_column="campaign_id",
    required=("campaign_id",),
)

DIM_DATE = StarTable(
    "dim_date",
    {
        "date_key": "int",
        "calendar_date": "date",
        "day_of_week": "string",
        "day_of_week_num": "int",
        "is_weekend": "int",
        "week_number": "int",
        "month_name": "string",
        "year_num": "int",
    },
    id_column="date_key",
    required=("date_key",),
)

FACT_SESSIONS = StarTable(
    "fact_sessions",
    {
        "session_id": "string",
        "user_id": "string",
        "device_type": "string",
        "app_version": "string",
        "session_start": "timestamp",
        "session_end": "timestamp",
        "duration_seconds": "int",
        "event_count": "int",
        "content_plays": "int",
        "content_completes": "int",
        "content_abandons": "int",
        "searches": "int",
        "ad_impressions": "int",
        "ad_clicks": "int",
        "conversions": "int",
        "session_date": "date",
        "session_hour": "int",
        "is_bounce": "int",
    },
    id_column="session_id",
    required=("session_id",),
    partition_by=("session_date", USER_BUCKET_COLUMN),
)

FACT_CONTENT_ENGAGEMENT = StarTable(
    "fact_content_engagement",
    {
        "engagement_id": "string",
        "user_id": "string",
        "session_id": "string",
        "content_id": "string",
        "event_type": "string",
        "play_timestamp": "timestamp",
        "watch_duration_seconds": "int",
        "content_duration_seconds": "int",
        "completion_rate": "decimal(5,2)",
        "is_completed": "int",
        "is_abandoned": "int",
        "content_quality": "string",
        "engagement_date": "date",
    },
    id_column="engagement_id",
    required=("engagement_id",),
    partition_by=("engagement_date", USER_BUCKET_COLUMN),
)

FACT_AD_ATTRIBUTION = StarTable(
    "fact_ad_attribution",
    {
        "attribution_id": "string",
        "user_id": "string",
        "session_id": "string",
        "campaign_id": "string",
        "advertiser_id": "string",
        "impression_event_id": "string",
        "click_event_id": "string",
        "conversion_event_id": "string",
        "impression_timestamp": "timestamp",
        "click_timestamp": "timestamp",
        "conversion_timestamp": "timestamp",
        "time_to_click_seconds": "int",
        "time_to_conversion_seconds": "int",
        "conversion_value": "decimal(10,2)",
        "attribution_date": "date",
    },
    id_column="attribution_id",
    required=("attribution_id",),
    partition_by=("attribution_date", USER_BUCKET_COLUMN),
)

FACTS = (FACT_SESSIONS, FACT_CONTENT_ENGAGEMENT, FACT_AD_ATTRIBUTION)
DIMENSIONS = (DIM_USERS, DIM_CONTENT, DIM_CAMPAIGN, DIM_DATE)
STAR_TABLES = FACTS + DIMENSIONS
