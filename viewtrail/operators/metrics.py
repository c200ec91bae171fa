"""Business metrics over the star schema.

Facts are pre-aggregated per title or campaign before joining to a dimension, so a popular title
cannot skew the join. There are no join hints: Spark broadcasts a dimension if it is small enough.
"""

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from viewtrail.functions.numbers import (
    exact_mean,
    percent,
    integer_divide,
    decimal_ratio,
    truncated_mean,
)
from viewtrail.operators.reports import get_top_rows

# Session duration buckets as (exclusive upper bound in seconds, label).
DURATION_BUCKETS = (
    (60, "01: 0-1 min"),
    (300, "02: 1-5 min"),
    (900, "03: 5-15 min"),
    (1800, "04: 15-30 min"),
    (3600, "05: 30-60 min"),
)
LONGEST_BUCKET = "06: 60+ min"

# Maps each session funnel stage to its count column.
FUNNEL_STAGES = {
    "search": "searches",
    "play": "content_plays",
    "complete": "content_completes",
    "conversion": "conversions",
}


def _count_bounces() -> Column:
    return F.count_if(F.col("is_bounce") == 1)


def _partial_mean_aggregates(col_name: str) -> list[Column]:
    """Return the sum and count needed to compute the mean of ``col_name`` at a coarser grain."""
    return [
        F.sum(col_name).alias(f"{col_name}_sum"),
        F.count(col_name).alias(f"{col_name}_count"),
    ]


def _merge_partial_means(col_name: str) -> tuple[Column, Column]:
    return F.sum(f"{col_name}_sum"), F.sum(f"{col_name}_count")


def _merge_integer_mean(col_name: str) -> Column:
    return integer_divide(*_merge_partial_means(col_name)).cast("int")


def daily_active_users(sessions: DataFrame) -> DataFrame:
    """Users, sessions and bounces per day. A session counts on the day it starts."""
    return sessions.groupBy(F.col("session_date").alias("activity_date")).agg(
        F.count_distinct("user_id").alias("dau"),
        F.count("*").alias("total_sessions"),
        _count_bounces().alias("bounce_sessions"),
        percent(_count_bounces(), F.count("*")).alias("bounce_rate_pct"),
    )


def session_duration_distribution(sessions: DataFrame) -> DataFrame:
    """Compute the session count, mean duration and distinct users per duration bucket."""
    bucket_cases = [
        F.when(F.col("duration_seconds") < limit, label)
        for limit, label in DURATION_BUCKETS
    ]
    return sessions.groupBy(
        F.coalesce(*bucket_cases, F.lit(LONGEST_BUCKET)).alias("duration_bucket")
    ).agg(
        F.count("*").alias("session_count"),
        truncated_mean("duration_seconds").alias("avg_duration_in_bucket"),
        F.count_distinct("user_id").alias("unique_users"),
    )


def funnel_conversion(sessions: DataFrame) -> DataFrame:
    """Compute the count and percentage of sessions reaching each stage. Stages are independent."""
    total = F.count("*")
    stage_counts = {
        stage: F.count_if(F.col(col_name) > 0)
        for stage, col_name in FUNNEL_STAGES.items()
    }
    return sessions.agg(
        total.alias("total_sessions"),
        *(
            count.alias(f"sessions_with_{stage}")
            for stage, count in stage_counts.items()
        ),
        *(
            percent(count, total).alias(f"{stage}_rate_pct")
            for stage, count in stage_counts.items()
        ),
    )


def session_overview(sessions: DataFrame) -> DataFrame:
    """Summarize sessions in one row: count, bounces, mean duration and mean event count."""
    return sessions.agg(
        F.count("*").alias("total_sessions"),
        _count_bounces().alias("bounce_sessions"),
        percent(_count_bounces(), F.count("*"), 4, 1).alias("bounce_rate_pct"),
        exact_mean("duration_seconds").alias("avg_duration_sec"),
        exact_mean("event_count").alias("avg_events"),
    )


def device_engagement(sessions: DataFrame) -> DataFrame:
    """Compute the session count, mean duration and bounce rate per device type."""
    return sessions.groupBy("device_type").agg(
        F.count("*").alias("sessions"),
        truncated_mean("duration_seconds").alias("avg_duration_sec"),
        percent(_count_bounces(), F.count("*")).alias("bounce_pct"),
    )


def user_engagement_by_archetype(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Compute session metrics per archetype and tier, using each user's current version."""
    group_cols = ("behavioral_archetype", "subscription_tier")
    current_users = users.where("is_current = 1").select("user_id", *group_cols)
    measures = ("duration_seconds", "event_count", "content_plays", "is_bounce")
    user_totals = sessions.groupBy("user_id").agg(
        F.count("*").alias("sessions"),
        *(agg for name in measures for agg in _partial_mean_aggregates(name)),
    )
    return (
        user_totals.join(current_users, "user_id")
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("users"),
            F.sum("sessions").alias("total_sessions"),
            _merge_integer_mean("duration_seconds").alias("avg_session_duration_sec"),
            decimal_ratio(*_merge_partial_means("event_count")).alias(
                "avg_events_per_session"
            ),
            decimal_ratio(*_merge_partial_means("content_plays"), 18, 2).alias(
                "avg_content_plays"
            ),
            percent(*_merge_partial_means("is_bounce")).alias("bounce_rate_pct"),
        )
    )


def daily_engagement_by_tier(sessions: DataFrame) -> DataFrame:
    """Aggregate sessions, users, plays and duration per day and subscription tier.

    ``sessions`` must include a ``subscription_tier`` column.
    """
    return sessions.groupBy("session_date", "subscription_tier").agg(
        F.count("*").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.sum("content_plays").alias("content_plays"),
        F.sum("duration_seconds").alias("total_duration_seconds"),
    )


def time_of_day_engagement(sessions: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate sessions by start weekday and UTC hour, for dates present in the calendar."""
    dates_df = calendar.selectExpr(
        "calendar_date AS session_date", "day_of_week_num", "is_weekend"
    )
    return (
        sessions.join(dates_df, "session_date")
        .groupBy("day_of_week_num", "session_hour", "is_weekend")
        .agg(
            F.count("*").alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            F.sum("content_plays").alias("content_plays"),
            truncated_mean("duration_seconds").alias("avg_duration_sec"),
        )
    )


def retention_cohorts(sessions: DataFrame) -> DataFrame:
    """Compute daily retention for user cohorts defined by first session date."""
    cohort_date = F.min("session_date").over(Window.partitionBy("user_id"))
    day_offset = F.datediff("session_date", "cohort_date")
    # Every user is active on day 0, so the maximum active user count is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_date"))
    return (
        sessions.select("user_id", "session_date")
        .distinct()
        .withColumn("cohort_date", cohort_date)
        .groupBy("cohort_date", day_offset.alias("day_offset"))
        .agg(F.count("*").alias("active_users"))
        .withColumn("cohort_users", cohort_size)
        .withColumn("retention_pct", percent("active_users", "cohort_users"))
    )


def rolling_active_users(sessions: DataFrame, days: int = 7) -> DataFrame:
    """Count sessions and exact distinct users over the trailing ``days``, for each active date.

    Each active date starts an interval that ends ``days`` later or on the user's next active
    date, whichever is first. A user's intervals never overlap, so no distinct count is needed.
    """
    session_date = F.col("session_date")
    next_active_date = F.lead(session_date).over(
        Window.partitionBy("user_id").orderBy(session_date)
    )
    intervals_df = (
        sessions.groupBy("user_id", "session_date")
        .agg(F.count("*").alias("sessions"))
        .withColumn(
            "days_counted",
            F.least(F.datediff(next_active_date, session_date), F.lit(days)),
        )
        .groupBy("session_date", "days_counted")
        .agg(F.count("*").alias("users"), F.sum("sessions").alias("sessions"))
    )
    users_in_interval = F.when(F.col("age") < F.col("days_counted"), F.col("users"))
    return (
        intervals_df.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy(F.date_add(session_date, "age").alias("activity_date"))
        .agg(
            F.sum("sessions").alias(f"sessions_{days}d"),
            F.sum(users_in_interval).alias(f"active_users_{days}d"),
            F.min("age").alias("idle_days"),
        )
        .where("idle_days = 0")
        .drop("idle_days")
    )


def _group_title_totals(
    engagement: DataFrame, content: DataFrame, *group_cols: str
) -> GroupedData:
    title_totals = engagement.groupBy("content_id").agg(
        F.count("*").alias("interactions"),
        F.sum("is_completed").alias("completes"),
        F.sum("is_abandoned").alias("abandons"),
        *_partial_mean_aggregates("completion_rate"),
        *_partial_mean_aggregates("watch_duration_seconds"),
    )
    return title_totals.join(content, "content_id").groupBy(*group_cols)


def content_completion(engagement: DataFrame, content: DataFrame) -> DataFrame:
    """Compute completion and watch time per genre and content tier, for titles in ``content``."""
    return _group_title_totals(engagement, content, "genre", "content_tier").agg(
        F.sum("interactions").alias("total_interactions"),
        F.sum("completes").alias("completed"),
        F.sum("abandons").alias("abandoned"),
        F.expr("sum(interactions - completes - abandons)").alias("plays_only"),
        decimal_ratio(*_merge_partial_means("completion_rate"), 5, 2).alias(
            "avg_completion_rate"
        ),
        _merge_integer_mean("watch_duration_seconds").alias("avg_watch_duration_sec"),
    )


def genre_completion(
    engagement: DataFrame, content: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top ``n`` genres ranked by mean completion rate."""
    genre_stats = _group_title_totals(engagement, content, "genre").agg(
        *(
            F.sum(name).alias(name)
            for name in ("interactions", "completes", "abandons")
        ),
        decimal_ratio(*_merge_partial_means("completion_rate"), 5, 2).alias(
            "avg_completion_rate"
        ),
    )
    order_by = [F.desc_nulls_last("avg_completion_rate"), F.asc_nulls_last("genre")]
    return get_top_rows(genre_stats, order_by, n, "genre_rank")


def _group_campaign_totals(
    attribution: DataFrame, campaigns: DataFrame, *group_cols: str
) -> GroupedData:
    campaign_totals = attribution.groupBy("campaign_id").agg(
        F.count("*").alias("impressions"),
        F.count("click_event_id").alias("clicks"),
        F.count("conversion_event_id").alias("conversions"),
        F.sum("conversion_value").alias("revenue"),
        *_partial_mean_aggregates("time_to_click_seconds"),
        *_partial_mean_aggregates("time_to_conversion_seconds"),
    )
    return campaign_totals.join(campaigns, "campaign_id").groupBy(*group_cols)


def _ad_funnel_aggregates() -> list[Column]:
    impressions = F.sum("impressions")
    clicks = F.sum("clicks")
    conversions = F.sum("conversions")
    return [
        impressions.alias("impressions"),
        clicks.alias("clicks"),
        conversions.alias("conversions"),
        percent(clicks, impressions).alias("click_through_rate_pct"),
        percent(conversions, clicks).alias("conversion_rate_pct"),
        F.sum("revenue").cast("decimal(18,2)").alias("total_conversion_value"),
    ]


def campaign_attribution(attribution: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Compute funnel metrics, revenue and mean latencies per campaign found in ``campaigns``."""
    group_cols = ("campaign_id", "advertiser_name", "campaign_type", "budget_tier")
    return _group_campaign_totals(attribution, campaigns, *group_cols).agg(
        *_ad_funnel_aggregates(),
        _merge_integer_mean("time_to_click_seconds").alias("avg_time_to_click_sec"),
        _merge_integer_mean("time_to_conversion_seconds").alias("avg_time_to_conv_sec"),
    )


def campaign_type_performance(
    attribution: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Compute funnel metrics and revenue per campaign type, sorted by descending revenue."""
    metrics_df = _group_campaign_totals(attribution, campaigns, "campaign_type").agg(
        *_ad_funnel_aggregates()
    )
    return metrics_df.orderBy(F.desc("total_conversion_value"), "campaign_type")


def attribution_funnel(attribution: DataFrame) -> DataFrame:
    """Return one row with attribution counts per funnel stage and the mean time between stages."""
    event_id_cols = ("impression_event_id", "click_event_id", "conversion_event_id")
    return attribution.agg(
        F.count("*").alias("impressions"),
        F.count("click_event_id").alias("impressions_with_click"),
        F.count("conversion_event_id").alias("clicks_with_conversion"),
        F.expr(f"count({', '.join(event_id_cols)})").alias("full_chains"),
        F.avg("time_to_click_seconds").alias("avg_time_to_click_sec"),
        F.avg("time_to_conversion_seconds").alias("avg_time_to_conversion_sec"),
    )
