"""Registration of the star schema and its governed metric views for SQL users."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from viewtrail import star
from viewtrail.operators import audits, metrics
from viewtrail.operators.audits import Tables
from viewtrail.operators.reports import union_with_labels
from viewtrail.sources.store import Store


class MetricView(NamedTuple):
    """A metric function, its input tables (fact table first) and the column counting fact rows."""

    metric: Callable[..., DataFrame]
    inputs: tuple[str, ...]
    counting_column: str


METRIC_VIEWS = {
    "vw_daily_active_users": MetricView(
        metrics.daily_active_users, ("fact_sessions",), "total_sessions"
    ),
    "vw_session_duration_distribution": MetricView(
        metrics.session_duration_distribution, ("fact_sessions",), "session_count"
    ),
    "vw_funnel_conversion": MetricView(
        metrics.funnel_conversion, ("fact_sessions",), "total_sessions"
    ),
    "vw_content_completion": MetricView(
        metrics.content_completion,
        ("fact_content_engagement", "dim_content"),
        "total_interactions",
    ),
    "vw_campaign_attribution": MetricView(
        metrics.campaign_attribution,
        ("fact_ad_attribution", "dim_campaign"),
        "impressions",
    ),
    "vw_user_engagement_by_archetype": MetricView(
        metrics.user_engagement_by_archetype,
        ("fact_sessions", "dim_users"),
        "total_sessions",
    ),
}


def register_views(tables: Tables) -> None:
    """Create or replace the six metric views as temporary views in the Spark session."""
    for name, view in METRIC_VIEWS.items():
        view.metric(*(tables[table] for table in view.inputs)).createOrReplaceTempView(
            name
        )


def reconcile_views(spark: SparkSession, tables: Tables) -> DataFrame:
    """Reconcile each registered view against the row count of its fact table."""
    results = {
        name: audits.reconcile_view(
            spark.table(name), counting_column, tables[inputs[0]]
        )
        for name, (_, inputs, counting_column) in METRIC_VIEWS.items()
    }
    return union_with_labels("view_name", results)


def register_star_schema(store: Store, database: str) -> None:
    """Register the stored star schema tables in a catalog database, or refresh them after a load.

    The tables are external, so dropping them leaves the data files in the store.
    """
    spark = store.spark
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for table in star.STAR_TABLES:
        qualified_name = f"{database}.{table.name}"
        bucket_cols = (
            {star.USER_BUCKET_COLUMN: "int"}
            if star.USER_BUCKET_COLUMN in table.partition_by
            else {}
        )
        schema_ddl = ", ".join(
            f"{column} {dtype}"
            for column, dtype in (table.columns | bucket_cols).items()
        )
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({schema_ddl}) "
            f"USING parquet {partition_clause} LOCATION :path",
            {"name": qualified_name, "path": store.location(table.name)},
        )
        if table.partition_by:
            spark.sql(
                "REPAIR TABLE IDENTIFIER(:name) SYNC PARTITIONS",
                {"name": qualified_name},
            )
        spark.catalog.refreshTable(qualified_name)
