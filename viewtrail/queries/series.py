"""Time series and anomaly detection queries for prices and event volume."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtrail.functions.clock import HOUR, WEEK
from viewtrail.operators import anomalies, seasons, timeseries
from viewtrail.operators.filters import filter_between, filter_recent
from viewtrail.operators.profiling import (
    compute_table_stats,
    compute_value_distribution,
)
from viewtrail.sources.inputs import read_bronze, read_input

_WEEKLY_COLUMN_RENAMES = {"bucket_start": "week_start", "average": "avg_close"}


def _read_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "ticker_prices")


def _average_close(prices: DataFrame, step: timedelta) -> DataFrame:
    return timeseries.compute_bucketed_average(
        prices, "price_date", "close_price", step, ["ticker"]
    )


def _weekly_close(prices: DataFrame) -> DataFrame:
    series = timeseries.make_series(
        prices, "price_date", "close_price", WEEK, ["ticker"], 0.0
    )
    return series.withColumnsRenamed(_WEEKLY_COLUMN_RENAMES)


def _detect_seasonal_anomalies(prices: DataFrame) -> DataFrame:
    series = _weekly_close(prices)
    was_traded = F.col("row_count") > 0
    scored = seasons.detect_seasonal_anomalies(
        series, "avg_close", ["ticker"], measured=was_traded
    )
    return scored.drop("position")


def price_table_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, approximate ticker count, average close, max high and min low."""
    measures = ["close_price", "high_price", "low_price"]
    return compute_table_stats(
        _read_prices(spark, data_dir), "ticker", measures
    ).selectExpr(
        "total_rows",
        "distinct_keys AS distinct_tickers",
        "avg_close_price AS avg_close",
        "max_high_price AS max_high",
        "min_low_price AS min_low",
    )


def ticker_row_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's row count and percentage of the price table."""
    distribution = compute_value_distribution(_read_prices(spark, data_dir), ["ticker"])
    return distribution.selectExpr("column_value AS ticker", "row_count", "pct")


def recently_traded_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ticker in the ten days up to the table's latest date."""
    prices = _read_prices(spark, data_dir)
    latest_date = prices.agg(F.max("price_date")).scalar()
    recent_prices = filter_recent(prices, "price_date", timedelta(days=10), latest_date)
    return recent_prices.groupBy("ticker").agg(F.count("*").alias("row_count"))


def widest_price_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ticker's ten days with the widest high-low range."""
    ranked = timeseries.get_top_ranges(
        _read_prices(spark, data_dir),
        "price_date",
        "high_price",
        "low_price",
        ["ticker"],
    )
    return ranked.withColumnRenamed("range", "daily_range")


def bucketed_price_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's average close in 30-day buckets."""
    averages = _average_close(_read_prices(spark, data_dir), timedelta(days=30))
    return averages.withColumnRenamed("average", "avg_close")


def price_period_average(
    spark: SparkSession,
    data_dir: str,
    start_ts: datetime = datetime(2025, 7, 1, tzinfo=UTC),
    end_ts: datetime = datetime(2026, 5, 28, tzinfo=UTC),
) -> DataFrame:
    """Compute each ticker's weekly average close from ``start_ts`` to ``end_ts``, inclusive."""
    period_prices = filter_between(
        _read_prices(spark, data_dir), "price_date", start_ts, end_ts
    )
    return _average_close(period_prices, WEEK).withColumnsRenamed(
        _WEEKLY_COLUMN_RENAMES
    )


def top_tickers_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average close in 90-day buckets for the five tickers with the most rows."""
    prices = _read_prices(spark, data_dir)
    series = timeseries.build_top_keys_series(
        prices, "ticker", "price_date", "close_price"
    )
    return series.selectExpr("ticker", "bucket_start", "average AS avg_close")


def weekly_price_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each ticker's weekly average close over its date range, filling gaps with 0."""
    return _weekly_close(_read_prices(spark, data_dir)).drop("position")


def price_series_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the zero-filled weekly series for anomalies against each ticker's linear trend."""
    series = _weekly_close(_read_prices(spark, data_dir))
    return anomalies.detect_series_anomalies(series, "avg_close", ["ticker"]).drop(
        "position", "row_count"
    )


def auto_seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each ticker's weekly series into seasonality, trend and residual; flag outliers."""
    return _detect_seasonal_anomalies(_read_prices(spark, data_dir))


def commodity_seasonal_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect seasonal anomalies in commodities, with periods from two weeks to several years."""
    return _detect_seasonal_anomalies(read_input(spark, data_dir, "commodity_prices"))


def event_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score hourly event volume for anomalies against its trend and daily seasonality."""
    hourly_volume = timeseries.build_volume_series(read_bronze(spark, data_dir), HOUR)
    scored = anomalies.detect_series_anomalies(hourly_volume, "event_count", period=24)
    return scored.withColumn("baseline", F.round("baseline", 4)).drop("position")
