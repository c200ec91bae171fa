"""Anomaly detection for evenly spaced series: fit a baseline, then apply Tukey's fences to residuals.

A series has one row per key and ``position``. Its length depends on the time range rather than
the underlying data volume, so each series is processed with window functions in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_ANOMALY_THRESHOLD = 1.5

# A spread below this is floating-point noise.
EPSILON = 1e-9


def fit_linear_trend(value: Column, window: WindowSpec) -> Column:
    """Evaluate the window's least-squares line at each row. The slope is 0 for a single point."""
    position = F.col("position").cast("double")
    slope = F.coalesce(F.regr_slope(value, position).over(window), F.lit(0.0))
    mean_position = F.regr_avgx(value, position).over(window)
    return F.avg(value).over(window) + slope * (position - mean_position)


def score_residuals(
    series: DataFrame,
    residual_col: str,
    keys: Sequence[str],
    threshold: float = DEFAULT_ANOMALY_THRESHOLD,
) -> DataFrame:
    """Add ``score`` and ``anomaly``, which is 1 above ``threshold``, -1 below its negative, else 0.

    The score is the residual's signed distance outside the series' quartiles, divided by the
    interquartile range (IQR). If the IQR is zero, the mean absolute residual is used instead.
    """
    series_window = Window.partitionBy(*keys)
    residual = F.col(residual_col)
    q1 = F.col("_quartiles")[0]
    q3 = F.col("_quartiles")[1]
    spread = F.col("_spread")
    excess = (
        F.when(residual > q3, residual - q3)
        .when(residual < q1, residual - q1)
        .otherwise(0.0)
    )
    score = F.col("score")
    return (
        series.withColumns(
            {
                "_quartiles": F.percentile(residual, [0.25, 0.75]).over(series_window),
                "_spread": F.avg(F.abs(residual)).over(series_window),
            }
        )
        .withColumn("_spread", F.when(q3 - q1 < EPSILON, spread).otherwise(q3 - q1))
        .withColumn(
            "score",
            F.when(spread < EPSILON, 0.0).otherwise(F.round(excess / spread, 4)),
        )
        .withColumn(
            "anomaly",
            F.when(score > threshold, 1).when(score < -threshold, -1).otherwise(0),
        )
        .drop("_quartiles", "_spread")
    )


def detect_series_anomalies(
    series: DataFrame,
    value_col: str,
    keys: Sequence[str] = (),
    threshold: float = DEFAULT_ANOMALY_THRESHOLD,
    period: int | None = None,
) -> DataFrame:
    """Add ``baseline``, ``score`` and ``anomaly`` to every point.

    The baseline is the series' linear trend plus, if ``period`` is given, a seasonal component:
    the median detrended value at the same phase.
    """
    observed = F.col(value_col).cast("double")
    baseline = F.col("baseline")
    fitted_df = series.withColumn(
        "baseline", fit_linear_trend(observed, Window.partitionBy(*keys))
    )
    if period:
        phase_window = Window.partitionBy(*keys, F.pmod("position", F.lit(period)))
        seasonal = F.percentile(observed - baseline, 0.5).over(phase_window)
        fitted_df = fitted_df.withColumn("baseline", baseline + seasonal)
    residuals_df = fitted_df.withColumn("_residual", observed - baseline)
    return score_residuals(residuals_df, "_residual", keys, threshold).drop("_residual")
