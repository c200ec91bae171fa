"""Period detection and seasonal-trend decomposition for evenly spaced time series.

The decomposition is based on STL (Cleveland et al., 1990): fit the trend and seasonal components
alternately, and exclude the outliers found in the first pass from the second.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from viewtrail.operators.anomalies import (
    EPSILON,
    DEFAULT_ANOMALY_THRESHOLD,
    fit_linear_trend,
    score_residuals,
)
from viewtrail.runtime import materialize

# Minimum z-score for a period to be significant. Set high because many periods are tested.
_MIN_SIGNIFICANCE = 3.5
# Minimum number of cycles needed to distinguish seasonality from a drifting trend.
_MIN_CYCLES = 3
# Points on each side of the trend window. The period is used instead if it is longer.
_TREND_HALF_WINDOW = 13
# Points more than this many typical differences from the rolling median are excluded from the fit.
_SPIKE_STEPS = 5
# Each task sorts its points repeatedly, so size partitions to roughly fit in memory.
_POINTS_PER_TASK = 250_000


def _collect_difference_runs(
    series: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Return each series' count of first differences (``steps``) and their contiguous ``runs``.

    Differencing removes trend and drift. The differences are replaced by their centred ranks
    ``ys`` so that a spike can't dominate. Runs are sorted by position, and a run's ``gap`` is the
    number of missing positions since the previous run, or since position 0.
    """
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy("position")
    position = F.col("position")
    diff = F.col(value_col) - F.lag(value_col).over(ordered_window)
    run_cols = {
        "run": position - F.row_number().over(ordered_window),
        "gap": position - F.lag(position, default=-1).over(ordered_window) - 1,
    }
    ranks = F.sort_array(F.collect_list(F.struct("position", "y")))["y"]
    runs = F.sort_array(F.collect_list(F.struct("run", "gap", "ys")))
    return (
        series.select(*keys, "position", F.round(diff, 9).alias("step"))
        .where("step IS NOT NULL")
        .withColumns(run_cols)
        .withColumn("y", F.percent_rank().over(series_window.orderBy("step")))
        .withColumn("y", F.col("y") - F.avg("y").over(series_window))
        .groupBy(*keys, "run")
        .agg(F.sum("gap").alias("gap"), ranks.alias("ys"))
        .groupBy(*keys)
        .agg(F.sum(F.size("ys")).alias("steps"), runs.alias("runs"))
    )


def _aggregate_by_phase(
    series: DataFrame, value_col: str, keys: Sequence[str]
) -> DataFrame:
    """Aggregate the ranked differences for each candidate ``period`` and ``phase``.

    The number of (period, phase) pairs is roughly quadratic in the series length. Each pair is
    aggregated from the series' array and streamed on; a groupBy would buffer or spill them all.
    """
    period = F.col("period")

    def pad_run(run: Column) -> Column:
        """Left-pad a run with ``gap`` modulo ``period`` nulls to preserve phase alignment."""
        padding = F.array_repeat(
            F.lit(None).cast("double"), F.pmod(run["gap"], period).cast("int")
        )
        return F.concat(padding, run["ys"])

    def get_phase_values(phase: Column) -> Column:
        indices = F.sequence(phase, F.size("line") - 1, period)
        return F.array_compact(F.transform(indices, lambda i: F.col("line")[i]))

    phase_stats = {
        "n": F.size("ys").cast("bigint"),
        "total": F.aggregate("ys", F.lit(0.0), lambda acc, y: acc + y),
        "squares": F.aggregate("ys", F.lit(0.0), lambda acc, y: acc + y * y),
    }
    phases = F.transform(F.sequence(F.lit(0), period - 1), get_phase_values)
    return (
        _collect_difference_runs(series, value_col, keys)
        .withColumn("longest", F.floor((F.col("steps") + 1) / _MIN_CYCLES))
        .where("longest >= 2")
        .withColumn("period", F.explode(F.sequence(F.lit(2), "longest")))
        .withColumn("line", F.flatten(F.transform("runs", pad_run)))
        .select(*keys, "period", F.posexplode(phases).alias("phase", "ys"))
        .withColumns(phase_stats)
        .where("n > 0")
        .drop("ys")
    )


def _fit_candidate_periods(phase_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Fit two least-squares models per period: a sinusoid and one mean per phase.

    The sinusoid detects smooth seasonality in short series, and per-phase means detect any shape.
    Each fit reports its number of ``parameters`` and its ``explained`` sum of squares.
    """
    angle = F.expr("2 * pi() * phase / period")
    agg_exprs = {
        "n": "sum(n)",
        "variation": "sum(squares)",
        "by_levels": "sum(total * total / n)",
        "yc": "sum(total * c)",
        "ys": "sum(total * s)",
        "cc": "sum(n * c * c) - sum(n * c) * sum(n * c) / sum(n)",
        "ss": "sum(n * s * s) - sum(n * s) * sum(n * s) / sum(n)",
        "cs": "sum(n * c * s) - sum(n * c) * sum(n * s) / sum(n)",
    }
    determinant = F.expr("cc * ss - cs * cs")
    sinusoid_ess = (
        F.expr("ss * yc * yc - 2 * cs * yc * ys + cc * ys * ys") / determinant
    )
    fits = F.stack(
        F.lit(2),
        *(F.col("period") - 1, F.col("by_levels")),
        *(F.lit(2).cast("bigint"), F.when(determinant > EPSILON, sinusoid_ess)),
    )
    return (
        phase_stats.withColumns({"c": F.cos(angle), "s": F.sin(angle)})
        .groupBy(*keys, "period")
        .agg(*(F.expr(expr).alias(name) for name, expr in agg_exprs.items()))
        .select(
            *keys, "period", "n", "variation", fits.alias("parameters", "explained")
        )
    )


def detect_periods(series: DataFrame, value_col: str, keys: Sequence[str]) -> DataFrame:
    """Return the ``period`` of each series with significant seasonality over at least three cycles.

    Selects the significant fit with the lowest Bayesian information criterion (BIC). This rejects
    multiples of the true period, which add parameters but explain little extra variance.
    """
    n = F.col("n")
    num_params = F.col("parameters")
    explained = F.col("explained")
    rss = F.greatest(F.col("variation") - explained, F.lit(EPSILON))
    residual_dof = F.when(n > num_params + 1, n - num_params - 1)
    # Convert the F statistic to a z-score using Paulson's approximation (1942).
    f_cbrt = F.cbrt(explained / num_params / (rss / residual_dof))
    a = 2 / (9 * num_params)
    b = 2 / (9 * residual_dof)
    z_score = ((1 - b) * f_cbrt - (1 - a)) / F.sqrt(a + b * f_cbrt**2)
    bic = n * F.log(rss) + num_params * F.log(n)
    return (
        _fit_candidate_periods(_aggregate_by_phase(series, value_col, keys), keys)
        .where(z_score > _MIN_SIGNIFICANCE)
        .groupBy(*keys)
        .agg(F.min_by("period", F.struct(bic, "period")).cast("int").alias("period"))
    )


def _refit_components(
    points: DataFrame, keys: Sequence[str], robust: bool
) -> DataFrame:
    """Refit ``trend`` to the deseasonalized values, excluding spikes, then refit ``seasonal``."""
    series_window = Window.partitionBy(*keys)
    ordered_window = series_window.orderBy("position")
    phase_window = Window.partitionBy(*keys, "_phase")
    measured = F.col("_measured")
    trend = F.col("trend")
    seasonal = F.col("seasonal")
    deseasonalized = measured - seasonal
    rolling_cols = {
        "_five": F.sort_array(
            F.collect_list(deseasonalized).over(ordered_window.rowsBetween(-2, 2))
        ),
        "_step": F.abs(deseasonalized - F.lag(deseasonalized).over(ordered_window)),
    }
    deviation = F.abs(deseasonalized - F.expr("get(_five, int(size(_five) / 2))"))
    is_inlier = (
        deviation
        <= _SPIKE_STEPS * F.percentile("_step", 0.75).over(series_window) + EPSILON
    )
    trend_window = series_window.orderBy("_scaled").rangeBetween(-1000, 1000)
    estimates = [F.percentile(measured - trend, 0.5).over(phase_window), F.lit(0.0)]
    if not robust:
        estimates.insert(0, F.avg(F.col("_calm") + seasonal - trend).over(phase_window))
    return (
        points.withColumns(rolling_cols)
        .withColumn("_calm", F.when(is_inlier, deseasonalized))
        .withColumn("trend", fit_linear_trend(F.col("_calm"), trend_window))
        .withColumn(
            "seasonal",
            F.when(F.col("period") > 0, F.coalesce(*estimates)).otherwise(0.0),
        )
        .drop(*rolling_cols, "_calm")
    )


def detect_seasonal_anomalies(
    series: DataFrame,
    value_col: str,
    keys: Sequence[str],
    threshold: float = DEFAULT_ANOMALY_THRESHOLD,
    measured: Column | bool = True,
) -> DataFrame:
    """Decompose each series into ``trend``, ``seasonal`` and ``remainder``; score the remainder.

    ``period`` is the seasonal period, or 0 for a non-seasonal series. The trend is a local linear
    fit, and the seasonal component is the mean detrended value at each phase. Spikes and imputed
    points (where ``measured`` is false) are scored as usual but excluded from both fits.
    """
    if not keys:
        raise ValueError(
            "seasons are detected per key; give a single series a constant key"
        )
    points = series.withColumn(
        "_measured", F.when(F.lit(measured), F.col(value_col).cast("double"))
    )
    # Fitting is CPU-intensive, so use more partitions than Spark would choose from the data size.
    parallelism = series.sparkSession.sparkContext.defaultParallelism
    points = materialize(points)
    points = points.repartition(
        max(2 * parallelism, points.count() // _POINTS_PER_TASK), *keys
    )
    initial_cols = {
        # Window frame bounds are constant, so rescale positions to vary the width per series.
        "_scaled": F.floor(
            F.col("position") * 1000 / F.greatest("period", F.lit(_TREND_HALF_WINDOW))
        ),
        "_phase": F.pmod("position", "period"),
        "period": F.coalesce("period", F.lit(0)),
        "seasonal": F.lit(0.0),
    }
    periods = detect_periods(points, "_measured", keys)
    components = points.join(periods, list(keys), "left").withColumns(initial_cols)
    components = _refit_components(
        _refit_components(components, keys, robust=True), keys, robust=False
    )
    series_mean = F.avg("_measured").over(Window.partitionBy(*keys))
    components = (
        components.withColumn("trend", F.coalesce("trend", series_mean, F.lit(0.0)))
        .withColumn("remainder", F.col(value_col) - F.col("trend") - F.col("seasonal"))
        .select(*series.columns, "period", "trend", "seasonal", "remainder")
    )
    return score_residuals(components, "remainder", keys, threshold)
