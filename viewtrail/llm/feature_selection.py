"""Distributed selection of the hashed features that discriminate between grades.

Each feature is scaled by its log-count ratio between grades, so the few informative words are
regularized less than the many noisy ones (Wang and Manning, "Baselines and bigrams", 2012).
Most features are uninformative and are filtered out on the executors.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MIN_SCALE = 0.3
# About 1 in 600 features that are independent of the grade reach this G statistic by chance.
_G_TEST_THRESHOLD = 10.0
_FIXED_POINT_SCALE = 1 << 20


def compute_feature_scales(
    feature_values: DataFrame, grade_counts: Mapping[float, int], min_ratio: float
) -> DataFrame:
    """Return the ``scale`` of each ``feature`` that separates some grade from the higher grades.

    ``feature_values`` has ``grade``, ``feature`` and ``value`` for each feature of each example.
    ``grade_counts`` is the number of examples per grade, for at least two grades. A feature is
    dropped unless it is at least ``min_ratio`` times as frequent on one side of such a split.
    """
    log_ratios = []
    for grade in sorted(grade_counts)[:-1]:
        n_higher = sum(count for other, count in grade_counts.items() if other > grade)
        totals = _fixed_point_sum(F.col("grade") == grade), _fixed_point_sum(
            F.col("grade") > grade
        )
        log_ratios.append(
            _discounted_log_ratio(totals, (grade_counts[grade], n_higher), min_ratio)
        )
    scales = feature_values.groupBy("feature").agg(
        F.array_max(F.array(log_ratios)).alias("scale")
    )
    return scales.where(F.col("scale") >= _MIN_SCALE)


def _fixed_point_sum(condition: Column) -> Column:
    """Sum ``value`` over matching rows in fixed point, so the result is order-independent."""
    scaled_value = (F.col("value") * _FIXED_POINT_SCALE).cast("long")
    return F.sum(F.when(condition, scaled_value).otherwise(0)) / _FIXED_POINT_SCALE


def _discounted_log_ratio(
    totals: tuple[Column, Column], counts: tuple[int, int], min_ratio: float
) -> Column:
    """Return the absolute log ratio of two group means, discounted when the G statistic is low."""
    means = [total / count for total, count in zip(totals, counts)]
    pooled_mean = sum(totals) / sum(counts)
    g_stat = 2 * sum(
        F.when(total > 0, total * F.log(F.try_divide(mean, pooled_mean))).otherwise(0)
        for total, mean in zip(totals, means)
    )
    log_lower, log_higher = (F.log(mean + 1 / min(counts)) for mean in means)
    log_ratio = F.abs(log_lower - log_higher)
    return F.when(
        log_ratio >= math.log(min_ratio),
        log_ratio * (g_stat / (g_stat + _G_TEST_THRESHOLD)) ** 2,
    )
