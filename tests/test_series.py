"""Test time series resampling, anomaly detection and exact quartiles."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise

import pytest

from tests.comparison import get_single_row, collect_sorted_rows, values
from tests.samples import timestamp_at, frame, write_tables
from tests.shuffles import traffic
from viewtrail.operators import anomalies, profiling, seasons, timeseries
from viewtrail.queries.series import auto_seasonal_anomalies

SCHEMA = "key string, position bigint, value double"


def create_series_df(spark, **series_by_key: list[float]):
    rows = (
        (key, position, value)
        for key, points in series_by_key.items()
        for position, value in enumerate(points)
    )
    return frame(spark, SCHEMA, *rows)


def test_make_series_fills_gaps_and_skips_non_finite_values(spark):
    points = [(0, 2.0), (1, 4.0), (1, math.nan), (14, 9.0), (30, math.inf)]
    df = frame(
        spark,
        "ts timestamp, v double",
        *((timestamp_at(86_400 * day), value) for day, value in points),
    )
    assert values(timeseries.make_series(df, "ts", "v"), "average", "position") == [
        3,
        0,
        9,
    ]


def test_buckets_align_to_given_origin(spark):
    df = frame(
        spark,
        "ts timestamp, v double",
        (timestamp_at(-1), 1.0),
        (timestamp_at(0), 2.0),
        (timestamp_at(9), 4.0),
    )
    averages_df = timeseries.compute_bucketed_average(
        df, "ts", "v", timedelta(days=30), origin=timestamp_at(0)
    )
    assert values(averages_df, "average") == [1, 3]


def test_flags_only_spike_and_dip_as_anomalies(spark):
    noisy_trend = [100 + n + (-1) ** n for n in range(40)]
    noisy_trend[10], noisy_trend[30] = 150, 90
    series_df = create_series_df(
        spark, constant=[0.1] * 30, line=range(0, 90, 3), lone=[5], wiggle=noisy_trend
    )
    anomalies_df = anomalies.detect_series_anomalies(series_df, "value", ["key"]).where(
        "anomaly <> 0"
    )
    assert collect_sorted_rows(anomalies_df.select("key", "position", "anomaly")) == [
        ("wiggle", 10, 1),
        ("wiggle", 30, -1),
    ]


def test_flags_only_missing_peak_when_period_is_known(spark):
    periodic_values = [50 * (n % 8 == 0 and n != 40) + n % 3 for n in range(96)]
    scored_df = anomalies.detect_series_anomalies(
        create_series_df(spark, one=periodic_values), "value", period=8
    )
    assert collect_sorted_rows(
        scored_df.where("anomaly <> 0").select("position", "anomaly")
    ) == [(40, -1)]


@pytest.fixture(scope="module")
def decomposed(spark):
    rng = random.Random(11)

    def make_noisy_series(seasonal_fn) -> list[float]:
        return [100 + 0.3 * n + seasonal_fn(n) + rng.uniform(-1, 1) for n in range(180)]

    def make_sine_series(period: int) -> list[float]:
        return make_noisy_series(lambda n: 20 * math.sin(2 * math.pi * n / period))

    # Inject a value that is within the series' overall range but anomalous for its seasonal phase.
    quarterly = make_sine_series(13)
    quarterly[75] += 25
    random_walk = [100.0]
    for _ in range(179):
        random_walk.append(random_walk[-1] + rng.gauss(0, 1))
    series_df = create_series_df(
        spark,
        quarterly=quarterly,
        yearly=make_sine_series(52),
        payday=make_noisy_series(lambda n: 30 * (n % 4 == 0)),
        alternating=[n % 2 for n in range(30)],
        walk=random_walk,
        constant=[3.3] * 60,
        short=[1, 9],
    )
    return seasons.detect_seasonal_anomalies(series_df, "value", ["key"]).toPandas()


def test_detects_period_per_series_or_zero_if_non_seasonal(decomposed):
    assert decomposed.groupby("key").period.max().to_dict() == {
        "quarterly": 13,
        "yearly": 52,
        "payday": 4,
        "alternating": 2,
        "walk": 0,
        "constant": 0,
        "short": 0,
    }


def test_flags_seasonal_outlier_but_not_seasonal_peaks(decomposed):
    anomalies_pdf = decomposed.query("anomaly != 0 and key != 'walk'")
    assert anomalies_pdf[["key", "position", "anomaly"]].values.tolist() == [
        ["quarterly", 75, 1]
    ]


def test_quartiles_are_exact_when_measure_is_split_into_chunks(awkward_spark):
    rng = random.Random(4)
    amounts = sorted(rng.randrange(-300, 300) for _ in range(1001))
    amounts_df = frame(
        awkward_spark, "amount int", (None,), *((amount,) for amount in amounts)
    )
    summary = get_single_row(
        profiling.summarize_distributions(
            profiling.compute_histogram(amounts_df, {"m": "amount"})
        )
    )
    assert summary["value_count"] == 1001
    assert [summary[f"p{percentile}"] for percentile in (25, 50, 75)] == amounts[
        250:751:250
    ]


def test_detects_periods_longer_than_one_year(spark, tmp_path):
    def make_price_row(period: int, week: int) -> dict:
        close_price = 100 + 0.1 * week + 20 * math.sin(2 * math.pi * week / period)
        return {
            "ticker": str(period),
            "price_date": timestamp_at(week * 604_800),
            "close_price": close_price,
        }

    prices = [
        make_price_row(period, week) for period in (60, 78, 104) for week in range(520)
    ]
    scored_df = auto_seasonal_anomalies(
        spark, write_tables(tmp_path, {"ticker_prices": prices})
    )
    assert dict(collect_sorted_rows(scored_df.select("ticker", "period"))) == {
        "60": 60,
        "78": 78,
        "104": 104,
    }


def test_phase_aggregation_handles_gaps_and_negative_positions(spark):
    rng = random.Random(6)
    positions = [*range(-17, 9), *range(12, 30), *range(1_000_003, 1_000_020)]
    points = [(p, None if rng.random() < 0.1 else rng.random()) for p in positions]
    diffs = {
        p: curr - prev
        for (_, prev), (p, curr) in pairwise(points)
        if None not in (prev, curr)
    }
    ranks = {
        p: n / (len(diffs) - 1) - 0.5
        for n, p in enumerate(sorted(diffs, key=diffs.get))
    }
    expected = defaultdict(list)
    for period in range(2, (len(diffs) + 1) // 3 + 1):
        for position, rank in ranks.items():
            expected[period, position % period].append(rank)
    series_df = frame(spark, SCHEMA, *(("one", *point) for point in points))
    actual_rows = seasons._aggregate_by_phase(series_df, "value", ["key"]).collect()
    assert sorted((row.period, row.phase) for row in actual_rows) == sorted(expected)
    for row in actual_rows:
        phase_ranks = expected[row.period, row.phase]
        expected_stats = (
            len(phase_ranks),
            sum(phase_ranks),
            sum(rank * rank for rank in phase_ranks),
        )
        assert (row.n, row.total, row.squares) == pytest.approx(expected_stats)


def test_spill_and_shuffle_bytes_scale_linearly_with_series_length(spark):
    low_memory_spark = spark.newSession()
    # Force hash aggregates to spill after 2,000 rows, as if they had run out of memory.
    low_memory_spark.conf.set(
        "spark.sql.TungstenAggregate.testFallbackStartsAt", "0, 2000"
    )

    def measure_io_bytes(length: int) -> int:
        series_df = create_series_df(
            low_memory_spark, one=[n % 7 for n in range(length)]
        ).repartition("key")
        with traffic(low_memory_spark) as io_metrics:
            seasons._aggregate_by_phase(series_df, "value", ["key"]).toArrow()
        return io_metrics.spilled_bytes + io_metrics.shuffled_bytes

    assert measure_io_bytes(600) < 5 * measure_io_bytes(150)
