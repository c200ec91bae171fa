"""Tests for column expressions: timestamps, exact ratios, token matching and JSON values."""

import math
import random
from datetime import UTC, date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.comparison import get_single_row, collect_sorted_rows
from tests.samples import frame
from viewtrail.functions import clock, numbers
from viewtrail.functions.json_values import (
    parse_json_map,
    parse_json_fields,
    cast_json_value,
)
from viewtrail.functions.text import has_token


def assert_expression_results(spark, expression, cases: dict) -> None:
    """Assert that the expression maps each key of ``cases``, as column ``text``, to its value."""
    input_df = frame(spark, "text string", *((text,) for text in cases))
    assert (
        dict(collect_sorted_rows(input_df.select("text", expression.alias("result"))))
        == cases
    )


def test_parses_only_complete_valid_iso_timestamps(awkward_spark):
    noon = datetime(2026, 7, 1, 12)
    # Synthetic malformed timestamps.
    invalid_inputs = [
        *(None, "", "2026", "10:00:00", "1783245600000", "2026-07-01 12:00:00Z"),
        *("2026-07-01T12:00:00", "2026-07-01T12:00:00z", "2026-07-01T12:00:00+0530"),
        *(
            "2026-07-01T12:00:00Z\n",
            " 2026-07-01T12:00:00Z",
            "2026-07-01T12:00:00.1234567Z",
        ),
        *("2026-02-29T12:00:00Z", "2026-07-01T24:00:00Z", "2026-07-01T12:00:60Z"),
        *("0000-01-01T00:00:00Z", "2026-07-01T12:00:00+05:60", "٢٠٢٦-07-01T12:00:00Z"),
    ]
    valid_cases = {
        "2026-07-01T12:00:00Z": noon,
        "2026-07-01T17:30:00+05:30": noon,
        "2026-07-01T08:00:00.5-04:00": noon.replace(microsecond=500_000),
        "2026-07-01T12:00:00.123456+00:00": noon.replace(microsecond=123_456),
    }
    assert_expression_results(
        awkward_spark,
        clock.parse_iso_timestamp("text"),
        dict.fromkeys(invalid_inputs) | valid_cases,
    )


def test_dates_and_buckets_use_utc_and_support_pre_epoch_timestamps(awkward_spark):
    ts = F.lit(datetime(1969, 12, 31, 0, 59, 59, 999_999, tzinfo=UTC))
    result_df = awkward_spark.range(1).select(
        clock.utc_date(ts).alias("date"),
        clock.utc_hour(ts).alias("hour"),
        clock.format_utc_minute(ts).alias("label"),
        clock.bucket_start(ts, clock.WEEK).alias("monday"),
    )
    assert get_single_row(result_df) == {
        "date": date(1969, 12, 31),
        "hour": 0,
        "label": "1969-12-31 00:59",
        "monday": datetime(1969, 12, 29),
    }


def test_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [(57, 200), (-57, 200), (285 * 10**15 - 1, 10**18), (0, 7)]
    pairs += [
        (rng.randrange(-5000, 5000), rng.choice([8, 40, 200, 333])) for _ in range(200)
    ]
    ratios_df = frame(spark, "a bigint, b bigint", *pairs).select(
        "*", numbers.decimal_ratio("a", "b", 18, 2)
    )
    for a, b, result in collect_sorted_rows(ratios_df):
        hundredths = math.floor(abs(Fraction(100 * a, b)) + Fraction(1, 2))
        assert result == Decimal(hundredths if a > 0 else -hundredths) / 100


def test_ratio_is_null_on_zero_denominator_null_input_or_overflow(spark):
    pairs_df = frame(
        spark, "a bigint, b bigint", (1, 0), (1, None), (None, 1), (10**6, 1)
    )
    assert (
        collect_sorted_rows(pairs_df.select(numbers.percent("a", "b"))) == [(None,)] * 4
    )


def test_has_token_matches_whole_ascii_alphanumeric_tokens(spark):
    matches = ["late-knight", "KNIGHT", "knight_2", "éknighté", "a\nknight"]
    non_matches = ["midknight", "knight2", "kni ght", "\N{KELVIN SIGN}night", ""]
    cases = (
        dict.fromkeys(matches, True) | dict.fromkeys(non_matches, False) | {None: None}
    )
    assert_expression_results(spark, has_token("text", "Knight"), cases)
    with pytest.raises(ValueError, match="ASCII letters"):
        has_token("text", "a.*")


def test_json_parsers_accept_only_single_well_formed_object(spark):
    # Synthetic, deliberately invalid JSON inputs.
    invalid_inputs = [
        *(
            None,
            "",
            "null",
            "7",
            '"a"',
            '[{"a": 1}]',
            '{"a": 1',
            '{"a": 1, "b":',
            '{"a": 1,}',
        ),
        *(
            '{"a": 1} x',
            '{"a": 1}}',
            '{"a": 1}]',
            '{"a": 1}{"a": 1}',
            '{"a": 1},{"a": 1}',
        ),
        *(
            "{'a': 1}",
            '{"a": 1, "b": NaN}',
            '{"a": 1, "b": "\t"}',
            '{"a": 1, "b": "\\q"}',
        ),
        *(
            '{"a": 1},null]} junk',
            '{"a": 1},{}],"b":[{}',
            '{"a": 1},null',
            '{"a": 1, 2.5: 1}',
        ),
        *(
            '{"a": 01.5}',
            '{"a": 1.}',
            '{"a": 1.2.3}',
            '{"a": --1.5}',
            '{"a": +1.5}',
            '{"a": 1e}',
        ),
    ]
    valid_cases = {
        ' {"a": 1}\n': "1",
        '{"a": "x", "a": "x"}': "x",
        '{"b": {"a": 2}, "a": [1, true]}': "[1,true]",
        '{"a": "\\u00e9"}': "é",
        '{"A": 1}': None,
        '{"b": "\\": 1.5,", "a": 1.0049999999999999 }': "1.0049999999999999",
        '{"a": [{"v": 12345678901234567.89}, 1e999]}': '[{"v":12345678901234567.89},1e999]',
        '{"a": "[1.5]", "b": [' + '"x", 1, ' * 20_000 + "2.5]}": "[1.5]",
    }
    text_col = F.col("text")
    for parsed in (parse_json_fields(text_col, ["a"]), parse_json_map(text_col)):
        assert_expression_results(spark, parsed["a"], valid_cases)
        assert_expression_results(
            spark, parsed.isNull(), dict.fromkeys(invalid_inputs, True) | {"{}": False}
        )


def test_numeric_casts_truncate_or_round_and_never_raise(spark):
    invalid_cases = dict.fromkeys(
        ["", "n/a", "12,50", "NaN", "1d", "0x10", "true", "1e999", "١٢", None]
    )
    int_cases = {
        "12.9": 12,
        "-12.9": -12,
        "1.5E3": 1500,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
    }
    decimal_cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "99999999.995": None,
    }
    int_cases |= {
        f"11.{'9' * 60}": 11,
        "1e00002": 100,
        "-.5": 0,
        "0e999": 0,
        f"7e-{'9' * 30}": 0,
    }
    int_cases |= {
        f"0.{'0' * 99}12e101": 12,
        f"1e{'9' * 400}": None,
        "1199999999999999999999e-20": 11,
    }
    decimal_cases |= {
        f"1.004{'9' * 60}": Decimal("1.00"),
        "1005e-3": Decimal("1.01"),
        "5e-999": Decimal(0),
    }
    assert_expression_results(
        spark, cast_json_value(F.col("text"), "int"), int_cases | invalid_cases
    )
    assert_expression_results(
        spark,
        cast_json_value(F.col("text"), "decimal(10,2)"),
        decimal_cases | invalid_cases,
    )
