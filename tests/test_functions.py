"""Tests for month, rounding and general text functions."""

from datetime import date, datetime, timezone
from decimal import Decimal
from fractions import Fraction
from functools import partial
from random import Random

import pytest

from tapledger.functions import address_text, months, numbers, text
from tests.support import evaluate_column_function, session_settings

CALENDAR_MONTHS = [
    f"{year}{month:02d}" for year in (1999, 2022) for month in range(1, 13)
]


@pytest.mark.parametrize(
    "month",
    [
        "202213",
        "202200",
        "2022-1",
        "20221",
        "2022011",
        "２０２２01",
        "202201\n",
        202201,
    ],
)
def test_check_month_rejects_invalid_yyyymm(month):
    with pytest.raises(ValueError, match="yyyyMM"):
        months.check_month(month)


@pytest.mark.parametrize("count", [-13, -1, 1, 12])
def test_shift_month_matches_python_add_months(spark, count):
    shifted = evaluate_column_function(
        spark, partial(months.shift_month, count=count), "string", CALENDAR_MONTHS
    )
    assert shifted == [months.add_months(month, count) for month in CALENDAR_MONTHS]


def test_expand_months_crosses_year_boundary():
    assert months.expand_months(["202301"], -1, -12) == ["202201", "202212", "202301"]


def test_fiscal_year_starts_in_july(spark):
    assert months.fiscal_labels("202206") == ("F22", "F22P12")
    assert months.fiscal_labels("202207") == ("F23", "F23P01")
    assert [
        months.fiscal_year_start(month) for month in ("202206", "202207", "202301")
    ] == ["202107", "202207", "202207"]
    periods = evaluate_column_function(
        spark, months.fiscal_period, "string", CALENDAR_MONTHS
    )
    assert periods == [months.fiscal_labels(month).period for month in CALENDAR_MONTHS]


def test_parse_day_returns_null_for_invalid_dates(spark):
    date_strings = [
        "20240229",
        "20230229",
        "20221301",
        "2022011",
        "20220101 ",
        "2022-1-1",
        None,
    ]
    assert evaluate_column_function(
        spark, months.parse_day, "string", date_strings
    ) == [date(2024, 2, 29), *[None] * 6]


def test_utc_month_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2022, 1, 31, 23, tzinfo=timezone.utc),
        datetime(1969, 12, 31, 23, tzinfo=timezone.utc),
    ]
    with session_settings(spark, {"spark.sql.session.timeZone": "Asia/Seoul"}):
        assert evaluate_column_function(
            spark, months.utc_month, "timestamp", timestamps
        ) == ["202201", "196912"]


def test_half_even_matches_exact_fraction_rounding(spark):
    rng = Random(1)
    denominators = [8, -8, 800, 20_000, 40_000, 7, 3 * 10**12]
    pairs = [
        (rng.randrange(-abs(denominator), abs(denominator)), denominator)
        for denominator in denominators
        for _ in range(200)
    ]
    pairs += [
        (tie * 10**9 + offset, 20_000 * 10**9)
        for tie in (1, 3, 19_999)
        for offset in (-1, 0, 1)
    ]
    actual = evaluate_column_function(
        spark, partial(numbers.half_even, scale=100), "double, double", pairs
    )
    assert list(map(Fraction, actual)) == [
        round(Fraction(100 * numerator, denominator), 2)
        for numerator, denominator in pairs
    ]


def test_half_even_returns_null_for_zero_denominator(spark):
    pairs = [(1.0, 0.0), (0.0, 0.0), (1.0, 0.1 + 0.2 - 0.3)]
    assert (
        evaluate_column_function(spark, numbers.half_even, "double, double", pairs)
        == [None] * 3
    )


def test_half_even_units_rounds_ties_to_even_despite_floating_point_error(spark):
    values = [125.0, 135.0, -125.0, 2675.0, sum([0.1] * 1250), 125.001, 1e17]
    actual = evaluate_column_function(
        spark, partial(numbers.half_even_units, unit=1000), "double", values
    )
    assert list(map(str, actual)) == [
        "0.12",
        "0.14",
        "-0.12",
        "2.68",
        "0.12",
        "0.13",
        "100000000000000.00",
    ]


def test_half_away_from_zero_and_half_up_differ_on_negative_ties(spark):
    rounded_away = evaluate_column_function(
        spark, numbers.half_away_from_zero, "double, double", [(1.0, 8.0), (-1.0, 8.0)]
    )
    assert list(map(str, rounded_away)) == ["0.13", "-0.13"]
    rounded_up = evaluate_column_function(
        spark, numbers.half_up, "double", [0.125, -0.125, -0.001, 1e9]
    )
    assert list(map(str, rounded_up)) == ["0.13", "-0.12", "0.00", "1000000000.00"]


def test_count_percentages_round_ties_up(spark):
    actual = evaluate_column_function(
        spark, numbers.count_percent, "long, long", [(1, 16), (1, 3), (5, 5), (0, 0)]
    )
    assert actual == [Decimal("6.3"), Decimal("33.3"), Decimal("100.0"), None]


def test_plain_decimal_rejects_thousands_separators_units_and_exponents(spark):
    texts = [" +5. ", "-.5", "007", "1,200", "5ml", "1e3", "\t5", "5\n", ".", "NaN", ""]
    assert evaluate_column_function(spark, text.plain_decimal, "string", texts) == [
        5.0,
        -0.5,
        7.0,
        *[None] * 8,
    ]


def test_character_ngram_width_is_measured_in_code_points(spark):
    actual = evaluate_column_function(
        spark, partial(text.character_runs, width=2), "string", ["a😀\na😀", "a"]
    )
    assert actual == [["a😀", "😀\n", "\na"], []]


def test_search_text_strips_parenthesized_text_and_floors(spark):
    addresses = ["별로 1 (달동) 2층\t", "별로 12층", "별로 (1", "(a\nb)"]
    assert evaluate_column_function(
        spark, address_text.search_text, "string", addresses
    ) == ["별로 1", "별로 1", "별로 (1", ""]
