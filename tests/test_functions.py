import math
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.functions import dates, distributions, geo, numeric, text
from orderloom.session import create_local_df


def evaluate(spark, column_fn, schema, *inputs):
    """Apply ``column_fn`` to the input columns in schema order and return its value for each row."""
    df = create_local_df(
        spark, [row if isinstance(row, tuple) else (row,) for row in inputs], schema
    )
    return [row[0] for row in df.select(column_fn(*map(F.col, df.columns))).collect()]


def test_sunday_is_day_zero_and_weeks_start_on_monday(spark):
    days = date(2017, 1, 1), date(2017, 1, 2), date(2017, 1, 7), None
    assert evaluate(spark, dates.day_of_week, "d date", *days) == [0, 1, 6, None]
    assert evaluate(spark, dates.is_weekend, "d date", *days) == [
        True,
        False,
        True,
        None,
    ]
    assert evaluate(spark, dates.week_start, "d date", *days) == [
        date(2016, 12, 26),
        days[1],
        days[1],
        None,
    ]
    assert evaluate(spark, dates.month_number, "d date", *days) == [
        201701,
        201701,
        201701,
        0,
    ]


def test_days_between_is_signed_exact_and_ignores_daylight_saving(spark):
    start = datetime(2017, 10, 14, 12)
    end = datetime(2017, 10, 15, 12)
    intervals = (
        (start, end),
        (end, start),
        (start, start.replace(microsecond=864)),
        (None, end),
    )
    assert evaluate(
        spark, dates.days_between, "a timestamp_ntz, b timestamp_ntz", *intervals
    ) == [1, -1, 1e-8, None]


def test_haversine_handles_identical_antipodal_and_null_points(spark):
    points = (
        (0, 0, 0, 1),
        (-23.5, -46.6, -23.5, -46.6),
        (8, 20, -8, -160),
        (100, 0, 80, 180),
        (1, 2, None, 4),
    )
    distances = evaluate(
        spark, geo.haversine_km, "a double, b double, c double, d double", *points
    )
    assert distances[:4] == pytest.approx([111.195, 0, math.pi * 6371, 0], abs=1e-3)
    assert distances[4] is None


def test_division_rounds_half_away_from_zero_without_double_rounding(spark):
    totals = "0.01", "-0.01", "1.00", "49999999999.99"
    pairs = [(Decimal(total), count) for total in totals for count in (2, 8, 10**13)]
    expected = [
        (total / count).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for total, count in pairs
    ]

    def divide_to_cents(total, count):
        return numeric.divide_and_round(total, count, 2)

    assert evaluate(
        spark, divide_to_cents, "t decimal(30,2), n bigint", *pairs, (Decimal(1), 0)
    ) == [*expected, None]


def test_only_exact_null_markers_become_null(spark):
    non_markers = ["none", " NA", " ", "N/A!", "0"]
    actual = evaluate(
        spark, text.missing_to_null, "t string", *text.NULL_MARKERS, None, *non_markers
    )
    assert actual == [None] * (len(text.NULL_MARKERS) + 1) + non_markers


def test_strip_matches_python_for_all_unicode_whitespace(spark):
    spaces = [chr(code) for code in range(sys.maxunicode) if chr(code).isspace()]
    texts = [f"{space}a{space}b{space * 2}" for space in [*spaces, "\u200b", "\ufeff"]]
    texts += ["", " ", f"a{' ' * 200_000}b"]
    assert evaluate(spark, text.strip_white_space, "t string", *texts) == [
        value.strip() for value in texts
    ]


def test_tokens_contain_only_ascii_letters_and_digits(spark):
    tokens = evaluate(
        spark, text.words, "t string", "Dim_Date según 2018", "\u212a İ", None
    )
    assert tokens == [["dim", "date", "seg", "n", "2018"], [], None]


def test_normal_tail_matches_the_error_function(spark):
    z_scores = [0.0, 1e-9, 0.5, -1.959964, 3.0, 8.0, 40.0]
    expected = [math.erfc(abs(z) / math.sqrt(2)) for z in z_scores]
    actual = evaluate(spark, distributions.normal_two_sided_tail, "z double", *z_scores)
    assert actual == pytest.approx(expected, abs=1e-10)


def test_chi_square_tail_matches_the_closed_form_for_even_degrees_of_freedom(spark):
    def closed_form_tail(statistic, dof):
        half = statistic / 2
        return sum(
            math.exp(k * math.log(half) - half - math.lgamma(k + 1))
            for k in range(dof // 2)
        )

    cases = [
        (dof * factor, dof)
        for dof in (2, 6, 26, 400, 20_000)
        for factor in (0.01, 0.9, 1.02, 3, 500)
    ]
    actual = evaluate(
        spark, distributions.chi_square_tail, "x double, k bigint", *cases
    )
    assert actual == pytest.approx(
        [closed_form_tail(*case) for case in cases], abs=1e-9
    )


def test_kolmogorov_tail_matches_published_quantiles(spark):
    actual = evaluate(
        spark,
        distributions.kolmogorov_tail,
        "x double",
        0.0,
        0.16,
        0.8275736,
        1.3580986,
        1.6276236,
        9.0,
    )
    assert actual == pytest.approx([1, 1, 0.5, 0.05, 0.01, 0], abs=1e-6)
