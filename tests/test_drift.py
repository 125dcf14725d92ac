import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderloom.monitoring import drift
from orderloom.monitoring.approximate import approx_wasserstein
from orderloom.monitoring.cells import union_reference_and_current
from orderloom.monitoring.periods import drift_by_period
from orderloom.session import create_local_df
from tests.support import assert_rows, rows


def measure_drift(spark, drift_test, ref, cur, data_type="double"):
    df, is_current = union_reference_and_current(
        *(
            create_local_df(spark, zip(sample), f"x {data_type}")
            for sample in (ref, cur)
        )
    )
    (row,) = drift_test(df, ["x"], is_current).collect()
    return row


def test_shift_of_one_standard_deviation_scores_one(spark):
    assert measure_drift(spark, drift.wasserstein, [0, 2, None, math.nan], [1, 3])[
        1:
    ] == (2, 2, 1.0, 1.0, True)
    assert measure_drift(spark, drift.ks_test, [0, 2], [1, 3]).statistic == 0.5


def test_constant_baseline_is_normalized_by_minimum_stddev(spark):
    assert measure_drift(spark, drift.wasserstein, [5, 5], [6]).score == pytest.approx(
        1000
    )


def test_disjoint_samples_have_maximum_jensen_shannon_distance(spark):
    assert measure_drift(
        spark, drift.jensen_shannon, ["a"], ["A", "b"], "string"
    ).score == pytest.approx(math.log(2) ** 0.5)


def test_identical_distributions_show_no_drift(spark):
    ref, cur = [0, 0, 1], [0, 0, 1] * 7
    for drift_test in (drift.wasserstein, drift.jensen_shannon, approx_wasserstein):
        assert measure_drift(spark, drift_test, ref, cur)[-2:] == (0, False)
    for drift_test in (drift.ks_test, drift.chi_square_test, drift.z_test):
        assert measure_drift(spark, drift_test, ref, cur)[-3:] == (0, 1, False)


def test_unseen_category_is_drift_and_constant_column_is_not(spark):
    assert measure_drift(spark, drift.chi_square_test, [1, 2], [1, 3])[-3:] == (
        None,
        0,
        True,
    )
    assert measure_drift(spark, drift.chi_square_test, [1], [1, 1])[-3:] == (
        0,
        1,
        False,
    )
    assert measure_drift(spark, drift.z_test, [0], [0, 0])[-3:] == (0, 1, False)


def test_empty_sample_yields_null_distances(spark):
    for drift_test in (drift.wasserstein, drift.jensen_shannon, approx_wasserstein):
        assert (
            measure_drift(spark, drift_test, [1, 2], [None])[-2:]
            == measure_drift(spark, drift_test, [], [1, 2])[-2:]
            == (None, None)
        )


def generate_drifting_df(spark, baseline_rows):
    """Generate a baseline and three periods of increasing drift, with a different distribution per column."""
    rng = np.random.default_rng(8)
    records = [
        (
            period or None,
            float(rng.normal(period / 10, 1 + period)),
            float(rng.pareto(1.2) * (1 + period / 5)),
            1e6 + float(rng.normal(period / 3)),
            int(rng.poisson(1 + period)),
            int(rng.integers(3 + period)),
            bool(rng.random() < 0.3 + period / 9),
            str(rng.integers(period, 9)),
        )
        for period, size in enumerate((baseline_rows, 150, 90, 1))
        for _ in range(size)
    ]
    schema = "period int, bell double, tail double, far double, few int, fewer int, flag boolean, word string"
    return create_local_df(spark, records, schema)


@pytest.mark.parametrize("baseline_rows", [1000, 1001])
def test_drift_by_period_matches_individual_drift_reports(spark, baseline_rows):
    df = generate_drifting_df(spark, baseline_rows)
    columns = df.columns[1:]
    per_period_rows = [
        (period, *row)
        for period in (1, 2, 3)
        for row in drift.drift_report(
            df.filter(f"nvl(period, {period}) = {period}"),
            columns,
            F.isnotnull("period"),
        ).collect()
    ]
    assert_rows(drift_by_period(df, columns, "period"), per_period_rows)
    expected_methods = (
        {"wasserstein", "jensen_shannon"}
        if baseline_rows > 1000
        else {"ks", "chi_square", "z_test"}
    )
    assert {row[4] for row in per_period_rows} == expected_methods


def test_approx_wasserstein_is_within_tolerance_for_long_tails_offsets_and_low_cardinality(
    spark,
):
    df = generate_drifting_df(spark, 3000)
    args = df, df.columns[1:-1], F.isnotnull("period")
    for estimate, exact in zip(
        rows(approx_wasserstein(*args)), rows(drift.wasserstein(*args)), strict=True
    ):
        assert estimate[-2] == pytest.approx(exact[-2], abs=0.008 + 0.002 * exact[-2])
