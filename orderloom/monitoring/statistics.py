"""The five drift tests as aggregate expressions over cells, and the per-column test selection rule.

Cells include their sample totals as ``ref_n_total`` and ``cur_n_total``; sorted cells also include the
cumulative counts ``ref_n_upto`` and ``cur_n_upto``. Values that occur only in the baseline may be
omitted from the cells, because their contribution to each statistic can be derived from the totals.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.distributions import (
    chi_square_tail,
    kolmogorov_tail,
    normal_two_sided_tail,
)
from orderloom.functions.numeric import clip_at_zero
from orderloom.monitoring.cells import COLUMN

DISTANCE_THRESHOLD = 0.1
SIGNIFICANCE_LEVEL = 0.05
P_VALUE_DECIMALS = 6
MIN_STDDEV = 0.001
# Above this baseline size, significance tests flag trivial changes, so distance metrics are used instead.
LARGE_BASELINE_ROWS = 1000
# A numeric column with at most this many distinct values is treated as categorical.
LOW_CARDINALITY_THRESHOLD = 5
DATASET_DRIFT_SHARE = 0.5


def _proportion(count_column: str, sample: str) -> Column:
    return F.try_divide(count_column, f"{sample}_n_total")


def _unmatched_baseline_proportion() -> Column:
    """Return the proportion of baseline rows whose values have no cell."""
    return F.try_divide(F.max("ref_n_total") - F.sum("ref_n"), F.max("ref_n_total"))


def sample_sizes() -> list[Column]:
    """Return aggregates for the sample sizes ``n_ref`` and ``n_cur``."""
    return [
        F.zeroifnull(F.max(f"{sample}_n_total")).alias(f"n_{sample}")
        for sample in ("ref", "cur")
    ]


def cdf_gaps() -> tuple[Column, Column]:
    """Return the absolute differences between the two CDFs just below and at a sorted cell's value."""
    ref_cdf_below, cur_cdf_below = (
        F.try_divide(
            F.col(f"{sample}_n_upto") - F.col(f"{sample}_n"), f"{sample}_n_total"
        )
        for sample in ("ref", "cur")
    )
    return F.abs(ref_cdf_below - cur_cdf_below), F.abs(
        _proportion("ref_n_upto", "ref") - _proportion("cur_n_upto", "cur")
    )


def ks_statistic() -> Column:
    """Return the maximum absolute difference between the two CDFs."""
    return F.max(F.greatest(*cdf_gaps())).alias("ks")


def jensen_shannon_distance() -> Column:
    """Return the square root of the Jensen-Shannon divergence (natural log), or null if either sample is empty."""
    p_ref = _proportion("ref_n", "ref")
    p_cur = _proportion("cur_n", "cur")

    def kl_term(p: Column) -> Column:
        return F.when(p == 0, 0.0).otherwise(
            p * F.log(F.try_divide(2 * p, p_ref + p_cur))
        )

    divergence = (
        F.sum(kl_term(p_ref) + kl_term(p_cur))
        + _unmatched_baseline_proportion() * math.log(2)
    ) / 2
    return F.sqrt(clip_at_zero(divergence)).alias("jensen_shannon")


def chi_square_statistic() -> Column:
    """Return Pearson's statistic against baseline proportions, or null if a current value is not in the baseline."""
    expected = _proportion("ref_n", "ref") * F.col("cur_n_total")
    cell_contribution = F.sum(
        F.try_divide(F.pow(F.col("cur_n") - expected, 2), expected)
    )
    return F.when(
        F.min("ref_n") > 0,
        cell_contribution + _unmatched_baseline_proportion() * F.max("cur_n_total"),
    ).alias("chi_square")


def z_statistic() -> Column:
    """Return the two-proportion z-statistic (current minus baseline) of the largest value; 0 for a constant column."""
    ref_successes = F.max_by("ref_n", "value")
    cur_successes = F.max_by("cur_n", "value")
    n_ref = F.max("ref_n_total").cast("double")
    n_cur = F.max("cur_n_total").cast("double")
    p_pooled = F.try_divide(ref_successes + cur_successes, n_ref + n_cur)
    std_error = F.sqrt(
        p_pooled * (1 - p_pooled) * F.try_divide(n_ref + n_cur, n_ref * n_cur)
    )
    return F.zeroifnull(
        F.try_divide(
            F.try_divide(cur_successes, n_cur) - F.try_divide(ref_successes, n_ref),
            std_error,
        )
    ).alias("z")


def wasserstein_score() -> Column:
    """Return ``distance`` normalized by ``spread``, the baseline standard deviation."""
    return F.col("distance") / F.greatest("spread", F.lit(MIN_STDDEV))


def ks_p_value() -> Column:
    effective_sample_size = (
        F.col("n_ref").cast("double")
        * F.col("n_cur")
        / (F.col("n_ref") + F.col("n_cur"))
    )
    return F.round(
        kolmogorov_tail(F.col("ks") * F.sqrt(effective_sample_size)), P_VALUE_DECIMALS
    )


def chi_square_p_value() -> Column:
    degrees_of_freedom = F.col("distinct_values") - 1
    p_value = F.round(
        chi_square_tail(F.col("chi_square"), degrees_of_freedom), P_VALUE_DECIMALS
    )
    return (
        F.when(F.isnull("chi_square"), 0.0)
        .when(degrees_of_freedom == 0, 1.0)
        .otherwise(p_value)
    )


def z_p_value() -> Column:
    return F.round(normal_two_sided_tail(F.col("z")), P_VALUE_DECIMALS)


def has_both_samples() -> Column:
    return (F.col("n_ref") > 0) & (F.col("n_cur") > 0)


def all_statistics() -> list[Column]:
    """Return the aggregates over sorted cells that ``evaluate_drift`` requires.

    The caller must add ``distinct_values``, ``distance`` and ``spread``.
    """
    is_numeric = (F.count("level") == 0).alias("is_numeric")
    return [
        *sample_sizes(),
        is_numeric,
        ks_statistic(),
        jensen_shannon_distance(),
        chi_square_statistic(),
        z_statistic(),
    ]


def evaluate_drift(stats: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select a test for each column, and flag a ``by`` group when at least half of its columns drifted."""
    is_large_baseline = F.col("n_ref") > LARGE_BASELINE_ROWS
    is_continuous = F.col("is_numeric") & (
        F.col("distinct_values") > LOW_CARDINALITY_THRESHOLD
    )

    def build_result(test_name: str, score: Column) -> Column:
        return F.struct(F.lit(test_name).alias("test"), score.alias("score"))

    selected_result = (
        F.when(
            is_large_baseline & is_continuous,
            build_result("wasserstein", wasserstein_score()),
        )
        .when(
            is_large_baseline, build_result("jensen_shannon", F.col("jensen_shannon"))
        )
        .when(is_continuous, build_result("ks", ks_p_value()))
        .when(
            F.col("distinct_values") > 2,
            build_result("chi_square", chi_square_p_value()),
        )
        .otherwise(build_result("z_test", z_p_value()))
    )
    drifted = F.when(is_large_baseline, F.col("score") >= DISTANCE_THRESHOLD).otherwise(
        F.col("score") < SIGNIFICANCE_LEVEL
    )
    # Each window partition holds only one row per monitored column.
    drifted_share = F.avg(F.col("drifted").cast("int")).over(Window.partitionBy(*by))
    return (
        stats.filter(has_both_samples())
        .select(*by, COLUMN, "n_ref", "n_cur", F.inline(F.array(selected_result)))
        .withColumn("drifted", drifted)
        .withColumn("dataset_drifted", drifted_share >= DATASET_DRIFT_SHARE)
    )
