"""Exact drift tests between a table's baseline and current samples, for many columns and groups at once.

``is_current`` is true for current rows, false for baseline rows and null for rows to exclude.
Nulls are dropped per column. Every function returns one row per ``by`` group and column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import clip_at_zero
from orderloom.monitoring import statistics
from orderloom.monitoring.cells import COLUMN, count_cells
from orderloom.operators.ordered import with_running_aggregates
from orderloom.operators.relational import prepare_skew_join_lookup, pad_missing_groups
from orderloom.session import checkpoint_to_shared_folder


def wasserstein(
    rows: DataFrame, columns: Sequence[str], is_current: Column
) -> DataFrame:
    """Compute the Wasserstein distance, both raw and normalized by the baseline standard deviation."""
    cells = pad_missing_groups(
        _with_cumulative_sums(count_cells(rows, columns, is_current), [COLUMN]),
        COLUMN,
        columns,
    )
    stats = cells.groupBy(COLUMN).agg(
        *statistics.sample_sizes(), *_distance_and_spread()
    )
    return with_distance_verdict(stats, statistics.wasserstein_score()).drop("spread")


def jensen_shannon(
    rows: DataFrame, columns: Sequence[str], is_current: Column
) -> DataFrame:
    """Compute the Jensen-Shannon distance between the baseline and current distributions."""
    cells = pad_missing_groups(
        _with_totals(count_cells(rows, columns, is_current), [COLUMN]), COLUMN, columns
    )
    stats = cells.groupBy(COLUMN).agg(
        *statistics.sample_sizes(), statistics.jensen_shannon_distance()
    )
    return with_distance_verdict(stats, F.col("jensen_shannon")).drop("jensen_shannon")


def ks_test(
    rows: DataFrame, columns: Sequence[str], is_current: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run the two-sample Kolmogorov-Smirnov test with an asymptotic p-value."""
    keys = [*by, COLUMN]
    cells = _with_cumulative_sums(count_cells(rows, columns, is_current, by), keys)
    stats = cells.groupBy(*keys).agg(
        *statistics.sample_sizes(), statistics.ks_statistic()
    )
    return _test_significance(stats, keys, "ks", statistics.ks_p_value())


def chi_square_test(
    rows: DataFrame, columns: Sequence[str], is_current: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run Pearson's chi-square test of current counts against baseline proportions. Unseen values always flag drift."""
    keys = [*by, COLUMN]
    cells = _with_totals(count_cells(rows, columns, is_current, by), keys)
    distinct_values = F.count("*").alias("distinct_values")
    stats = cells.groupBy(*keys).agg(
        *statistics.sample_sizes(), distinct_values, statistics.chi_square_statistic()
    )
    return _test_significance(
        stats, keys, "chi_square", statistics.chi_square_p_value()
    )


def z_test(
    rows: DataFrame, columns: Sequence[str], is_current: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run the two-sided two-proportion z-test on binary columns."""
    keys = [*by, COLUMN]
    cells = _with_totals(count_cells(rows, columns, is_current, by), keys)
    stats = cells.groupBy(*keys).agg(
        *statistics.sample_sizes(), statistics.z_statistic()
    )
    return _test_significance(stats, keys, "z", statistics.z_p_value())


def drift_report(
    rows: DataFrame, columns: Sequence[str], is_current: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Run the appropriate test for each column and flag dataset-level drift."""
    return report_from_cells(count_cells(rows, columns, is_current, by), by)


def report_from_cells(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build the ``drift_report`` output from precomputed value counts."""
    keys = [*by, COLUMN]
    stats = (
        _with_cumulative_sums(cells, keys)
        .groupBy(*keys)
        .agg(
            *statistics.all_statistics(),
            *_distance_and_spread(),
            F.count("*").alias("distinct_values"),
        )
    )
    return statistics.evaluate_drift(stats, by)


def with_distance_verdict(stats: DataFrame, score: Column) -> DataFrame:
    """Add the distance as ``score`` and a ``drifted`` flag that is true at or above the threshold."""
    return stats.withColumns(
        {"score": score, "drifted": score >= statistics.DISTANCE_THRESHOLD}
    )


def _with_totals(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add sample totals to each cell. Uses a join instead of a window because column cardinality is unbounded."""
    grouped = checkpoint_to_shared_folder(cells).withColumn("_group", F.struct(*keys))
    totals = grouped.groupBy("_group").agg(
        F.sum("ref_n").alias("ref_n_total"), F.sum("cur_n").alias("cur_n_total")
    )
    return grouped.join(prepare_skew_join_lookup(totals), "_group")


def _with_cumulative_sums(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    weighted = checkpoint_to_shared_folder(cells).withColumn(
        "ref_sum", F.col("value") * F.col("ref_n")
    )
    return with_running_aggregates(
        weighted, keys, "value", ["ref_n", "cur_n", "ref_sum"]
    )


def _distance_and_spread() -> list[Column]:
    """Return aggregates for the Wasserstein distance and the baseline standard deviation.

    Summation by parts reduces the area between the CDFs to one term per cell, so no lead or lag is needed.
    """
    deviation = F.col("value") - F.try_divide("ref_sum_total", "ref_n_total")
    gap_below, gap_at = statistics.cdf_gaps()
    return [
        clip_at_zero(F.sum(deviation * (gap_below - gap_at))).alias("distance"),
        F.sqrt(
            F.try_divide(F.sum(F.col("ref_n") * deviation * deviation), F.sum("ref_n"))
        ).alias("spread"),
    ]


def _test_significance(
    stats: DataFrame, keys: Sequence[str], statistic_column: str, p_value: Column
) -> DataFrame:
    results = stats.filter(statistics.has_both_samples()).select(
        *keys,
        "n_ref",
        "n_cur",
        F.col(statistic_column).alias("statistic"),
        p_value.alias("p_value"),
    )
    return results.withColumn(
        "drifted", F.col("p_value") < statistics.SIGNIFICANCE_LEVEL
    )
