"""Approximate Wasserstein drift score from a bounded-size histogram, for data too large to sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.monitoring.cells import COLUMN, count_cells
from orderloom.monitoring.drift import with_distance_verdict
from orderloom.monitoring.statistics import MIN_STDDEV, has_both_samples
from orderloom.operators.relational import pad_missing_groups

GRID_STEP = 0.004


def approx_wasserstein(
    rows: DataFrame, columns: Sequence[str], is_current: Column, step: float = GRID_STEP
) -> DataFrame:
    """Estimate ``drift.wasserstein``'s score with an error of at most about ``step * (2 + score / 2)``.

    Values are standardized with the baseline mean and standard deviation, then binned uniformly on an
    asinh scale: bins are narrow near the mean and have constant relative width in the tails.
    No values are discarded, yet a million standard deviations either way need only about 7,000 bins.
    ``rows`` is scanned twice, so pass a stored or checkpointed DataFrame.
    """
    values = {
        name: F.nanvl(F.col(name).cast("double"), F.lit(None)) for name in columns
    }
    baseline = rows.filter(~is_current)
    moments = baseline.agg(
        *(F.array(F.avg(value), F.stddev_pop(value)) for value in values.values())
    ).first()
    bin_columns = [
        F.rint(
            F.asinh((value - (mean or 0.0)) / max(stddev or 0.0, MIN_STDDEV)) / step
        ).alias(name)
        for (name, value), (mean, stddev) in zip(values.items(), moments)
    ]
    histogram = count_cells(
        rows.select(is_current.alias("_side"), *bin_columns), columns, F.col("_side")
    )

    ordered_window = Window.partitionBy(COLUMN).orderBy("value")
    total_window = Window.partitionBy(COLUMN)
    ref_cdf, cur_cdf = (
        F.try_divide(F.sum(count).over(ordered_window), F.sum(count).over(total_window))
        for count in ("ref_n", "cur_n")
    )
    bin_center = F.sinh(F.col("value") * step)
    bin_areas = histogram.withColumn(
        "area",
        F.abs(ref_cdf - cur_cdf)
        * (F.lead(bin_center).over(ordered_window) - bin_center),
    )
    stats = (
        pad_missing_groups(bin_areas, COLUMN, columns)
        .groupBy(COLUMN)
        .agg(
            F.zeroifnull(F.sum("ref_n")).alias("n_ref"),
            F.zeroifnull(F.sum("cur_n")).alias("n_cur"),
            F.zeroifnull(F.sum("area")).alias("area"),
        )
    )
    return with_distance_verdict(stats, F.when(has_both_samples(), F.col("area"))).drop(
        "area"
    )
