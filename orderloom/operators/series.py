"""Weekly time series in long format: one row per key and week.

A series has at most one row per calendar week, so each window partition stays small regardless
of the underlying transaction volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAYS_PER_WEEK = 7


def keep_high_volume(
    series: DataFrame, key: str, measure: str, min_total: int
) -> DataFrame:
    """Keep the series whose ``measure`` sums to at least ``min_total``."""
    total = F.sum(measure).over(Window.partitionBy(key))
    return (
        series.withColumn("_total", total)
        .filter(F.col("_total") >= min_total)
        .drop("_total")
    )


def week_span(series: DataFrame, week_col: str) -> tuple[date | None, date | None]:
    """Return the earliest and latest week across all series."""
    return tuple(series.agg(F.min(week_col), F.max(week_col)).first())


def fill_week_gaps(
    series: DataFrame,
    key: str,
    week_col: str,
    measures: Sequence[str],
    span: tuple[date | None, date | None],
) -> DataFrame:
    """Fill each series' missing weeks in ``span`` with 0 for all measures. Existing rows are unchanged.

    Each row is exploded into the weeks up to the next row of its series, which avoids a calendar join.
    """
    first_week, last_week = (F.lit(day).cast("date") for day in span)
    window = Window.partitionBy(key).orderBy(week_col)
    start = F.when(F.lag(week_col).over(window).isNull(), first_week).otherwise(
        F.col(week_col)
    )
    stop = F.coalesce(
        F.date_sub(F.lead(week_col).over(window), DAYS_PER_WEEK), last_week
    )
    offsets = F.sequence(
        F.datediff(start, week_col), F.datediff(stop, week_col), F.lit(DAYS_PER_WEEK)
    )
    exploded_df = series.withColumn("_offsets", offsets).withColumn(
        "_offset", F.explode("_offsets")
    )
    is_observed = F.col("_offset") == 0
    return exploded_df.select(
        key,
        F.date_add(week_col, "_offset").alias(week_col),
        *(
            F.when(is_observed, F.col(name)).otherwise(0).alias(name)
            for name in measures
        ),
    )


def add_lags(
    series: DataFrame, key: str, week_col: str, measure: str, num_lags: int
) -> DataFrame:
    """Add ``lag_1`` to ``lag_<num_lags>``, holding ``measure`` lagged by that many rows within each series."""
    window = Window.partitionBy(key).orderBy(week_col)
    return series.withColumns(
        {f"lag_{n}": F.lag(measure, n).over(window) for n in range(1, num_lags + 1)}
    )


def trailing_mean(num_lags: int) -> Column:
    """Return the mean of the lag columns from ``add_lags``, or null if any lag is null."""
    return sum(F.col(f"lag_{n}") for n in range(1, num_lags + 1)) / num_lags


def time_split(week_col: str, last_week: date | None, test_weeks: int) -> Column:
    """Label the final ``test_weeks`` weeks through ``last_week`` as ``test`` and earlier weeks as ``train``."""
    age_days = F.datediff(F.lit(last_week).cast("date"), week_col)
    return F.when(age_days >= test_weeks * DAYS_PER_WEEK, "train").otherwise("test")
