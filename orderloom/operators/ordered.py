"""Running aggregates over a global ordering, without shuffling a whole group to one task.

A plain window sorts each group in a single task. Here the order column is bucketed into ranges of
roughly equal size. Each range is pre-aggregated and receives a leading carry row with the aggregate
of all preceding ranges, so the window can run within every range in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.session import get_shuffle_parallelism

RANGE = "_range"
_CARRY = "_carry"
_POSITION = "_position"
# Ranges are hash-partitioned; using several per task reduces skew from collisions.
_RANGES_PER_TASK = 8


def range_count(df: DataFrame) -> int:
    """Return the number of ranges to use for an ordered computation in this session."""
    return get_shuffle_parallelism(df.sparkSession) * _RANGES_PER_TASK


def with_range_id(df: DataFrame, order_col: str) -> DataFrame:
    """Add ``RANGE``, a bucket id that is non-decreasing in the non-null numeric column ``order_col``.

    The splits are approximate quantiles, computed in one pass and then fixed in the plan, so a
    retried task assigns every row to the same range. They affect only load balance, never results.
    """
    num_ranges = range_count(df)
    position_df = df.withColumn(_POSITION, F.col(order_col).cast("double"))
    quantiles = position_df.approxQuantile(
        _POSITION, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = sorted({-math.inf, 0.0, math.inf, *quantiles})
    bucketizer = Bucketizer(
        splits=splits, inputCol=_POSITION, outputCol=RANGE, handleInvalid="keep"
    )
    return bucketizer.transform(position_df).withMetadata(RANGE, {}).drop(_POSITION)


def with_running_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    measures: Sequence[str],
    agg_func: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Add ``<measure>_upto`` (cumulative, including the current row) and ``<measure>_total`` (whole group) per measure.

    ``agg_func`` must be able to merge its own partial results, like ``sum``, ``min`` and ``max``.
    ``df`` is read three times, so pass a stored or checkpointed DataFrame. An existing ``RANGE``
    column from ``with_range_id`` is reused and preserved.
    """
    bucketed_df = df if RANGE in df.columns else with_range_id(df, order_col)
    group_window = Window.partitionBy(*group_cols).orderBy(RANGE)
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_aggs = bucketed_df.groupBy(*group_cols, RANGE).agg(
        *(agg_func(name).alias(name) for name in measures)
    )
    carry_rows = partial_aggs.select(
        *group_cols,
        RANGE,
        F.lit(True).alias(_CARRY),
        *(agg_func(name).over(preceding_window).alias(name) for name in measures),
        *(agg_func(name).over(full_window).alias(f"{name}_total") for name in measures),
    )
    # A carry row has a null order value, so it sorts first in its range.
    running_window = (
        Window.partitionBy(*group_cols, RANGE)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed_df.unionByName(carry_rows, allowMissingColumns=True)
        .select(
            *df.columns,
            _CARRY,
            *(
                agg_func(name).over(running_window).alias(f"{name}_upto")
                for name in measures
            ),
            *(
                F.first(f"{name}_total").over(running_window).alias(f"{name}_total")
                for name in measures
            ),
        )
        .filter(F.isnull(_CARRY))
        .drop(_CARRY)
    )


def add_surrogate_key(df: DataFrame, key_col: str, order_col: str) -> DataFrame:
    """Prepend a surrogate key column numbering the rows 1 to n by the unique numeric column ``order_col``."""
    numbered_df = with_running_aggregates(
        df.withColumn("_row", F.lit(1).cast("bigint")), [], order_col, ["_row"]
    )
    return numbered_df.select(F.col("_row_upto").alias(key_col), *df.columns)
