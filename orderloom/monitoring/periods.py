"""Per-period drift against a single baseline, without replicating the baseline for each period.

Each period has cells only for its own values, annotated with the baseline's cumulative counts. The cost
therefore scales with the sum of the baseline and current cardinalities, not their product.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.numeric import clip_at_zero
from orderloom.monitoring import statistics
from orderloom.monitoring.cells import CELL_KEY, COLUMN, unpivot_columns
from orderloom.monitoring.drift import with_distance_verdict
from orderloom.operators.ordered import (
    range_count,
    with_running_aggregates,
    with_range_id,
)
from orderloom.session import checkpoint_to_shared_folder


def drift_by_period(rows: DataFrame, columns: Sequence[str], period: str) -> DataFrame:
    """Build a drift report per value of the calendar column ``period``. Rows where it is null form the baseline."""
    counts = unpivot_columns(rows, columns, [period]).groupBy(*CELL_KEY, period).count()
    counts_by_value = counts.groupBy(*CELL_KEY).agg(
        F.sum(F.when(F.isnull(period), F.col("count")).otherwise(0)).alias("ref_n"),
        # At most one entry per calendar period.
        F.collect_list(
            F.when(F.isnotnull(period), F.struct(period, F.col("count").alias("cur_n")))
        ).alias("periods"),
    )
    weighted = with_range_id(
        checkpoint_to_shared_folder(counts_by_value), "value"
    ).withColumn("ref_sum", F.col("value") * F.col("ref_n"))
    cumulative = checkpoint_to_shared_folder(
        with_running_aggregates(weighted, [COLUMN], "value", ["ref_n", "ref_sum"])
    )
    current = cumulative.select("*", F.inline("periods")).drop("periods")
    cells = checkpoint_to_shared_folder(
        with_running_aggregates(current, [period, COLUMN], "value", ["cur_n"])
    )

    baseline = cumulative.filter(F.col("ref_n") > 0)
    deviation = F.col("value") - F.col("ref_sum_total") / F.col("ref_n_total")
    baseline_profile = baseline.groupBy(COLUMN).agg(
        F.count("*").alias("ref_values"),
        F.sqrt(F.sum(F.col("ref_n") * deviation * deviation) / F.sum("ref_n")).alias(
            "spread"
        ),
    )
    stats = (
        cells.groupBy(period, COLUMN)
        .agg(
            *statistics.all_statistics(),
            F.count_if(F.col("ref_n") == 0).alias("new_values"),
        )
        .join(_wasserstein_distances(cells, baseline, period), [period, COLUMN], "left")
        .join(F.broadcast(baseline_profile), COLUMN)
        .withColumn("distinct_values", F.col("ref_values") + F.col("new_values"))
    )
    return statistics.evaluate_drift(stats, [period])


def _wasserstein_distances(
    cells: DataFrame, baseline: DataFrame, period: str
) -> DataFrame:
    """Compute the exact ``distance`` per period and numeric column as the area between the quantile functions.

    Let H(u) be the integral of the baseline quantile function from 0 to u. A current value x that spans
    cumulative probabilities a to b, where c is the baseline CDF at x clamped to that interval, contributes
    x (2c - a - b) + H(a) + H(b) - 2 H(c). H is piecewise linear with one segment per baseline value, so it
    is evaluated with an as-of lookup on cumulative probability, partitioned into equal-width buckets.
    """
    num_buckets = range_count(cells)
    is_numeric = F.isnull("level") & (F.col("ref_n_total") > 0)
    ref_cdf = F.col("ref_n_upto") / F.col("ref_n_total")
    a = (F.col("cur_n_upto") - F.col("cur_n")) / F.col("cur_n_total")
    b = F.col("cur_n_upto") / F.col("cur_n_total")
    c = F.least(F.greatest(ref_cdf, a), b)
    # Each u in (a, b, c) contributes weight * (H(u) - x u). When c equals a or b, their weights are merged.
    terms = F.stack(
        F.lit(3),
        *(a, F.when(c == a, -1).otherwise(1)),
        *(b, F.when(c == b, -1).otherwise(1)),
        *(c, F.when((c > a) & (c < b), -2)),
    )
    lookup_points = (
        cells.filter(is_numeric)
        .select(period, COLUMN, "value", terms.alias("share", "weight"))
        .dropna()
    )
    first_bucket = F.floor(
        (F.col("ref_n_upto") - F.col("ref_n")) / F.col("ref_n_total") * num_buckets
    )
    segment = F.struct(
        F.col("value").alias("slope"),
        ref_cdf.alias("end"),
        (F.col("ref_sum_upto") / F.col("ref_n_total")).alias("at_end"),
    )
    segments = baseline.filter(is_numeric).select(
        COLUMN,
        ref_cdf.alias("share"),
        segment.alias("piece"),
        F.explode(F.sequence(first_bucket, F.floor(ref_cdf * num_buckets))).alias(
            "slice"
        ),
    )
    descending_window = (
        Window.partitionBy(COLUMN, "slice")
        .orderBy(F.desc("share"), F.asc_nulls_first("weight"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matched = (
        lookup_points.withColumn("slice", F.floor(F.col("share") * num_buckets))
        .unionByName(segments, allowMissingColumns=True)
        .withColumn("piece", F.last("piece", ignorenulls=True).over(descending_window))
        .filter(F.isnotnull("weight"))
    )
    integral = F.col("piece.at_end") - F.col("piece.slope") * (
        F.col("piece.end") - F.col("share")
    )
    area = F.sum(F.col("weight") * (integral - F.col("value") * F.col("share")))
    return matched.groupBy(period, COLUMN).agg(clip_at_zero(area).alias("distance"))


def jensen_shannon_by_period(
    baseline: DataFrame, current: DataFrame, period: str
) -> DataFrame:
    """Compute Jensen-Shannon drift per period and column from two stored tables of value counts.

    Both tables contain ``CELL_KEY`` and ``count``; ``current`` also contains ``period``.
    """

    def broadcast_totals(counts: DataFrame, keys: list[str], alias: str) -> DataFrame:
        # Small enough to broadcast: one row per column, or per column and calendar period.
        return F.broadcast(counts.groupBy(*keys).agg(F.sum("count").alias(alias)))

    def with_join_key(counts: DataFrame, count_alias: str) -> DataFrame:
        return counts.withColumn("_cell", F.struct(*CELL_KEY)).withColumnRenamed(
            "count", count_alias
        )

    cells = (
        with_join_key(current, "cur_n")
        .join(
            with_join_key(baseline, "ref_n").select("_cell", "ref_n"), "_cell", "left"
        )
        .fillna(0, "ref_n")
        .join(
            broadcast_totals(current, [period, COLUMN], "cur_n_total"), [period, COLUMN]
        )
        .join(broadcast_totals(baseline, [COLUMN], "ref_n_total"), COLUMN, "left")
    )
    stats = cells.groupBy(period, COLUMN).agg(
        *statistics.sample_sizes(), statistics.jensen_shannon_distance()
    )
    return with_distance_verdict(stats, F.col("jensen_shannon")).drop("jensen_shannon")
