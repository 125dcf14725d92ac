"""Model evaluation metrics. Classifier labels and predictions must be 0 or 1."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.numeric import clip_at_zero, ratio_or_zero
from orderloom.operators.ordered import with_running_aggregates
from orderloom.operators.relational import pad_missing_groups
from orderloom.session import checkpoint_to_shared_folder

CLASSES = (0, 1)


def _aggregate_to_rows(
    df: DataFrame, row_exprs: Sequence[Mapping[str, Column]]
) -> DataFrame:
    """Compute one row of aggregates per entry in ``row_exprs`` in a single pass, even if ``df`` is empty."""
    structs = (
        F.struct(*(expr.alias(name) for name, expr in exprs.items()))
        for exprs in row_exprs
    )
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))


def classification_metrics(
    scored_df: DataFrame, label_col: str, prediction_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts, accuracy, and positive-class precision, recall and F1. Division by zero gives 0."""
    cells = {"tp": (1, 1), "fp": (0, 1), "fn": (1, 0), "tn": (0, 0)}
    counts_df = scored_df.groupBy(*by).agg(
        *(
            F.count_if(
                (F.col(label_col) == actual) & (F.col(prediction_col) == predicted)
            ).alias(name)
            for name, (actual, predicted) in cells.items()
        )
    )
    tp, fp, fn, tn = map(F.col, cells)
    return counts_df.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tp + fp + fn + tn),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def confusion_matrix(
    scored_df: DataFrame, label_col: str, prediction_col: str
) -> DataFrame:
    """Return the ``row_count`` for all four combinations of ``actual`` and ``predicted``."""
    cells = [
        {
            "actual": F.lit(actual),
            "predicted": F.lit(predicted),
            "row_count": F.count_if(
                (F.col(label_col) == actual) & (F.col(prediction_col) == predicted)
            ),
        }
        for actual, predicted in product(CLASSES, CLASSES)
    ]
    return _aggregate_to_rows(scored_df, cells)


def classification_report(
    scored_df: DataFrame,
    label_col: str,
    prediction_col: str,
    splits: Mapping[str, Column],
) -> DataFrame:
    """Compute counts, precision, recall, F1 and accuracy per split and class. ``splits`` maps names to row filters."""
    actual = F.col(label_col)
    predicted = F.col(prediction_col)
    row_exprs = [
        {
            "side": F.lit(split_name),
            "label": F.lit(class_label),
            "support": F.count_if(in_split & (actual == class_label)),
            "predicted": F.count_if(in_split & (predicted == class_label)),
            "correct": F.count_if(
                in_split & (actual == class_label) & (predicted == class_label)
            ),
            "accuracy": ratio_or_zero(
                F.count_if(in_split & (actual == predicted)), F.count_if(in_split)
            ),
        }
        for (split_name, in_split), class_label in product(splits.items(), CLASSES)
    ]
    support, predicted_count, correct_count = map(
        F.col, ("support", "predicted", "correct")
    )
    return _aggregate_to_rows(scored_df, row_exprs).select(
        "side",
        "label",
        support,
        predicted_count,
        correct_count,
        ratio_or_zero(correct_count, predicted_count).alias("precision"),
        ratio_or_zero(correct_count, support).alias("recall"),
        ratio_or_zero(2 * correct_count, support + predicted_count).alias("f1"),
        "accuracy",
    )


def roc_auc(
    scored_df: DataFrame, label_col: str, score_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ROC AUC of each score column, or null if either class is absent.

    AUC is the fraction of positive-negative pairs ranked correctly, with ties counting as half.
    To avoid a cross join, rows are counted per distinct score and positives are weighted by the
    cumulative count of lower-scoring negatives. Null scores are excluded per column.
    """
    scores_df = scored_df.select(
        label_col, *(F.col(name).cast("double") for name in score_cols)
    )
    counts_df = (
        scores_df.unpivot(label_col, list(score_cols), "score_column", "score")
        .filter(F.isnotnull("score"))
        .groupBy("score_column", "score")
        .agg(
            F.count_if(F.col(label_col) == 1).alias("ones"),
            F.count_if(F.col(label_col) == 0).alias("zeros"),
        )
    )
    cumulative_df = with_running_aggregates(
        checkpoint_to_shared_folder(counts_df), ["score_column"], "score", ["zeros"]
    )
    # Use decimals: pair counts can overflow a bigint, and a sum of doubles depends on summation order.
    doubled_pair_count = F.col("ones").cast("decimal(18,0)") * (
        2 * F.col("zeros_upto") - F.col("zeros")
    ).cast("decimal(18,0)")
    positives = F.zeroifnull(F.sum("ones"))
    negatives = F.zeroifnull(F.sum("zeros"))
    return (
        pad_missing_groups(cumulative_df, "score_column", score_cols)
        .groupBy("score_column")
        .agg(
            positives.alias("positives"),
            negatives.alias("negatives"),
            F.try_divide(
                F.sum(doubled_pair_count).cast("double"), 2.0 * positives * negatives
            ).alias("roc_auc"),
        )
    )


def regression_metrics(
    scored_df: DataFrame, label_col: str, forecasts: Mapping[str, Column]
) -> DataFrame:
    """Compute MAE, RMSE and WAPE for each named forecast, after clipping negative forecasts to 0.

    WAPE is total absolute error divided by total actuals, so it is robust to low-volume weeks.
    """

    def build_metric_exprs(name: str, forecast: Column) -> dict[str, Column]:
        abs_error = F.abs(clip_at_zero(forecast) - F.col(label_col))
        return {
            "forecast": F.lit(name),
            "test_rows": F.count("*"),
            "mae": F.avg(abs_error),
            "rmse": F.sqrt(F.avg(abs_error * abs_error)),
            "wape": F.try_divide(F.sum(abs_error), F.sum(label_col)),
        }

    return _aggregate_to_rows(
        scored_df,
        [build_metric_exprs(name, forecast) for name, forecast in forecasts.items()],
    )
