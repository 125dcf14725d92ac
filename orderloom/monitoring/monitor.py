"""Monitoring job: compare a champion classifier's training set with its test set."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.ml.layout import FeatureLayout
from orderloom.ml.metrics import classification_metrics, classification_report
from orderloom.ml.registry import Registry
from orderloom.ml.specs import DELAY, ModelSpec
from orderloom.ml.train import classify, split_for_training
from orderloom.monitoring.cells import COLUMN, count_cells
from orderloom.monitoring.drift import report_from_cells
from orderloom.plans.warehouse import read_mart
from orderloom.session import checkpoint_to_shared_folder, run_in_parallel
from orderloom.sources.tables import replace_table, table_path


@dataclass(frozen=True)
class MonitorReport:
    """The three tables written by a monitoring run."""

    drift: DataFrame
    confusion: DataFrame
    classes: DataFrame


def monitor_classifier(
    spark: SparkSession,
    warehouse_folder: str,
    registry_folder: str,
    report_folder: str,
    spec: ModelSpec = DELAY,
) -> MonitorReport:
    """Reproduce the train/test split, score both sets with the champion, and write the comparison reports.

    ``drift`` covers every encoded feature, the label and the prediction. ``confusion`` holds each
    set's confusion counts and accuracy, and ``classes`` its precision, recall and F1 per class.
    """
    champion, split = run_in_parallel(
        spark,
        lambda: Registry(spark, registry_folder).champion(spec),
        lambda: split_for_training(spec, read_mart(spark, warehouse_folder, spec.mart)),
    )
    monitored_columns = [*spec.features, spec.label, "prediction"]
    side = F.when(F.col("split") == "test", "cur").otherwise("ref").alias("side")
    scored = checkpoint_to_shared_folder(
        classify(champion.model, split.rows).select(side, *monitored_columns)
    )
    sample_filters = {name: F.col("side") == name for name in ("ref", "cur")}

    def write_report(name: str, df: DataFrame) -> DataFrame:
        return replace_table(df, table_path(report_folder, name))

    def build_drift_report() -> DataFrame:
        cells = checkpoint_to_shared_folder(
            count_cells(scored, monitored_columns, sample_filters["cur"])
        )
        sample_sizes = sum(split.train_sizes.values()), sum(split.test_sizes.values())
        return report_from_cells(
            _encoded_cells(cells, champion.model.layout, *sample_sizes)
        )

    return MonitorReport(
        *run_in_parallel(
            spark,
            lambda: write_report("drift", build_drift_report()),
            lambda: write_report(
                "confusion",
                classification_metrics(scored, spec.label, "prediction", by=["side"]),
            ),
            lambda: write_report(
                "classes",
                classification_report(scored, spec.label, "prediction", sample_filters),
            ),
        )
    )


def _encoded_cells(
    cells: DataFrame, layout: FeatureLayout, n_ref: int, n_cur: int
) -> DataFrame:
    """Derive one-hot indicator counts from category counts, which avoids encoding individual rows."""
    indicators = layout.to_table(cells.sparkSession).filter(F.isnotnull("level"))
    level_counts = (
        indicators.withColumnRenamed("source_column", COLUMN)
        .join(cells, [COLUMN, "level"], "left")
        .fillna(0)
    )
    ref_count = F.col("ref_n")
    cur_count = F.col("cur_n")
    indicator_counts = F.stack(
        F.lit(2),
        F.lit(1.0),
        ref_count,
        cur_count,
        F.lit(0.0),
        n_ref - ref_count,
        n_cur - cur_count,
    )
    encoded = level_counts.select(
        F.col("feature_name").alias(COLUMN),
        indicator_counts.alias("value", "ref_n", "cur_n"),
    )
    return cells.filter(F.isnull("level")).unionByName(
        encoded.filter(ref_count + cur_count > 0), allowMissingColumns=True
    )
