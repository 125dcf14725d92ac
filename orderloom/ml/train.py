"""Training job: fit a model on its feature table, evaluate it on the test set, and register it."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.numeric import indicator
from orderloom.ml import demand, metrics
from orderloom.ml.layout import (
    FeatureLayout,
    filter_complete_rows,
    summarize_completeness,
)
from orderloom.ml.model import SCORE, FittedModel, fit_boosting, fit_forest
from orderloom.ml.registry import Registry, RunRecord
from orderloom.ml.specs import ModelSpec
from orderloom.ml.split import Split, stratified_split
from orderloom.plans.warehouse import read_mart
from orderloom.session import checkpoint_to_shared_folder, run_in_parallel
from orderloom.sources.tables import read_table, replace_table, table_path

# Artifact tables that a run writes alongside its model.
TEST_PREDICTIONS = "test_predictions"
IMPORTANCES = "feature_importances"
CONFUSION_MATRIX = "confusion_matrix"
TOP_SERIES = "top_series_backtest"

_log = logging.getLogger(__name__)


class EmptyTrainingSetError(ValueError):
    """Raised when the feature table yields no training rows. No version is registered."""


@dataclass(frozen=True)
class TrainingRun:
    """A registered run: its record, model, input rows with their ``split`` column, and artifact folder."""

    record: RunRecord
    model: FittedModel
    rows: DataFrame
    folder: str

    def artifact(self, name: str) -> DataFrame:
        return read_table(self.rows.sparkSession, self.folder, name)


def train_from_warehouse(
    spark: SparkSession, spec: ModelSpec, warehouse_folder: str, registry_folder: str
) -> TrainingRun:
    """Train a model on its stored feature mart."""
    return train(
        spec,
        read_mart(spark, warehouse_folder, spec.mart),
        Registry(spark, registry_folder),
    )


def train(spec: ModelSpec, features: DataFrame, registry: Registry) -> TrainingRun:
    """Train on a stored or checkpointed feature table and register the result as a new version.

    The version is promoted to champion if there is none, or if its test ROC AUC is strictly higher
    (classifiers) or its test WAPE strictly lower (forecaster) than the current champion's.
    """
    return train_versions(spec, [features], registry)[0]


def train_versions(
    spec: ModelSpec, feature_tables: Sequence[DataFrame], registry: Registry
) -> list[TrainingRun]:
    """Train on each of one or more feature tables, registering versions in order until the first failure.

    Saving and evaluating a model leave most cores idle, so the next model is fitted concurrently. Two fits
    never overlap, because each holds all its rows in executor memory.
    """
    fit = _fit_classifier if spec.is_classifier else _fit_forecaster

    def register_and_log(register: Callable[[Registry], TrainingRun]) -> TrainingRun:
        run = register(registry)
        record = run.record
        _log.info(
            "%s version %d: %s; champion is %d",
            spec.name,
            record.version,
            record.metrics,
            record.champion_version,
        )
        return run

    runs, pending = [], fit(spec, feature_tables[0])
    for features in feature_tables[1:]:
        run, pending = run_in_parallel(
            registry.spark,
            partial(register_and_log, pending),
            partial(fit, spec, features),
        )
        runs.append(run)
    return [*runs, register_and_log(pending)]


def split_for_training(spec: ModelSpec, features: DataFrame) -> Split:
    """Split a classifier's complete rows into train and test sets. Deterministic, so monitoring can reproduce it."""
    (key,) = spec.key
    return stratified_split(filter_complete_rows(features, spec), spec.label, key)


def classify(model: FittedModel, rows: DataFrame) -> DataFrame:
    """Score the rows, adding ``probability`` and ``prediction`` (the more likely class, 0 or 1)."""
    scored = model.score(model.spread(rows)).withColumnRenamed(SCORE, "probability")
    return scored.withColumn("prediction", indicator(F.col("probability") > 0.5))


def _filter_split(rows: DataFrame, split_name: str) -> DataFrame:
    return rows.filter(F.col("split") == split_name)


def _write_artifact(df: DataFrame, folder: str, name: str) -> DataFrame:
    return replace_table(df, table_path(folder, name))


def _fit_classifier(
    spec: ModelSpec, features: DataFrame
) -> Callable[[Registry], TrainingRun]:
    completeness, layout, split = run_in_parallel(
        features.sparkSession,
        summarize_completeness(features, spec).first,
        lambda: FeatureLayout.fit(filter_complete_rows(features, spec), spec),
        lambda: split_for_training(spec, features),
    )
    if not split.train_sizes:
        raise EmptyTrainingSetError(f"{spec.name} has no rows to train on")
    _log.info(
        "%s: %d rows (%.1f%%) are incomplete",
        spec.name,
        completeness.dropped_rows,
        100 * completeness.dropped_share,
    )
    model = fit_forest(
        _filter_split(split.rows, "train"), spec, layout, split.train_sizes
    )
    return partial(_register_classifier, model, split, completeness)


def _register_classifier(
    fitted: FittedModel, split: Split, kept: Row, registry: Registry
) -> TrainingRun:
    spark = registry.spark
    spec = fitted.spec
    folder = registry.new_artifact_folder(fitted.spec)
    model = fitted.save(spark, folder)

    def evaluate() -> dict[str, float | None]:
        scored = classify(model, _filter_split(split.rows, "test"))
        predictions = _write_artifact(
            scored.select(*spec.key, spec.label, "probability", "prediction"),
            folder,
            TEST_PREDICTIONS,
        )
        _write_artifact(
            metrics.confusion_matrix(predictions, spec.label, "prediction"),
            folder,
            CONFUSION_MATRIX,
        )
        metrics_row = metrics.classification_metrics(
            predictions, spec.label, "prediction"
        ).first()
        auc = metrics.roc_auc(predictions, spec.label, ["probability"]).first().roc_auc
        return {
            name: metrics_row[name]
            for name in ("accuracy", "precision", "recall", "f1")
        } | {"roc_auc": auc}

    test_metrics, _ = run_in_parallel(
        spark,
        evaluate,
        lambda: _write_artifact(model.importances(spark), folder, IMPORTANCES),
    )
    counts = {
        "total_rows": kept.total_rows,
        "dropped_rows": kept.dropped_rows,
        "train_rows": sum(split.train_sizes.values()),
        "test_rows": sum(split.test_sizes.values()),
    }
    record = registry.register(
        model, folder, counts, test_metrics | {"dropped_share": kept.dropped_share}
    )
    return TrainingRun(record, model, split.rows, folder)


def _fit_forecaster(
    spec: ModelSpec, weekly: DataFrame
) -> Callable[[Registry], TrainingRun]:
    rows = checkpoint_to_shared_folder(demand.lag_features(weekly))
    counts = rows.agg(
        F.count_if(F.col("split") == "train").alias("train_rows"),
        F.count_if(F.col("split") == "test").alias("test_rows"),
        F.count_distinct(*spec.categorical).alias("categories"),
    ).first()
    if not counts.train_rows:
        raise EmptyTrainingSetError(f"{spec.name} has no rows to train on")
    model = fit_boosting(
        _filter_split(rows, "train"),
        spec,
        FeatureLayout.fit(rows, spec),
        counts.train_rows,
    )
    return partial(_register_forecaster, model, rows, counts)


def _register_forecaster(
    model: FittedModel, rows: DataFrame, counts: Row, registry: Registry
) -> TrainingRun:
    spark = registry.spark
    spec = model.spec
    folder = registry.new_artifact_folder(model.spec)

    def evaluate() -> dict[str, float | None]:
        scored = model.score(_filter_split(rows, "test")).withColumnRenamed(
            SCORE, spec.score_column
        )
        predictions = _write_artifact(
            scored.select(*spec.key, spec.label, spec.score_column),
            folder,
            TEST_PREDICTIONS,
        )
        _write_artifact(
            demand.filter_top_category(rows, predictions), folder, TOP_SERIES
        )
        metrics_row = metrics.regression_metrics(
            predictions, spec.label, {spec.name: F.col(spec.score_column)}
        ).first()
        return {name: metrics_row[name] for name in ("mae", "rmse", "wape")}

    test_metrics, _ = run_in_parallel(
        spark, evaluate, partial(_save_model, spark, model, folder)
    )
    forecast_params = {"lags": demand.LAGS, "test_weeks": demand.TEST_WEEKS}
    return TrainingRun(
        registry.register(
            model, folder, counts.asDict() | forecast_params, test_metrics
        ),
        model,
        rows,
        folder,
    )


def _save_model(spark: SparkSession, model: FittedModel, folder: str) -> None:
    model.save(spark, folder)
    _write_artifact(model.importances(spark), folder, IMPORTANCES)
