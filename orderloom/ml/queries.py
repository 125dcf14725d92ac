"""Feature preparation, training and scoring, run from a folder of ``raw_`` Parquet tables.

Queries that need a model first materialize its feature mart, then train it using a new scratch registry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.ml import demand, metrics, split, train
from orderloom.ml.experiment import Experiment
from orderloom.ml.layout import (
    FeatureLayout,
    filter_complete_rows,
    summarize_completeness,
)
from orderloom.ml.specs import DELAY, DEMAND, MODELS, REVIEW, ModelSpec
from orderloom.operators.relational import union_all
from orderloom.plans.warehouse import Warehouse
from orderloom.session import checkpoint_to_shared_folder, parallel_map, create_local_df
from orderloom.sources.schemas import CATEGORY
from orderloom.sources.tables import read_input, read_table, replace_table, table_path

CANDIDATE_SCORE_COLUMNS = (
    "delivery_days",
    "delivery_delta_days",
    "was_late",
    "item_count",
    "order_price",
)
FIRST_TRAINING_DAY = "2018-07-01"

_BACKTEST_SCHEMA = f"{CATEGORY} string, week_start date, items_sold bigint, predicted_items_sold double"
_FORECAST_SCHEMA = (
    f"{CATEGORY} string, horizon int, week_start date, lag_1 double, lag_2 double, lag_3 double, lag_4 double, "
    "rolling_mean_4 double, predicted_items_sold double"
)


def _load_weekly_demand(spark: SparkSession, folder: str) -> DataFrame:
    return checkpoint_to_shared_folder(
        Warehouse.from_exports(spark, folder)[DEMAND.mart]
    )


def _load_complete_orders(spark: SparkSession, folder: str) -> DataFrame:
    return filter_complete_rows(
        Warehouse.from_exports(spark, folder)[DELAY.mart], DELAY
    )


def _warehouse_with_delay_features(spark: SparkSession, folder: str) -> Warehouse:
    """Return a warehouse with the delay features checkpointed for reuse by the review features."""
    warehouse = Warehouse.from_exports(spark, folder)
    return warehouse.using(
        ml_delivery_delay_features=checkpoint_to_shared_folder(warehouse[DELAY.mart])
    )


def drop_incomplete_features(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many training rows are dropped for each classifier because of missing features."""
    warehouse = _warehouse_with_delay_features(spark, folder)
    return union_all(
        summarize_completeness(warehouse[spec.mart], spec) for spec in (DELAY, REVIEW)
    )


def feature_layout(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encoded features of all three models with their vector positions."""
    warehouse = _warehouse_with_delay_features(spark, folder)

    def build_layout_table(spec: ModelSpec) -> DataFrame:
        df = (
            filter_complete_rows(warehouse[spec.mart], spec)
            if spec.is_classifier
            else demand_lag_features(spark, folder)
        )
        return (
            FeatureLayout.fit(df, spec)
            .to_table(spark)
            .select(F.lit(spec.name).alias("model_name"), "*")
        )

    return union_all(parallel_map(spark, build_layout_table, MODELS))


def one_hot_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the design matrix for the late-delivery classifier."""
    df = checkpoint_to_shared_folder(
        _load_complete_orders(spark, folder).select(
            *DELAY.key, DELAY.label, *DELAY.features
        )
    )
    return df.select(
        *DELAY.key,
        DELAY.label,
        FeatureLayout.fit(df, DELAY).encode(df).alias("features"),
    )


def stratified_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each order with complete late-delivery features to the train or test set."""
    df = checkpoint_to_shared_folder(
        _load_complete_orders(spark, folder).select("order_id", DELAY.label)
    )
    return split.stratified_split(df, DELAY.label, "order_id").rows


def balanced_class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training row count and class weight for on-time and late orders."""
    class_sizes = (
        _load_complete_orders(spark, folder).groupBy(DELAY.label).count().collect()
    )
    train_sizes, _ = split.allocate_split_sizes(dict(map(tuple, class_sizes)))
    rows = [
        (label, train_sizes[label], weight)
        for label, weight in split.balanced_weights(train_sizes).items()
    ]
    return create_local_df(spark, rows, "is_late int, train_rows bigint, weight double")


def fill_week_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return a gap-filled weekly series for each high-volume category."""
    return demand.continuous_weeks(_load_weekly_demand(spark, folder))


def demand_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build the forecasting dataset with lags, rolling mean, calendar features and train/test split."""
    return demand.lag_features(_load_weekly_demand(spark, folder))


def classification_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the baseline rule "a late order gets a negative review" per customer state."""
    reviewed_df = Warehouse.from_exports(spark, folder).reviewed_orders(
        "customer_state", REVIEW.label, "was_late"
    )
    return metrics.classification_metrics(
        reviewed_df, REVIEW.label, "was_late", by=["customer_state"]
    )


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the confusion matrix of the rule "a late order gets a negative review" over all reviewed orders."""
    reviewed_df = Warehouse.from_exports(spark, folder).reviewed_orders(
        REVIEW.label, "was_late"
    )
    return metrics.confusion_matrix(reviewed_df, REVIEW.label, "was_late")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the ROC AUC of each candidate score column as a predictor of negative reviews."""
    reviewed_df = Warehouse.from_exports(spark, folder).reviewed_orders(
        REVIEW.label, *CANDIDATE_SCORE_COLUMNS
    )
    return metrics.roc_auc(reviewed_df, REVIEW.label, CANDIDATE_SCORE_COLUMNS)


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Compute error metrics for the three naive demand forecasts on the test set."""
    test_df = demand_lag_features(spark, folder).filter(F.col("split") == "test")
    return metrics.regression_metrics(test_df, DEMAND.label, demand.naive_forecasts())


def _train_and_classify_orders(
    spark: SparkSession, folder: str, spec: ModelSpec
) -> DataFrame:
    try:
        run = Experiment(spark, folder).train(spec)
    except train.EmptyTrainingSetError:
        schema = f"order_id string, {spec.label} int, split string, probability double, prediction int"
        return create_local_df(spark, [], schema)
    scored_train_df = train.classify(
        run.model, run.rows.filter(F.col("split") == "train")
    )
    scored_test_df = run.artifact(train.TEST_PREDICTIONS).withColumn(
        "split", F.lit("test")
    )
    return scored_train_df.select(
        *spec.key, spec.label, "split", "probability", "prediction"
    ).unionByName(scored_test_df)


def train_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Train the late-delivery classifier and return predictions for all orders with complete features."""
    return _train_and_classify_orders(spark, folder, DELAY)


def train_review_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Train the negative-review classifier and return predictions for all orders with complete features."""
    return _train_and_classify_orders(spark, folder, REVIEW)


def top_feature_importances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 15 feature importances of the negative-review classifier."""
    return Experiment(spark, folder).train(REVIEW).artifact(train.IMPORTANCES)


def _run_demand_backtest(
    spark: SparkSession, folder: str, artifact_name: str
) -> DataFrame:
    try:
        return Experiment(spark, folder).train(DEMAND).artifact(artifact_name)
    except train.EmptyTrainingSetError:
        return create_local_df(spark, [], _BACKTEST_SCHEMA)


def train_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Train the demand forecaster and return its one-week-ahead forecasts for the test weeks."""
    return _run_demand_backtest(spark, folder, train.TEST_PREDICTIONS)


def top_series_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and forecast demand over the test weeks for the top-selling category."""
    return _run_demand_backtest(spark, folder, train.TOP_SERIES)


def retrain_and_promote(
    spark: SparkSession, folder: str, cutoff_date: str = FIRST_TRAINING_DAY
) -> DataFrame:
    """Train the late-delivery classifier on orders before ``cutoff_date``, retrain on all, and return the run history."""
    experiment = Experiment(spark, folder)
    orders_df = experiment.warehouse.orders(
        *DELAY.key, "order_date", DELAY.label, *DELAY.features
    )
    features_df = replace_table(orders_df, table_path(experiment.marts, DELAY.mart))
    pre_cutoff_df = features_df.filter(F.col("order_date") < cutoff_date)
    train.train_versions(DELAY, [pre_cutoff_df, features_df], experiment.registry)
    return experiment.registry.history().select(
        "model_name",
        "version",
        *(F.col("counts")[name].alias(name) for name in ("train_rows", "test_rows")),
        F.size("feature_names").alias("n_features"),
        *(
            F.col("metrics")[name].alias(name)
            for name in ("accuracy", "precision", "recall", "f1", "roc_auc")
        ),
        "promoted",
        "is_champion",
    )
