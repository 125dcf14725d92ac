"""Drift queries on the late-delivery features built from a folder of ``raw_`` Parquet tables.

Orders purchased before ``CURRENT_FROM`` form the baseline; orders on or after it form the current sample.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_start
from orderloom.ml import metrics
from orderloom.ml.experiment import Experiment
from orderloom.ml.layout import filter_complete_rows
from orderloom.ml.specs import DELAY, REVIEW
from orderloom.monitoring import drift
from orderloom.monitoring.approximate import approx_wasserstein
from orderloom.monitoring.monitor import MonitorReport, monitor_classifier
from orderloom.monitoring.periods import drift_by_period
from orderloom.plans.features import DISTANCE
from orderloom.plans.warehouse import Warehouse
from orderloom.session import checkpoint_to_shared_folder
from orderloom.sources.schemas import CATEGORY

CURRENT_FROM = "2018-01-01"

AMOUNT_COLUMNS = ("order_price", "order_freight_value", "order_total_payment_value")
NUMERIC_COLUMNS = (DISTANCE, *AMOUNT_COLUMNS, "item_count", "max_installments")
FLAG_COLUMNS = ("is_weekend", "is_late")
LOW_CARDINALITY_COLUMNS = (*DELAY.categorical, "payment_methods_count", *FLAG_COLUMNS)
PURCHASE_BEHAVIOR_COLUMNS = ("customer_state", "day_of_week", "payment_methods_count")
REPORT_COLUMNS = (*DELAY.features, DELAY.label)


def _is_current() -> Column:
    return F.col("order_date") >= CURRENT_FROM


def _load_orders(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return Warehouse.from_exports(spark, folder).orders("order_date", *columns)


def _load_categorised_orders(
    spark: SparkSession, folder: str, *columns: str
) -> DataFrame:
    return _load_orders(spark, folder, CATEGORY, *columns).filter(F.isnotnull(CATEGORY))


def _load_report_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Load complete, dated orders. Distances are rounded to metres so numerical noise cannot inflate cardinality."""
    dated_orders = _load_orders(spark, folder, *REPORT_COLUMNS).filter(
        F.isnotnull("order_date")
    )
    return filter_complete_rows(dated_orders, DELAY).withColumn(
        DISTANCE, F.round(DISTANCE, 3)
    )


def drift_wasserstein(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Wasserstein drift for each numeric feature."""
    return drift.wasserstein(
        _load_orders(spark, folder, *NUMERIC_COLUMNS), NUMERIC_COLUMNS, _is_current()
    )


def approx_drift_wasserstein(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate Wasserstein drift for each numeric feature without sorting the values."""
    return approx_wasserstein(
        checkpoint_to_shared_folder(_load_orders(spark, folder, *NUMERIC_COLUMNS)),
        NUMERIC_COLUMNS,
        _is_current(),
    )


def drift_jensen_shannon(spark: SparkSession, folder: str) -> DataFrame:
    """Compute Jensen-Shannon drift for each categorical or low-cardinality feature."""
    return drift.jensen_shannon(
        _load_orders(spark, folder, *LOW_CARDINALITY_COLUMNS),
        LOW_CARDINALITY_COLUMNS,
        _is_current(),
    )


def drift_ks(spark: SparkSession, folder: str) -> DataFrame:
    """Run the Kolmogorov-Smirnov test on order amounts, per category."""
    return drift.ks_test(
        _load_categorised_orders(spark, folder, *AMOUNT_COLUMNS),
        AMOUNT_COLUMNS,
        _is_current(),
        [CATEGORY],
    )


def drift_chi_square(spark: SparkSession, folder: str) -> DataFrame:
    """Run the chi-square test on customer state, day of week and payment method count, per category."""
    orders = _load_categorised_orders(spark, folder, *PURCHASE_BEHAVIOR_COLUMNS)
    return drift.chi_square_test(
        orders, PURCHASE_BEHAVIOR_COLUMNS, _is_current(), [CATEGORY]
    )


def drift_z_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run the two-proportion z-test on weekend purchase and late delivery rates, per category."""
    return drift.z_test(
        _load_categorised_orders(spark, folder, *FLAG_COLUMNS),
        FLAG_COLUMNS,
        _is_current(),
        [CATEGORY],
    )


def drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Run the appropriate test for every feature and the label, and flag dataset-level drift."""
    return drift.drift_report(
        _load_report_orders(spark, folder), REPORT_COLUMNS, _is_current()
    )


def drift_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Build a drift report per month of current data. Excludes the ``month`` feature, which would always drift."""
    month = F.when(_is_current(), month_start(F.col("order_date")))
    orders = _load_report_orders(spark, folder).withColumn("month_start", month)
    return drift_by_period(
        orders, [name for name in REPORT_COLUMNS if name != "month"], "month_start"
    ).drop("n_ref")


def classification_report(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate late delivery as a predictor of negative reviews on the baseline and current samples."""
    reviewed_orders = Warehouse.from_exports(spark, folder).reviewed_orders(
        "order_date", REVIEW.label, "was_late"
    )
    sample_filters = {"ref": ~_is_current(), "cur": _is_current()}
    return metrics.classification_report(
        reviewed_orders, REVIEW.label, "was_late", sample_filters
    )


def _train_and_monitor(spark: SparkSession, folder: str) -> MonitorReport:
    experiment = Experiment(spark, folder)
    experiment.train(DELAY)
    return monitor_classifier(
        spark, experiment.marts, experiment.registry.folder, f"{experiment.root}/report"
    )


def monitor_delivery_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Train the late-delivery classifier, run the monitoring job on it, and return the drift report."""
    return _train_and_monitor(spark, folder).drift


def monitor_classifier_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Train and monitor the late-delivery classifier, and return its train and test precision, recall and F1."""
    return _train_and_monitor(spark, folder).classes
