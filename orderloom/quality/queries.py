"""Data quality checks over a folder of ``raw_`` Parquet tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.relational import union_all
from orderloom.plans.warehouse import Warehouse
from orderloom.quality import suite
from orderloom.sources.schemas import (
    FOREIGN_KEYS,
    ORDER_STATUSES,
    REVIEW_SCORES,
    SOURCE_TABLES,
    Field,
)
from orderloom.sources.tables import SourceFolder

# Columns that are easily mistaken for unique keys.
ASSUMED_UNIQUE = (
    ("order_reviews", "review_id"),
    ("order_reviews", "order_id"),
    ("customers", "customer_unique_id"),
    ("orders", "customer_id"),
)
ACCEPTED_VALUES = (
    ("orders", "order_status", ORDER_STATUSES),
    ("order_reviews", "review_score", REVIEW_SCORES),
)
CANDIDATE_KEYS = (
    ("orders", ("order_id",)),
    ("order_items", ("order_id", "order_item_id")),
    ("order_items", ("order_id", "product_id")),
    ("order_payments", ("order_id", "payment_sequential")),
    ("order_reviews", ("review_id",)),
    ("order_reviews", ("review_id", "order_id")),
    (
        "geolocation",
        ("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng"),
    ),
)


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*(F.lit(label).alias(name) for name, label in labels.items()), "*")


def staging_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of the 30 data tests on the staging models."""
    return suite.run_tests(
        Warehouse.from_exports(spark, folder), suite.STAGING_TESTS
    ).drop("model_rows")


def mart_test_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the results of the 19 data tests on the star schema, without materializing it first."""
    warehouse = Warehouse.from_exports(spark, folder)
    tested_columns = dict.fromkeys(
        test.target[1] for test in suite.MART_TESTS if test.target[0] == "fact_orders"
    )
    return suite.run_tests(
        warehouse.using(fact_orders=warehouse.facts(*tested_columns)), suite.MART_TESTS
    ).drop("model_rows")
