"""Tests for physical plan properties that matter only at scale and do not show up in results on small data."""

import re

import pytest
from pyspark.sql import functions as F
from orderloom.plans import queries, reports
from orderloom.plans.warehouse import Warehouse
from orderloom.sources.schemas import SOURCE_TABLES
from orderloom.sources.tables import SourceFolder
from tests.support import get_physical_plan, settings

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
# Adaptive query execution (AQE) size thresholds, scaled down to the test data.
TINY_SKEW_THRESHOLDS = NO_BROADCASTS | {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_scanned_tables(df):
    return sorted({re.search(r"(\w+)\.parquet", path)[1] for path in df.inputFiles()})


@pytest.mark.parametrize(
    ("query", "tables"),
    [
        (
            queries.top_categories_by_revenue,
            "category_translation order_items products",
        ),
        (queries.top_sellers_by_revenue, "order_items sellers"),
        (queries.monthly_revenue, "order_items orders"),
        (queries.order_value_by_payment_methods, "order_items order_payments"),
        (queries.review_score_by_lateness, "order_items order_reviews orders"),
    ],
)
def test_report_scans_only_required_tables(spark, sample_folder, query, tables):
    assert get_scanned_tables(query(spark, sample_folder)) == [
        f"raw_{name}" for name in tables.split()
    ]


def test_worst_review_prunes_comment_columns(spark, sample_folder):
    assert "review_comment" not in get_physical_plan(
        queries.worst_review(spark, sample_folder)
    )


def test_year_filter_is_pushed_down_to_fact_table_scan(spark, sample_marts):
    plan = get_physical_plan(
        reports.monthly_revenue(Warehouse.from_marts(spark, sample_marts), 2018)
    )
    assert "GreaterThanOrEqual(order_date,2018-01-01)" in plan
    assert "Join" not in plan


@pytest.mark.parametrize(
    ("table", "column", "join_key"),
    [
        ("order_items", "product_id", "product_id"),
        ("order_items", "seller_id", "seller_id"),
        ("orders", "customer_id", "customer_id"),
        ("customers", "customer_zip_code_prefix", "zip_code_prefix"),
    ],
)
def test_hot_key_triggers_skew_join_optimization(
    spark, large_folder, table, column, join_key
):
    sources = {name: SourceFolder(spark, large_folder)[name] for name in SOURCE_TABLES}
    skewed_key = F.when(
        F.pmod(F.xxhash64(SOURCE_TABLES[table].row_key[0]), 3) == 0, "hot"
    ).otherwise(F.col(column))
    sources[table] = (
        sources[table].withColumn(column, skewed_key).repartition(4).checkpoint()
    )
    with settings(spark, TINY_SKEW_THRESHOLDS):
        features_df = Warehouse(sources)["ml_delivery_delay_features"]
        features_df.collect()
    assert re.search(
        rf"Join\(skew=true\) \[{join_key}#", get_physical_plan(features_df)
    )
