"""Test the warehouse built from the hand-written shop fixture against manually calculated results."""

import shutil
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from orderloom.assistant.sandbox import StarSchema
from orderloom.jobs.refresh import RUN_STATUS, TEST_REPORT, refresh_warehouse
from orderloom.ml.specs import DELAY
from orderloom.ml.train import train_from_warehouse
from orderloom.plans import reports
from orderloom.plans.warehouse import MARTS, Warehouse
from orderloom.quality import suite
from orderloom.sources.tables import read_table
from tests.support import assert_rows, rows


@pytest.fixture(scope="module")
def warehouse(spark, shop):
    return Warehouse.from_marts(spark, str(shop / "warehouse"))


def test_dim_geography_averages_coordinates_and_breaks_city_ties_alphabetically(
    warehouse,
):
    assert_rows(
        warehouse["dim_geography"],
        [("01037", 0.0, 0.0, "a", "SP"), ("20000", 0.0, 1.0, "rio", "RJ")],
    )


def test_dim_date_covers_orders_without_items(warehouse):
    date_range_df = warehouse["dim_date"].agg(
        F.min("date_day"), F.max("date_day"), F.count("*")
    )
    assert_rows(date_range_df, [(date(2017, 1, 1), date(2017, 2, 2), 33)])


def test_payments_repeat_on_items_but_count_once_per_order(warehouse):
    first_order_df = warehouse["fact_orders"].filter("order_id = 'o1'")
    payments_df = first_order_df.select(
        "order_total_payment_value", "payment_methods_count", "max_installments"
    )
    assert_rows(payments_df, [(Decimal(100), 2, 3)] * 3)
    assert_rows(
        reports.order_value_by_payment_methods(warehouse),
        [(1, Decimal(50), 1), (2, Decimal(100), 1), (None, None, 1)],
    )


def test_reports_return_rows_in_expected_sort_order(warehouse):
    top_categories = [
        tuple(row) for row in reports.top_categories_by_revenue(warehouse).collect()
    ]
    assert top_categories == [
        ("toys", 1, 60),
        ("jardim", 1, 45),
        ("art", 1, 10),
        (None, 1, 7),
    ]
    assert [tuple(row) for row in reports.orders_by_status(warehouse).collect()] == [
        ("delivered", 2),
        ("shipped", 1),
    ]


def test_mean_delivery_time_is_weighted_by_item(warehouse):
    assert_rows(reports.delivery_days_by_state(warehouse), [("RJ", Decimal("4.0"), 4)])


def test_seller_and_category_are_selected_independently_and_noon_on_estimated_date_is_late(
    warehouse,
):
    features_df = warehouse["ml_delivery_delay_features"].select(
        "order_id",
        "seller_id",
        "product_category_name_en",
        F.round("seller_customer_distance_km", 3),
        "is_late",
    )
    assert_rows(
        features_df, [("o1", "s1", "art", 111.195, 0), ("o2", "s2", "jardim", 0.0, 1)]
    )


def test_review_features_use_lowest_current_score_per_order(warehouse):
    features_df = warehouse["ml_review_features"].select(
        "delivery_delta_days", "review_score", "is_negative_review"
    )
    assert_rows(features_df, [(0.0, 4, 0), (0.5, 2, 1)])


def test_stored_marts_and_reports_match_those_derived_from_exports(
    spark, sample_folder, sample_marts
):
    stored = Warehouse.from_marts(spark, sample_marts)
    derived = Warehouse.from_exports(spark, sample_folder)
    for name in MARTS:
        assert stored[name].dtypes == derived[name].dtypes
        assert_rows(stored[name], derived[name])
    for report in reports.REPORTS.values():
        assert_rows(report(stored), report(derived))


def test_refresh_fully_overwrites_previous_build(
    spark, shop, awkward_folder, warehouse, tmp_path
):
    warehouse_dir = str(tmp_path)
    assert (
        refresh_warehouse(
            spark, awkward_folder, warehouse_dir, loaded=False, facts_by_month=True
        ).failed_tests
        > 0
    )
    assert read_table(spark, warehouse_dir, RUN_STATUS).first().status == "failed"

    result = refresh_warehouse(spark, str(shop / "sources"), warehouse_dir)
    assert_rows(read_table(spark, warehouse_dir, RUN_STATUS), [("passed", 0)])
    for name in MARTS:
        assert_rows(read_table(spark, warehouse_dir, name), warehouse[name])
    summary = {model: metrics for model, *metrics in rows(result.summary())}
    assert len(summary) == 21
    assert summary["fact_orders"] == [5, 9, 0, Decimal(122)]
    assert summary["int_order_payments_summary"] == [2, 0, 0, None]
    assert spark.table("stg_order_reviews").count() == 3


def test_failed_build_skips_tests_and_clears_previous_report(spark, shop, tmp_path):
    refresh_warehouse(spark, str(shop / "sources"), str(tmp_path))
    with pytest.raises(FileNotFoundError):
        refresh_warehouse(spark, str(tmp_path / "absent"), str(tmp_path))
    assert_rows(read_table(spark, str(tmp_path), RUN_STATUS), [("error", None)])
    assert read_table(spark, str(tmp_path), TEST_REPORT).isEmpty()


def test_readers_reject_partially_refreshed_warehouse(
    spark, shop, tiny_folder, tmp_path
):
    warehouse_dir = str(tmp_path / "warehouse")
    corrupt_source_dir = tmp_path / "broken"
    refresh_warehouse(spark, str(shop / "sources"), warehouse_dir)
    shutil.copytree(tiny_folder, corrupt_source_dir, copy_function=shutil.copyfile)
    (corrupt_source_dir / "raw_order_payments.parquet").write_text(
        "A corrupt file, made up for the test."
    )
    with pytest.raises(Py4JJavaError, match="raw_order_payments"):
        refresh_warehouse(spark, str(corrupt_source_dir), warehouse_dir, loaded=False)
    for reader in (
        Warehouse.from_marts,
        StarSchema,
        lambda *_: train_from_warehouse(spark, DELAY, warehouse_dir, warehouse_dir),
    ):
        with pytest.raises(FileNotFoundError, match="has not finished"):
            reader(spark, warehouse_dir)
    refresh_warehouse(spark, str(shop / "sources"), warehouse_dir)
    assert Warehouse.from_marts(spark, warehouse_dir)["fact_orders"].count() == 5


def test_suite_has_thirty_staging_and_nineteen_mart_tests():
    assert (len(set(suite.STAGING_TESTS)), len(set(suite.MART_TESTS))) == (30, 19)
