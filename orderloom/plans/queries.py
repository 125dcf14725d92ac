"""Warehouse models and reports, computed directly from a folder of ``raw_`` Parquet tables."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.plans import features, reports
from orderloom.plans.warehouse import Warehouse

REPORT_YEAR = 2018


def stg_category_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source and English name of each category, with missing translations backfilled."""
    return Warehouse.from_exports(spark, folder)["stg_category_translation"]


def stg_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return products with misspelled column names corrected."""
    return Warehouse.from_exports(spark, folder)["stg_products"]


def stg_geolocation(spark: SparkSession, folder: str) -> DataFrame:
    """Return all geolocation points, including duplicates, with column prefixes removed."""
    return Warehouse.from_exports(spark, folder)["stg_geolocation"]


def stg_order_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each review."""
    return Warehouse.from_exports(spark, folder)["stg_order_reviews"]


def int_order_payments_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total paid, payment method count and maximum installments per order."""
    return Warehouse.from_exports(spark, folder)["int_order_payments_summary"]


def int_order_items_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Return order items enriched with the English category name and seller state."""
    return Warehouse.from_exports(spark, folder)["int_order_items_enriched"]


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per customer record, without deduplicating by person."""
    return Warehouse.from_exports(spark, folder)["dim_customer"]


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per seller, including sellers with no sales."""
    return Warehouse.from_exports(spark, folder)["dim_seller"]


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per product, with its source and English category names."""
    return Warehouse.from_exports(spark, folder)["dim_product"]


def dim_geography(spark: SparkSession, folder: str) -> DataFrame:
    """Return one centroid, city and state per zip prefix."""
    return Warehouse.from_exports(spark, folder)["dim_geography"]


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per day from the first purchase date to the last."""
    return Warehouse.from_exports(spark, folder)["dim_date"]


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per unit sold, with its order, payment, category and seller attributes."""
    return Warehouse.from_exports(spark, folder)["fact_orders"]


def delivered_order_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per delivered order, the input to both classifiers' feature tables."""
    return Warehouse.from_exports(spark, folder).orders(*features.ROLLUP_COLUMNS)


def worst_review(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lowest score per reviewed order, using the latest record of each review."""
    return features.worst_review(stg_order_reviews(spark, folder))


def ml_delivery_delay_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchase-time features and a late-delivery label for each delivered order."""
    return Warehouse.from_exports(spark, folder)["ml_delivery_delay_features"]


def ml_review_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return purchase and delivery features per reviewed order, labeled by whether its worst review is negative."""
    return Warehouse.from_exports(spark, folder)["ml_review_features"]


def ml_weekly_demand_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count, item count and revenue per week and category."""
    return Warehouse.from_exports(spark, folder)["ml_weekly_demand_features"]


def approx_weekly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekly demand with an approximate order count."""
    return features.approx_weekly_demand(
        Warehouse.from_exports(spark, folder).facts(*features.WEEKLY_DEMAND_INPUTS)
    )


def top_categories_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten categories by revenue."""
    return reports.top_categories_by_revenue(Warehouse.from_exports(spark, folder))


def top_categories_in_year(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return the top ten categories by revenue in the given year."""
    return reports.top_categories_by_revenue(
        Warehouse.from_exports(spark, folder), year=year
    )


def best_selling_categories(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five categories by units sold."""
    return reports.best_selling_categories(Warehouse.from_exports(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue and order count per calendar month."""
    return reports.monthly_revenue(Warehouse.from_exports(spark, folder))


def monthly_revenue_in_year(
    spark: SparkSession, folder: str, year: int = REPORT_YEAR
) -> DataFrame:
    """Return revenue and order count per month of the given year."""
    return reports.monthly_revenue(Warehouse.from_exports(spark, folder), year)


def top_sellers_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten sellers by revenue."""
    return reports.top_sellers_by_revenue(Warehouse.from_exports(spark, folder))


def delivery_days_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average delivery time per customer state."""
    return reports.delivery_days_by_state(Warehouse.from_exports(spark, folder))


def delivery_days_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average delivery time per product category."""
    return reports.delivery_days_by_category(Warehouse.from_exports(spark, folder))


def orders_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count orders by status."""
    return reports.orders_by_status(Warehouse.from_exports(spark, folder))


def customers_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten states by number of customer records."""
    return reports.customers_by_state(Warehouse.from_exports(spark, folder))


def order_value_by_payment_methods(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average amount paid per order, grouped by payment method count."""
    return reports.order_value_by_payment_methods(Warehouse.from_exports(spark, folder))


def review_score_by_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Compare review scores for on-time and late deliveries."""
    return reports.review_score_by_lateness(Warehouse.from_exports(spark, folder))
