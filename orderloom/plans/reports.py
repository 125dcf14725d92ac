"""Business reports. Revenue is the sum of item prices, excluding freight, across all order statuses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import SECONDS_PER_DAY, seconds_between
from orderloom.functions.numeric import divide_and_round
from orderloom.operators.relational import top_k_rows
from orderloom.plans.star import DELIVERY_DATE, PURCHASE_TIMESTAMP
from orderloom.plans.warehouse import Warehouse
from orderloom.sources.schemas import CATEGORY


def _load_sales(
    warehouse: Warehouse, column: str, year: int | None = None
) -> DataFrame:
    """Load ``order_id``, ``price`` and ``column`` from the fact table, optionally filtered by year."""
    if year is None:
        return warehouse.facts("order_id", "price", column)
    facts = warehouse.facts(*dict.fromkeys(("order_id", "price", column, "order_date")))
    return facts.filter(
        F.col("order_date").between(date(year, 1, 1), date(year, 12, 31))
    )


def _orders_and_revenue(sales: DataFrame, *group_keys: str) -> DataFrame:
    return sales.groupBy(*group_keys).agg(
        F.count_distinct("order_id").alias("orders"), F.sum("price").alias("revenue")
    )


def _avg_delivery_days(items: DataFrame, group_key: str, count_alias: str) -> DataFrame:
    """Return the item-weighted average days from purchase to delivery per group, in descending order."""
    seconds = seconds_between(F.col(PURCHASE_TIMESTAMP), F.col(DELIVERY_DATE))
    avg_days = divide_and_round(
        F.sum(seconds), F.count(PURCHASE_TIMESTAMP) * SECONDS_PER_DAY, places=1
    )
    return (
        items.filter(F.isnotnull(DELIVERY_DATE))
        .groupBy(group_key)
        .agg(
            avg_days.cast("decimal(12,1)").alias("avg_delivery_days"),
            F.count("*").alias(count_alias),
        )
        .orderBy(F.desc_nulls_last("avg_delivery_days"), F.asc_nulls_last(group_key))
    )


def top_categories_by_revenue(
    warehouse: Warehouse, k: int = 10, year: int | None = None
) -> DataFrame:
    """Return the top ``k`` categories by revenue, optionally for one year. Null categories form their own group."""
    return top_k_rows(
        _orders_and_revenue(_load_sales(warehouse, CATEGORY, year), CATEGORY),
        "revenue",
        CATEGORY,
        k,
    )


def best_selling_categories(warehouse: Warehouse, k: int = 5) -> DataFrame:
    """Return the top ``k`` categories by units sold."""
    item_counts = (
        warehouse.facts(CATEGORY)
        .groupBy(CATEGORY)
        .agg(F.count("*").alias("items_sold"))
    )
    return top_k_rows(item_counts, "items_sold", CATEGORY, k)


def monthly_revenue(warehouse: Warehouse, year: int | None = None) -> DataFrame:
    """Return revenue and order count for each month with sales, in chronological order."""
    sales = _load_sales(warehouse, "order_date", year).filter(F.isnotnull("order_date"))
    sales_with_month = sales.withColumns(
        {"year": F.year("order_date"), "month": F.month("order_date")}
    )
    totals = _orders_and_revenue(sales_with_month, "year", "month")
    return totals.select("year", "month", "revenue", "orders").orderBy("year", "month")


def top_sellers_by_revenue(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the top ``k`` sellers in ``dim_seller`` by revenue, aggregating before the join to avoid skew."""
    totals = _orders_and_revenue(_load_sales(warehouse, "seller_id"), "seller_id")
    sellers = warehouse["dim_seller"].select(
        "seller_id", F.col("state").alias("seller_state")
    )
    return top_k_rows(sellers.join(totals, "seller_id"), "revenue", "seller_id", k)


def delivery_days_by_state(warehouse: Warehouse) -> DataFrame:
    """Return average delivery time per state for customers in ``dim_customer``. ``delivered_orders`` counts items."""
    customers = warehouse["dim_customer"].select(
        "customer_id", F.col("state").alias("customer_state")
    )
    items = warehouse.facts("customer_id", PURCHASE_TIMESTAMP, DELIVERY_DATE).join(
        customers, "customer_id"
    )
    return _avg_delivery_days(items, "customer_state", "delivered_orders")


def delivery_days_by_category(warehouse: Warehouse) -> DataFrame:
    """Return the average delivery time per product category."""
    return _avg_delivery_days(
        warehouse.facts(CATEGORY, PURCHASE_TIMESTAMP, DELIVERY_DATE),
        CATEGORY,
        "delivered_items",
    )


def orders_by_status(warehouse: Warehouse) -> DataFrame:
    """Count orders with at least one item by status, sorted by count descending."""
    by_status = warehouse.facts("order_id", "order_status").groupBy("order_status")
    counts = by_status.agg(F.count_distinct("order_id").alias("orders"))
    return counts.orderBy(F.desc("orders"), F.asc_nulls_last("order_status"))


def customers_by_state(warehouse: Warehouse, k: int = 10) -> DataFrame:
    """Return the top ``k`` states by number of customer records. A person has one record per order."""
    counts = (
        warehouse["dim_customer"].groupBy("state").agg(F.count("*").alias("customers"))
    )
    return top_k_rows(counts, "customers", "state", k)


def order_value_by_payment_methods(warehouse: Warehouse) -> DataFrame:
    """Return the average amount paid per order, grouped by payment method count. Unpaid orders form a null group."""
    payment_column = "order_total_payment_value"
    method_count_column = "payment_methods_count"
    avg_order_value = divide_and_round(
        F.sum(payment_column), F.count(payment_column), places=2
    )
    return (
        warehouse.facts("order_id", method_count_column, payment_column)
        .dropDuplicates(["order_id"])
        .groupBy(method_count_column)
        .agg(
            avg_order_value.cast("decimal(20,2)").alias("avg_order_value"),
            F.count("*").alias("orders"),
        )
        .orderBy(F.asc_nulls_last(method_count_column))
    )


def review_score_by_lateness(warehouse: Warehouse) -> DataFrame:
    """Return the average review score and share of negative reviews for on-time and late deliveries."""
    return (
        warehouse.reviewed_orders("was_late", "review_score", "is_negative_review")
        .groupBy("was_late")
        .agg(
            F.count("*").alias("orders"),
            F.avg("review_score").alias("avg_review_score"),
            F.avg("is_negative_review").alias("negative_share"),
        )
    )


REPORTS = {
    report.__name__: report
    for report in (
        top_categories_by_revenue,
        best_selling_categories,
        monthly_revenue,
        top_sellers_by_revenue,
        delivery_days_by_state,
        delivery_days_by_category,
        orders_by_status,
        customers_by_state,
        order_value_by_payment_methods,
        review_score_by_lateness,
    )
}
