"""Transformations that build the three feature tables used for model training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import dates
from orderloom.functions.geo import haversine_km
from orderloom.functions.numeric import indicator
from orderloom.plans.star import (
    DELIVERY_DATE,
    ORDER_COLUMNS,
    PAYMENT_COLUMNS,
    ESTIMATED_DELIVERY_DATE,
    PURCHASE_TIMESTAMP,
    ZIP_PREFIX,
)
from orderloom.sources.schemas import CATEGORY

DISTANCE = "seller_customer_distance_km"
OPEN_STATUSES = ("created", "approved", "invoiced", "processing", "shipped")
MAX_NEGATIVE_SCORE = 2
# 2**13 HyperLogLog registers give a standard error of about 1.1%.
SKETCH_PRECISION = 13

_MEASURES = ("order_price", "order_freight_value", "item_count", *PAYMENT_COLUMNS)
ROLLUP_COLUMNS = (
    "order_id",
    "customer_id",
    "seller_id",
    PURCHASE_TIMESTAMP,
    DELIVERY_DATE,
    ESTIMATED_DELIVERY_DATE,
    *_MEASURES,
    CATEGORY,
)
ORDER_FEATURE_COLUMNS = (
    "order_id",
    "customer_id",
    "seller_id",
    "month",
    "day_of_week",
    "is_weekend",
    "customer_state",
    "seller_state",
    DISTANCE,
    *_MEASURES,
    CATEGORY,
)
DELAY_FEATURE_COLUMNS = (*ORDER_FEATURE_COLUMNS, "is_late")
DELIVERY_OUTCOME_COLUMNS = ("delivery_days", "delivery_delta_days", "was_late")
REVIEW_COLUMNS = ("review_score", "is_negative_review")
REVIEW_FEATURE_COLUMNS = (
    *ORDER_FEATURE_COLUMNS,
    *DELIVERY_OUTCOME_COLUMNS,
    *REVIEW_COLUMNS,
)
WEEKLY_DEMAND_INPUTS = ("order_id", "order_date", CATEGORY, "price")


def is_delivered() -> Column:
    """Check whether an order is marked delivered and has a delivery timestamp."""
    return (F.col("order_status") == "delivered") & F.isnotnull(DELIVERY_DATE)


def is_open() -> Column:
    """Check whether an order has an open status and no delivery timestamp."""
    return F.col("order_status").isin(*OPEN_STATUSES) & F.isnull(DELIVERY_DATE)


def order_rollup(facts: DataFrame) -> DataFrame:
    """Aggregate fact rows to one row per order, keeping any order-level columns present.

    Seller and category are each the minimum across the order's items, so they may come from different items.
    """
    order_level_cols = [
        name for name in (*ORDER_COLUMNS, *PAYMENT_COLUMNS) if name in facts.columns
    ]
    return facts.groupBy("order_id").agg(
        *(F.first(name).alias(name) for name in order_level_cols),
        *(
            F.min(name).alias(name)
            for name in ("seller_id", CATEGORY)
            if name in facts.columns
        ),
        F.sum("price").alias("order_price"),
        F.sum("freight_value").alias("order_freight_value"),
        F.count("*").alias("item_count"),
    )


def with_time_features(orders: DataFrame) -> DataFrame:
    """Add purchase calendar features and delivery outcome columns.

    Lateness compares timestamps, so a delivery at noon on the estimated date counts as late. The same
    flag is the label ``is_late`` for one model and the feature ``was_late`` for another.
    """
    purchase_ts = F.col(PURCHASE_TIMESTAMP)
    delivery_ts = F.col(DELIVERY_DATE)
    estimated_ts = F.col(ESTIMATED_DELIVERY_DATE)
    purchase_date = purchase_ts.cast("date")
    is_late = indicator(delivery_ts > estimated_ts)
    return orders.withColumns(
        {
            "month": F.month(purchase_date),
            "day_of_week": dates.day_of_week(purchase_date),
            "is_weekend": dates.is_weekend(purchase_date),
            "delivery_days": dates.days_between(purchase_ts, delivery_ts),
            "delivery_delta_days": dates.days_between(estimated_ts, delivery_ts),
            "is_late": is_late,
            "was_late": is_late,
        }
    )


def with_location(
    orders: DataFrame, role: str, dim_df: DataFrame, geography: DataFrame | None = None
) -> DataFrame:
    """Add the state of the order's ``customer`` or ``seller``, plus coordinates if ``geography`` is provided."""
    join_key, location_cols = f"{role}_id", ["state"]
    if geography is not None:
        dim_df = dim_df.join(
            geography.select(ZIP_PREFIX, "lat", "lng"), ZIP_PREFIX, "left"
        )
        location_cols += ["lat", "lng"]
    return orders.join(
        dim_df.select(
            join_key, *(F.col(name).alias(f"{role}_{name}") for name in location_cols)
        ),
        join_key,
        "left",
    )


def with_distance(orders: DataFrame) -> DataFrame:
    """Add the seller-to-customer haversine distance, using the coordinates from ``with_location``."""
    coordinates = map(
        F.col, ("seller_lat", "seller_lng", "customer_lat", "customer_lng")
    )
    return orders.withColumn(DISTANCE, haversine_km(*coordinates))


def worst_review(reviews: DataFrame) -> DataFrame:
    """Return each reviewed order's minimum score and a negative-review flag."""
    min_score = F.min("review_score")
    return (
        reviews.filter(F.isnotnull("order_id"))
        .groupBy("order_id")
        .agg(
            min_score.alias("review_score"),
            indicator(min_score <= MAX_NEGATIVE_SCORE).alias("is_negative_review"),
        )
    )


def with_sales_week(facts: DataFrame) -> DataFrame:
    """Drop fact rows with a null order date or category, and add ``week_start`` (Monday)."""
    return facts.filter(F.isnotnull("order_date") & F.isnotnull(CATEGORY)).withColumn(
        "week_start", dates.week_start(F.col("order_date"))
    )


def _aggregate_weekly(facts: DataFrame, order_count: Column) -> DataFrame:
    grouped = with_sales_week(facts).groupBy("week_start", CATEGORY)
    return grouped.agg(
        order_count, F.count("*").alias("items_sold"), F.sum("price").alias("revenue")
    )


def weekly_demand(facts: DataFrame) -> DataFrame:
    """Aggregate order count, items sold and revenue by week and category, across all order statuses."""
    return _aggregate_weekly(facts, F.count_distinct("order_id").alias("orders"))


def approx_weekly_demand(facts: DataFrame) -> DataFrame:
    """Compute ``weekly_demand`` with a HyperLogLog estimate of the order count, to avoid shuffling order ids."""
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg("order_id", SKETCH_PRECISION))
    return _aggregate_weekly(
        facts,
        F.least(F.greatest(estimate, F.lit(1)), F.count("*")).alias("approx_orders"),
    )
