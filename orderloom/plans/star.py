"""Star schema transformations for five dimensions and a fact table with one row per unit sold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions import dates
from orderloom.plans.staging import SOURCE_CATEGORY
from orderloom.sources.schemas import CATEGORY

PURCHASE_TIMESTAMP = "order_purchase_timestamp"
DELIVERY_DATE = "order_delivered_customer_date"
ESTIMATED_DELIVERY_DATE = "order_estimated_delivery_date"
ZIP_PREFIX = "zip_code_prefix"
_COORDINATE_COLUMNS = ("lat", "lng")

ITEM_KEY = ("order_id", "order_item_id")
ORDER_COLUMNS = (
    "customer_id",
    "order_date",
    "order_status",
    PURCHASE_TIMESTAMP,
    DELIVERY_DATE,
    ESTIMATED_DELIVERY_DATE,
)
# These order-level values repeat on every item row, so they must never be summed.
PAYMENT_COLUMNS = (
    "order_total_payment_value",
    "payment_methods_count",
    "max_installments",
)

ENRICHED_ITEM_COLUMNS = (
    *ITEM_KEY,
    "product_id",
    "seller_id",
    "shipping_limit_date",
    "price",
    "freight_value",
    CATEGORY,
    "seller_state",
)
FACT_COLUMNS = (
    *ITEM_KEY,
    "customer_id",
    "product_id",
    "seller_id",
    "order_date",
    "order_status",
    PURCHASE_TIMESTAMP,
    DELIVERY_DATE,
    ESTIMATED_DELIVERY_DATE,
    *PAYMENT_COLUMNS,
    "price",
    "freight_value",
    "item_total",
    CATEGORY,
    "seller_state",
)


def with_english_category(df: DataFrame, translation: DataFrame) -> DataFrame:
    """Add the English category name, falling back to the source name if no translation row matches."""
    joined = df.join(
        translation.withColumn("_listed", F.lit(True)), SOURCE_CATEGORY, "left"
    )
    english_name = F.when(F.col("_listed"), F.col(CATEGORY)).otherwise(
        F.col(SOURCE_CATEGORY)
    )
    return joined.withColumn(CATEGORY, english_name).drop("_listed")


def dim_product(products: DataFrame, translation: DataFrame) -> DataFrame:
    """Build the product dimension with source and English category names, weight, size and photo count."""
    return with_english_category(products, translation).select(
        "product_id",
        SOURCE_CATEGORY,
        CATEGORY,
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "product_photos_qty",
    )


def _exact_sum(coord: str) -> Column:
    """Sum a coordinate as a high-precision decimal so its mean is deterministic for any row order or count."""
    return F.sum(F.col(coord).cast("decimal(18,7)"))


def compute_zip_centroids(points: DataFrame) -> DataFrame:
    """Compute only the centroids of ``dim_geography``, which takes one shuffle instead of two."""
    means = (
        F.try_divide(_exact_sum(coord).cast("double"), F.count(coord)).alias(coord)
        for coord in _COORDINATE_COLUMNS
    )
    return points.groupBy(ZIP_PREFIX).agg(*means)


def dim_geography(points: DataFrame) -> DataFrame:
    """Return the centroid, most frequent city and most frequent state per zip prefix.

    Points are first counted by city spelling and, separately, by state spelling. Both steps use partial
    aggregation before their shuffle and a fixed-size buffer, regardless of the point count per zip prefix.
    """
    group_totals = points.groupingSets(
        [[ZIP_PREFIX, "city"], [ZIP_PREFIX, "state"]], ZIP_PREFIX, "city", "state"
    ).agg(
        F.count("*").alias("points"),
        *(_exact_sum(coord).alias(f"{coord}_sum") for coord in _COORDINATE_COLUMNS),
        *(F.count(coord).alias(f"{coord}_count") for coord in _COORDINATE_COLUMNS),
    )

    def mean(coord: str) -> Column:
        # Each point appears in both grouping sets, so the sum and count both double and the mean is unchanged.
        return F.try_divide(
            F.sum(f"{coord}_sum").cast("double"), F.sum(f"{coord}_count")
        ).alias(coord)

    def mode(column: str) -> Column:
        sort_key = F.when(F.isnotnull(column), F.struct(F.negative("points"), column))
        return F.min(sort_key)[column].alias(column)

    return group_totals.groupBy(ZIP_PREFIX).agg(
        *map(mean, _COORDINATE_COLUMNS), mode("city"), mode("state")
    )


def dim_date(orders: DataFrame) -> DataFrame:
    """Build the date dimension with one row per day from the first purchase date to the last."""
    date_range = orders.agg(
        F.min(PURCHASE_TIMESTAMP).cast("date").alias("first"),
        F.max(PURCHASE_TIMESTAMP).cast("date").alias("last"),
    )
    offsets = date_range.select(
        "first",
        F.explode(F.sequence(F.lit(0), F.datediff("last", "first"))).alias("offset"),
    )
    day = F.date_add("first", "offset")
    return offsets.select(
        day.alias("date_day"),
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        F.date_format(day, "MMMM").alias("month_name"),
        F.dayofmonth(day).alias("day_of_month"),
        dates.day_of_week(day).alias("day_of_week"),
        F.quarter(day).alias("quarter"),
        dates.is_weekend(day).alias("is_weekend"),
    )


def payments_summary(payments: DataFrame) -> DataFrame:
    """Aggregate payments to one row per paid order to avoid fan-out when joining to order items."""
    # The payment sequence number within an order is a smallint, which bounds the size of the collected set.
    # collect_set needs one shuffle, whereas count_distinct needs two.
    return payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("total_payment_value"),
        F.size(F.collect_set("payment_type"))
        .cast("bigint")
        .alias("payment_methods_count"),
        F.max("payment_installments").alias("max_installments"),
    )


def with_category(
    items: DataFrame, products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Add the English category of each item's product.

    The two tables are joined separately rather than through ``dim_product`` because Spark has size
    statistics for base tables and can choose a broadcast join before shuffling the items.
    """
    items_with_category = items.join(
        products.select("product_id", SOURCE_CATEGORY), "product_id", "left"
    )
    return with_english_category(items_with_category, translation).drop(SOURCE_CATEGORY)


def with_seller_state(items: DataFrame, sellers: DataFrame) -> DataFrame:
    """Add ``seller_state`` from ``dim_seller``."""
    return items.join(
        sellers.select("seller_id", F.col("state").alias("seller_state")),
        "seller_id",
        "left",
    )


def with_order(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Add ``ORDER_COLUMNS``, which are null for items with no matching order."""
    orders_with_date = orders.withColumn(
        "order_date", F.col(PURCHASE_TIMESTAMP).cast("date")
    )
    return items.join(
        orders_with_date.select("order_id", *ORDER_COLUMNS), "order_id", "left"
    )


def with_payments(items: DataFrame, summary: DataFrame) -> DataFrame:
    """Add ``PAYMENT_COLUMNS`` from ``payments_summary``. They are null for unpaid orders."""
    return items.join(
        summary.withColumnRenamed("total_payment_value", "order_total_payment_value"),
        "order_id",
        "left",
    )


def with_item_total(items: DataFrame) -> DataFrame:
    """Add ``item_total``, the exact sum of price and freight."""
    return items.withColumn("item_total", F.col("price") + F.col("freight_value"))
