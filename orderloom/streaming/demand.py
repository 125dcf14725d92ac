"""Incremental aggregation of order items into weekly demand. Cost scales with batch size rather than history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import month_number
from orderloom.operators.relational import broadcast_if_small, salted_join
from orderloom.plans import features, star
from orderloom.session import checkpoint_to_shared_folder, run_in_parallel
from orderloom.sources import files
from orderloom.sources.schemas import CATEGORY
from orderloom.sources.tables import create_append_writer, replace_table

_WEEK_CATEGORY_KEY = ["week_start", CATEGORY]
_ORDER_CATEGORY_KEY = ["order_id", CATEGORY]


def aggregate_order_sales(
    items: DataFrame, categories: DataFrame, orders: DataFrame
) -> DataFrame:
    """Aggregate checkpointed order items into ``items_sold`` and ``revenue`` per order, category and week.

    Products and orders are first semi-joined to the items, so for a small batch they are scanned but not shuffled.
    """

    def filter_to_item_keys(df: DataFrame, join_key: str) -> DataFrame:
        return df.join(
            broadcast_if_small(items.select(join_key)), join_key, "left_semi"
        )

    categorised_items = salted_join(
        items,
        checkpoint_to_shared_folder(filter_to_item_keys(categories, "product_id")),
        "product_id",
        "order_id",
    )
    order_sales = categorised_items.groupBy(*_ORDER_CATEGORY_KEY).agg(
        F.count("*").alias("items_sold"), F.sum("price").alias("revenue")
    )
    sales_with_week = features.with_sales_week(
        star.with_order(order_sales, filter_to_item_keys(orders, "order_id"))
    )
    return sales_with_week.select(
        "order_id", *_WEEK_CATEGORY_KEY, "items_sold", "revenue"
    )


def update_weekly_demand(
    sales: DataFrame, batch_id: int, state_folder: str
) -> DataFrame:
    """Add a batch's checkpointed ``aggregate_order_sales`` output to the weekly totals and return them.

    The state holds the orders counted so far, read only for the months in this batch, and the totals after
    each of the last two batches. Both are versioned by batch ID, so a retried batch ignores its own earlier
    writes and the update is idempotent.
    """
    spark = sales.sparkSession
    counted_orders_path = f"{state_folder}/counted_orders"
    batch_orders = sales.select(
        *_ORDER_CATEGORY_KEY,
        F.lit(batch_id).cast("bigint").alias("batch"),
        month_number(F.col("week_start")),
    )
    batch_orders = batch_orders.toDF(*_ORDER_CATEGORY_KEY, "batch", "month")
    increments = sales.withColumn("orders", F.lit(1))
    if batch_id:
        partition_paths = (
            f"{counted_orders_path}/month={month}"
            for (month,) in batch_orders.select("month").distinct().collect()
        )
        if existing_paths := [
            path for path in partition_paths if files.exists(spark, path)
        ]:
            previous_orders = (
                spark.read.schema(batch_orders.drop("month").schema)
                .parquet(*existing_paths)
                .filter(F.col("batch") < batch_id)
            )
            already_counted = (
                previous_orders.join(
                    broadcast_if_small(sales.select(*_ORDER_CATEGORY_KEY)),
                    _ORDER_CATEGORY_KEY,
                    "left_semi",
                )
                .select(*_ORDER_CATEGORY_KEY)
                .distinct()
            )
            increments = sales.join(
                already_counted.withColumn("orders", F.lit(0)),
                _ORDER_CATEGORY_KEY,
                "left",
            ).fillna(1, "orders")
        previous_totals = spark.read.parquet(
            f"{state_folder}/totals_{(batch_id - 1) % 2}"
        )
        increments = increments.drop("order_id").unionByName(previous_totals)
    totals = increments.groupBy(*_WEEK_CATEGORY_KEY).agg(
        F.sum("orders").alias("orders"),
        F.sum("items_sold").alias("items_sold"),
        F.sum("revenue").cast(sales.schema["revenue"].dataType).alias("revenue"),
    )
    saved_totals, _ = run_in_parallel(
        spark,
        lambda: replace_table(totals, f"{state_folder}/totals_{batch_id % 2}"),
        lambda: create_append_writer(batch_orders.hint("rebalance", "month")).parquet(
            counted_orders_path, partitionBy="month"
        ),
    )
    return saved_totals
