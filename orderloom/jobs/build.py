"""Build the warehouse, materializing marts as tables and leaving the other models as views."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.relational import union_all
from orderloom.plans.star import ITEM_KEY
from orderloom.plans.warehouse import LAYERS, STAR_TABLES, Warehouse, rebuilding
from orderloom.session import parallel_map
from orderloom.sources.merge import merge_into, write_by_month
from orderloom.sources.tables import SourceFolder, replace_table, table_path

_log = logging.getLogger(__name__)

_BUILD_STAGES = (
    STAR_TABLES,
    ("ml_delivery_delay_features",),
    ("ml_review_features", "ml_weekly_demand_features"),
)

# Column summed for each model's control total. Matching totals show that no item was dropped or duplicated.
REVENUE_COLUMNS = {
    "stg_order_items": "price",
    "int_order_items_enriched": "price",
    "fact_orders": "price",
    "ml_delivery_delay_features": "order_price",
    "ml_review_features": "order_price",
    "ml_weekly_demand_features": "revenue",
}


def write_marts(
    spark: SparkSession,
    warehouse: Warehouse,
    folder: str,
    marts: Sequence[str],
    facts_by_month: bool = False,
) -> Warehouse:
    """Overwrite the given marts in parallel and return a warehouse that reads them from storage."""

    def write_mart(name: str) -> DataFrame:
        mart_df = warehouse[name]
        path = table_path(folder, name)
        if name == "fact_orders" and facts_by_month:
            return write_by_month(mart_df, path, "order_date")
        return replace_table(mart_df, path)

    return warehouse.using(**dict(zip(marts, parallel_map(spark, write_mart, marts))))


def build_warehouse(
    spark: SparkSession,
    sources: SourceFolder,
    warehouse_folder: str,
    facts_by_month: bool = False,
) -> Warehouse:
    """Fully rebuild all nine marts and register every model as a temporary view under its name.

    Each feature table is built from previously materialized marts to avoid recomputing joins.
    Reads are rejected while the marts are being written, and after a failed build until the next one succeeds.
    ``facts_by_month`` adds a shuffle but lets ``merge_facts`` update the fact table incrementally.
    """
    warehouse = Warehouse(sources)
    with rebuilding(spark, warehouse_folder):
        for marts in _BUILD_STAGES:
            warehouse = write_marts(
                spark, warehouse, warehouse_folder, marts, facts_by_month
            )
            _log.info("stored %s", ", ".join(marts))
    for models in LAYERS.values():
        for name in models:
            warehouse[name].createOrReplaceTempView(name)
    return warehouse


def build_model_inventory(warehouse: Warehouse) -> DataFrame:
    """Return one row per model with its layer, materialization (view or table), row count and control total."""

    def summarize_model(layer: str, name: str) -> DataFrame:
        revenue = (
            F.sum(REVENUE_COLUMNS[name]) if name in REVENUE_COLUMNS else F.lit(None)
        )
        return warehouse[name].agg(
            F.lit(name).alias("model"),
            F.lit(layer).alias("layer"),
            F.lit("table" if layer == "mart" else "view").alias("kind"),
            F.count("*").alias("row_count"),
            revenue.cast("decimal(20,2)").alias("revenue"),
        )

    return union_all(
        summarize_model(layer, name)
        for layer, models in LAYERS.items()
        for name in models
    )


def merge_facts(facts_df: DataFrame, warehouse_folder: str) -> DataFrame:
    """Upsert stored or checkpointed fact rows into the fact table, rewriting only the affected partitions.

    Returns the merged table with an ``action`` for each row: inserted, updated or unchanged.
    """
    path = table_path(warehouse_folder, "fact_orders")
    changes_df = merge_into(facts_df, path, ITEM_KEY, dated_by="order_date")
    merged_df = (
        facts_df.sparkSession.read.schema(facts_df.schema)
        .parquet(path)
        .select(*facts_df.columns)
    )
    return merged_df.join(changes_df, list(ITEM_KEY), "left").fillna(
        "unchanged", "action"
    )
