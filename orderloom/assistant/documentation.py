"""Generate mart metadata for the assistant from user-supplied documentation or built-in descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.assistant.catalog import merge_column_descriptions, refresh_catalog
from orderloom.assistant.encoding import Encoder
from orderloom.assistant.retrieval import build_vector_table
from orderloom.assistant.sandbox import SCHEMA_NAME
from orderloom.plans.warehouse import MARTS, STAR_TABLES, read_mart
from orderloom.session import checkpoint_to_shared_folder, parallel_map, create_local_df
from orderloom.sources.schemas import INPUT_SCHEMAS

DOCUMENTED_NAME = "documented.json"
PHYSICAL_NAME = "physical.json"

TABLE_DESCRIPTIONS = {
    "fact_orders": "Sales: every unit sold, whatever became of its order. Orders without items are absent.",
    "dim_customer": "Where buyers live. A buyer gets a new record with each order.",
    "dim_seller": "The shops that ship the items, and where they are.",
    "dim_product": "The goods on offer, with category, weight and size.",
    "dim_geography": "The centre, city and state of each zip prefix.",
    "dim_date": "The calendar from the first purchase to the last.",
}

COLUMN_DESCRIPTIONS = {
    "order_date": "Day of purchase; joins to dim_date.date_day.",
    "order_delivered_customer_date": "When the buyer received the order; null until then.",
    "order_estimated_delivery_date": "The promised day. A later delivery is late.",
    "order_total_payment_value": "Paid for the whole order. Repeats on each of its rows, so never sum it.",
    "price": "Price of the unit without freight. Its sum is revenue.",
    "item_total": "Price plus freight.",
    "product_category_name_en": "Category in English; null for products without one.",
    "customer_unique_id": "The person behind the record; count this to count people.",
    "day_of_week": "0 is Sunday and 6 is Saturday.",
}


def describe_star_schema(spark: SparkSession, warehouse_folder: str) -> DataFrame:
    """Return metadata rows for ``catalog.build_catalog`` from the stored star schema and the built-in descriptions."""
    descriptions = list(COLUMN_DESCRIPTIONS.items())

    def build_node(name: str) -> tuple:
        columns = read_mart(spark, warehouse_folder, name).dtypes
        return (
            name,
            "model",
            ["marts", name],
            name,
            SCHEMA_NAME,
            TABLE_DESCRIPTIONS[name],
            descriptions,
            columns,
        )

    return create_local_df(
        spark, map(build_node, STAR_TABLES), INPUT_SCHEMAS["catalog_nodes"]
    )


def document_warehouse(
    warehouse_folder: str,
    documentation: DataFrame,
    index_folder: str,
    encoder: Encoder | None = None,
) -> DataFrame:
    """Collect metadata for the nine stored marts and rebuild the assistant's catalog and vector table from it.

    ``documentation`` contains rows in the ``catalog.read_metadata`` format; if a mart has several, the one with the
    lowest id is used. It supplies descriptions only, never columns. The two metadata inputs of
    ``catalog.refresh_catalog`` are also written to the index folder. Returns one row per stored column with its
    position, type, description and table row count.
    """
    spark = documentation.sparkSession

    def profile_mart(name: str) -> tuple:
        mart = read_mart(spark, warehouse_folder, name)
        return name, mart.dtypes, mart.count()

    schema = "node_name string, physical_columns array<struct<name: string, type: string>>, row_count bigint"
    physical_df = create_local_df(
        spark, parallel_map(spark, profile_mart, MARTS), schema
    )
    first_doc = F.min_by(
        F.struct("node_id", "description", "documented_columns"), "node_id"
    ).alias("note")
    mart_docs = documentation.filter(
        (F.col("resource_type") == "model") & F.array_contains("fqn", "marts")
    )
    marts = physical_df.join(
        mart_docs.groupBy("node_name").agg(first_doc).select("node_name", "note.*"),
        "node_name",
        "left",
    )
    marts = checkpoint_to_shared_folder(
        marts.withColumn("columns", merge_column_descriptions())
    )

    def write_metadata(file_name: str, attribute: str, *fields: Column | str) -> str:
        entries = F.transform(
            "columns", lambda column: F.struct(column[attribute].alias(attribute))
        )
        node = F.struct(
            *fields, F.map_from_arrays("columns.name", entries).alias("columns")
        )
        metadata_df = marts.select(
            F.create_map(F.coalesce("node_id", "node_name"), node).alias("nodes")
        )
        metadata_df.write.json(f"{index_folder}/{file_name}", "overwrite")
        return f"{index_folder}/{file_name}"

    node_fields = (
        F.lit("model").alias("resource_type"),
        F.array(F.lit("marts"), "node_name").alias("fqn"),
        F.col("node_name").alias("name"),
        F.lit(SCHEMA_NAME).alias("schema"),
    )
    paths = write_metadata(
        DOCUMENTED_NAME, "description", *node_fields, "description"
    ), write_metadata(PHYSICAL_NAME, "type")
    refresh_catalog(spark, *paths, index_folder, json_lines=True)
    build_vector_table(spark, index_folder, encoder)
    return marts.select("node_name", "row_count", F.posexplode("columns")).select(
        F.col("node_name").alias("model"),
        F.col("col.name").alias("column_name"),
        (F.col("pos") + 1).alias("position"),
        F.col("col.type").alias("data_type"),
        "col.description",
        "row_count",
    )
