"""Build the catalog of business tables by joining hand-written documentation to the physical schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources import files

# The two metadata files key their nodes by id and their columns by name, in column order.
DOCUMENTED_SCHEMA = (
    "nodes map<string, struct<resource_type: string, fqn: array<string>, name: string, schema: string, "
    "description: string, columns: map<string, struct<description: string>>>>"
)
PHYSICAL_SCHEMA = (
    "nodes map<string, struct<columns: map<string, struct<type: string>>>>"
)
CATALOG_NAME = "catalog.json"
CATALOG_SCHEMA = (
    "node_id string, table_name string, schema_name string, description string, "
    "columns array<struct<name: string, type: string, description: string>>, text_chunk string"
)


def read_metadata(
    spark: SparkSession,
    documented_path: str,
    physical_path: str,
    json_lines: bool = False,
) -> DataFrame:
    """Join the two metadata inputs into one row per documented node. Missing or malformed input raises an error.

    A file is one JSON document or, with ``json_lines``, one document per line, which can be read in parallel.
    """
    files.require_paths(spark, documented_path, physical_path)

    def read_nodes(path: str, schema: str) -> DataFrame:
        documents = spark.read.schema(schema).json(
            path, multiLine=not json_lines, mode="FAILFAST"
        )
        return documents.select(F.explode("nodes").alias("node_id", "node")).select(
            "node_id", "node.*"
        )

    def columns_to_array(attribute: str) -> Column:
        return F.transform(
            F.map_entries("columns"),
            lambda entry: F.struct(
                entry["key"].alias("name"), entry["value"][attribute].alias(attribute)
            ),
        )

    documented_df = read_nodes(documented_path, DOCUMENTED_SCHEMA).withColumn(
        "columns", columns_to_array("description")
    )
    physical_df = read_nodes(physical_path, PHYSICAL_SCHEMA).select(
        "node_id", columns_to_array("type").alias("physical_columns")
    )
    column_renames = {
        "name": "node_name",
        "schema": "schema_name",
        "columns": "documented_columns",
    }
    return documented_df.withColumnsRenamed(column_renames).join(
        physical_df, "node_id", "left"
    )


def merge_column_descriptions() -> Column:
    """Return a node's physical columns in order, each with the first documented description matching its name."""

    def add_description(column: Column) -> Column:
        matches = F.filter(
            "documented_columns", lambda doc: doc["name"] == column["name"]
        )
        return F.struct(
            column["name"].alias("name"),
            _null_to_empty(column["type"]).alias("type"),
            _null_to_empty(F.get(matches, 0)["description"]).alias("description"),
        )

    named_columns = F.filter(
        F.coalesce("physical_columns", F.array()),
        lambda column: column["name"].isNotNull(),
    )
    return F.transform(named_columns, add_description)


def build_catalog(nodes: DataFrame) -> DataFrame:
    """Build one catalog entry per business mart, excluding ML feature tables.

    Tables that have not been built yet are included with an empty column list.
    """
    is_mart = (F.col("resource_type") == "model") & F.array_contains("fqn", "marts")
    entries = nodes.filter(is_mart & ~F.col("node_name").startswith("ml_")).select(
        "node_id",
        F.col("node_name").alias("table_name"),
        "schema_name",
        _null_to_empty(F.col("description")).alias("description"),
        merge_column_descriptions().alias("columns"),
    )
    return entries.withColumn("text_chunk", text_chunk())


def text_chunk() -> Column:
    """Format a catalog entry as the text chunk that is embedded and passed to the language model."""

    def format_column(column: Column) -> Column:
        comment = F.when(
            column["description"] != "", F.concat(F.lit(" -- "), column["description"])
        )
        return F.format_string(
            "\n  - %s (%s)%s", column["name"], column["type"], _null_to_empty(comment)
        )

    description = F.when(F.col("description") == "", "(no description)").otherwise(
        F.col("description")
    )
    lines = F.array_join(F.transform("columns", format_column), "")
    return F.format_string(
        "Table: %s.%s\nDescription: %s\nColumns:%s",
        "schema_name",
        "table_name",
        description,
        lines,
    )


def write_catalog(catalog: DataFrame, index_folder: str) -> DataFrame:
    """Overwrite the catalog in the assistant's index folder and read it back."""
    catalog.write.json(f"{index_folder}/{CATALOG_NAME}", "overwrite")
    return read_catalog(catalog.sparkSession, index_folder)


def read_catalog(spark: SparkSession, index_folder: str) -> DataFrame:
    """Read the stored catalog, raising an error if it is missing."""
    path = f"{index_folder}/{CATALOG_NAME}"
    files.require_paths(spark, path)
    return spark.read.schema(CATALOG_SCHEMA).json(path, mode="FAILFAST")


def refresh_catalog(
    spark: SparkSession,
    documented_path: str,
    physical_path: str,
    index_folder: str,
    json_lines: bool = False,
) -> DataFrame:
    """Rebuild the catalog from both metadata inputs and overwrite the stored copy."""
    return write_catalog(
        build_catalog(read_metadata(spark, documented_path, physical_path, json_lines)),
        index_folder,
    )


def _null_to_empty(text: Column) -> Column:
    return F.coalesce(text, F.lit(""))
