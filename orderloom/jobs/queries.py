"""Run the warehouse jobs on a folder of ``raw_`` Parquet tables, writing output to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.jobs import build, refresh
from orderloom.session import new_scratch_path
from orderloom.sources.tables import SourceFolder


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build all 21 models and return their row counts, reading the marts back from storage."""
    warehouse = build.build_warehouse(
        spark, SourceFolder(spark, folder), new_scratch_path(spark, "warehouse")
    )
    return build.build_model_inventory(warehouse).drop("revenue")


def refresh_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the marts and return the report of all 49 data tests."""
    return refresh.refresh_warehouse(
        spark, folder, new_scratch_path(spark, "warehouse"), loaded=False
    ).report
