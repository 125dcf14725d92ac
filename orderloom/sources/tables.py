"""Read and write Parquet tables. Each table is stored as a file or subfolder named ``<name>.parquet``."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from functools import cache

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F

from orderloom.sources import files
from orderloom.sources.schemas import INPUT_SCHEMAS, SOURCE_TABLES

LOAD_REPORT = "load_report"
_SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its schema from ``INPUT_SCHEMAS``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(folder, name))


def read_table(
    spark: SparkSession, folder: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read a table written by a job. Raise ``FileNotFoundError`` if it is missing or incomplete."""
    path = table_path(folder, name)
    if not files.is_complete(spark, path):
        raise FileNotFoundError(f"no complete table at {path}")
    return spark.read.load(path, "parquet", schema)


def replace_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    compression: str | None = "zstd",
) -> DataFrame:
    """Overwrite the entire table at ``path`` and read it back.

    Compression defaults to zstd because most tables consist largely of IDs, which Snappy compresses poorly.
    Pass ``None`` to use the session's codec.
    """
    writer = df.write.option(_SUCCESS_MARKER_SETTING, True).option(
        "partitionOverwriteMode", "static"
    )
    writer.parquet(path, "overwrite", partition_by, compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_append_writer(df: DataFrame) -> DataFrameWriter:
    """Create an append-mode writer that will not commit files left behind by a killed run.

    Hadoop's output committer commits everything under its application attempt ID. That ID is otherwise
    always 0, so each writer gets a random one.
    """
    writer = df.write.mode("append").option(_SUCCESS_MARKER_SETTING, True)
    return writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Return whether there are Parquet files directly under ``path``, as in an unpartitioned table."""
    return files.has_glob_match(spark, f"{path}/*.parquet")


def append_table(df: DataFrame, path: str) -> int:
    """Append rows by column name, creating the table if needed, and return the number of rows written.

    Columns may be in any order and are cast to the target schema. Nullable target columns missing
    from ``df`` are filled with nulls. Columns not in the target schema raise ``ValueError``.
    """
    spark = df.sparkSession
    if has_data_files(spark, path):
        target_schema = spark.read.parquet(path).schema
        extra_columns = sorted(set(df.columns) - set(target_schema.names))
        if extra_columns:
            raise ValueError(f"{path} has no columns {extra_columns}")
        df = df.to(target_schema)
    observation = Observation()
    create_append_writer(df.observe(observation, F.count("*").alias("rows"))).parquet(
        path
    )
    return observation.get["rows"]


def begin_load(spark: SparkSession, folder: str) -> None:
    """Mark the folder's load as incomplete so that readers do not see a mix of old and new source tables."""
    spark.range(0).write.option(_SUCCESS_MARKER_SETTING, False).parquet(
        table_path(folder, LOAD_REPORT), "overwrite"
    )


def finish_load(report: DataFrame, folder: str) -> DataFrame:
    """Write the load report, which marks the load as complete and makes the folder readable again."""
    return replace_table(report, table_path(folder, LOAD_REPORT))


class SourceFolder:
    """Provides access by name to the nine source tables in a folder.

    Reads unvalidated exports (``raw_orders.parquet``) or, if ``loaded`` is true, the output of the load
    job (``orders.parquet``). Each table's files are listed only once, so all consumers see the same rows.
    """

    def __init__(self, spark: SparkSession, folder: str, loaded: bool = False):
        if loaded and not files.is_complete(spark, table_path(folder, LOAD_REPORT)):
            raise FileNotFoundError(f"{folder} holds no finished load")
        self.spark = spark
        self.folder = folder
        self.loaded = loaded
        self._open = cache(self._read)

    def __getitem__(self, name: str) -> DataFrame:
        return self._open(name)

    def _read(self, name: str) -> DataFrame:
        if self.loaded:
            return read_table(
                self.spark, self.folder, name, SOURCE_TABLES[name].loaded_schema
            )
        return read_input(self.spark, self.folder, f"raw_{name}")
