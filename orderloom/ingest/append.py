"""Append operations for existing source tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.ingest.prepare import BACKFILLED
from orderloom.operators.relational import union_all
from orderloom.plans import staging
from orderloom.session import checkpoint_to_shared_folder
from orderloom.sources.tables import append_table


def backfill_stored_translation(path: str, products_df: DataFrame) -> int:
    """Append missing categories to the stored translation table and return the number of rows added.

    If the table has a ``BACKFILLED`` column, it is set to true for the new rows.
    """
    translations_df = products_df.sparkSession.read.parquet(path)
    missing_df = staging.find_untranslated_categories(translations_df, products_df)
    if BACKFILLED in translations_df.columns:
        missing_df = missing_df.withColumn(BACKFILLED, F.lit(True))
    return append_table(missing_df, path)


def append_batches(
    batches: Sequence[DataFrame], path: str, control_totals: Mapping[str, str]
) -> DataFrame:
    """Append batches to a table sequentially, matching columns by name, and read the table back after each.

    Returns one row per batch: its ``batch`` number, ``rows_appended``, and the table's ``table_rows`` and
    control totals after that append. ``control_totals`` maps the name of each total to the column to sum.
    """
    reports = []
    for batch_number, batch_df in enumerate(batches, start=1):
        rows_appended = append_table(batch_df, path)
        report_df = batch_df.sparkSession.read.parquet(path).agg(
            F.lit(batch_number).alias("batch"),
            F.lit(rows_appended).cast("bigint").alias("rows_appended"),
            F.count("*").alias("table_rows"),
            *(F.sum(column).alias(name) for name, column in control_totals.items()),
        )
        reports.append(checkpoint_to_shared_folder(report_df))
    return union_all(reports)
