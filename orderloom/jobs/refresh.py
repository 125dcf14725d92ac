"""The daily refresh job and the end-to-end pipeline from CSV files to a tested warehouse."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.ingest.load import load_tables
from orderloom.jobs.build import build_warehouse, build_model_inventory
from orderloom.plans.warehouse import Warehouse
from orderloom.quality.suite import run_tests
from orderloom.session import create_local_df
from orderloom.sources import files
from orderloom.sources.tables import SourceFolder, replace_table, table_path

TEST_REPORT = "test_report"
RUN_STATUS = "run_status"
_REPORT_SCHEMA = "model string, column_name string, test string, failures bigint, status string, model_rows bigint"


@dataclass(frozen=True)
class RefreshResult:
    """The outcome of a refresh: the built warehouse and its stored test report."""

    warehouse: Warehouse
    report: DataFrame
    failed_tests: int

    def summary(self) -> DataFrame:
        """Return one row per model with its row count, test count, failed test count and control total."""
        test_counts_df = self.report.groupBy("model").agg(
            F.count("*").alias("tests"),
            F.count_if(F.col("status") == "fail").alias("failed_tests"),
        )
        models_df = (
            build_model_inventory(self.warehouse)
            .join(test_counts_df, "model", "left")
            .fillna(0, ["tests", "failed_tests"])
        )
        return models_df.select(
            "model", "row_count", "tests", "failed_tests", "revenue"
        )


def refresh_warehouse(
    spark: SparkSession,
    source_folder: str,
    warehouse_folder: str,
    loaded: bool = True,
    facts_by_month: bool = False,
) -> RefreshResult:
    """Rebuild every mart, then run all data tests against the written output.

    The source folder contains loaded tables or, with ``loaded=False``, unvalidated ``raw_`` exports.
    The ``run_status`` table reports ``running`` until the run ends as ``passed``, ``failed`` or ``error``.
    Test failures do not roll back the new marts; a failed build skips the tests. This is a full refresh,
    so late-arriving rows are picked up and an interrupted run can safely be rerun.
    """
    report_path = table_path(warehouse_folder, TEST_REPORT)

    def write_run_status(status: str, failed_tests: int | None = None) -> None:
        status_df = create_local_df(
            spark, [(status, failed_tests)], "status string, failed_tests bigint"
        )
        replace_table(status_df, table_path(warehouse_folder, RUN_STATUS))

    write_run_status("running")
    if files.exists(spark, report_path):
        replace_table(create_local_df(spark, [], _REPORT_SCHEMA), report_path)
    try:
        warehouse = build_warehouse(
            spark,
            SourceFolder(spark, source_folder, loaded),
            warehouse_folder,
            facts_by_month,
        )
        report_df = replace_table(run_tests(warehouse), report_path)
    except Exception:
        write_run_status("error")
        raise
    failed_count = report_df.filter(F.col("status") == "fail").count()
    write_run_status("failed" if failed_count else "passed", failed_count)
    return RefreshResult(warehouse, report_df, failed_count)


def load_and_refresh_warehouse(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    strict: bool = True,
    file_names: Mapping[str, str] | None = None,
) -> RefreshResult:
    """Load the CSV exports into ``sources/`` and refresh ``warehouse/`` from them, excluding rejected rows."""
    source_folder = f"{output_folder}/sources"
    load_tables(spark, input_folder, source_folder, strict, file_names)
    return refresh_warehouse(spark, source_folder, f"{output_folder}/warehouse")
