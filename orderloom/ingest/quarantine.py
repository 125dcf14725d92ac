"""Quarantine handling for malformed records in a CSV export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.session import checkpoint_to_shared_folder, run_in_parallel
from orderloom.sources.csv_files import RECORD, SURPLUS_FIELDS, parse_text, read_records
from orderloom.sources.schemas import TableSpec
from orderloom.sources.tables import replace_table, table_path


def quarantine_records(
    spark: SparkSession, path: str, spec: TableSpec, output_folder: str
) -> DataFrame:
    """Write valid records to the typed table ``raw_<table>`` and malformed ones to ``quarantined_<table>``.

    The export is parsed with the same rules as the load, but required values, lengths, ranges and foreign keys
    are not validated. A quarantined record keeps its key columns, its original ``record`` and the rejection reason.
    Returns a row per record with its ``status`` (``ok``, ``too_few_fields``, ``too_many_fields`` or ``bad_value``)
    and the first ``bad_column``. Non-key source columns are populated only for valid records.
    """
    parsed_columns = {
        field.name: parse_text(F.col(field.name), field) for field in spec.fields
    }
    parse_failures = [
        F.when(F.isnotnull(name) & value.isNull(), name)
        for name, value in parsed_columns.items()
    ]
    field_count_diff = F.col(SURPLUS_FIELDS)
    status = (
        F.when(field_count_diff < 0, "too_few_fields")
        .when(field_count_diff > 0, "too_many_fields")
        .when(F.isnotnull("bad_column"), "bad_value")
        .otherwise("ok")
    )
    parsed_df = read_records(spark, path, spec.columns).withColumns(
        parsed_columns
        | {"bad_column": F.when(field_count_diff == 0, F.coalesce(*parse_failures))}
    )
    classified_df = checkpoint_to_shared_folder(
        parsed_df.withColumn("status", status).withColumnRenamed(RECORD, "record")
    )
    valid_df = classified_df.filter("status = 'ok'").select(*spec.columns)
    malformed_df = classified_df.filter("status != 'ok'").select(
        *spec.row_key, "status", "bad_column", "record"
    )
    stored_valid_df, quarantined_df = run_in_parallel(
        spark,
        lambda: replace_table(valid_df, table_path(output_folder, f"raw_{spec.name}")),
        lambda: replace_table(
            malformed_df, table_path(output_folder, f"quarantined_{spec.name}")
        ),
    )
    return stored_valid_df.withColumn("status", F.lit("ok")).unionByName(
        quarantined_df.drop("record"), allowMissingColumns=True
    )
