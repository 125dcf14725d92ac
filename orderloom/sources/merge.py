"""Upserts into a plain Parquet table partitioned by month and by part, a sub-partition of bounded size.

Inserts go to new partitions, and only partitions containing updated rows are rewritten. A partition overwrite is not
atomic, so the new rows are first staged in a write-ahead journal inside the table's folder. If a run is interrupted,
the next merge starts by replaying that journal. Concurrent writers to the same table are not supported.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.functions.dates import month_number
from orderloom.operators.relational import broadcast_if_small
from orderloom.session import checkpoint_to_shared_folder
from orderloom.sources import files
from orderloom.sources.tables import create_append_writer, has_data_files, replace_table

MONTH, PART = LAYOUT = ("stored_month", "stored_part")
PART_ROWS = 500_000

_OLD_MONTH, _OLD_PART = "_old_month", "_old_part"
_JOURNAL_FOLDER = "_merges"
_READY_MARKER = "emptied.json"
_REPLAYED = "replayed"


def _assign_parts(df: DataFrame) -> DataFrame:
    """Assign a new part ID to rows without one. Each month is rebalanced to few tasks unless it is very large.

    A retried task may assign different IDs, so the result must be written without another shuffle.
    """
    part_number = F.expr(f"monotonically_increasing_id() div {PART_ROWS}")
    new_part_id = F.concat(
        F.lit(f"p{uuid.uuid4().hex[:12]}-"), MONTH, F.lit("-"), part_number
    )
    if PART in df.columns:
        return df.hint("rebalance", *LAYOUT).withColumn(
            PART, F.coalesce(PART, new_part_id)
        )
    return df.hint("rebalance", MONTH).withColumn(PART, new_part_id)


def write_by_month(df: DataFrame, path: str, dated_by: str) -> DataFrame:
    """Overwrite the table at ``path`` with the partition layout that ``merge_into`` expects, and read it back."""
    partitioned_df = _assign_parts(df.withColumn(MONTH, month_number(F.col(dated_by))))
    return replace_table(partitioned_df, path, LAYOUT).drop(*LAYOUT)


def merge_into(
    updates: DataFrame,
    path: str,
    keys: Sequence[str],
    dated_by: str,
    version: str | None = None,
) -> DataFrame:
    """Upsert ``updates`` and return the affected keys with an ``action`` of "inserted" or "updated".

    The keys in ``updates`` must be unique and non-null. A matched target row is replaced entirely if any
    column differs or, when ``version`` is set, if the incoming version is greater. Unmatched target rows
    are retained. The merge is idempotent. ``updates`` is evaluated up to three times.
    """
    spark = updates.sparkSession
    source_df = updates.withColumn(MONTH, month_number(F.col(dated_by)))
    if not files.exists(spark, path):
        create_append_writer(_assign_parts(source_df)).parquet(path, partitionBy=LAYOUT)
        return updates.select(*keys, F.lit("inserted").alias("action"))
    if has_data_files(spark, path) or has_data_files(spark, f"{path}/{MONTH}=*"):
        raise ValueError(f"{path} is not partitioned by month and part")
    for journal_path in list_unfinished_merges(spark, path):
        _publish(spark, journal_path, path)
        files.create_text(spark, f"{journal_path}/{_REPLAYED}", "")

    target_df = spark.read.schema(source_df.withColumn(PART, F.lit("")).schema).parquet(
        path
    )
    comparison_col = (
        F.col(version)
        if version
        else F.struct(*(name for name in updates.columns if name not in keys))
    )
    # Broadcast the keys of a small update so that the target's comparison columns are scanned but not shuffled.
    matched_df = target_df.join(
        broadcast_if_small(updates.select(*keys)), list(keys), "left_semi"
    )
    existing_df = matched_df.select(
        *keys,
        comparison_col.alias("_old"),
        F.col(MONTH).alias(_OLD_MONTH),
        F.col(PART).alias(_OLD_PART),
    )
    should_update = (
        comparison_col > F.col("_old")
        if version
        else ~comparison_col.eqNullSafe(F.col("_old"))
    )
    changes_df = checkpoint_to_shared_folder(
        source_df.join(existing_df, list(keys), "left")
        .filter(F.isnull(_OLD_PART) | should_update)
        .drop("_old")
    )

    retained_part_id = F.when(
        F.col(MONTH) == F.col(_OLD_MONTH), F.col(_OLD_PART)
    ).alias(PART)
    upserts_df = changes_df.select(*source_df.columns, retained_part_id)
    month_by_old_part = dict(
        changes_df.select(_OLD_PART, _OLD_MONTH).distinct().collect()
    )
    if affected_parts := {
        part: month for part, month in month_by_old_part.items() if part
    }:
        updated_keys = broadcast_if_small(
            changes_df.filter(F.isnotnull(_OLD_PART)).select(*keys)
        )
        unchanged_df = target_df.filter(F.col(PART).isin(list(affected_parts))).join(
            updated_keys, list(keys), "left_anti"
        )
        _rewrite_parts(upserts_df.unionByName(unchanged_df), path, affected_parts)
    elif month_by_old_part:
        create_append_writer(_assign_parts(upserts_df)).parquet(
            path, partitionBy=LAYOUT
        )
    return changes_df.select(
        *keys,
        F.when(F.isnull(_OLD_PART), "inserted").otherwise("updated").alias("action"),
    )


def list_unfinished_merges(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of fully written journals for in-progress or interrupted merges into ``path``."""
    return [
        journal_path
        for journal_path in files.children(spark, f"{path}/{_JOURNAL_FOLDER}")
        if files.exists(spark, f"{journal_path}/{_READY_MARKER}")
        and not files.exists(spark, f"{journal_path}/{_REPLAYED}")
    ]


def _rewrite_parts(df: DataFrame, path: str, affected_parts: dict[str, int]) -> None:
    spark = df.sparkSession
    journal = files.OwnedFolder(spark, f"{path}/{_JOURNAL_FOLDER}", "merge")
    staged_df = replace_table(_assign_parts(df), f"{journal.path}/rows")
    staged_parts = {part for (part,) in staged_df.select(PART).distinct().collect()}
    empty_partitions = [
        f"{MONTH}={month}/{PART}={part}"
        for part, month in affected_parts.items()
        if part not in staged_parts
    ]
    files.create_text(
        spark, f"{journal.path}/{_READY_MARKER}", json.dumps(empty_partitions)
    )
    _publish(spark, journal.path, path)
    journal.remove(marker=_READY_MARKER)


def _publish(spark: SparkSession, journal: str, path: str) -> None:
    staged_df = spark.read.parquet(f"{journal}/rows")
    # Dynamic partition overwrite skips partitions with no remaining rows, so truncate those explicitly.
    for partition in json.loads(files.read_text(spark, f"{journal}/{_READY_MARKER}")):
        staged_df.drop(*LAYOUT).filter(F.lit(False)).write.parquet(
            f"{path}/{partition}", "overwrite"
        )
    staged_df.write.option("partitionOverwriteMode", "dynamic").parquet(
        path, "overwrite", partitionBy=LAYOUT
    )
