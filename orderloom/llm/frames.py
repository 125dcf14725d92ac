"""DataFrame helpers shared by the corpus operators.

Operators that shuffle pack the caller's passthrough columns into a single struct, ``ROW``, so that their names
cannot collide with intermediate columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.session import new_scratch_path, get_shared_folder
from orderloom.sources.files import OwnedFolder

ROW = "row"
# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_scope: ContextVar[OwnedFolder | None] = ContextVar("scratch_scope", default=None)


def column(name: str) -> Column:
    """Return the column with exactly this name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def sanitize_text(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    # Referencing the column twice stops Spark from inlining its expression into a Python UDF's arguments.
    return F.when(F.isnull(column(name)), "").otherwise(
        F.make_valid_utf8(column(name).cast("string"))
    )


def pack_passthrough_columns(names: Sequence[str]) -> Column:
    """Pack the named columns into the ``ROW`` struct."""
    return F.struct(*map(column, names)).alias(ROW)


def with_results(df: DataFrame, result_cols: Sequence[str]) -> DataFrame:
    """Select the passthrough columns, then ``result_cols``, which replace passthrough columns of the same name."""
    passthrough_cols = [
        name
        for name in df.schema[ROW].dataType.names
        if name.lower() not in result_cols
    ]
    return df.select(
        *(F.col(ROW)[name].alias(name) for name in passthrough_cols), *result_cols
    )


def add_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add every field of a struct as a column, replacing columns of the same names."""
    tmp_col = f"record_{uuid.uuid4().hex}"
    tmp_df = df.withColumn(tmp_col, struct_col)
    return tmp_df.withColumns(
        {name: F.col(tmp_col)[name] for name in tmp_df.schema[tmp_col].dataType.names}
    ).drop(tmp_col)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables created by operators that this thread called within the block.

    Their DataFrames read from those tables, so write or collect the results inside the block. Scopes may be nested.
    """
    folder = OwnedFolder(spark, get_shared_folder(spark), "orderloom-scope")
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` as a Parquet table in the shared folder, where it survives executor loss.

    Unlike a checkpoint, the table is compressed, supports column pruning and gives the planner its actual size.
    It is deleted when the innermost ``scratch_scope`` exits; without an active scope, it is kept.
    """
    scope = _scope.get()
    path = (
        f"{scope.path}/{label}-{uuid.uuid4().hex}"
        if scope
        else new_scratch_path(df.sparkSession, label)
    )
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
