"""Value counts, the only input the drift tests need.

A *cell* is one distinct value of one column, with its baseline (``ref_n``) and current (``cur_n``) counts.
All columns are counted in one scan and partially aggregated before the shuffle, so frequent values
cause no skew, and later steps never rescan the input rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

COLUMN = "column_name"
# Numbers are stored in ``value``. Other values are stored as strings in ``level``, with their hash in ``value``,
# which distributes the levels evenly when cells are sorted.
CELL_KEY = (COLUMN, "value", "level")


def unpivot_columns(
    rows: DataFrame, columns: Sequence[str], passthrough_columns: Sequence[Column | str]
) -> DataFrame:
    """Unpivot ``columns`` to long format with ``CELL_KEY`` and ``passthrough_columns``, dropping null and NaN values."""
    stack_args = []
    for name in columns:
        # Encoded feature names include a category level, so they may contain dots or backticks.
        column = F.col(f"`{name.replace('`', '``')}`")
        if isinstance(rows.schema[name].dataType, NumericType | BooleanType):
            value, level = column, F.lit(None)
        else:
            value = F.when(column.isNotNull(), F.hash(column))
            level = column
        stack_args += [F.lit(name), value.cast("double"), level.cast("string")]
    unpivoted = rows.select(
        *passthrough_columns, F.stack(F.lit(len(columns)), *stack_args).alias(*CELL_KEY)
    )
    return unpivoted.filter(F.isnotnull("value") & ~F.isnan("value"))


def count_cells(
    rows: DataFrame, columns: Sequence[str], is_current: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute value counts per column and ``by`` group, excluding rows where ``is_current`` is null."""
    unpivoted = unpivot_columns(
        rows.filter(is_current.isNotNull()),
        columns,
        [*by, is_current.alias("_current")],
    )
    return unpivoted.groupBy(*by, *CELL_KEY).agg(
        F.count_if(~F.col("_current")).alias("ref_n"),
        F.count_if("_current").alias("cur_n"),
    )


def union_reference_and_current(
    ref: DataFrame, cur: DataFrame
) -> tuple[DataFrame, Column]:
    """Union two DataFrames and return the rows and ``is_current`` condition that the drift functions expect."""
    tagged = [
        df.withColumn("_is_current", F.lit(is_current))
        for df, is_current in ((ref, False), (cur, True))
    ]
    return tagged[0].unionByName(tagged[1], allowMissingColumns=True), F.col(
        "_is_current"
    )
