"""Relational helpers that tolerate heavily skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.session import create_local_df

BROADCAST_ROWS = 500_000
SALT_BUCKETS = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR; the result is false if there are none."""
    return reduce(lambda left, right: left | right, conditions, F.lit(False))


def any_null(columns: Iterable[str]) -> Column:
    """Check whether any of the named columns is null."""
    return any_of(F.isnull(name) for name in columns)


def deduplicate_keep_last(
    df: DataFrame, keys: Sequence[str], order_col: str, dup_count_col: str | None = None
) -> DataFrame:
    """Keep the row with the highest ``order_col`` for each key, preserving nulls.

    Uses an aggregate rather than a window, so duplicates of a hot key are combined before the shuffle
    and unused columns are pruned. If set, ``dup_count_col`` is added with the number of rows dropped per key.
    """
    latest_exprs = [
        F.max_by(name, order_col).alias(name) for name in df.columns if name not in keys
    ]
    count_exprs = [(F.count("*") - 1).alias(dup_count_col)] if dup_count_col else []
    return (
        df.groupBy(*keys)
        .agg(*latest_exprs, *count_exprs)
        .select(*df.columns, *([dup_count_col] if dup_count_col else []))
    )


def top_k_rows(df: DataFrame, measure: str, tiebreak_col: str, k: int) -> DataFrame:
    """Return the top ``k`` rows in descending order of ``measure``. Nulls sort last in both columns."""
    return df.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(tiebreak_col)).limit(
        k
    )


def prepare_skew_join_lookup(aggregated_df: DataFrame) -> DataFrame:
    """Rebalance an aggregated lookup before joining it to skewed data.

    A join directly after an aggregate inherits its partitioning, which prevents adaptive query execution
    (AQE) from splitting hot keys. After a rebalance, AQE measures the aggregate, broadcasts it if it is
    small, and otherwise splits the skewed partitions of the other side.
    """
    return aggregated_df.hint("rebalance")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small. Triggers a count, so ``df`` should be narrow, cheap or checkpointed.

    Without the hint, Spark would learn the size only after shuffling the other side of the join.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    salt_by: str,
    num_salts: int = SALT_BUCKETS,
) -> DataFrame:
    """Inner join on a skewed key when adaptive query execution is disabled, as in stateful streaming.

    A small lookup is broadcast. A larger one is replicated ``num_salts`` times, and the rows of ``df``
    are salted by the hash of ``salt_by``.
    """
    if lookup.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(lookup), key)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.lit(list(range(num_salts))))
    )
    salted_df = df.withColumn("_salt", F.pmod(F.hash(salt_by), num_salts))
    return salted_df.join(replicated_lookup, [key, "_salt"]).drop("_salt")


def with_columns_evaluated_once(
    df: DataFrame, columns: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Spark inlines an ordinary column's expression into every filter on it, so it may parse or search the
    same text dozens of times. Generator output cannot be inlined this way.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(expr.alias(name) for name, expr in columns.items())))
        ),
    )


def missing_keys(child: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Return the distinct non-null keys in ``child`` that have no match in ``lookup``."""
    return child.select(key).dropna().distinct().join(lookup, key, "left_anti")


def row_counts(
    tables: Mapping[str, DataFrame], name_col: str = "table_name"
) -> DataFrame:
    """Return one row per table with its ``row_count``."""
    return union_all(
        table.agg(F.lit(name).alias(name_col), F.count("*").alias("row_count"))
        for name, table in tables.items()
    )


def pad_missing_groups(
    df: DataFrame, group_col: str, group_names: Sequence[str]
) -> DataFrame:
    """Append a null-filled placeholder row per group, so that grouping by ``group_col`` includes empty groups."""
    placeholders = create_local_df(
        df.sparkSession, [(name,) for name in group_names], f"{group_col} string"
    )
    return df.unionByName(placeholders, allowMissingColumns=True)
