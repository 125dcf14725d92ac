"""Exact, deterministic stratified train/test splitting and balanced class weights."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.ml.specs import SEED
from orderloom.operators.relational import any_of

TEST_FRACTION = Fraction(1, 5)
MAX_CLASSES = 32
# Maximum rows to rank per class. The hash range is narrowed until it is within this limit.
RANKED_ROWS = 100_000
_BITS_PER_PASS = 8


@dataclass(frozen=True)
class Split:
    """A DataFrame with ``split`` set to train or test, and the per-class row counts of each set."""

    rows: DataFrame
    train_sizes: dict[int, int]
    test_sizes: dict[int, int]


def allocate_split_sizes(
    class_sizes: Mapping[int, int], test_fraction: Fraction = TEST_FRACTION
) -> tuple[dict[int, int], dict[int, int]]:
    """Return the train and test row counts per class, omitting zero counts.

    The test set size is ``test_fraction`` of all rows, rounded up. It is allocated proportionally across
    classes using the largest remainder method, with ties going to the lower label.
    """
    total = sum(class_sizes.values())
    test_total = math.ceil(total * test_fraction)
    test_sizes = Counter(
        {label: test_total * size // total for label, size in class_sizes.items()}
    )
    labels_by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(test_total * class_sizes[label] % total), label),
    )
    test_sizes.update(labels_by_remainder[: test_total - test_sizes.total()])
    return dict(Counter(class_sizes) - test_sizes), dict(+test_sizes)


def balanced_weights(train_sizes: Mapping[int, int]) -> dict[int, float]:
    """Compute per-class sample weights that give every class the same total weight."""
    return {
        label: sum(train_sizes.values()) / (len(train_sizes) * size)
        for label, size in train_sizes.items()
    }


def stratified_split(
    df: DataFrame,
    label: str,
    key: str,
    test_fraction: Fraction = TEST_FRACTION,
    seed: int = SEED,
) -> Split:
    """Hold out exactly the allocated number of rows per class, taking the lowest hashes of the unique ``key``.

    To avoid a full sort or shuffle, hash histograms locate the bucket containing each class's last test row.
    Only those buckets are ranked, and every row is then assigned by comparing it with its class's cutoff row.
    ``df`` is read several times, so pass a materialized or checkpointed DataFrame.
    """
    label_expr = F.col(label)
    key_hash = F.xxhash64(F.lit(seed), key)
    shift = 64 - _BITS_PER_PASS
    histogram = _histogram(df, label, F.shiftright(key_hash, shift))
    train_sizes, test_sizes = allocate_split_sizes(
        {
            class_label: sum(counts.values())
            for class_label, counts in histogram.items()
        },
        test_fraction,
    )
    cutoffs = {
        class_label: _ClassCutoff.find(histogram[class_label], rank)
        for class_label, rank in test_sizes.items()
    }

    def filter_cutoff_buckets() -> DataFrame:
        bucket = F.shiftright(key_hash, shift)
        return df.filter(
            any_of(
                (label_expr == class_label) & (bucket == cutoff.bucket)
                for class_label, cutoff in cutoffs.items()
            )
        )

    while shift and any(cutoff.rows > RANKED_ROWS for cutoff in cutoffs.values()):
        histogram = _histogram(
            filter_cutoff_buckets(),
            label,
            F.shiftright(key_hash, shift - _BITS_PER_PASS),
        )
        cutoffs = {
            class_label: _ClassCutoff.find(histogram[class_label], cutoff.rank)
            for class_label, cutoff in cutoffs.items()
        }
        shift -= _BITS_PER_PASS

    rank = (
        F.row_number()
        .over(Window.partitionBy(label).orderBy(key_hash, key))
        .alias("rank")
    )
    is_cutoff = any_of(
        (label_expr == class_label) & (F.col("rank") == cutoff.rank)
        for class_label, cutoff in cutoffs.items()
    )
    is_test = any_of(
        (label_expr == class_label)
        & (
            (key_hash < cutoff_hash)
            | ((key_hash == cutoff_hash) & (F.col(key) <= cutoff_key))
        )
        for class_label, cutoff_hash, cutoff_key, _ in filter_cutoff_buckets()
        .select(label, key_hash, key, rank)
        .filter(is_cutoff)
        .collect()
    )
    return Split(
        df.withColumn("split", F.when(is_test, "test").otherwise("train")),
        train_sizes,
        test_sizes,
    )


@dataclass(frozen=True)
class _ClassCutoff:
    """Location of a class's last test row: its hash ``bucket``, its ``rank`` within it and the bucket size ``rows``."""

    bucket: int
    rank: int
    rows: int

    @classmethod
    def find(cls, counts: Mapping[int, int], rank: int) -> _ClassCutoff:
        for bucket in sorted(counts):
            if rank <= counts[bucket]:
                return cls(bucket, rank, counts[bucket])
            rank -= counts[bucket]
        raise ValueError("the rows changed while they were being split")


def _histogram(df: DataFrame, label: str, bucket: Column) -> dict[int, dict[int, int]]:
    """Count rows per class and bucket."""
    histogram = {}
    for class_label, bucket_id, count in (
        df.groupBy(label, bucket).count().take((MAX_CLASSES << _BITS_PER_PASS) + 1)
    ):
        histogram.setdefault(class_label, {})[bucket_id] = count
    if len(histogram) > MAX_CLASSES or None in histogram:
        raise ValueError(
            f"{label} must hold at most {MAX_CLASSES} classes and no nulls"
        )
    return histogram
