"""Brown word classes by distributed exchange clustering (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

The units to cluster have integer IDs; unit 0 marks a text boundary and is the only member of class 0. Left and
right neighbour counts are sharded by unit. In each step, tasks reassign the units in a subset of the shards
to the classes that most increase the likelihood of the class bigram model. Only the class assignments
and the class bigram matrix pass through the driver.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.session import get_shuffle_parallelism

BOUNDARY = 0
NEIGHBOR_SCHEMA = "shard bigint, entries bigint, packed binary"

# Entry key layout, from high bits to low: shard, unit, side (0 = right neighbour), neighbour.
_UNIT_BITS = 20
MAX_UNITS = 1 << _UNIT_BITS
_SHARDS = 240
_SHARD_SHIFT = 2 * _UNIT_BITS + 1
_MAX_BUFFERED_ENTRIES = 1 << 21
# Reassigning all units at once would cause oscillation, so shards are updated in this many alternating groups.
_UPDATE_GROUPS = 2


def _pack_entries(shard: int, keys: np.ndarray, counts: np.ndarray) -> dict:
    """Pack sorted entries into one row. Delta encoding and compression make this far smaller than a row per entry."""
    payload = np.concatenate([np.diff(keys, prepend=0), counts])
    return {
        "shard": shard,
        "entries": len(keys),
        "packed": pa.compress(payload, "zstd", asbytes=True),
    }


def _unpack_entries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for row in (row for batch in batches for row in batch.to_pylist()):
        deltas, counts = np.frombuffer(
            pa.decompress(row["packed"], 16 * row["entries"], "zstd"), np.int64
        ).reshape(2, -1)
        yield row["shard"], np.cumsum(deltas), counts


def _decode_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (
        keys >> (_UNIT_BITS + 1) & (MAX_UNITS - 1),
        keys >> _UNIT_BITS & 1,
        keys & (MAX_UNITS - 1),
    )


def count_neighbors(sequences: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Yield partial neighbour counts for each sequence of units, as ``NEIGHBOR_SCHEMA`` rows."""
    for sequence in sequences:
        units = sequence.astype(np.int64)
        key_prefixes = units % _SHARDS << _SHARD_SHIFT | units << (_UNIT_BITS + 1)
        entries = np.concatenate(
            [key_prefixes[:-1] | units[1:], key_prefixes[1:] | MAX_UNITS | units[:-1]]
        )
        keys, counts = np.unique(entries, return_counts=True)
        shard_offsets = np.searchsorted(keys, np.arange(1, _SHARDS) << _SHARD_SHIFT)
        shards = enumerate(
            zip(np.split(keys, shard_offsets), np.split(counts, shard_offsets))
        )
        yield pa.RecordBatch.from_pylist(
            [_pack_entries(shard, *part) for shard, part in shards if len(part[0])]
        )


def _sum_counts_by_key(
    parts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    group_starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[group_starts], np.add.reduceat(counts[order], group_starts)


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for shard, rows in groupby(_unpack_entries(batches), lambda row: row[0]):
        parts, num_buffered = [], 0
        for _, keys, counts in rows:
            parts.append((keys, counts))
            num_buffered += len(keys)
            if num_buffered > _MAX_BUFFERED_ENTRIES:
                parts = [_sum_counts_by_key(parts)]
                num_buffered = 0
        yield pa.RecordBatch.from_pylist(
            [_pack_entries(shard, *_sum_counts_by_key(parts))]
        )


def merge_neighbors(partial_counts: DataFrame) -> DataFrame:
    """Merge partial counts into one row per shard, pre-aggregating on a salted key if partitions outnumber shards."""
    num_partitions = get_shuffle_parallelism(partial_counts.sparkSession)
    for num_salts in sorted({math.ceil(num_partitions / _SHARDS), 1}, reverse=True):
        repartitioned = partial_counts.repartition(
            num_partitions, "shard", F.pmod(F.xxhash64("packed"), num_salts)
        )
        partial_counts = repartitioned.sortWithinPartitions("shard").mapInArrow(
            _merge_shards, NEIGHBOR_SCHEMA
        )
    return partial_counts


def _count_class_bigrams(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(size * size)
    for _, keys, counts in _unpack_entries(batches):
        units, sides, neighbors = _decode_keys(keys)
        totals += np.bincount(
            classes[units] * size + classes[neighbors],
            counts * (1 - sides),
            size * size,
        )
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "total": totals[cells]})


def count_class_bigrams(
    neighbors: DataFrame, classes: np.ndarray, size: int
) -> np.ndarray:
    """Return a matrix where ``[a, b]`` counts how often a unit of class ``b`` follows one of class ``a``."""
    count_partition = partial(_count_class_bigrams, classes=classes, size=size)
    partial_counts = neighbors.mapInArrow(count_partition, "cell bigint, total double")
    cells = partial_counts.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    return np.bincount(
        cells["cell"].to_numpy(), cells["total"].to_numpy(), size * size
    ).reshape(size, size)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def log_likelihood(bigrams: np.ndarray) -> float:
    """Return the class-dependent part of the training texts' log likelihood."""
    return float(_n_log_n(bigrams).sum() - 2 * _n_log_n(bigrams.sum(axis=1)).sum())


def find_best_class(
    bigrams: np.ndarray,
    current: int,
    right: np.ndarray,
    left: np.ndarray,
    self_loops: float,
) -> int:
    """Return the class that maximises ``log_likelihood`` for one unit. Ties keep the ``current`` class.

    ``right`` and ``left`` count its other neighbours by class; ``self_loops`` counts how often it follows itself.
    """
    remaining = bigrams.copy()
    remaining[current] -= right
    remaining[:, current] -= left
    remaining[current, current] -= self_loops
    totals = remaining.sum(axis=1) + left
    diag = remaining.diagonal()
    gains = 2 * (_n_log_n(totals) - _n_log_n(totals + right.sum() + self_loops))
    for matrix, added in ((remaining, right), (remaining.T, left)):
        nonzero = np.flatnonzero(added)
        cells = matrix[:, nonzero]
        gains += (_n_log_n(cells + added[nonzero]) - _n_log_n(cells)).sum(axis=1)
    # Correct the diagonal cells, which increase by all three counts at once rather than by each separately.
    gains += (
        _n_log_n(diag + right + left + self_loops)
        - _n_log_n(diag + right)
        - _n_log_n(diag + left)
        + _n_log_n(diag)
    )
    best = 1 + int(np.argmax(gains[1:]))
    return best if gains[best] > gains[current] + 1e-9 else current


def find_best_classes(
    bigrams: np.ndarray,
    current: np.ndarray,
    right: np.ndarray,
    left: np.ndarray,
    self_loops: np.ndarray,
) -> np.ndarray:
    """Vectorised ``find_best_class`` with one row per unit. Each unit is evaluated with all others held fixed."""
    units = np.arange(len(current))
    counts = right.sum(axis=1) + self_loops
    totals = bigrams.sum(axis=1)
    unique_counts, inverse = np.unique(counts, return_inverse=True)
    gains = 2 * (_n_log_n(totals) - _n_log_n(totals + unique_counts[:, None]))[inverse]
    gains[units, current] = 2 * (
        _n_log_n(totals[current] - counts) - _n_log_n(totals[current])
    )
    for matrix, added, opposite in ((bigrams.T, right, left), (bigrams, left, right)):
        for neighbor in np.flatnonzero(added.any(axis=0)):
            rows = np.flatnonzero(added[:, neighbor])
            cells = matrix[neighbor]
            increments = added[rows, neighbor]
            row_classes = current[rows]
            unique_counts, inverse = np.unique(increments, return_inverse=True)
            cell_gains = (_n_log_n(cells + unique_counts[:, None]) - _n_log_n(cells))[
                inverse
            ]
            cell_gains[np.arange(len(rows)), row_classes] = _n_log_n(
                cells[row_classes]
            ) - _n_log_n(cells[row_classes] - increments)
            # Moving a unit out of its neighbour's class also removes its opposite-side counts from the same cells.
            same_class = row_classes == neighbor
            remaining = cells - opposite[rows[same_class]]
            remaining[:, neighbor] -= (
                increments[same_class] + self_loops[rows[same_class]]
            )
            cell_gains[same_class] = _n_log_n(
                remaining + increments[same_class, None]
            ) - _n_log_n(remaining)
            gains[rows] += cell_gains
    rows, cols = np.nonzero((right > 0) & (left > 0) | (self_loops > 0)[:, None])
    n_right = right[rows, cols]
    n_left = left[rows, cols]
    n_total = n_right + n_left + self_loops[rows]
    diag = bigrams[cols, cols] - n_total * (cols == current[rows])
    gains[rows, cols] += (
        _n_log_n(diag + n_total)
        - _n_log_n(diag + n_right)
        - _n_log_n(diag + n_left)
        + _n_log_n(diag)
    )
    best = 1 + np.argmax(gains[:, 1:], axis=1)
    return np.where(gains[units, best] > gains[units, current] + 1e-9, best, current)


def _propose_moves(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, bigrams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    size = len(bigrams)
    for _, keys, counts in _unpack_entries(batches):
        units, sides, neighbors = _decode_keys(keys)
        is_first = np.diff(units, prepend=-1) > 0
        unique_units, rows, is_other = (
            units[is_first],
            np.cumsum(is_first) - 1,
            units != neighbors,
        )
        cells = (2 * rows + sides) * size + classes[neighbors]
        contexts = np.bincount(
            cells, counts * is_other, 2 * size * len(unique_units)
        ).reshape(-1, 2, size)
        self_loop_counts = np.bincount(rows, counts * ~is_other) / 2
        best_classes = [
            (
                BOUNDARY
                if unit == BOUNDARY
                else find_best_class(bigrams, classes[unit], *context, self_loops)
            )
            for unit, context, self_loops in zip(
                unique_units, contexts, self_loop_counts
            )
        ]
        yield pa.record_batch(
            {"unit": unique_units, "class": np.array(best_classes, np.int64)}
        )


def exchange_classes(
    neighbors: DataFrame, num_units: int, num_classes: int, sweeps: int
) -> tuple[np.ndarray, np.ndarray]:
    """Cluster the units and return each unit's class (1 to ``num_classes``) and the class bigram counts.

    ``neighbors`` is the materialised result of ``merge_neighbors``. Each unit may be reassigned once per sweep.
    The assignment with the highest likelihood across all steps is returned.
    """
    size = num_classes + 1
    classes = np.append(BOUNDARY, 1 + np.arange(num_units - 1) % num_classes)
    bigrams = count_class_bigrams(neighbors, classes, size)
    best, unchanged_steps = (classes, bigrams), 0
    for step in range(sweeps * _UPDATE_GROUPS):
        active_shards = neighbors.filter(
            F.pmod(F.xxhash64("shard", F.lit(step // _UPDATE_GROUPS)), _UPDATE_GROUPS)
            == step % _UPDATE_GROUPS
        )
        propose = partial(_propose_moves, classes=classes, bigrams=bigrams)
        moves = active_shards.mapInArrow(propose, "unit bigint, class bigint").toArrow()
        new_classes = classes.copy()
        new_classes[moves["unit"].to_numpy()] = moves["class"].to_numpy()
        unchanged_steps = (
            unchanged_steps + 1 if np.array_equal(new_classes, classes) else 0
        )
        if unchanged_steps >= _UPDATE_GROUPS and (step + 1) % _UPDATE_GROUPS == 0:
            break
        if not unchanged_steps:
            classes = new_classes
            bigrams = count_class_bigrams(neighbors, new_classes, size)
            best = max(
                best,
                (classes, bigrams),
                key=lambda candidate: log_likelihood(candidate[1]),
            )
    return best
