"""Exact and approximate k-nearest-neighbour search by squared Euclidean distance.

Both searches partition the stored vectors into *cells* around k-means centroids (pivots). The exact search
prunes only cells that provably cannot contain a neighbour. The approximate search probes the nearest cells,
with the probe count calibrated on a sample of the queries.

Queries have columns ``query_id`` and ``vector``; entries have ``entry_id`` and ``vector``.
Results have columns ``query_id``, ``rank``, ``entry_id`` and ``distance``, with ties broken by lowest id.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators import kernels
from orderloom.operators.relational import prepare_skew_join_lookup
from orderloom.operators.tiles import (
    SHARD,
    TILE_ROWS,
    top_k_hits,
    search_mutual_tiles,
    search_tiles,
)
from orderloom.session import checkpoint_to_shared_folder

CELL_ROWS = 256
# Centroids are serialised with every task, so their count is capped; past the cap, cells grow instead.
MAX_CELLS = 16_384
TARGET_RECALL = 0.8
TARGET_DISTANCE_RATIO = 1.02
_TRAINING_ROWS_PER_CELL = 64
_MAX_TRAINING_ROWS = 8 * MAX_CELLS
_CALIBRATION_QUERIES = 128
# Calibration also fetches more distant entries to determine what would replace a missed neighbour.
_CALIBRATION_DEPTH = 8
_ROUTES_TYPE = f"array<struct<{SHARD}: int, cells: array<int>>>"


class _CalibrationSample(NamedTuple):
    """Sampled query vectors with the distances and cells of their exact neighbours, nearest first."""

    vectors: np.ndarray
    distances: np.ndarray
    cells: np.ndarray


def is_valid_vector(vector: Column, dimensions: int) -> Column:
    """Check that an array has exactly ``dimensions`` elements, all non-null and finite."""
    max_value = F.array_max(vector)
    min_value = F.array_min(vector)
    # NaN sorts above infinity. array_contains returns null, not false, if there is no match and the array has a null.
    is_finite = (
        (max_value < math.inf)
        & (min_value > -math.inf)
        & ~F.array_contains(vector, F.lit(math.inf))
    )
    return F.coalesce((F.size(vector) == dimensions) & is_finite, F.lit(False))


def assign_single_cell(
    queries: DataFrame, entries: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign all queries and entries to cell 0, so that ``kernels.nearest_vectors`` runs a brute-force search."""
    return queries.withColumn("cells", F.array(F.lit(0))), entries.withColumn(
        "cell", F.lit(0)
    )


def nearest(
    queries: DataFrame,
    entries: DataFrame,
    k: int,
    exclude_own: bool = False,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return the exact ``k`` nearest entries per query. ``exclude_own`` skips the entry with the query's id.

    Each query searches its assigned cell first. The k-th distance found there becomes the search radius, and
    other cells are searched only if their boundary is within it. If calibration shows that this would prune
    fewer than half of the cells, a single brute-force pass is used instead.
    """
    search_k = k + exclude_own
    entries = checkpoint_to_shared_folder(_limit_duplicate_vectors(entries, search_k))
    hits = _pruned_search(queries, entries, entries.count(), search_k, tile_rows)
    if hits is None:
        sharded_queries, sharded_entries = (
            df.withColumn(SHARD, F.lit(0))
            for df in assign_single_cell(queries, entries)
        )
        hits = search_tiles(
            sharded_queries,
            sharded_entries,
            partial(kernels.nearest_vectors, k=search_k),
            tile_rows,
        )
    return _rank_hits(hits, k, exclude_own)


def all_nearest_neighbors(
    entries: DataFrame, k: int, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return each entry's exact ``k`` nearest neighbours, excluding itself. Equivalent to ``nearest``, but cheaper.

    The brute-force path reuses each distance for both directions. Among duplicate vectors, only the first
    ``k + 1`` are queried and the rest reuse their hits. ``entries`` is read up to three times.
    """
    search_k = k + 1
    capped_entries = checkpoint_to_shared_folder(
        _limit_duplicate_vectors(entries, search_k)
    )
    queries = capped_entries.toDF("query_id", "vector")
    size = capped_entries.count()
    hits = _pruned_search(queries, capped_entries, size, search_k, tile_rows)
    if hits is None:
        hits = search_mutual_tiles(
            capped_entries, size, partial(kernels.nearest_across, k=search_k), tile_rows
        )
    if entries.count() > size:
        canonical_ids = prepare_skew_join_lookup(
            capped_entries.groupBy("vector").agg(F.min("entry_id").alias("first"))
        )
        id_mapping = entries.join(canonical_ids, "vector").select(
            F.col("entry_id").alias("query_id"), "first"
        )
        canonical_hits = prepare_skew_join_lookup(
            top_k_hits(hits, search_k).withColumnRenamed("query_id", "first")
        )
        hits = id_mapping.join(canonical_hits, "first").drop("first")
    return _rank_hits(hits, k, exclude_own=True)


def _pruned_search(
    queries: DataFrame, entries: DataFrame, size: int, k: int, tile_rows: int
) -> DataFrame | None:
    """Search the cells within each query's radius, or return None if calibration prunes fewer than half of the cells."""
    num_cells = min(MAX_CELLS, math.ceil(size / tile_rows))
    if num_cells <= 1 or queries.isEmpty():
        return None
    centroids = _fit_pivots(entries, num_cells)
    indexed_entries = _with_cell(entries, centroids)
    sample = _run_calibration(queries, indexed_entries, k)
    query_cells = kernels.assign_cells(sample.vectors, centroids).to_numpy()
    total_probes = len(
        kernels.cells_within_radius(
            sample.vectors, centroids, query_cells, sample.distances[:, -1]
        ).values
    )
    return (
        _search_within_radius(queries, indexed_entries, centroids, k, tile_rows)
        if 2 * total_probes < len(query_cells) * len(centroids)
        else None
    )


def _search_within_radius(
    queries: DataFrame,
    indexed_entries: DataFrame,
    centroids: np.ndarray,
    k: int,
    tile_rows: int,
) -> DataFrame:
    search = partial(
        _search,
        entries=indexed_entries,
        k=k,
        shelves=len(centroids),
        tile_rows=tile_rows,
    )
    queries_with_cell = _with_cell(queries, centroids)
    initial_route = F.struct(F.col("cell").alias(SHARD), F.array("cell").alias("cells"))
    initial_hits = checkpoint_to_shared_folder(
        search(queries_with_cell.withColumn("routes", F.array(initial_route)))
    )
    kth_distances = (
        top_k_hits(initial_hits, k)
        .filter(F.col("rank") == k)
        .select("query_id", "distance")
    )

    @F.arrow_udf(_ROUTES_TYPE)
    def build_routes(
        vectors: pa.Array, query_cells: pa.Array, sq_radii: pa.Array
    ) -> pa.Array:
        cells = kernels.cells_within_radius(
            kernels.to_matrix(vectors),
            centroids,
            query_cells.to_numpy(),
            sq_radii.to_numpy(),
        )
        return kernels.group_cells_by_shard(cells, len(centroids))

    queries_with_radius = queries_with_cell.join(
        kth_distances, "query_id", "left"
    ).fillna(math.inf, "distance")
    return initial_hits.unionByName(
        search(
            checkpoint_to_shared_folder(
                queries_with_radius.withColumn(
                    "routes", build_routes("vector", "cell", "distance")
                )
            )
        )
    )


def nearest_approx(
    queries: DataFrame,
    entries: DataFrame,
    k: int,
    exclude_own: bool = False,
    recall: float = TARGET_RECALL,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return ``k`` approximate nearest entries per query with exact distances, targeting the given ``recall``.

    Results are deterministic. The better the vectors cluster, the fewer cells are probed.
    """
    search_k = k + exclude_own
    entries = checkpoint_to_shared_folder(_limit_duplicate_vectors(entries, search_k))
    size = entries.count()
    if size <= search_k or queries.isEmpty():
        return nearest(queries, entries, k, exclude_own, tile_rows)

    centroids = _fit_pivots(
        entries, min(MAX_CELLS, max(2 * math.isqrt(size), size // CELL_ROWS))
    )
    indexed_entries = _with_cell(entries, centroids)
    cell_sizes = np.zeros(len(centroids), dtype=np.int64)
    for cell, count in indexed_entries.groupBy("cell").count().collect():
        cell_sizes[cell] = count
    num_probes = _estimate_probe_count(
        _run_calibration(queries, indexed_entries, _CALIBRATION_DEPTH * search_k),
        centroids,
        search_k - k,
        search_k,
        recall,
    )
    num_shards = min(len(centroids), math.ceil(size / tile_rows))

    @F.arrow_udf(_ROUTES_TYPE)
    def build_routes(vectors: pa.Array) -> pa.Array:
        cells = kernels.nearest_cells(
            kernels.to_matrix(vectors), centroids, num_probes, cell_sizes, search_k
        )
        return kernels.group_cells_by_shard(cells, num_shards)

    routed_queries = checkpoint_to_shared_folder(
        queries.withColumn("routes", build_routes("vector"))
    )
    return _rank_hits(
        _search(routed_queries, indexed_entries, search_k, num_shards, tile_rows),
        k,
        exclude_own,
    )


def _run_calibration(
    queries: DataFrame, indexed_entries: DataFrame, num_neighbors: int
) -> _CalibrationSample:
    """Run a brute-force search for sampled queries. They ship in the task closure, so it takes one scan and no tiling."""
    vectors = _sample_vectors(queries, "query_id", _CALIBRATION_QUERIES)
    query_table = pa.table(
        {
            "query_id": range(len(vectors)),
            "vector": vectors.tolist(),
            "cells": [[0]] * len(vectors),
        }
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entry_table = pa.table(
                {
                    "entry_id": batch["cell"],
                    "vector": batch["vector"],
                    "cell": np.zeros(len(batch), int),
                }
            )
            yield from kernels.nearest_vectors(
                query_table, entry_table.sort_by("entry_id"), num_neighbors
            ).to_batches()

    hits = indexed_entries.mapInArrow(
        search_batches, "query_id bigint, rank int, entry_id int, distance double"
    )
    top_hits = (
        top_k_hits(hits, num_neighbors)
        .toArrow()
        .sort_by([("query_id", "ascending"), ("rank", "ascending")])
    )
    return _CalibrationSample(
        vectors,
        *(
            top_hits[name].to_numpy().reshape(len(vectors), -1)
            for name in ("distance", "entry_id")
        ),
    )


def _estimate_probe_count(
    sample: _CalibrationSample,
    centroids: np.ndarray,
    offset: int,
    wanted: int,
    recall: float,
) -> int:
    """Return the minimum probe count meeting the recall and distance targets on the sample, skipping the first ``offset`` hits."""
    probe_ranks = np.take_along_axis(
        kernels.cell_probe_ranks(sample.vectors, centroids), sample.cells, axis=1
    )
    exact = sample.distances[:, offset:wanted]

    def meets_targets(num_probes: int) -> bool:
        retrieved = np.sort(
            np.where(probe_ranks < num_probes, sample.distances, np.inf), axis=1
        )[:, offset:wanted]
        return (
            retrieved <= exact[:, -1:]
        ).mean() >= recall and retrieved.mean() <= TARGET_DISTANCE_RATIO * exact.mean()

    return bisect_left(range(len(centroids)), True, 1, key=meets_targets)


def _limit_duplicate_vectors(entries: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` lowest ids per vector, as no others can be returned. Spark applies the limit before the shuffle."""
    duplicate_rank = F.row_number().over(
        Window.partitionBy(F.hash("vector"), "vector").orderBy("entry_id")
    )
    return (
        entries.withColumn("_copy", duplicate_rank)
        .filter(F.col("_copy") <= k)
        .select("entry_id", "vector")
    )


def _sample_vectors(df: DataFrame, id_col: str, size: int) -> np.ndarray:
    """Return the distinct vectors of the ``size`` rows with the lowest id hashes. Queries and entries hash differently."""
    sample = (
        df.orderBy(F.hash(F.lit(id_col), id_col), id_col)
        .limit(size)
        .select("vector")
        .toArrow()
    )
    return np.unique(kernels.to_matrix(sample["vector"]), axis=0)


def _fit_pivots(entries: DataFrame, cells: int) -> np.ndarray:
    sample = _sample_vectors(
        entries, "entry_id", min(_TRAINING_ROWS_PER_CELL * cells, _MAX_TRAINING_ROWS)
    )
    return kernels.k_means(sample, cells)


def _with_cell(df: DataFrame, centroids: np.ndarray) -> DataFrame:
    @F.arrow_udf("int")
    def assign_cell(vectors: pa.Array) -> pa.Array:
        return kernels.assign_cells(kernels.to_matrix(vectors), centroids)

    return checkpoint_to_shared_folder(df.withColumn("cell", assign_cell("vector")))


def _search(
    queries: DataFrame, entries: DataFrame, k: int, shelves: int, tile_rows: int
) -> DataFrame:
    """Search the cells in each query's ``routes``. Cells share shards, so a query is shuffled once per shard, not per cell."""
    sharded_queries = queries.select("query_id", "vector", F.inline("routes"))
    sharded_entries = entries.withColumn(SHARD, F.col("cell") % shelves)
    return search_tiles(
        sharded_queries,
        sharded_entries,
        partial(kernels.nearest_vectors, k=k),
        tile_rows,
    )


def _rank_hits(hits: DataFrame, k: int, exclude_own: bool) -> DataFrame:
    return top_k_hits(
        hits.filter(F.col("query_id") != F.col("entry_id")) if exclude_own else hits, k
    )
