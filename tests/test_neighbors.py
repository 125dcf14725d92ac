import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from orderloom.assistant import queries, sql
from orderloom.operators import kernels, neighbors
from orderloom.session import create_local_df
from tests.support import assert_rows, rows, fetch_sql_rows


def clustered(rng, size):
    return rng.normal(size=(12, 8))[rng.integers(12, size=size)] * 20 + rng.normal(
        size=(size, 8)
    )


def with_copies(rng, size):
    vectors = rng.normal(size=(size, 8))
    vectors[::3] = vectors[0]
    return vectors


VECTOR_GENERATORS = {
    "uniform": lambda rng, size: rng.normal(size=(size, 32)),
    "clustered": clustered,
    "a_third_are_copies": with_copies,
    "many_equal_distances": lambda rng, size: rng.integers(3, size=(size, 6)).astype(
        float
    ),
    "far_from_the_origin": lambda rng, size: 1e9 + rng.integers(64, size=(size, 4)) / 8,
}


def create_query_and_entry_dfs(spark, vectors):
    df = create_local_df(
        spark, enumerate(vectors.tolist()), "id bigint, vector array<double>"
    )
    return df.toDF("query_id", "vector"), df.toDF("entry_id", "vector")


def compute_pairwise_distances(vectors):
    distances = np.square(vectors[:, None] - vectors[None]).sum(axis=2)
    np.fill_diagonal(distances, np.inf)
    return distances


def brute_force_neighbors(vectors, k):
    return [
        (query_id, rank, int(entry_id), float(distances[entry_id]))
        for query_id, distances in enumerate(compute_pairwise_distances(vectors))
        for rank, entry_id in enumerate(
            distances.argsort(kind="stable")[: min(k, len(vectors) - 1)], start=1
        )
    ]


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_exact_search_over_many_tiles_matches_brute_force(spark, shape):
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(3), 500)
    result_df = neighbors.nearest(
        *create_query_and_entry_dfs(spark, vectors), 6, exclude_own=True, tile_rows=40
    )
    assert_rows(result_df, brute_force_neighbors(vectors, 6))


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_knn_self_join_matches_brute_force(spark, shape, monkeypatch):
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(6), 500)
    if shape != "clustered":
        monkeypatch.setattr(neighbors, "MAX_CELLS", 1)
    result_df = neighbors.all_nearest_neighbors(
        create_query_and_entry_dfs(spark, vectors)[1], 6, tile_rows=120
    )
    assert result_df.columns == ["query_id", "rank", "entry_id", "distance"]
    assert_rows(result_df, brute_force_neighbors(vectors, 6))


@pytest.mark.parametrize(("size", "tile_rows"), [(1, 1), (5, 1), (1500, 800)])
def test_knn_self_join_handles_empty_and_multi_block_tiles(
    spark, monkeypatch, size, tile_rows
):
    monkeypatch.setattr(neighbors, "MAX_CELLS", 1)
    vectors = np.random.default_rng(7).normal(size=(size, 4))
    assert_rows(
        neighbors.all_nearest_neighbors(
            create_query_and_entry_dfs(spark, vectors)[1], 6, tile_rows
        ),
        brute_force_neighbors(vectors, 6),
    )


def test_knn_self_join_handles_duplicates_with_signed_zeros(spark):
    vectors = np.array([[0.0, 1.0], [-0.0, 1.0]] * 10 + [[2.0, 2.0]])
    assert_rows(
        neighbors.all_nearest_neighbors(
            create_query_and_entry_dfs(spark, vectors)[1], 3
        ),
        brute_force_neighbors(vectors, 3),
    )


@pytest.mark.parametrize("shape", VECTOR_GENERATORS)
def test_approximate_search_meets_recall_target_with_exact_distances(spark, shape):
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(4), 700)
    approx_rows = rows(
        neighbors.nearest_approx(
            *create_query_and_entry_dfs(spark, vectors),
            6,
            exclude_own=True,
            tile_rows=200
        )
    )
    assert [row[:2] for row in approx_rows] == [
        (query_id, rank) for query_id in range(700) for rank in range(1, 7)
    ]
    assert len(
        {(query_id, entry_id) for query_id, _, entry_id, _ in approx_rows}
    ) == len(approx_rows)
    distance_matrix = compute_pairwise_distances(vectors)
    distances = np.array([row[3] for row in approx_rows])
    assert distances == pytest.approx(
        [
            distance_matrix[query_id, entry_id]
            for query_id, _, entry_id, _ in approx_rows
        ]
    )
    exact_distances = np.sort(distance_matrix, axis=1)[:, :6]
    assert (
        distances.reshape(700, 6) <= exact_distances[:, -1:] * (1 + 1e-12)
    ).mean() >= 0.7
    assert distances.mean() <= 1.05 * exact_distances.mean()


@pytest.mark.parametrize("search", [neighbors.nearest, neighbors.nearest_approx])
@pytest.mark.parametrize("size", [1, 4])
def test_search_returns_all_other_entries_when_fewer_than_k(spark, search, size):
    vectors = np.arange(size * 2.0).reshape(size, 2) ** 2
    assert_rows(
        search(*create_query_and_entry_dfs(spark, vectors), 6, exclude_own=True),
        brute_force_neighbors(vectors, 6),
    )


@pytest.mark.parametrize(
    ("search", "shape", "share"),
    [
        (neighbors.nearest_approx, "uniform", 0.25),
        (neighbors.nearest_approx, "clustered", 0.05),
        (neighbors.nearest, "clustered", 0.15),
    ],
)
def test_search_compares_only_a_small_fraction_of_pairs(
    spark, monkeypatch, search, shape, share
):
    size = 5000
    comparison_counts = []
    original_search = neighbors._search

    def search_spy(queries_df, entries_df, *args, **kwargs):
        probes_df = queries_df.select(
            F.explode(F.flatten("routes.cells")).alias("cell")
        )
        comparison_counts.append(
            probes_df.join(entries_df.groupBy("cell").count(), "cell")
            .agg(F.sum("count"))
            .first()[0]
        )
        return original_search(queries_df, entries_df, *args, **kwargs)

    monkeypatch.setattr(neighbors, "_search", search_spy)
    vectors = VECTOR_GENERATORS[shape](np.random.default_rng(5), size)
    assert (
        search(
            *create_query_and_entry_dfs(spark, vectors),
            6,
            exclude_own=True,
            tile_rows=200
        ).count()
        == 6 * size
    )
    assert 0 < sum(comparison_counts) <= share * size * size


def run_with_peak_memory_mb(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1] >> 20
    finally:
        tracemalloc.stop()


def test_tile_search_does_not_materialize_all_candidate_vectors_at_once():
    vectors = pa.array(list(np.random.default_rng(8).normal(size=(2000, 256))))
    ids = range(2000)
    query_table = pa.table({"query_id": ids, "vector": vectors, "cells": [[0]] * 2000})
    entry_table = pa.table(
        {"entry_id": ids, "vector": vectors, "cell": [0] * 2000}
    ).slice(0, 100)
    hits, peak_mb = run_with_peak_memory_mb(
        lambda: kernels.nearest_vectors(query_table, entry_table, 20)
    )
    assert len(hits) == 2000 * 20
    assert peak_mb < 30


def test_shard_routing_has_low_memory_overhead():
    cells = np.random.default_rng(9).integers(4000, size=(4000, 500), dtype=np.int32)
    cell_lists = pa.array(list(cells))
    routes, peak_mb = run_with_peak_memory_mb(
        lambda: kernels.group_cells_by_shard(cell_lists, 3)
    )
    assert len(routes) == len(cells)
    for row in (0, 1234, 3999):
        assert routes[row].as_py() == [
            {"shelf": n, "cells": list(cells[row, cells[row] % 3 == n])}
            for n in range(3)
        ]
    assert peak_mb < 30


def test_cells_outside_search_radius_are_pruned():
    pivots = np.array([[0.0, 0.0], [4.0, 0.0], [0.0, 40.0]])
    query_vectors = np.array([[1.0, 0.0]] * 3)
    cells = kernels.cells_within_radius(
        query_vectors, pivots, np.zeros(3, int), np.array([0.9, 1.0, np.inf])
    )
    assert cells.to_pylist() == [[], [1], [1, 2]]


def test_approximate_retrieval_is_deterministic_and_close_to_exact(spark, folder):
    approx_rows = rows(queries.retrieve_top_k_approx(spark, folder))
    exact_rows = fetch_sql_rows(sql.NEAREST_VECTORS_SQL, folder)
    assert approx_rows == rows(queries.retrieve_top_k_approx(spark, folder))
    assert [row[:2] for row in approx_rows] == [row[:2] for row in exact_rows]
    kth_distances = {query_id: distance for query_id, _, _, distance in exact_rows}
    assert sum(
        distance <= kth_distances[query_id] * (1 + 1e-9)
        for query_id, _, _, distance in approx_rows
    ) >= 0.7 * len(exact_rows)
    assert sum(row[3] for row in approx_rows) <= 1.05 * sum(
        row[3] for row in exact_rows
    )
