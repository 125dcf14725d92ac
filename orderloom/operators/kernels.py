"""NumPy kernels for nearest-neighbour search, each run on one Arrow batch or tile inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import product, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Query row indices, entry row indices, and the distance of each pair.
Candidates = tuple[np.ndarray, np.ndarray, np.ndarray]
# Query row indices, entry row indices, and their approximate distance matrix.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

WORD_DISTANCE_DECIMALS = 9
# Sized so that a block fits in the CPU cache.
_PAIRS_PER_CHUNK = 1 << 17
_ENTRIES_PER_CHUNK = 256
_SQUARE_BLOCK_SIZE = 360
_CANDIDATES_PER_BATCH = 1 << 19
_K_MEANS_ITERATIONS = 8
# Conservative bound on the relative floating-point error of a distance computed from dot products.
_ERROR_BOUND = 1e-11


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a float64 matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def assign_cells(vectors: np.ndarray, centroids: np.ndarray) -> pa.Array:
    """Return the index of the nearest centroid for each vector."""
    nearest = [
        distances.argmin(axis=1)
        for _, distances in _relative_distances(vectors, centroids)
    ]
    return pa.array(np.concatenate(nearest), pa.int32())


def k_means(vectors: np.ndarray, max_clusters: int) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids to distinct vectors using Lloyd's algorithm, seeded with evenly spaced rows."""
    centroids = vectors[
        np.unique(np.linspace(0, len(vectors) - 1, max_clusters).astype(int))
    ]
    for _ in range(_K_MEANS_ITERATIONS):
        labels = assign_cells(vectors, centroids).to_numpy()
        sizes = np.bincount(labels)
        sums = np.stack(
            [np.bincount(labels, coordinate) for coordinate in vectors.T], axis=1
        )
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids


def cell_probe_ranks(queries: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return ``ranks[query, cell]``, the zero-based position of each cell in the ``nearest_cells`` probe order."""
    return np.vstack(
        [
            distances.argsort().argsort()
            for _, distances in _relative_distances(queries, centroids)
        ]
    )


def group_cells_by_shard(cells: pa.ListArray, shelves: int) -> pa.ListArray:
    """Group each cell list by shard (``cell % shelves``), with one ``(shelf, cells)`` struct per shard present."""
    max_length = pc.max(pc.list_value_length(cells)).as_py() or 1
    step = max(1, _PAIRS_PER_CHUNK // max_length)
    return pa.concat_arrays(
        [
            _build_shard_routes(cells.slice(start, step), shelves)
            for start in range(0, len(cells) or 1, step)
        ]
    )


def _build_shard_routes(cells: pa.ListArray, shelves: int) -> pa.ListArray:
    flat_cells = cells.flatten().to_numpy()
    keys = pc.list_parent_indices(cells).to_numpy() * shelves + flat_cells % shelves
    order = np.argsort(keys, kind="stable")
    group_keys, group_starts = np.unique(keys[order], return_index=True)
    shard_cells = pa.ListArray.from_arrays(
        np.append(group_starts, len(flat_cells)).astype(np.int32), flat_cells[order]
    )
    routes = pa.StructArray.from_arrays(
        [(group_keys % shelves).astype(np.int32), shard_cells], ["shelf", "cells"]
    )
    offsets = np.searchsorted(group_keys, np.arange(len(cells) + 1) * shelves)
    return pa.ListArray.from_arrays(offsets.astype(np.int32), routes)


def cells_within_radius(
    queries: np.ndarray,
    centroids: np.ndarray,
    query_cells: np.ndarray,
    sq_radii: np.ndarray,
) -> pa.Array:
    """Return the cells that may contain a point within each query's squared radius, excluding its assigned cell.

    A point in another cell lies beyond the hyperplane bisecting the two centroids, which bounds its distance from below.
    """
    sq_norms = _squared_norms(centroids)
    cell_lists = []
    for rows, distances in _relative_distances(queries, centroids):
        assigned_idx = np.arange(len(rows)), query_cells[rows]
        sq_norm_sums = sq_norms + sq_norms[query_cells[rows], None]
        tolerance = _ERROR_BOUND * (
            sq_norm_sums + _squared_norms(queries[rows])[:, None]
        )
        centroid_distances = (
            sq_norm_sums - 2 * centroids[query_cells[rows]] @ centroids.T + tolerance
        )
        margin = np.maximum(distances - distances[assigned_idx][:, None] - tolerance, 0)
        with np.errstate(invalid="ignore"):
            probe_mask = ~(
                margin * margin > 4 * centroid_distances * sq_radii[rows, None]
            )
        probe_mask[assigned_idx] = False
        cell_lists.append(_mask_to_lists(probe_mask, np.nonzero(probe_mask)[1]))
    return pa.concat_arrays(cell_lists)


def nearest_cells(
    queries: np.ndarray,
    centroids: np.ndarray,
    num_probes: int,
    cell_sizes: np.ndarray,
    k: int,
) -> pa.Array:
    """Return each query's ``num_probes`` nearest cells, adding more as needed to cover ``k`` entries."""
    cell_lists = []
    for _, distances in _relative_distances(queries, centroids):
        order = distances.argsort(axis=1)
        entries_before = cell_sizes[order].cumsum(axis=1) - cell_sizes[order]
        probe_mask = (np.arange(len(centroids)) < num_probes) | (entries_before < k)
        cell_lists.append(_mask_to_lists(probe_mask, order[probe_mask]))
    return pa.concat_arrays(cell_lists)


def nearest_vectors(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest entries in the tile, among those whose ``cell`` is in the query's ``cells``."""
    query_vectors = to_matrix(queries["vector"])
    entry_vectors = to_matrix(entries["vector"])
    blocks = (
        (query_idx, entry_idx, approx_distances)
        for cell_query_idx, entry_idx in _iter_cell_blocks(queries, entries)
        for query_idx, approx_distances in _relative_distances(
            query_vectors, entry_vectors[entry_idx], cell_query_idx
        )
    )
    return _top_k_hits(
        _select_candidates(blocks, query_vectors, entry_vectors, k), queries, entries, k
    )


def nearest_across(tile: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest entries on the opposite ``side`` (-1 or 1) for each entry.

    One matrix product covers both directions. If all entries have side 0, the tile is searched against itself.
    """
    vectors = to_matrix(tile["vector"])
    sides = tile["side"].to_numpy()
    sq_norms = _squared_norms(vectors)
    has_two_sides = sides.any()
    left = np.flatnonzero(sides <= 0)
    right = np.flatnonzero(sides >= 0)
    # Augment the vectors with two coordinates so that their dot product equals the squared distance.
    left_matrix = np.column_stack([vectors[left], sq_norms[left], np.ones(len(left))])
    right_matrix = np.column_stack(
        [-2 * vectors[right], np.ones(len(right)), sq_norms[right]]
    )

    def iter_blocks() -> Iterator[Block]:
        for row_start, col_start in product(
            range(0, len(left), _SQUARE_BLOCK_SIZE),
            range(0, len(right), _SQUARE_BLOCK_SIZE),
        ):
            rows = slice(row_start, row_start + _SQUARE_BLOCK_SIZE)
            cols = slice(col_start, col_start + _SQUARE_BLOCK_SIZE)
            approx_distances = left_matrix[rows] @ right_matrix[cols].T
            yield left[rows], right[cols], approx_distances
            if has_two_sides:
                yield right[cols], left[rows], approx_distances.T

    return _top_k_hits(
        _select_candidates(iter_blocks(), vectors, vectors, k),
        pa.table({"query_id": tile["entry_id"]}),
        tile,
        k,
    )


def _select_candidates(
    blocks: Iterable[Block],
    query_vectors: np.ndarray,
    entry_vectors: np.ndarray,
    k: int,
) -> Iterator[Candidates]:
    """Return the candidate pairs for each query's ``k`` nearest entries, with exact distances.

    Dot products are only used to select candidates: entries at least as close as the query's current k-th best.
    Their distances are then recomputed directly, so that identical vectors tie exactly.
    """
    query_sq_norms = _squared_norms(query_vectors)
    top_k = np.full((len(query_vectors), k), np.inf)

    def get_threshold(query_idx: np.ndarray) -> np.ndarray:
        return top_k[query_idx, -1] + _ERROR_BOUND * (
            np.abs(top_k[query_idx, -1]) + query_sq_norms[query_idx]
        )

    def iter_candidates() -> Iterator[Candidates]:
        for query_idx, entry_idx, approx_distances in blocks:
            has_candidates = approx_distances.min(axis=1) <= get_threshold(query_idx)
            query_idx = query_idx[has_candidates]
            approx_distances = approx_distances[has_candidates]
            top_k[query_idx] = np.partition(
                np.hstack([top_k[query_idx], approx_distances]), k - 1, axis=1
            )[:, :k]
            row, column = _indices_within_limits(
                approx_distances, get_threshold(query_idx)
            )
            yield query_idx[row], entry_idx[column], approx_distances[row, column]

    def refine_candidates(
        query_idx: np.ndarray, entry_idx: np.ndarray, approx_distances: np.ndarray
    ) -> Candidates:
        within_threshold = approx_distances <= get_threshold(query_idx)
        query_idx = query_idx[within_threshold]
        entry_idx = entry_idx[within_threshold]
        distances = np.empty(len(query_idx))
        for pairs in _chunk_query_rows(
            np.arange(len(query_idx)), query_vectors.shape[1]
        ):
            distances[pairs] = _squared_norms(
                query_vectors[query_idx[pairs]] - entry_vectors[entry_idx[pairs]]
            )
        return query_idx, entry_idx, distances

    return starmap(refine_candidates, _rebatch_candidates(iter_candidates()))


def nearest_texts(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's ``k`` nearest entries by the L2-normalised term frequencies of ``words``."""
    postings = _normalized_word_weights(entries["words"]).rename_columns(
        ["entry", "word", "entry_weight"]
    )
    kth = min(k, len(entries)) - 1

    def iter_candidates() -> Iterator[Candidates]:
        for rows in _chunk_query_rows(np.arange(len(queries)), len(entries)):
            weights = _normalized_word_weights(queries["words"].take(rows))
            matches = weights.join(
                postings, "word", join_type="inner", use_threads=False
            )
            pair_idx = (
                matches["row"].to_numpy() * len(entries) + matches["entry"].to_numpy()
            )
            products = matches["weight"].to_numpy() * matches["entry_weight"].to_numpy()
            cosines = np.bincount(pair_idx, products, len(rows) * len(entries)).reshape(
                len(rows), len(entries)
            )
            distances = np.abs(2.0 - 2.0 * cosines).round(WORD_DISTANCE_DECIMALS)
            row, column = _indices_within_limits(
                distances, np.partition(distances, kth, axis=1)[:, kth]
            )
            yield rows[row], column, distances[row, column]

    return _top_k_hits(_rebatch_candidates(iter_candidates()), queries, entries, k)


def _iter_cell_blocks(
    queries: pa.Table, entries: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the queries probing each cell, paired with chunks of that cell's entry indices."""
    probes = pa.table(
        {
            "cell": pc.list_flatten(queries["cells"]),
            "row": pc.list_parent_indices(queries["cells"]),
        }
    )
    by_cell = probes.group_by("cell", use_threads=False).aggregate([("row", "list")])
    entry_cells = entries["cell"].to_numpy()
    for cell, query_idx in zip(by_cell["cell"].to_pylist(), by_cell["row_list"]):
        entry_idx = np.flatnonzero(entry_cells == cell)
        for start in range(0, len(entry_idx), _ENTRIES_PER_CHUNK):
            yield query_idx.values.to_numpy(), entry_idx[
                start : start + _ENTRIES_PER_CHUNK
            ]


def _normalized_word_weights(words: pa.ChunkedArray) -> pa.Table:
    """Return each text's L2-normalised term frequencies as ``row``, ``word`` and ``weight`` columns."""
    occurrences = pa.table(
        {"row": pc.list_parent_indices(words), "word": pc.list_flatten(words)}
    )
    word_counts = occurrences.group_by(["row", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    rows = word_counts["row"].to_numpy()
    counts = word_counts["count_all"].to_numpy()
    norms = np.sqrt(np.bincount(rows, counts * counts))
    return pa.table(
        {"row": rows, "word": word_counts["word"], "weight": counts / norms[rows]}
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors).sum(axis=1)


def _chunk_query_rows(rows: np.ndarray, entries: int) -> list[np.ndarray]:
    """Split query rows into chunks, limiting the number of query-entry pairs per chunk."""
    chunk_size = max(1, _PAIRS_PER_CHUNK // max(entries, 1))
    return [
        rows[start : start + chunk_size]
        for start in range(0, len(rows) if entries else 0, chunk_size)
    ]


def _relative_distances(
    queries: np.ndarray, points: np.ndarray, rows: np.ndarray | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield chunks of squared distances minus the query's squared norm, which does not affect the ranking."""
    sq_norms = _squared_norms(points)
    scaled_points = -2 * points.T
    for chunk in _chunk_query_rows(
        np.arange(len(queries)) if rows is None else rows, len(points)
    ):
        distances = queries[chunk] @ scaled_points
        distances += sq_norms
        yield chunk, distances


def _mask_to_lists(mask: np.ndarray, values: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], mask.sum(axis=1).cumsum()])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


def _indices_within_limits(
    distances: np.ndarray, limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.flatnonzero(distances <= limits[:, None]), distances.shape[1])


def _rebatch_candidates(batches: Iterable[Candidates]) -> Iterator[Candidates]:
    """Coalesce small candidate batches, flushing once the buffer reaches ``_CANDIDATES_PER_BATCH`` pairs."""
    buffer, count = [], 0
    for batch in batches:
        buffer.append(batch)
        count += len(batch[0])
        if count >= _CANDIDATES_PER_BATCH:
            yield tuple(map(np.concatenate, zip(*buffer)))
            buffer, count = [], 0
    if buffer:
        yield tuple(map(np.concatenate, zip(*buffer)))


def _top_k_hits(
    batches: Iterable[Candidates], queries: pa.Table, entries: pa.Table, k: int
) -> pa.Table:
    """Return each query's top ``k`` candidates, ranked. Entries are sorted by id, so their row indices break ties."""
    query_idx, entry_idx, distance, rank = (
        np.empty(0, dtype) for dtype in (np.int64, np.int64, np.float64, np.int32)
    )
    for batch in batches:
        query_idx, entry_idx, distance = map(
            np.concatenate, zip((query_idx, entry_idx, distance), batch)
        )
        order = np.lexsort((entry_idx, distance, query_idx))
        rank = np.arange(1, len(order) + 1) - np.searchsorted(
            query_idx[order], query_idx[order]
        )
        top_k_idx = order[rank <= k]
        rank = rank[rank <= k].astype(np.int32)
        query_idx = query_idx[top_k_idx]
        entry_idx = entry_idx[top_k_idx]
        distance = distance[top_k_idx]
    columns = [
        queries["query_id"].take(query_idx),
        rank,
        entries["entry_id"].take(entry_idx),
        distance,
    ]
    return pa.table(columns, ["query_id", "rank", "entry_id", "distance"])
