"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderloom.llm import queries
from orderloom.llm.bit_slices import find_pairs_within_radius
from orderloom.llm.components import connected_components
from orderloom.llm.simhash import (
    _assign_tiles,
    bucket_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    read_rows,
    spaced_words,
    table,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows


def compute_simhash(text, size=4):
    words = spaced_words(text)
    shingles = (
        [" ".join(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in components[left]:
            components |= dict.fromkeys(
                components[left] | components[right],
                components[left] | components[right],
            )
    return components


def close_pairs(fingerprints, radius):
    return [
        pair
        for pair in combinations(set(fingerprints), 2)
        if ((pair[0] ^ pair[1]) % 2**64).bit_count() <= radius
    ]


def expected_groups(documents, size=4, radius=4):
    fingerprints = [compute_simhash(text, size) for _, text in documents]
    components = find_connected_components(
        fingerprints, close_pairs(fingerprints, radius)
    )
    expected = []
    for (doc_id, _), fingerprint in zip(documents, fingerprints):
        members = [
            other_id
            for (other_id, _), other_fingerprint in zip(documents, fingerprints)
            if other_fingerprint in components[fingerprint]
        ]
        min_doc_id = min(
            (member for member in members if member is not None), default=None
        )
        expected.append((doc_id, f"{fingerprint:016x}", min_doc_id, len(members)))
    return expected


def generate_clustered_fingerprints(seed, num_clusters, cluster_size, max_bit_flips):
    rng = random.Random(seed)
    fingerprints = {
        centre
        ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, max_bit_flips)))
        for centre in [rng.getrandbits(64) for _ in range(num_clusters)]
        for _ in range(cluster_size)
    }
    return np.array(sorted(fingerprints), np.uint64).view(np.int64)


@pytest.mark.parametrize("radius", [0, 1, 3, 4, 7, 8, 20, 63])
def test_bit_sliced_radius_search_matches_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(radius, 5, 60, 6)
    starts, stops = np.sort(
        np.random.default_rng(radius).integers(
            0, len(fingerprints) + 1, (2, len(fingerprints))
        ),
        axis=0,
    )
    actual = [
        pair
        for batch in find_pairs_within_radius(fingerprints, starts, stops, radius)
        for pair in zip(*batch)
    ]
    distances = np.bitwise_count((fingerprints[:, None] ^ fingerprints).view(np.uint64))
    assert sorted(actual) == [
        (i, j)
        for i, j in zip(*np.nonzero(distances <= radius))
        if starts[i] <= j < stops[i]
    ]


@pytest.mark.parametrize("count", [0, 10**8, 10**11, 10**14])
def test_bucket_masks_tolerate_four_bit_flips_at_any_corpus_size(count):
    masks = bucket_masks(count, 4)
    rng = random.Random(1)
    for _ in range(3000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(not mask & flipped_bits for mask in masks)
    assert count / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 10_000


def test_tiling_splits_large_buckets_and_preserves_connectivity(spark):
    fingerprints = generate_clustered_fingerprints(3, 2, 500, 5).tolist()
    fingerprints_df = table(
        spark, [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    )
    edges = [
        tuple(edge)
        for edge in link_fingerprints(fingerprints_df, 4, tile_rows=30).collect()
    ]
    expected_edges = close_pairs(fingerprints, 4)
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, expected_edges
    )
    assert (
        max(
            row["count"]
            for row in _assign_tiles(fingerprints_df, bucket_masks(0, 4), 30)
            .groupBy("tile")
            .count()
            .collect()
        )
        < 100
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    edges = (
        [(node, node + 1) for node in range(150)]
        + [(1000, 1001 + leaf) for leaf in range(300)]
        + [(-5, -5)]
    )
    nodes_by_component = {}
    for node, component in connected_components(
        table(spark, edges, "left bigint, right bigint")
    ).collect():
        nodes_by_component.setdefault(component, set()).add(node)
    assert sorted(nodes_by_component.values(), key=len) == [
        {-5},
        set(range(151)),
        set(range(1000, 1301)),
    ]


def test_query_matches_brute_force_on_sample_data(spark, sample_folder):
    documents = [
        (row["doc_id"], row["text"]) for row in read_rows(sample_folder, "documents")
    ]
    assert_rows(
        queries.simhash_groups(spark, sample_folder), expected_groups(documents)
    )


def test_custom_shingle_size_and_max_distance(spark):
    texts = [
        f"{generate_text(seed % 3, 40)} {generate_text(seed, seed % 5)}"
        for seed in range(30)
    ]
    result_df = near_duplicate_groups(
        create_documents_df(spark, texts), shingle_words=2, max_distance=7
    )
    assert_rows(result_df, expected_groups(list(enumerate(texts)), 2, 7))


def test_edge_case_rows(spark):
    result_df = near_duplicate_groups(
        with_conflicting_columns(table(spark, make_edge_case_rows()))
    )
    assert_rows(result_df, expected_groups([row[:2] for row in make_edge_case_rows()]))


def test_deduplication_keeps_one_complete_row_per_group(spark):
    documents_df = with_conflicting_columns(
        table(
            spark,
            [
                *make_edge_case_rows(),
                (None, "one", "en", "z"),
                (9, generate_text(7, 60).upper(), None, "z"),
            ],
        )
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text", "lang", "source"),
        [make_edge_case_rows()[i] for i in (0, 3, 4, 5, 6, 8, 9, 11)],
    )


def test_empty_input(spark):
    assert (
        near_duplicate_groups(table(spark, [])).count()
        == drop_near_duplicates(table(spark, [])).count()
        == 0
    )
