"""Near-duplicate detection using the Hamming distance between 64-bit SimHash fingerprints.

The search is exact. Fingerprints are deduplicated first. Any two within the Hamming radius match on some subset
of bit fields, so only fingerprints in the same bucket are compared, using bit slicing. Large buckets are split
into tiles across tasks, and each task emits a spanning forest of its matches instead of every matching pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from orderloom.llm.bit_slices import BITS, find_pairs_within_radius
from orderloom.llm.components import connected_components, merge_roots
from orderloom.llm.frames import (
    pack_passthrough_columns,
    column,
    stored,
    sanitize_text,
    with_results,
)
from orderloom.llm.tasks import sizes_to_offsets, expand_ranges, map_texts
from orderloom.llm.words import WHITE_SPACE, TokenizedTexts
from orderloom.operators.relational import broadcast_if_small
from orderloom.session import get_shuffle_parallelism

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42
TILE_ROWS = 8192

# Approximate cost of shuffling one extra copy of a fingerprint, measured in comparisons.
_REPLICATION_COST = 1000
# Within a tile, LEFT rows are compared with RIGHT rows, and BOTH rows are compared with each other.
_LEFT, _BOTH, _RIGHT = range(3)
_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def fingerprints_of(
    texts: pa.Array, shingle_words: int = SHINGLE_WORDS
) -> pa.Int64Array:
    """Compute each text's SimHash: the bits set in more than half of the XXH64 hashes of its word shingles."""
    words = TokenizedTexts(texts, WHITE_SPACE)
    shingle_counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_words + 1, 1), 0
    )
    text_indices, first_words = expand_ranges(words.bounds[:-1], shingle_counts)
    joined = words.joined()
    offsets = sizes_to_offsets(words.lengths + 1)
    starts = offsets[first_words]
    stops = (
        offsets[np.minimum(first_words + shingle_words, words.bounds[text_indices + 1])]
        - 1
    )
    digests = (
        xxh64_intdigest(joined[start:stop], HASH_SEED)
        for start, stop in zip(starts.data, stops.data)
    )
    bit_counts = np.hstack(
        [
            np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
                -1, 256
            )
            @ _BITS_OF_BYTE
            for byte in np.fromiter(digests, "<u8", len(starts))
            .view(np.uint8)
            .reshape(-1, 8)
            .T
        ]
    )
    return pa.array(
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def bucket_masks(num_fingerprints: int, radius: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within the radius match under at least one mask.

    More fields produce more masks but smaller buckets, so the cheapest split for ``num_fingerprints`` is used.
    """

    def estimate_cost(num_fields: int) -> float:
        return math.comb(num_fields, radius) * (
            _REPLICATION_COST
            + num_fingerprints / 2 ** (BITS * (num_fields - radius) / num_fields)
        )

    num_fields = min(range(radius + 1, BITS + 1), key=estimate_cost)
    field_masks = [
        sum(1 << bit for bit in range(field, BITS, num_fields))
        for field in range(num_fields)
    ]
    return (
        np.array(
            list(map(sum, combinations(field_masks, num_fields - radius))), np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _assign_tiles(
    fingerprints: DataFrame, masks: list[int], tile_rows: int
) -> DataFrame:
    """Replicate fingerprints so that every pair in a bucket shares a tile of about ``tile_rows`` rows per side."""
    buckets = F.array(
        *(
            F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(F.lit(mask)))
            for mask in masks
        )
    )
    bucketed = fingerprints.select("fingerprint", F.explode(buckets).alias("bucket"))
    bucket_sizes = bucketed.groupBy("bucket").agg(
        F.ceil(F.count("*") / tile_rows).alias("strips")
    )
    large_buckets = broadcast_if_small(
        stored(bucket_sizes.filter("strips > 1"), "large-buckets")
    )
    num_strips = F.coalesce("strips", F.lit(1))
    strip = F.pmod(F.xxhash64("fingerprint"), num_strips)
    other_strip = F.col("other")
    return (
        bucketed.join(large_buckets, "bucket", "left")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_strips - 1)))
        .select(
            F.xxhash64(
                "bucket", F.least(strip, other_strip), F.greatest(strip, other_strip)
            ).alias("tile"),
            F.when(strip < other_strip, _LEFT)
            .when(strip > other_strip, _RIGHT)
            .otherwise(_BOTH)
            .alias("side"),
            "fingerprint",
        )
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Regroup sorted batches so that no tile is split across batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        pending = np.hstack(
            [pending, np.stack([values.to_numpy() for values in batch.columns])]
        )
        last_tile_start = np.searchsorted(pending[0], pending[0, -1])
        if last_tile_start:
            yield pending[:, :last_tile_start]
        pending = pending[:, last_tile_start:]
    if pending.size:
        yield pending


def _spanning_links(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for tiles, sides, fingerprints in _rebatch_by_tile(batches):
        row_ids = np.arange(len(tiles))
        tile_starts = np.searchsorted(tiles, tiles)
        tile_stops = np.searchsorted(tiles, tiles, "right")
        left_offsets = sizes_to_offsets(sides == _LEFT)
        left_stops = tile_starts + left_offsets[tile_stops] - left_offsets[tile_starts]
        roots = row_ids.copy()
        for left, right in find_pairs_within_radius(
            fingerprints,
            np.choose(sides, [left_stops, row_ids + 1, tile_stops]),
            tile_stops,
            radius,
        ):
            roots = merge_roots(roots, left, right)
        is_non_root = roots != row_ids
        yield pa.record_batch(
            {
                "left": fingerprints[roots[is_non_root]],
                "right": fingerprints[is_non_root],
            }
        )


def link_fingerprints(
    fingerprints: DataFrame, radius: int = MAX_DISTANCE, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return edges (``left``, ``right``) that form the same connected components as all pairs within the radius.

    ``fingerprints`` holds distinct ``fingerprint`` values. It is scanned three times, so materialize it first.
    """
    if not 0 <= radius < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    tiles = _assign_tiles(
        fingerprints, bucket_masks(fingerprints.count(), radius), tile_rows
    )
    sorted_tiles = tiles.repartition(
        get_shuffle_parallelism(tiles.sparkSession), "tile"
    ).sortWithinPartitions(*tiles.columns)
    return sorted_tiles.mapInArrow(
        partial(_spanning_links, radius=radius), "left bigint, right bigint"
    )


def _row_identity(doc_id: str, text: str) -> Column:
    """Build a row key from the ID and text hash that sorts by ID, nulls last."""
    id_col = column(doc_id)
    fields = (
        F.isnull(id_col).alias("missing"),
        id_col.alias("id"),
        F.xxhash64(column(text)).alias("digest"),
    )
    return F.struct(*fields).alias("identity")


def _with_group_representatives(
    docs: DataFrame,
    doc_id: str,
    text: str,
    shingle_words: int,
    max_distance: int,
    tile_rows: int,
) -> DataFrame:
    """Return each row's ``identity``, ``fingerprint`` and group representative (``leader``, the minimum identity)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    fingerprint = map_texts(
        docs.sparkSession,
        partial(fingerprints_of, shingle_words=shingle_words),
        sanitize_text(text),
        "bigint",
    )
    fingerprints = stored(
        docs.select(_row_identity(doc_id, text), fingerprint.alias("fingerprint")),
        "fingerprints",
    )
    distinct = fingerprints.groupBy("fingerprint").agg(
        F.min("identity").alias("leader"), F.count("*").alias("copies")
    )
    distinct = stored(distinct, "distinct-fingerprints")
    components = connected_components(
        link_fingerprints(distinct, max_distance, tile_rows)
    )
    duplicates = distinct.join(
        components.toDF("fingerprint", "component"), "fingerprint", "left"
    )
    duplicates = duplicates.filter("copies > 1 OR component IS NOT NULL")
    duplicates = stored(
        duplicates.withColumn("component", F.coalesce("component", "fingerprint")),
        "shared-fingerprints",
    )
    groups = duplicates.groupBy("component").agg(
        F.min("leader").alias("leader"), F.sum("copies").alias("group_size")
    )
    representatives = (
        duplicates.select("fingerprint", "component")
        .join(groups.hint("rebalance"), "component")
        .drop("component")
    )
    return fingerprints.join(
        stored(representatives, "group-leaders"), "fingerprint", "left"
    ).withColumns(
        {
            "leader": F.coalesce("leader", "identity"),
            "group_size": F.coalesce("group_size", F.lit(1)),
        }
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each row's ID, ``fingerprint`` (hex), ``component_id`` (smallest ID in its group) and ``group_size``.

    A text shorter than ``shingle_words`` is treated as one shingle. Null and empty texts get fingerprint zero and
    are matched normally; long texts are not truncated. Duplicate rows and null IDs are preserved. ``component_id``
    is null only if every ID in the group is null. Other columns are ignored. Empty input produces empty output.
    """
    return _with_group_representatives(
        docs, doc_id, text, shingle_words, max_distance, tile_rows
    ).select(
        F.col("identity.id").alias(doc_id),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("leader.id").alias("component_id"),
        "group_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    doc_id: str = "doc_id",
    text: str = "text",
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest ID is kept, nulls last. Ties are broken by text hash, and an arbitrary row is
    kept among those with the same ID and text.
    """
    group_members = _with_group_representatives(
        docs, doc_id, text, shingle_words, max_distance, tile_rows
    ).filter("group_size > 1")
    key_counts = group_members.groupBy(
        "identity", (F.col("identity") == F.col("leader")).alias("leads")
    ).count()
    duplicate_keys = stored(
        key_counts.filter("NOT leads OR count > 1"), "surplus-documents"
    )
    keyed = docs.select(
        pack_passthrough_columns(docs.columns), _row_identity(doc_id, text)
    )
    deduplicated = keyed.join(
        broadcast_if_small(duplicate_keys.select("identity")), "identity", "left_anti"
    )
    duplicate_representatives = duplicate_keys.filter("leads").select("identity")
    if not duplicate_representatives.isEmpty():
        copies = keyed.join(
            broadcast_if_small(duplicate_representatives), "identity", "left_semi"
        )
        deduplicated = deduplicated.unionByName(copies.dropDuplicates(["identity"]))
    return with_results(deduplicated, ())
