"""Compute bit-sliced Hamming distances from one fingerprint to 64 others at a time.

Fingerprints are transposed into bit planes: word ``b`` of plane ``p`` holds bit ``p`` of the 64 fingerprints in
block ``b``, one per lane. The 64 distances of a comparison are also bit-sliced across a few counter words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from orderloom.llm.tasks import expand_ranges, chunk_ranges_by_size

BITS = LANES = 64
_PLANES_PER_STEP = 8
_COMPARISON_BATCH_SIZE = 1 << 13
_LOWER_LANE_MASKS = np.array([(1 << lane) - 1 for lane in range(LANES + 1)], np.uint64)


def _unpack_bits(words: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        np.ascontiguousarray(words).view(np.uint8).reshape(-1, 8),
        axis=1,
        bitorder="little",
    )


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into ``planes[bit, block]``, zero-padding the last block."""
    bits = _unpack_bits(np.pad(fingerprints, (0, -len(fingerprints) % LANES)))
    return np.packbits(np.ascontiguousarray(bits.T), axis=1, bitorder="little").view(
        np.uint64
    )


def _add_to_counters(
    counters: list[np.ndarray], addends: list[np.ndarray]
) -> np.ndarray:
    """Add one-bit addends per lane with a carry-save adder tree and return a mask of the lanes that overflow."""
    for counter_bit, counter in enumerate(counters):
        carries = []
        for first, second in zip(addends[::2], [*addends[1::2], np.uint64(0)]):
            partial_sum = counter ^ first
            carries.append((counter & first) | (partial_sum & second))
            counter = partial_sum ^ second
        counters[counter_bit], addends = counter, carries
    return np.bitwise_or.reduce(addends)


def _compare(
    planes: np.ndarray,
    queries: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Compare each query with the selected lanes of its block; return the query and lane indices within ``radius``."""
    counter_width = radius.bit_length()
    # Bias the counters so that they overflow exactly when a distance exceeds the radius.
    bias = (1 << counter_width) - 1 - radius
    counters = [
        np.full(len(blocks), _LOWER_LANE_MASKS[LANES * (bias >> i & 1)])
        for i in range(counter_width)
    ]
    query_indices = np.arange(len(blocks))
    for first_bit in range(0, BITS, _PLANES_PER_STEP):
        differences = [
            planes[bit, blocks]
            ^ (queries << (BITS - 1 - bit) >> (BITS - 1)).view(np.uint64)
            for bit in range(first_bit, first_bit + _PLANES_PER_STEP)
        ]
        lane_masks = lane_masks & ~_add_to_counters(counters, differences)
        # Prune a block as soon as all its lanes exceed the radius.
        active = np.flatnonzero(lane_masks)
        query_indices, queries, blocks, lane_masks, *counters = (
            array[active]
            for array in (query_indices, queries, blocks, lane_masks, *counters)
        )
        if not len(active):
            break
    match_indices, match_lanes = np.nonzero(_unpack_bits(lane_masks))
    return query_indices[match_indices], match_lanes


def find_pairs_within_radius(
    fingerprints: np.ndarray, starts: np.ndarray, stops: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all index pairs ``(i, j)`` whose ``int64`` fingerprints differ in at most ``radius`` bits.

    Only pairs with ``starts[i] <= j < stops[i]`` are considered. Results are yielded in batches of bounded size.
    """
    planes = to_bit_planes(fingerprints)
    block_counts = np.where(
        stops > starts, (stops - 1) // LANES - starts // LANES + 1, 0
    )
    for low, high in chunk_ranges_by_size(block_counts, _COMPARISON_BATCH_SIZE):
        rows, blocks = expand_ranges(starts[low:high] // LANES, block_counts[low:high])
        rows += low
        start_masks, stop_masks = (
            _LOWER_LANE_MASKS[np.clip(bounds[rows] - blocks * LANES, 0, LANES)]
            for bounds in (starts, stops)
        )
        match_indices, match_lanes = _compare(
            planes, fingerprints[rows], blocks, stop_masks & ~start_masks, radius
        )
        yield rows[match_indices], blocks[match_indices] * LANES + match_lanes
