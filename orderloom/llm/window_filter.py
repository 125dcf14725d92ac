"""A size-bounded Bloom filter of word windows (n-grams). Screening can give false positives but no false negatives."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from orderloom.llm.tasks import to_struct_array, summarize_texts
from orderloom.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

SCREENING_SCHEMA = "n_words bigint, suspect boolean"

# With roughly one window per six characters, each gets about 100 bits, for a false positive rate of 1 in 10^9.
_BYTES_PER_CHAR = 2
_PROBES = 8
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _windows(
    words: TokenizedTexts, sizes: Sequence[int]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each window size with the text index and hash of every word window of that size."""
    dict_encoded = pc.dictionary_encode(words.strings)
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, dict_encoded.dictionary.cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    word_hashes = vocab_hashes[dict_encoded.indices.to_numpy()]
    hashes = np.zeros(len(words) + 1, np.uint64)
    for size in range(1, max(sizes, default=0) + 1):
        hashes = hashes[:-1] * _MULTIPLIER + word_hashes[size - 1 :]
        if size in sizes:
            valid_starts = np.flatnonzero(
                words.owners[: len(hashes)] == words.owners[size - 1 :]
            )
            yield size, words.owners[valid_starts], hashes[valid_starts]


def _probe(hashes: np.ndarray, slots: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remix the hashes and return them with the slot index and bit mask that each maps to."""
    hashes = (hashes ^ hashes >> 32) * _MULTIPLIER
    return (
        hashes,
        ((hashes >> 16) % slots).astype(np.int64),
        (1 << (hashes >> 58)).view(np.int64),
    )


def _set_bits(
    slices: Iterator[pa.Array], window_of: Callable[[int], int], slots: int
) -> Iterator[pa.RecordBatch]:
    """Build one partition's partial filter. The sentinel slot ``-size`` records that windows of that size occur."""
    bits = np.zeros(slots, np.int64)
    size_markers = set()
    for texts in slices:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        sizes = np.array(
            [window_of(count) if count else 0 for count in words.counts.tolist()]
        )
        for size, text_indices, hashes in _windows(words, np.unique(sizes).tolist()):
            size_markers.add(-size)
            hashes = hashes[sizes[text_indices] == size]
            for _ in range(_PROBES):
                hashes, slot_indices, bit_masks = _probe(hashes, slots)
                np.bitwise_or.at(bits, slot_indices, bit_masks)
    if size_markers:
        yield pa.record_batch({"slot": np.flatnonzero(bits), "bits": bits[bits != 0]})
        yield pa.record_batch(
            {"slot": list(size_markers), "bits": [1] * len(size_markers)}
        )


@dataclass(frozen=True)
class WindowBloomFilter:
    """A Bloom filter with its ``bits`` packed into 64-bit slots and its window ``sizes`` in words."""

    bits: np.ndarray
    sizes: Sequence[int]

    def screen(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count and whether it may contain a window in the filter."""
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        may_match = np.zeros(len(texts), bool)
        for _, text_indices, hashes in _windows(words, self.sizes):
            for _ in range(_PROBES):
                hashes, slot_indices, bit_masks = _probe(hashes, len(self.bits))
                hits = np.flatnonzero(self.bits[slot_indices] & bit_masks)
                text_indices = text_indices[hits]
                hashes = hashes[hits]
            may_match[text_indices] = True
        return to_struct_array(n_words=words.counts, suspect=may_match)


def build_window_filter(
    items_df: DataFrame, text: Column, window_of: Callable[[int], int], max_bytes: int
) -> WindowBloomFilter:
    """Build a Bloom filter of all windows of ``window_of(n)`` words in each item of ``n`` words.

    The size is capped at ``max_bytes``. An undersized filter gives more false positives, but still no false negatives.
    """
    (total_chars,) = items_df.agg(F.sum(F.length(text))).first()
    slots = max(1, min(_BYTES_PER_CHAR * (total_chars or 0), max_bytes) // 8)
    partial_filters_df = summarize_texts(
        items_df,
        partial(_set_bits, window_of=window_of, slots=slots),
        text,
        "slot long, bits long",
    )
    merged = partial_filters_df.groupBy("slot").agg(F.bit_or("bits")).toArrow()
    slot_indices, values = (values.to_numpy() for values in merged.columns)
    bits = np.zeros(slots, np.int64)
    bits[slot_indices[slot_indices >= 0]] = values[slot_indices >= 0]
    return WindowBloomFilter(bits, (-slot_indices[slot_indices < 0]).tolist())
