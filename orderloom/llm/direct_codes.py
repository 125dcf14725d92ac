"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for unsigned 32-bit integers.

Each value is split into chunks, low bits first. Level 0 holds the first chunk of every value, level 1 the second
chunk of those that need one, and so on. Each level has a continuation bitmap, and the number of set bits
before a value's bit is its index in the next level. A rank directory gives that number in constant time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from orderloom.llm.tasks import sizes_to_offsets

_WORD_BITS = 64
# The rank directory stores one 32-bit count per block of this many bitmap words.
_WORDS_PER_RANK = 4
_CONTINUATION_BITS = 1 + 32 / (_WORD_BITS * _WORDS_PER_RANK)


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast the values to the smallest unsigned dtype that can hold them."""
    return np.asarray(values, np.min_scalar_type(int(np.max(values, initial=0))))


def find_optimal_widths(values: np.ndarray) -> list[int]:
    """Find the chunk widths that minimise the encoded size, using dynamic programming."""
    max_bits = max(int(values.max(initial=0)).bit_length(), 1)
    best: dict[int, tuple[float, list[int]]] = {max_bits: (0.0, [])}
    for low in reversed(range(max_bits)):
        count = np.count_nonzero(values >= 1 << low) if low else len(values)
        best[low] = min(
            (
                count * (high - low + _CONTINUATION_BITS * (high < max_bits))
                + best[high][0],
                [high - low, *best[high][1]],
            )
            for high in range(low + 1, max_bits + 1)
        )
    return best[0][1]


def _pack(chunks: np.ndarray, width: int) -> np.ndarray:
    """Bit-pack chunks into 64-bit words, low bits first. Every 64 chunks fill exactly ``width`` words."""
    lanes = np.pad(chunks, (0, -len(chunks) % _WORD_BITS)).reshape(-1, _WORD_BITS).T
    words = np.zeros((width, lanes.shape[1]), np.uint64)
    for lane, values in enumerate(lanes):
        word, shift = divmod(lane * width, _WORD_BITS)
        values_u64 = values.astype(np.uint64)
        words[word] |= values_u64 << shift
        if shift + width > _WORD_BITS:
            words[word + 1] |= values_u64 >> (_WORD_BITS - shift)
    return words.T.ravel()


@dataclass(frozen=True)
class Level:
    """One encoding level: ``count`` chunks of ``width`` bits, a continuation bitmap and its rank directory."""

    width: int
    count: int
    chunks: np.ndarray
    goes_on: np.ndarray
    ranks: np.ndarray

    @classmethod
    def build(cls, chunks: np.ndarray, width: int, has_next: np.ndarray) -> Level:
        padded = np.pad(has_next, (0, -len(has_next) % (_WORD_BITS * _WORDS_PER_RANK)))
        bitmap = np.packbits(padded, bitorder="little").view(np.uint64)
        ranks = sizes_to_offsets(np.bitwise_count(bitmap))[:-1:_WORDS_PER_RANK].astype(
            np.uint32
        )
        return cls(width, len(chunks), _pack(chunks, width), bitmap, ranks)

    def all_chunks(self) -> np.ndarray:
        words = np.ascontiguousarray(self.chunks.reshape(-1, self.width).T)
        lanes = np.empty((_WORD_BITS, words.shape[1]), np.uint32)
        for lane in range(_WORD_BITS):
            word, shift = divmod(lane * self.width, _WORD_BITS)
            values = words[word] >> shift
            if shift + self.width > _WORD_BITS:
                values |= words[word + 1] << (_WORD_BITS - shift)
            lanes[lane] = values & ((1 << self.width) - 1)
        return lanes.T.ravel()[: self.count]

    def chunks_at(self, indices: np.ndarray) -> np.ndarray:
        word, shift = np.divmod(indices * self.width, _WORD_BITS)
        next_word = self.chunks[word + (shift + self.width > _WORD_BITS)]
        return (
            self.chunks[word] >> shift | next_word << 1 << (_WORD_BITS - 1 - shift)
        ) & ((1 << self.width) - 1)

    def continues_at(self, indices: np.ndarray) -> np.ndarray:
        return (
            self.goes_on[indices // _WORD_BITS] >> (indices % _WORD_BITS) & 1
        ).astype(bool)

    def rank(self, indices: np.ndarray) -> np.ndarray:
        """Count the values before each index that continue to the next level."""
        word, bit = np.divmod(indices, _WORD_BITS)
        block, word_offset = np.divmod(word, _WORDS_PER_RANK)
        set_bits = self.ranks[block].astype(np.uint64) + np.bitwise_count(
            self.goes_on[word] & ((1 << bit) - 1)
        )
        for i in range(_WORDS_PER_RANK - 1):
            set_bits += np.bitwise_count(self.goes_on[block * _WORDS_PER_RANK + i]) * (
                i < word_offset
            )
        return set_bits


@dataclass(frozen=True)
class DirectCodes:
    """A compressed integer sequence that supports random access without decoding adjacent values."""

    levels: Sequence[Level]

    def __len__(self) -> int:
        return self.levels[0].count

    @classmethod
    def encode(cls, values: np.ndarray) -> DirectCodes:
        values = downcast_unsigned(values)
        *widths, last_width = find_optimal_widths(values)
        levels = []
        for width in widths:
            has_next = values >= 1 << width
            levels.append(Level.build(values & ((1 << width) - 1), width, has_next))
            values = values.compress(has_next) >> width
        return cls([*levels, Level.build(values, last_width, np.empty(0, bool))])

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the values at ``positions``. Each lookup reads a few words per level, regardless of position."""
        indices = np.asarray(positions, np.int64)
        if len(indices) and not 0 <= indices.min() <= indices.max() < len(self):
            raise IndexError(f"positions must lie from 0 to {len(self) - 1}")
        indices = indices.astype(np.uint64)
        values = self.levels[0].chunks_at(indices)
        pending = np.arange(len(indices))
        shift = 0
        for previous, level in zip(self.levels, self.levels[1:]):
            has_next = previous.continues_at(indices)
            pending = pending[has_next]
            indices = previous.rank(indices[has_next])
            shift = shift + previous.width
            values[pending] |= level.chunks_at(indices) << shift
        return values.astype(np.uint32)

    def decode(self) -> np.ndarray:
        """Decode all values in order. This needs the continuation bitmaps but not the rank directories."""
        values = self.levels[-1].all_chunks()
        for level in reversed(self.levels[:-1]):
            high_bits, values = values, level.all_chunks()
            has_next = np.unpackbits(
                level.goes_on.view(np.uint8), bitorder="little"
            ).view(bool)
            values[np.flatnonzero(has_next)] |= high_bits << level.width
        return values

    def to_arrays(self) -> dict[str, np.ndarray]:
        arrays = {
            "widths": np.array([level.width for level in self.levels]),
            "counts": np.array([level.count for level in self.levels]),
        }
        for index, level in enumerate(self.levels):
            arrays |= {
                f"{field}_{index}": getattr(level, field)
                for field in ("chunks", "goes_on", "ranks")
            }
        return arrays

    @classmethod
    def from_arrays(cls, arrays: Mapping[str, np.ndarray]) -> DirectCodes:
        shapes = enumerate(zip(arrays["widths"].tolist(), arrays["counts"].tolist()))
        return cls(
            [
                Level(
                    *shape,
                    *(
                        arrays[f"{field}_{index}"]
                        for field in ("chunks", "goes_on", "ranks")
                    ),
                )
                for index, shape in shapes
            ]
        )
