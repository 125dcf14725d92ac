"""Vectorized word tokenization for arrays of texts.

Separators are ASCII-only and only A to Z are lowercased, so tokenization operates directly on UTF-8 bytes.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from orderloom.llm.tasks import sizes_to_offsets

# Separator character sets.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())
NOT_ALPHABETIC = bytes(code for code in range(128) if not chr(code).isalpha())

SPACE = ord(" ")


class TokenizedTexts:
    """The words of several texts, indexed consecutively. Text ``i`` spans the words ``[bounds[i], bounds[i + 1])``."""

    def __init__(self, texts: pa.Array, separators: bytes, lower: bool = True):
        padded = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self._text_starts = sizes_to_offsets(pc.binary_length(padded).to_numpy())
        raw_bytes = (
            padded.buffers()[2].to_pybytes()[: self._text_starts[-1]]
            if len(padded)
            else b""
        )
        translation_table = bytes.maketrans(separators, b" " * len(separators))
        self._spaced = raw_bytes.translate(
            translation_table.lower() if lower else translation_table
        )
        self._in_word = np.frombuffer(b" " + self._spaced, np.uint8) != SPACE
        word_boundaries = np.flatnonzero(self._in_word[1:] != self._in_word[:-1])
        self._starts = word_boundaries[::2]
        self.lengths = word_boundaries[1::2] - self._starts
        self.bounds = np.searchsorted(word_boundaries, self._text_starts) // 2

    def __len__(self) -> int:
        return len(self.lengths)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts), dtype=np.int32), self.counts)

    @cached_property
    def strings(self) -> pa.StringArray:
        offsets = pa.py_buffer(sizes_to_offsets(self.lengths).astype(np.int32))
        return pa.StringArray.from_buffers(
            len(self), offsets, pa.py_buffer(self._spaced.translate(None, b" "))
        )

    def joined(self) -> bytes:
        """Concatenate all words, each followed by one space."""
        return np.frombuffer(self._spaced, np.uint8)[
            self._in_word[1:] | self._in_word[:-1]
        ].tobytes()

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return the index of each word in ``vocabulary``, or -1 for out-of-vocabulary words."""
        return pc.index_in(self.strings, vocabulary).fill_null(-1).to_numpy()

    def byte_range(self, first: int, last: int) -> tuple[int, int]:
        """Return the UTF-8 byte range of the words ``first`` through ``last``, relative to the start of their text."""
        text_start = self._text_starts[self.owners[first]]
        return int(self._starts[first] - text_start), int(
            self._starts[last] + self.lengths[last] - text_start
        )
