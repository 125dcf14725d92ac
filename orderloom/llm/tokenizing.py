"""Encode texts as token ids with a pretrained tokenizer from the ``tokenizers`` library."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from orderloom.llm.tasks import sizes_to_offsets, to_list_array
from orderloom.llm.words import WHITE_SPACE, TokenizedTexts

CACHED_WORDS = 1 << 20
_SLOTS_PER_WORD = 4
_WORDS_PER_CALL = 256
_WHITESPACE_TEST_TEXT = " One  word\tand\nanother, it's 42 \r\n(café)."


class TextEncoder:
    """Encodes each text as a whole, which works with any tokenizer. Uses no truncation, padding or special tokens."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        token_ids = [
            np.array(
                self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids,
                np.uint32,
            )
            for text in texts.to_pylist()
        ]
        return np.concatenate(token_ids), sizes_to_offsets(
            np.array([len(ids) for ids in token_ids])
        )


class WordEncoder(TextEncoder):
    """Encodes each distinct word once. Matches ``TextEncoder`` for tokenizers that split on whitespace and drop it.

    The cache is two Arrow arrays and a hash table of entry indices, a quarter the size of a dictionary.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS):
        super().__init__(tokenizer_json)
        self._cached_words = cached_words
        # Unused slots point to entry 0, the empty word.
        self._entries = np.zeros(_SLOTS_PER_WORD * cached_words, np.int32)
        self._words = pa.array([""])
        self._ids = pa.array([[]], pa.list_(pa.uint32()))
        sample = pa.array([_WHITESPACE_TEST_TEXT])
        if not np.array_equal(
            self.encode(sample)[0], TextEncoder.encode(self, sample)[0]
        ):
            raise ValueError(
                "this tokenizer encodes white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts(texts, WHITE_SPACE, lower=False)
        dict_encoded = pc.dictionary_encode(words.strings)
        token_ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return token_ids.values.to_numpy(), token_ids.offsets.to_numpy()[
            words.bounds
        ].astype(np.int64)

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        word_strings = distinct_words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, word_strings), np.int64, len(word_strings)) % len(
            self._entries
        )
        entries = self._entries[slots]
        is_cached = pc.equal(self._words.take(entries), distinct_words).to_numpy(
            zero_copy_only=False
        )
        hits = np.flatnonzero(is_cached)
        misses = np.flatnonzero(~is_cached)
        cached_ids = self._ids.take(entries[hits])
        new_ids = self._encode_words(word_strings[misses])
        # Frequent words appear early, so the cache never evicts entries.
        to_cache = np.flatnonzero(entries[misses] == 0)[
            : self._cached_words - len(self._words)
        ]
        if len(to_cache):
            self._entries[slots[misses[to_cache]]] = len(self._words) + np.arange(
                len(to_cache)
            )
            self._words = pa.concat_arrays(
                [self._words, distinct_words.take(misses[to_cache])]
            )
            self._ids = pa.concat_arrays([self._ids, new_ids.take(to_cache)])
        return pa.concat_arrays([cached_ids, new_ids]).take(
            np.argsort(np.append(hits, misses), kind="stable")
        )

    def _encode_words(self, words: np.ndarray) -> pa.ListArray:
        """Return the token ids of each word. Batching words is much cheaper than one tokenizer call per word."""
        token_ids, token_counts = [], []
        for batch_start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[batch_start : batch_start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(" ".join(batch), add_special_tokens=False)
            word_starts = sizes_to_offsets([len(word) + 1 for word in batch])
            token_counts += np.diff(
                np.searchsorted([start for start, _ in encoding.offsets], word_starts)
            ).tolist()
            token_ids += encoding.ids
        return to_list_array(
            sizes_to_offsets(np.array(token_counts, np.int64)),
            np.array(token_ids, np.uint32),
        )
