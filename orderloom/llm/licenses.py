"""Detect licence notices using a positional index of rare words.

Each template is indexed by its words with the highest inverse document frequency across templates, using
enough of these anchors that any valid match contains two. Each anchor found in a text votes for a start
position of its template. Candidates with enough votes are verified against the template's words and key phrases.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderloom.llm.frames import add_fields, sanitize_text
from orderloom.llm.license_templates import TEMPLATES, LicenseTemplate
from orderloom.llm.tasks import map_texts, to_struct_array
from orderloom.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

MIN_COVERAGE = 0.8
# Maximum distance that insertions or deletions may shift a template word from its expected position.
MAX_SHIFT = 2

_CELLS_PER_BATCH = 1 << 20
_RESULT_SCHEMA = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double"
)


@dataclass(frozen=True)
class _Pattern:
    """A template encoded as word IDs. ``anchors`` are its indexed positions and ``phrases`` its key phrase ranges."""

    template: LicenseTemplate
    words: np.ndarray
    weights: np.ndarray
    phrases: Sequence[tuple[int, int]]
    anchors: Sequence[int]
    may_miss: int
    shift: int

    def candidates(self, postings: dict[int, np.ndarray]) -> np.ndarray:
        """Return the start positions supported by enough anchors, given the postings of each indexed word."""
        starts_by_anchor = [
            postings[self.words[pos]] - pos
            for pos in self.anchors
            if self.words[pos] in postings
        ]
        min_votes = len(self.anchors) - self.may_miss
        if len(starts_by_anchor) < min_votes:
            return np.empty(0, np.int64)
        shifts = np.arange(-self.shift, self.shift + 1)
        votes = np.concatenate(
            [np.unique(starts[:, None] + shifts) for starts in starts_by_anchor]
        )
        starts, vote_counts = np.unique(votes, return_counts=True)
        return starts[vote_counts >= min_votes]

    def scores(self, stream: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return the weighted template coverage at each start, or 0 if a key phrase or too many words are missing."""
        expected_positions = starts[:, None] + np.arange(len(self.words))
        shifts = range(-self.shift, self.shift + 1)
        matches = np.stack(
            [
                stream.take(expected_positions + shift, mode="clip") == self.words
                for shift in shifts
            ]
        )
        missing = ~matches.any(axis=0)
        accepted = missing.sum(axis=1) <= self.may_miss
        for start, end in self.phrases:
            accepted &= matches[:, :, start:end].all(axis=2).any(axis=0)
        return accepted * (1 - missing @ self.weights / self.weights.sum())


class LicenseIndex:
    """A positional index of licence templates. A match needs all key phrases and ``min_coverage`` of the words."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        min_coverage: float = MIN_COVERAGE,
    ):
        if not 0 < min_coverage <= 1:
            raise ValueError("the coverage must be above 0 and at most 1")
        # Splitting on brackets puts the key phrases at odd indices.
        tokenized = [
            TokenizedTexts(
                pa.array(re.split(r"[\[\]]", template.text)), NOT_ALPHANUMERIC
            )
            for template in templates
        ]
        if not tokenized or not all(map(len, tokenized)):
            raise ValueError("there must be templates, and each needs a word")
        doc_frequencies = Counter(
            word for words in tokenized for word in words.strings.unique().to_pylist()
        )
        self.vocabulary = pa.array(list(doc_frequencies))
        idf = np.log(1 + len(templates) / np.array(list(doc_frequencies.values())))
        self.patterns = []
        for template, words in zip(templates, tokenized):
            word_ids = words.numbers_in(self.vocabulary)
            phrases = list(
                zip(words.bounds[1::2].tolist(), words.bounds[2::2].tolist())
            )
            n_optional = len(word_ids) - sum(end - start for start, end in phrases)
            max_missing = min(
                n_optional,
                len(word_ids) - math.ceil(round(min_coverage * len(word_ids), 9)),
            )
            anchors = np.argsort(-idf[word_ids], kind="stable")[
                : max_missing + 2
            ].tolist()
            max_shift = MAX_SHIFT if n_optional else 0
            self.patterns.append(
                _Pattern(
                    template,
                    word_ids,
                    idf[word_ids],
                    phrases,
                    anchors,
                    max_missing,
                    max_shift,
                )
            )
        # The extra last entry handles -1, the ID of out-of-vocabulary words.
        self._indexed = np.zeros(len(doc_frequencies) + 1, bool)
        self._indexed[
            [pattern.words[pos] for pattern in self.patterns for pos in pattern.anchors]
        ] = True
        self._gap = max(map(len, tokenized)) + 2 * MAX_SHIFT

    def _places(self, stream: np.ndarray) -> dict[int, np.ndarray]:
        """Map each indexed word ID to its positions in the stream."""
        hits = np.flatnonzero(self._indexed[stream])
        hits = hits[np.argsort(stream[hits], kind="stable")]
        word_ids, run_starts = np.unique(stream[hits], return_index=True)
        return dict(zip(word_ids.tolist(), np.split(hits, run_starts[1:])))

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        n_texts = len(texts)
        # Concatenate all texts into one stream, with enough padding that no match can span two texts.
        text_offsets = words.bounds[:-1] + self._gap * np.arange(1, n_texts + 1)
        stream = np.insert(
            words.numbers_in(self.vocabulary), np.repeat(words.bounds, self._gap), -1
        )
        postings = self._places(stream)
        n_base = np.zeros(n_texts, np.int64)
        first_word = words.counts.copy()
        last_word = np.zeros(n_texts, np.int64)
        best_scores = np.zeros(n_texts)
        labels = defaultdict(set)
        base_labels = defaultdict(set)
        for pattern in self.patterns:
            candidates = pattern.candidates(postings)
            batch_size = max(1, _CELLS_PER_BATCH // len(pattern.words))
            for offset in range(0, len(candidates), batch_size):
                scores = pattern.scores(
                    stream, candidates[offset : offset + batch_size]
                )
                starts = candidates[offset : offset + batch_size][scores > 0]
                row_indices = (
                    np.searchsorted(
                        text_offsets, starts + len(pattern.words) + pattern.shift
                    )
                    - 1
                )
                np.maximum.at(best_scores, row_indices, scores[scores > 0])
                for labels_by_row in (
                    (labels, base_labels) if pattern.template.base else (labels,)
                ):
                    for row in np.unique(row_indices).tolist():
                        labels_by_row[row].add(pattern.template.label)
                if pattern.template.base:
                    np.add.at(n_base, row_indices, 1)
                    np.minimum.at(
                        first_word, row_indices, starts - text_offsets[row_indices]
                    )
                    np.maximum.at(
                        last_word, row_indices, starts - text_offsets[row_indices]
                    )

        def format_labels(labels_by_row: dict[int, set[str]]) -> pa.Array:
            return pa.array(
                [
                    ",".join(sorted(labels_by_row.get(row, ())))
                    for row in range(n_texts)
                ],
                pa.string(),
            )

        return to_struct_array(
            n_words=words.counts,
            n_base=n_base,
            first_word=pa.array(first_word, mask=n_base == 0),
            last_word=pa.array(last_word, mask=n_base == 0),
            base_labels=format_labels(base_labels),
            labels=format_labels(labels),
            score=best_scores,
        )


def scan_licenses(
    docs: DataFrame, index: LicenseIndex | None = None, text: str = "text"
) -> DataFrame:
    """Add columns describing the licences named or quoted anywhere in each text. Requires no shuffle.

    ``labels`` lists all matching licences, sorted and comma-separated, and ``score`` is the best match's IDF-weighted
    coverage. For base templates, ``n_base`` counts the matches, ``first_word`` and ``last_word`` are the first and last
    start positions (null if none match), and ``base_labels`` lists the labels. ``n_words`` is the text's word count.

    A null or empty text has no words, no labels and score 0. Overlapping and repeated matches all count.
    Duplicate rows get identical results, existing columns with these names are overwritten, and empty input
    returns an empty DataFrame.
    """
    return add_fields(
        docs,
        map_texts(
            docs.sparkSession,
            (index or LicenseIndex()).scan,
            sanitize_text(text),
            _RESULT_SCHEMA,
        ),
    )
