"""Detect and remove benchmark contamination in training texts.

The normalised benchmark items are indexed in a generalised suffix automaton. Streaming a text's words through it
gives the longest match ending at each word. A match qualifies once it reaches the length threshold or covers
enough of an item. The corpus is never shuffled.

A benchmark too large for one automaton is split into batches. A Bloom filter over all its windows then selects
the few candidate texts for the automata to scan, so the corpus is read twice regardless of the number of batches.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    ROW,
    pack_passthrough_columns,
    stored,
    sanitize_text,
    with_results,
)
from orderloom.llm.suffix_automaton import ROOT, SuffixAutomaton
from orderloom.llm.tasks import WorkerCachedValue, map_texts, to_struct_array
from orderloom.llm.window_filter import (
    SCREENING_SCHEMA,
    WindowBloomFilter,
    build_window_filter,
)
from orderloom.llm.words import NOT_ALPHANUMERIC, TokenizedTexts
from orderloom.operators.relational import union_all

# The marker counts as a word, so the text on either side of a redaction cannot form a new match.
REDACTION_MARKER = "[…]"

_PAIR_BITS = 24
_SPAN_FIELDS = ("first_word", "end_word", "first_byte", "end_byte")
_SPAN_TYPE = pa.struct([(name, pa.int32()) for name in _SPAN_FIELDS])
_MATCH_SCHEMA = (
    "n_words bigint, longest_match bigint, item_ids array<string>, "
    f"spans array<struct<{', '.join(f'{name}: int' for name in _SPAN_FIELDS)}>>"
)


@dataclass(frozen=True)
class MatchLimits:
    """Match thresholds and memory limits for contamination detection.

    A match qualifies if it spans ``window_words`` words, or an ``item_coverage`` fraction of an item's words.

    Each automaton indexes at most ``automaton_chars`` characters in total, which bounds the broadcast size and
    worker memory at about 100 bytes per character. The Bloom filter used with multiple automata takes at most
    ``filter_bytes``. Neither memory limit affects the results.
    """

    window_words: int = 10
    item_coverage: float = 1.0
    automaton_chars: int = 2_000_000
    filter_bytes: int = 64 << 20

    def window_of(self, item_words: int) -> int:
        return max(
            1,
            min(
                self.window_words, math.ceil(round(self.item_coverage * item_words, 9))
            ),
        )


def _hash_bigrams(word_ids: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent word IDs."""
    mixed = word_ids.view(np.uint32) * np.uint32(0x9E3779B1)
    return ((mixed[:-1] ^ mixed[:-1] >> 15) + mixed[1:]) * np.uint32(0x85EBCA6B) >> (
        32 - _PAIR_BITS
    )


class BenchmarkMatcher:
    """Suffix automaton over ``(id, text)`` benchmark items, with an index of the windows ending in each state."""

    def __init__(self, items: Sequence[tuple[str, str]], limits: MatchLimits):
        words = TokenizedTexts(
            pa.array([text for _, text in items], pa.string()), NOT_ALPHANUMERIC
        )
        self._vocabulary = words.strings.unique()
        word_ids = words.numbers_in(self._vocabulary)
        sequences = [
            word_ids[start:end].tolist()
            for start, end in zip(words.bounds, words.bounds[1:])
        ]
        self._automaton = automaton = SuffixAutomaton(sequences)
        self._shortest = min(
            (limits.window_of(len(sequence)) for sequence in sequences if sequence),
            default=1,
        )
        self._pairs = np.zeros(1 << _PAIR_BITS, bool)
        self._pairs[_hash_bigrams(word_ids)] = True

        # Map each window, identified by its state and length, to the IDs of the items that contain it.
        self._windows: dict[int, dict[int, set[str]]] = {}
        for (item_id, _), sequence in zip(items, sequences):
            size = limits.window_of(len(sequence))
            for state, match_len in automaton.stream(sequence, size):
                if match_len == size:
                    self._windows.setdefault(state, {}).setdefault(size, set()).add(
                        item_id
                    )
        # Map each state to the nearest state on its suffix link path (itself included) where a window ends.
        self._nearest = [ROOT] * len(automaton.links)
        for state in sorted(
            range(1, len(automaton.links)), key=automaton.lengths.__getitem__
        ):
            self._nearest[state] = (
                state
                if state in self._windows
                else self._nearest[automaton.links[state]]
            )

    def _stretches(
        self, words: TokenizedTexts, word_ids: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the word ranges that may contain a window. A match cannot span a bigram absent from all items."""
        in_vocab = word_ids >= 0
        linked = np.zeros(len(word_ids) + 1, bool)
        linked[1:-1] = (
            in_vocab[:-1] & in_vocab[1:] & self._pairs[_hash_bigrams(word_ids)]
        )
        linked[words.bounds] = False
        starts = np.flatnonzero(in_vocab & ~linked[:-1])
        stops = np.flatnonzero(in_vocab & ~linked[1:]) + 1
        long_enough = stops - starts >= self._shortest
        return zip(starts[long_enough].tolist(), stops[long_enough].tolist())

    def scan(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        word_ids = words.numbers_in(self._vocabulary)
        longest = [0] * len(texts)
        windows = defaultdict(set)
        spans = defaultdict(list)
        for start, stop in self._stretches(words, word_ids):
            row = int(words.owners[start])
            for end, (state, match_len) in enumerate(
                self._automaton.stream(word_ids[start:stop].tolist()), start + 1
            ):
                max_window, state = 0, self._nearest[state]
                while state != ROOT:
                    for size in self._windows[state]:
                        if size <= match_len:
                            max_window = max(max_window, size)
                            windows[row].add((state, size))
                    state = self._nearest[self._automaton.links[state]]
                if max_window:
                    longest[row], span_start = (
                        max(longest[row], match_len),
                        end - max_window,
                    )
                    while spans[row] and spans[row][-1][1] >= span_start:
                        span_start = min(span_start, spans[row].pop()[0])
                    spans[row].append((span_start, end))

        item_ids = [[] for _ in longest]
        row_spans = [[] for _ in longest]
        for row, matched_windows in windows.items():
            offset = int(words.bounds[row])
            item_ids[row] = sorted(
                set().union(
                    *(self._windows[state][size] for state, size in matched_windows)
                )
            )
            row_spans[row] = [
                (low - offset, end - offset, *words.byte_range(low, end - 1))
                for low, end in spans[row]
            ]
        return to_struct_array(
            n_words=words.counts,
            longest_match=pa.array(longest, pa.int64()),
            item_ids=pa.array(item_ids, pa.list_(pa.string())),
            spans=pa.array(row_spans, pa.list_(_SPAN_TYPE)),
        )


def _iter_benchmark_batches(
    benchmark: DataFrame, item_id: str, text: str, max_chars: int
) -> Iterator[list[tuple[str, str]]]:
    """Yield size-limited batches of items, fetching one partition at a time. Always yields at least one batch."""
    batch, batch_chars = [], 0
    for key, content in benchmark.select(
        sanitize_text(item_id), sanitize_text(text)
    ).toLocalIterator():
        if batch and batch_chars + len(key) + len(content) > max_chars:
            yield batch
            batch, batch_chars = [], 0
        batch.append((key, content))
        batch_chars += len(key) + len(content) + 1
    yield batch


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans by sorting starts and ends separately and splitting at the gaps."""

    def sort_endpoints(word: str, byte: str) -> Column:
        return F.sort_array(
            F.transform(
                spans,
                lambda span: F.struct(span[word].alias("at"), span[byte].alias("byte")),
            )
        )

    def merge_intervals(starts: Column, ends: Column) -> Column:
        def has_gap(end: Column, start: Column) -> Column:
            return F.coalesce(end["at"] < start["at"], F.lit(True))

        return F.zip_with(
            F.filter(starts, lambda start, i: has_gap(F.get(ends, i - 1), start)),
            F.filter(ends, lambda end, i: has_gap(end, F.get(starts, i + 1))),
            lambda start, end: F.struct(
                *map(
                    Column.alias,
                    (start["at"], end["at"], start["byte"], end["byte"]),
                    _SPAN_FIELDS,
                )
            ),
        )

    return F.zip_with(
        F.array(sort_endpoints("first_word", "first_byte")),
        F.array(sort_endpoints("end_word", "end_byte")),
        merge_intervals,
    )[0]


def _found(
    rows: DataFrame, items: Sequence[tuple[str, str]], limits: MatchLimits
) -> Column:
    """Return a struct column with the matches of ``items`` in each row's ``text``."""
    matcher = WorkerCachedValue(
        rows.sparkSession, partial(BenchmarkMatcher, items, limits)
    )
    return map_texts(
        rows.sparkSession,
        lambda texts: matcher.get().scan(texts),
        F.col("text"),
        _MATCH_SCHEMA,
    ).alias("found")


def _find_hits_across_batches(
    texts: DataFrame, batches: Iterable[Sequence[tuple[str, str]]], limits: MatchLimits
) -> DataFrame:
    """Aggregate the hits from all benchmark batches by ``digest``. Each pass materialises only hits, never texts."""
    batch_results = (
        texts.select("digest", _found(texts, items, limits)).select("digest", "found.*")
        for items in batches
    )
    hits = union_all(
        stored(result.filter("longest_match > 0"), "benchmark-hits")
        for result in batch_results
    )
    aggregated = hits.groupBy("digest").agg(
        F.max("longest_match").alias("longest_match"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias(
            "item_ids"
        ),
        F.flatten(F.collect_list("spans")).alias("spans"),
    )
    return stored(
        aggregated.withColumn("spans", _merge_spans(F.col("spans"))), "merged-hits"
    )


def _find_prefiltered_matches(
    rows: DataFrame,
    bloom_filter: WindowBloomFilter,
    batches: Iterable[Sequence[tuple[str, str]]],
    limits: MatchLimits,
) -> DataFrame:
    """Find matches across benchmark batches, scanning only the deduplicated texts that pass the Bloom filter."""
    cached_filter = WorkerCachedValue(rows.sparkSession, lambda: bloom_filter)
    screening = map_texts(
        rows.sparkSession,
        lambda texts: cached_filter.get().screen(texts),
        F.col("text"),
        SCREENING_SCHEMA,
    )
    screened = rows.withColumn("screened", screening).select(ROW, "text", "screened.*")
    candidates = stored(
        screened.filter("suspect").withColumn("digest", F.sha2("text", 256)),
        "suspect-rows",
    )
    texts = stored(candidates.select("digest", "text").distinct(), "suspect-texts")
    scanned = candidates.join(
        _find_hits_across_batches(texts, batches, limits), "digest", "left"
    ).drop("digest")
    defaults = {"longest_match": F.lit(0), "item_ids": F.array(), "spans": F.array()}
    all_rows = scanned.unionByName(
        screened.filter("NOT suspect"), allowMissingColumns=True
    )
    return all_rows.withColumns(
        {name: F.coalesce(name, value) for name, value in defaults.items()}
    )


def _find_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits,
    keep: Sequence[str],
    text: str,
    item_id: str,
    item_text: str,
) -> DataFrame:
    """Return each row's passthrough columns, ``text`` and matches against the whole benchmark."""
    rows = docs.select(
        pack_passthrough_columns(keep), sanitize_text(text).alias("text")
    )
    batches = _iter_benchmark_batches(
        benchmark, item_id, item_text, limits.automaton_chars
    )
    first_batches = list(islice(batches, 2))
    if len(first_batches) == 1:
        rows = rows.select("*", _found(rows, first_batches[0], limits)).select(
            ROW, "text", "found.*"
        )
    else:
        bloom_filter = build_window_filter(
            benchmark, sanitize_text(item_text), limits.window_of, limits.filter_bytes
        )
        rows = _find_prefiltered_matches(
            rows, bloom_filter, chain(first_batches, batches), limits
        )
    hit_count = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end_word"] - span["first_word"]
    )
    return rows.withColumn("n_hit", hit_count.cast("bigint"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    limits: MatchLimits = MatchLimits(),
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Find benchmark passages in each document.

    Each output row has the ``keep`` columns, ``n_words``, ``n_hit`` (words in qualifying matches), ``longest_match``,
    ``item_ids`` (sorted as strings) and the disjoint ``spans`` of matched words, as word and UTF-8 byte offsets.

    Matching ignores ASCII case and ASCII punctuation. Null or empty texts and items have no words, and long ones
    are not truncated. A null item ID becomes the empty string, and duplicate IDs are listed once. Duplicate rows get
    identical results. Result columns replace ``keep`` columns of the same name. An empty benchmark matches nothing.
    """
    matches = _find_matches(docs, benchmark, limits, keep, text, item_id, item_text)
    return with_results(
        matches, ("n_words", "n_hit", "longest_match", "item_ids", "spans")
    )


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    max_hit_share: float = 0.5,
    limits: MatchLimits = MatchLimits(),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Replace each span reported by ``find_contamination`` with ``REDACTION_MARKER``, keeping all columns.

    A row is dropped if more than ``max_hit_share`` of its words match; 0 drops every row with a match.
    Rows without a match, including those with null text, are returned unchanged.
    """
    matches = _find_matches(
        docs, benchmark, limits, docs.columns, text, item_id, item_text
    )
    starts = F.concat(F.array(F.lit(0)), F.col("spans.end_byte"))
    ends = F.concat(F.col("spans.first_byte"), F.array(F.octet_length("text")))

    def redact_spans(raw: Column) -> Column:
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(raw, start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, REDACTION_MARKER)

    redacted = F.transform(F.array(F.col("text").cast("binary")), redact_spans)[0]
    output_cols = {name: F.col(ROW)[name] for name in docs.columns}
    output_cols[text] = F.when(F.col("n_hit") > 0, redacted).otherwise(
        output_cols[text]
    )
    filtered = matches.filter(F.col("n_hit") <= max_hit_share * F.col("n_words"))
    return filtered.select(*(value.alias(name) for name, value in output_cols.items()))
