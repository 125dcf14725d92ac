"""Exchange clustering step for rare words too numerous to index. Their contexts and classes stay in Spark tables.

Each rare word starts in its group's class and is reassigned to the best class for its own context. The class
bigram counts are then updated exactly. Only those counts are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm import exchange
from orderloom.llm.frames import stored
from orderloom.llm.tasks import to_list_array, to_struct_array

CONTEXT_SCHEMA = "word string, unit bigint, cells array<bigint>, followers array<struct<word: string, times: bigint>>"

# Each row holds either a word and its class or, once per task, the class bigram deltas (``change``).
_MOVE_ARROW_SCHEMA = pa.schema(
    {
        "word": pa.string(),
        **dict.fromkeys(("unit", "count", "class"), pa.int64()),
        "change": pa.list_(pa.float64()),
    }
)
_MOVE_SCHEMA = (
    "word string, unit bigint, count bigint, class bigint, change array<double>"
)
# A context vector has four cells per class (next/previous word, common/rare), plus a final cell for self-bigrams.
_SIDES = 4
_ROWS_PER_CHUNK = 1024


def count_contexts(
    words: pa.Array,
    positions: np.ndarray,
    units: np.ndarray,
    classes: np.ndarray,
    size: int,
) -> pa.RecordBatch:
    """Return one ``CONTEXT_SCHEMA`` row per distinct rare word. ``positions`` gives each word's index in ``units``.

    Each entry in ``cells`` packs a count and a context cell index; ``followers`` lists the rare words that come next.
    """
    encoded = words.dictionary_encode()
    width = _SIDES * size + 1
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    vocab_size = len(encoded.dictionary)
    ids_by_position = np.full(len(units), -1)
    word_units = np.zeros(vocab_size, np.int64)
    row_ids = np.arange(vocab_size + 1)
    ids_by_position[positions], word_units[word_ids] = word_ids, units[positions]
    next_ids = ids_by_position[positions + 1]
    prev_ids = ids_by_position[positions - 1]
    next_cells = np.where(
        next_ids == word_ids,
        width - 1,
        2 * (next_ids >= 0) * size + classes[units[positions + 1]],
    )
    prev_cells = (1 + 2 * (prev_ids >= 0)) * size + classes[units[positions - 1]]
    entries = np.append(
        word_ids * width + next_cells,
        (word_ids * width + prev_cells)[prev_ids != word_ids],
    )
    keys, counts = np.unique(entries, return_counts=True)
    cells = to_list_array(
        np.searchsorted(keys, row_ids * width), counts * width + keys % width
    )
    pairs, pair_counts = np.unique(
        (word_ids * vocab_size + next_ids)[next_ids >= 0], return_counts=True
    )
    followers = to_struct_array(
        word=encoded.dictionary.take(pairs % vocab_size), times=pair_counts
    )
    followers = to_list_array(np.searchsorted(pairs, row_ids * vocab_size), followers)
    return pa.record_batch(
        {
            "word": encoded.dictionary,
            "unit": word_units,
            "cells": cells,
            "followers": followers,
        }
    )


def _merge_contexts(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield words, their units and their summed context vectors. Input rows must be sorted by word."""
    pending = None
    for chunk in (
        batch.slice(i, _ROWS_PER_CHUNK)
        for batch in batches
        for i in range(0, len(batch), _ROWS_PER_CHUNK)
    ):
        encoded = chunk["word"].dictionary_encode()
        words = encoded.dictionary
        word_ids = encoded.indices.to_numpy().astype(np.int64)
        counts, cells = np.divmod(chunk["cells"].flatten().to_numpy(), width)
        cell_word_ids = np.repeat(word_ids, chunk["cells"].value_lengths().to_numpy())
        contexts = np.bincount(
            cell_word_ids * width + cells, counts, len(words) * width
        ).reshape(-1, width)
        units = np.zeros(len(words), np.int64)
        units[word_ids] = chunk["unit"].to_numpy()
        if pending and pending[0][-1] == words[0]:
            contexts[0] += pending[2][-1]
            pending = tuple(part[:-1] for part in pending)
        if pending and len(pending[0]):
            yield pending
        pending = words, units, contexts
    if pending:
        yield pending


def _reassign_classes(
    batches: Iterator[pa.RecordBatch], classes: np.ndarray, bigrams: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield new word classes, then a delta that subtracts all rare-word bigrams and re-adds those with a common word."""
    size = len(bigrams)
    delta = np.zeros(bigrams.shape)
    for words, units, contexts in _merge_contexts(batches, _SIDES * size + 1):
        sides = np.split(contexts[:, :-1], _SIDES, axis=1)
        self_counts = contexts[:, -1]
        old_classes = classes[units]
        next_counts = sides[0] + sides[2]
        prev_counts = sides[1] + sides[3]
        new_classes = exchange.find_best_classes(
            bigrams, old_classes, next_counts, prev_counts, self_counts
        )
        for matrix, side, is_common in (
            (delta, sides[0], 1),
            (delta.T, sides[1], 1),
            (delta, sides[2], 0),
        ):
            rows, neighbors = np.nonzero(side > 0)
            np.add.at(matrix, (old_classes[rows], neighbors), -side[rows, neighbors])
            np.add.at(
                matrix,
                (new_classes[rows], neighbors),
                is_common * side[rows, neighbors],
            )
        np.add.at(delta, (old_classes, old_classes), -self_counts)
        counts = (next_counts.sum(axis=1) + self_counts).astype(np.int64)
        yield pa.record_batch(
            [
                words,
                units,
                counts,
                new_classes,
                pa.nulls(len(words), _MOVE_ARROW_SCHEMA[-1].type),
            ],
            schema=_MOVE_ARROW_SCHEMA,
        )
    yield pa.RecordBatch.from_pylist([{"change": delta.ravel()}], _MOVE_ARROW_SCHEMA)


def _sum_bigram_deltas(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(size * size)
    for batch in batches:
        totals += (
            batch["change"].flatten().to_numpy().reshape(-1, size * size).sum(axis=0)
        )
    cells = np.flatnonzero(totals)
    yield pa.record_batch({"cell": cells, "total": totals[cells]})


def exchange_rare_words(
    contexts: DataFrame, classes: np.ndarray, bigrams: np.ndarray
) -> tuple[DataFrame, np.ndarray]:
    """Return a materialized rare-word table (``word``, ``unit``, ``count``, new ``class``) and updated class bigrams.

    ``contexts`` is the materialized output of ``count_contexts``; ``classes`` and ``bigrams`` are computed over units.
    """
    size = len(bigrams)
    sorted_contexts = (
        contexts.drop("followers").repartition("word").sortWithinPartitions("word")
    )
    moves = stored(
        sorted_contexts.mapInArrow(
            partial(_reassign_classes, classes=classes, bigrams=bigrams), _MOVE_SCHEMA
        ),
        "rare-words",
    )
    words = moves.filter("word IS NOT NULL").drop("change")
    word_classes = words.select("word", "class")
    rare_pairs = (
        contexts.filter(F.size("followers") > 0)
        .join(word_classes, "word")
        .select(F.col("class").alias("before"), F.inline("followers"))
        .join(word_classes, "word")
        .select(F.col("before") * size + F.col("class"), "times")
    )
    deltas_df = moves.filter("change IS NOT NULL").select("change")
    deltas_df = deltas_df.mapInArrow(
        partial(_sum_bigram_deltas, size=size), "cell bigint, total double"
    ).union(rare_pairs)
    cell_totals = deltas_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    delta = np.bincount(
        cell_totals["cell"].to_numpy(), cell_totals["total"].to_numpy(), size * size
    )
    return words, bigrams + delta.reshape(size, size)
