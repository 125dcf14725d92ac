"""Score texts with a Brown class bigram model: P(word | previous) = P(class | previous class) * P(word | class).

Every training word is counted exactly and assigned a class based on its own neighbors. Exchange clustering sweeps
over the most frequent words form the classes, with all other words grouped into suffix buckets; a final pass then
reassigns each of those words individually. Only unseen words are classified by suffix. During scoring, tasks cache a
bounded set of frequent words to avoid shuffling them; counts and classes for the remaining words come from a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm import exchange
from orderloom.llm.frames import (
    pack_passthrough_columns,
    stored,
    sanitize_text,
    with_results,
)
from orderloom.llm.rare_words import CONTEXT_SCHEMA, count_contexts, exchange_rare_words
from orderloom.llm.tasks import (
    BATCH_BYTES,
    WorkerCachedValue,
    to_list_array,
    map_texts,
    to_struct_array,
    summarize_texts,
)
from orderloom.llm.words import WHITE_SPACE, TokenizedTexts
from orderloom.session import get_shared_folder
from orderloom.sources.files import OwnedFolder

WORD_CLASSES = 64
CLUSTERED_WORDS = 1 << 14
SWEEPS = 4
FREQUENT_WORDS = 1 << 18
# Additive smoothing constant for the unigram baseline; also the count of an unseen word in the class model.
PSEUDO_COUNT = 0.5

_SUFFIX_BUCKETS = 1021
_SUFFIX_BYTES = 3
# Longer words are looked up through the join, which bounds the broadcast size in bytes as well as rows.
_FREQUENT_WORD_BYTES = 64
# Words are never empty, so the empty string is a safe end-of-text sentinel in the word counts.
_END_TOKEN = ""
_SLICE_BYTES = 2 * BATCH_BYTES
_PARTIAL_SCORE_SCHEMA = """
    n_tokens bigint, n_known bigint, unigram double, score double,
    other_words array<struct<word: string, previous: string, before: int, if_unseen: int, after: int>>"""


@dataclass(frozen=True)
class Lexicon:
    """Frequent ``words`` and their ``counts``, by descending count. The first ``clustered`` are clustering units."""

    words: pa.Array
    counts: np.ndarray
    clustered: int

    @property
    def units(self) -> int:
        """The number of clustering units: the text boundary, the clustered words and the suffix buckets, in order."""
        return 1 + self.clustered + _SUFFIX_BUCKETS

    def unit_stream(self, words: TokenizedTexts, ranks: np.ndarray) -> np.ndarray:
        """Map each word to its unit ID, inserting a boundary before the first text and after every text."""
        units = ranks + 1
        unclustered = np.flatnonzero((ranks < 0) | (ranks >= self.clustered))
        word_bytes = np.frombuffer(words.strings.buffers()[2], np.uint8)
        end_offsets = np.cumsum(words.lengths)[unclustered]
        lengths = words.lengths[unclustered]
        suffixes = np.zeros(len(unclustered), np.int64)
        for offset in range(1, _SUFFIX_BYTES + 1):
            suffixes = suffixes * 256 + word_bytes.take(
                end_offsets - offset, mode="clip"
            ) * (lengths >= offset)
        units[unclustered] = 1 + self.clustered + suffixes % _SUFFIX_BUCKETS
        return np.insert(units, words.bounds, exchange.BOUNDARY)


@dataclass(frozen=True)
class ClassModel:
    """A fitted class bigram model.

    ``rare_words`` is a materialized table of ``word``, ``count`` and ``class``; all other fields are bounded in size.
    Every training word is in that table or the lexicon. ``classes`` holds the class of each lexicon unit.
    ``tokens`` and ``distinct`` are the total and distinct training token counts, with one end token per text.
    """

    rare_words: DataFrame
    texts: int
    tokens: int
    distinct: int
    lexicon: Lexicon
    classes: np.ndarray
    bigrams: np.ndarray

    def class_masses(self) -> np.ndarray:
        """Return the denominators of P(word | class). Each suffix bucket reserves mass for one unseen word."""
        unseen_mass = PSEUDO_COUNT * np.bincount(
            self.classes[-_SUFFIX_BUCKETS:], minlength=len(self.bigrams)
        )
        masses = self.bigrams.sum(axis=0) + unseen_mass
        masses[exchange.BOUNDARY] = max(self.texts, PSEUDO_COUNT)
        return masses

    def transitions(self) -> np.ndarray:
        """Return P(class | previous class), interpolated with the class priors using Witten-Bell smoothing."""
        priors = self.class_masses() / self.class_masses().sum()
        num_successors = np.maximum(np.count_nonzero(self.bigrams, axis=1), 1)[:, None]
        return (self.bigrams + num_successors * priors) / (
            self.bigrams.sum(axis=1, keepdims=True) + num_successors
        )


def _count_words(slices: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
    for texts in slices:
        word_counts = pc.value_counts(TokenizedTexts(texts, WHITE_SPACE).strings)
        yield pa.record_batch(
            {"word": word_counts.field("values"), "count": word_counts.field("counts")}
        )
        yield pa.record_batch({"word": [_END_TOKEN], "count": [len(texts)]})


def _count_neighbors(
    slices: Iterator[pa.Array], shared: WorkerCachedValue[Lexicon]
) -> Iterator[pa.RecordBatch]:
    lexicon = shared.get()
    tokenized = (TokenizedTexts(texts, WHITE_SPACE) for texts in slices)
    return exchange.count_neighbors(
        lexicon.unit_stream(words, words.numbers_in(lexicon.words))
        for words in tokenized
    )


def _count_rare_contexts(
    slices: Iterator[pa.Array],
    shared: WorkerCachedValue[Lexicon],
    classes: np.ndarray,
    size: int,
) -> Iterator[pa.RecordBatch]:
    lexicon = shared.get()
    for words in (TokenizedTexts(texts, WHITE_SPACE) for texts in slices):
        units = lexicon.unit_stream(
            words, words.numbers_in(lexicon.words[: lexicon.clustered])
        )
        is_rare = units > lexicon.clustered
        if is_rare.any():
            rare_words = words.strings.filter(is_rare[units != exchange.BOUNDARY])
            yield count_contexts(
                rare_words, np.flatnonzero(is_rare), units, classes, size
            )


def _assign_unseen_word_classes(
    rare_words_df: DataFrame, classes: np.ndarray
) -> np.ndarray:
    """Return the most common class among the rare words of each suffix bucket.

    Ties go to the lowest class ID. Buckets with no rare words keep their current class.
    """
    counts_df = rare_words_df.groupBy("unit", "class").count()
    top_classes = (
        counts_df.groupBy("unit")
        .agg(F.min_by("class", F.struct(-F.col("count"), "class")).alias("class"))
        .toArrow()
    )
    updated_classes = classes.copy()
    updated_classes[top_classes["unit"].to_numpy()] = top_classes["class"].to_numpy()
    return updated_classes[-_SUFFIX_BUCKETS:]


def _get_top_words(word_counts_df: DataFrame, limit: int) -> pa.Table:
    """Return the ``limit`` most frequent words of at most ``_FREQUENT_WORD_BYTES`` bytes.

    The count threshold is computed first; otherwise every task would send its own top words to a single task.
    """
    candidates_df = word_counts_df.filter(
        F.octet_length("word").between(1, _FREQUENT_WORD_BYTES)
    )
    # N tokens produce at most sqrt(2 N) distinct counts, so the unpartitioned window stays small.
    histogram_df = candidates_df.groupBy("count").agg(F.count("*").alias("words"))
    cumulative_df = histogram_df.withColumn(
        "above", F.sum("words").over(Window.orderBy(F.desc("count"))) - F.col("words")
    )
    (min_count,) = (
        cumulative_df.filter(F.col("above") < limit).agg(F.min("count")).first()
    )
    return (
        candidates_df.filter(F.col("count") >= (min_count or 0))
        .orderBy(F.desc("count"), "word")
        .limit(limit)
        .toArrow()
    )


def fit_class_model(
    docs: DataFrame,
    word_classes: int = WORD_CLASSES,
    clustered_words: int = CLUSTERED_WORDS,
    sweeps: int = SWEEPS,
    frequent_words: int = FREQUENT_WORDS,
    text: str = "text",
) -> ClassModel:
    """Fit a class bigram model by counting and clustering all words in the corpus.

    The ``clustered_words`` most frequent words can be reassigned in each of the ``sweeps``, and all other words
    once afterwards. ``frequent_words`` affects only performance, never scores.
    A null or empty text counts as a single end token. Duplicate rows are counted each time, frequency ties are broken
    lexicographically, and other columns are ignored. Empty input produces a model that treats every token as unseen.
    """
    spark = docs.sparkSession
    if (
        word_classes < 1
        or not 0 <= clustered_words < exchange.MAX_UNITS - _SUFFIX_BUCKETS
    ):
        raise ValueError(
            f"there must be a class, and fewer than {exchange.MAX_UNITS - _SUFFIX_BUCKETS} clustered words"
        )
    partial_counts_df = summarize_texts(
        docs,
        _count_words,
        sanitize_text(text),
        "word string, count bigint",
        _SLICE_BYTES,
    )
    word_counts_df = stored(
        partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
        "word-counts",
    )
    totals = word_counts_df.agg(
        F.sum(F.when(F.col("word") == _END_TOKEN, F.col("count"))),
        F.sum("count"),
        F.count("*"),
    ).first()
    top_words = _get_top_words(word_counts_df, max(frequent_words, clustered_words))
    words = top_words["word"].cast(pa.string()).combine_chunks()
    lexicon = Lexicon(
        words, top_words["count"].to_numpy(), min(clustered_words, len(words))
    )

    cached_lexicon = WorkerCachedValue(spark, lambda: lexicon)
    count_neighbors = partial(_count_neighbors, shared=cached_lexicon)
    partial_neighbors_df = summarize_texts(
        docs,
        count_neighbors,
        sanitize_text(text),
        exchange.NEIGHBOR_SCHEMA,
        _SLICE_BYTES,
    )
    temp_folder = OwnedFolder(spark, get_shared_folder(spark), "orderloom-neighbors")
    try:
        exchange.merge_neighbors(partial_neighbors_df).write.parquet(
            f"{temp_folder.path}/shards", compression="none"
        )
        neighbors_df = spark.read.schema(exchange.NEIGHBOR_SCHEMA).parquet(
            f"{temp_folder.path}/shards"
        )
        classes, bigrams = exchange.exchange_classes(
            neighbors_df, lexicon.units, word_classes, sweeps
        )
        count_rare_contexts = partial(
            _count_rare_contexts,
            shared=cached_lexicon,
            classes=classes,
            size=len(bigrams),
        )
        path = f"{temp_folder.path}/contexts"
        summarize_texts(
            docs, count_rare_contexts, sanitize_text(text), CONTEXT_SCHEMA, _SLICE_BYTES
        ).write.parquet(path)
        rare_words_df, bigrams = exchange_rare_words(
            spark.read.schema(CONTEXT_SCHEMA).parquet(path), classes, bigrams
        )
    finally:
        temp_folder.remove()
    # Both use the same sort order, so the top rare words line up with the lexicon's unclustered words.
    unclustered_classes = _get_top_words(rare_words_df, len(words) - lexicon.clustered)[
        "class"
    ].to_numpy()
    classes = np.concatenate(
        [
            classes[:-_SUFFIX_BUCKETS],
            unclustered_classes,
            _assign_unseen_word_classes(rare_words_df, classes),
        ]
    )
    full_lexicon = Lexicon(words, lexicon.counts, len(words))
    return ClassModel(
        rare_words_df, *(total or 0 for total in totals), full_lexicon, classes, bigrams
    )


class _Scorer:
    """Compute partial scores from the terms that do not need an infrequent word's count or class.

    Infrequent words are returned with their neighboring classes. When two are adjacent, the second references the
    first as ``previous`` and accounts for the transition between them, so the first has a null ``after`` class.
    """

    def __init__(self, model: ClassModel):
        self._lexicon = model.lexicon
        self._classes = model.classes
        self._texts = model.texts
        # Empty classes have zero mass. No token transitions into them, so the division can skip them.
        masses = model.class_masses()
        self.steps = np.log10(
            np.divide(
                model.transitions(),
                masses,
                np.ones(model.bigrams.shape),
                where=masses > 0,
            )
        )

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = TokenizedTexts(texts, WHITE_SPACE)
        ranks = words.numbers_in(self._lexicon.words)
        units = self._lexicon.unit_stream(words, ranks)
        classes = self._classes.astype(np.int32)[units]
        is_infrequent = units > self._lexicon.clustered
        transition_scores = np.where(
            is_infrequent[:-1] | is_infrequent[1:],
            0.0,
            self.steps[classes[:-1], classes[1:]],
        )
        transition_totals = np.add.reduceat(
            transition_scores, words.bounds[:-1] + np.arange(len(texts))
        )
        infrequent_indices = np.flatnonzero(ranks < 0)
        stream_positions = np.flatnonzero(is_infrequent)
        infrequent_offsets = np.searchsorted(infrequent_indices, words.bounds)
        infrequent_words = to_struct_array(
            word=words.strings.take(infrequent_indices),
            previous=words.strings.take(
                pa.array(
                    infrequent_indices - 1, mask=~is_infrequent[stream_positions - 1]
                )
            ),
            before=classes[stream_positions - 1],
            if_unseen=classes[stream_positions],
            after=pa.array(
                classes[stream_positions + 1], mask=is_infrequent[stream_positions + 1]
            ),
        )

        def sum_log_counts(lexicon_counts: np.ndarray) -> np.ndarray:
            return np.bincount(
                words.owners,
                np.append(np.log10(lexicon_counts), 0.0)[ranks],
                len(texts),
            )

        return to_struct_array(
            n_tokens=words.counts + 1,
            n_known=words.counts - np.diff(infrequent_offsets) + (self._texts > 0),
            unigram=sum_log_counts(self._lexicon.counts + PSEUDO_COUNT)
            + math.log10(self._texts + PSEUDO_COUNT),
            score=transition_totals
            + sum_log_counts(self._lexicon.counts)
            + math.log10(max(self._texts, PSEUDO_COUNT)),
            other_words=to_list_array(infrequent_offsets, infrequent_words),
        )


def score_texts(
    docs: DataFrame,
    model: ClassModel,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Score each text with the class model and a smoothed unigram baseline.

    Each output row has the ``keep`` columns, ``n_tokens`` (words plus one end token), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` and ``score`` (log10 probability under the baseline and the class
    model, respectively), and the class model's ``perplexity``.

    A null or empty text is scored as a single end token, and long texts are not truncated. Duplicate rows are
    preserved regardless of their IDs. Result columns overwrite ``keep`` columns of the same name.
    Empty input produces empty output.
    """
    spark, scorer = docs.sparkSession, _Scorer(model)
    cached_scorer = WorkerCachedValue(spark, lambda: scorer)
    partial_score = map_texts(
        spark,
        lambda texts: cached_scorer.get()(texts),
        sanitize_text(text),
        _PARTIAL_SCORE_SCHEMA,
        _SLICE_BYTES,
    )
    # Materialize the row IDs before using them as join keys, so a task retry cannot change them.
    partial_scores_df = docs.select(
        pack_passthrough_columns(keep), partial_score.alias("begun")
    ).withColumn("number", F.monotonically_increasing_id())
    partial_scores_df = stored(partial_scores_df, "partial-scores")
    infrequent_df = partial_scores_df.select("number", F.inline("begun.other_words"))
    consecutive_df = (
        infrequent_df.filter("previous IS NOT NULL")
        .join(
            model.rare_words.select(F.col("word").alias("previous"), "class"),
            "previous",
            "left",
        )
        .withColumn("before", F.coalesce("class", "before"))
    )
    # Pass the matrix as one string literal; a list would be sent to the JVM one element at a time.
    transition_scores = F.split(
        F.lit(",".join(map(repr, scorer.steps.ravel().tolist()))), ","
    ).cast("array<double>")
    count = F.coalesce("count", F.lit(0))
    word_class = F.coalesce("class", "if_unseen")
    num_classes = len(scorer.steps)

    def score_transition(from_class: Column, to_class: Column) -> Column:
        return F.coalesce(
            F.get(transition_scores, (from_class * num_classes + to_class).cast("int")),
            F.lit(0.0),
        )

    context_score = score_transition(F.col("before"), word_class) + score_transition(
        word_class, F.col("after")
    )
    infrequent_scores_df = (
        infrequent_df.filter("previous IS NULL")
        .unionByName(consecutive_df.drop("class"))
        .join(model.rare_words, "word", "left")
        .groupBy("number")
        .agg(
            F.count("count").alias("n_known"),
            F.sum(F.log10(count + PSEUDO_COUNT)).alias("unigram"),
            F.sum(
                F.log10(F.greatest(count, F.lit(PSEUDO_COUNT))) + context_score
            ).alias("score"),
        )
    )
    n_known, unigram, score = (
        F.col("begun")[name] + F.coalesce(name, F.lit(0))
        for name in infrequent_scores_df.columns[1:]
    )
    n_tokens = F.col("begun.n_tokens")
    results = {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "train_tokens": F.lit(model.tokens).cast("bigint"),
        "base_score": unigram
        - n_tokens * math.log10(model.tokens + PSEUDO_COUNT * (model.distinct + 1)),
        "score": score,
        "perplexity": F.pow(10.0, -score / n_tokens),
    }
    return with_results(
        partial_scores_df.join(infrequent_scores_df, "number", "left").withColumns(
            results
        ),
        list(results),
    )
