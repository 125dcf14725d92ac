"""Language identification: sparse logistic regression on TF-IDF character n-grams, with calibrated scores.

Document frequencies are counted over all labelled texts. The weights are fitted on a bounded sample, whose
features are extracted on executors. Model size depends only on the number of hashed features and languages.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    add_fields,
    pack_passthrough_columns,
    column,
    stored,
    sanitize_text,
    with_results,
)
from orderloom.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from orderloom.llm.tasks import (
    WorkerCachedValue,
    sizes_to_offsets,
    to_list_array,
    map_texts,
    to_struct_array,
    chunk_ranges_by_size,
    summarize_texts,
)
from orderloom.llm.words import NOT_ALPHABETIC, SPACE, TokenizedTexts
from orderloom.operators.relational import broadcast_if_small

UNDETERMINED = "und"
SAMPLE_ROWS = 4000
MIN_SCORE = 0.5
LONGEST_NGRAM = 3
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS

# Augment each sampled text with excerpts of these lengths, so the model is also trained on short texts.
_EXCERPT_WORDS = (1, 1, 2, 2, 3, 5, 8, 16)
# Hold out every nth sampled text, with its excerpts, for temperature scaling.
_CALIBRATION_EVERY = 5
_MULTIPLIER = np.uint32(0x9E3779B1)
_SLICE_BYTES = 1 << 18


def ngram_counts(texts: pa.Array) -> SparseRows:
    """Count the hashed n-grams in each text. N-grams are taken from each lower-cased word and its two boundaries."""
    words = TokenizedTexts(pc.utf8_lower(texts), NOT_ALPHABETIC)
    joined = words.joined()
    if len(texts) > 1 or len(joined) <= _SLICE_BYTES:
        return _count_ngrams(joined, words.bounds)
    # A long text arrives in its own batch and is processed in chunks of words to bound memory usage.
    totals = np.zeros(FEATURES, np.int64)
    offsets = sizes_to_offsets(words.lengths + 1)
    for start, end in chunk_ranges_by_size(words.lengths + 1, _SLICE_BYTES):
        counts = _count_ngrams(
            joined[offsets[start] : offsets[end]], np.array([0, end - start])
        )
        totals[counts.features] += counts.values
    features = np.flatnonzero(totals).astype(np.int32)
    return SparseRows(np.array([0, len(features)]), features, totals[features])


def _count_ngrams(joined: bytes, word_bounds: np.ndarray) -> SparseRows:
    code_points = np.frombuffer(joined.decode().encode("utf-32-le"), np.uint32)
    in_word = code_points != SPACE
    text_ends = np.append(0, np.flatnonzero(~in_word) + 1)[word_bounds]
    key_type = np.uint32 if len(word_bounds) <= 1 << (32 - FEATURE_BITS) else np.uint64
    row_keys = np.arange(len(word_bounds), dtype=key_type) << FEATURE_BITS
    char_row_keys = np.repeat(row_keys[:-1], np.diff(text_ends))
    keys = np.empty((LONGEST_NGRAM, len(code_points)), key_type)
    context = np.zeros_like(code_points)
    for order in range(LONGEST_NGRAM):
        hashes = (context ^ code_points) * _MULTIPLIER
        hashes = (hashes ^ hashes >> 15) * _MULTIPLIER
        keys[order] = char_row_keys | hashes >> (32 - FEATURE_BITS)
        context = np.roll(hashes * in_word, 1) + np.uint32((order + 1) << 24)
    keys = keys.ravel()
    keys.sort()
    run_starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    unique_keys = keys[run_starts]
    counts = np.diff(run_starts, append=len(keys))
    return SparseRows(
        np.searchsorted(unique_keys, row_keys),
        (unique_keys % FEATURES).astype(np.int32),
        counts,
    )


def tf_idf(texts: pa.Array, idf: np.ndarray) -> SparseRows:
    """Return L2-normalized TF-IDF vectors. Sublinear TF would favour the minority language of a mixed text."""
    counts = ngram_counts(texts)
    values = counts.values.astype(np.float32) * idf[counts.features]
    norms = np.sqrt(counts.row_sums(values**2)).astype(np.float32)
    return counts._replace(values=values / np.repeat(norms, np.diff(counts.bounds)))


@dataclass(frozen=True)
class LanguageModel:
    """``weights[language, column]`` stores only nonzero-weight features; ``columns`` maps the rest to column 0."""

    languages: Sequence[str]
    idf: np.ndarray
    columns: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            vectors = tf_idf(texts, self.idf)
            logits = vectors._replace(features=self.columns[vectors.features]).times(
                self.weights
            )
            has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            probabilities = softmax(logits[has_letters] / self.temperature)
            label_ids[has_letters], scores[has_letters] = probabilities.argmax(
                axis=1
            ), probabilities.max(axis=1)
        return to_struct_array(
            lang_pred=pa.array([*self.languages, UNDETERMINED]).take(label_ids),
            score=scores,
        )


def _document_frequencies(slices: Iterator[pa.Array]) -> Iterator[pa.RecordBatch]:
    """Yield one task's document frequency per feature. The extra feature ``FEATURES`` holds the total text count."""
    totals = np.zeros(FEATURES + 1, np.int64)
    for texts in slices:
        np.add.at(totals, ngram_counts(texts).features, 1)
        totals[FEATURES] += len(texts)
    seen_features = np.flatnonzero(totals)
    yield pa.record_batch({"feature": seen_features, "texts": totals[seen_features]})


def _compute_idf(labelled_df: DataFrame) -> np.ndarray:
    schema = "feature bigint, texts bigint"
    partial_counts_df = summarize_texts(
        labelled_df, _document_frequencies, F.col("text"), schema, _SLICE_BYTES
    )
    doc_frequencies = (
        partial_counts_df.groupBy("feature")
        .agg(F.sum("texts").alias("texts"))
        .toArrow()
    )
    totals = np.zeros(FEATURES + 1)
    totals[doc_frequencies["feature"].to_numpy()] = doc_frequencies["texts"].to_numpy()
    return (1 + np.log((1 + totals[FEATURES]) / (1 + totals[:FEATURES]))).astype(
        np.float32
    )


def _sample_balanced(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    """Return a hash-based sample of at most ``max_rows`` distinct texts, roughly balanced across languages."""
    label_counts_df = stored(labelled_df.groupBy("label").count(), "language-sizes")
    quota = max_rows / max(label_counts_df.count(), 1)
    # A text's expected rank within its language when ordered by hash.
    expected_rank = (F.col("digest") / 2.0**64 + 0.5) * F.col("count")
    hashed_df = labelled_df.withColumn("digest", F.xxhash64("text", "label")).join(
        broadcast_if_small(label_counts_df), "label"
    )
    sample_df = (
        hashed_df.withColumn("place", expected_rank)
        .filter(F.col("place") <= quota)
        .dropDuplicates(["digest"])
    )
    return (
        sample_df.orderBy("place", "digest")
        .limit(max_rows)
        .select("digest", "label", "text")
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch], idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield TF-IDF features for each sampled text and its excerpts."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        words = row["text"].split()
        lengths = [length for length in _EXCERPT_WORDS if length < len(words)]
        starts = np.random.default_rng(row["digest"] % 2**64).integers(
            len(words) + 1 - np.array(lengths, int)
        )
        texts = [
            row["text"],
            *(
                " ".join(words[start : start + length])
                for start, length in zip(starts, lengths)
            ),
        ]
        features = tf_idf(pa.array(texts), idf)
        yield pa.record_batch(
            {
                "digest": [row["digest"]] * len(texts),
                "part": np.arange(len(texts)),
                "label": [row["label"]] * len(texts),
                "features": to_list_array(features.bounds, features.features),
                "values": to_list_array(features.bounds, features.values),
            }
        )


def fit_language_model(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    learner: Ftrl = Ftrl(),
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a language classifier on the labelled rows, fitting on at most ``sample_rows`` full texts.

    Training is deterministic regardless of partitioning. The sample is deduplicated, and null or empty
    texts provide no training signal. If there are no labelled rows, the model has no languages.
    """
    labelled_df = docs.select(
        sanitize_text(text).alias("text"), column(label).cast("string").alias("label")
    ).dropna()
    idf = _compute_idf(labelled_df)
    sample_df = _sample_balanced(labelled_df, sample_rows).repartition(
        docs.sparkSession.sparkContext.defaultParallelism
    )
    schema = "digest bigint, part bigint, label string, features array<int>, values array<float>"
    examples = (
        sample_df.mapInArrow(partial(_build_training_examples, idf=idf), schema)
        .toArrow()
        .combine_chunks()
    )
    columns = np.zeros(FEATURES, np.int32)
    if not examples.num_rows:
        return LanguageModel([], idf, columns, np.zeros((0, 1), np.float32), 1.0)

    languages = sorted(examples["label"].unique().to_pylist())
    labels = pc.index_in(examples["label"], pa.array(languages)).to_numpy()
    features, values = (
        pc.list_flatten(examples[name]).to_numpy() for name in ("features", "values")
    )
    seen_features = np.flatnonzero(np.bincount(features, minlength=FEATURES))
    columns[seen_features] = np.arange(len(seen_features))
    vectors = SparseRows(
        sizes_to_offsets(pc.list_value_length(examples["features"]).to_numpy()),
        columns[features],
        values,
    )

    order = np.lexsort(
        (examples["part"].to_numpy(), examples["digest"].to_numpy(), labels)
    )
    text_ids = np.cumsum(examples["part"].to_numpy()[order] == 0)
    rank_in_language = (
        text_ids - text_ids[np.searchsorted(labels[order], labels[order])]
    )
    is_holdout = rank_in_language % _CALIBRATION_EVERY == _CALIBRATION_EVERY - 1
    weights = learner.fit(
        vectors, labels, len(languages), len(seen_features), order[~is_holdout]
    )
    temperature = fit_temperature(
        vectors.take(order[is_holdout]).times(weights), labels[order[is_holdout]]
    )

    is_nonzero = weights.any(axis=0)
    columns[seen_features] = np.cumsum(is_nonzero) * is_nonzero
    return LanguageModel(
        languages,
        idf,
        columns,
        np.pad(weights[:, is_nonzero], [(0, 0), (1, 0)]),
        temperature,
    )


def _predict_language(docs: DataFrame, model: LanguageModel, text: str) -> Column:
    spark = docs.sparkSession
    result_schema = "lang_pred string, score double"
    cached_model = WorkerCachedValue(spark, lambda: model)
    return map_texts(
        spark,
        lambda texts: cached_model.get().predict(texts),
        sanitize_text(text),
        result_schema,
        _SLICE_BYTES,
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using the full text as the only input.

    Texts that are null or have no letters get ``und`` and 0, as do all texts if the model has no languages.
    Ties go to the first language in code point order. Duplicate rows get identical results, existing columns
    with these two names are overwritten, and empty input returns an empty DataFrame.
    """
    return add_fields(docs, _predict_language(docs, model, text))


def keep_languages(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = MIN_SCORE,
    text: str = "text",
) -> DataFrame:
    """Filter to rows classified as one of ``languages`` (any by default) with a score of at least ``min_score``.

    Rows are returned unchanged. Texts that ``identify_languages`` labels ``und`` are always dropped.
    """
    allowed_languages = [
        name
        for name in (model.languages if languages is None else languages)
        if name != UNDETERMINED
    ]
    scored_df = docs.select(
        pack_passthrough_columns(docs.columns),
        _predict_language(docs, model, text).alias("found"),
    )
    return with_results(
        scored_df.filter(
            F.col("found.lang_pred").isin(allowed_languages)
            & (F.col("found.score") >= min_score)
        ),
        (),
    )
