"""Test the class bigram model against reference counts and its word classes against a synthetic grammar."""

import math
import random
import zlib
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderloom.llm import exchange, queries, sql
from orderloom.llm.class_model import PSEUDO_COUNT, fit_class_model, score_texts
from orderloom.llm.words import WHITE_SPACE, TokenizedTexts
from tests.llm.corpus import (
    make_edge_case_rows,
    spaced_words,
    table,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, settings

WORD_CLASSES = [
    [f"{prefix}{letter}" for letter in "abcdefghijkl"]
    for prefix in ("the", "noun", "verb")
]


def generate_sentences(seed, count):
    rng = random.Random(seed)
    return [
        " ".join(rng.choice(WORD_CLASSES[i % 3]) for i in range(3 * rng.randint(1, 6)))
        for _ in range(count)
    ]


@cache
def stored_classes(rare_words):
    return dict(rare_words.select("word", "class").collect())


def get_word_classes(model, text):
    words = TokenizedTexts(pa.array([text], pa.string()), WHITE_SPACE)
    rare_classes = stored_classes(model.rare_words)
    classes = model.classes[
        model.lexicon.unit_stream(words, words.numbers_in(model.lexicon.words))
    ].tolist()
    return [
        rare_classes.get(word, class_id)
        for word, class_id in zip(["", *spaced_words(text), ""], classes, strict=True)
    ]


def expected_scores(model, train_texts, texts):
    counts = Counter(
        token for text in train_texts for token in [*spaced_words(text), ""]
    )
    total = counts.total()
    transitions = model.transitions()
    masses = model.class_masses()
    for text in texts:
        tokens, classes = [*spaced_words(text), ""], get_word_classes(model, text)
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        score = sum(
            math.log10(
                transitions[prev_class, token_class]
                * (counts[token] or PSEUDO_COUNT)
                / masses[token_class]
            )
            for token, prev_class, token_class in zip(tokens, classes, classes[1:])
        )
        yield len(tokens), sum(
            token in counts for token in tokens
        ), total, base_score, score, 10 ** (-score / len(tokens))


@pytest.fixture(scope="module")
def grammar_model(spark):
    return fit_class_model(
        create_documents_df(spark, generate_sentences(0, 300)), word_classes=6, sweeps=6
    )


def test_classes_separate_parts_of_speech(grammar_model):
    articles, nouns, verbs = (
        set(get_word_classes(grammar_model, " ".join(words))[1:-1])
        for words in WORD_CLASSES
    )
    assert not (articles & nouns or articles & verbs or nouns & verbs)


def test_only_grammatical_texts_score_above_unigram_baseline(spark, grammar_model):
    texts = generate_sentences(1, 20)
    scores_df = score_texts(
        create_documents_df(
            spark, texts + [" ".join(text.split()[::-1]) for text in texts]
        ),
        grammar_model,
    )
    assert all(
        (row.score > row.base_score) == (row.doc_id < 20) for row in scores_df.collect()
    )


def test_next_token_probabilities_sum_to_one(grammar_model):
    model = grammar_model
    lexicon = grammar_model.lexicon
    unseen_counts = np.full(lexicon.units - 1 - lexicon.clustered, PSEUDO_COUNT)
    emissions = (
        np.concatenate([[model.texts], lexicon.counts, unseen_counts])
        / model.class_masses()[model.classes]
    )
    assert model.transitions()[:, model.classes] @ emissions == pytest.approx(1)


@pytest.mark.parametrize("seed", range(5))
def test_best_class_matches_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    stream = np.pad(rng.zipf(1.3, 400) % 12, 1)
    classes = np.append(0, rng.integers(1, 5, 11))
    pair_counts = (
        np.bincount(stream[:-1] * 12 + stream[1:], minlength=144)
        .reshape(12, 12)
        .astype(float)
    )

    def class_bigrams(assignment):
        return np.eye(5)[assignment].T @ pair_counts @ np.eye(5)[assignment]

    for unit in range(1, 12):
        other_memberships = np.eye(5)[classes] * (np.arange(12) != unit)[:, None]
        contexts = (
            pair_counts[unit] @ other_memberships,
            pair_counts[:, unit] @ other_memberships,
            pair_counts[unit, unit],
        )
        best_class = exchange.find_best_class(
            class_bigrams(classes), classes[unit], *contexts
        )
        scores = [
            exchange.log_likelihood(
                class_bigrams(np.where(np.arange(12) == unit, c, classes))
            )
            for c in range(1, 5)
        ]
        assert scores[best_class - 1] == pytest.approx(max(scores))
        off_diagonal = pair_counts - np.diag(pair_counts.diagonal())
        all_contexts = (
            off_diagonal @ np.eye(5)[classes],
            off_diagonal.T @ np.eye(5)[classes],
            pair_counts.diagonal(),
        )
        best_classes = exchange.find_best_classes(
            class_bigrams(classes), classes, *all_contexts
        )
        assert scores[best_classes[unit] - 1] == pytest.approx(max(scores))


@pytest.mark.parametrize("frequent", [36, 100], ids=["joined", "broadcast"])
def test_rare_words_with_same_suffix_are_distinguished_by_context(spark, frequent):
    train_texts = (
        generate_sentences(0, 300) + ["thea building verba", "theb nounb running"] * 3
    )
    model = fit_class_model(create_documents_df(spark, train_texts), 6, 36, 6, frequent)
    texts = [
        "thea building verba",
        "thea running verba",
        "theb nounb running",
        "theb nounb building",
    ]
    scores = [
        row.score
        for row in sorted(
            score_texts(create_documents_df(spark, texts), model).collect()
        )
    ]
    assert scores[0] > scores[1] + 1 and scores[2] > scores[3] + 1


def test_query_matches_sql_and_outperforms_unigram_baseline_on_held_out_texts(
    spark, sample_folder, tmp_path
):
    documents = pq.read_table(f"{sample_folder}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in documents["doc_id"].to_pylist()
    ]
    pq.write_table(documents, tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": documents["doc_id"], "held_out": held_out}),
        tmp_path / "folds.parquet",
    )
    scores_df = queries.class_model_scores(spark, sample_folder)
    assert_matches_sql(
        scores_df.drop("score", "perplexity"), sql.UNIGRAM_SCORES_SQL, tmp_path
    )
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


def test_edge_case_scores_match_for_broadcast_and_joined_counts(spark):
    train_rows = make_edge_case_rows()[2:]
    test_rows = [
        *make_edge_case_rows(),
        (20, f"unseen ONE {'x' * 200} {'x' * 200}", None, None),
    ]
    train_rows.append((21, "x" * 200, None, None))
    docs = with_conflicting_columns(table(spark, test_rows))
    results = []
    for n_frequent, partitions in ((50, "250"), (10**6, "2")):
        with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
            model = fit_class_model(
                with_conflicting_columns(table(spark, train_rows)), 4, 50, 1, n_frequent
            )
        results.append(
            score_texts(docs, model, keep=("doc_id", "number", "score")).collect()
        )
    expected_bigrams = Counter()
    for row in train_rows:
        classes = get_word_classes(model, row[1])
        expected_bigrams.update(zip(classes, classes[1:]))
    assert {
        bigram: count for bigram, count in np.ndenumerate(model.bigrams) if count
    } == expected_bigrams
    expected = expected_scores(
        model, [row[1] for row in train_rows], [row[1] for row in test_rows]
    )
    assert_rows(
        results[1],
        [(row[0], "mine", *scores) for row, scores in zip(test_rows, expected)],
    )
    assert_rows(*results)


def test_empty_input(spark):
    model = fit_class_model(table(spark, []))
    assert score_texts(table(spark, []), model).count() == 0
    assert_rows(
        score_texts(create_documents_df(spark, ["a b"]), model).drop("doc_id"),
        expected_scores(model, [], ["a b"]),
    )
