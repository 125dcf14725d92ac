"""Test language identification for held-out accuracy and calibration."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from orderloom.llm import queries
from orderloom.llm.ftrl import Ftrl, SparseRows, fit_temperature, softmax
from orderloom.llm.language_id import (
    fit_language_model,
    identify_languages,
    keep_languages,
    ngram_counts,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows

ALPHABETS = {"en": "abcdefghij", "ru": "абвгдежзик", "xx": "fghijklmno"}


def make_labelled_rows():
    doc_counts = {"en": 200, "ru": 12, "xx": 40}
    return [
        (i, generate_text(i, 30, ALPHABETS[lang]), lang, None)
        for lang, count in doc_counts.items()
        for i in range(count)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(table(spark, make_labelled_rows()), sample_rows=60)


def test_held_out_accuracy_on_sample_data(spark, sample_folder):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_folder, "documents")
    }
    predictions = queries.language_id(spark, sample_folder).collect()
    assert {row.doc_id: row.held_out for row in predictions} == {
        key: zlib.crc32(str(key).encode()) % 4 == 2 for key in labels
    }
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        >= 0.98
    )
    assert all(0 <= row.score <= 1 for row in predictions)


def test_held_out_labels_are_excluded_from_training(spark):
    rows = [
        (
            i,
            generate_text(i, 9),
            "held" if zlib.crc32(str(i).encode()) % 4 == 2 else "en",
            None,
        )
        for i in range(40)
    ]
    assert queries.fit_default_language_model(table(spark, rows)).languages == ["en"]


def test_single_word_scores_are_calibrated(model):
    samples = [
        (word, lang)
        for lang, alphabet in ALPHABETS.items()
        for word in generate_text("unseen", 700, alphabet).split()
    ]
    predictions = model.predict(pa.array([word for word, _ in samples])).to_pylist()
    accuracy = np.mean(
        [
            prediction["lang_pred"] == lang
            for prediction, (_, lang) in zip(predictions, samples)
        ]
    )
    assert accuracy > 0.9
    assert np.mean(
        [prediction["score"] for prediction in predictions]
    ) == pytest.approx(accuracy, abs=0.04)


def test_model_is_independent_of_partitioning_and_row_order(spark, model):
    refit_model = fit_language_model(
        table(spark, make_labelled_rows()[::-1]).repartition(7), sample_rows=60
    )
    assert (
        np.array_equal(refit_model.weights, model.weights)
        and refit_model.temperature == model.temperature
    )


def test_features_do_not_leak_between_texts_or_truncate_long_texts(model):
    batch_counts = ngram_counts(pa.array(["xyz", "", "Ab, ab!"]))
    single_counts = ngram_counts(pa.array(["ab ab"]))
    assert all(
        np.array_equal(*arrays)
        for arrays in zip(batch_counts.take(np.array([2])), single_counts)
    )
    long_counts = ngram_counts(pa.array(["ab ab " * 200_000]))
    assert np.array_equal(
        long_counts.features, single_counts.features
    ) and np.array_equal(long_counts.values, 200_000 * single_counts.values)
    text = f"{'1 ' * 500_000}{generate_text(1, 50, ALPHABETS['ru'])}"
    assert model.predict(pa.array([text]))[0]["lang_pred"].as_py() == "ru"


def test_l1_penalty_zeroes_noise_feature_weights():
    rng = np.random.default_rng(0)
    labels = rng.integers(0, 3, 900)
    rows = SparseRows(
        np.arange(0, 1801, 2),
        np.stack([labels, rng.integers(3, 300, 900)], 1).ravel(),
        np.ones(1800),
    )
    weights = Ftrl(l1=2.0).fit(rows, labels, 3, 300, np.arange(900))
    assert np.array_equal(rows.times(weights).argmax(axis=1), labels)
    assert np.count_nonzero(weights[:, 3:]) < 10


def test_calibration_recovers_known_temperature():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 6, (20_000, 3))
    labels = (rng.random((20_000, 1)) > softmax(logits / 3).cumsum(axis=1)).sum(axis=1)
    assert fit_temperature(logits, labels) == pytest.approx(3, rel=0.08)


def test_edge_case_rows(spark, model):
    docs = with_conflicting_columns(table(spark, make_edge_case_rows()))
    predictions = identify_languages(docs, fit_language_model(docs)).collect()
    assert len(predictions) == len(make_edge_case_rows())
    for row in predictions:
        if any(char.isalpha() for char in row.text or ""):
            assert row.lang_pred in ("en", "fr") and row.score >= 0.5
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    filtered_df = keep_languages(docs, model, ["en"], 0.9)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "score"),
        [(doc_id, "mine") for doc_id in (7, 7, 7, None, -8)],
    )


@pytest.mark.parametrize("rows", [[], [(1, "words without a label", None, None)]])
def test_language_is_undetermined_without_training_labels(spark, rows):
    docs = table(spark, rows)
    model = fit_language_model(docs)
    assert_rows(
        identify_languages(docs, model).select("lang_pred", "score"),
        [("und", 0.0)] * len(rows),
    )
    assert keep_languages(docs, model).count() == 0


def test_empty_training_texts_give_uniform_probabilities(spark):
    docs = table(
        spark, [(1, None, "de", None), (2, "", "en", None), (3, "word", None, None)]
    )
    predictions_df = identify_languages(docs, fit_language_model(docs)).select(
        "lang_pred", "score"
    )
    assert_rows(predictions_df, [("und", 0.0), ("und", 0.0), ("de", 0.5)])
