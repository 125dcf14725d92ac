"""Test license detection against a naive phrase search and on edited notices. Surrounding texts are synthetic."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.llm import queries, sql
from orderloom.llm.license_templates import TEMPLATES, LicenseTemplate
from orderloom.llm.licenses import LicenseIndex, scan_licenses
from tests.llm.corpus import (
    alphanumeric_words,
    make_edge_case_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
PIECES = ["GNU general", "public", "License", "MIT", "apache", "cc", "BY", "é"]
BASE_COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels"]
INDEX = LicenseIndex()
MIT_GRANT_TEXT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"


def expected_base_matches(text):
    words = alphanumeric_words(text)
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start, word in enumerate(words)
        if phrase.startswith(word)
        and words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = {label for _, label in matches}
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(labels)),
    )


def scan(*texts, index=INDEX):
    return index.scan(pa.array(texts, pa.string())).to_pylist()


@settings(deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(PIECES)), max_size=4))
def test_index_finds_all_base_phrase_occurrences(word_lists):
    texts = ["-\n".join(words) for words in word_lists]
    for text, result in zip(texts, scan(*texts), strict=True):
        assert tuple(
            result[column] for column in BASE_COLUMNS
        ) == expected_base_matches(text)
        assert set(result["base_labels"].split(",")) - {""} <= set(
            result["labels"].split(",")
        )


def test_query_matches_sql(spark, sample_folder):
    result_df = queries.license_scan(spark, sample_folder).select(
        "doc_id", *BASE_COLUMNS
    )
    assert_matches_sql(result_df, sql.BASE_LICENSE_POSITIONS_SQL, sample_folder)


def test_each_template_matches_its_own_text():
    for template, result in zip(
        TEMPLATES, scan(*(template.text for template in TEMPLATES))
    ):
        assert template.label in result["labels"].split(",") and result["score"] == 1


def test_edited_notice_matches_with_lower_score_unless_key_phrase_is_missing():
    edited = f"// {MIT_GRANT_TEXT} documentation files".replace(
        "any person", "every natural legal entity"
    )
    truncated = MIT_GRANT_TEXT.removesuffix(" software and associated")
    missing_key_phrase = edited.replace("free of", "for a")
    results = scan(
        "nothing",
        edited,
        missing_key_phrase,
        truncated,
        "software and associated documentation",
        "Apache License v 2.0",
    )
    assert [result["labels"] for result in results] == ["", "mit", "", "", "", "apache"]
    assert 0.8 < results[1]["score"] < 1


def test_notice_missing_first_word_is_attributed_to_correct_text():
    results = scan(
        "before",
        "is free and unencumbered software released into the public domain",
        "after",
    )
    assert [result["labels"] for result in results] == ["", "unlicense", ""]


def test_only_rarest_template_words_are_indexed():
    index = LicenseIndex(
        [
            LicenseTemplate("a", "[the old zebra licence of quartz]"),
            LicenseTemplate("b", "[the old licence of]"),
        ]
    )
    assert sorted(index.patterns[0].anchors) == [2, 5]
    results = scan("the old zebra licence of quartz", "zebra a b quartz", index=index)
    assert [result["labels"] for result in results] == ["a", ""]
    with pytest.raises(ValueError):
        LicenseIndex([LicenseTemplate("empty", "[]")])


def test_edge_case_rows_and_empty_input(spark):
    rows = [
        (doc_id, text and f"{text} CC-BY cc by", *rest)
        for doc_id, text, *rest in make_edge_case_rows()
    ]
    result_df = scan_licenses(with_conflicting_columns(table(spark, rows))).select(
        "doc_id", "row", *BASE_COLUMNS, "score"
    )
    assert_rows(
        result_df,
        [
            (doc_id, "mine", *expected_base_matches(text), float(bool(text)))
            for doc_id, text, *_ in rows
        ],
    )
    assert scan_licenses(table(spark, [])).count() == 0
