"""Test benchmark decontamination against a brute-force n-gram search. Items and texts are synthetic."""

import hashlib
import random
from collections import defaultdict

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderloom.llm import decontamination, queries
from orderloom.llm.decontamination import (
    BenchmarkMatcher,
    MatchLimits,
    find_contamination,
    remove_contamination,
)
from orderloom.llm.suffix_automaton import SuffixAutomaton
from orderloom.llm.window_filter import build_window_filter
from tests.llm.corpus import (
    alphanumeric_words,
    make_edge_case_rows,
    generate_text,
    read_rows,
    table,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_physical_plan

ITEMS_SCHEMA = "item_id bigint, text string"
SEQUENCES = st.lists(st.text("abc", max_size=14), max_size=5)


def brute_force_matches(texts, items, limits=MatchLimits()):
    """Yield the word count, matched word positions and sorted matching item IDs for each text."""
    ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = alphanumeric_words(text)
        size = limits.window_of(len(words))
        for start in range(len(words) - size + 1):
            ids_by_ngram[tuple(words[start : start + size])].add(
                "" if item_id is None else str(item_id)
            )
    sizes = set(map(len, ids_by_ngram))
    for words in map(alphanumeric_words, texts):
        hits, matched_ids = set(), set()
        for size in sizes:
            for start in range(len(words) - size + 1):
                if ids := ids_by_ngram.get(tuple(words[start : start + size])):
                    hits.update(range(start, start + size))
                    matched_ids |= ids
        yield len(words), hits, sorted(matched_ids)


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, st.text("abcd", max_size=30))
def test_automaton_tracks_longest_match(items, text):
    automaton = SuffixAutomaton(items)
    expected = [
        max(
            size
            for size in range(end + 1)
            if not size or any(text[end - size : end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [match_length for _, match_length in automaton.stream(text)] == expected
    assert len(automaton.links) <= 2 * sum(map(len, items)) + 1


@settings(deadline=None, max_examples=300)
@given(
    SEQUENCES,
    st.lists(st.text("abcd", max_size=40), max_size=4),
    st.integers(1, 6),
    st.sampled_from([0.5, 1.0]),
)
def test_spans_and_item_ids_match_brute_force(items, texts, window, coverage):
    items, texts = [(str(i), " ".join(item)) for i, item in enumerate(items)], [
        ", ".join(text) for text in texts
    ]
    limits = MatchLimits(window, coverage)
    results = (
        BenchmarkMatcher(items, limits).scan(pa.array(texts, pa.string())).to_pylist()
    )
    for result, (n_words, hits, item_ids) in zip(
        results, brute_force_matches(texts, items, limits), strict=True
    ):
        assert [
            pos
            for span in result["spans"]
            for pos in range(span["first_word"], span["end_word"])
        ] == sorted(hits)
        assert (result["n_words"], result["item_ids"]) == (n_words, item_ids)


def test_query_matches_brute_force_without_shuffle(spark, sample_folder):
    documents = read_rows(sample_folder, "documents")
    items = [
        (row["item_id"], row["text"]) for row in read_rows(sample_folder, "benchmark")
    ]
    expected = [
        (
            row["doc_id"],
            n_words,
            len(hits),
            len(ids),
            hashlib.sha256(",".join(ids).encode()).hexdigest(),
            bool(hits),
        )
        for row, (n_words, hits, ids) in zip(
            documents, brute_force_matches([row["text"] for row in documents], items)
        )
    ]
    result_df = queries.benchmark_overlap(spark, sample_folder)
    assert_rows(result_df.drop("longest_match"), expected)
    assert any(row[-1] for row in expected) and "Exchange" not in get_physical_plan(
        result_df
    )


def test_multiple_automata_match_single_automaton(spark):
    rng = random.Random(4)
    docs = create_documents_df(
        spark, [" ".join(rng.choices("aébc", k=60)) for _ in range(40)]
    )
    items = table(
        spark,
        [(i, " ".join(rng.choices("aébc", k=rng.randint(3, 9)))) for i in range(12)],
        ITEMS_SCHEMA,
    )
    expected = (
        find_contamination(docs, items, MatchLimits(4)).drop("longest_match").collect()
    )
    assert_rows(
        find_contamination(docs, items, MatchLimits(4, automaton_chars=60)).drop(
            "longest_match"
        ),
        expected,
    )


@pytest.mark.parametrize("max_bytes", [8, 512, 1 << 20])
def test_window_filter_has_no_false_negatives_at_any_size(spark, max_bytes):
    rng = random.Random(5)
    limits = MatchLimits(6, 0.8)
    items = [
        (
            i,
            " ".join(
                rng.choices(["aaaa", "ébbb", "CCCC", "dddd"], k=rng.randint(5, 12))
            ),
        )
        for i in range(20)
    ]
    items += [(20, None), (21, "!"), (22, "alone")]
    texts = [
        ", ".join(rng.choices(["AAAA", "ébbb", "cccc", "dddd"], k=rng.randint(0, 30)))
        for _ in range(400)
    ]
    texts += ["", "alone", "not alone"]
    window_filter = build_window_filter(
        table(spark, items, ITEMS_SCHEMA), F.col("text"), limits.window_of, max_bytes
    )
    candidates = {
        i
        for i, row in enumerate(window_filter.screen(pa.array(texts)).to_pylist())
        if row["suspect"]
    }
    contaminated = {
        i
        for i, (_, hits, _) in enumerate(brute_force_matches(texts, items, limits))
        if hits
    }
    assert window_filter.bits.nbytes <= max_bytes and 50 < len(contaminated) < 350
    assert candidates == contaminated if max_bytes > 512 else candidates >= contaminated
    assert window_filter.screen(pa.array([""])).to_pylist() == [
        {"n_words": 0, "suspect": False}
    ]


def test_multiple_automata_scan_only_distinct_candidate_texts(spark, monkeypatch):
    items = [(i, generate_text(f"item {i}", 30)) for i in range(6)]
    texts = (
        [generate_text(i, 200) for i in range(200)]
        + [f"{items[0][1]} and {items[5][1]}"] * 100
        + [items[3][1]]
    )
    docs = create_documents_df(spark, texts)
    benchmark = table(spark, items, ITEMS_SCHEMA)
    expected = find_contamination(docs, benchmark).collect()
    original_scan = decontamination._found
    scanned_counts = []

    def scan_spy(df, *args):
        scanned_counts.append(df.count())
        return original_scan(df, *args)

    monkeypatch.setattr(decontamination, "_found", scan_spy)
    assert_rows(
        find_contamination(docs, benchmark, MatchLimits(automaton_chars=350)), expected
    )
    assert scanned_counts == [2, 2, 2]


def test_redacts_spans_and_drops_heavily_contaminated_documents(spark):
    items = table(
        spark, [(1, "one two three four five"), (2, "left right")], ITEMS_SCHEMA
    )
    texts = [
        "Né left ONE, two-three! right über left right. a b c d e f g",
        "two three four x",
        "one two",
        None,
    ]
    cleaned_df = remove_contamination(
        create_documents_df(spark, texts), items, limits=MatchLimits(3)
    )
    expected = [
        (0, "Né left […]! right über […]. a b c d e f g"),
        (2, texts[2]),
        (3, None),
    ]
    assert_rows(cleaned_df.select("doc_id", "text"), expected)
    assert (
        find_contamination(cleaned_df, items, MatchLimits(3))
        .filter("n_hit > 0")
        .count()
        == 0
    )


@pytest.mark.parametrize(
    "limits",
    [MatchLimits(), MatchLimits(automaton_chars=400)],
    ids=["one_automaton", "several"],
)
def test_edge_case_rows(spark, limits):
    suffix = " ".join(make_edge_case_rows()[-1][1].split()[-12:])
    items = [
        (10, generate_text(7, 60)),
        (9, generate_text(7, 20)),
        (9, generate_text(7, 20)),
        (None, "one"),
        (3, None),
        (4, "?!"),
        (5, suffix),
    ]
    docs = with_conflicting_columns(table(spark, make_edge_case_rows()))
    benchmark = with_conflicting_columns(table(spark, items, ITEMS_SCHEMA))
    matches = list(
        brute_force_matches([row[1] for row in make_edge_case_rows()], items)
    )
    expected = [
        (row[0], "mine", n_words, len(hits), ids)
        for row, (n_words, hits, ids) in zip(make_edge_case_rows(), matches)
    ]
    result_df = find_contamination(
        docs, benchmark, limits, keep=("doc_id", "found", "N_HIT")
    )
    assert_rows(result_df.drop("longest_match", "spans"), expected)
    cleaned_df = remove_contamination(docs, benchmark, 0.0, limits)
    assert cleaned_df.columns == docs.columns
    assert_rows(
        cleaned_df.select(docs.columns[:4]),
        [row for row, (_, hits, _) in zip(make_edge_case_rows(), matches) if not hits],
    )


def test_empty_input(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a b")], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    assert_rows(
        find_contamination(
            create_documents_df(spark, ["a b"]), table(spark, [], ITEMS_SCHEMA)
        ),
        [(0, 2, 0, 0, [], [])],
    )
    items = table(spark, [(1, "a b"), (2, "c d")], ITEMS_SCHEMA)
    assert (
        find_contamination(
            table(spark, []), items, MatchLimits(automaton_chars=4)
        ).count()
        == 0
    )
