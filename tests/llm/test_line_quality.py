"""Test quality signals against reference counts and frequent-line removal on synthetic hosts."""

import random
import re
from collections import Counter

from orderloom.llm import queries, sql
from orderloom.llm.line_quality import (
    SIGNALS,
    QualityRules,
    filter_quality,
    judge_quality,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    create_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, get_physical_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def expected_quality_signals(text):
    words = WORD_PATTERN.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_query_matches_sql_without_python_udfs(spark, sample_folder):
    result_df = queries.line_quality(spark, sample_folder)
    assert_matches_sql(
        result_df.select("doc_id", *SIGNALS, "base_failed"),
        sql.TEXT_SIGNALS_SQL,
        sample_folder,
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
    outcome_counts = Counter((row.base_failed, row.kept) for row in result_df.collect())
    assert (
        not outcome_counts[True, True]
        and outcome_counts[False, False] < 0.02 * outcome_counts[False, True]
    )


def test_signals_for_repetitive_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a ", "a ", "A\n", "#😀\r\n", "\n"], k=size))
        for size in range(0, 300, 2)
    ]
    texts += ["a " * 8, "a " * 9]
    result_df = judge_quality(create_documents_df(spark, texts)).select(
        "doc_id", *SIGNALS, "base_failed"
    )
    assert_rows(
        result_df,
        [
            (doc_id, *expected_quality_signals(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_removes_frequent_lines_and_rejects_documents_left_too_short(spark):
    notice = generate_text("notice", 30)
    bodies = [generate_text(i, 30) for i in range(6)]
    rows = [
        (0, f"{bodies[0]}\n\n{notice} 2019\n{notice} 7", "a"),
        (1, f"  {notice.upper()}\t20\r\n{bodies[1]}", "a"),
        (2, f"too little\n{notice} 1", "a"),
        (3, f"{bodies[3]}\n{notice} 1", None),
        (4, f"{bodies[4]}\n{notice} 1\n", None),
        *((5, bodies[5], "a") for _ in range(4)),
    ]
    docs = with_conflicting_columns(
        table(spark, rows, "doc_id bigint, text string, source string")
    )
    rules = QualityRules(max_line_docs=2, max_repeat_percent=100)
    expected = [
        (0, True, 2, f"{bodies[0]}\n"),
        (1, True, 1, bodies[1]),
        (2, False, 1, "too little"),
    ]
    expected += [(doc_id, True, 0, text) for doc_id, text, _ in rows[3:]]
    assert_rows(
        judge_quality(docs, rules).select(
            "doc_id", "kept", "n_removed_lines", "clean_text"
        ),
        expected,
    )
    filtered_df = filter_quality(docs, rules)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id", "text"),
        [(doc_id, text) for doc_id, passed, _, text in expected if passed],
    )
    assert (
        judge_quality(docs, QualityRules(max_line_docs=2, max_line_share=0.75))
        .where("n_removed_lines > 0")
        .count()
        == 0
    )


def test_line_frequency_threshold_does_not_scale_with_host_size(spark):
    passage = generate_text("passage", 60)
    short_line = generate_text("short", 2)
    threshold_line = generate_text("at limit", 10)
    unique_expr = "regexp_replace(translate(sha2(string(id), 256), '0123456789', 'ghijklmnop'), '(...)', '$1 ')"
    shared_expr = f"CASE WHEN id < 20 THEN '{passage}' WHEN id < 26 THEN '{short_line}' WHEN id < 31 THEN '{threshold_line}' END"
    docs = spark.range(50_000).selectExpr(
        "id AS doc_id",
        "'a' AS source",
        f"concat_ws('\\n', {unique_expr}, {shared_expr}) AS text",
    )
    changed_df = judge_quality(docs).where("n_removed_lines > 0 OR NOT kept")
    expected = [(doc_id, False, 60, False) for doc_id in range(20)] + [
        (doc_id, True, 2, False) for doc_id in range(20, 26)
    ]
    assert_rows(
        changed_df.selectExpr(
            "doc_id", "kept", "n_removed_words", "contains(clean_text, '\\n')"
        ),
        expected,
    )


def test_edge_case_rows_and_empty_input(spark):
    rows = [*make_edge_case_rows(), (30, "la la\n" * 60_000, None, None)]
    result_df = judge_quality(
        with_conflicting_columns(table(spark, rows)),
        keep=("doc_id", "document", "kept"),
    )
    expected = [
        (
            doc_id,
            "mine",
            *expected_quality_signals(text),
            not expected_quality_signals(text)[-1],
        )
        for doc_id, text, *_ in rows
    ]
    assert_rows(
        result_df.select("doc_id", "document", *SIGNALS, "base_failed", "kept"),
        expected,
    )
    assert judge_quality(table(spark, [])).count() == 0
