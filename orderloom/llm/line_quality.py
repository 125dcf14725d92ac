"""Compute per-document quality signals and remove boilerplate lines shared by many documents of a host.

Uses only built-in Spark functions, so no Python runs on executors. Only line hashes are shuffled, and
document counts for very frequent lines are partially aggregated in each task before being merged.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    ROW,
    WORD_PATTERN,
    pack_passthrough_columns,
    column,
    stored,
    sanitize_text,
    with_results,
)
from orderloom.operators.relational import prepare_skew_join_lookup, broadcast_if_small

SYMBOL_PATTERN = "[#*$%&|<>]"
SIGNALS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality filter.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them are in repeated n-grams of ``window_words`` words. A line is removed if it appears in more than
    ``max_line_docs`` distinct documents of its host, regardless of host size. A document is rejected if that leaves
    less than ``min_left_share`` of its words. If ``max_line_share`` is set, lines that appear in at most that fraction
    of their host's documents are retained.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_line_docs: int = 5
    max_line_share: float | None = None
    min_left_share: float = 0.3


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it for every element of an array."""
    return F.transform(F.array(value), func)[0]


def _count_repeated_words(words: Column, size: int) -> Column:
    """Count the words covered by any n-gram of ``size`` words that occurs at least twice."""
    starts = F.sequence(F.lit(0), F.size(words) - size)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(size)]

    def find_duplicate_starts(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                F.get(sorted_entries, i - 1)["window"],
                F.get(sorted_entries, i + 1)["window"],
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate)["start"])

    def count_covered_words(dup_starts: Column) -> Column:
        new_word_counts = F.transform(
            dup_starts,
            lambda start, i: F.least(F.get(dup_starts, i + 1) - start, F.lit(size)),
        )
        return F.aggregate(
            new_word_counts, F.lit(0), lambda total, count: total + count
        )

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(start)).alias("window"), start.alias("start")
        )

    # If all hashes are distinct, no n-gram repeats, so most texts can skip sorting their n-grams.
    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(start)))
    return (
        F.when(F.size(words) <= size, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - size + 1, 0)
        .otherwise(
            _evaluate_once(
                _evaluate_once(
                    F.sort_array(F.transform(starts, build_entry)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def compute_text_signals(text: Column, window_words: int) -> Column:
    """Return a generator expression that produces one row of ``SIGNALS`` for a non-null text."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def build_signals(words: Column) -> Column:
        values = (
            F.size(words),
            F.length(F.concat_ws("", words)),
            F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            _evaluate_once(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            _count_repeated_words(words, window_words),
        )
        return F.struct(
            *(value.cast("bigint").alias(name) for value, name in zip(values, SIGNALS))
        )

    return F.inline(
        F.transform(
            F.array(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)), build_signals
        )
    )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the position, word count and hash of each line that contains a word.

    The hash covers the host and the line's words, with case and numbers normalized.
    """
    normalized_text = F.regexp_replace(F.lower("text"), "[0-9]+", "0")
    lines_df = docs.select(
        "host",
        "document",
        F.posexplode(F.split(normalized_text, "\n")).alias("place", "content"),
    )
    words = F.regexp_extract_all("content", F.lit(WORD_PATTERN), 0)
    line_summary = F.transform(
        F.array(words),
        lambda tokens: F.struct(
            F.xxhash64("host", tokens).alias("line"), F.size(tokens).alias("words")
        ),
    )
    return lines_df.select("host", "document", "place", F.inline(line_summary)).filter(
        "words > 0"
    )


def _find_lines_to_remove(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the positions (``places``) and ``n_removed_words`` of frequent lines per ``document`` that has any."""
    lines_df = stored(_hash_lines(docs), "line-digests")
    doc_count = F.count_distinct("document")
    frequent_df = (
        lines_df.groupBy("host", "line")
        .agg(doc_count.alias("docs"))
        .filter(F.col("docs") > rules.max_line_docs)
    )
    if rules.max_line_share is not None:
        host_counts_df = prepare_skew_join_lookup(
            lines_df.groupBy("host").agg(doc_count.alias("host_docs"))
        )
        frequent_df = frequent_df.join(host_counts_df, "host").filter(
            F.col("docs") > rules.max_line_share * F.col("host_docs")
        )
    matched_df = lines_df.join(
        broadcast_if_small(stored(frequent_df.select("line"), "frequent-lines")),
        "line",
        "left_semi",
    )
    # Deduplicate copies of a document so each group is bounded by the line count of a single text.
    deduplicated_df = matched_df.select("document", "place", "words").distinct()
    return deduplicated_df.groupBy("document").agg(
        F.collect_list("place").alias("places"), F.sum("words").alias("n_removed_words")
    )


def _apply_quality_rules(
    docs: DataFrame, rules: QualityRules, keep: Sequence[str], host: str, text: str
) -> DataFrame:
    df = docs.select(
        pack_passthrough_columns(keep),
        F.xxhash64(column(host)).alias("host"),
        sanitize_text(text).alias("text"),
    )
    df = df.withColumn(
        "document",
        F.struct(F.xxhash64("host", "text").alias("high"), F.hash("text").alias("low")),
    )
    signals_df = df.select(
        ROW, "document", "text", compute_text_signals(F.col("text"), rules.window_words)
    )
    n_words = F.col("n_words")
    n_removed_words = F.coalesce("n_removed_words", F.lit(0))
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )

    def remove_frequent_lines(lines: Column) -> Column:
        retained_positions = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "places"
        )
        return F.array_join(
            F.transform(retained_positions, lambda pos: lines[pos]), "\n"
        )

    return signals_df.join(
        prepare_skew_join_lookup(_find_lines_to_remove(df, rules)), "document", "left"
    ).withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed
            & (n_words - n_removed_words >= rules.min_left_share * n_words),
            "n_removed_lines": F.coalesce(F.array_size("places"), F.lit(0)).cast(
                "bigint"
            ),
            "n_removed_words": n_removed_words,
            "clean_text": F.when(F.isnull("places"), F.col("text")).otherwise(
                _evaluate_once(F.split("text", "\n"), remove_frequent_lines)
            ),
        }
    )


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    keep: Sequence[str] = ("doc_id",),
    host: str = "source",
    text: str = "text",
) -> DataFrame:
    """Evaluate the quality rules for each row.

    Returns the ``keep`` columns, the ``SIGNALS`` of the full text, ``base_failed``, ``kept`` (passes the base rules
    and retains enough words), ``n_removed_lines``, ``n_removed_words`` and ``clean_text`` (frequent lines removed).

    Identical texts from a host count as one document, so duplicates do not inflate line frequencies, but they
    remain in the output. A count equal to a threshold does not exceed it. Null is treated as a separate host. A null
    or empty text has no words and fails. Result columns overwrite ``keep`` columns of the same name, and empty input
    returns an empty DataFrame.
    """
    result_columns = (
        *SIGNALS,
        "base_failed",
        "kept",
        "n_removed_lines",
        "n_removed_words",
        "clean_text",
    )
    return with_results(
        _apply_quality_rules(docs, rules, keep, host, text), result_columns
    )


def filter_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    host: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return the rows that pass ``judge_quality``, with all input columns and frequent lines removed from the text."""
    output_columns = {name: F.col(ROW)[name] for name in docs.columns} | {
        text: F.col("clean_text")
    }
    filtered_df = _apply_quality_rules(docs, rules, docs.columns, host, text).filter(
        "kept"
    )
    return filtered_df.select(
        *(expr.alias(name) for name, expr in output_columns.items())
    )
