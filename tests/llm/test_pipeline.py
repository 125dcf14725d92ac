"""Test the corpus pipeline per stage and end to end."""

from collections import Counter

import pytest

import corpus_pipeline
from orderloom.llm.frames import scratch_scope, stored
from orderloom.llm.token_files import read_token_files
from orderloom.session import get_shared_folder
from orderloom.sources import files
from tests.llm.corpus import (
    make_edge_case_rows,
    generate_text,
    table,
    with_conflicting_columns,
)


def write_corpus(spark, folder, rows):
    with_conflicting_columns(table(spark, rows)).write.parquet(
        f"{folder}/documents.parquet"
    )
    table(
        spark, [(1, generate_text("item", 25))], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return spark.read.parquet(f"{folder}/documents.parquet")


def count_doc_ids(df):
    return Counter(row.doc_id for row in df.select("doc_id").collect())


def list_scratch_paths(spark):
    return set(files.children(spark, get_shared_folder(spark)))


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean_rows = [(i, generate_text(i, 400), "en", "abc"[i % 3]) for i in range(30)]
    bad_rows = [
        (100, "123 456", "en", "a"),
        (101, clean_rows[4][1].upper(), "en", "b"),
        (102, f"{clean_rows[5][1]} edge", None, "c"),
        (103, f"{generate_text(103, 200)} {generate_text('item', 12)}", "en", "a"),
        clean_rows[6],
    ]
    docs = write_corpus(spark, tmp_path, clean_rows + bad_rows)
    stage_counts = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_dtypes
        stage_counts.append(count_doc_ids(docs))
    assert stage_counts[:3] == [
        Counter([*range(30), *extra_ids])
        for extra_ids in ([101, 102, 103, 6], [103], [])
    ]
    assert [
        sum(count for doc_id, count in stage_counts[3].items() if doc_id % 3 == source)
        for source in range(3)
    ] == [20, 17, 8]

    paths_before = list_scratch_paths(spark)
    output_df = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out"))
    assert len(list_scratch_paths(spark) - paths_before) == 1
    assert (
        count_doc_ids(output_df)
        == count_doc_ids(read_token_files(spark, str(tmp_path / "out")))
        == stage_counts[3]
    )


@pytest.mark.parametrize(
    "stage, count", list(zip(dict(corpus_pipeline.STAGES).values(), [7, 8, 12, 15, 12]))
)
def test_each_stage_handles_edge_case_rows(spark, tmp_path, stage, count):
    assert (
        stage(
            spark, write_corpus(spark, tmp_path, make_edge_case_rows()), str(tmp_path)
        ).count()
        == count
    )


def test_empty_input(spark, tmp_path):
    write_corpus(spark, tmp_path, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_cleans_up_scratch_tables_on_stage_failure(spark, tmp_path, monkeypatch):
    def failing_stage(spark, docs, folder):
        stored(docs, "half-done")
        raise RuntimeError("made up for the test")

    write_corpus(spark, tmp_path, [(1, "a", "en", "a")])
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("copy", lambda spark, docs, folder: docs), ("failing", failing_stage)],
    )
    paths_before = list_scratch_paths(spark)
    with pytest.raises(RuntimeError, match="made up"):
        corpus_pipeline.run(spark, str(tmp_path))
    assert list_scratch_paths(spark) == paths_before


def test_scratch_scope_removes_only_its_own_tables(spark):
    unscoped_df = stored(spark.range(1), "lasting")
    paths_before = list_scratch_paths(spark)
    with scratch_scope(spark):
        with scratch_scope(spark):
            inner_files = stored(spark.range(2), "inner").inputFiles()
        outer_df = stored(spark.range(3), "outer")
        assert outer_df.count() == 3 and not any(
            files.exists(spark, path) for path in inner_files
        )
    assert list_scratch_paths(spark) == paths_before and unscoped_df.count() == 1
