"""From a folder of documents to token files for training, in five stages.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///corpus hdfs:///tokens

The input folder contains the ``documents`` and ``benchmark`` tables. Each stage's output is materialized as Parquet in
the shared folder, so losing an executor recomputes at most part of one stage. Stages never truncate text, and empty
input produces empty output. All stages except the last preserve their input columns, regardless of column names.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm.decontamination import remove_contamination
from orderloom.llm.frames import scratch_scope
from orderloom.llm.language_id import keep_languages
from orderloom.llm.mixing import mix_sources
from orderloom.llm.queries import (
    MIX_CONFIG,
    encode_and_verify,
    read_corpus,
    fit_default_language_model,
)
from orderloom.llm.simhash import drop_near_duplicates
from orderloom.session import build_session, get_shared_folder
from orderloom.sources.files import OwnedFolder
from orderloom.sources.tables import replace_table, table_path


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents classified as one of the labeled languages with a probability above 0.5.

    Texts that are null or contain no letters are dropped. Individual rows may be unlabeled, but if no row has a
    label, the model learns no languages and all rows are dropped. Duplicate rows are kept or dropped together.
    """
    return keep_languages(docs, fit_default_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id (nulls last) in each group.

    All null and empty texts form one group.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every document that contains a benchmark passage, since the surrounding text often leaks the answer.

    All other rows are unchanged, including those with null or empty text.
    """
    return remove_contamination(
        docs, read_corpus(spark, sf_dir, "benchmark"), max_hit_share=0.0
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to match the target source weights. Each document appears zero, one or two times.

    A null source is treated as a separate source. Texts without words are dropped.
    """
    return mix_sources(docs, MIX_CONFIG)


def encode(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Write every row to token files and return each row's location. Null text is encoded as just the end token."""
    return encode_and_verify(docs, output)


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mix", mix),
    ("token_files", encode),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing token files to ``output`` (default: the shared folder).

    A stage's intermediate input and scratch tables are deleted once its output is written, so at most two stage
    outputs exist at a time.
    """
    docs = read_corpus(spark, sf_dir)
    stage_folders = []
    try:
        for name, stage in STAGES:
            run_stage = partial(stage, output=output) if stage is encode else stage
            stage_folders.append(
                OwnedFolder(spark, get_shared_folder(spark), "orderloom-stage")
            )
            with scratch_scope(spark):
                docs = replace_table(
                    run_stage(spark, docs, sf_dir),
                    table_path(stage_folders[-1].path, name),
                    compression=None,
                )
            if len(stage_folders) > 1:
                stage_folders.pop(0).remove()
    except BaseException:
        for folder in stage_folders:
            folder.remove()
        raise
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token files")
    args = parser.parse_args()
    encoded_df = run(build_session(), args.corpus, args.output)
    encoded_df.selectExpr(
        "count(*) AS documents", "coalesce(sum(n_tokens), 0) AS tokens"
    ).show()


if __name__ == "__main__":
    main()
