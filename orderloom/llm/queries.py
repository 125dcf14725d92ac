"""Queries that run each corpus operator with default parameters on the tables in a folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.class_model import fit_class_model, score_texts
from orderloom.llm.decontamination import find_contamination
from orderloom.llm.language_id import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from orderloom.llm.licenses import scan_licenses
from orderloom.llm.line_quality import judge_quality
from orderloom.llm.mixing import MixConfig, plan_mix
from orderloom.llm.simhash import near_duplicate_groups
from orderloom.llm.style_tree import extract_main_text
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.llm.url_filter import ALLOW, BLOCK, build_url_index, classify_urls
from orderloom.session import create_local_df, new_scratch_path
from orderloom.sources.tables import table_path

TOKENIZER_NAME = "word_bpe_49k.json"
END_ID = 2
MIX_CONFIG = MixConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def read_corpus(
    spark: SparkSession, folder: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``documents`` (doc_id, text, lang, source), ``pages`` (page_id, url, html) or ``benchmark`` (item_id, text)."""
    return spark.read.parquet(table_path(folder, table_name))


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document is in the given fold, based on the CRC32 of its ID. Null IDs match no fold."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % num_folds == fold, F.lit(False)
    ).alias("held_out")


def fit_default_language_model(docs: DataFrame) -> LanguageModel:
    """Fit the language model on 75% of the documents, holding out the rest for evaluation."""
    return fit_language_model(docs.filter(~_in_fold(4, 2)))


def encode_and_verify(
    docs: DataFrame, output: str | None = None, tokenizer_folder: str | None = None
) -> DataFrame:
    """Write token files to ``output``, read them back, and return each document's offset, token count and checksum.

    By default, files are written to a new shared scratch folder and the tokenizer is loaded from ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    output = output or new_scratch_path(spark, "tokens")
    tokenizer_folder = (
        tokenizer_folder or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    )
    write_token_files(
        docs, output, f"{tokenizer_folder}/{TOKENIZER_NAME}", END_ID, by_word=True
    )
    tokens_df = read_token_files(spark, output, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"), "first_id"
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and near-duplicate group."""
    return near_duplicate_groups(read_corpus(spark, folder))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's offset in the token files and a checksum of its stored token IDs."""
    return encode_and_verify(read_corpus(spark, folder))


def main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page."""
    return extract_main_text(read_corpus(spark, folder, "pages"))


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and whether it was held out from training."""
    docs = read_corpus(spark, folder)
    predictions = identify_languages(docs, fit_default_language_model(docs))
    return predictions.select("doc_id", _in_fold(4, 2), "lang_pred", "score")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licenses mentioned or quoted in each document."""
    return scan_licenses(read_corpus(spark, folder).select("doc_id", "text")).drop(
        "text"
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's benchmark contamination and summarize the matching items."""
    return find_contamination(
        read_corpus(spark, folder), read_corpus(spark, folder, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def class_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's likelihood under a class bigram model trained on 80% of the corpus."""
    docs = read_corpus(spark, folder).select("doc_id", "text", _in_fold(5, 1))
    return score_texts(
        docs, fit_class_model(docs.filter("NOT held_out")), keep=("doc_id", "held_out")
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count under the default mix and the shard of its first copy."""
    plan_df = plan_mix(read_corpus(spark, folder), MIX_CONFIG)
    return plan_df.withColumn("first_shard", F.get("shards", 0)).drop("shards")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL using the default rules. URLs that match no rule are allowed."""
    index_path = new_scratch_path(spark, "url-index")
    build_url_index(
        create_local_df(spark, URL_RULES, "host string, path string, verdict string"),
        index_path,
    )
    return classify_urls(read_corpus(spark, folder, "pages"), index_path)


def line_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality signals and verdict, using its source as the host."""
    return judge_quality(read_corpus(spark, folder)).drop("clean_text")
