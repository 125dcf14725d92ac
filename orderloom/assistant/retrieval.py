"""Build the vector table of catalog entries and retrieve the nearest entries for each question."""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.assistant.catalog import read_catalog
from orderloom.assistant.encoding import (
    Encoder,
    embed,
    get_encoder_name,
    compute_probe_vector,
)
from orderloom.functions.text import has_words, words
from orderloom.operators import kernels, neighbors, tiles
from orderloom.sources import files
from orderloom.sources.tables import replace_table, table_path

VECTOR_TABLE = "vectors"
CONTEXT_TABLES = 6
# The same model can produce slightly different embeddings on different hardware.
_PROBE_TOLERANCE = 0.01


def build_documents(catalog: DataFrame) -> DataFrame:
    """Return each catalog entry's id, metadata, ``document`` text and tokenized ``words``."""
    entries = catalog.select(
        "node_id", "table_name", "schema_name", F.col("text_chunk").alias("document")
    )
    return entries.withColumn("words", words(F.col("document")))


def build_vector_table(
    spark: SparkSession,
    index_folder: str,
    encoder: Encoder | None = None,
    only_if_absent: bool = False,
) -> DataFrame:
    """Overwrite the vector table with the catalog's documents (see ``build_documents``) and their ``embedding``.

    With ``only_if_absent``, reuse a complete table and rebuild only if it is missing or partially written.
    """
    path = table_path(index_folder, VECTOR_TABLE)
    if only_if_absent and files.is_complete(spark, path):
        return spark.read.parquet(path)
    embedded_df = embed(
        build_documents(read_catalog(spark, index_folder)), "document", encoder
    )
    encoder_metadata = {
        "encoder": F.lit(get_encoder_name(encoder)),
        "probe": F.lit(compute_probe_vector(spark, encoder)),
    }
    return replace_table(embedded_df.withColumns(encoder_metadata), path)


def retrieve(
    questions: DataFrame,
    entries: DataFrame,
    encoder: Encoder | None = None,
    k: int = CONTEXT_TABLES,
    **limits: int,
) -> DataFrame:
    """Return ``question_id``, ``rank``, ``node_id`` and ``distance`` for the ``k`` entries nearest to each question.

    With an encoder, which must match the one that built the vector table, compare embeddings. Otherwise compare
    exact word counts, which avoids hash collisions. Questions without words return no hits.
    ``limits`` are size limits passed to ``tiles.search_all``.
    """
    valid_questions = questions.filter(has_words(F.col("question")))
    query_id = F.col("question_id").alias("query_id")
    entry_id = F.col("node_id").alias("entry_id")
    if encoder is None:
        search_inputs = valid_questions.select(
            query_id, words(F.col("question")).alias("words")
        ), entries.select(entry_id, "words")
        kernel = kernels.nearest_texts
    else:
        _validate_encoder(entries, encoder)
        vector = F.col("embedding").alias("vector")
        query_vectors = embed(valid_questions, "question", encoder).select(
            query_id, vector
        )
        search_inputs = neighbors.assign_single_cell(
            query_vectors, entries.select(entry_id, vector)
        )
        kernel = kernels.nearest_vectors
    hits = tiles.search_all(*search_inputs, partial(kernel, k=k), k, **limits)
    return hits.withColumnsRenamed({"query_id": "question_id", "entry_id": "node_id"})


def _validate_encoder(entries: DataFrame, encoder: Encoder) -> None:
    current_probe = np.array(compute_probe_vector(entries.sparkSession, encoder))
    for name, stored_probe in entries.select("encoder", "probe").distinct().collect():
        if (
            len(stored_probe) != len(current_probe)
            or np.linalg.norm(current_probe - stored_probe) > _PROBE_TOLERANCE
        ):
            raise ValueError(
                f"the vector table was built with another encoder ({name}); build it again with this one"
            )
