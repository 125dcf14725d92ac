"""Prompt templates and batch language model inference over a DataFrame of requests."""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.assistant.retrieval import CONTEXT_TABLES
from orderloom.assistant.screening import DEFAULT_ROW_LIMIT

CONTEXT_PLACEHOLDER = "{schema_context}"

SQL_PROMPT = f"""\
Translate the user's question about an online marketplace into a single read-only Spark SQL query.

These tables, and no others, are available to you:

{CONTEXT_PLACEHOLDER}

Sales come from fact_orders, which has one row per unit sold. Revenue is the sum of its price column. \
Its payment columns repeat on every row of an order, so take them once per order. \
The dim_ tables only add attributes to it.

Begin with SELECT or WITH, use just the listed tables and columns, and end with a row limit \
(LIMIT {DEFAULT_ROW_LIMIT} at most). Your whole reply is run as it stands, so write nothing but the query."""

ANSWER_PROMPT = """\
You are given a question about an online marketplace and the first rows of the data that answers it. \
Reply in the language of the question, in three sentences at most, and quote the figures that matter. \
Leave out how the data was obtained."""

# A language model is called inside tasks with one request: a mapping that contains ``system_prompt``,
# ``message`` and the other columns of the row. It returns text, or content blocks with ``type`` and ``text``.
LanguageModel = Callable[[Mapping[str, Any]], str | Sequence[Mapping[str, str]] | None]

# Maximum backoff before each retry, in seconds. Programming errors are not retried.
RETRY_PAUSES = (1, 4, 16)
_NON_RETRYABLE_ERRORS = (
    AssertionError,
    AttributeError,
    ImportError,
    LookupError,
    NameError,
    TypeError,
    ValueError,
)

_REPLY_SCHEMA = "reply array<struct<type: string, text: string>>, model_error string"
_CONTENT_BLOCKS_TYPE = pa.list_(
    pa.struct([("type", pa.string()), ("text", pa.string())])
)


def recorded_reply(request: Mapping[str, Any]) -> Sequence[Mapping[str, str]] | None:
    """Replay the logged ``reply`` column. Serves as a stub language model for testing the assistant offline."""
    return request["reply"]


def assemble_prompts(
    questions: DataFrame,
    hits: DataFrame,
    entries: DataFrame,
    k: int = CONTEXT_TABLES,
    template: str = SQL_PROMPT,
) -> DataFrame:
    """Add ``context_tables``, ``schema_context`` and the rendered ``system_prompt``; null for questions without hits.

    A prompt is about 100 times the size of its question, so hits are first joined to questions as ids only.
    Documents are joined last, one rank at a time, which needs no shuffle if the catalog is small enough to broadcast.
    """
    if template.count(CONTEXT_PLACEHOLDER) != 1:
        raise ValueError(f"the template must hold {CONTEXT_PLACEHOLDER} exactly once")
    prompt_prefix, prompt_suffix = template.split(CONTEXT_PLACEHOLDER)
    ranks = range(1, k + 1)
    id_columns = (
        F.max(F.when(F.col("rank") == rank, F.col("node_id"))).alias(f"_id_{rank}")
        for rank in ranks
    )
    joined_df = questions.join(
        hits.groupBy("question_id").agg(*id_columns), "question_id", "left"
    )
    lookup = entries.select("node_id", "table_name", "document")
    for rank in ranks:
        joined_df = joined_df.join(
            lookup.toDF(f"_id_{rank}", f"_table_{rank}", f"_document_{rank}"),
            f"_id_{rank}",
            "left",
        )

    def concat_by_rank(prefix: str, separator: str) -> Column:
        return F.when(
            F.isnotnull("_id_1"),
            F.concat_ws(separator, *(f"{prefix}_{rank}" for rank in ranks)),
        )

    return joined_df.select(
        *questions.columns,
        concat_by_rank("_table", ",").alias("context_tables"),
        concat_by_rank("_document", "\n\n").alias("schema_context"),
    ).withColumn(
        "system_prompt",
        F.concat(F.lit(prompt_prefix), "schema_context", F.lit(prompt_suffix)),
    )


def ask(
    requests: DataFrame,
    model: LanguageModel,
    keep: Sequence[str],
    calls_per_task: int = 1,
) -> DataFrame:
    """Call the model for each row with a ``system_prompt``; return the ``keep`` columns, ``reply`` and ``model_error``.

    Transient failures such as rate limits are retried with jittered backoff based on ``RETRY_PAUSES``. The final
    exception is recorded in that row's ``model_error`` and does not affect other rows. Calls to a hosted model are
    I/O-bound, so each task can make ``calls_per_task`` concurrent calls. Recomputing a task repeats its calls, so
    materialize the result before reusing it.
    """

    def call_with_retries(request: dict[str, Any]):
        for max_delay in RETRY_PAUSES:
            try:
                return model(request)
            except _NON_RETRYABLE_ERRORS:
                raise
            except Exception:
                time.sleep(random.uniform(max_delay / 2, max_delay))
        return model(request)

    def process_request(
        request: dict[str, Any],
    ) -> tuple[list[tuple[str, str | None]], str | None]:
        try:
            return (
                _to_content_blocks(
                    call_with_retries(request) if request["system_prompt"] else None
                ),
                None,
            )
        except Exception as error:
            return [], f"{type(error).__name__}: {error}"

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(calls_per_task) as pool:
            for batch in batches:
                results = list(
                    (pool.map if calls_per_task > 1 else map)(
                        process_request, batch.to_pylist()
                    )
                )
                replies = pa.array(
                    [reply for reply, _ in results], _CONTENT_BLOCKS_TYPE
                )
                errors = pa.array([error for _, error in results], pa.string())
                yield batch.select(keep).append_column("reply", replies).append_column(
                    "model_error", errors
                )

    schema = StructType(
        [*requests.select(*keep).schema, *StructType.fromDDL(_REPLY_SCHEMA)]
    )
    return requests.mapInArrow(process_batches, schema)


def _to_content_blocks(
    reply: str | Sequence[Mapping[str, str]] | None,
) -> list[tuple[str, str | None]]:
    if isinstance(reply, str):
        return [("text", reply)]
    blocks = [
        (block["type"], block.get("text")) for block in reply or () if block is not None
    ]
    if not all(isinstance(part, str | None) for block in blocks for part in block):
        raise TypeError("a block's type and text must be strings")
    return blocks
