"""Store a corpus as binary files of token ids, with random access to any token.

A folder contains ``tokens/*.dac`` and the ``manifest`` table, which lists each file with the corpus offset of its
first token. A file contains whole documents: the ``DirectCodes`` arrays, plus ``doc_ids``, ``missing_ids``
and the document offsets in ``bounds``. See ``array_files`` for the container format.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm.array_files import (
    resolve_folder_uri,
    memory_map_arrays,
    write_arrays,
)
from orderloom.llm.direct_codes import DirectCodes, downcast_unsigned
from orderloom.llm.frames import column, stored, sanitize_text
from orderloom.llm.tasks import (
    WorkerCachedValue,
    limit_arrow_batch_bytes,
    sizes_to_offsets,
    to_list_array,
    chunk_ranges_by_size,
    text_ranges,
)
from orderloom.llm.tokenizing import TextEncoder, WordEncoder
from orderloom.operators.ordered import RANGE, with_running_aggregates
from orderloom.session import get_shuffle_parallelism
from orderloom.sources import files
from orderloom.sources.tables import read_table, table_path

MANIFEST = "manifest"
FILE_TOKENS = 1 << 22
_TOKENS_PER_BATCH = 1 << 20


def _write_files(
    batches: Iterator[pa.RecordBatch],
    encoder: WorkerCachedValue[TextEncoder],
    uri: str,
    end_id: int,
    file_tokens: int,
) -> Iterator[pa.RecordBatch]:
    """Encode one sorted partition into consecutive files, yielding a metadata row per file."""

    def encode_chunks():
        for batch in batches:
            for rows in text_ranges(batch["text"], file_tokens // 2):
                token_ids, offsets = encoder.get().encode(batch["text"][rows])
                terminated_ids = np.insert(token_ids, offsets[1:], end_id)
                # Copy the document ids so that the source batch can be freed.
                doc_ids = batch["doc_id"].take(np.arange(rows.start, rows.stop))
                yield doc_ids, np.diff(offsets) + 1, downcast_unsigned(terminated_ids)

    def group_chunks_by_file():
        buffer, token_count = [], 0
        for chunk in encode_chunks():
            if buffer and token_count + len(chunk[-1]) > file_tokens:
                yield zip(*buffer)
                buffer, token_count = [], 0
            buffer.append(chunk)
            token_count += len(chunk[-1])
        if buffer:
            yield zip(*buffer)

    partition_id = TaskContext.get().partitionId()
    for file_index, (doc_ids, sizes, token_ids) in enumerate(group_chunks_by_file()):
        doc_ids, codes = pa.concat_arrays(doc_ids), DirectCodes.encode(
            np.concatenate(token_ids)
        )
        doc_arrays = {
            "doc_ids": doc_ids.fill_null(0).to_numpy(),
            "missing_ids": doc_ids.is_null().cast(pa.uint8()).to_numpy(),
            "bounds": sizes_to_offsets(np.concatenate(sizes)),
        }
        file_name = write_arrays(
            uri,
            f"{partition_id:06d}-{file_index:05d}",
            "dac",
            doc_arrays | codes.to_arrays(),
        )
        metadata = {
            RANGE: partition_id,
            "number": file_index,
            "file": file_name,
            "n_docs": len(doc_ids),
            "n_tokens": len(codes),
        }
        yield pa.RecordBatch.from_pylist([metadata])


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    by_word: bool = False,
    doc_id: str = "doc_id",
    text: str = "text",
    file_tokens: int = FILE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, write the tokens in ascending document id order, and return the manifest.

    ``by_word`` is several times faster, but only works with tokenizers that drop whitespace. A null or empty text
    yields only the end id. A text longer than ``file_tokens`` gets its own file. Null ids sort last, rows with
    the same id are ordered by a hash of their text, and duplicate rows are preserved. Other columns are ignored.
    Empty input yields an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs_df.sparkSession
    manifest_path = table_path(folder, MANIFEST)
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    build_encoder = partial(
        WordEncoder if by_word else TextEncoder, files.read_text(spark, tokenizer_path)
    )
    # Fail fast on an unusable tokenizer, before sorting the corpus.
    build_encoder()
    write_partition = partial(
        _write_files,
        encoder=WorkerCachedValue(spark, build_encoder),
        uri=resolve_folder_uri(spark, f"{folder}/tokens"),
        end_id=end_id,
        file_tokens=file_tokens,
    )
    limit_arrow_batch_bytes(spark)
    sort_keys = [F.asc_nulls_last("doc_id"), F.asc("digest")]
    files_df = (
        docs_df.select(
            column(doc_id).cast("bigint").alias("doc_id"),
            sanitize_text(text).alias("text"),
        )
        .withColumn("digest", F.xxhash64("text"))
        .repartitionByRange(get_shuffle_parallelism(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            write_partition,
            f"{RANGE} bigint, number bigint, file string, n_docs bigint, n_tokens bigint",
        )
    )
    running_totals_df = with_running_aggregates(
        stored(files_df, "token-files"), [], "number", ["n_tokens"]
    )
    start = F.col("n_tokens_upto") - F.col("n_tokens")
    running_totals_df.select(
        "file", start.alias("start"), "n_docs", "n_tokens"
    ).write.parquet(manifest_path)
    return read_table(spark, folder, MANIFEST)


def _read_files(
    batches: Iterator[pa.RecordBatch], uri: str, packed: bool
) -> Iterator[pa.RecordBatch]:
    for entry in (entry for batch in batches for entry in batch.to_pylist()):
        arrays = memory_map_arrays(uri, entry["file"])
        codes = DirectCodes.from_arrays(arrays)
        offsets = arrays["bounds"]
        tokens, sizes = codes.decode(), np.diff(offsets)
        doc_ids = pa.array(arrays["doc_ids"], mask=arrays["missing_ids"].astype(bool))
        for start, stop in chunk_ranges_by_size(sizes, _TOKENS_PER_BATCH):
            values = tokens[offsets[start] : offsets[stop]]
            batch_offsets = offsets[start : stop + 1] - offsets[start]
            if packed:
                buffers = [
                    None,
                    pa.py_buffer((4 * batch_offsets).astype(np.int32)),
                    pa.py_buffer(values.astype("<u4")),
                ]
                token_ids = pa.Array.from_buffers(pa.binary(), stop - start, buffers)
            else:
                token_ids = to_list_array(batch_offsets, values.astype(np.int64))
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:stop],
                    "start": entry["start"] + offsets[start:stop],
                    "n_tokens": sizes[start:stop],
                    "first_id": codes.at(offsets[start:stop]).astype(np.int64),
                    "ids": token_ids,
                }
            )


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (corpus token offset), ``n_tokens``, ``first_id`` and ``ids``.

    ``ids`` is an array or, with ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    read_partition = partial(
        _read_files, uri=resolve_folder_uri(spark, f"{folder}/tokens"), packed=packed
    )
    ids_type = "binary" if packed else "array<bigint>"
    manifest_df = read_table(spark, folder, MANIFEST).repartition(
        get_shuffle_parallelism(spark), "file"
    )
    return manifest_df.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, first_id bigint, ids {ids_type}",
    )


def _lookup_token_batches(
    batches: Iterator[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        runs, start = pc.run_end_encode(batch["file"]), 0
        for file_name, stop in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            lookups, start = batch[start:stop], stop
            token_ids = DirectCodes.from_arrays(memory_map_arrays(uri, file_name)).at(
                lookups["offset"].to_numpy()
            )
            yield pa.record_batch(
                {
                    "position": lookups["position"],
                    "token_id": token_ids.astype(np.int64),
                }
            )


def lookup_tokens(
    positions_df: DataFrame, folder: str, position: str = "position"
) -> DataFrame:
    """Return ``position`` and ``token_id`` for each row's corpus position, without decoding the surrounding tokens.

    Rows with a null or out-of-range position are dropped.
    """
    spark = positions_df.sparkSession
    buckets = F.expr(
        f"sequence(start div {FILE_TOKENS}, (start + n_tokens - 1) div {FILE_TOKENS})"
    )
    manifest_df = read_table(spark, folder, MANIFEST).withColumn(
        "stretch", F.explode(buckets)
    )
    file_offsets_df = (
        positions_df.select(column(position).cast("bigint").alias("position"))
        .withColumn("stretch", F.expr(f"position div {FILE_TOKENS}"))
        .join(manifest_df, "stretch")
        .filter("position >= start AND position < start + n_tokens")
        .select(
            "file", "position", (F.col("position") - F.col("start")).alias("offset")
        )
    )
    lookup_fn = partial(
        _lookup_token_batches, uri=resolve_folder_uri(spark, f"{folder}/tokens")
    )
    return file_offsets_df.sortWithinPartitions("position").mapInArrow(
        lookup_fn, "position bigint, token_id bigint"
    )
