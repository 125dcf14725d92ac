"""Filter URLs against allowlists and blocklists of any size, using a memory-mapped sorted array of digests.

An index is a folder with ``digests/*.idx`` and the ``manifest`` table. Each file covers one range of the rules'
64-bit XXH64 digests and stores them sorted, with each rule's full string and verdict. Tasks memory-map the
files, so workers on the same machine share one copy and the input pages need no shuffle or join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.text import ascii_lower
from orderloom.llm.array_files import (
    resolve_folder_uri,
    memory_map_arrays,
    write_arrays,
)
from orderloom.llm.frames import (
    pack_passthrough_columns,
    stored,
    sanitize_text,
    with_results,
)
from orderloom.llm.tasks import (
    WorkerCachedValue,
    limit_arrow_batch_bytes,
    sizes_to_offsets,
    expand_ranges,
    to_struct_array,
)
from orderloom.llm.urls import extract_host, extract_path
from orderloom.operators.relational import with_columns_evaluated_once
from orderloom.sources import files
from orderloom.sources.tables import read_table, table_path

ALLOW, BLOCK = "allow", "block"
MANIFEST = "manifest"
FILE_RULES = 1 << 21

_MANIFEST_SCHEMA = "file string, first_digest bigint, digest_bits bigint, host_labels bigint, path_lengths array<bigint>"


def _digest(rule: Column, bits: int) -> Column:
    return F.shiftright(F.xxhash64(rule), 64 - bits)


def _write_file(
    batches: Iterator[pa.RecordBatch], uri: str, digest_bits: int
) -> Iterator[pa.RecordBatch]:
    """Write one sorted partition of rules and yield its manifest entry, which records the URL parts that can match."""
    if batches := list(batches):
        rules = pa.Table.from_batches(batches)
        strings = pa.concat_arrays(rules["rule"].cast(pa.large_string()).chunks)
        offsets = sizes_to_offsets(pc.binary_length(strings).to_numpy())
        arrays = {
            "digests": rules["digest"].to_numpy(),
            "blocks": rules["blocks"].cast(pa.uint8()).to_numpy(),
            "offsets": offsets,
            "strings": np.frombuffer(strings.buffers()[2], np.uint8)[: offsets[-1]],
        }
        manifest_entry = {
            "file": write_arrays(uri, "rules", "idx", arrays),
            "first_digest": int(arrays["digests"][0]),
            "digest_bits": digest_bits,
            "host_labels": pc.max(rules["host_labels"]).as_py(),
            "path_lengths": rules["path_length"].unique().to_pylist(),
        }
        yield pa.RecordBatch.from_pylist([manifest_entry])


def build_url_index(
    rules_df: DataFrame,
    folder: str,
    file_rules: int = FILE_RULES,
    digest_bits: int = 64,
) -> None:
    """Build an index in a new folder from rules with the columns ``host``, ``path`` and ``verdict`` (allow or block).

    A null or empty path covers the whole host. Rules without a host are ignored. If a rule has both verdicts,
    block takes precedence. Any other verdict, or a path that does not start with ``/``, raises ``ValueError``.
    Fewer ``digest_bits`` cause more collisions but never change a result.
    """
    spark = rules_df.sparkSession
    manifest_path = table_path(folder, MANIFEST)
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds an index")
    host = ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    verdict = sanitize_text("verdict")
    rules_df = rules_df.filter(host != "")
    is_valid = (
        verdict.isin(ALLOW, BLOCK)
        & ~host.contains("/")
        & ((path == "") | path.startswith("/"))
    )
    if (
        invalid_rule := rules_df.filter(~is_valid)
        .select("host", "path", "verdict")
        .first()
    ):
        raise ValueError(f"not a valid rule: {tuple(invalid_rule)}")
    deduplicated_df = rules_df.groupBy(F.concat(host, path).alias("rule")).agg(
        F.max(verdict == BLOCK).alias("blocks"),
        F.max(F.regexp_count(host, F.lit(r"\.")) + 1).alias("host_labels"),
        F.max(F.length(path)).alias("path_length"),
    )
    deduplicated_df = stored(
        deduplicated_df.withColumn("digest", _digest(F.col("rule"), digest_bits)),
        "url-rules",
    )
    partitioned_df = deduplicated_df.repartitionByRange(
        max(1, math.ceil(deduplicated_df.count() / file_rules)), "digest"
    )
    write_partition = partial(
        _write_file,
        uri=resolve_folder_uri(spark, f"{folder}/digests"),
        digest_bits=digest_bits,
    )
    partitioned_df.sortWithinPartitions("digest").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    ).write.parquet(manifest_path)


class DigestIndex:
    """The memory-mapped files of an index, ordered by first digest."""

    def __init__(
        self, uri: str, file_names: Sequence[str], first_digests: Sequence[int]
    ):
        self._files = [memory_map_arrays(uri, name) for name in file_names]
        self._first_digests = np.array(first_digests, np.int64)

    def look_up(self, strings: pa.Array, digests: np.ndarray) -> np.ndarray:
        """Return a verdict per string: 1 for a block rule, 0 for an allow rule, -1 if it is not in the index."""
        verdicts = np.full(len(digests), -1, np.int8)
        # Sorting the probes groups them into one contiguous run per file, so each file is accessed in order.
        order = np.argsort(digests)
        runs = np.split(order, np.searchsorted(digests[order], self._first_digests))[1:]
        for arrays, query_indices in zip(self._files, runs):
            starts, stops = (
                np.searchsorted(arrays["digests"], digests[query_indices], side)
                for side in ("left", "right")
            )
            probes, entries = expand_ranges(starts, stops - starts)
            buffers = (pa.py_buffer(arrays[name]) for name in ("offsets", "strings"))
            indexed_rules = pa.LargeStringArray.from_buffers(
                len(arrays["digests"]), *buffers
            )
            is_match = pc.equal(
                indexed_rules.take(entries), strings.take(query_indices[probes])
            ).to_numpy(zero_copy_only=False)
            verdicts[query_indices[probes[is_match]]] = arrays["blocks"][
                entries[is_match]
            ]
        return verdicts

    def longest_rules(self, candidates: pa.ListArray) -> pa.StructArray:
        """Return the longest indexed rule in each list of ``(rule, digest)``. Ties go to the last candidate."""
        flattened = candidates.flatten()
        row_indices = pc.list_parent_indices(candidates).to_numpy()
        verdicts = self.look_up(
            flattened.field("rule"), flattened.field("digest").to_numpy()
        )
        match_indices = np.flatnonzero(verdicts >= 0)
        lengths = (
            pc.utf8_length(flattened.field("rule").take(match_indices))
            .to_numpy()
            .astype(np.int64)
        )
        best_scores = np.full(len(candidates), -1)
        np.maximum.at(
            best_scores,
            row_indices[match_indices],
            lengths * len(flattened) + match_indices,
        )
        best_indices = pa.array(
            best_scores % max(len(flattened), 1), mask=best_scores < 0
        )
        return to_struct_array(
            rule=flattened.field("rule").take(best_indices),
            blocks=pa.array(verdicts == 1).take(best_indices),
        )


def _candidate_rules(manifest: Sequence) -> Column:
    """Build candidate rules by combining each ``host`` suffix, shortest first, with each ``path`` prefix."""
    host, path = F.col("host"), F.col("path")
    max_labels = max((entry.host_labels for entry in manifest), default=1)
    known_lengths = sorted(
        {length for entry in manifest for length in entry.path_lengths}
    ) or [0]
    bits = manifest[0].digest_bits if manifest else 64
    label_counts = F.sequence(
        F.lit(1), F.least(F.regexp_count(host, F.lit(r"\.")) + 1, F.lit(max_labels))
    )
    host_suffixes = F.transform(
        label_counts,
        lambda count: F.call_function("substring_index", host, F.lit("."), -count),
    )
    prefix_lengths = F.filter(
        F.lit(known_lengths), lambda length: length <= F.length(path)
    )
    rules = F.transform(
        host_suffixes,
        lambda suffix: F.transform(
            prefix_lengths, lambda length: F.concat(suffix, F.left(path, length))
        ),
    )
    return F.transform(
        F.flatten(rules),
        lambda rule: F.struct(rule.alias("rule"), _digest(rule, bits).alias("digest")),
    )


def classify_urls(
    pages_df: DataFrame,
    folder: str,
    default: str = ALLOW,
    keep: Sequence[str] = ("page_id",),
    url: str = "url",
) -> DataFrame:
    """Return the ``keep`` columns, ``host``, ``path``, the matched ``rule`` (or null) and the ``verdict`` for each row.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest rule wins, with
    ties going to the longer host. Unmatched URLs get the ``default`` verdict. A URL that is null, empty or
    missing ``://`` has an empty host and path and no rule; long URLs are not truncated. Duplicate rows get identical
    results. Result columns overwrite ``keep`` columns of the same name. Empty input yields empty output.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default must be {ALLOW} or {BLOCK}")
    spark = pages_df.sparkSession
    manifest = sorted(
        read_table(spark, folder, MANIFEST).collect(),
        key=lambda entry: entry.first_digest,
    )
    file_names = [entry.file for entry in manifest]
    first_digests = [entry.first_digest for entry in manifest]
    index = WorkerCachedValue(
        spark,
        partial(
            DigestIndex,
            resolve_folder_uri(spark, f"{folder}/digests"),
            file_names,
            first_digests,
        ),
    )

    def match_rules(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(index.get().longest_rules, batches)

    limit_arrow_batch_bytes(spark)
    longest_match_udf = F.arrow_udf(
        match_rules, "rule string, blocks boolean"
    ).asNondeterministic()
    url_parts_df = pages_df.select(
        pack_passthrough_columns(keep),
        extract_host(sanitize_text(url)).alias("host"),
        extract_path(sanitize_text(url)).alias("path"),
    )
    url_parts_df = with_columns_evaluated_once(
        url_parts_df, {"candidates": _candidate_rules(manifest)}
    )
    is_blocked = F.col("found.blocks")
    classified_df = url_parts_df.withColumn(
        "found", longest_match_udf("candidates")
    ).withColumns(
        {
            "rule": F.col("found.rule"),
            "verdict": F.when(is_blocked, BLOCK)
            .when(~is_blocked, ALLOW)
            .otherwise(default),
        }
    )
    return with_results(classified_df, ("host", "path", "rule", "verdict"))
