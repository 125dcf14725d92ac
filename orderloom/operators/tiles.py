"""Nearest-neighbour search over a grid of bounded-size tiles.

A tile pairs a block of queries with a block of entries. A NumPy kernel returns the tile's top-k entries
per query, so the cross join is never materialised and no task holds more than two blocks.
Rows are first assigned to *shards*, a few thousand at most, and are only compared within a shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.session import (
    checkpoint_to_shared_folder,
    create_local_df,
    cap_task_count,
)

SHARD = "shelf"
TILE_ROWS = 32_768
# Entries up to this total size, measured as JSON, are broadcast instead of tiled.
BROADCAST_BYTES = 16 << 20
# A kernel takes a block of queries and a block of entries sorted by id, and returns rows matching ``hit_schema``.
Kernel = Callable[[pa.Table, pa.Table], pa.Table]

_MIN_TILE_PAIRS = 500_000
# Tiles vary in size, so use several per core to balance the load.
_TILES_PER_CORE = 3


def hit_schema(queries: DataFrame, entries: DataFrame) -> str:
    """Return the DDL schema of a search result, preserving the input id types."""
    query_id_type = queries.schema["query_id"].dataType
    entry_id_type = entries.schema["entry_id"].dataType
    return f"query_id {query_id_type.simpleString()}, rank int, entry_id {entry_id_type.simpleString()}, distance double"


def top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    """Rank each query's hits by distance, then by entry id, and keep the first ``k``."""
    window = Window.partitionBy("query_id").orderBy("distance", "entry_id")
    return hits.withColumn("rank", F.row_number().over(window)).filter(
        F.col("rank") <= k
    )


def search_all(
    queries: DataFrame,
    entries: DataFrame,
    kernel: Kernel,
    k: int,
    broadcast_bytes: int = BROADCAST_BYTES,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` of all entries. Small entry sets are broadcast to avoid checkpointing or shuffling queries."""
    (size_bytes,) = entries.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()
    if (size_bytes or 0) > broadcast_bytes:
        sharded_dfs = (
            df.withColumn(SHARD, F.lit(0))
            for df in (checkpoint_to_shared_folder(queries), entries)
        )
        return top_k_hits(search_tiles(*sharded_dfs, kernel, tile_rows), k)

    broadcast_entries = queries.sparkSession.sparkContext.broadcast(
        entries.toArrow().sort_by("entry_id")
    )

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from kernel(pa.table(batch), broadcast_entries.value).to_batches()

    return queries.mapInArrow(search_batches, hit_schema(queries, entries))


def search_tiles(
    queries: DataFrame, entries: DataFrame, kernel: Kernel, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return the hits from every tile. ``queries`` needs ``query_id``, ``entries`` needs ``entry_id``, and both need ``SHARD``.

    Both DataFrames are read twice, first to count rows per shard. Larger shards are split into more tiles.
    """
    spark = queries.sparkSession
    tagged_df = queries.select(SHARD, F.lit(True).alias("asks")).union(
        entries.select(SHARD, F.lit(False))
    )
    shard_counts = (
        tagged_df.groupBy(SHARD)
        .agg(F.count_if("asks"), F.count_if(~F.col("asks")))
        .collect()
    )
    total_pairs = sum(
        num_queries * num_entries for _, num_queries, num_entries in shard_counts
    )
    pairs_per_tile = max(
        _MIN_TILE_PAIRS,
        total_pairs / (_TILES_PER_CORE * spark.sparkContext.defaultParallelism),
    )

    layout, num_tiles = [], 0
    for shard, num_queries, num_entries in sorted(shard_counts):
        if num_queries and num_entries:
            # Square tiles minimise row replication.
            entry_blocks = math.ceil(
                num_entries
                / min(
                    tile_rows,
                    max(math.sqrt(pairs_per_tile), pairs_per_tile / num_queries),
                )
            )
            query_blocks = math.ceil(
                num_queries
                / min(tile_rows, pairs_per_tile * entry_blocks / num_entries)
            )
            layout.append((shard, num_tiles, query_blocks, entry_blocks))
            num_tiles += query_blocks * entry_blocks
    grid = create_local_df(
        spark,
        layout,
        f"{SHARD} int, first bigint, query_blocks bigint, entry_blocks bigint",
    )
    num_tasks = cap_task_count(spark, num_tiles)

    def replicate_to_tiles(
        df: DataFrame, start: Column, step: Column, count_col: str
    ) -> DataFrame:
        tile = F.explode(
            F.sequence(start, start + step * (F.col(count_col) - 1), step)
        ).alias("tile")
        replicated_df = df.join(F.broadcast(grid), SHARD).select(*df.columns, tile)
        # Tiles are small but compute-heavy, so assign them round-robin instead of hashing or coalescing by size.
        return replicated_df.withColumn(
            "task", (F.col("tile") % num_tasks).cast("int")
        ).repartitionById(num_tasks, "task")

    def get_block_id(id_col: str, count_col: str) -> Column:
        return F.pmod(F.xxhash64(id_col), F.col(count_col))

    def search_tile(query_block: pa.Table, entry_block: pa.Table) -> pa.Table:
        return kernel(query_block, entry_block.sort_by("entry_id"))

    first_tile = F.col("first")
    grid_width = F.col("entry_blocks")
    tiled_queries = replicate_to_tiles(
        queries,
        first_tile + get_block_id("query_id", "query_blocks") * grid_width,
        F.lit(1),
        "entry_blocks",
    )
    tiled_entries = replicate_to_tiles(
        entries,
        first_tile + get_block_id("entry_id", "entry_blocks"),
        grid_width,
        "query_blocks",
    )
    cogrouped = tiled_queries.groupBy("task", "tile").cogroup(
        tiled_entries.groupBy("task", "tile")
    )
    return cogrouped.applyInArrow(search_tile, hit_schema(queries, entries))


def search_mutual_tiles(
    entries: DataFrame,
    num_entries: int,
    kernel: Callable[[pa.Table], pa.Table],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Search ``entries`` against itself and return the hits from every tile. By symmetry, only half the grid is needed.

    Each pair of blocks is compared once, as ``side`` -1 and 1 of a table sorted by id. Diagonal tiles use side 0.
    """
    spark = entries.sparkSession
    target_tiles = min(
        _TILES_PER_CORE * spark.sparkContext.defaultParallelism,
        num_entries * num_entries / (2 * _MIN_TILE_PAIRS),
    )
    num_blocks = max(
        1, math.ceil(num_entries / tile_rows), math.ceil(math.sqrt(2 * target_tiles))
    )
    num_tasks = cap_task_count(spark, num_blocks * (num_blocks + 1) // 2)
    block = F.pmod(F.xxhash64("entry_id"), num_blocks)
    other_block = F.col("other")
    tile = F.shiftright(
        F.greatest(block, other_block) * (F.greatest(block, other_block) + 1), 1
    ) + F.least(block, other_block)
    replicated_df = entries.withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    ).select(
        *entries.columns,
        F.signum(block - other_block).cast("tinyint").alias("side"),
        tile.alias("tile"),
        (tile % num_tasks).cast("int").alias("task"),
    )

    def search_tile(table: pa.Table) -> pa.Table:
        return kernel(table.sort_by("entry_id"))

    schema = hit_schema(entries.withColumnRenamed("entry_id", "query_id"), entries)
    return (
        replicated_df.repartitionById(num_tasks, "task")
        .groupBy("task", "tile")
        .applyInArrow(search_tile, schema)
    )
