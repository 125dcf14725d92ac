"""Mix sources to target weights using Sainte-Lague apportionment of fixed-size word blocks.

1. Allocate the word budget by weight. Each source is capped at ``max_epochs`` times its size, and any excess
   is redistributed to the other sources.
2. Split the budget into equal blocks and assign them to sources by the highest quotients ``target / (2k - 1)``.
   The same odd divisors distribute each source's blocks across shards, so every shard has the target mix.
3. Concatenate each source's documents in a seeded order, repeat them, and split them into blocks. The first blocks
   fill the quota. This is seeded sampling without replacement that truncates at most one document per source.

Steps 1 and 2 sort one row per source and scale the task count with the number of sources, so every host in a crawl
can be a source. Step 3 partitions each source into ranges of the seeded order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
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
from orderloom.operators.ordered import RANGE, range_count, with_running_aggregates
from orderloom.operators.relational import BROADCAST_ROWS, prepare_skew_join_lookup
from orderloom.session import cap_task_count

_SEATS_PER_RUN = 4096
_PARTIES_PER_TASK = 500_000


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The budget is ``budget`` times the word count, in at most ``shards * blocks_per_shard`` blocks.

    ``weights`` is either a mapping from source to weight (default 0) or a sequence that is cycled over the sources
    in code-point order, with the null source last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: float = 2.0
    shards: int = 256
    blocks_per_shard: int = 4096
    seed: int = 0

    def __post_init__(self):
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(
                *weights,
                self.budget,
                self.max_epochs,
                self.shards - 1,
                self.blocks_per_shard - 1,
            )
            < 0
        ):
            raise ValueError(
                "a recipe needs weights, shards and blocks, and no negative numbers"
            )

    def weight_of(self, source: Column, rank: Column) -> Column:
        if not isinstance(self.weights, Mapping):
            return F.lit([float(weight) for weight in self.weights])[
                (rank - 1) % len(self.weights)
            ]
        weight = F.when(F.isnull(source), float(self.weights.get(None, 0)))
        for name, value in self.weights.items():
            weight = weight.when(source == F.lit(name), float(value))
        return weight.otherwise(0.0)


def _add_cumulative_sums(
    df: DataFrame,
    num_parties: int,
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """Add a running sum (``<name>_upto``) and total (``<name>_total``) per measure. ``order_by`` must have no ties.

    ``df`` has a few rows per party. If ``num_parties`` is small enough for a single task, no shuffle is needed.
    """
    if num_parties <= _PARTIES_PER_TASK:
        frame_ends = {"upto": Window.currentRow, "total": Window.unboundedFollowing}
        sums = {
            f"{name}_{suffix}": F.sum(measure).over(
                Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, end)
            )
            for name, measure in measures.items()
            for suffix, end in frame_ends.items()
        }
        return df.coalesce(1).withColumns(sums)
    position_cols = {
        RANGE: F.spark_partition_id(),
        "_place": F.monotonically_increasing_id(),
    }
    sorted_df = stored(
        df.withColumns(dict(measures)).orderBy(*order_by).withColumns(position_cols),
        "sorted-sources",
    )
    return with_running_aggregates(sorted_df, [], "_place", list(measures)).drop(
        *position_cols, *measures
    )


def _add_allocation_levels(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Add each source's ``rank``, ``weight``, capacity (``room``) and ``level``, plus the total ``words`` in the mix.

    ``level`` is the remaining budget per unit of weight, assuming only sources with a lower capacity-to-weight
    ratio than this one are capped. The actual allocation level is the maximum across sources.
    """
    size = F.col("source_size")
    weight = F.col("weight")
    capacity = F.col("room")
    sizes = stored(sizes, "source-sizes")
    num_sources = sizes.count()
    ranked = _add_cumulative_sums(
        sizes,
        num_sources,
        [F.asc_nulls_last("source")],
        {"sources": F.lit(1), "size": size},
    )
    ranked = ranked.withColumnRenamed("sources_upto", "rank")
    eligible_size = F.when(weight > 0, size).otherwise(0)
    weighted = ranked.withColumn(
        "weight", recipe.weight_of(F.col("source"), F.col("rank"))
    )
    weighted = weighted.withColumn("room", float(recipe.max_epochs) * eligible_size)
    # Sum integers and decimals so the result does not depend on partition boundaries.
    measures = {"offered": eligible_size, "sharing": weight.cast("decimal(38, 18)")}
    cumulative = _add_cumulative_sums(
        weighted, num_sources, [F.try_divide(capacity, weight).desc(), "rank"], measures
    )
    budget = recipe.budget * F.col("size_total")
    capped_words = recipe.max_epochs * (F.col("offered_total") - F.col("offered_upto"))
    level = F.try_divide(budget - capped_words, F.col("sharing_upto").cast("double"))
    total_words = F.least(budget, recipe.max_epochs * F.col("offered_total"))
    return cumulative.select(
        "source",
        "source_size",
        "rank",
        weight,
        capacity,
        level.alias("level"),
        total_words.alias("words"),
    )


def apportion(
    parties: DataFrame,
    votes_col: str,
    seats_col: str,
    tie_break_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with the number of seats allocated to each row by the Sainte-Lague method.

    Rounding error is at most half a seat per party, so only seats near a party's exact share need to be ranked by
    quotient. The cost is independent of the seat total in ``seats_col``. ``tie_break_col`` must be unique.
    """
    total_votes, num_parties = parties.agg(F.sum(votes_col), F.count("*")).first()

    def rounded_share(margin: int) -> Column:
        share = F.try_divide(
            F.col(votes_col) * (F.col(seats_col) + margin), F.lit(total_votes or 0)
        )
        return F.greatest(F.floor(share + 0.5), F.lit(0))

    min_seats, max_seats, run_start, seat = map(
        F.col, ("_sure", "_possible", "_run", "_seat")
    )
    # A large party has about as many candidate seats as there are parties, so explode them in bounded runs.
    candidates = (
        parties.withColumns(
            {
                "_sure": rounded_share(-num_parties),
                "_possible": rounded_share(num_parties),
            }
        )
        .withColumn(
            "_run", F.explode(F.sequence(min_seats, max_seats, F.lit(_SEATS_PER_RUN)))
        )
        .repartition(
            cap_task_count(parties.sparkSession, num_parties / _PARTIES_PER_TASK),
            tie_break_col,
            run_start,
        )
        .withColumn(
            "_seat",
            F.explode(
                F.sequence(
                    run_start, F.least(run_start + _SEATS_PER_RUN - 1, max_seats)
                )
            ),
        )
    )
    # A party's first row represents all its guaranteed seats and sorts ahead of every quotient.
    seat_count = F.when(seat == min_seats, min_seats).otherwise(1)
    quotient = F.when(seat > min_seats, F.col(votes_col) / (2 * seat - 1))
    ranked = _add_cumulative_sums(
        candidates,
        num_parties,
        [quotient.desc_nulls_first(), tie_break_col, seat],
        {"_claim": seat_count},
    )
    allocated_seats = F.when(
        F.col("_claim_upto") <= F.col(seats_col), seat_count
    ).otherwise(0)
    return ranked.groupBy(*parties.columns).agg(
        F.sum(allocated_seats).alias(output_col)
    )


def compute_source_quotas(sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return the ``target`` word count, quota of ``blocks`` and ``block_words`` per ``source`` and ``source_size``."""
    sources = stored(_add_allocation_levels(sizes, recipe), "source-levels")
    level, total_words = (
        value or 0.0
        for value in sources.agg(F.max("level"), F.round(F.max("words"), 6)).first()
    )
    block_words = max(
        math.ceil(total_words / (recipe.shards * recipe.blocks_per_shard)), 1
    )
    targets = sources.select(
        "source",
        "source_size",
        "rank",
        F.least("room", F.col("weight") * level).alias("target"),
        F.lit(block_words).cast("bigint").alias("block_words"),
        F.lit(math.floor(total_words / block_words + 0.5))
        .cast("bigint")
        .alias("seats"),
    )
    return apportion(targets, "target", "seats", "rank", "blocks").drop("rank", "seats")


def compute_shard_quotas(quotas: DataFrame, shards: int) -> DataFrame:
    """Return the ``first_block`` and number of ``blocks`` allocated to each ``source`` and ``shard``."""

    def count_blocks_before(shard_expr: str) -> Column:
        return F.expr(f"(2 * blocks * ({shard_expr}) + {shards - 1}) div {2 * shards}")

    source_shards = quotas.withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1)))
    )
    blocks = count_blocks_before("shard + 1") - count_blocks_before("shard")
    return source_shards.select(
        "source",
        "shard",
        count_blocks_before("shard").alias("first_block"),
        blocks.alias("blocks"),
    )


def _assign_cells(
    docs: DataFrame, seed: int, keep: Sequence[str], doc_id: str, source: str, text: str
) -> DataFrame:
    """Compute each row's word count (``size``), seeded sort key (``place``) and ``cell`` (source and key range)."""
    # Rows are ordered by hash, so the number of ranges only affects load balancing.
    range_bits = math.ceil(math.log2(range_count(docs)))
    df = docs.select(
        pack_passthrough_columns(keep),
        column(source).cast("string").alias("source"),
        F.xxhash64(F.lit(seed), column(doc_id), sanitize_text(text)).alias("place"),
        F.regexp_count(sanitize_text(text), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size"),
        sanitize_text(text).rlike(WORD_PATTERN).alias("has_words"),
    )
    # Wrapping the source in a struct makes the join key null-safe.
    cell = F.struct("source", F.shiftright("place", 64 - range_bits).alias("range"))
    return df.withColumn("cell", cell).drop("source")


def _compute_cell_offsets(df: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return each ``cell`` with its ``words``, offset within the source (``earlier``) and source word ``quota``."""
    cells = stored(
        df.groupBy("cell").agg(F.sum("size").alias("words")), "source-ranges"
    )
    quotas = compute_source_quotas(
        cells.groupBy("cell.source").agg(F.sum("words").alias("source_size")), recipe
    )
    offset = F.sum("words").over(
        Window.partitionBy("cell.source").orderBy("cell.range")
    ) - F.col("words")
    cell_offsets = cells.withColumn("earlier", offset)
    cell_offsets = cell_offsets.join(
        prepare_skew_join_lookup(quotas),
        F.col("cell.source").eqNullSafe(F.col("source")),
    )
    quota = F.least(
        F.col("blocks") * F.col("block_words"),
        F.floor(recipe.max_epochs * F.col("source_size")),
    )
    return stored(cell_offsets.withColumn("quota", quota), "range-starts")


def _add_row_offsets(df: DataFrame, cell_offsets: DataFrame) -> DataFrame:
    """Add each row's source quota, word ``offset`` and sampled word count (``taken``). Cells must be complete."""
    cell_window = (
        Window.partitionBy("cell")
        .orderBy("place", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = df.withColumn(
        "inside", F.sum("size").over(cell_window) - F.col("size")
    )
    with_offsets = with_offsets.join(cell_offsets, "cell").withColumn(
        "offset", F.expr("earlier + inside")
    )
    sampled_words = F.expr(
        "quota div source_size * size + least(size, greatest(0, quota % source_size - offset))"
    )
    return with_offsets.withColumn(
        "taken", F.when(F.col("size") > 0, sampled_words).otherwise(0)
    )


def _assign_shard(epoch: Column, shards: int) -> Column:
    """Return the shard assigned to the block in which a document copy starts."""
    block = F.call_function(
        "div", epoch * F.col("source_size") + F.col("offset"), F.col("block_words")
    )
    return F.call_function("div", (2 * block + 1) * shards, 2 * F.col("blocks"))


def _assign_copy_shards(shards: int) -> Column:
    """Return an array with the shard of each sampled copy of a document."""
    epochs = F.sequence(F.lit(0), F.expr("(taken - 1) div size"))
    return F.when(
        F.col("taken") > 0,
        F.transform(epochs, lambda epoch: _assign_shard(epoch, shards)),
    ).otherwise(F.array())


def _explode_copies(plan_df: DataFrame, shards: int) -> DataFrame:
    """Return one row, with ``epoch`` and ``shard``, per copy that has at least half of its words sampled."""
    copies = plan_df.select(
        "*", F.posexplode(_assign_copy_shards(shards)).alias("epoch", "shard")
    )
    return copies.filter("2 * (taken - epoch * size) >= size")


def _explode_copies_min_shuffle(
    df: DataFrame, cell_offsets: DataFrame, shards: int
) -> DataFrame:
    """Return the same rows as ``_explode_copies``, shuffling only the boundary cell where each source's quota ends.

    Rows in later cells are emitted once per full epoch and rows in earlier cells once more, regardless of order.
    If there are too many sources to broadcast, all rows are shuffled by cell, which also splits skewed sources.
    """
    remaining_quota = F.try_mod("quota", "source_size") - F.col("earlier")
    boundary_cells = cell_offsets.filter(
        (remaining_quota >= 0) & (remaining_quota < F.col("words"))
    )
    if boundary_cells.count() > BROADCAST_ROWS:
        return _explode_copies(_add_row_offsets(df, cell_offsets), shards)
    cutoffs = boundary_cells.select(
        F.col("cell").alias("cut"), F.expr("quota div source_size").alias("epochs")
    )
    joined = df.filter("has_words").join(
        F.broadcast(cutoffs), F.expr("cell.source <=> cut.source")
    )
    repeats = F.expr("array_repeat(0, int(epochs) + int(cell.range < cut.range))")
    non_boundary_copies = joined.filter("cell.range != cut.range").select(
        ROW, F.explode(repeats)
    )
    boundary_rows = _add_row_offsets(
        joined.filter("cell.range = cut.range"), boundary_cells
    )
    return non_boundary_copies.select(ROW).unionByName(
        _explode_copies(boundary_rows, shards).select(ROW)
    )


def plan_mix(
    docs: DataFrame,
    recipe: MixConfig,
    keep: Sequence[str] = ("doc_id",),
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return each row's sampling plan: the ``keep`` columns, word count (``size``), ``source_size``, source
    ``target``, sampled words including repeats (``taken``), ``source``, and the ``shards`` assigned to its copies.

    Null or empty texts have size 0 and are never sampled; long texts are counted in full. Null is treated as its own
    source. IDs only seed the ordering, so they may be null or duplicated; duplicate rows are separate documents.
    Quotient ties are broken by source in code-point order. The result is deterministic for a given input and seed.
    Output columns overwrite ``keep`` columns of the same name. Empty input produces empty output.
    """
    df = _assign_cells(docs, recipe.seed, keep, doc_id, source, text)
    plan_df = _add_row_offsets(df, _compute_cell_offsets(df, recipe)).withColumn(
        "shards", _assign_copy_shards(recipe.shards)
    )
    return with_results(
        plan_df, ("size", "source_size", "target", "taken", "source", "shards")
    )


def mix_sources(
    docs: DataFrame,
    recipe: MixConfig,
    with_shards: bool = False,
    doc_id: str = "doc_id",
    source: str = "source",
    text: str = "text",
) -> DataFrame:
    """Return one full row per copy sampled by ``plan_mix``. ``with_shards`` adds or replaces ``epoch`` and ``shard``.

    The copy truncated by a source's last block is included if at least half of it is sampled. Assigning shards needs
    every row's offset within its source, which requires a full shuffle; otherwise very few rows are shuffled.
    """
    df = _assign_cells(docs, recipe.seed, docs.columns, doc_id, source, text)
    cell_offsets = _compute_cell_offsets(df, recipe)
    if with_shards:
        return with_results(
            _explode_copies(_add_row_offsets(df, cell_offsets), recipe.shards),
            ("epoch", "shard"),
        )
    return with_results(
        _explode_copies_min_shuffle(df, cell_offsets, recipe.shards), ()
    )
