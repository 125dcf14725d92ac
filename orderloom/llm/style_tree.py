"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree. Layout and text repeated by a template get low importance, while
content that varies between pages gets high importance. The tree is a table with one row per node, built by
aggregation, so no task ever holds a whole site in memory. Branches are pruned once per distinct page layout.

Entropy cannot distinguish reader comments from an article, and gives no signal for a single-page host. Elements
marked up as boilerplate (``nav``, ``class="comments"``) are therefore excluded; ``main`` and ``article`` add weight.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Tuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderloom.llm.frames import (
    ROW,
    pack_passthrough_columns,
    stored,
    sanitize_text,
    with_results,
)
from orderloom.llm.html_outline import ARTICLE, FURNITURE, Outline, hash_text
from orderloom.llm.tasks import limit_arrow_batch_bytes
from orderloom.llm.urls import extract_host
from orderloom.operators.relational import prepare_skew_join_lookup

MIN_IMPORTANCE = 0.5
# Fraction of a node's importance that comes from its content and children; the rest comes from its presentation.
CONTENT_WEIGHT = 0.9
# Text weight multiplier applied per zone level, from forms to unmarked text to ``main`` to ``article``.
ZONE_WEIGHT = 2.0

_PAGES_PER_CHUNK = 256
_FEATURES_SCHEMA = """
    site bigint, layout bigint,
    nodes array<struct<
        place: int, node: bigint, parent: bigint, family: bigint, zone: int, has_title: boolean, style: bigint>>,
    blocks array<struct<node: bigint, feature: bigint, chars: bigint, link_chars: bigint>>"""
_TEXTS_SCHEMA = "layout bigint, blocks array<struct<node: bigint, text: string>>"


def _extract_features(outline: Outline) -> dict:
    """Extract a page's features for the site style tree. Duplicate texts within a node merge into one feature."""
    blocks = defaultdict(lambda: [0, 0])
    for block in outline.blocks:
        if outline.nodes[block.node].zone != FURNITURE:
            char_counts = blocks[block.node, hash_text(block.text)]
            char_counts[0] += len(block.text)
            char_counts[1] += block.link_chars
    nodes = [
        (
            position,
            node.number,
            node.parent,
            node.family,
            node.zone,
            node.has_title,
            node.style,
        )
        for position, node in enumerate(outline.nodes.values())
    ]
    features = [(*key, *char_counts) for key, char_counts in blocks.items()]
    return {
        "site": next(iter(outline.nodes)),
        "layout": outline.layout,
        "nodes": nodes,
        "blocks": features,
    }


def _texts(outline: Outline) -> dict:
    return {
        "layout": outline.layout,
        "blocks": [(block.node, block.text) for block in outline.blocks],
    }


def _map_outlines(
    pages: DataFrame,
    url: str,
    html: str,
    extract_fn: Callable[[Outline], dict],
    schema: str,
) -> Column:
    """Apply ``extract_fn`` to each page's outline. A page without a host is treated as its own site."""
    result_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(result_type)

    def parse_batches(
        batches: Iterator[Tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, site_ids in batches:
            for start in range(0, len(texts), _PAGES_PER_CHUNK):
                chunk = (
                    values[start : start + _PAGES_PER_CHUNK].to_pylist()
                    for values in (texts, site_ids)
                )
                yield pa.array(
                    [extract_fn(outline) for outline in map(Outline, *chunk)],
                    arrow_type,
                )

    limit_arrow_batch_bytes(pages.sparkSession)
    host = extract_host(sanitize_text(url))
    site_id = F.shiftrightunsigned(
        F.xxhash64(F.when(host != "", host).otherwise(sanitize_text(html))), 1
    )
    return (
        F.arrow_udf(parse_batches, result_type)
        .asNondeterministic()(sanitize_text(html), site_id)
        .alias("page")
    )


def page_features(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Materialize each page's ``site``, ``layout``, ``nodes``, and the hashes and sizes of its text ``blocks``.

    Pages are deduplicated so that a repeated article is not mistaken for a template.
    """
    features_df = pages.select(
        _map_outlines(pages, url, html, _extract_features, _FEATURES_SCHEMA)
    ).select("page.*")
    return stored(features_df.distinct(), "page-features")


def site_style_tree(features_df: DataFrame) -> DataFrame:
    """Return one row per ``node`` of each site, with ``presentation`` and ``content`` importance and ``mean_chars``.

    Entropies use the site's page count as the log base. Presentation is the entropy of the node's styles.
    Content is one minus the length-weighted entropy of its texts across pages, scaled by its fraction of non-link text.
    """
    style_counts_df = (
        features_df.select("site", F.inline("nodes"))
        .groupBy("site", "node", "style")
        .count()
    )
    style_stats_df = style_counts_df.groupBy("node").agg(
        F.max("site").alias("site"),
        F.sum("count").alias("pages"),
        (
            F.log(F.sum("count"))
            - F.sum(F.col("count") * F.log("count")) / F.sum("count")
        ).alias("style_entropy"),
    )
    char_sums = [F.sum(name).alias(name) for name in ("chars", "link_chars")]
    text_counts_df = (
        features_df.select(F.inline("blocks"))
        .groupBy("node", "feature")
        .agg(F.count("*").alias("pages"), *char_sums)
    )
    text_stats_df = text_counts_df.groupBy("node").agg(
        (F.sum(F.col("chars") * F.log("pages")) / F.sum("chars")).alias("text_entropy"),
        *char_sums,
    )
    site_stats_df = features_df.groupBy("site").agg(
        F.log(F.greatest(F.count("*"), F.lit(2))).alias("most_entropy")
    )
    content_score = (1 - F.col("text_entropy") / F.col("most_entropy")) * (
        1 - F.col("link_chars") / F.col("chars")
    )
    # Round so that floating-point summation order does not affect pruning decisions.
    return (
        style_stats_df.join(text_stats_df, "node", "left")
        .join(prepare_skew_join_lookup(site_stats_df), "site")
        .select(
            "site",
            "node",
            "pages",
            F.round(F.col("style_entropy") / F.col("most_entropy"), 9).alias(
                "presentation"
            ),
            F.round(F.coalesce(content_score, F.lit(0.0)), 9).alias("content"),
            (F.coalesce("chars", F.lit(0)) / F.col("pages")).alias("mean_chars"),
        )
    )


def select_important_nodes(nodes: Sequence[dict], min_importance: float) -> list[int]:
    """Return the ids of the nodes whose text is retained, given one layout's scored nodes in parent-first order.

    The main node is the top-scoring node of the family with the most important text. A branch is pruned if its
    composite importance is below ``min_importance`` times the main node's. Outside that family's branches, importance
    is scaled by relative text length, unless the branch contains the title. Text lengths are weighted by zone.
    """

    def compute_importance(node: dict, content: float) -> float:
        return (1 - CONTENT_WEIGHT) * node["presentation"] + CONTENT_WEIGHT * content

    def score_text(node: dict) -> float:
        return node["content"] * node["mean_chars"]

    nodes = [
        node | {"mean_chars": node["mean_chars"] * ZONE_WEIGHT ** node["zone"]}
        for node in nodes
    ]
    candidates = [
        node for node in nodes if node["zone"] != FURNITURE and node["mean_chars"]
    ]
    if not candidates:
        return []
    family_scores = Counter()
    for node in candidates:
        family_scores[node["family"]] += score_text(node)
    main = max(
        candidates,
        key=lambda node: (
            family_scores[node["family"]],
            score_text(node),
            node["mean_chars"],
            node["node"],
        ),
    )

    def is_title(node: dict) -> bool:
        return node["has_title"] and node["zone"] >= main["zone"]

    subtree_chars = defaultdict(float)
    child_score_sums = defaultdict(float)
    composite_scores = {}
    main_path, title_paths = {main["node"]}, set()
    for node in reversed(nodes):
        node_id, parent_id = node["node"], node["parent"]
        own_chars = node["mean_chars"] if node["zone"] != FURNITURE else 0.0
        subtree_chars[node_id] += own_chars
        composite_scores[node_id] = compute_importance(
            node,
            (child_score_sums[node_id] + own_chars * node["content"])
            / (subtree_chars[node_id] or 1),
        )
        subtree_chars[parent_id] += subtree_chars[node_id]
        child_score_sums[parent_id] += (
            subtree_chars[node_id] * composite_scores[node_id]
        )
        if node_id in main_path:
            main_path.add(parent_id)
        if is_title(node) or node_id in title_paths:
            title_paths |= {node_id, parent_id}

    threshold = min_importance * compute_importance(main, main["content"])
    unpruned_ids = {None}
    main_branch = set()
    selected_ids = []
    for node in nodes:
        node_id, parent_id = node["node"], node["parent"]
        is_main_article = node_id in main_path and node["zone"] == ARTICLE
        if (
            is_main_article
            or node["family"] == main["family"]
            or parent_id in main_branch
        ):
            main_branch.add(node_id)
        is_main_content = node_id in main_branch and node["zone"] >= main["zone"]
        branch_weight = (
            1.0
            if is_main_content or node_id in title_paths
            else min(1.0, subtree_chars[node_id] / main["mean_chars"])
        )
        node_weight = (
            1.0
            if is_main_content or is_title(node)
            else min(1.0, node["mean_chars"] / main["mean_chars"])
        )
        if node_id in main_path or (
            parent_id in unpruned_ids
            and branch_weight * composite_scores[node_id] >= threshold
        ):
            unpruned_ids.add(node_id)
            if (
                node["zone"] != FURNITURE
                and node_weight * compute_importance(node, node["content"]) >= threshold
            ):
                selected_ids.append(node_id)
    return selected_ids


def _prune_layouts(
    batches: Iterator[pa.RecordBatch], min_importance: float
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        selected_ids = [
            select_important_nodes(nodes.as_py(), min_importance)
            for nodes in batch["nodes"]
        ]
        yield pa.record_batch(
            {
                "layout": batch["layout"],
                "kept": pa.array(selected_ids, pa.list_(pa.int64())),
            }
        )


def extract_main_text(
    pages: DataFrame,
    min_importance: float = MIN_IMPORTANCE,
    keep: Sequence[str] = ("page_id", "url"),
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the ``keep`` columns, the main ``text`` (one line per block) and ``n_chars`` for each page.

    Character references are decoded, and whitespace within a block is collapsed to one space. Null or empty markup
    yields an empty text, and long pages are not truncated. A page without a host is scored on its own. Duplicate rows
    are preserved, and ties for the main node go to the node with more text. Result columns overwrite ``keep``
    columns of the same name, other input columns are ignored, and empty input yields empty output.
    """
    features_df = page_features(pages, url, html)
    node_cols = ["node", "parent", "family", "zone", "has_title"]
    positions_df = (
        features_df.select("layout", F.inline("nodes"))
        .groupBy("layout", *node_cols)
        .agg(F.min("place").alias("at"))
    )
    scored_node = F.struct("at", *node_cols, "presentation", "content", "mean_chars")
    layouts_df = (
        positions_df.join(stored(site_style_tree(features_df), "style-tree"), "node")
        .groupBy("layout")
        .agg(F.sort_array(F.collect_list(scored_node)).alias("nodes"))
        .mapInArrow(
            partial(_prune_layouts, min_importance=min_importance),
            "layout bigint, kept array<bigint>",
        )
    )
    outlines_df = pages.select(
        pack_passthrough_columns(keep),
        _map_outlines(pages, url, html, _texts, _TEXTS_SCHEMA),
    ).select(ROW, "page.*")
    selected_blocks = F.filter(
        "blocks", lambda block: F.array_contains("kept", block["node"])
    )
    extracted_df = outlines_df.join(
        stored(layouts_df, "pruned-layouts"), "layout", "left"
    )
    extracted_df = extracted_df.withColumn(
        "text", F.array_join(selected_blocks["text"], "\n")
    )
    return with_results(
        extracted_df.withColumn("n_chars", F.length("text").cast("bigint")),
        ("text", "n_chars"),
    )
