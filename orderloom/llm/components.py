"""Connected components, computed in memory within a task or distributed over an edge DataFrame."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import stored


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's sets (union-find). Both ``roots`` and the result map each item to the smallest in its set."""
    while True:
        left, right = roots[left], roots[right]
        roots_differ = left != right
        if not roots_differ.any():
            return roots
        left = left[roots_differ]
        right = right[roots_differ]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the ``bigint`` columns ``left`` and ``right``.

    Each component is labeled with one of its node IDs. Each iteration contracts every node into its neighbor with
    the smallest hash, which shrinks any graph, even a chain, by a constant fraction. The neighbor is chosen by
    aggregation, so the edges of a high-degree node are combined map-side before the shuffle.
    """
    return _contract(stored(edges_df, "links"), 0)


def _contract(edges_df: DataFrame, iteration: int) -> DataFrame:
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(iteration), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in edges_df.columns
    ]
    candidates_df = edges_df.select(
        F.explode(F.array("left", "right")).alias("node"),
        F.least(*ranked_endpoints).alias("offer"),
    )
    labels_df = stored(
        candidates_df.groupBy("node").agg(F.min("offer")["node"].alias("component")),
        "merged-nodes",
    )
    for endpoint in ("left", "right"):
        edges_df = (
            edges_df.join(labels_df.toDF(endpoint, "moved"), endpoint)
            .withColumn(endpoint, F.col("moved"))
            .drop("moved")
        )
    cross_edges_df = edges_df.filter("left != right").select(
        F.least("left", "right"), F.greatest("left", "right")
    )
    remaining_edges_df = stored(
        cross_edges_df.toDF("left", "right").distinct(), "links"
    )
    if remaining_edges_df.isEmpty():
        return labels_df
    parent_labels_df = _contract(remaining_edges_df, iteration + 1).toDF(
        "component", "above"
    )
    components_df = labels_df.join(parent_labels_df, "component", "left").select(
        "node", F.coalesce("above", "component").alias("component")
    )
    return stored(components_df, "components")
