"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.documents import settle


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run task-local union-find on the given edges, updating ``roots`` in place to each component's smallest node."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its component's smallest node, ``root``, given edges with ``high > low``.

    In each iteration a node takes its smallest neighbour as its parent. The edge to the parent is redirected
    to the grandparent, and every other edge to the parents of its endpoints (based on Liu and Tarjan, 2019).
    The edge count never grows, and path lengths halve in every iteration. Neighbours are only aggregated
    with ``min``, and both sides of each join are materialised, so Spark can split the edges of a skewed node.
    """
    edges = settle(edges.select("high", "low").distinct())
    while True:
        parents = settle(edges.groupBy("high").agg(F.min("low").alias("parent")))
        redirected_edges = (
            edges.join(parents, "high")
            .join(parents.toDF("low", "grandparent"), "low", "left")
            .selectExpr(
                "if(low = parent, high, parent) AS one",
                "coalesce(grandparent, low) AS other",
                "low != parent OR grandparent IS NOT NULL AS moved",
            )
        )
        # Keep self-loops for one iteration so that the convergence check sees that they changed.
        endpoints = F.greatest("one", "other").alias("high"), F.least(
            "one", "other"
        ).alias("low")
        next_edges = settle(
            redirected_edges.groupBy(*endpoints).agg(F.max("moved").alias("moved"))
        )
        if next_edges.filter("moved").isEmpty():
            return parents.toDF("node", "root")
        edges = next_edges.filter("high != low").drop("moved")
