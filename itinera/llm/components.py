"""Distributed connected components, computed without collecting the graph to the driver.

Edges are rewired until every component is a star centered on its smallest node, using the alternating large-star and
small-star steps from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations
grows logarithmically with component size, even for long chains, and the number of edges never increases.
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from itinera.llm.documents import join_skewed_groups
from itinera.sources.storage import stage


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map every non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` must have two non-null columns of the same orderable type. Self-loops, duplicate edges and edge
    direction are ignored.
    """
    high, low = col("high"), col("low")
    edges = edges.select(
        greatest(*edges.columns).alias("high"), least(*edges.columns).alias("low")
    )
    steps = cycle([_large_star, _small_star])
    while True:
        edges = stage(edges.filter(high != low).distinct())
        symmetric_edges = edges.toDF("node", "other").union(edges.select(low, high))
        node_stats = symmetric_edges.groupBy("node").agg(
            F.min(least("node", "other")).alias("least"), count("*").alias("degree")
        )
        hubs = stage(node_stats.filter(col("degree") > 1))
        if hubs.filter(col("least") != col("node")).isEmpty():
            return edges.toDF("node", "root")
        edges = next(steps)(edges, hubs)


def find_local_roots(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, for an in-memory edge list."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _large_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined_df = join_skewed_groups(
        edges, hubs.withColumnRenamed("node", "low"), ["low"], "degree", "left"
    )
    return joined_df.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame, hubs: DataFrame) -> DataFrame:
    """Connect each node's smaller neighbours to the smallest of them."""
    joined_df = join_skewed_groups(
        edges, hubs.withColumnRenamed("node", "high"), ["high"], "degree", "left"
    )
    high = when(col("least") < col("low"), col("low")).otherwise(col("high"))
    return joined_df.select(high.alias("high"), coalesce("least", "low").alias("low"))
