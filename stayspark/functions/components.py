"""Connected components of an edge table by alternating star contractions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROUNDS = 60


def connected_components(edges: DataFrame, save: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b), root being the smallest node reachable.

    Each round points every node's neighbours at the smallest one (first the
    larger neighbours, then the smaller), until all edges lead to a root. Only
    minima are aggregated, so no neighbour list is ever gathered and a node
    with very many links costs one row per map task. The number of rounds
    grows with the logarithm of the longest chain.

    ``save`` writes a table under a name and returns it read back; it cuts the
    lineage after each round. NULL nodes and links of a node to itself are ignored.
    """
    links = save(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links_0")
    before = None
    for turn in range(1, MAX_ROUNDS + 1):
        state = links.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if state["n"] == 0 or state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        links = save(_small_star(_large_star(links)), f"links_{turn}")
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour (itself included)."""
    low = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    # The larger neighbours of a node are the links that end in it; a node without smaller ones is its own minimum.
    return links.join(low, F.col("b") == F.col("node"), "left").select("a", F.coalesce("low", "b").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    low = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    down = links.join(low, F.col("a") == F.col("node")).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    own = low.select(F.col("node").alias("a"), F.col("low").alias("b"))
    return down.unionByName(own).distinct()
