"""Connected components by distributed union-find.

Every round joins each node to the smallest node in its neighbourhood, first
among its larger neighbours and then among its smaller ones. Edges only ever
move towards smaller nodes, so their number does not grow and the tree below
each smallest node flattens within a few rounds. Minima combine before they are
shuffled, so a node with very many neighbours never meets them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from shelfwise.llm.storage import stash



def _join_smallest(edges: DataFrame, forward: bool) -> DataFrame:
    """One half round over edges (a > b): hang nodes under their smallest relative."""
    if forward:  # each node's larger neighbours go to the smallest of its neighbourhood
        around = edges.select(F.col("a").alias("n"), F.col("b").alias("m")).union(edges.select(F.col("b").alias("n"), F.col("a").alias("m")))
        least = around.groupBy("n").agg(F.least(F.min("m"), F.first("n")).alias("least"))
        moved = around.filter(F.col("m") > F.col("n")).join(least, "n").select(F.col("m").alias("a"), F.col("least").alias("b"))
    else:  # each node's smaller neighbours, and the node itself, go to the smallest of them
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))
    return moved.filter(F.col("a") != F.col("b")).distinct()


def connected_components(links: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Smallest node of each linked node's component.

    ``links`` has ``a`` and ``b`` of one ordered type; loops, repeats and nulls do no
    harm. Returns ``node`` and ``component`` for every node with a link to another,
    the component's smallest node included. Fails if it has not settled after
    ``max_rounds``, which grow with the logarithm of the longest chain.
    """
    edges = stash(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    state = None
    for _ in range(max_rounds):
        digest = edges.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if digest == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
        state = digest
        edges = stash(_join_smallest(_join_smallest(edges, True), False), "edges")
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")
