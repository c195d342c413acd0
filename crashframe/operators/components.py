"""Connected components of a graph held as an edge table.

Each round runs two steps over the edges. The large-star step links every
larger neighbour of a node to the smallest node the node knows; the small-star
step does the same for the smaller neighbours. Both keep the components and
pull every node towards its component's smallest one, so even a long chain
settles in a number of rounds that grows with the logarithm of its length.

The smallest neighbour is a map-side combined minimum and it meets the edges
in an equi-join, so a node with very many neighbours is never gathered in one
task. Each round's edges are checkpointed to the shared folder, which keeps
the plan short and survives lost executors.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashframe.session import checkpoint_root


def _towards_smallest(links: DataFrame) -> DataFrame:
    """(a, b, low) with ``low`` the smallest of a and all of its b."""
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    return links.join(low, "a").select("a", "b", F.least("a", "low").alias("low"))


def connected_components(edges: DataFrame, on_round: Callable[[int], None] | None = None) -> DataFrame:
    """(node, component) for every node with an edge to another node.

    ``edges`` has two columns of one orderable type; direction, repeats, self
    links and nulls don't matter. ``component`` is the smallest node reachable.
    ``on_round`` is called with the number of each round that ran.
    """
    checkpoint_root(edges.sparkSession)
    one, two = edges.columns
    current = (
        edges.where(F.col(one) != F.col(two))
        .select(F.greatest(one, two).alias("a"), F.least(one, two).alias("b"))
        .distinct().checkpoint(eager=True)
    )
    seen, number = None, 0
    while True:
        state = current.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            return _labels(current)
        seen, number = state, number + 1
        if on_round:
            on_round(number)
        both = current.union(current.select("b", "a"))
        large = _towards_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = _towards_smallest(large)
        current = (
            small.select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(small.select("a", "low"))
            .where("a != b").distinct().checkpoint(eager=True)
        )


def _labels(stars: DataFrame) -> DataFrame:
    roots = stars.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
