"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` holds pairs of nodes ``a`` and ``b`` in any order, repeats and
    self-links included; nulls link nothing. The result has one row per node:
    ``node`` and ``component``. Stars are contracted in alternation, which
    needs a number of steps logarithmic in the length of the longest chain;
    each step takes minima by aggregation and gathers no node's neighbours.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    state = None
    while True:
        links = materialize(_small_star(_large_star(links)), "links")
        size, content = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if (size, content) == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        state = size, content


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour or itself."""
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    larger = links.select(F.col("b").alias("a"), F.col("a").alias("larger"))
    return larger.join(smallest, "a").select(F.col("larger").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and all its smaller neighbours to the smallest of them."""
    smallest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(smallest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(smallest.select("a", "low")).distinct()
