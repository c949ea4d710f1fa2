"""Connected components of a large set of links, by alternating star steps."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelworks.sources.storage import Workspace


def _least_neighbour(links: DataFrame) -> DataFrame:
    """For every first node of a link, the least node among itself and its partners.

    A minimum is combined before the shuffle, so a node with very many links is no hot spot.
    """
    return links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))


def components(links: DataFrame, space: Workspace) -> DataFrame:
    """Label every linked node with the least node it can reach.

    ``links`` has long columns a and b; direction, repeats and self-links do not
    matter. Returns node, component for each node of at least one link to
    another node. Each step points nodes at their least neighbour, first towards
    larger nodes and then towards smaller ones; the steps end when every node
    points straight at its component's least node, after a number of steps
    that grows with the logarithm of the longest chain.
    """
    links = space.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links-0")
    state = None
    for step in count(1):
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_least_neighbour(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = large.join(_least_neighbour(large), "a")
        moved = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", F.col("least").alias("b")))
        links = space.store(moved.where("a <> b").distinct(), f"links-{step}")
        space.drop(f"links-{step - 1}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
