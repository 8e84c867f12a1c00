"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carewatch.session import shared_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every linked node.

    ``links`` has two columns ``a`` and ``b`` of one type. Two steps alternate
    until nothing changes: every node hands its larger neighbours to its
    smallest neighbour, then its smaller ones. Links turn into stars around
    the smallest node of each component, in a number of steps that grows with
    the logarithm of the longest path. Minima are combined before the shuffle,
    and a hub is joined, never grouped, so Spark can split it.

    Every step is checkpointed in the shared folder. Null ends are ignored.
    """
    shared_dir(links.sparkSession)
    links = (links.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    state = _state(links)
    while state[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _hand_over(both, "b > a")
        links = _hand_over(links, "true").checkpoint()
        state, before = _state(links), state
        if state == before:
            break
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())


def _hand_over(links: DataFrame, moved: str) -> DataFrame:
    """Tie every node's neighbours that satisfy ``moved`` to its smallest neighbour."""
    nearest = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    handed = (links.join(nearest, "a").where(moved)
              .select(F.col("b").alias("a"), F.col("least").alias("b")))
    own = nearest.select("a", F.col("least").alias("b"))
    return handed.unionByName(own).where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    """Number of links and an order-free digest of them."""
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
