"""Connected components of a distributed link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecheck.llm.tables import remove, stored


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node among it and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them; ``a`` is above ``b`` in every link."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    moved = links.join(smallest, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(smallest.select("a", F.col("least").alias("b"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` (its smallest reachable node) for all linked nodes but the smallest.

    ``links`` has the columns ``a`` and ``b``; links with a null end or from a node to
    itself are ignored.  Large-star and small-star steps alternate until nothing
    changes; each round is one pair of aggregations and joins over the links, and is
    written to a shared folder.
    """
    known = F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    links = stored(links.where(known).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, last = state, links
        links = stored(_small_star(_large_star(last)), "links")
        remove(last)
