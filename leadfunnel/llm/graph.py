"""Connected components of a link table, without bringing links to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadfunnel.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """node and component (the smallest node it reaches) for every node of links (a, b).

    Each round points the larger neighbours of every node, then its smaller ones, at the
    smallest neighbour. A few rounds turn every component into a star; each is written to the
    shared folder, so a lost executor costs no more than a round.
    """
    edges = staged(oriented(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))), "links")
    before = None
    while (state := fingerprint(edges)) != before:
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = oriented(large.unionByName(lowest.select("a", F.col("low").alias("b"))))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = staged(oriented(small.unionByName(lowest.select("a", F.col("low").alias("b")))), "links")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def oriented(edges: DataFrame) -> DataFrame:
    return edges.filter("a > b").distinct()


def fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
