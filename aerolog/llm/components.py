"""Connected components of a table of links, without bringing links together in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolog.llm.store import settle


def _least_neighbour(links: DataFrame) -> DataFrame:
    """Every node with the smallest node it is linked to, itself included."""
    return links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected(links: DataFrame) -> DataFrame:
    """node and root: the smallest node reachable, for every node in ``links`` (a, b long).

    Alternates the large-star and small-star steps (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014) until the links no
    longer change. Each step reattaches links to smaller nodes through a
    grouped minimum and a join, so a node with very many links is combined in
    every task first and its join can be split. Links are written after each
    round; only their count and a checksum reach the driver.
    """
    links = links.where("a <> b").distinct()
    before = None
    while True:
        double = _both_ways(links)
        large = (double.where("b > a").join(_least_neighbour(double), "a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")))
        down = large.where("a <> b").distinct()
        least = _least_neighbour(down)
        small = (down.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
        links = settle(small.where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if now == before:
            break
        before = now
    # A stable set of links is one star per component.
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
