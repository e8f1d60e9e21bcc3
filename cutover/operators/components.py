"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cutover.sources.scratch import join_aggregate, stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, columns ``a`` and ``b``; the component is its least node.

    Alternates two steps that each move links to smaller nodes: every node's greater
    neighbours are linked to its least neighbour, then its smaller ones are. The number of
    links never grows, and rounds grow with the logarithm of the graph's size. Each
    round is written to the shared folder. Self-links and NULLs are ignored.
    """
    links = stored(links.select("a", "b").filter("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        greater = join_aggregate(both, "a", least=F.least("a", F.min("b"))).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        down = greater.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b")
        smaller = join_aggregate(down, "a", least=F.min("b"))
        links = stored(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smaller.select("a", F.col("least").alias("b")))
            .filter("a <> b")
            .distinct(),
            "links",
        )
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
