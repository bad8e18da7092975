"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); a component is named by its smallest node.

    Alternates two steps that keep components intact: first every node sends
    its larger neighbours to its smallest one, then its smaller neighbours, so
    that each component shrinks to a star in a logarithmic number of rounds.
    Each round is stored, which cuts the lineage; nodes with very many links
    are minima and joins, never one group in memory.  Joins go by sorting, as
    the links grow with the corpus and no process should hold them all.
    """
    a, b = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = stored(links.where(F.col("a") != F.col("b")).select(a, b).distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            break
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        links = (both.join(least.hint("merge"), "a").where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        links = stored(links.distinct(), "links")
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        moved = (links.join(least.hint("merge"), "a").where(F.col("b") != F.col("m"))
                 .select(F.col("b").alias("a"), F.col("m").alias("b")))
        links = stored(moved.union(least).distinct(), "links")
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select("b", "b").distinct())
