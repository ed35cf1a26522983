"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import Workspace


def connected_components(space: Workspace, links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has long columns ``a`` and ``b``. Returns one row (node, component) for each node
    that occurs in a link. Distributed union-find: every round hangs each node's larger neighbours
    on its smallest one, then each node and its smaller neighbours on the smallest of those, until
    nothing changes and every tree is a star. Nodes with very many links are left to Spark's skew join,
    which splits their rows over several tasks; no node list is ever held in one place.
    """
    edge = lambda df: df.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    mark = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    links = space.keep(edge(links))
    seen = mark(links)
    while seen[0]:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = space.keep(large.where("a > b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("m").alias("b")), F.struct("a", F.col("m").alias("b")))).alias("e")).select("e.*")
        links = space.keep(small.where("a > b").distinct())
        now = mark(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
