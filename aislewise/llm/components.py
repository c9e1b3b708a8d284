"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """For links (``a``, ``b``) between integer nodes, return (``node``,
    ``component``) for every node that has a link, where ``component`` is the
    smallest node reachable from it.

    Alternates the large-star and small-star steps: each node hands the
    smallest neighbour it knows to its larger, then to its smaller
    neighbours, until every component is a star around its smallest node.  A
    node's links are reduced to a minimum before they are shuffled, so a node
    with very many links is no hot key.  Null ends and links from a node to
    itself are ignored; no links give an empty result.
    """
    edges = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct())
    before = None
    while True:
        seen = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("h")).first()
        if seen == before or seen.n == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = seen
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a")
                 .select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b").distinct())
        nearest = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = saved(large.join(nearest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                      .union(nearest).distinct())
