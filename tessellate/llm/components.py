"""Connected components of a graph whose edges never leave the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessellate.llm.storage import save


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: (node, component), for nodes with an edge to a smaller one.

    ``edges`` has columns a and b.  Rounds of rewiring (each node's larger neighbours,
    then its smaller ones, to its smallest neighbour) end when every component is a star
    around its smallest node; their number grows with the logarithm of a component's size.
    A node that is absent from the result is the smallest of its component.
    """
    links = save(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                 .where("node > to").distinct(), "components")
    while not _is_stars(links):
        both = links.union(links.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("m")).select("node", F.least("node", "m").alias("m"))
        large = (both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("m").alias("to"))
                 .distinct())
        least = large.groupBy("node").agg(F.min("to").alias("m"))
        small = large.join(least, "node").select(F.col("to").alias("node"), F.col("m").alias("to"))
        links = save(small.where("node > to").union(least).distinct(), "components")
    return links.select("node", F.col("to").alias("component"))


def _is_stars(links: DataFrame) -> bool:
    """Every node points to one node, which points nowhere."""
    ends = links.select("node", F.lit(1).alias("out"), F.lit(0).alias("into")).union(links.select("to", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return not nodes.where("out > 1 or out = 1 and into = 1").count()
