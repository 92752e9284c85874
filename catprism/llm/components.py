"""Connected components of a graph that no single task can hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from catprism.sources.tables import kept, release


def connected_components(edges: DataFrame) -> DataFrame:
    """For every node of the edges (columns a and b): id and root, the smallest node it can reach.

    Union-find over the cluster: in turn, each node hands its larger and then its
    smaller neighbours to the smallest node it knows, until every edge leads from a
    node to its root. Rounds grow with the logarithm of the longest chain, and the
    number of edges never grows. Repeated edges, loops and an empty table are fine;
    edges with a null end are left out.
    """
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    edges = kept(edges.where("a != b").select(larger, smaller).distinct(), "edges")
    state = None
    while state != (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()):
        before, around = edges, edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        edges = around.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        handed = edges.join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a != b")
        edges = kept(handed.unionByName(least.withColumnRenamed("root", "b")).distinct(), "edges")
        release(before)
    return edges.select(F.col("a").alias("id"), F.col("b").alias("root")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("root")).distinct()
    )
