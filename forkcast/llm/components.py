"""Connected components of an edge list by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.tables import stored


def _stars(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with a < b becomes (smallest neighbour of b, b), plus that neighbour's link to a."""
    least = edges.groupBy("b").agg(F.min("a").alias("m"))
    linked = edges.join(least, "b")
    return (linked.select(F.explode(F.array(
        F.struct(F.col("m").alias("a"), F.col("b")),
        F.struct(F.least("m", "a").alias("a"), F.greatest("m", "a").alias("b")))).alias("e"))
        .select("e.a", "e.b").where("a < b").distinct())


def _hubs(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node moves to the smallest node around it."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m"))
    return edges.join(least, "a").select(F.least("a", "m").alias("a"), "b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (columns a, b of one orderable type).

    ``component`` is the smallest node reachable.  Edges in either direction,
    repeats and loops are fine; rows with a NULL end are ignored.  The work of
    a round is linear in the edges, and each round is written to the shared folder.
    """
    current = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                     .where("a < b").distinct())
    while True:
        # Done when every node hangs on one smaller node that hangs on none.
        if current.groupBy("b").count().where("count > 1").isEmpty() and \
                current.join(current.select(F.col("b").alias("a")), "a", "left_semi").isEmpty():
            break
        current = stored(_stars(_hubs(current)))
    return current.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
        current.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct())
