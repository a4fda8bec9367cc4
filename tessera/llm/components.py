"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (columns a, b); a component is named by its smallest node.

    In each round every node moves to the one that comes first among its neighbours and
    itself, and its links move with it.  The order is drawn anew for each round, so on
    average a fixed share of the nodes disappears whatever the shape of the graph, and the number
    of rounds grows with the logarithm of its size.  No node's neighbours are ever gathered
    in one place.  Links with a null end are left out.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    labels = stored(links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("root", F.col("node")), "labels")
    drawn = 0
    while links.take(1):
        drawn += 1
        rank = lambda node: F.xxhash64(node, F.lit(drawn))
        hop = stored(_moves(links, rank), "moves")
        # where a node moved to, another may have moved on from: two hops at once shorten chains
        moves = stored(hop.join(hop.select(F.col("a").alias("to"), F.col("to").alias("further")), "to").select("a", "further"), "moves")
        labels = stored(labels.join(moves.withColumnRenamed("a", "root"), "root", "left").select("node", F.coalesce("further", "root").alias("root")), "labels")
        ends = links.join(moves, "a").select(F.col("further").alias("x"), "b").join(moves.withColumnRenamed("a", "b").withColumnRenamed("further", "y"), "b")
        links = stored(ends.where("x <> y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(), "links")
    names = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(names, "root").select("node", "component")


def _moves(links: DataFrame, rank) -> DataFrame:
    """(a, to): for each node the one of lowest rank among its neighbours and itself."""
    both = links.union(links.select("b", "a"))
    first = both.groupBy("a").agg(F.min_by("b", rank(F.col("b"))).alias("b"))
    return first.select("a", F.when(rank(F.col("a")) < rank(F.col("b")), F.col("a")).otherwise(F.col("b")).alias("to"))
