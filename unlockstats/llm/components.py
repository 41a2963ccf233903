"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from unlockstats.session import shared_dir


def checkpointed(frame: DataFrame) -> DataFrame:
    """Store the frame in the shared checkpoint folder, so that lost executors cost no earlier work."""
    context = frame.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(frame.sparkSession))
    return frame.checkpoint()


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's larger neighbours, or the node and its smaller ones, to the least node around it."""
    if larger:
        edges = edges.union(edges.select("b", "a"))
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = edges.join(least, "a")
    found = tied.where("b > a").select("b", "m") if larger else tied.select("b", "m").union(least.select("a", "m"))
    return found.toDF("a", "b").where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The least node that each node of ``edges`` (two columns of ids) can reach: ``node``, ``component``.

    Edges are replaced by edges to ever smaller nodes until each component is a
    star around its least node.  The rounds grow with the logarithm of the
    number of nodes; each works on aggregates and joins of narrow rows.  Loops
    and repeated edges are ignored; nodes without another neighbour are left out.
    """
    first, second = edges.columns
    edges = edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b").distinct()
    edges, before = checkpointed(edges), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        edges = checkpointed(_star(_star(edges, larger=True), larger=False))
