"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.sources.tables import new_run_dir


def _stored(edges: DataFrame) -> DataFrame:
    path = new_run_dir(edges.sparkSession, "edges")
    edges.write.parquet(path)
    return edges.sparkSession.read.schema(edges.schema).parquet(path)


def _hung_to_lowest(edges: DataFrame, smaller_only: bool) -> DataFrame:
    """Every node's neighbours joined to the lowest of them instead of to the node.

    With ``smaller_only`` the node and its smaller neighbours are moved, else
    the larger neighbours are.  Neither step splits or merges components.
    """
    if smaller_only:
        around = edges
        lowest = around.groupBy("a").agg(F.min("b").alias("low"))
        moved = around.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
    else:
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        moved = around.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (the smallest node it reaches) for every node on an edge.

    ``edges`` has columns a and b of one ordered type; NULL ends are ignored.
    Each round hangs neighbours to ever lower nodes, so a chain shortens by
    a constant factor per round and long ones need few rounds.
    """
    known = edges.filter("a is not null and b is not null")
    nodes = _stored(known.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    current = _stored(known.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    # done when every node hangs directly, and only, on one that hangs on nothing
    while True:
        hung = current.groupBy("a").agg(F.count(F.lit(1)).alias("n"))
        if hung.filter("n > 1").isEmpty() and current.join(hung.select(F.col("a").alias("b")), "b", "left_semi").isEmpty():
            break
        current = _stored(_hung_to_lowest(_hung_to_lowest(current, False), True))
    return nodes.join(current.withColumnRenamed("a", "node"), "node", "left").select(
        "node", F.coalesce("b", "node").alias("component")
    )
