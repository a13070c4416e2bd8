"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Component of every node that has an edge.

    ``edges`` holds two columns of one orderable type, in any direction, with
    repeats and loops allowed; rows with a null end are ignored. The result
    is ``(node, component)``, where ``component`` is the least node that can
    be reached. An empty edge table gives an empty result.

    The large-star and small-star steps alternate: each hangs the neighbours
    of a node on the least of them, which keeps the edge count from growing
    and shortens every path by a factor, so the steps needed follow the
    logarithm of the longest path. A node with very many edges is one partial
    minimum per task, and its side of the join is split by adaptive execution.
    Lineage is cut with ``checkpoint()`` in the shared checkpoint folder.
    """
    checkpoint_root(spark)
    a, b = edges.columns
    links = (edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
             .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
             .distinct().checkpoint())
    nodes = links.select(F.col("high").alias("node")).union(links.select("low"))
    before = None
    while True:
        links = _small_star(_large_star(links.where("high <> low"))).checkpoint()
        seen = _summary(links)
        if seen == before:
            break
        before = seen
    roots = links.where("high <> low").select(F.col("high").alias("node"), F.col("low").alias("root"))
    return (nodes.distinct().join(roots, "node", "left")
            .select("node", F.coalesce("root", "node").alias("component")))


def _hang(links: DataFrame, keep: Column) -> DataFrame:
    """Hang the neighbours of each node that pass ``keep`` on the least one around it."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    least = least.select("node", F.least("node", "least").alias("root"))
    return links.join(least, "node").where(keep).select(F.col("other").alias("high"), F.col("root").alias("low"))


def _large_star(links: DataFrame) -> DataFrame:
    both = (links.select(F.col("high").alias("node"), F.col("low").alias("other"))
            .union(links.select("low", "high")))
    return _hang(both, F.col("other") > F.col("node")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    down = links.where("high <> low").select(F.col("high").alias("node"), F.col("low").alias("other"))
    hung = _hang(down, F.lit(True))
    own = down.groupBy("node").agg(F.min("other").alias("low")).select(F.col("node").alias("high"), "low")
    return hung.union(own).where("high <> low").distinct()


def _summary(links: DataFrame) -> tuple:
    """Row count and an order-free checksum, to see whether a step changed anything."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)
