"""Connected components of an edge table, by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import stored


def _both_ways(edges: DataFrame) -> DataFrame:
    pair = F.explode(F.array(F.struct(F.col("a").alias("u"), F.col("b").alias("v")),
                             F.struct(F.col("b").alias("u"), F.col("a").alias("v"))))
    return edges.select(pair.alias("e")).select("e.u", "e.v")


def _star(ways: DataFrame, keep_larger: bool) -> DataFrame:
    """Hang neighbours on each node's least neighbour: the larger ones, or the smaller and the node."""
    if not keep_larger:
        ways = ways.where("v < u")
    least = ways.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = ways.join(least, "u")
    if keep_larger:
        hung = joined.where("v > u").select(F.col("m").alias("a"), F.col("v").alias("b"))
    else:
        hung = joined.select(F.col("m").alias("a"), F.col("v").alias("b")).unionByName(
            least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return hung.where("a < b").distinct()


def component_labels(edges: DataFrame, job: str) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b with a < b).

    ``component`` is the least node reachable. Each round hangs every node
    nearer to its component's least node, so the rounds grow with the logarithm
    of the longest path; they end when the edges no longer change. Only a count
    and a checksum of the edges reach the driver.
    """
    def state(table: DataFrame) -> tuple:
        return tuple(table.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current = stored(edges, job)
    before = state(current)
    while before[0]:
        large = _star(_both_ways(current), keep_larger=True)
        current = stored(_star(_both_ways(large), keep_larger=False), job)
        after = state(current)
        if after == before:
            break
        before = after
    return current.select(F.col("b").alias("node"), F.col("a").alias("component"))
