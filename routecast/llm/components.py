"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node it is connected to, for every node on an edge (a, b).

    Alternates two steps until nothing changes: every node links its larger, then its smaller
    neighbours to the smallest node it knows. Only minima are gathered per node, so hubs are cheap.
    """
    links = stage(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        large = both.join(lowest, "a").filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        large = large.unionByName(links.filter("a = b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        links = stage(small.select("e.*").filter("a > b").distinct(), "links")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    nodes = edges.select(F.explode(F.array("a", "b")).alias("a")).distinct()
    return nodes.join(links, "a", "left").select(F.col("a").alias("node"), F.coalesce("b", "a").alias("component"))
