"""The route timeline: the best travel just before and just after every event.

A version with positions [start, end) is live *after* event x when
start <= x < end, and live *before* x when start < x <= end (open versions
never end). The best travel around x is the least ranking struct among those
versions: an interval-stabbing minimum.

It is computed per (route, block) so that no route is handled by one task:

* versions that start or end in a block are listed once per block, and each of
  its events picks from that list by the exact position test;
* versions that never end are carried into later blocks by a running minimum;
* an ended version covers the blocks strictly between its ends. They are
  covered by few nodes of several sizes (1, 64 and 4096 blocks), each reduced to
  one minimum, and a block looks up the three nodes that hold it.

Every version therefore adds a bounded number of rows, up to routes of many
millions of records, and no join matches on the route alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.operators.event_log import ROUTE
from routecast.operators.sequencing import block_of, coarser, prior_min
from routecast.operators.timetable import travel_key

TIMELINE_COLUMNS = [
    *ROUTE, "seq", "kind", "feed", "partition", "offset", "prev_best_travel_id",
    "prev_best_arrival_time", "best_travel_id", "best_travel_type", "best_arrival_time",
]


# Blocks per node of each size that covers long spans: 1, 64 and 4096.
NODE_FANOUT = 64
NODE_LEVELS = 3


def _nodes(level: int, first: Column, last: Column) -> Column:
    """Nodes ``first`` to ``last`` of a level; none if the range is empty or null."""
    none = F.array().cast("array<struct<level: int, node: bigint>>")
    numbers = F.transform(F.sequence(first, last), lambda n: F.struct(
        F.lit(level).alias("level"), n.cast("bigint").alias("node")))
    return F.when(first <= last, numbers).otherwise(none)


def covering_nodes(first: Column, last: Column, fanout: int = NODE_FANOUT,
                   levels: int = NODE_LEVELS) -> Column:
    """Disjoint nodes that together hold exactly the blocks ``first`` to ``last``."""
    parts = []
    for level in range(levels - 1):
        up_first = F.ceil(first / F.lit(fanout))
        up_last = F.floor((last + 1) / F.lit(fanout)) - 1
        whole = up_first <= up_last
        parts.append(F.when(whole, F.concat(_nodes(level, first, up_first * fanout - 1),
                                            _nodes(level, (up_last + 1) * fanout, last)))
                     .otherwise(_nodes(level, first, last)))
        first, last = F.when(whole, up_first), F.when(whole, up_last)
    return F.concat(*parts, _nodes(levels - 1, first, last))


def _best_across_blocks(blocks: DataFrame, spans: DataFrame) -> DataFrame:
    """Per (route, block), the best version that is live during the whole block and started before it."""
    opened = spans.where(F.col("__e").isNull()).groupBy(*ROUTE, F.col("__sb").alias("block")).agg(
        F.min("__key").alias("__open"))
    carried = prior_min(
        blocks.join(opened, [*ROUTE, "block"], "left").withColumn("__wide", coarser("block")),
        ROUTE, "block", "__wide", "__open", "__open_before", depth=0)
    nodes = (
        spans.where(F.col("__eb") - F.col("__sb") >= 2)
        .select(*ROUTE, F.explode(covering_nodes(F.col("__sb") + 1, F.col("__eb") - 1)).alias("n"), "__key")
        .groupBy(*ROUTE, F.col("n.level").alias("level"), F.col("n.node").alias("node"))
        .agg(F.min("__key").alias("__key"))
    )
    holders = F.array(*[F.struct(F.lit(level).alias("level"),
                                 F.floor(F.col("block") / F.lit(NODE_FANOUT ** level)).alias("node"))
                        for level in range(NODE_LEVELS)])
    closed = (
        blocks.select(*ROUTE, "block", F.explode(holders).alias("n"))
        .select(*ROUTE, "block", "n.level", "n.node")
        .join(nodes, [*ROUTE, "level", "node"])
        .groupBy(*ROUTE, "block").agg(F.min("__key").alias("__closed"))
    )
    return carried.join(closed, [*ROUTE, "block"], "left").select(
        *ROUTE, "block", F.least("__open_before", "__closed").alias("__inner_min"))


def best_around_events(log: DataFrame, vers: DataFrame, block_size: int) -> DataFrame:
    """``log`` with ``prev_best`` and ``best`` ranking structs (null: no live travel)."""
    spans = vers.select(
        *ROUTE, F.col("start_seq").alias("__s"), F.col("end_seq").alias("__e"),
        travel_key().alias("__key"), block_of("start_seq", block_size).alias("__sb"),
        block_of("end_seq", block_size).alias("__eb"))
    inner = _best_across_blocks(log.select(*ROUTE, "block").distinct(), spans)
    edges = spans.select(
        *ROUTE, F.explode(F.array_compact(F.array_distinct(F.array("__sb", "__eb")))).alias("block"),
        F.struct(F.col("__s").alias("s"), F.col("__e").alias("e"), F.col("__key").alias("key")).alias("__edge"),
    )
    # A block has at most two edges per position, so its list is short.
    per_block = inner.join(
        edges.groupBy(*ROUTE, "block").agg(F.collect_list("__edge").alias("__edges")), [*ROUTE, "block"], "left")
    x = F.col("seq")
    # The few versions that are live before or after the event are picked first.
    near = log.join(per_block, [*ROUTE, "block"]).withColumn("__near", F.filter(
        "__edges", lambda v: (v["s"] <= x) & (v["e"].isNull() | (x <= v["e"]))))

    def least(is_live) -> Column:
        return F.least(F.array_min(F.transform(F.filter("__near", is_live), lambda v: v["key"])), "__inner_min")

    return near.select(*log.columns, least(lambda v: v["e"].isNull() | (x < v["e"])).alias("best"),
                       least(lambda v: v["s"] < x).alias("prev_best"))


def timeline_view(timeline: DataFrame) -> DataFrame:
    """The public columns of the route timeline."""
    return timeline.select(
        *ROUTE, "seq", "kind", "feed", "partition", "offset",
        F.col("prev_best.travel_id").alias("prev_best_travel_id"),
        F.col("prev_best.arrival_time").alias("prev_best_arrival_time"),
        F.col("best.travel_id").alias("best_travel_id"),
        F.col("best.travel_type").alias("best_travel_type"),
        F.col("best.arrival_time").alias("best_arrival_time"),
    )
