"""One ordered event log per route.

A route is the exact (departure_location, arrival_location) pair. Within a
route, records apply in the order (event_ts, feed, partition, offset) with the
feeds ranked train < plane < request < departure, so a request sees the
timetable updates of the same instant. ``seq`` is the 1-based position in that
order and ``block`` groups ``block_size`` consecutive positions; every later
per-route step is partitioned on (route, block), so a busy route spreads over
many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.operators.sequencing import block_of, positions, time_bucket
from routecast.sources.feeds import (
    DEPARTURE_FEED, FEED_RANK, PLANE_FEED, REQUEST_FEED, TRAIN_FEED, decode_sql,
)

ROUTE = ["departure_location", "arrival_location"]

# Width of the time slices used to number a route's events. A slice of a busy
# route must fit one task; a minute keeps that true far beyond test scale.
DEFAULT_BUCKET_SECONDS = 60

# Positions per block for the per-route joins. Interval joins compare the rows
# of one block with the intervals that start or end in it, so the block
# bounds that work; longer intervals are pre-aggregated per block.
DEFAULT_BLOCK_SIZE = 64

LOG_COLUMNS = [
    *ROUTE, "kind", "feed", "feed_rank", "partition", "offset", "event_ts",
    "record_id", "travel_id", "travel_type", "departure_time", "arrival_time",
]


def _rank(feed: str):
    return F.lit(FEED_RANK[feed]).cast("int").alias("feed_rank")


def _requests(requests: DataFrame, others: tuple[str, ...]) -> DataFrame:
    return requests.select(
        *ROUTE, F.lit("request").alias("kind"), F.lit(REQUEST_FEED).alias("feed"),
        _rank(REQUEST_FEED), "partition", "offset", "event_ts",
        F.col("id").alias("record_id"), F.lit(None).cast("string").alias("travel_id"),
        F.lit(None).cast("string").alias("travel_type"),
        F.lit(None).cast("timestamp").alias("departure_time"),
        F.lit(None).cast("timestamp").alias("arrival_time"), *others,
    )


def _updates(updates: DataFrame, feed: str, others: tuple[str, ...]) -> DataFrame:
    return updates.select(
        *ROUTE, F.lit("update").alias("kind"), F.lit(feed).alias("feed"), _rank(feed),
        "partition", "offset", "event_ts", F.col("update_id").alias("record_id"),
        "travel_id", "travel_type", "departure_time", "arrival_time", *others,
    )


def _departures(departures: DataFrame, with_times: bool, others: tuple[str, ...]) -> DataFrame:
    actual, expected = ("effective_departure_time", "expected_arrival_time") if with_times else (None, None)
    time = lambda name: F.col(name) if name else F.lit(None).cast("timestamp")
    return departures.select(
        *ROUTE, F.lit("departure").alias("kind"), F.lit(DEPARTURE_FEED).alias("feed"),
        _rank(DEPARTURE_FEED), "partition", "offset", "event_ts",
        F.col("id").alias("record_id"), "travel_id",
        F.lit(None).cast("string").alias("travel_type"),
        time(actual).alias("departure_time"), time(expected).alias("arrival_time"), *others,
    )


def unordered_events(typed: dict[str, DataFrame], departure_times: bool = False, others: tuple[str, ...] = ()) -> DataFrame:
    """The valid records of the feeds present in ``typed``, in the shared event shape plus the columns ``others``.

    With ``departure_times``, departures carry when the travel left and is expected to arrive.
    """
    parts = []
    if REQUEST_FEED in typed:
        parts.append(_requests(typed[REQUEST_FEED], others))
    for feed in (TRAIN_FEED, PLANE_FEED):
        if feed in typed:
            parts.append(_updates(typed[feed], feed, others))
    if DEPARTURE_FEED in typed:
        parts.append(_departures(typed[DEPARTURE_FEED], departure_times, others))
    return reduce(DataFrame.unionByName, parts)


def route_event_log(
    typed: dict[str, DataFrame],
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Every valid record with its route position ``seq`` and ``block``."""
    return order_events(unordered_events(typed), bucket_seconds, block_size)


# Time buckets per phase: phases are far enough apart that no bucket index of
# one phase reaches the next (epoch microseconds / bucket width stay far below).
_PHASE_STRIDE = 1 << 48


def order_events(
    events: DataFrame,
    bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
    block_size: int = DEFAULT_BLOCK_SIZE,
) -> DataFrame:
    """Number events per route in rule order.

    An optional integer ``phase`` column orders first: state carried over
    from earlier slices (low phases) is applied before new records, whatever
    their timestamps.
    """
    order = ["event_ts", "feed_rank", "partition", "offset"]
    bucket = time_bucket("event_ts", bucket_seconds)
    if "phase" in events.columns:
        order = ["phase", *order]
        bucket = F.col("phase").cast("bigint") * F.lit(_PHASE_STRIDE) + bucket
    ordered = positions(events.withColumn("__tb", bucket), ROUTE, "__tb", order, out="seq")
    return ordered.drop("__tb").withColumn("block", block_of("seq", block_size))


def _log_part_sql(feed: str) -> str:
    kind = {REQUEST_FEED: "request", DEPARTURE_FEED: "departure"}.get(feed, "update")
    record = "update_id" if kind == "update" else "id"
    travel = "NULL" if feed == REQUEST_FEED else "travel_id"
    return (f"SELECT departure_location, arrival_location, '{kind}' AS kind, '{feed}' AS feed,"
            f" {FEED_RANK[feed]} AS rank, \"partition\", \"offset\", event_ts, {record} AS record_id,"
            f" {travel} AS travel_id FROM ({decode_sql(feed, envelope=False)})")


# Reference SQL (DuckDB) of the route event log over the raw feed tables.
ROUTE_EVENT_LOG_SQL = (
    "SELECT departure_location, arrival_location,"
    " row_number() OVER (PARTITION BY departure_location, arrival_location"
    " ORDER BY event_ts, rank, \"partition\", \"offset\") AS seq,"
    " kind, feed, \"partition\", \"offset\", event_ts, record_id, travel_id FROM ("
    + " UNION ALL ".join(_log_part_sql(f) for f in (TRAIN_FEED, PLANE_FEED, REQUEST_FEED, DEPARTURE_FEED))
    + ")"
)
