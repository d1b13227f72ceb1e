"""Connections with one change for customers whose route no travel serves at the moment.

Travels of different routes are compared at one instant, so their versions are placed in the one order
that holds for all records: (event_ts, feed, partition, offset). A version is found by the stretch of
time it was current in: few nodes of a quarter of an hour, an hour, four hours and so on cover any
stretch, and a request looks up the one node of each size that holds its own time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.operators.timeline import covering_nodes
from routecast.session import materialize
from routecast.sources.feeds import FEED_RANK, FEEDS, REQUEST_FEED

CONNECTION_COLUMNS = [
    "partition", "offset", "event_ts", "id", "departure_location", "change_location", "arrival_location",
    "first_travel_id", "first_departure_time", "first_arrival_time",
    "second_travel_id", "second_departure_time", "second_arrival_time",
]

REQUEST = ["partition", "offset"]

# Small steps between the sizes keep the nodes of a version few: about ten for one that is current all day.
UNIT_SECONDS = 900
NODE_FANOUT = 4
NODE_LEVELS = 6


def _place(prefix: str, feed: Column) -> Column:
    """Where a record stands among all records of all routes."""
    rank = F.coalesce(*[F.when(feed == f, FEED_RANK[f]) for f in FEEDS])
    return F.struct(F.col(f"{prefix}event_ts").alias("event_ts"), rank.alias("rank"),
                    F.col(f"{prefix}partition").alias("partition"), F.col(f"{prefix}offset").alias("offset"))


def _unit(ts: str | Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(UNIT_SECONDS * 1_000_000)).cast("bigint")


def legs(versions: DataFrame, until: Column) -> DataFrame:
    """Timetable versions that can be part of a connection, once per node that covers them.

    ``until`` is the time of the last request; versions that never ended are current up to it.
    """
    ended = F.when(F.col("ended_by").isNotNull(), _place("end_", F.col("end_feed")))
    first, last = _unit("event_ts"), _unit(F.least(F.coalesce("end_event_ts", until), until))
    return (
        versions.where(F.col("departure_time").isNotNull() & (F.col("event_ts") <= until))
        .select(F.explode(covering_nodes(first, last, NODE_FANOUT, NODE_LEVELS)).alias("node"), F.col("departure_location").alias("from"),
                F.col("arrival_location").alias("to"), "travel_id", "departure_time", "arrival_time",
                _place("", F.col("feed")).alias("began"), ended.alias("ended"))
    )


def _with_nodes(requests: DataFrame) -> DataFrame:
    unit = _unit("event_ts")
    holders = [F.struct(F.lit(level).alias("level"), F.floor(unit / F.lit(NODE_FANOUT**level)).cast("bigint").alias("node"))
               for level in range(NODE_LEVELS)]
    return requests.withColumn("node", F.explode(F.array(*holders)))


def _current(requests: DataFrame, versions: DataFrame, start: str, end: str | None = None) -> DataFrame:
    """Requests with each version that was current when they came, from place ``start`` (to place ``end``)."""
    r, v = _with_nodes(requests).alias("r"), versions.alias("v")
    at = F.col("r.place")
    same = (F.col("r.node") == F.col("v.node")) & (F.col(f"r.{start}") == F.col("v.from"))
    if end:
        same &= F.col(f"r.{end}") == F.col("v.to")
    return r.join(v, same & (F.col("v.began") < at) & (F.col("v.ended").isNull() | (F.col("v.ended") > at)))


def best_connections(parked: DataFrame, versions: DataFrame) -> DataFrame:
    """The earliest-arriving connection of each parked request that has one (``CONNECTION_COLUMNS``).

    The first travel departs at or after the request, the second at or after the first one's arrival.
    Equal arrivals go to the smaller change location, then first, then second travel id. Only the
    earliest arrival at each change location decides which second travels can be reached, so legs are
    never paired with each other before the best change location is known.
    """
    until = parked.agg(F.max("event_ts")).first()[0]
    spans = materialize(legs(versions, F.lit(until).cast("timestamp")))
    asked = materialize(parked.select(
        *REQUEST, "event_ts", "id", "departure_location", "arrival_location", _place("", F.lit(REQUEST_FEED)).alias("place")))
    in_time = F.col("v.departure_time") >= F.col("r.event_ts")
    reached = _current(asked, spans, "departure_location").where(in_time).groupBy(
        *[F.col(f"r.{c}").alias(c) for c in asked.columns], F.col("v.to").alias("change_location")
    ).agg(F.min("v.arrival_time").alias("reached"))
    onward = _current(reached, spans, "change_location", "arrival_location").where(F.col("v.departure_time") >= F.col("r.reached"))
    best = materialize(
        onward.groupBy(*[F.col(f"r.{c}").alias(c) for c in asked.columns])
        .agg(F.min(F.struct("v.arrival_time", "r.change_location")).alias("best"))
        .select(*asked.columns, F.col("best.change_location"), F.col("best.arrival_time").alias("arrives")))

    leg = F.struct("v.travel_id", "v.departure_time", "v.arrival_time")
    firsts = _current(best, spans, "departure_location", "change_location").where(in_time).select(
        *[f"r.{c}" for c in best.columns], leg.alias("first"))
    seconds = _current(best, spans, "change_location", "arrival_location").where(
        F.col("v.arrival_time") == F.col("r.arrives")).select(*[f"r.{c}" for c in REQUEST], leg.alias("second"))
    pairs = firsts.join(seconds, REQUEST).where(F.col("second.departure_time") >= F.col("first.arrival_time"))
    chosen = pairs.groupBy(*REQUEST).agg(
        F.min_by(F.struct(*[c for c in best.columns if c not in REQUEST], "first", "second"),
                 F.struct("first.travel_id", "second.travel_id")).alias("c"))
    return chosen.select(
        *REQUEST, "c.event_ts", "c.id", "c.departure_location", "c.change_location", "c.arrival_location",
        *[F.col(f"c.{part}.{c}").alias(f"{part}_{c}") for part in ("first", "second")
          for c in ("travel_id", "departure_time", "arrival_time")]).select(*CONNECTION_COLUMNS)
