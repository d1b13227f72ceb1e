"""How punctual travels are: what happened against the times that were announced first.

A travel id runs on many days. Its records are cut into *trips*: a trip begins with an update of a
travel that is not live, or with one whose departure time is much later than the last known one, and
ends with the travel's departure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.operators.event_log import ROUTE
from routecast.operators.sequencing import coarser, prior_max

NEW_TRIP_SECONDS = 12 * 3600


def _micros(later: str, earlier: str) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def ended_trips(log: DataFrame) -> DataFrame:
    """One row per trip that ended: route, travel_type, departure_delay and arrival_delay in microseconds.

    ``log`` is the route event log whose departures carry their times. What came before each record is
    carried across blocks of positions, so that a travel id with very many trips needs no task of its own.
    """
    travel = [*ROUTE, "travel_id"]
    is_update = F.col("kind") == "update"
    events = log.where(F.col("travel_id").isNotNull()).withColumns({
        "__wide": coarser("block"),
        "__update": F.when(is_update, F.col("seq")),
        "__departure": F.when(F.col("kind") == "departure", F.col("seq")),
        "__timed": F.when(is_update & F.col("departure_time").isNotNull(), F.struct("seq", "departure_time")),
    })
    for value in ("update", "departure", "timed"):
        events = prior_max(events, travel, "seq", "__wide", f"__{value}", f"last_{value}", depth=1)
    departed = F.coalesce("last_departure", F.lit(0))
    live = F.coalesce(F.col("last_update") > departed, F.lit(False))
    gap = _micros("departure_time", "last_timed.departure_time") >= NEW_TRIP_SECONDS * 1_000_000
    begins = is_update & (~live | F.coalesce((F.col("last_timed.seq") > departed) & gap, F.lit(False)))
    events = events.withColumns({"live": live, "__begun": F.when(
        begins, F.struct("seq", "travel_type", "departure_time", "arrival_time"))})
    events = prior_max(events, travel, "seq", "__wide", "__begun", "trip", depth=1)
    return events.where((F.col("kind") == "departure") & F.col("live")).select(
        *ROUTE, "trip.travel_type", _micros("departure_time", "trip.departure_time").alias("departure_delay"),
        _micros("arrival_time", "trip.arrival_time").alias("arrival_delay"))


def travel_punctuality(log: DataFrame, grace_seconds: int = 300) -> DataFrame:
    """Trips per route and travel type: how many, how many left late, and their delays.

    A trip is late if it left more than ``grace_seconds`` after the time first announced. Averages are in
    seconds and, like the maximum, cover known delays; early is negative.
    """
    late = F.col("departure_delay") > grace_seconds * 1_000_000
    return ended_trips(log).groupBy(*ROUTE, "travel_type").agg(
        F.count(F.lit(1)).alias("trips"), F.count_if(late).alias("late"),
        (F.avg("departure_delay") / 1e6).alias("avg_departure_delay_s"), (F.avg("arrival_delay") / 1e6).alias("avg_arrival_delay_s"),
        F.max("departure_delay").alias("max_departure_delay_us"))
