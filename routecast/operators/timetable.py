"""Timetable versions, the live timetable and the best travel per route.

An update upserts its (route, travel_id); a departure removes it; a departure
of a travel that is not live does nothing, and a later update brings a departed
travel back. Every update is a *version* valid from its own position up to the
next update or departure of the same (route, travel_id).

The best travel of a route is the live travel with the least arrival_time;
equal arrival times go to the travel_id that is smaller in byte order, which is
exactly Spark's ordering of a (arrival_time, travel_id) struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.operators.event_log import ROUTE
from routecast.operators.sequencing import coarser, next_in_group
from routecast.sources.feeds import DEPARTURE_FEED, PLANE_FEED, TRAIN_FEED, decode_sql

VERSION_COLUMNS = [
    "feed", *ROUTE, "travel_id", "travel_type", "update_id", "departure_time", "arrival_time",
    "event_ts", "partition", "offset", "ended_by", "end_feed", "end_partition", "end_offset",
    "end_event_ts",
]

LIVE_COLUMNS = [
    *ROUTE, "travel_id", "travel_type", "update_id", "departure_time", "arrival_time",
    "event_ts", "partition", "offset",
]

BEST_COLUMNS = [*ROUTE, "travel_id", "travel_type", "update_id", "departure_time", "arrival_time"]


def travel_key(prefix: str = "") -> Column:
    """The ranking struct of a version: arrival first, then travel id bytes, then its fields."""
    return F.struct(
        F.col(f"{prefix}arrival_time").alias("arrival_time"),
        F.col(f"{prefix}travel_id").alias("travel_id"),
        F.col(f"{prefix}travel_type").alias("travel_type"),
        F.col(f"{prefix}update_id").alias("update_id"),
        F.col(f"{prefix}departure_time").alias("departure_time"),
    )


def versions(log: DataFrame) -> DataFrame:
    """One row per update with the record that ends it (next update or departure of the travel).

    Adds the positions ``start_seq`` and ``end_seq`` (null while still live)
    used by the interval joins.
    """
    travel_events = log.where(F.col("travel_id").isNotNull())
    # One travel has few records, so wide blocks and a single carry level are enough.
    chained = next_in_group(
        travel_events.withColumn("__wide", coarser("block")), [*ROUTE, "travel_id"], "seq", "__wide",
        "end_seq", carry=["kind", "feed", "partition", "offset", "event_ts"], depth=0,
    )
    return chained.where(F.col("kind") == "update").select(
        "feed", *ROUTE, "travel_id", "travel_type",
        F.col("record_id").alias("update_id"), "departure_time", "arrival_time",
        "event_ts", "partition", "offset",
        F.col("end_seq_kind").alias("ended_by"), F.col("end_seq_feed").alias("end_feed"),
        F.col("end_seq_partition").alias("end_partition"),
        F.col("end_seq_offset").alias("end_offset"),
        F.col("end_seq_event_ts").alias("end_event_ts"),
        F.col("seq").alias("start_seq"), "end_seq",
    )


def live_travels(events: DataFrame, instant: Column | None = None) -> DataFrame:
    """The live timetable after ``events``, or as it stood at ``instant``.

    A travel is live when its last record is an update. One aggregate per
    (route, travel) finds that record, so the events need no numbering.
    """
    travels = events.where(F.col("travel_id").isNotNull())
    if instant is not None:
        travels = travels.where(F.col("event_ts") <= instant)
    order = [c for c in ("phase", "event_ts", "feed_rank", "partition", "offset") if c in events.columns]
    details = ["kind", "travel_type", F.col("record_id").alias("update_id"), "departure_time",
               "arrival_time", "event_ts", "partition", "offset"]
    last = travels.groupBy(*ROUTE, "travel_id").agg(
        F.max_by(F.struct(*details), F.struct(*order)).alias("last"))
    return last.where(F.col("last.kind") == "update").select(
        *ROUTE, "travel_id", *[F.col(f"last.{c}").alias(c) for c in LIVE_COLUMNS[3:]])


def best_per_route(live: DataFrame) -> DataFrame:
    """Arg-min of (arrival_time, travel_id) per route, partially aggregated before the shuffle."""
    best = live.groupBy(*ROUTE).agg(F.min(travel_key()).alias("b"))
    return best.select(*ROUTE, *[F.col("b")[c].alias(c) for c in BEST_COLUMNS[2:]])


# Reference SQL (DuckDB) of the timetable relations over the raw feed tables.
def _timetable_events_sql() -> str:
    return f"""
updates AS (
  SELECT 'train_feed' AS feed, 0 AS rank, * FROM ({decode_sql(TRAIN_FEED, envelope=False)})
  UNION ALL
  SELECT 'plane_feed' AS feed, 1 AS rank, * FROM ({decode_sql(PLANE_FEED, envelope=False)})
),
travel_events AS (
  SELECT feed, rank, 'update' AS kind, departure_location, arrival_location, travel_id, travel_type,
         update_id, departure_time, arrival_time, event_ts, "partition", "offset" FROM updates
  UNION ALL
  SELECT 'departure_feed', 3, 'departure', departure_location, arrival_location, travel_id, NULL,
         NULL, NULL, NULL, event_ts, "partition", "offset"
  FROM ({decode_sql(DEPARTURE_FEED, envelope=False)})
),
chained AS (
  SELECT *,
    lead(kind) OVER w AS ended_by, lead(feed) OVER w AS end_feed,
    lead("partition") OVER w AS end_partition, lead("offset") OVER w AS end_offset,
    lead(event_ts) OVER w AS end_event_ts
  FROM travel_events
  WINDOW w AS (PARTITION BY departure_location, arrival_location, travel_id
               ORDER BY event_ts, rank, "partition", "offset")
)"""


TIMETABLE_VERSIONS_SQL = "WITH " + _timetable_events_sql() + """
SELECT feed, departure_location, arrival_location, travel_id, travel_type, update_id,
       departure_time, arrival_time, event_ts, "partition", "offset", ended_by, end_feed,
       end_partition, end_offset, end_event_ts
FROM chained WHERE kind = 'update'
"""


LIVE_TIMETABLE_SQL = "WITH " + _timetable_events_sql() + """
SELECT departure_location, arrival_location, travel_id, travel_type, update_id, departure_time,
       arrival_time, event_ts, "partition", "offset"
FROM chained WHERE kind = 'update' AND ended_by IS NULL
"""


BEST_TRAVEL_PER_ROUTE_SQL = "WITH live AS (" + LIVE_TIMETABLE_SQL + """)
SELECT departure_location, arrival_location,
       arg_min(travel_id, (arrival_time, travel_id)) AS travel_id,
       arg_min(travel_type, (arrival_time, travel_id)) AS travel_type,
       arg_min(update_id, (arrival_time, travel_id)) AS update_id,
       arg_min(departure_time, (arrival_time, travel_id)) AS departure_time,
       min(arrival_time) AS arrival_time
FROM live GROUP BY departure_location, arrival_location
"""


# The default instant of the as-of relations: the middle of the valid timetable records' range.
_AS_OF_SQL = """
instant AS (
  SELECT min(event_ts) + (max(event_ts) - min(event_ts)) / 2 AS t FROM travel_events
),
as_of AS (
  SELECT c.* FROM chained c, instant
  WHERE c.kind = 'update' AND c.event_ts <= instant.t
    AND (c.end_event_ts IS NULL OR c.end_event_ts > instant.t)
)"""

TIMETABLE_AS_OF_SQL = "WITH " + _timetable_events_sql() + "," + _AS_OF_SQL + """
SELECT departure_location, arrival_location, travel_id, travel_type, update_id, departure_time,
       arrival_time, event_ts, "partition", "offset"
FROM as_of
"""

BEST_TRAVEL_AS_OF_SQL = "WITH " + _timetable_events_sql() + "," + _AS_OF_SQL + """
SELECT departure_location, arrival_location,
       arg_min(travel_id, (arrival_time, travel_id)) AS travel_id,
       arg_min(travel_type, (arrival_time, travel_id)) AS travel_type,
       arg_min(update_id, (arrival_time, travel_id)) AS update_id,
       arg_min(departure_time, (arrival_time, travel_id)) AS departure_time,
       min(arrival_time) AS arrival_time
FROM as_of GROUP BY departure_location, arrival_location
"""

# Stale travels with a grace period of one hour, as the registered query uses.
STALE_LIVE_TRAVELS_SQL = "WITH " + _timetable_events_sql() + "," + _AS_OF_SQL + """,
best AS (
  SELECT departure_location, arrival_location,
         arg_min(travel_id, (arrival_time, travel_id)) AS travel_id
  FROM as_of GROUP BY departure_location, arrival_location
)
SELECT a.departure_location, a.arrival_location, a.travel_id, a.travel_type, a.update_id,
       a.departure_time, a.arrival_time, a.event_ts, a."partition", a."offset",
       b.travel_id IS NOT NULL AS is_best
FROM as_of a, instant
LEFT JOIN best b ON a.departure_location = b.departure_location
  AND a.arrival_location = b.arrival_location AND a.travel_id = b.travel_id
WHERE a.departure_time IS NOT NULL AND a.departure_time + INTERVAL 1 HOUR < instant.t
"""
