"""Named queries over a folder of landed feeds.

Each function takes a session and the folder holding the four landed feed
tables (``request_feed``, ``train_feed``, ``plane_feed``, ``departure_feed``)
and returns a DataFrame with the columns the query promises. Queries that only
need the timetable read only the three timetable feeds.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from routecast.functions.text import canonical_station
from routecast.operators import punctuality, reports
from routecast.operators.alerts import ALERT_COLUMNS
from routecast.operators.connections import best_connections
from routecast.operators.digests import DIGEST_COLUMNS, daily_digests
from routecast.operators.event_log import ROUTE, order_events, unordered_events
from routecast.operators.timeline import timeline_view
from routecast.operators.timetable import (
    LIVE_COLUMNS, VERSION_COLUMNS, best_per_route, live_travels,
)
from routecast.plans.replay import Replay, route_filter
from routecast.session import materialize, new_run_folder, prepare
from routecast.sources import feeds as fd

TIMETABLE_FEEDS = (fd.TRAIN_FEED, fd.PLANE_FEED, fd.DEPARTURE_FEED)


def _replay(spark: SparkSession, base: str, feeds=fd.FEEDS) -> Replay:
    prepare(spark)
    return Replay({f: fd.read_raw(spark, base, f) for f in feeds})


def _raws(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    prepare(spark)
    return fd.read_all_raw(spark, base)


def midpoint_instant(replay: Replay) -> dt.datetime:
    """The middle of the valid records' event_ts range: the default instant of as-of reports."""
    row = replay.unordered.agg(F.min("event_ts").alias("lo"), F.max("event_ts").alias("hi")).first()
    return row["lo"] + (row["hi"] - row["lo"]) / 2


# -- ingest ------------------------------------------------------------------------------------
def _decode(feed: str):
    def query(spark: SparkSession, base: str) -> DataFrame:
        return fd.decode(fd.read_raw(prepare(spark), base, feed), feed)
    query.__name__ = f"decode_{feed}"
    query.__doc__ = f"Valid distinct records of {feed} as typed rows with their envelope."
    return query


decode_request_feed = _decode(fd.REQUEST_FEED)
decode_train_feed = _decode(fd.TRAIN_FEED)
decode_plane_feed = _decode(fd.PLANE_FEED)
decode_departure_feed = _decode(fd.DEPARTURE_FEED)


def unify_timetables(spark: SparkSession, base: str) -> DataFrame:
    raws = _raws(spark, base)
    return reduce(DataFrame.unionByName, [
        fd.decode(raws[f], f).select(*ROUTE, "travel_id", "travel_type", "update_id",
                                      "departure_time", "arrival_time", "event_ts", "partition",
                                      "offset")
        for f in (fd.TRAIN_FEED, fd.PLANE_FEED)])


def travel_id_route_mismatch(spark: SparkSession, base: str) -> DataFrame:
    return reports.travel_id_route_mismatch(_replay(spark, base, TIMETABLE_FEEDS).typed)


def repeated_request_ids(spark: SparkSession, base: str) -> DataFrame:
    return reports.repeated_request_ids(_replay(spark, base, (fd.REQUEST_FEED,)).typed[fd.REQUEST_FEED])


def replayed_updates(spark: SparkSession, base: str) -> DataFrame:
    return reports.replayed_updates(_replay(spark, base, (fd.TRAIN_FEED, fd.PLANE_FEED)).typed)


def location_spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    return reports.location_spelling_variants(_replay(spark, base).typed)


def unserved_routes(spark: SparkSession, base: str) -> DataFrame:
    return reports.unserved_routes(_replay(spark, base, (fd.REQUEST_FEED, fd.TRAIN_FEED, fd.PLANE_FEED)).typed)


def dead_letter_counts(spark: SparkSession, base: str) -> DataFrame:
    return reports.dead_letter_counts(fd.quarantine(_raws(spark, base)))


# -- ordering and timetable --------------------------------------------------------------------
def route_event_log(spark: SparkSession, base: str) -> DataFrame:
    log = _replay(spark, base).log
    return log.select(*ROUTE, "seq", "kind", "feed", "partition", "offset", "event_ts",
                      "record_id", "travel_id")


def timetable_versions(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base, TIMETABLE_FEEDS).versions.select(*VERSION_COLUMNS)


def live_timetable(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base, TIMETABLE_FEEDS).live


def best_travel_per_route(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base, TIMETABLE_FEEDS).best


def timetable_as_of(spark: SparkSession, base: str, instant: dt.datetime | None = None) -> DataFrame:
    replay = _replay(spark, base, TIMETABLE_FEEDS)
    instant = instant or midpoint_instant(replay)
    return live_travels(replay.unordered, F.lit(instant).cast("timestamp"))


def best_travel_as_of(spark: SparkSession, base: str, instant: dt.datetime | None = None) -> DataFrame:
    replay = _replay(spark, base, TIMETABLE_FEEDS)
    instant = instant or midpoint_instant(replay)
    return best_per_route(live_travels(replay.unordered, F.lit(instant).cast("timestamp")))


def stale_live_travels(spark: SparkSession, base: str, instant: dt.datetime | None = None,
                       grace_seconds: int = 3600) -> DataFrame:
    replay = _replay(spark, base, TIMETABLE_FEEDS)
    instant = F.lit(instant or midpoint_instant(replay)).cast("timestamp")
    live = live_travels(replay.unordered, instant)
    return reports.stale_live_travels(live, best_per_route(live), instant, grace_seconds).select(
        *LIVE_COLUMNS, "is_best")


def retiming_deltas(spark: SparkSession, base: str) -> DataFrame:
    return reports.retiming_deltas(_replay(spark, base, TIMETABLE_FEEDS).versions)


def route_timeline(spark: SparkSession, base: str) -> DataFrame:
    return timeline_view(_replay(spark, base).timeline)


def best_travel_changes(spark: SparkSession, base: str) -> DataFrame:
    return reports.best_travel_changes(timeline_view(_replay(spark, base).timeline))


def _kind(kind: str):
    def query(spark: SparkSession, base: str) -> DataFrame:
        return _replay(spark, base).alerts_of_kind(kind)
    query.__name__ = f"{kind}_alerts"
    query.__doc__ = f"The {kind} alerts of the replay."
    return query


immediate_alerts = _kind("immediate")
release_alerts = _kind("release")
replan_alerts = _kind("replan")
departure_alerts = _kind("departure")


def travel_change_alerts(spark: SparkSession, base: str) -> DataFrame:
    return reports.travel_change_alerts(_replay(spark, base).alerts_internal)


def parked_requests(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base).rules.parked().select("id", *ROUTE, "event_ts", "partition", "offset")


def active_assignments(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base).rules.active()


def waiting_requests(spark: SparkSession, base: str) -> DataFrame:
    return _replay(spark, base).rules.waiting()


def request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return reports.request_outcomes(_replay(spark, base).rules)


def request_wait_times(spark: SparkSession, base: str) -> DataFrame:
    return reports.request_wait_times(_replay(spark, base).rules.wait_chains())


def wait_time_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return reports.wait_time_quantiles(request_wait_times(spark, base))


def update_fanout(spark: SparkSession, base: str) -> DataFrame:
    return reports.update_fanout(_replay(spark, base).rules.per_event())


def alert_counts_by_kind(spark: SparkSession, base: str) -> DataFrame:
    return reports.alert_counts_by_kind(_replay(spark, base).rules.per_event())


def departure_effects(spark: SparkSession, base: str) -> DataFrame:
    replay = _replay(spark, base)
    return reports.departure_effects(replay.rules.per_event(), replay.versions)


def route_load(spark: SparkSession, base: str) -> DataFrame:
    return reports.route_load(_replay(spark, base).rules.per_event())


def offer_connections(spark: SparkSession, base: str) -> DataFrame:
    """The best connection with one change for every request that found no direct travel."""
    replay = _replay(spark, base)
    return best_connections(materialize(replay.rules.parked().withColumnRenamed("record_id", "id")), replay.versions)


def travel_punctuality(spark: SparkSession, base: str, grace_seconds: int = 300) -> DataFrame:
    """Delays of departed travels per route against the times announced first."""
    typed = _replay(spark, base, TIMETABLE_FEEDS).typed
    log = materialize(order_events(materialize(unordered_events(typed, departure_times=True))))
    return punctuality.travel_punctuality(log, grace_seconds)


def _customer_requests(spark: SparkSession, base: str) -> DataFrame:
    """The landed requests of signed-in customers, each record once."""
    schema = T.StructType([*fd.RAW_SCHEMA.fields, T.StructField("customer_id", T.LongType())])
    return fd.distinct_records(spark.read.schema(schema).parquet(fd.feed_path(base, fd.CUSTOMER_REQUEST_FEED)))


def busiest_routes(replay: Replay, n: int) -> list[tuple[str, str]]:
    """The ``n`` routes with the most valid records (a repair usually targets busy routes)."""
    rows = replay.unordered.groupBy(*ROUTE).count().orderBy(F.desc("count"), *ROUTE).limit(n).collect()
    return [(r[0], r[1]) for r in rows]


# Reference SQL (DuckDB) of the default repair: the two busiest routes (most valid records, ties
# by route bytes) and one route without records.
def _selected_routes_sql() -> str:
    from routecast.operators.alerts import _COLS, _REPLAY

    return _REPLAY + f""",
busiest AS (
  SELECT departure_location, arrival_location FROM log
  GROUP BY departure_location, arrival_location
  ORDER BY count(*) DESC, departure_location, arrival_location LIMIT 2
)
SELECT {_COLS} FROM alerts
WHERE (departure_location, arrival_location) IN (SELECT (departure_location, arrival_location) FROM busiest)
   OR (departure_location = 'NOSUCH' AND arrival_location = 'ROUTE')"""


REPLAY_SELECTED_ROUTES_SQL = _selected_routes_sql()
