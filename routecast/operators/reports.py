"""Reports over the replay: per request, per update, per departure, per route and per day.

All are aggregates and equi-joins on unique keys of the relations built by
the batch replay, so each is partially aggregated before its shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routecast.functions.text import canonical_station
from routecast.operators.alerts import ALERT_COLUMNS, DEPARTED, AlertRules
from routecast.operators.event_log import ROUTE
from routecast.sources.feeds import (
    DEPARTURE_FEED, FEEDS, PLANE_FEED, REQUEST_FEED, TRAIN_FEED, decode_sql,
)


def request_outcomes(rules: AlertRules) -> DataFrame:
    """One row per (route, id): how it ended, its alert count and final travel.

    A request that departed and then waits again counts as departed: its latest alert says so.
    """
    firsts = rules.requests.groupBy(*ROUTE, "id").agg(F.min("event_ts").alias("first_request_ts"))
    wait = rules.waiting().select(*ROUTE, "id", F.lit(True).alias("__waiting"))
    rows = (firsts.join(rules.per_request(), [*ROUTE, "id"], "left")
            .join(wait, [*ROUTE, "id"], "left"))
    outcome = (F.when(F.col("last.reason") == DEPARTED, F.lit("departed"))
               .when(F.col("last").isNotNull(), F.lit("active"))
               .when(F.col("__waiting"), F.lit("waiting")))
    return rows.select(
        *ROUTE, "id", outcome.alias("outcome"),
        F.coalesce(F.col("alerts"), F.lit(0)).cast("bigint").alias("alerts"),
        F.col("last.travel_id").alias("final_travel_id"), "first_request_ts")


def request_wait_times(chains: DataFrame) -> DataFrame:
    """Each release with the start of the wait it ended (a released wait chain is one release)."""
    rows = chains.where(F.col("first_update").isNotNull()).select(
        *ROUTE, "id", F.col("first_update.event_ts").alias("released_at"), "waiting_since")
    return rows.select(
        *ROUTE, "id", "released_at", "waiting_since",
        F.greatest(F.unix_micros("released_at") - F.unix_micros("waiting_since"), F.lit(0))
        .alias("wait_us"))


def wait_time_quantiles(waits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of wait_us per UTC release day (percentile sketch per group)."""
    q = F.percentile_approx("wait_us", [0.5, 0.9, 0.99], accuracy)
    per_day = waits.groupBy(F.to_date("released_at").alias("release_day")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return per_day.select("release_day", "n", F.col("__q")[0].alias("p50_us"),
                          F.col("__q")[1].alias("p90_us"), F.col("__q")[2].alias("p99_us"))


def update_fanout(events: DataFrame) -> DataFrame:
    """Per valid update record: replan, release and travel-changing replan alerts it caused."""
    return events.where(F.col("kind") == "update").select(
        "feed", "partition", "offset", *ROUTE, "travel_id", "replan", "release", "changed")


def alert_counts_by_kind(events: DataFrame) -> DataFrame:
    """Daily alert volume and distinct routes per alert kind."""
    kinds = ("immediate", "release", "replan", "departure")
    per_route = events.groupBy(F.to_date("event_ts").alias("day"), *ROUTE).agg(
        *[F.sum(k).alias(k) for k in kinds])
    counts = per_route.select("day", F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), F.col(k).alias("alerts")) for k in kinds])).alias("c"))
    return counts.where(F.col("c.alerts") > 0).groupBy("day", F.col("c.kind").alias("kind")).agg(
        F.sum("c.alerts").alias("alerts"), F.count(F.lit(1)).alias("routes"))


def dead_letter_counts(dead: DataFrame) -> DataFrame:
    return dead.groupBy("feed", "error", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("records"))


def stale_live_travels(live: DataFrame, best: DataFrame, instant, grace_seconds: int) -> DataFrame:
    """Live travels at ``instant`` whose departure time plus the grace period has passed."""
    stale = live.where(F.col("departure_time").isNotNull()
                       & ((F.col("departure_time") + F.make_dt_interval(
                           F.lit(0), F.lit(0), F.lit(0), F.lit(int(grace_seconds)))) < instant))
    marks = best.select(*ROUTE, "travel_id", F.lit(True).alias("__best"))
    return stale.join(marks, [*ROUTE, "travel_id"], "left").withColumn(
        "is_best", F.coalesce(F.col("__best"), F.lit(False))).drop("__best")


def departure_effects(events: DataFrame, vers: DataFrame) -> DataFrame:
    """What each valid departure did: closing (sent alerts), removed a live travel, or unknown."""
    ended = vers.where(F.col("ended_by") == "departure").select(
        *ROUTE, F.col("end_partition").alias("partition"), F.col("end_offset").alias("offset"),
        F.lit(True).alias("__ends"))
    rows = events.where(F.col("kind") == "departure").join(ended, [*ROUTE, "partition", "offset"], "left")
    alerts = F.col("departure")
    effect = (F.when(alerts > 0, F.lit("closing"))
              .when(F.col("__ends"), F.lit("removed")).otherwise(F.lit("unknown")))
    return rows.select("partition", "offset", "event_ts", *ROUTE, "travel_id",
                       effect.alias("effect"), alerts.alias("alerts"))


def travel_id_route_mismatch(typed: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for feed in (TRAIN_FEED, PLANE_FEED, DEPARTURE_FEED):
        df = typed[feed]
        prefix = F.concat(F.col("departure_location"), F.lit("#"), F.col("arrival_location"), F.lit("#"))
        bad = ~F.startswith(F.col("travel_id"), prefix)
        parts.append(df.where(bad).select(F.lit(feed).alias("feed"), "partition", "offset",
                                          "travel_id", *ROUTE))
    return reduce(DataFrame.unionByName, parts)


def repeated_request_ids(requests: DataFrame) -> DataFrame:
    grouped = requests.groupBy(*ROUTE, "id").agg(
        F.count(F.lit(1)).alias("records"), F.min("event_ts").alias("first_ts"),
        F.max("event_ts").alias("last_ts"))
    return grouped.where(F.col("records") >= 2)


def replayed_updates(typed: dict[str, DataFrame]) -> DataFrame:
    parts = []
    content = F.struct(*ROUTE, "travel_id", "departure_time", "arrival_time")
    for feed in (TRAIN_FEED, PLANE_FEED):
        df = typed[feed].where(F.col("update_id").isNotNull())
        g = df.groupBy("update_id").agg(
            F.count(F.lit(1)).alias("records"), F.count_distinct(content).alias("__n"))
        parts.append(g.where(F.col("records") >= 2).select(
            F.lit(feed).alias("feed"), "update_id", "records",
            (F.col("__n") == 1).alias("same_content")))
    return reduce(DataFrame.unionByName, parts)


def location_spelling_variants(typed: dict[str, DataFrame]) -> DataFrame:
    """Exact spellings of stations whose canonical form (NFC, trimmed, upper) has several."""
    uses = []
    for feed in FEEDS:
        df = typed[feed]
        uses.append(df.select(F.lit(feed).alias("feed"), "partition", "offset",
                              F.explode(F.array_distinct(F.array(*ROUTE))).alias("spelling")))
    spellings = reduce(DataFrame.unionByName, uses).groupBy("spelling").agg(
        F.count(F.lit(1)).alias("records"))
    spellings = spellings.withColumn("canonical", canonical_station(F.col("spelling")))
    multi = spellings.groupBy("canonical").agg(F.count(F.lit(1)).alias("__n")).where("__n >= 2")
    return spellings.join(multi, "canonical").select("canonical", "spelling", "records")


def route_load(events: DataFrame) -> DataFrame:
    """Valid records per feed and alerts of every route."""
    per_feed = [F.sum((F.col("feed") == f).cast("bigint")).alias(name) for f, name in (
        (REQUEST_FEED, "requests"), (TRAIN_FEED, "train_updates"),
        (PLANE_FEED, "plane_updates"), (DEPARTURE_FEED, "departures"))]
    alerts = F.col("immediate") + F.col("release") + F.col("replan") + F.col("departure")
    return events.groupBy(*ROUTE).agg(*per_feed, F.sum(alerts).alias("alerts"))


def unserved_routes(typed: dict[str, DataFrame]) -> DataFrame:
    served = typed[TRAIN_FEED].select(*ROUTE).unionByName(typed[PLANE_FEED].select(*ROUTE)).distinct()
    asked = typed[REQUEST_FEED].groupBy(*ROUTE).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("id").alias("customers"))
    return asked.join(served, ROUTE, "left_anti")


def best_travel_changes(timeline_view: DataFrame) -> DataFrame:
    changed = ~F.col("best_travel_id").eqNullSafe(F.col("prev_best_travel_id"))
    return timeline_view.where(changed).select(
        *ROUTE, "seq", "feed", "partition", "offset", "prev_best_travel_id", "best_travel_id",
        "best_arrival_time")


def retiming_deltas(vers: DataFrame) -> DataFrame:
    """How each update moved its travel against the version it replaced."""
    old = vers.where(F.col("ended_by") == "update").select(
        "feed", "partition", "offset", "end_feed", "end_partition", "end_offset", *ROUTE,
        "travel_id", F.col("arrival_time").alias("__old_arr"),
        F.col("departure_time").alias("__old_dep"))
    new = vers.select(F.col("feed").alias("end_feed"), F.col("partition").alias("end_partition"),
                      F.col("offset").alias("end_offset"), F.col("arrival_time").alias("__new_arr"),
                      F.col("departure_time").alias("__new_dep"))
    rows = old.join(new, ["end_feed", "end_partition", "end_offset"])
    return rows.select(
        "feed", "partition", "offset", "end_feed", "end_partition", "end_offset", "travel_id",
        (F.unix_micros("__new_arr") - F.unix_micros("__old_arr")).alias("arrival_shift_us"),
        (F.unix_micros("__new_dep") - F.unix_micros("__old_dep")).alias("departure_shift_us"))


def travel_change_alerts(alerts_internal: DataFrame) -> DataFrame:
    return alerts_internal.where(
        (F.col("alert_kind") == "replan") & (F.col("last_travel_id") != F.col("travel_id"))
    ).select(*ALERT_COLUMNS)


# Reference SQL (DuckDB) of the reports built directly on the decoded feeds.
def _decoded(feed: str) -> str:
    return "(" + decode_sql(feed, envelope=False) + ")"


REPEATED_REQUEST_IDS_SQL = (
    "SELECT departure_location, arrival_location, id, count(*) AS records,\n"
    "       min(event_ts) AS first_ts, max(event_ts) AS last_ts\n"
    f"FROM {_decoded(REQUEST_FEED)}\n"
    "GROUP BY departure_location, arrival_location, id HAVING count(*) >= 2\n"
)

UNIFY_TIMETABLES_SQL = " UNION ALL ".join(
    "SELECT departure_location, arrival_location, travel_id, travel_type, update_id, departure_time,"
    f' arrival_time, event_ts, "partition", "offset" FROM {_decoded(feed)}'
    for feed in (TRAIN_FEED, PLANE_FEED))

TRAVEL_ID_ROUTE_MISMATCH_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, \"partition\", \"offset\", travel_id, departure_location, arrival_location"
    f" FROM {_decoded(feed)}"
    " WHERE NOT starts_with(travel_id, departure_location || '#' || arrival_location || '#')"
    for feed in (TRAIN_FEED, PLANE_FEED, DEPARTURE_FEED))

UNSERVED_ROUTES_SQL = (
    "SELECT departure_location, arrival_location, count(*) AS requests, count(DISTINCT id) AS customers"
    f" FROM {_decoded(REQUEST_FEED)} r"
    " WHERE NOT EXISTS (SELECT 1 FROM ("
    + " UNION ALL ".join(f"SELECT departure_location, arrival_location FROM {_decoded(f)}"
                         for f in (TRAIN_FEED, PLANE_FEED))
    + ") u WHERE u.departure_location = r.departure_location"
    " AND u.arrival_location = r.arrival_location)"
    " GROUP BY departure_location, arrival_location"
)

REPLAYED_UPDATES_SQL = " UNION ALL ".join(
    f"SELECT '{feed}' AS feed, update_id, count(*) AS records,"
    " count(DISTINCT (departure_location, arrival_location, travel_id, departure_time, arrival_time)) = 1"
    f" AS same_content FROM {_decoded(feed)} WHERE update_id IS NOT NULL"
    " GROUP BY update_id HAVING count(*) >= 2"
    for feed in (TRAIN_FEED, PLANE_FEED))
