"""The alert rules, as joins over the route timeline.

Per route, in event order:

* a request gets the best travel at once (*immediate*) and becomes active, or
  waits when the route has no live travel (*parked*); a re-sent id replaces
  the state of the earlier one;
* an update re-alerts every active request with the best travel after it
  (*replan*; ``last_travel_id`` is the travel it held), then gives every
  waiting request the update's own travel (*release*), activating it;
* a departure re-sends their last alert to the active requests holding the
  departing travel, with the departure's id as ``update_id`` and reason
  ``DEPARTED`` (*departure*), and ends them.

Three facts of these rules make a join formulation exact. Requests wait only
while the route's timetable is empty, so the update that releases them is the
first update after they park and its travel is the best one. All active
requests of a route hold the same travel, the current best. A departure
therefore ends either every active request of the route (its travel was the
best: a *closing* departure) or none. Closing departures cut a route into
*epochs*; an activation lives inside one epoch, from its own position until the
epoch's closing departure or the next record of the same request id.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routecast.operators.event_log import ROUTE
from routecast.operators.sequencing import FANOUT, block_of, coarser, next_in_group, prior_sums

ALERT_COLUMNS = [
    "id", "travel_id", "last_travel_id", "update_id", "travel_type", *ROUTE,
    "departure_time", "arrival_time", "reason", "trigger_feed", "trigger_partition",
    "trigger_offset", "event_ts",
]

DEPARTED = "DEPARTED"


def with_epochs(timeline: DataFrame) -> DataFrame:
    """Mark closing departures, number the epochs they separate and count earlier updates."""
    closing = (F.col("kind") == "departure") & (F.col("travel_id") == F.col("prev_best.travel_id"))
    flagged = timeline.withColumn("closing", F.coalesce(closing, F.lit(False))).withColumns({
        "__closing": F.col("closing").cast("bigint"),
        "__update": (F.col("kind") == "update").cast("bigint")})
    counted = prior_sums(flagged, ROUTE, "seq", "block", {"__closing": "epoch", "__update": "updates"})
    return counted.drop("__closing", "__update")


def _trigger(others: tuple[str, ...]) -> Column:
    return F.struct("seq", "record_id", "feed", "partition", "offset", "event_ts", "best", "prev_best",
                    "updates", *others)


def epoch_summary(epochs: DataFrame, others: tuple[str, ...] = ()) -> DataFrame:
    """Per (route, epoch): its first and last update and its closing departure, with the columns ``others``.

    All three are partial aggregates, so a long epoch of a busy route is
    reduced map-side before the shuffle.
    """
    is_update = F.col("kind") == "update"
    return epochs.groupBy(*ROUTE, "epoch").agg(
        F.min_by(_trigger(others), F.when(is_update, F.col("seq"))).alias("first_update"),
        F.max_by(_trigger(others), F.when(is_update, F.col("seq"))).alias("last_update"),
        F.max_by(_trigger(others), F.when(F.col("closing"), F.col("seq"))).alias("close"),
    )


def _alert(
    kind: str, travel: Column, last_travel_id: Column, update_id: Column, reason: Column,
    trigger: Column, others: tuple[str, ...] = (),
) -> list[Column]:
    return [
        F.col("id"),
        travel["travel_id"].alias("travel_id"),
        last_travel_id.cast("string").alias("last_travel_id"),
        update_id.cast("string").alias("update_id"),
        travel["travel_type"].alias("travel_type"),
        *ROUTE,
        travel["departure_time"].alias("departure_time"),
        travel["arrival_time"].alias("arrival_time"),
        reason.cast("string").alias("reason"),
        trigger["feed"].alias("trigger_feed"),
        trigger["partition"].alias("trigger_partition"),
        trigger["offset"].alias("trigger_offset"),
        trigger["event_ts"].alias("event_ts"),
        trigger["seq"].alias("seq"),
        F.lit(kind).alias("alert_kind"),
        *[trigger[c].alias(c) for c in others],
    ]


def _null() -> Column:
    return F.lit(None).cast("string")


class AlertRules:
    """The alert relations of one set of routes, built lazily from the timeline."""

    def __init__(self, epochs: DataFrame, block_size: int, others: tuple[str, ...] = ()):
        """``epochs``: the route timeline with closing departures and epochs (``with_epochs``).

        Every alert also gets the columns ``others`` of the record that triggered it.
        """
        self.block_size = block_size
        self.others = others
        self.epochs = epochs
        self.summary = epoch_summary(self.epochs, others)
        requests = self.epochs.where(F.col("kind") == "request").withColumnRenamed("record_id", "id")
        self.requests = next_in_group(
            requests.withColumn("__wide", coarser("block")), [*ROUTE, "id"], "seq", "__wide",
            "next_same", carry=["updates"], depth=0)

    # -- requests -------------------------------------------------------------------------
    def immediate(self) -> DataFrame:
        r = self.requests.where(F.col("prev_best").isNotNull())
        return r.select(*_alert("immediate", F.col("prev_best"), _null(), _null(), _null(),
                                F.struct("seq", "feed", "partition", "offset", "event_ts", *self.others), self.others))

    def parked(self) -> DataFrame:
        return self.requests.where(F.col("prev_best").isNull())

    def wait_chains(self) -> DataFrame:
        """Parked records of one (route, id) in one epoch form one wait, released together."""
        chains = self.parked().groupBy(*ROUTE, "id", "epoch").agg(
            F.min("event_ts").alias("waiting_since"),
            F.count(F.lit(1)).alias("records"),
            F.max_by("next_same", "seq").alias("next_same"),
            F.max_by("next_same_updates", "seq").alias("next_same_updates"),
            F.min("partition").alias("least_partition"),
            F.max_by(F.struct("partition", "offset"), "seq").alias("last_record"),
        )
        return chains.join(self.summary.select(*ROUTE, "epoch", "first_update"), [*ROUTE, "epoch"], "left")

    def release(self) -> DataFrame:
        chains = self.wait_chains().where(F.col("first_update").isNotNull())
        u = F.col("first_update")
        return chains.select(*_alert("release", u["best"], _null(), u["record_id"], _null(), u, self.others))

    def waiting(self) -> DataFrame:
        chains = self.wait_chains().where(F.col("first_update").isNull())
        return chains.select("id", *ROUTE, "waiting_since", "records")

    # -- activations ----------------------------------------------------------------------
    def activations(self) -> DataFrame:
        """Spans during which a request holds a travel: (act_seq, end_seq), end exclusive.

        ``first`` is what the opening alert told; ``replans`` counts the updates inside the span, from
        the route's update number ``first_replan`` on. ``asked_by`` is the request record it answers.
        """
        direct = self.requests.where(F.col("prev_best").isNotNull()).select(
            *ROUTE, "id", "epoch", F.col("seq").alias("act_seq"), F.lit(False).alias("released"),
            "next_same", "next_same_updates", F.col("updates").alias("first_replan"), F.struct("partition", "offset").alias("asked_by"),
            F.struct(F.col("prev_best").alias("travel"), _null().alias("update_id"),
                     F.struct("seq", "feed", "partition", "offset", "event_ts").alias("trigger"))
            .alias("first"))
        u = F.col("first_update")
        released = self.wait_chains().where(u.isNotNull()).select(
            *ROUTE, "id", "epoch", u["seq"].alias("act_seq"), F.lit(True).alias("released"),
            "next_same", "next_same_updates", (u["updates"] + 1).alias("first_replan"), F.col("last_record").alias("asked_by"),
            F.struct(u["best"].alias("travel"), u["record_id"].alias("update_id"),
                     F.struct(*[u[c].alias(c) for c in ("seq", "feed", "partition", "offset", "event_ts")])
                     .alias("trigger")).alias("first"))
        acts = direct.unionByName(released).join(
            self.summary.select(*ROUTE, "epoch", "close", "last_update"), [*ROUTE, "epoch"])
        close_seq = F.col("close.seq")
        by_close = close_seq.isNotNull() & (F.col("next_same").isNull() | (close_seq < F.col("next_same")))
        until = F.when(by_close, F.col("close.updates")).otherwise(
            F.coalesce("next_same_updates", F.col("last_update.updates") + 1, "first_replan"))
        return (
            acts.withColumn("ended_by_close", by_close)
            .withColumn("end_seq", F.when(by_close, close_seq).otherwise(F.col("next_same")))
            .withColumn("replans", until - F.col("first_replan"))
            .drop("next_same_updates")
        )

    def replan(self) -> DataFrame:
        """Every update inside an activation re-alerts it with the best travel after the update.

        Activations are spread over the blocks they span and joined to the
        updates of each block, so a long-lived request on a busy route is
        handled by many tasks. The blocks are listed in two steps to keep each list short.
        """
        acts = self.activations().where(F.col("replans") > 0).withColumn(
            "__end", F.coalesce(F.col("end_seq"), F.col("last_update.seq") + 1))
        first, last = block_of("act_seq", self.block_size), block_of(F.col("__end") - 1, self.block_size)
        stretches = acts.select(*ROUTE, "id", "act_seq", "__end", last.alias("__last"),
                                F.explode(F.sequence(first, last, F.lit(FANOUT))).alias("__b"))
        spread = stretches.select(
            *ROUTE, "id", "act_seq", "__end",
            F.explode(F.sequence("__b", F.least("__last", F.col("__b") + (FANOUT - 1)))).alias("block"),
        ).alias("a")
        updates = self.epochs.where(F.col("kind") == "update").select(
            *ROUTE, "block", "seq", "record_id", "feed", "partition", "offset", "event_ts",
            "best", "prev_best", *self.others).alias("u")
        cond = (
            (F.col("a.departure_location") == F.col("u.departure_location"))
            & (F.col("a.arrival_location") == F.col("u.arrival_location"))
            & (F.col("a.block") == F.col("u.block"))
            & (F.col("u.seq") > F.col("a.act_seq"))
            & (F.col("u.seq") < F.col("a.__end"))
        )
        pairs = spread.join(updates, cond).select(
            "a.id", "a.departure_location", "a.arrival_location",
            F.struct("u.seq", "u.feed", "u.partition", "u.offset", "u.event_ts", *[f"u.{c}" for c in self.others]).alias("trig"),
            F.col("u.record_id").alias("u_id"), F.col("u.best").alias("u_best"),
            F.col("u.prev_best.travel_id").alias("u_prev"),
        )
        return pairs.select(*_alert("replan", F.col("u_best"), F.col("u_prev"), F.col("u_id"),
                                    _null(), F.col("trig"), self.others))

    def departure(self) -> DataFrame:
        acts = self.activations().where(F.col("ended_by_close"))
        last_u = F.col("last_update")
        last_travel = F.when(last_u["seq"] > F.col("act_seq"), last_u["prev_best"]["travel_id"])
        c = F.col("close")
        return acts.select(*_alert("departure", c["prev_best"], last_travel, c["record_id"],
                                   F.lit(DEPARTED), c, self.others))

    def all_alerts(self) -> DataFrame:
        """Bag union of the four alert kinds: the complete output of the rules."""
        return reduce(DataFrame.unionByName,
                      [self.immediate(), self.release(), self.replan(), self.departure()])

    # -- counts, without building the alerts -----------------------------------------------
    def per_event(self) -> DataFrame:
        """Every event with the number of alerts it triggered, by kind.

        An update re-alerts the requests that are active at its position: a
        running sum of activations opened and ended before it.
        """
        ended = F.struct(F.col("end_seq").alias("seq"), F.lit(-1).alias("opened"), F.lit(0).alias("release"),
                         F.col("ended_by_close").cast("int").alias("departure"))
        began = F.struct(F.col("act_seq").alias("seq"), F.lit(1).alias("opened"),
                         F.col("released").cast("int").alias("release"), F.lit(0).alias("departure"))
        marks = (
            self.activations().select(*ROUTE, F.explode(F.array(began, ended)).alias("m"))
            .where(F.col("m.seq").isNotNull())
            .groupBy(*ROUTE, F.col("m.seq").alias("seq"))
            .agg(*[F.sum(f"m.{c}").alias(c) for c in ("opened", "release", "departure")])
        )
        events = self.epochs.join(marks, [*ROUTE, "seq"], "left").fillna(0, ["opened", "release", "departure"])
        counted = prior_sums(events, ROUTE, "seq", "block", {"opened": "__active"})
        replan = F.when(F.col("kind") == "update", F.col("__active")).otherwise(F.lit(0))
        moved = F.col("best.travel_id") != F.col("prev_best.travel_id")
        immediate = (F.col("kind") == "request") & F.col("prev_best").isNotNull()
        return counted.select(
            *ROUTE, "seq", "kind", "feed", "partition", "offset", "event_ts", "travel_id",
            immediate.cast("bigint").alias("immediate"), "release", replan.alias("replan"), "departure",
            F.when(moved, replan).otherwise(F.lit(0)).alias("changed"))

    def per_request(self) -> DataFrame:
        """Alert count, last reason and last travel of every (route, id) that was ever alerted."""
        acts = self.activations()
        travel, _, _, _ = self._latest()
        last = F.struct(
            F.when(F.col("ended_by_close"), F.lit(DEPARTED)).alias("reason"),
            F.when(F.col("ended_by_close"), F.col("close.prev_best.travel_id"))
            .otherwise(travel["travel_id"]).alias("travel_id"))
        return acts.groupBy(*ROUTE, "id").agg(
            F.sum(1 + F.col("replans") + F.col("ended_by_close").cast("bigint")).alias("alerts"),
            F.max_by(last, "act_seq").alias("last"))

    # -- end state ------------------------------------------------------------------------
    @staticmethod
    def _latest() -> tuple[Column, Column, Column, Column]:
        """Travel, last travel id, update id and trigger of an open activation's latest alert."""
        u, first = F.col("last_update"), F.col("first")
        again = F.coalesce(u["seq"] > F.col("act_seq"), F.lit(False))
        trigger = F.struct(*[F.when(again, u[c]).otherwise(first["trigger"][c]).alias(c)
                             for c in ("seq", "feed", "partition", "offset", "event_ts")])
        return (F.when(again, u["best"]).otherwise(first["travel"]),
                F.when(again, u["prev_best"]["travel_id"]),
                F.when(again, u["record_id"]).otherwise(first["update_id"]), trigger)

    def active(self) -> DataFrame:
        """Requests holding a travel at the end, with their latest alert.

        They are the activations that nothing ended. Their latest alert comes
        from the last update of the epoch, or from the activation itself.
        """
        travel, last_travel_id, update_id, trigger = self._latest()
        return self.activations().where(F.col("end_seq").isNull()).select(
            *_alert("active", travel, last_travel_id, update_id, _null(), trigger)).select(*ALERT_COLUMNS)


# Reference SQL (DuckDB) of the whole replay over the raw feed tables: the same rules written
# for one machine, with plain per-route windows and a correlated arg-min per event.
def _replay_sql() -> str:
    from routecast.sources.feeds import (
        DEPARTURE_FEED, PLANE_FEED, REQUEST_FEED, TRAIN_FEED, decode_sql,
    )

    def dec(feed: str) -> str:
        return "(" + decode_sql(feed, envelope=False) + ")"

    travel = ("{'travel_id': v.travel_id, 'travel_type': v.travel_type, 'update_id': v.record_id, "
              "'departure_time': v.departure_time, 'arrival_time': v.arrival_time}")
    route_eq = "v.departure_location = l.departure_location AND v.arrival_location = l.arrival_location"
    return f"""
WITH log0 AS (
  SELECT departure_location, arrival_location, 'update' AS kind, 'train_feed' AS feed, 0 AS rank,
         "partition", "offset", event_ts, update_id AS record_id, travel_id, travel_type,
         departure_time, arrival_time FROM {dec(TRAIN_FEED)}
  UNION ALL
  SELECT departure_location, arrival_location, 'update', 'plane_feed', 1, "partition", "offset",
         event_ts, update_id, travel_id, travel_type, departure_time, arrival_time
  FROM {dec(PLANE_FEED)}
  UNION ALL
  SELECT departure_location, arrival_location, 'request', 'request_feed', 2, "partition", "offset",
         event_ts, id, NULL, NULL, NULL, NULL FROM {dec(REQUEST_FEED)}
  UNION ALL
  SELECT departure_location, arrival_location, 'departure', 'departure_feed', 3, "partition",
         "offset", event_ts, id, travel_id, NULL, NULL, NULL FROM {dec(DEPARTURE_FEED)}
),
log AS (
  SELECT *, row_number() OVER (PARTITION BY departure_location, arrival_location
                               ORDER BY event_ts, rank, "partition", "offset") AS seq
  FROM log0
),
chain AS (
  SELECT *, lead(seq) OVER (PARTITION BY departure_location, arrival_location, travel_id
                            ORDER BY seq) AS end_seq
  FROM log WHERE travel_id IS NOT NULL
),
v AS (SELECT * FROM chain WHERE kind = 'update'),
tl AS (
  SELECT l.*,
    (SELECT arg_min({travel}, (v.arrival_time, v.travel_id)) FROM v
      WHERE {route_eq} AND v.seq <= l.seq AND (v.end_seq IS NULL OR l.seq < v.end_seq)) AS best,
    (SELECT arg_min({travel}, (v.arrival_time, v.travel_id)) FROM v
      WHERE {route_eq} AND v.seq < l.seq AND (v.end_seq IS NULL OR l.seq <= v.end_seq)) AS prev_best
  FROM log l
),
ep AS (
  SELECT *, coalesce(sum(closing::INT) OVER (PARTITION BY departure_location, arrival_location
                     ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS epoch
  FROM (SELECT *, coalesce(kind = 'departure' AND travel_id = prev_best.travel_id, FALSE) AS closing
        FROM tl)
),
summary AS (
  SELECT departure_location, arrival_location, epoch,
         min(seq) FILTER (WHERE kind = 'update') AS first_update_seq,
         max(seq) FILTER (WHERE kind = 'update') AS last_update_seq,
         max(seq) FILTER (WHERE closing) AS close_seq
  FROM ep GROUP BY departure_location, arrival_location, epoch
),
req AS (
  SELECT *, lead(seq) OVER (PARTITION BY departure_location, arrival_location, record_id
                            ORDER BY seq) AS next_same
  FROM ep WHERE kind = 'request'
),
chains AS (
  SELECT departure_location, arrival_location, record_id AS id, epoch,
         min(event_ts) AS waiting_since, count(*) AS records, arg_max_null(next_same, seq) AS next_same
  FROM req WHERE prev_best IS NULL
  GROUP BY departure_location, arrival_location, record_id, epoch
),
acts AS (
  SELECT departure_location, arrival_location, record_id AS id, epoch, seq AS act_seq, next_same
  FROM req WHERE prev_best IS NOT NULL
  UNION ALL
  SELECT c.departure_location, c.arrival_location, c.id, c.epoch, s.first_update_seq, c.next_same
  FROM chains c JOIN summary s USING (departure_location, arrival_location, epoch)
  WHERE s.first_update_seq IS NOT NULL
),
spans AS (
  SELECT a.*, s.close_seq, s.last_update_seq,
         s.close_seq IS NOT NULL AND (a.next_same IS NULL OR s.close_seq < a.next_same) AS by_close
  FROM acts a JOIN summary s USING (departure_location, arrival_location, epoch)
),
alerts AS (
  SELECT r.record_id AS id, r.prev_best.travel_id AS travel_id, NULL AS last_travel_id,
         NULL AS update_id, r.prev_best.travel_type AS travel_type, r.departure_location,
         r.arrival_location, r.prev_best.departure_time AS departure_time,
         r.prev_best.arrival_time AS arrival_time, NULL AS reason, r.feed AS trigger_feed,
         r."partition" AS trigger_partition, r."offset" AS trigger_offset, r.event_ts,
         'immediate' AS alert_kind, r.seq
  FROM req r WHERE r.prev_best IS NOT NULL
  UNION ALL
  SELECT c.id, u.best.travel_id, NULL, u.record_id, u.best.travel_type, c.departure_location,
         c.arrival_location, u.best.departure_time, u.best.arrival_time, NULL, u.feed,
         u."partition", u."offset", u.event_ts, 'release', u.seq
  FROM chains c JOIN summary s USING (departure_location, arrival_location, epoch)
  JOIN ep u ON u.departure_location = c.departure_location AND u.arrival_location = c.arrival_location
           AND u.seq = s.first_update_seq
  UNION ALL
  SELECT a.id, u.best.travel_id, u.prev_best.travel_id, u.record_id, u.best.travel_type,
         a.departure_location, a.arrival_location, u.best.departure_time, u.best.arrival_time,
         NULL, u.feed, u."partition", u."offset", u.event_ts, 'replan', u.seq
  FROM spans a JOIN ep u ON u.departure_location = a.departure_location
       AND u.arrival_location = a.arrival_location AND u.kind = 'update' AND u.seq > a.act_seq
       AND (u.seq < CASE WHEN a.by_close THEN a.close_seq ELSE a.next_same END
            OR (NOT a.by_close AND a.next_same IS NULL))
  UNION ALL
  SELECT a.id, d.prev_best.travel_id,
         CASE WHEN a.last_update_seq > a.act_seq THEN lu.prev_best.travel_id END, d.record_id,
         d.prev_best.travel_type, a.departure_location, a.arrival_location,
         d.prev_best.departure_time, d.prev_best.arrival_time, 'DEPARTED', d.feed, d."partition",
         d."offset", d.event_ts, 'departure', d.seq
  FROM spans a JOIN ep d ON d.departure_location = a.departure_location
       AND d.arrival_location = a.arrival_location AND d.seq = a.close_seq
  LEFT JOIN ep lu ON lu.departure_location = a.departure_location
       AND lu.arrival_location = a.arrival_location AND lu.seq = a.last_update_seq
  WHERE a.by_close
)"""


_COLS = ", ".join(ALERT_COLUMNS)
_REPLAY = _replay_sql()
REPLAY_TRAVEL_ALERTS_SQL = _REPLAY + f"\nSELECT {_COLS} FROM alerts"
IMMEDIATE_ALERTS_SQL = _REPLAY + f"\nSELECT {_COLS} FROM alerts WHERE alert_kind = 'immediate'"
RELEASE_ALERTS_SQL = _REPLAY + f"\nSELECT {_COLS} FROM alerts WHERE alert_kind = 'release'"
REPLAN_ALERTS_SQL = _REPLAY + f"\nSELECT {_COLS} FROM alerts WHERE alert_kind = 'replan'"
DEPARTURE_ALERTS_SQL = _REPLAY + f"\nSELECT {_COLS} FROM alerts WHERE alert_kind = 'departure'"
TRAVEL_CHANGE_ALERTS_SQL = _REPLAY + (
    f"\nSELECT {_COLS} FROM alerts WHERE alert_kind = 'replan' AND last_travel_id <> travel_id")
ACTIVE_ASSIGNMENTS_SQL = _REPLAY + f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY departure_location, arrival_location, id
                               ORDER BY seq DESC) AS latest
  FROM alerts
) WHERE latest = 1 AND reason IS NULL"""
WAITING_REQUESTS_SQL = _REPLAY + """
SELECT c.id, c.departure_location, c.arrival_location, c.waiting_since, c.records
FROM chains c JOIN summary s USING (departure_location, arrival_location, epoch)
WHERE s.first_update_seq IS NULL"""
PARKED_REQUESTS_SQL = _REPLAY + """
SELECT record_id AS id, departure_location, arrival_location, event_ts, "partition", "offset"
FROM req WHERE prev_best IS NULL"""
ROUTE_TIMELINE_SQL = _REPLAY + """
SELECT departure_location, arrival_location, seq, kind, feed, "partition", "offset",
       prev_best.travel_id AS prev_best_travel_id, prev_best.arrival_time AS prev_best_arrival_time,
       best.travel_id AS best_travel_id, best.travel_type AS best_travel_type,
       best.arrival_time AS best_arrival_time
FROM ep"""
REQUEST_OUTCOMES_SQL = _REPLAY + """,
firsts AS (
  SELECT departure_location, arrival_location, record_id AS id, min(event_ts) AS first_request_ts
  FROM req GROUP BY departure_location, arrival_location, record_id
),
per_alert AS (
  SELECT departure_location, arrival_location, id, count(*) AS alerts,
         arg_max_null(reason, seq) AS last_reason, arg_max_null(travel_id, seq) AS final_travel_id
  FROM alerts GROUP BY departure_location, arrival_location, id
),
waits AS (
  SELECT c.departure_location, c.arrival_location, c.id
  FROM chains c JOIN summary s USING (departure_location, arrival_location, epoch)
  WHERE s.first_update_seq IS NULL
)
SELECT f.departure_location, f.arrival_location, f.id,
       CASE WHEN a.last_reason = 'DEPARTED' THEN 'departed'
            WHEN a.alerts IS NOT NULL THEN 'active'
            WHEN w.id IS NOT NULL THEN 'waiting' END AS outcome,
       coalesce(a.alerts, 0) AS alerts, a.final_travel_id, f.first_request_ts
FROM firsts f
LEFT JOIN per_alert a USING (departure_location, arrival_location, id)
LEFT JOIN waits w USING (departure_location, arrival_location, id)"""

REQUEST_WAIT_TIMES_SQL = _REPLAY + """
SELECT c.departure_location, c.arrival_location, c.id, u.event_ts AS released_at, c.waiting_since,
       greatest(epoch_us(u.event_ts) - epoch_us(c.waiting_since), 0) AS wait_us
FROM chains c JOIN summary s USING (departure_location, arrival_location, epoch)
JOIN ep u ON u.departure_location = c.departure_location AND u.arrival_location = c.arrival_location
         AND u.seq = s.first_update_seq"""

UPDATE_FANOUT_SQL = _REPLAY + """
SELECT u.feed, u."partition", u."offset", u.departure_location, u.arrival_location, u.travel_id,
       count(*) FILTER (WHERE a.alert_kind = 'replan') AS replan,
       count(*) FILTER (WHERE a.alert_kind = 'release') AS release,
       count(*) FILTER (WHERE a.alert_kind = 'replan' AND a.last_travel_id <> a.travel_id) AS changed
FROM ep u LEFT JOIN alerts a
  ON a.trigger_feed = u.feed AND a.trigger_partition = u."partition" AND a.trigger_offset = u."offset"
WHERE u.kind = 'update'
GROUP BY u.feed, u."partition", u."offset", u.departure_location, u.arrival_location, u.travel_id"""

ALERT_COUNTS_BY_KIND_SQL = _REPLAY + """
SELECT CAST(event_ts AS DATE) AS day, alert_kind AS kind, count(*) AS alerts,
       count(DISTINCT (departure_location, arrival_location)) AS routes
FROM alerts GROUP BY CAST(event_ts AS DATE), alert_kind"""

DEPARTURE_EFFECTS_SQL = _REPLAY + """
SELECT d."partition", d."offset", d.event_ts, d.departure_location, d.arrival_location, d.travel_id,
       CASE WHEN count(a.id) > 0 THEN 'closing'
            WHEN bool_or(c.kind = 'update') THEN 'removed' ELSE 'unknown' END AS effect,
       count(a.id) AS alerts
FROM ep d
LEFT JOIN chain c ON c.departure_location = d.departure_location
     AND c.arrival_location = d.arrival_location AND c.end_seq = d.seq
LEFT JOIN alerts a ON a.alert_kind = 'departure' AND a.trigger_partition = d."partition"
     AND a.trigger_offset = d."offset"
WHERE d.kind = 'departure'
GROUP BY d."partition", d."offset", d.event_ts, d.departure_location, d.arrival_location, d.travel_id"""

ROUTE_LOAD_SQL = _REPLAY + """,
per_feed AS (
  SELECT departure_location, arrival_location,
         count(*) FILTER (WHERE feed = 'request_feed') AS requests,
         count(*) FILTER (WHERE feed = 'train_feed') AS train_updates,
         count(*) FILTER (WHERE feed = 'plane_feed') AS plane_updates,
         count(*) FILTER (WHERE feed = 'departure_feed') AS departures
  FROM log GROUP BY departure_location, arrival_location
),
per_alerts AS (
  SELECT departure_location, arrival_location, count(*) AS alerts
  FROM alerts GROUP BY departure_location, arrival_location
)
SELECT p.departure_location, p.arrival_location, p.requests, p.train_updates, p.plane_updates,
       p.departures, coalesce(a.alerts, 0) AS alerts
FROM per_feed p LEFT JOIN per_alerts a USING (departure_location, arrival_location)"""

BEST_TRAVEL_CHANGES_SQL = _REPLAY + """
SELECT departure_location, arrival_location, seq, feed, "partition", "offset",
       prev_best.travel_id AS prev_best_travel_id, best.travel_id AS best_travel_id,
       best.arrival_time AS best_arrival_time
FROM ep WHERE best.travel_id IS DISTINCT FROM prev_best.travel_id"""
