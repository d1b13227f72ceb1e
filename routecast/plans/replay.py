"""Batch replay of the alert rules over landed feeds.

``Replay`` wires the stages together lazily: raw feeds -> typed feeds and dead
letters -> route event log -> timetable versions -> route timeline -> alerts.
Every attribute is a DataFrame; nothing runs until an action, and Catalyst
prunes whatever a particular query does not use.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.operators.alerts import ALERT_COLUMNS, AlertRules, with_epochs
from routecast.operators.event_log import (
    DEFAULT_BLOCK_SIZE, DEFAULT_BUCKET_SECONDS, ROUTE, order_events, unordered_events,
)
from routecast.operators.timeline import best_around_events
from routecast.operators.timetable import best_per_route, live_travels, versions
from routecast.session import materialize, prepare
from routecast.sources import feeds as fd


class Replay:
    """All batch relations of one set of landed feeds.

    ``raws`` maps feed names to raw landed tables (key, value, event_ts,
    partition, offset, headers). Use :meth:`from_folder` to read them, or pass
    already decoded feeds as ``typed``, or route events (``unordered_events``
    shape, optionally with a ``phase``) as ``events``.
    """

    def __init__(
        self,
        raws: dict[str, DataFrame],
        bucket_seconds: int = DEFAULT_BUCKET_SECONDS,
        block_size: int = DEFAULT_BLOCK_SIZE,
        typed: dict[str, DataFrame] | None = None,
        events: DataFrame | None = None,
    ):
        self.raws = raws
        self.bucket_seconds = bucket_seconds
        self.block_size = block_size
        if typed is not None:
            self.typed = typed
        self.events = events
        self._events_stored = False

    @classmethod
    def from_folder(cls, spark: SparkSession, base: str, prefix: str = "", **kw) -> "Replay":
        prepare(spark)
        return cls(fd.read_all_raw(spark, base, prefix), **kw)

    # -- ingest ---------------------------------------------------------------------------
    @cached_property
    def typed(self) -> dict[str, DataFrame]:
        return {f: fd.decode(raw, f) for f, raw in self.raws.items()}

    @cached_property
    def dead_letters(self) -> DataFrame:
        return fd.quarantine(self.raws)

    def classify_once(self) -> "Replay":
        """Decode each feed once and derive both the typed rows and the dead letters from it.

        For jobs that write both: the classified records are materialized in
        the checkpoint folder, so the JSON payloads are parsed a single time.
        """
        checked = {f: materialize(fd.classify_for_both(raw, f)) for f, raw in self.raws.items()}
        self.typed = {f: fd.valid_rows(c, f) for f, c in checked.items()}
        self.dead_letters = reduce(DataFrame.unionByName,
                                   [fd.invalid_rows(c, f) for f, c in checked.items()])
        return self

    # -- ordering and timetable -----------------------------------------------------------
    @cached_property
    def unordered(self) -> DataFrame:
        """The valid records as route events, without positions."""
        return unordered_events(self.typed) if self.events is None else self.events

    def store_events(self) -> "Replay":
        """Write the unordered events once, so that everything derived from them later reads the copy."""
        if not self._events_stored:
            self.unordered = materialize(self.unordered)
            self._events_stored = True
        return self

    @cached_property
    def log(self) -> DataFrame:
        # Numbering reads the events twice (slice counts, then rows), so decode them once.
        return materialize(order_events(self.store_events().unordered, self.bucket_seconds, self.block_size))

    @cached_property
    def versions(self) -> DataFrame:
        return versions(self.log)

    @cached_property
    def live(self) -> DataFrame:
        return live_travels(self.unordered)

    @cached_property
    def best(self) -> DataFrame:
        return best_per_route(self.live)

    @cached_property
    def timeline(self) -> DataFrame:
        """The event log with the best travel before and after each event, and its epoch."""
        around = materialize(best_around_events(self.log, self.versions, self.block_size))
        return materialize(with_epochs(around))

    # -- alerts ---------------------------------------------------------------------------
    @cached_property
    def rules(self) -> AlertRules:
        return AlertRules(self.timeline, self.block_size)

    @cached_property
    def alerts_internal(self) -> DataFrame:
        """All alerts with the trigger's route position ``seq`` and ``alert_kind``."""
        return self.rules.all_alerts()

    @cached_property
    def alerts(self) -> DataFrame:
        return self.alerts_internal.select(*ALERT_COLUMNS)

    def alerts_of_kind(self, kind: str) -> DataFrame:
        return self.alerts_internal.where(F.col("alert_kind") == kind).select(*ALERT_COLUMNS)


def route_filter(df: DataFrame, routes: list[tuple[str, str]]) -> DataFrame:
    """Rows of ``df`` whose exact (departure, arrival) pair is in ``routes``."""
    spark = df.sparkSession
    wanted = spark.createDataFrame(routes, "departure_location string, arrival_location string")
    return df.join(F.broadcast(wanted.dropDuplicates()), ROUTE, "left_semi").select(*df.columns)
