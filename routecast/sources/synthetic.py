"""Load-test feeds of any size, drawn over the stations already present in the feeds.

Rows come from ``spark.range(n)``; every random draw is
``pmod(xxhash64(seed, draw name, row), k)``, so the same parameters give the
same rows however the work is split. Stations: ``L`` is the byte-ordered list of
distinct locations in the valid train and plane updates. A departure location
is drawn from the first ``stations`` entries of ``L``; the arrival from the first
``stations`` entries of ``L`` without the departure. Only those first
``stations + 1`` codes are needed, so they are taken as a top-k and never
depend on the size of the feeds.

Times: the start of ``now``'s UTC day, plus the slot's hours, plus 0..3599 s,
one day later if that is before ``now``; the arrival 1..15 h plus 0..59 min
later. Ids are UUID-form text whose last twelve hex digits are the row number,
so they are distinct.
"""

from __future__ import annotations

import datetime as dt
import zlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routecast.sources import feeds as fd
from routecast.sources.landing import json_value

ROUTE = ["departure_location", "arrival_location"]


def first_stations(spark: SparkSession, base: str, count: int) -> list[str]:
    """The first ``count`` locations of the valid updates, in byte order."""
    locs = reduce(DataFrame.unionByName, [
        fd.decode(fd.read_raw(spark, base, f), f, envelope=False).select(
            F.explode(F.array(*ROUTE)).alias("loc"))
        for f in (fd.TRAIN_FEED, fd.PLANE_FEED)])
    return [r["loc"] for r in locs.distinct().orderBy("loc").limit(count).collect()]


def _feed_seed(seed: int, feed: str) -> int:
    """A seed of the feed's own, so that feeds drawn with one seed do not repeat each other."""
    return zlib.crc32(f"{seed}:{feed}".encode())


def _draw(seed: int, name: str, k: int | Column) -> Column:
    k = F.lit(k) if isinstance(k, int) else k
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(name), F.col("id")), k)


def _uuid(seed: int, name: str) -> Column:
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(name), F.col("id").cast("string")))
    tail = F.lpad(F.lower(F.hex(F.col("id"))), 12, "0")
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4),
                       F.substring(digest, 13, 4), F.substring(digest, 17, 4), tail)


def _route(stations: list[str], seed: int, limit: int) -> tuple[Column, Column]:
    """Departure from the first ``limit`` stations; arrival from the first ``limit`` of the rest."""
    codes = F.array(*[F.lit(s) for s in stations])
    n_dep = min(limit, len(stations))
    dep = F.element_at(codes, (_draw(seed, "departure", n_dep) + 1).cast("int"))
    rest = F.array_remove(codes, dep)
    n_arr = F.least(F.lit(limit), F.size(rest))
    arr = F.element_at(rest, (_draw(seed, "arrival", n_arr) + 1).cast("int"))
    return dep, arr


def _times(seed: int, slot: Column, now: dt.datetime) -> tuple[Column, Column]:
    now_col = F.lit(now).cast("timestamp")
    day = F.date_trunc("day", now_col)
    departure = day + F.make_dt_interval(F.lit(0), slot, F.lit(0), _draw(seed, "second", 3600))
    departure = F.when(departure < now_col, departure + F.expr("INTERVAL 1 DAY")).otherwise(departure)
    arrival = departure + F.make_dt_interval(
        F.lit(0), _draw(seed, "hours", 15) + 1, _draw(seed, "minutes", 60), F.lit(0))
    return departure, arrival


def _row(keep: bool) -> list[Column]:
    return [F.col("id").alias("row")] if keep else []


def _check(stations: list[str]) -> None:
    if len(stations) < 2:
        raise ValueError("the feeds need at least two distinct stations to draw routes from")


def timetable_updates(spark: SparkSession, stations: list[str], n: int, seed: int,
                      now: dt.datetime, travel_type: str, slot: int | None = None,
                      limit: int = 1, first_row: int = 0, keep_row: bool = False) -> DataFrame:
    """``n`` generated updates of type TRAIN or PLANE (a given ``slot`` or one drawn from 0..23).

    Rows are numbered from ``first_row``; ``keep_row`` keeps that number as ``row``.
    """
    _check(stations)
    seed = _feed_seed(seed, travel_type)
    dep, arr = _route(stations, seed, limit)
    slot_col = F.lit(slot) if slot is not None else _draw(seed, "slot", 24)
    rows = spark.range(first_row, first_row + n).select(
        "id", dep.alias("departure_location"), arr.alias("arrival_location"),
        slot_col.cast("int").alias("slot"))
    departure, arrival = _times(seed, F.col("slot"), now)
    return rows.select(
        _uuid(seed, f"update-{travel_type}").alias("update_id"),
        F.format_string("%s#%s#%d_%s", "departure_location", "arrival_location", "slot",
                        F.lit(travel_type)).alias("travel_id"),
        *ROUTE, departure.alias("departure_time"), arrival.alias("arrival_time"),
        F.lit(travel_type).alias("travel_type"), *_row(keep_row))


def requests(spark: SparkSession, stations: list[str], n: int, seed: int, limit: int = 1,
             keep_row: bool = False) -> DataFrame:
    """``n`` generated requests on drawn routes."""
    _check(stations)
    seed = _feed_seed(seed, "request")
    dep, arr = _route(stations, seed, limit)
    return spark.range(n).select(_uuid(seed, "request").alias("id"), dep.alias("departure_location"),
                                 arr.alias("arrival_location"), *_row(keep_row))


def departures(spark: SparkSession, stations: list[str], n: int, seed: int, now: dt.datetime,
               slot: int | None = None, limit: int = 1, keep_row: bool = False) -> DataFrame:
    """``n`` generated departures, of a drawn type, independent of any timetable."""
    _check(stations)
    seed = _feed_seed(seed, "departure")
    dep, arr = _route(stations, seed, limit)
    slot_col = F.lit(slot) if slot is not None else _draw(seed, "slot", 24)
    kind = F.when(_draw(seed, "type", 2) == 0, F.lit("TRAIN")).otherwise(F.lit("PLANE"))
    rows = spark.range(n).select("id", dep.alias("departure_location"), arr.alias("arrival_location"),
                                 slot_col.cast("int").alias("slot"), kind.alias("kind"))
    departure, arrival = _times(seed, F.col("slot"), now)
    return rows.select(
        _uuid(seed, "departure").alias("id"),
        F.format_string("%s#%s#%d_%s", "departure_location", "arrival_location", "slot",
                        "kind").alias("travel_id"),
        *ROUTE, departure.alias("effective_departure_time"), arrival.alias("expected_arrival_time"),
        *_row(keep_row))


def landing_records(typed: DataFrame, feed: str, key: str, start: dt.datetime,
                    span_seconds: int, partitions: int) -> DataFrame:
    """Generated typed rows (with their ``row`` number) as landed records.

    value is the JSON the decoder reads back, headers are empty, event_ts is
    spread over ``span_seconds`` from ``start`` and (partition, offset) are
    distinct, all derived from the row number.
    """
    spec = fd.SPECS[feed]
    value = json_value([(f.json_name, F.col(f.column)) for f in spec.fields],
                       {f.json_name for f in spec.fields if f.is_time})
    frac = F.pmod(F.xxhash64(F.lit(feed), F.col("row")), F.lit(1 << 20)) / F.lit(1 << 20)
    micros = F.lit(int(start.timestamp() * 1_000_000)) + F.lit(span_seconds * 1_000_000) * frac
    return typed.select(
        F.col(key).alias("key"), value.alias("value"),
        F.timestamp_micros(micros.cast("bigint")).alias("event_ts"),
        F.pmod(F.col("row"), F.lit(partitions)).cast("int").alias("partition"),
        F.floor(F.col("row") / F.lit(partitions)).cast("bigint").alias("offset"),
        F.array().cast(fd.HEADERS_TYPE).alias("headers"))


# -- queries over a folder of feeds ----------------------------------------------------------------
DEFAULT_SEED = 7


def _params(spark: SparkSession, base: str) -> tuple[list[str], int, dt.datetime]:
    """Stations, a row count that grows with the feeds (the valid updates) and ``now`` (their last event)."""
    from routecast.session import prepare

    prepare(spark)
    stations = first_stations(spark, base, 2)
    updates = reduce(DataFrame.unionByName, [
        fd.decode(fd.read_raw(spark, base, f), f, envelope=False).select("event_ts")
        for f in (fd.TRAIN_FEED, fd.PLANE_FEED)])
    row = updates.agg(F.count(F.lit(1)).alias("n"), F.max("event_ts").alias("now")).first()
    return stations, int(row["n"]), row["now"]


def generate_timetable_updates(spark: SparkSession, base: str) -> DataFrame:
    stations, n, now = _params(spark, base)
    return timetable_updates(spark, stations, n, DEFAULT_SEED, now, "TRAIN").unionByName(
        timetable_updates(spark, stations, n, DEFAULT_SEED, now, "PLANE", first_row=n))


def generate_requests(spark: SparkSession, base: str) -> DataFrame:
    stations, n, _ = _params(spark, base)
    return requests(spark, stations, n, DEFAULT_SEED)


def generate_departures(spark: SparkSession, base: str) -> DataFrame:
    stations, n, now = _params(spark, base)
    return departures(spark, stations, n, DEFAULT_SEED, now)


def generate_load_feeds(spark: SparkSession, base: str) -> DataFrame:
    """A full synthetic set of the four raw feeds, written as landing tables and read back."""
    from routecast.session import new_run_folder

    stations, n, now = _params(spark, base)
    start, span = now - dt.timedelta(days=1), 24 * 3600
    parts = {
        fd.REQUEST_FEED: landing_records(requests(spark, stations, n, DEFAULT_SEED, keep_row=True),
                                         fd.REQUEST_FEED, "id", start, span, 12),
        fd.TRAIN_FEED: landing_records(
            timetable_updates(spark, stations, n, DEFAULT_SEED, now, "TRAIN", keep_row=True),
            fd.TRAIN_FEED, "travel_id", start, span, 12),
        fd.PLANE_FEED: landing_records(
            timetable_updates(spark, stations, n, DEFAULT_SEED, now, "PLANE", first_row=n, keep_row=True),
            fd.PLANE_FEED, "travel_id", start, span, 12),
        fd.DEPARTURE_FEED: landing_records(
            departures(spark, stations, n, DEFAULT_SEED, now, keep_row=True),
            fd.DEPARTURE_FEED, "travel_id", start, span, 12),
    }
    out = new_run_folder(spark, "generate_load_feeds")
    for feed, df in parts.items():
        df.write.mode("overwrite").parquet(fd.feed_path(out, feed))
    return reduce(DataFrame.unionByName, [
        fd.read_raw(spark, out, feed).select(F.lit(feed).alias("feed"), *fd.RAW_SCHEMA.fieldNames())
        for feed in fd.FEEDS])
