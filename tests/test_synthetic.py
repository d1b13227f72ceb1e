"""Load-test generators: deterministic under any split, valid for the decoders and the rules."""

import datetime as dt
import os
from collections import Counter

from pyspark.sql import functions as F

from routecast.plans.replay import Replay
from routecast.sources import feeds as fd
from routecast.sources import synthetic as g

NOW = dt.datetime(2026, 3, 10, 12, 30)
STATIONS = ["AAA", "BBB", "CCC"]


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_same_rows_under_any_partitioning(spark):
    a = g.timetable_updates(spark, STATIONS, 500, 11, NOW, "PLANE", limit=3)
    b = g.timetable_updates(spark, STATIONS, 500, 11, NOW, "PLANE", limit=3).repartition(7)
    assert _rows(a) == _rows(b)
    assert a.select("update_id").distinct().count() == 500


def test_draw_ranges(spark):
    rows = g.departures(spark, STATIONS, 2000, 5, NOW, limit=2).collect()
    for r in rows:
        assert r["departure_location"] in STATIONS[:2]
        rest = [s for s in STATIONS if s != r["departure_location"]][:2]
        assert r["arrival_location"] in rest
        slot = int(r["travel_id"].split("#")[2].split("_")[0])
        day = dt.datetime(2026, 3, 10) + dt.timedelta(hours=slot)
        assert day <= r["effective_departure_time"] < day + dt.timedelta(hours=1) or \
            day + dt.timedelta(days=1) <= r["effective_departure_time"] < day + dt.timedelta(days=1, hours=1)
        assert r["effective_departure_time"] >= NOW
        gap = r["expected_arrival_time"] - r["effective_departure_time"]
        assert dt.timedelta(hours=1) <= gap < dt.timedelta(hours=16)
    assert {r["travel_id"].rsplit("_", 1)[1] for r in rows} == {"TRAIN", "PLANE"}


def test_one_station_limit_gives_one_route(spark):
    rows = g.requests(spark, STATIONS, 200, 1).select("departure_location", "arrival_location").distinct()
    assert [tuple(r) for r in rows.collect()] == [("AAA", "BBB")]


def test_load_feeds_decode_without_dead_letters(spark, data_dir):
    feeds = g.generate_load_feeds(spark, os.path.join(data_dir, "sf0.001"))
    raws = {f: feeds.where(F.col("feed") == f).drop("feed") for f in fd.FEEDS}
    replay = Replay(raws)
    assert replay.dead_letters.count() == 0
    assert feeds.groupBy("feed", "partition", "offset").count().where("count > 1").count() == 0
    assert replay.alerts.count() > 0


def test_departures_do_not_repeat_the_timetable(spark):
    now = dt.datetime(2026, 3, 4, 8, 0)
    stations = ["AAAAA", "BBBBB", "CCCCC"]
    updates = g.timetable_updates(spark, stations, 200, 7, now, "TRAIN", keep_row=True)
    left = g.departures(spark, stations, 200, 7, now, keep_row=True)
    same = updates.join(left, "row").filter("departure_time = effective_departure_time")
    assert same.count() < 5
