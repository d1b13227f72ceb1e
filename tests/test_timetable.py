"""Timetable versions, live timetable, best travel and route timeline against the plain model."""

import os

import pytest
from pyspark.sql import functions as F

from routecast.operators.timeline import covering_nodes, timeline_view
from routecast.plans.replay import Replay
from tests import model


def _events(replay):
    events = []
    for feed, df in replay.typed.items():
        for r in df.drop("headers").collect():
            d = r.asDict()
            d["feed"] = feed
            events.append(d)
    return events


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_timetable_relations(spark, data_dir, folder):
    replay = Replay.from_folder(spark, os.path.join(data_dir, folder), block_size=4)
    versions, live, line, best = model.timetable(_events(replay))

    got_versions = {
        (r["feed"], r["partition"], r["offset"]):
            None if r["ended_by"] is None else (r["end_feed"], r["end_partition"], r["end_offset"])
        for r in replay.versions.collect()}
    assert got_versions == versions

    got_live = {((r["departure_location"], r["arrival_location"]), r["travel_id"],
                 ("train_feed" if r["travel_type"] == "TRAIN" else "plane_feed", r["partition"], r["offset"]))
                for r in replay.live.collect()}
    assert got_live == live

    got_line = {((r["departure_location"], r["arrival_location"]), r["feed"], r["partition"], r["offset"]):
                (r["prev_best_travel_id"], r["best_travel_id"])
                for r in timeline_view(replay.timeline).collect()}
    assert got_line == line

    got_best = {(r["departure_location"], r["arrival_location"]): r["travel_id"]
                for r in replay.best.collect()}
    assert got_best == best


def test_covering_nodes_hold_each_block_once(spark):
    fanout = 3
    ranges = spark.createDataFrame([(a, b) for a in range(30) for b in range(a, 60)], "a bigint, b bigint")
    covered = ranges.select("a", "b", covering_nodes(F.col("a"), F.col("b"), fanout, levels=3).alias("nodes"))
    for row in covered.collect():
        blocks = sorted(block for n in row["nodes"]
                        for block in range(n["node"] * fanout ** n["level"], (n["node"] + 1) * fanout ** n["level"]))
        assert blocks == list(range(row["a"], row["b"] + 1))
