"""Work and memory that must stay small for busy routes. All records here are made up for the tests."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from routecast.operators.connections import legs
from routecast.sources import feeds as fd

START = dt.datetime(2026, 3, 4)


class MapState(dict):
    """A map state held in memory."""

    def iterator(self):
        return iter(list(self.items()))

    def updateValue(self, key, value):
        self[key] = value

    def removeKey(self, key):
        self.pop(key, None)


def _event(n, kind, record, travel=None):
    return {"kind": kind, "feed": {"request": fd.REQUEST_FEED, "update": fd.TRAIN_FEED}.get(kind, fd.DEPARTURE_FEED),
            "feed_rank": 0, "partition": 0, "offset": n, "event_ts": pd.Timestamp(START) + pd.Timedelta(minutes=n),
            "record_id": record, "travel_id": travel, "travel_type": "TRAIN" if kind == "update" else None,
            "departure_time": None, "arrival_time": pd.Timestamp(START) + pd.Timedelta(days=1) if kind == "update" else None,
            "headers": "[]"}


def test_a_version_that_is_current_all_day_takes_few_rows(spark):
    row = (START, START + dt.timedelta(hours=23, minutes=7), "A", "B", "t", START, START, "train_feed", 0, 1, "update", "train_feed", 0, 2)
    versions = spark.createDataFrame([row], (
        "event_ts timestamp, end_event_ts timestamp, departure_location string, arrival_location string, travel_id string, "
        "departure_time timestamp, arrival_time timestamp, feed string, partition int, offset bigint, ended_by string, "
        "end_feed string, end_partition int, end_offset bigint"))
    assert 1 <= legs(versions, F.lit(START + dt.timedelta(days=2)).cast("timestamp")).count() <= 16
