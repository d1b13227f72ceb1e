"""Random valid records of the four feeds over few stations, for comparison with plain loops."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import types as T

from routecast.sources import feeds as fd

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
PLACE = ["event_ts", "partition", "offset"]


def random_events(seed: int, n: int = 400, stations: str = "ABCD", days: int = 3, travels: int = 3) -> list[dict]:
    """Records in no order, several at one instant, with reused travel ids and some null times."""
    rng = random.Random(seed)
    time = lambda spread: START + dt.timedelta(minutes=30 * rng.randrange(48 * days + spread))
    events = []
    for offset in range(n):
        dep, arr = rng.sample(stations, 2)
        feed = rng.choices(fd.FEEDS, [3, 3, 2, 2])[0]
        e = dict(feed=feed, partition=offset % 3, offset=offset, event_ts=time(0), departure_location=dep, arrival_location=arr, headers=[])
        travel = f"{dep}#{arr}#{rng.randrange(travels)}"
        if feed == fd.REQUEST_FEED:
            e |= dict(id=f"r{rng.randrange(12)}")
        elif feed == fd.DEPARTURE_FEED:
            e |= dict(id=f"d{offset}", travel_id=travel, effective_departure_time=rng.choice([None, time(9), time(9)]),
                      expected_arrival_time=rng.choice([None, time(9)]))
        else:
            e |= dict(update_id=rng.choice([None, f"u{offset}"]), travel_id=travel, departure_time=rng.choice([None, time(20), time(20)]),
                      arrival_time=time(30), travel_type=fd.SPECS[feed].travel_type)
        events.append(e)
    return events


def typed_frames(spark, events, feeds=fd.FEEDS):
    """The events as typed feeds, as the decoders return them."""
    frames = {}
    for feed in feeds:
        spec = fd.SPECS[feed]
        fields = [T.StructField(f.column, T.TimestampType() if f.is_time else T.StringType()) for f in spec.fields]
        fields += [T.StructField("travel_type", T.StringType())] * bool(spec.travel_type)
        schema = T.StructType([*fields, *[f for f in fd.RAW_SCHEMA if f.name in fd.ENVELOPE]])
        frames[feed] = spark.createDataFrame([tuple(e.get(c) for c in schema.names) for e in events if e["feed"] == feed], schema)
    return frames


def in_order(events):
    return sorted(events, key=lambda e: (e["event_ts"], fd.FEED_RANK[e["feed"]], e["partition"], e["offset"]))


def naive(rows):
    """Rows with timestamps of one time zone, as Spark returns them."""
    return [tuple(v.astimezone(dt.timezone.utc).replace(tzinfo=None) if isinstance(v, dt.datetime) else v for v in r) for r in rows]


