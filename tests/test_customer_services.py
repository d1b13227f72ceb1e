"""Connections, digests, punctuality and recovered records against plain loops over random records."""

import datetime as dt
import json
from collections import defaultdict

import pytest
from routecast.operators.connections import best_connections
from routecast.operators.digests import daily_digests
from routecast.operators.event_log import order_events, unordered_events
from routecast.operators.punctuality import travel_punctuality
from routecast.plans.replay import Replay
from routecast.session import materialize
from routecast.sources import feeds as fd
from tests import model
from tests.random_feeds import in_order, naive, random_events, typed_frames

UPDATES = (fd.TRAIN_FEED, fd.PLANE_FEED)


def _connections(events):
    live, rows = defaultdict(dict), []
    for e in in_order(events):
        route = (e["departure_location"], e["arrival_location"])
        if e["feed"] in UPDATES:
            live[route][e["travel_id"]] = e
        elif e["feed"] == fd.DEPARTURE_FEED:
            live[route].pop(e["travel_id"], None)
        elif not live[route]:
            found = []
            for (start, change), firsts in list(live.items()):
                for a in firsts.values() if start == route[0] else ():
                    for b in live[change, route[1]].values():
                        if a["departure_time"] and b["departure_time"] and e["event_ts"] <= a["departure_time"] and a["arrival_time"] <= b["departure_time"]:
                            found.append((b["arrival_time"], change, a["travel_id"], b["travel_id"], a, b))
            if found:
                _, change, _, _, a, b = min(found, key=lambda f: f[:4])
                rows.append((e["partition"], e["offset"], e["event_ts"], e["id"], route[0], change, route[1],
                             a["travel_id"], a["departure_time"], a["arrival_time"], b["travel_id"], b["departure_time"], b["arrival_time"]))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_connections(spark, seed):
    events = random_events(seed, 700, "ABCDEF", travels=2)
    replay = Replay({}, typed=typed_frames(spark, events))
    parked = replay.rules.parked()
    got = best_connections(parked.withColumnRenamed("record_id", "id") if "record_id" in parked.columns else parked, replay.versions)
    expected = _connections(events)
    assert len(expected) > 10
    assert sorted(naive(got.collect())) == sorted(naive(expected))


def test_no_parked_requests(spark):
    replay = Replay({}, typed=typed_frames(spark, random_events(1, 9)))
    assert best_connections(replay.rules.parked().where("false"), replay.versions).count() == 0


def _trips(events):
    """(route, travel type, departure delay, arrival delay) of every ended trip."""
    trips, micros = {}, lambda a, b: None if a is None or b is None else (a - b) // dt.timedelta(microseconds=1)
    for e in in_order(events):
        if e["feed"] == fd.REQUEST_FEED:
            continue
        key = (e["departure_location"], e["arrival_location"], e["travel_id"])
        if e["feed"] == fd.DEPARTURE_FEED:
            if key in trips:
                first, _ = trips.pop(key)
                yield (key[:2], first["travel_type"], micros(e["effective_departure_time"], first["departure_time"]),
                       micros(e["expected_arrival_time"], first["arrival_time"]))
            continue
        first, last = trips.get(key, (None, None))
        if first is None or last and e["departure_time"] and e["departure_time"] - last >= dt.timedelta(hours=12):
            first, last = e, None
        trips[key] = first, e["departure_time"] or last


@pytest.mark.parametrize("block", [1, 64])
def test_punctuality(spark, block):
    events = random_events(3, 600, "ABC")
    log = order_events(unordered_events(typed_frames(spark, events, fd.FEEDS[1:]), departure_times=True), block_size=block)
    groups = defaultdict(list)
    for route, kind, departure, arrival in _trips(events):
        groups[(*route, kind)].append((departure, arrival))
    got = {tuple(r[:3]): r for r in travel_punctuality(materialize(log), 3600).collect()}
    assert set(got) == set(groups) and len(groups) > 5
    for key, delays in groups.items():
        departures, arrivals = ([d for d in column if d is not None] for column in zip(*delays))
        mean = lambda d: pytest.approx(sum(d) / len(d) / 1e6) if d else None
        assert tuple(got[key][3:]) == (len(delays), sum(d > 3_600_000_000 for d in departures), mean(departures), mean(arrivals),
                                       max(departures, default=None))


@pytest.mark.parametrize("seed", [4, 5])
def test_daily_digests(spark, seed):
    events = random_events(seed, 600, "ABC")
    asked = [e for e in in_order(events) if e["feed"] == fd.REQUEST_FEED]
    customer = {(e["partition"], e["offset"]): [None, 1, 2][e["offset"] % 3] for e in asked}
    customers = spark.createDataFrame([(*k, c) for k, c in customer.items()], "partition int, offset long, customer_id long")
    days = {}
    place = lambda a: (a["event_ts"], fd.FEED_RANK[a["trigger_feed"]], a["trigger_partition"], a["trigger_offset"])
    for a in sorted(model.replay(events), key=place):
        route = (a["departure_location"], a["arrival_location"])
        owner = [customer[e["partition"], e["offset"]] for e in asked
                 if (e["departure_location"], e["arrival_location"], e["id"]) == (*route, a["id"])
                 and (e["event_ts"], 2, e["partition"], e["offset"]) <= place(a)][-1]
        if owner is not None:
            key = (owner, a["event_ts"].date(), *route, a["id"])
            days[key] = (days.get(key, (0,))[0] + 1, *(a[c] for c in (
                "travel_id", "travel_type", "departure_time", "arrival_time", "reason", "event_ts")))
    got = daily_digests(Replay({}, typed=typed_frames(spark, events), block_size=4).rules, customers).collect()
    assert len(days) > 30 and sorted(naive(got), key=str) == sorted(naive([k + v for k, v in days.items()]), key=str)


def _raw(events, unknown):
    """Events as landed records; those whose offset is in ``unknown`` carry one more field."""
    for e in events:
        names = {f.column: f.json_name for f in fd.SPECS[e["feed"]].fields}
        value = {j: v.isoformat().replace("+00:00", "Z") if isinstance(v := e[c], dt.datetime) else v for c, j in names.items()}
        value |= {"platform": {"any": 1}} if e["offset"] in unknown else {}
        yield e["feed"], (None, json.dumps(value).encode(), e["event_ts"], e["partition"], e["offset"], [])
