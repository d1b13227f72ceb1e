"""Small landed feeds built from scenario scripts, for rule tests.

A script is a list of steps applied one second apart on 2024-01-01 UTC:

* ``("R", request_id)`` a request on ATL->DFW,
* ``("U", update_id, travel, "HH:MM")`` an update of travel ``travel`` (e.g.
  ``8_TRAIN``, departing 08:00) arriving at HH:MM,
* ``("D", departure_id, travel)`` a departure of that travel (``None`` travel
  gives a record without travelId),

with an optional last element ``"DEP#ARR"`` to use another route.
"""

from __future__ import annotations

import datetime as dt
import json

from routecast.sources.feeds import FEEDS, RAW_SCHEMA

DAY = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
STEP_LEN = {"R": 2, "U": 4, "D": 3}
START = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)


def _epoch(t: dt.datetime) -> str:
    return f"{int(t.timestamp())}.000000000"


def _hhmm(text: str) -> dt.datetime:
    h, m = text.split(":")
    return DAY + dt.timedelta(hours=int(h), minutes=int(m))


def build(script, base_route="ATL#DFW"):
    """Raw feed rows per feed name for a scenario script."""
    rows = {f: [] for f in FEEDS}
    for i, step in enumerate(script):
        kind = step[0]
        route = step[STEP_LEN[kind]] if len(step) > STEP_LEN[kind] else base_route
        dep, arr = route.split("#")
        ts = START + dt.timedelta(seconds=i)
        if kind == "R":
            feed = "request_feed"
            payload = {"id": step[1], "departureLocation": dep, "arrivalLocation": arr}
        elif kind == "U":
            feed = "train_feed" if step[2].endswith("TRAIN") else "plane_feed"
            slot = int(step[2].split("_")[0])
            payload = {
                "updateId": step[1], "travelId": f"{base_route}#{step[2]}",
                "departureLocation": dep, "arrivalLocation": arr,
                "departureTime": _epoch(DAY + dt.timedelta(hours=slot)),
                "arrivalTime": _epoch(_hhmm(step[3])),
            }
        else:
            feed = "departure_feed"
            payload = {
                "id": step[1], "travelId": None if step[2] is None else f"{base_route}#{step[2]}",
                "departureLocation": dep, "arrivalLocation": arr,
                # Deliberately different from the timetable: alerts must not use them.
                "effectiveDepartureTime": _epoch(DAY + dt.timedelta(hours=23)),
                "expectedArrivalTime": _epoch(DAY + dt.timedelta(hours=23, minutes=59)),
            }
        text = json.dumps(payload, separators=(",", ":"))
        for name in ("departureTime", "arrivalTime", "effectiveDepartureTime", "expectedArrivalTime"):
            if name in payload:
                text = text.replace(f'"{name}":"{payload[name]}"', f'"{name}":{payload[name]}')
        rows[feed].append((payload.get("id") or payload.get("travelId"), text.encode(), ts, 0,
                           len(rows[feed]), []))
    return rows


def raw_frames(spark, script, base_route="ATL#DFW"):
    rows = build(script, base_route)
    return {f: spark.createDataFrame(rows[f], RAW_SCHEMA) for f in FEEDS}


def alert_tuple(a):
    """(id, short travel, arrival HH:MM, short last travel, update id, reason)."""
    def short(t):
        return None if t is None else t.split("#")[-1]
    arr = a["arrival_time"]
    return (a["id"], short(a["travel_id"]), None if arr is None else arr.strftime("%H:%M"),
            short(a["last_travel_id"]), a["update_id"], a["reason"])
