"""A plain sequential model of the alert rules, used only as a test oracle.

It applies records one at a time, exactly as the rules read: per route, in
(event_ts, feed rank, partition, offset) order, with dictionaries for the
timetable, the active requests and the waiting requests.
"""

from __future__ import annotations

from collections import defaultdict

FEED_RANK = {"train_feed": 0, "plane_feed": 1, "request_feed": 2, "departure_feed": 3}


def replay(events):
    """``events``: dicts with feed, partition, offset, event_ts and the typed fields.

    Returns alert dicts with the replay columns.
    """
    by_route = defaultdict(list)
    for e in events:
        by_route[(e["departure_location"], e["arrival_location"])].append(e)
    alerts = []
    for route, evs in by_route.items():
        evs.sort(key=lambda e: (e["event_ts"], FEED_RANK[e["feed"]], e["partition"], e["offset"]))
        timetable, active, waiting = {}, {}, {}
        for e in evs:
            trig = dict(trigger_feed=e["feed"], trigger_partition=e["partition"],
                        trigger_offset=e["offset"], event_ts=e["event_ts"])
            if e["feed"] == "request_feed":
                best = _best(timetable)
                if best is not None:
                    a = _alert(e["id"], route, best, None, None, None, trig)
                    active[e["id"]] = a
                    waiting.pop(e["id"], None)
                    alerts.append(a)
                else:
                    waiting.setdefault(e["id"], e)
            elif e["feed"] in ("train_feed", "plane_feed"):
                timetable[e["travel_id"]] = e
                best = _best(timetable)
                for rid, prev in list(active.items()):
                    a = _alert(rid, route, best, prev["travel_id"], e["update_id"], None, trig)
                    active[rid] = a
                    alerts.append(a)
                for rid in list(waiting):
                    a = _alert(rid, route, e, None, e["update_id"], None, trig)
                    active[rid] = a
                    alerts.append(a)
                waiting.clear()
            else:
                timetable.pop(e["travel_id"], None)
                for rid, prev in list(active.items()):
                    if prev["travel_id"] == e["travel_id"]:
                        a = dict(prev, update_id=e["id"], reason="DEPARTED", **trig)
                        alerts.append(a)
                        del active[rid]
    return alerts


def _best(timetable):
    if not timetable:
        return None
    return min(timetable.values(), key=lambda t: (t["arrival_time"], t["travel_id"].encode()))


def _alert(rid, route, travel, last_travel_id, update_id, reason, trig):
    return dict(
        id=rid, travel_id=travel["travel_id"], last_travel_id=last_travel_id,
        update_id=update_id, travel_type=travel["travel_type"],
        departure_location=route[0], arrival_location=route[1],
        departure_time=travel["departure_time"], arrival_time=travel["arrival_time"],
        reason=reason, **trig,
    )


def timetable(events):
    """Versions (with what ends them), the live timetable and the timeline, record by record.

    Returns (versions, live, timeline, best): versions keyed by (feed, partition, offset) of
    the update -> end record or None; live as a set of (route, travel_id, update record);
    timeline as {(route, feed, partition, offset): (prev best travel id, best travel id)};
    best as {route: travel id} for routes with a live travel at the end.
    """
    by_route = defaultdict(list)
    for e in events:
        by_route[(e["departure_location"], e["arrival_location"])].append(e)
    versions, live, line, best = {}, set(), {}, {}
    for route, evs in by_route.items():
        evs.sort(key=lambda e: (e["event_ts"], FEED_RANK[e["feed"]], e["partition"], e["offset"]))
        table, current = {}, {}
        for e in evs:
            ident = (e["feed"], e["partition"], e["offset"])
            before = _best(table)
            if e["feed"] in ("train_feed", "plane_feed"):
                tid = e["travel_id"]
                if tid in current:
                    versions[current[tid]] = ident
                current[tid] = ident
                versions[ident] = None
                table[tid] = e
            elif e["feed"] == "departure_feed":
                tid = e["travel_id"]
                if tid in current:
                    versions[current.pop(tid)] = ident
                table.pop(tid, None)
            after = _best(table)
            line[(route, *ident)] = (before and before["travel_id"], after and after["travel_id"])
        for tid, ident in current.items():
            live.add((route, tid, ident))
        if table:
            best[route] = _best(table)["travel_id"]
    return versions, live, line, best
