"""The alert rules on hand-written scenarios and against the sequential model."""

import os
from collections import Counter

import pytest

from routecast.operators.alerts import ALERT_COLUMNS
from routecast.plans.replay import Replay
from tests import model
from tests.scenarios import alert_tuple, raw_frames

SCENARIOS = {
    # Basic scenarios: answer, wait, release, depart, unknown travel.
    "F1": ([("U", "u1", "8_TRAIN", "12:00"), ("R", "r1"), ("U", "u2", "8_PLANE", "11:58"),
            ("U", "u3", "5_PLANE", "07:00", "X#Y")],
           [("r1", "8_TRAIN", "12:00", None, None, None),
            ("r1", "8_PLANE", "11:58", "8_TRAIN", "u2", None)]),
    "F2": ([("R", "r1")], []),
    "F3": ([("R", "r1"), ("U", "u1", "8_TRAIN", "12:00")],
           [("r1", "8_TRAIN", "12:00", None, "u1", None)]),
    "F4": ([("R", "r1"), ("U", "u1", "8_TRAIN", "12:00"), ("D", "d1", "8_TRAIN")],
           [("r1", "8_TRAIN", "12:00", None, "u1", None),
            ("r1", "8_TRAIN", "12:00", None, "d1", "DEPARTED")]),
    "F5": ([("U", "u1", "8_TRAIN", "12:00"), ("D", "d1", "8_TRAIN")], []),
    "F6": ([("D", "d1", "8_TRAIN")], []),
    # Edge cases.
    "E1": ([("U", "u1", "8_TRAIN", "12:00"), ("R", "r1"), ("U", "u2", "9_PLANE", "15:00")],
           [("r1", "8_TRAIN", "12:00", None, None, None),
            ("r1", "8_TRAIN", "12:00", "8_TRAIN", "u2", None)]),
    "E2": ([("U", "u1", "8_TRAIN", "12:00"), ("U", "u2", "9_PLANE", "13:00"), ("R", "r1"),
            ("U", "u3", "8_TRAIN", "14:00")],
           [("r1", "8_TRAIN", "12:00", None, None, None),
            ("r1", "9_PLANE", "13:00", "8_TRAIN", "u3", None)]),
    "E3": ([("U", "u1", "2_TRAIN", "12:00"), ("U", "u2", "10_TRAIN", "12:00"), ("R", "r1")],
           [("r1", "10_TRAIN", "12:00", None, None, None)]),
    "E4": ([("U", "u1", "8_TRAIN", "12:00"), ("R", "r1"), ("U", "u2", "9_PLANE", "11:00"),
            ("D", "d1", "9_PLANE"), ("U", "u3", "8_TRAIN", "12:30")],
           [("r1", "8_TRAIN", "12:00", None, None, None),
            ("r1", "9_PLANE", "11:00", "8_TRAIN", "u2", None),
            ("r1", "9_PLANE", "11:00", "8_TRAIN", "d1", "DEPARTED")]),
    "E5": ([("U", "u1", "8_TRAIN", "12:00"), ("U", "u2", "9_PLANE", "13:00"), ("R", "r1"),
            ("D", "d1", "9_PLANE")],
           [("r1", "8_TRAIN", "12:00", None, None, None)]),
    "E6": ([("U", "u1", "8_TRAIN", "12:00"), ("D", "d1", "8_TRAIN"), ("R", "r1"),
            ("U", "u2", "8_TRAIN", "12:10")],
           [("r1", "8_TRAIN", "12:10", None, "u2", None)]),
    "E7": ([("R", "r1"), ("R", "r1"), ("R", "r2"), ("U", "u1", "8_TRAIN", "12:00")],
           [("r1", "8_TRAIN", "12:00", None, "u1", None),
            ("r2", "8_TRAIN", "12:00", None, "u1", None)]),
    "E8": ([("U", "u1", "8_TRAIN", "12:00"), ("R", "r1"), ("R", "r1"), ("D", "d1", "8_TRAIN")],
           [("r1", "8_TRAIN", "12:00", None, None, None),
            ("r1", "8_TRAIN", "12:00", None, None, None),
            ("r1", "8_TRAIN", "12:00", None, "d1", "DEPARTED")]),
    "E9": ([("R", "r1"), ("U", "u1", "8_TRAIN", "12:00"), ("U", "u1", "8_TRAIN", "12:00")],
           [("r1", "8_TRAIN", "12:00", None, "u1", None),
            ("r1", "8_TRAIN", "12:00", "8_TRAIN", "u1", None)]),
    "E10": ([("U", "u1", "8_TRAIN", "12:00", "DFW#ATL"), ("R", "r1")], []),
    "E11": ([("U", "u1", "8_TRAIN", "12:00", "ATL#DFWX"), ("R", "r1")], []),
    "E12": ([("U", "u1", "8_TRAIN", "12:00"), ("D", "d1", None), ("R", "r1")],
            [("r1", "8_TRAIN", "12:00", None, None, None)]),
}


def _alerts(spark, script, block_size=64):
    replay = Replay(raw_frames(spark, script), block_size=block_size)
    return [r.asDict() for r in replay.alerts.collect()]


@pytest.mark.parametrize("name", sorted(SCENARIOS))
def test_scenario(spark, name):
    script, expected = SCENARIOS[name]
    got = _alerts(spark, script)
    assert Counter(map(alert_tuple, got)) == Counter(expected)


def test_small_blocks_change_nothing(spark):
    """Blocks of one or two positions exercise every cross-block path of the joins."""
    script = SCENARIOS["E4"][0] + [("R", "r2"), ("U", "u4", "7_PLANE", "10:00"),
                                   ("D", "d2", "7_PLANE"), ("R", "r3"), ("R", "r3")]
    for block in (1, 2, 3):
        got = _alerts(spark, script, block_size=block)
        ref = _alerts(spark, script, block_size=64)
        assert Counter(map(alert_tuple, got)) == Counter(map(alert_tuple, ref))


def _model_events(replay):
    events = []
    for feed, df in replay.typed.items():
        for r in df.drop("headers").collect():
            d = r.asDict()
            d["feed"] = feed
            events.append(d)
    return events


def _key(a):
    return tuple(a[c] for c in ALERT_COLUMNS)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_sequential_model(spark, data_dir, folder):
    replay = Replay.from_folder(spark, os.path.join(data_dir, folder), block_size=4)
    expected = Counter(_key(a) for a in model.replay(_model_events(replay)))
    got = Counter(_key(r.asDict()) for r in replay.alerts.collect())
    assert got == expected
