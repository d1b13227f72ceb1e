"""Decoding, validation and JSON export of the landed feeds."""

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import functions as F

from routecast.sources import feeds as fd

TS = dt.datetime(2026, 3, 4, 8, 0, tzinfo=dt.timezone.utc)


def _raw(spark, values):
    rows = [(f"k{i}", None if v is None else v.encode("utf-8") if isinstance(v, str) else v,
             TS, 0, i, []) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, fd.RAW_SCHEMA)


# Made-up payloads for the test, covering every dead-letter reason and the time formats.
TRAIN_VALUES = [
    '{"updateId":"u1","travelId":"A#B#1_TRAIN","departureLocation":"A","arrivalLocation":"B",'
    '"departureTime":1772611200.123456789,"arrivalTime":"2026-03-04T09:00:00+01:00[Europe/Paris]"}',
    '{"updateId":null,"travelId":"A#B#2_TRAIN","departureLocation":" a","arrivalLocation":"B",'
    '"departureTime":null,"arrivalTime":"2026-03-04T08:00:00.000000417Z"}',
    None,
    '{"updateId":"u3","travelId":"A#B#3_TRAIN","departureLoca',
    '[]',
    '"ok"',
    '42',
    '',
    '{"updateId":"u4","travelId":"A#B#4_TRAIN","departureLocation":"A","arrivalLocation":"B",'
    '"arrivalTime":1772611200.000000000,"platform":"9"}',
    '{"updateId":"u5","travelId":"A#B#5_TRAIN","departureLocation":"A","arrivalLocation":"B",'
    '"arrivalTime":"TBD"}',
    '{"updateId":"u6","travelId":"A#B#6_TRAIN","departureLocation":"A","arrivalLocation":"B",'
    '"arrivalTime":"2026-02-30T25:00:00Z"}',
    '{"updateId":7,"travelId":"A#B#7_TRAIN","departureLocation":"A","arrivalLocation":"B",'
    '"arrivalTime":1772611200}',
    '{"updateId":"u8","travelId":null,"departureLocation":"A","arrivalLocation":"B",'
    '"arrivalTime":1772611200}',
    '{"updateId":"u9","travelId":"A#B#9_TRAIN","departureLocation":"A","arrivalLocation":"B"}',
    '{"UpdateId":"u10","travelId":"A#B#10_TRAIN","departureLocation":"A","arrivalLocation":"B",'
    '"arrivalTime":1772611200}',
    '{"updateId":"u11","travelId":"A#B#11_TRAIN","departureLocation":"A","arrivalLocation":"B",'
    '"departureTime":"2026-03-04T07:30Z","arrivalTime":-1.5}',
]
EXPECTED_ERRORS = [None, None, "null_value", "not_object", "not_object", "not_object", "not_object",
                   "not_object", "unknown_field", "bad_time", "bad_time", "wrong_type",
                   "missing_field", "missing_field", "unknown_field", None]


def test_classify_reasons(spark):
    got = fd.classify(_raw(spark, TRAIN_VALUES), fd.TRAIN_FEED).orderBy("offset").collect()
    assert [r["error"] for r in got] == EXPECTED_ERRORS


# Made-up broken payloads: the good one with text behind it, joined, in single quotes, and so on.
GOOD = ('{"updateId":"u","travelId":"A#B#1_TRAIN","departureLocation":"A","arrivalLocation":"B",'
        '"arrivalTime":1772611200}')


@pytest.mark.parametrize("payload, reason", [
    (GOOD, None),
    (GOOD + " xyz", "not_object"),
    (GOOD + GOOD, "not_object"),
    (GOOD + "],[", "not_object"),
    (GOOD + ',"x":1', "not_object"),
    (GOOD.replace('"', "'"), "not_object"),
    (GOOD.replace('"u"', '"u\nv"'), "not_object"),
    (GOOD.replace('"u"', '{"a":1,"a":2}'), "wrong_type"),
    (GOOD.replace("1772611200", "1772611200000000"), "bad_time"),
    (GOOD.replace("1772611200", "1772611200000"), "bad_time"),
    (GOOD.replace("1772611200", "1e28"), "bad_time"),
    ('{"a":1},"v":' + GOOD, "not_object"),
    (GOOD.replace("1772611200", '"2026-03-04T08:00:00z"'), "bad_time"),
    (GOOD.replace("1772611200", '"+12026-03-04T08:00:00Z"'), "bad_time"),
    (GOOD[:-1] + ',"platform":{"a":[1]}}', "unknown_field"),
])
def test_malformed_payloads_are_set_aside(spark, payload, reason):
    assert [r["error"] for r in fd.classify(_raw(spark, [payload]), fd.TRAIN_FEED).collect()] == [reason]


@pytest.mark.parametrize("time", ["1772611200.9999999999", '"2026-03-04T08:00:00.9999999999Z"', '"2026-03-04T09:00:00.999999999999+01:00[x]"'])
def test_long_fractions_are_truncated(spark, time):
    raw = _raw(spark, [GOOD.replace("1772611200", time)])
    assert fd.decode(raw, fd.TRAIN_FEED).first()["arrival_time"] == dt.datetime(2026, 3, 4, 8, 0, 0, 999999)


def test_ignored_fields_may_hold_anything(spark):
    raw = _raw(spark, [GOOD[:-1] + f',"{name}":{held}}}' for name, held in [("platform", '{"a":[1]}'), ("platform", "null"), ("Platform", "1")]])
    got = fd.classify(raw, fd.TRAIN_FEED, ignored=["platform"]).orderBy("offset").collect()
    assert [r["error"] for r in got] == [None, None, "unknown_field"]


def test_invalid_utf8_is_not_object(spark):
    got = fd.classify(_raw(spark, [b'{"id":"\xff","departureLocation":"A","arrivalLocation":"B"}']),
                      fd.REQUEST_FEED).collect()
    assert got[0]["error"] == "not_object"


def test_decoded_times_and_bytes(spark):
    rows = {r["offset"]: r for r in fd.decode(_raw(spark, TRAIN_VALUES), fd.TRAIN_FEED).collect()}
    assert sorted(rows) == [0, 1, 15]
    first = rows[0]
    assert first["departure_time"] == dt.datetime(2026, 3, 4, 8, 0, 0, 123456)
    assert first["arrival_time"] == dt.datetime(2026, 3, 4, 8, 0)
    assert first["travel_type"] == "TRAIN"
    second = rows[1]
    assert second["update_id"] is None and second["departure_time"] is None
    assert second["departure_location"] == " a"
    assert second["arrival_time"] == dt.datetime(2026, 3, 4, 8, 0)
    # Negative epochs truncate toward the past.
    assert rows[15]["arrival_time"] == dt.datetime(1969, 12, 31, 23, 59, 58, 500000)


def test_landed_copies_count_once(spark):
    raw = _raw(spark, TRAIN_VALUES[:2])
    doubled = raw.unionByName(raw)
    assert fd.decode(doubled, fd.TRAIN_FEED).count() == 2
    bad = _raw(spark, [None, "[]"])
    assert fd.dead_letters(bad.unionByName(bad), fd.TRAIN_FEED).count() == 2


def test_choosing_valid_rows_does_not_decode_again(spark):
    rows = fd.valid_rows(fd.classify(_raw(spark, [GOOD]), fd.TRAIN_FEED), fd.TRAIN_FEED)
    assert "Filter" not in rows._jdf.queryExecution().optimizedPlan().toString()
    assert rows.count() == 1


def test_plain_payloads_decode_without_parsing(spark):
    plain = ('{"updateId":"u","travelId":"A#B#1_TRAIN","departureLocation":" a","arrivalLocation":"",'
             '"departureTime":1772611200.123456789,"arrivalTime":0.000000999}')
    # Made-up variants that only parsing tells apart: blanks, an escape, another order, and a line behind the object.
    others = [plain.replace(":", ": "), plain.replace('"u"', '"\\u0075"'),
              '{"travelId":"A#B#1_TRAIN","updateId":"u",' + plain.split(",", 2)[2], plain + "\n"]
    pattern = fd.plain_pattern(fd.SPECS[fd.TRAIN_FEED])
    rows = fd.classify(_raw(spark, [plain, *others]), fd.TRAIN_FEED).withColumn(
        "plain", F.col("value").cast("string").rlike(pattern)).orderBy("offset").collect()
    assert [r["plain"] for r in rows] == [True, False, False, False, False]
    values = [[r[c] for c in ("error", *fd.SPECS[fd.TRAIN_FEED].columns)] for r in rows]
    assert values == [values[0]] * 5
    assert values[0][:5] == [None, "u", "A#B#1_TRAIN", " a", ""]
