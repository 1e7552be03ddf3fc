"""Decoding, typing and fault injection on lines that are deliberately odd; all are made up."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from sensorlake.functions import parsing
from sensorlake.operators import faults, raw, silver
from sensorlake.plans.layers import Layers
from tests import brute

LINES = [
    '{"event_id":"e1","device_id":"d","temperature":18.50,"humidity":1E2,"co2":1e400,"battery":12345678901234567890}',
    '{"event_id":"a"},0]', '{"event_id":"a"}],[0', '{"event_id":"a"},{"event_id":"b"}', '{"event_id":"a"}],{"b":1}',
    '{"event_id":"a"}, 0], {"event_id":"b"}', '{"event_id":"a"} x', '[{"event_id":"a"}]', '{"event_id":"a"}}',
    '{"event_id":"a","diag":[1,{"co2":2.50}],"co2":7,"temperature":-0.10,"humidity":18.0,"battery":"3.50"}',
    '{"temperature":0.0005,"humidity":12345678.5,"co2":-0,"battery":[1.50, 2],"status":{"a": [1, {"co2": 3.0}], "b":"}"}}',
    '{"temperature":18.50,"diag":{"temperature":18.500},"status":"a\\"b: 1.50, {","co2" : 1E2 , "battery":1.0,"battery":2.50}',
    '{"\\u0063o2":7.10,"humidity":[ ],"battery":null,"temperature":true,"status":"[1, 2]","event_id":"é😀\\n","device_id":9.990}',
    '{}', '{"diag":[' + '"x",' * 5000 + '1.50],"co2":0.0001}', '{"diag":"' + "y\\\\" * 20000 + '","co2":2.50}',
]

# Flat objects without escapes, keys in any order; and lines that only look like them.
PLAIN = [
    '{"event_id":"e1","device_id":"d","timestamp":"2026-03-03T03:21:35","temperature":18.50,"humidity":1E2,"co2":-0,"battery":9,"status":"OK"}',
    ' { "status" : "null" ,\t"extra": -1.5e-3, "battery" :null, "co2": true,"event_id": "","é, {:}": "[}" } '.strip(),
    '{"co2":5,"co2":"x","battery":"7","battery":null,"humidity":"a","humidity":1.10}', '{"_corrupt":1,"temperature":"é😀\x7f$1"}',
]
NOT_PLAIN = [
    '{"co2":05}', '{"co2":1.}', '{"co2":.5}', '{"co2":+5}', '{"co2":5,}', '{"co2":5 "battery":1}', '{"co2":nullx}', '{"co2":NaN}', '{,"co2":5}',
    '{"co2":"a\x01b"}', '{"a\tb":1}', '{"co2":5}}', '{"co2":5}{"co2":6}', '{"co2"}', '{"co2":}', "{'co2':5}", '{co2:5}', '{"co2":"a\\nb"}',
    '{"co2":[1]}', "\x01{}", "\x01", '{"co2":1' + "0" * 150 + "}", '{"co2":5\xa0}', '{"co2":5}x', '{"co2":- 5}', '{"co2":True}',
]


def test_plain_lines_need_no_parser(spark):
    frame = spark.createDataFrame([(t,) for t in PLAIN + NOT_PLAIN], "text string")
    found = frame.select("text", F.coalesce(parsing.plain_values(F.col("text"))[0] == "", F.lit(False))).collect()
    assert dict(map(tuple, found)) == dict.fromkeys(PLAIN, True) | dict.fromkeys(NOT_PLAIN, False)


@pytest.mark.parametrize("lines", [LINES, PLAIN, NOT_PLAIN])
def test_lines_decode_as_written(spark, lines):
    frame = spark.createDataFrame(list(enumerate(lines)), "arrival_seq long, text string")
    for row in raw.decode(frame).collect():
        expected = brute.decode(lines[row.arrival_seq])
        assert row.json_error == (expected is None)
        assert {f: row[f] for f in brute.FIELDS} == (expected or dict.fromkeys(brute.FIELDS))


@pytest.mark.parametrize("text, whole, number", [
    ("100.9999999999999999999", 100, 101.0), ("-0.9", 0, -0.9), (".5", 0, 0.5), ("+7.", 7, 7.0), ("1.5e2", 150, 150.0),
    ("18.5\n", None, None), (" 1", None, None), ("99999999999", None, 99999999999.0),
])
def test_numbers_read_in_full(spark, text, whole, number):
    row = ("2026-03-03T03:21:35\n", text, text, 1, False, "e", "d", text, text, "OK")
    names = "timestamp string, co2 string, temperature string, arrival_seq int, json_error boolean, event_id string, device_id string, battery string, humidity string, status string"
    typed = silver.typed(spark.createDataFrame([row], names)).first()
    assert (typed.co2, typed.temperature, typed.timestamp) == (whole, number, None)


def test_faults_take_ids_of_any_length(spark):
    ids = ["evt_" + "9" * 33 + "0013", "evt_13", "evt_97", "evt_13\n", "evt_" + "1" * 60]
    rows = [(i, "d", 20.0, 50.0, 500, 90, "OK") for i in ids]
    frame = spark.createDataFrame(rows, "event_id string, device_id string, temperature double, humidity double, co2 int, battery int, status string")
    frame = frame.selectExpr("*", "timestamp'2026-03-03 00:00:00' as timestamp")
    found = faults.inject_duplicates(faults.inject_faults(frame)).collect()
    kinds = {r.event_id: r.fault for r in found}
    for i in ids[:2]:
        assert kinds[i] == faults.FAULT_KINDS[int(i[4:]) // 10 % 8]
    assert [kinds[i] for i in ids[2:]] == [None] * 3
    assert sorted(r.copy for r in found if r.event_id == "evt_97") == [False, True]


def test_each_line_is_parsed_once(spark, small_dir):
    plan = Layers(spark, small_dir).filtered._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"from_json\(", plan)) == 1


def test_plain_lines_need_no_second_parse(spark):
    texts = {'{"a":1}': True, '{"a":{"b":1}}': True, '{"a":"}"}': True, '{"a":1} {}': False, '{"a":1},0]}': False}
    frame = spark.createDataFrame([(t,) for t in texts], "text string")
    found = frame.select("text", parsing.ends_with_first_value(F.col("text")), parsing.is_respelled(F.col("text"))).collect()
    assert {r[0]: r[1] for r in found} == texts and not any(r[2] for r in found)


def test_times_of_raw_validation(spark):
    times = {
        "2026-03-03T03:21:35": True, "2026-3-3T3:1:5": True, "2024-02-29T00:00:00": True, "2026-02-29T00:00:00": False, "0000-01-01T00:00:00": False,
        "2026-02-28T24:00:00": False, "2026-02-28T23:60:00": False, "2026-13-1T0:0:0": False, "2026-03-03T03:21:35Z": False, "": False,
    }
    found = spark.createDataFrame([(t,) for t in times], "t string").select("t", parsing.raw_timestamp_ok(F.col("t"))).collect()
    assert dict(map(tuple, found)) == times
