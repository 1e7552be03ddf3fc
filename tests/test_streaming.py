"""Streaming jobs over small landed files, checked against the plain-Python rules.

The lines are made up for the test. They put copies of one event id inside one file in
reverse arrival order, resends in later files, a bad reading followed by a good resend,
blank and broken lines, so the result depends on state kept across micro-batches.
"""

from __future__ import annotations

import json
import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sensorlake.session import run_dir
from sensorlake.streaming import device_state, gold_stream, raw_stream, silver_stream
from sensorlake.streaming.sources import landing_stream
from tests import brute


def _reading(eid, dev="snr-a", ts="2026-03-01T10:00:00", temp=21.0, hum=50.0, co2=450, bat=80, status="OK"):
    return json.dumps({"event_id": eid, "device_id": dev, "timestamp": ts, "temperature": temp,
                       "humidity": hum, "co2": co2, "battery": bat, "status": status})


# Each inner list is one landed file: (arrival_seq, line), not sorted within the file.
FILES = [
    [
        (3, _reading("e1", temp=22.5)),
        (1, _reading("e1", temp=21.0)),
        (2, _reading("e2", ts="not-a-date")),
        (4, "   "),
        (5, '{"event_id": "e3", "device_id": "snr-b"'),
        (6, _reading("e4", dev="snr-b", ts="2026-03-01T11:05:00", co2=1500, bat=10)),
    ],
    [
        (7, _reading("e2", ts="2026-03-01T10:30:00")),
        (8, _reading("e5", dev="", ts="2026-03-01T10:40:00")),
        (9, _reading("e6", dev="snr-b", ts="2026-03-01T11:05:00", temp=30.0)),
        (10, _reading("e1", temp=25.0)),
    ],
    [
        (11, _reading("e7", ts="2026-03-01T09:00:00", temp=-50.0)),
        (12, _reading("e7", ts="2026-03-01T09:00:00", temp=19.0)),
        (13, _reading("e8", dev="snr-b", ts="2026-03-01T08:00:00", hum=80.0)),
        (14, "[1, 2]"),
    ],
]


def _land(folder, files):
    os.makedirs(folder, exist_ok=True)
    clock = time.time() - 1000
    for i, rows in enumerate(files):
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        table = pa.table({"arrival_seq": pa.array([r[0] for r in rows], pa.int64()),
                          "line": pa.array([r[1] for r in rows], pa.string())})
        pq.write_table(table, path)
        clock += 10
        os.utime(path, (clock, clock))


def _scanned():
    rows = sorted((seq, None, None, line) for f in FILES for seq, line in f)
    return brute.scan(rows)


@pytest.fixture(scope="module")
def landed(spark):
    work = run_dir(spark, "stream-test").removeprefix("file:")
    _land(f"{work}/landing", FILES)
    return work


def test_raw_stream_matches_rules(spark, landed):
    out = f"{landed}/raw"
    raw_stream.start_raw_validation(
        landing_stream(spark, f"{landed}/landing", 1), out, f"{landed}/cp_raw",
    ).awaitTermination()
    want = brute.classify(_scanned())
    assert raw_stream.read_report(spark, out).collect()[0].asDict() == brute.report(want)
    got_q = sorted(tuple(r) for r in raw_stream.read_quarantine(spark, out).collect())
    assert got_q == sorted((s, t, r) for s, t, _, r in want if r not in (None, "json_errors"))
    got_v = sorted(tuple(r) for r in raw_stream.read_valid(spark, out).collect())
    assert got_v == sorted((s, t) for s, t, _, r in want if r is None)
    history = raw_stream.read_report_history(spark, out).orderBy("batch_id").collect()
    assert len(history) == len(FILES)
    for before, after in zip(history, history[1:]):
        assert all(after[c] >= before[c] for c in ("total_records", "valid_records", "duplicates"))


@pytest.fixture(scope="module")
def streamed_silver(spark, landed):
    path = f"{landed}/silver"
    silver_stream.start_silver(
        landing_stream(spark, f"{landed}/landing", 1), path, f"{landed}/cp_silver",
    ).awaitTermination()
    return path


def test_silver_stream_keeps_earliest_valid_row(spark, streamed_silver):
    want = brute.silver(brute.typed(_scanned()))
    got = {r["event_id"]: r for r in silver_stream.read_silver(spark, streamed_silver).collect()}
    assert set(got) == set(want)
    for eid, w in want.items():
        g = got[eid]
        assert g["arrival_seq"] == w["arrival_seq"]
        assert (g["timestamp"], g["temperature"], g["co2"], g["battery"]) == (
            w["timestamp"], w["temperature"], w["co2"], w["battery"])
        assert (g["year"], g["month"], g["day"], g["hour"]) == (
            w["timestamp"].year, w["timestamp"].month, w["timestamp"].day, w["timestamp"].hour)


def test_gold_and_device_state_follow_silver(spark, landed, streamed_silver):
    source = silver_stream.silver_source(spark, streamed_silver, 1)
    gold_stream.start_hourly_gold(source, f"{landed}/gold", f"{landed}/cp_gold").awaitTermination()
    want = brute.silver(brute.typed(_scanned())).values()
    by_hour = {}
    for r in want:
        by_hour.setdefault(r["timestamp"].strftime("%Y-%m-%d %H:00:00"), []).append(r)
    got = {r["date_hour"]: r for r in gold_stream.read_gold(spark, f"{landed}/gold").collect()}
    assert set(got) == set(by_hour)
    for hour, rows in by_hour.items():
        assert got[hour]["num_events"] == len(rows)
        assert got[hour]["max_co2"] == max(r["co2"] for r in rows)
        assert got[hour]["num_high_co2"] == sum(r["co2"] > 1000 for r in rows)

    source = silver_stream.silver_source(spark, streamed_silver, 1)
    device_state.start_device_state(source, f"{landed}/devices", f"{landed}/cp_devices").awaitTermination()
    state = {r["device_id"]: r for r in device_state.read_device_state(spark, f"{landed}/devices").collect()}
    for dev in {r["device_id"] for r in want}:
        mine = [r for r in want if r["device_id"] == dev]
        last = max(mine, key=lambda r: (r["timestamp"], r["arrival_seq"]))
        assert state[dev]["readings"] == len(mine)
        assert state[dev]["last_event_id"] == last["event_id"]


def test_alerts_once_per_flagged_reading(spark, landed, streamed_silver):
    source = silver_stream.silver_source(spark, streamed_silver, 1)
    silver_stream.start_alerts(source, f"{landed}/alerts", f"{landed}/cp_alerts").awaitTermination()
    got = {r["event_id"]: (list(r["kinds"]), r["flag_count"])
           for r in silver_stream.read_alerts(spark, f"{landed}/alerts").collect()}
    assert got["e4"] == (["high_co2", "low_battery"], 2)
    assert got["e6"] == (["high_temp"], 1)
    assert got["e7"] == (["low_temp"], 1)
    assert "e1" not in got


def test_no_python_call_per_event_id(spark, landed):
    rows = silver_stream.silver_rows(landing_stream(spark, f"{landed}/landing", 1))
    assert "WithState" not in rows._jdf.queryExecution().analyzed().toString()


def test_raw_lines_of_a_repeated_micro_batch_count_once(spark):
    out = run_dir(spark, "raw-again")
    write = raw_stream.RawValidationSink(out)
    for batch_id in (0, 1, 1, 2, 0, 2):
        write(spark.createDataFrame(FILES[batch_id], "arrival_seq long, line string"), batch_id)
    assert raw_stream.read_report(spark, out).collect()[0].asDict() == brute.report(brute.classify(_scanned()))


def test_silver_writes_few_files_per_day(spark):
    """However many partitions a shuffle has, a micro-batch adds only a few files to a day."""
    work = run_dir(spark, "few-files").removeprefix("file:")
    _land(f"{work}/landing", [[(i, _reading(f"e{i}")) for i in range(400)]])  # made-up readings of one day
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 24)
    try:
        lines = landing_stream(spark, f"{work}/landing")
        silver_stream.start_silver(lines, f"{work}/silver", f"{work}/cp").awaitTermination()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    written = silver_stream.read_silver(spark, f"{work}/silver")
    assert written.count() == 400
    assert len(written.inputFiles()) <= silver_stream.FILES_PER_DAY


@pytest.fixture
def many_partitions(spark):
    """A session whose shuffles have far more partitions than a small stream needs."""
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    yield 60
    assert spark.conf.get("spark.sql.shuffle.partitions") == "60"  # starting a stream leaves the session as it was
    spark.conf.set("spark.sql.shuffle.partitions", usual)


@pytest.fixture
def unbroadcast(spark):
    """Joins shuffle both sides, as with more ids than one machine should hold."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(name)
    spark.conf.set(name, -1)
    yield
    spark.conf.set(name, usual)


def _state_partitions(checkpoint):
    return sum(name.isdigit() for name in os.listdir(f"{checkpoint}/state/0"))


def test_silver_keeps_its_ids_in_few_state_partitions(spark, landed, many_partitions):
    work = run_dir(spark, "silver-state").removeprefix("file:")
    lines = landing_stream(spark, f"{landed}/landing", len(FILES))
    silver_stream.start_silver(lines, f"{work}/silver", f"{work}/cp").awaitTermination()
    most = max(silver_stream.LEAST_STATE_PARTITIONS, 2 * spark.sparkContext.defaultParallelism)
    assert _state_partitions(f"{work}/cp") <= most < many_partitions


def test_device_state_has_few_partitions(spark, streamed_silver, many_partitions):
    work = run_dir(spark, "device-state").removeprefix("file:")
    device_state.start_device_state(silver_stream.silver_source(spark, streamed_silver), f"{work}/log", f"{work}/cp").awaitTermination()
    assert _state_partitions(f"{work}/cp") <= device_state.DEVICE_PARTITIONS


def test_watermarked_gold_has_few_state_partitions(spark, streamed_silver, many_partitions):
    work = run_dir(spark, "gold-state").removeprefix("file:")
    source = silver_stream.silver_source(spark, streamed_silver)
    gold_stream.start_watermarked_gold(source, f"{work}/gold", f"{work}/cp").awaitTermination()
    assert _state_partitions(f"{work}/cp") <= gold_stream.HOUR_PARTITIONS


def test_hourly_gold_writes_fewer_files_than_hours(spark, many_partitions):
    work = run_dir(spark, "gold-files").removeprefix("file:")
    hours = [f"2026-03-{day:02d}T{hour:02d}:00:00" for day in (1, 2) for hour in range(24)]
    _land(f"{work}/landing", [[(i, _reading(f"e{i}", ts=ts)) for i, ts in enumerate(hours)]])  # made-up readings
    rows = silver_stream.silver_rows(landing_stream(spark, f"{work}/landing"))
    rows.writeStream.format("parquet").option("path", f"{work}/silver").option("checkpointLocation", f"{work}/cp").trigger(
        availableNow=True).start().awaitTermination()
    source = silver_stream.silver_source(spark, f"{work}/silver")
    gold_stream.start_hourly_gold(source, f"{work}/gold", f"{work}/cp_gold").awaitTermination()
    assert gold_stream.read_gold(spark, f"{work}/gold").count() == len(hours)
    assert len(spark.read.parquet(f"{work}/gold").inputFiles()) <= gold_stream.HOUR_PARTITIONS


def test_raw_outputs_have_fewer_files_than_shuffle_partitions(spark, many_partitions, unbroadcast):
    out = run_dir(spark, "raw-files")
    write = raw_stream.RawValidationSink(out)
    for batch_id in (0, 1):  # made-up readings
        rows = [(i, _reading(f"e{i}")) for i in range(400 * batch_id, 400 * batch_id + 400)]
        write(spark.createDataFrame(rows, "arrival_seq long, line string"), batch_id)
    valid = raw_stream.read_valid(spark, out)
    assert valid.count() == 800
    assert len(valid.inputFiles()) < many_partitions
