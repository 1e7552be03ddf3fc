"""Reports, breakdowns and repairs against plain Python over the same tables."""

from __future__ import annotations

import datetime as dt
import json
import math
import re
import statistics
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sensorlake import queries as q
from sensorlake.operators import devices as device_ops
from sensorlake.operators import rooms as room_ops
from tests import brute
from tests.test_layers import FLAGS, load
from tests.test_reports import brute_current
from tests.test_steps import same_rows

VALUES = ("device_id", "timestamp", "temperature", "humidity", "co2", "battery", "status")


def table(base, name):
    def plain(v):
        return v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v

    return [{k: plain(v) for k, v in r.items()} for r in pq.read_table(f"{base}/{name}.parquet").to_pylist()]


def hour(t):
    return t.strftime("%Y-%m-%d %H:00:00")


def flags(r):
    return sum(f(r) for f in FLAGS.values())


def mean(rows, measure):
    return math.fsum(r[measure] for r in rows) / len(rows)


def grouped(rows, key):
    out = defaultdict(list)
    for r in rows:
        out[key(r)].append(r)
    return out


def check(df, want):
    def order(row):
        return [repr(v) for v in row if not isinstance(v, float)]

    same_rows(sorted((tuple(r) for r in df.collect()), key=order), sorted(want, key=order))


class Expected:
    """All layers of one landing zone in plain Python."""

    def __init__(self, base):
        self.scanned = load(base)
        self.classified = brute.classify(self.scanned)
        self.typed = brute.typed(self.scanned)
        self.silver = list(brute.silver(self.typed).values())
        self.valid = [r for r in self.typed if brute.silver([r])]
        self.gold = grouped(self.silver, lambda r: hour(r["timestamp"]))
        self.current = brute_current(table(base, "devices"))
        deliveries = {d["delivery_id"]: d for d in table(base, "deliveries")}
        self.delivery = {r["arrival_seq"]: deliveries.get(r["delivery_id"]) for r in table(base, "sensor_lines")}
        rooms = {r["room_code"]: r for r in table(base, "rooms")}
        versions = grouped(table(base, "devices"), lambda r: r["device_id"])
        for r in self.silver:
            live = [v for v in versions.get(r["device_id"], []) if v["updated_at"] <= r["timestamp"]]
            r["room"] = brute_current(live)[r["device_id"]]["room_code"] if live else None
            room = rooms.get(r["room"], {})
            r["building"], r["room_type"] = room.get("building"), room.get("room_type")


@pytest.fixture(scope="module")
def expected(data_dir):
    return Expected(data_dir)


def test_decoded_fields(spark, data_dir, expected):
    got = {r.arrival_seq: r for r in q.raw_decode(spark, data_dir).collect()}
    assert len(got) == len(expected.scanned)
    for seq, text in expected.scanned:
        fields = brute.decode(text)
        assert got[seq].json_error == (fields is None)
        assert [got[seq][f] for f in ("event_id", "device_id", "timestamp", "status")] == [(fields or {}).get(f) for f in ("event_id", "device_id", "timestamp", "status")]


def test_field_profile(spark, data_dir, expected):
    want = defaultdict(Counter)
    for _, text in expected.scanned:
        if brute.decode(text) is None:
            continue
        for key, v in json.loads(text).items():
            kind = "null" if v is None else "string" if isinstance(v, str) else "number" if type(v) in (int, float) else "other"
            want[key].update([kind, "all"] + ["numeric"] * (kind == "string" and bool(brute.NUM.match(v))))
    check(q.raw_field_profile(spark, data_dir), [(k, *(c[x] for x in ("all", "null", "string", "number", "other", "numeric"))) for k, c in want.items()])


def test_flags_and_gold_reports(spark, data_dir, expected):
    check(q.anomaly_flags(spark, data_dir), [(r["event_id"], hour(r["timestamp"]), *(int(f(r)) for f in FLAGS.values())) for r in expected.silver])
    hours = sorted(expected.gold.items())
    check(q.gold_preview(spark, data_dir), [(h, len(g), *(mean(g, m) for m in ("temperature", "humidity", "co2", "battery")), sum(map(flags, g))) for h, g in hours[:10]])
    top = sorted(hours, key=lambda hg: (-sum(map(flags, hg[1])), hg[0]))[:10]
    check(q.top_anomalous_hours(spark, data_dir), [(i, h, len(g), sum(map(flags, g))) for i, (h, g) in enumerate(top, 1)])
    deltas, last = [], None
    for h, g in hours:
        now = (dt.datetime.fromisoformat(h), mean(g, "temperature"), mean(g, "co2"))
        change = (now[1] - last[1], now[2] - last[2], int((now[0] - last[0]).total_seconds() // 3600)) if last else (None, None, None)
        deltas.append((h, now[1], now[2], *change))
        last = now
    check(q.hourly_deltas(spark, data_dir), deltas)
    exported = q.gold_csv_export(spark, data_dir).select("date_hour", "num_events", "avg_co2", "total_anomalies")
    check(exported, [(h, len(g), mean(g, "co2"), sum(map(flags, g))) for h, g in hours])
    per_device = grouped(expected.silver, lambda r: (r["device_id"], hour(r["timestamp"])))
    check(q.gold_by_device(spark, data_dir).select("device_id", "date_hour", "num_events", "avg_humidity", "max_co2", "min_battery"),
          [(*k, len(g), mean(g, "humidity"), max(r["co2"] for r in g), min(r["battery"] for r in g)) for k, g in per_device.items()])


def test_device_reports(spark, data_dir, expected):
    raw, rejected = Counter(), Counter()
    for _, _, fields, reason in expected.classified:
        if fields and fields["device_id"] is not None:
            raw[fields["device_id"]] += 1
            rejected[fields["device_id"]] += reason is not None
    devices = grouped(expected.silver, lambda r: r["device_id"])
    span = {d: (min(r["timestamp"] for r in g), max(r["timestamp"] for r in g)) for d, g in devices.items()}
    last = {d: min(r["battery"] for r in g if r["timestamp"] == span[d][1]) for d, g in devices.items()}
    check(q.device_health_summary(spark, data_dir), [(d, len(g), *span[d], last[d], raw[d], rejected[d], rejected[d] / raw[d]) for d, g in devices.items()])
    check(q.low_battery_devices(spark, data_dir), [(d, span[d][1], last[d]) for d in devices if last[d] < 20])
    statuses = grouped(expected.silver, lambda r: r["status"])
    check(q.status_flag_crosstab(spark, data_dir), [(s, len(g), *(sum(map(f, g)) for f in FLAGS.values())) for s, g in statuses.items()])
    registered = {r["device_id"] for r in table(data_dir, "devices")}
    check(q.unregistered_devices(spark, data_dir), [(d, len(g), *span[d]) for d, g in devices.items() if d not in registered])
    latest = max(s[1] for s in span.values())
    silent = []
    for d, version in expected.current.items():
        seen = span[d][1] if d in span else None
        if version["retired_at"] is None and (seen is None or latest - seen > dt.timedelta(hours=24)):
            silent.append((d, version["room_code"], seen, seen and (latest - seen).total_seconds() / 3600))
    check(q.silent_devices(spark, data_dir), silent)
    completeness = []
    for (d, h), g in grouped(expected.silver, lambda r: (r["device_id"], hour(r["timestamp"]))).items():
        every = expected.current.get(d, {}).get("sample_seconds")
        promised = 3600 / every if every and every > 0 else None
        completeness.append((d, h, len(g), every, promised, promised and len(g) / promised))
    check(q.hourly_completeness(spark, data_dir), completeness)


def test_low_battery_takes_the_latest_reading(spark):
    # Made-up devices: the tables hold none with a low battery at the end.
    health = spark.createDataFrame([("a", "x", 19), ("b", "x", 20), ("c", "x", 0)], "device_id string, last_seen string, last_battery int")
    assert {r.device_id for r in device_ops.low_battery_devices(health).collect()} == {"a", "c"}


def test_delivery_reports(spark, data_dir, expected):
    days = grouped(expected.classified, lambda r: expected.delivery[r[0]]["batch_date"])
    want = []
    for day, g in days.items():
        valid, reasons = sum(r[3] is None for r in g), Counter(r[3] for r in g)
        files = len({expected.delivery[r[0]]["source_file"] for r in g})
        want.append((day, files, len(g), valid, len(g) - valid, reasons["json_errors"], reasons["duplicates"], valid / len(g)))
    check(q.quality_by_delivery_day(spark, data_dir), want)
    late = []
    for r in expected.silver:
        d = expected.delivery[r["arrival_seq"]]
        days_late = (d["batch_date"] - r["timestamp"].date()).days
        if days_late > 0:
            delay = math.floor((d["landed_at"] - r["timestamp"]).total_seconds())
            late.append((r["event_id"], r["device_id"], r["timestamp"], d["batch_date"], days_late, d["landed_at"], delay))
    check(q.late_readings(spark, data_dir), late)


def test_validators_conflicts_and_resends(spark, data_dir, expected):
    kept = {r["arrival_seq"] for r in expected.silver}
    check(q.validator_disagreements(spark, data_dir),
          [(seq, f and f["event_id"], why is None, seq in kept, why) for seq, _, f, why in expected.classified if (why is None) != (seq in kept)])
    conflicts = []
    for e, g in grouped(expected.valid, lambda r: r["event_id"]).items():
        payloads, seqs = {tuple(r[c] for c in VALUES) for r in g}, [r["arrival_seq"] for r in g]
        if len(payloads) > 1:
            conflicts.append((e, len(g), len(payloads), min(seqs), max(seqs)))
    check(q.duplicate_conflicts(spark, data_dir), conflicts)
    silver_seq = {r["event_id"]: r["arrival_seq"] for r in expected.silver}
    check(q.repaired_resends(spark, data_dir), [
        (f["event_id"], why, seq, silver_seq[f["event_id"]]) for seq, _, f, why in expected.classified
        if why in ("null_or_bad_timestamps", "out_of_range_values") and silver_seq.get(f["event_id"], 0) > seq
    ])


def test_room_and_building_reports(spark, data_dir, expected):
    rooms = grouped(expected.silver, lambda r: (r["room"], hour(r["timestamp"])))
    check(q.room_hourly_metrics(spark, data_dir), [
        (*k, len({r["device_id"] for r in g}), len(g), mean(g, "temperature"), mean(g, "humidity"), mean(g, "co2"),
         max(r["co2"] for r in g), sum(r["co2"] > 1000 for r in g), sum(map(flags, g))) for k, g in rooms.items()
    ])
    buildings = grouped(expected.silver, lambda r: (r["building"], r["timestamp"].date()))
    check(q.building_daily_rollup(spark, data_dir), [
        (*k, len({r["room"] for r in g} - {None}), len({r["device_id"] for r in g}), len(g), mean(g, "co2"),
         max(r["co2"] for r in g), sum(r["co2"] > 1000 for r in g) / len(g)) for k, g in buildings.items()
    ])
    cube = []
    for level in range(4):
        for key, g in grouped(expected.silver, lambda r: (r["building"], r["room_type"], r["timestamp"].date())[:level]).items():
            cube.append((level, *key, *[None] * (3 - level), len(g), sum(map(flags, g))))
    check(q.anomaly_rollup_cube(spark, data_dir), cube)


def test_co2_exposure_counts_minutes_of_the_carried_reading(spark, data_dir, expected):
    minutes = defaultdict(lambda: [0, 0])
    for g in grouped(expected.silver, lambda r: r["device_id"]).values():
        last = {}
        for r in sorted(g, key=lambda r: (r["timestamp"], r["event_id"])):
            last[r["timestamp"].replace(second=0, microsecond=0)] = r
        at, end, held = min(last), max(last), None
        while at <= end:
            held = last.get(at, held)
            cell = minutes[held["room"], at.date()]
            cell[0] += 1
            cell[1] += held["co2"] > 1000
            at += dt.timedelta(minutes=1)
    check(q.co2_exposure_minutes(spark, data_dir), [(*k, n, high, high / n) for k, (n, high) in minutes.items()])


def test_injected_copies_repeat_their_row(spark, data_dir, expected):
    rows = q.inject_duplicates(spark, data_dir).collect()
    originals = {r.event_id: r for r in rows if not r.copy}
    copies = [r for r in rows if r.copy]
    assert len(originals) == len(rows) - len(copies) == len(expected.silver)
    for r in copies:
        assert r[:-2] == originals[r.event_id][:-2] and r.seq == originals[r.event_id].seq + 1_000_000_000


def test_uptime_counts_slots(spark, data_dir, expected):
    day = dt.timedelta(days=1)
    readings = grouped(expected.silver, lambda r: (r["device_id"], r["timestamp"].date()))
    want = []
    for date in {d for _, d in readings}:
        midnight = dt.datetime.combine(date, dt.time())
        for d, v in expected.current.items():
            end = min(midnight + day, v["retired_at"] or dt.datetime.max)
            seconds, every = (end - max(midnight, v["installed_at"])).total_seconds(), v["sample_seconds"]
            if seconds > 0 and every and every > 0:
                times = [r["timestamp"] for r in readings.get((d, date), [])]
                slots = {math.floor((t - min(times)).total_seconds() / every + 0.5) for t in times}
                promised = math.ceil(seconds / every)
                held = min(len(slots), promised)
                want.append((d, date, promised, held, held / promised))
    check(q.device_uptime_daily(spark, data_dir), want)


def room_hours(spark, rows):
    """Made-up attributed readings: (room, device, hour of the day, temperature, co2)."""
    rows = [(room, device, dt.datetime(2026, 3, 2, h, 5), t, c) for room, device, h, t, c in rows]
    return spark.createDataFrame(rows, "room_code string, device_id string, timestamp timestamp, temperature double, co2 int")


def test_sensor_bias_against_neighbours(spark, data_dir, expected):
    means = defaultdict(dict)
    for (room, h, d), g in grouped([r for r in expected.silver if r["room"]], lambda r: (r["room"], hour(r["timestamp"]), r["device_id"])).items():
        means[room, h][d] = (mean(g, "temperature"), mean(g, "co2"))
    biases = defaultdict(list)
    for (room, _), devices in means.items():
        for d, own in devices.items():
            others = [v for o, v in devices.items() if o != d]
            if others:
                biases[d, room].append([own[i] - statistics.fmean(o[i] for o in others) for i in (0, 1)])
    medians = {k: [statistics.median(b[i] for b in v) for i in (0, 1)] for k, v in biases.items()}
    check(q.sensor_bias_by_room(spark, data_dir), [(*k, len(biases[k]), *(0.0 if abs(m) <= 1e-6 else m for m in v)) for k, v in medians.items()])
    made = room_hours(spark, [("r", "a", 1, 20.0, 400), ("r", "a", 1, 22.0, 400), ("r", "b", 1, 20.0, 500), ("r", "a", 2, 9.0, 9), (None, "c", 1, 5.0, 5)])
    check(room_ops.sensor_bias(made), [("a", "r", 1, 1.0, -100.0), ("b", "r", 1, -1.0, 100.0)])


def test_occupancy_follows_people(spark):
    # Made-up school day: empty at night, a class from 9 to 11.
    co2 = [420] * 9 + [900, 1100, 1150] + [420] * 12
    attributed = room_hours(spark, [("r", "a", h, 21.0 if 9 <= h < 12 else 19.0, c) for h, c in enumerate(co2)] + [("x", "b", 3, 20.0, 500)])
    rooms = spark.createDataFrame([("r", "B", "classroom", 60.0)], "room_code string, building string, room_type string, area_m2 double")
    rows = room_ops.occupancy_hours(attributed, rooms).collect()
    assert {r.date_hour[11:13] for r in rows if r.in_use} == {"09", "10", "11"}
    assert len(rows) == 25 and all(r.people is None for r in rows if r.room_code == "x")
