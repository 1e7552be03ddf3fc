"""Reports, sequences, registry joins and fault injection against brute-force Python."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sensorlake import queries as q
from tests import brute
from tests.test_layers import FLAGS, close, load

TIE = ("room_code", "model", "firmware", "sample_seconds", "installed_at", "retired_at")


@pytest.fixture(scope="module")
def silver(data_dir):
    return list(brute.silver(brute.typed(load(data_dir))).values())


@pytest.fixture(scope="module")
def by_device(silver):
    out = defaultdict(list)
    for r in silver:
        out[r["device_id"]].append(r)
    for rows in out.values():
        rows.sort(key=lambda r: (r["timestamp"], r["event_id"]))
    return out


def _nulls_first(v):
    return (v is not None, v if v is not None else 0)


def brute_current(devices):
    best = {}
    for row in {tuple(sorted(r.items())): r for r in devices}.values():
        k = (row["updated_at"], *[_neg(row[c]) for c in TIE])
        cur = best.get(row["device_id"])
        if cur is None or k > cur[0]:
            best[row["device_id"]] = (k, row)
    return {d: r for d, (_, r) in best.items()}


class _neg:
    """Reverses the order of a value so the greatest key is the first in tie order (nulls first)."""

    def __init__(self, v):
        self.k = _nulls_first(v)

    def __lt__(self, other):
        return self.k > other.k

    def __eq__(self, other):
        return self.k == other.k

    def __gt__(self, other):
        return self.k < other.k


def test_reading_gaps(spark, data_dir, by_device):
    want = set()
    for dev, rows in by_device.items():
        for a, b in zip(rows, rows[1:]):
            gap = (b["timestamp"] - a["timestamp"]).total_seconds()
            if gap > 1800:
                want.add((dev, a["timestamp"], b["timestamp"], int(gap), b["event_id"]))
    got = {tuple(r) for r in q.reading_gaps(spark, data_dir).collect()}
    assert got == want


def test_battery_swaps(spark, data_dir, by_device):
    want = set()
    for dev, rows in by_device.items():
        for a, b in zip(rows, rows[1:]):
            if b["battery"] - a["battery"] >= 30:
                want.add((dev, a["event_id"], b["event_id"], a["timestamp"], b["timestamp"], a["battery"], b["battery"]))
    got = {tuple(r) for r in q.battery_swaps(spark, data_dir).collect()}
    assert got == want


def runs(rows, same):
    out, cur = [], []
    for r in rows:
        if cur and same(cur[-1], r):
            cur.append(r)
        else:
            if cur:
                out.append(cur)
            cur = [r]
    if cur:
        out.append(cur)
    return out


def test_stuck_sensor_runs(spark, data_dir, by_device):
    want = set()
    for dev, rows in by_device.items():
        for run in runs(rows, lambda a, b: (a["temperature"], a["humidity"]) == (b["temperature"], b["humidity"])):
            if len(run) >= 10:
                want.add((dev, run[0]["event_id"], run[0]["timestamp"], run[-1]["timestamp"], len(run),
                          run[0]["temperature"], run[0]["humidity"]))
    got = {tuple(r) for r in q.stuck_sensor_runs(spark, data_dir).collect()}
    assert got == want


def test_anomaly_episodes(spark, data_dir, by_device):
    want = set()
    for dev, rows in by_device.items():
        for kind, test in FLAGS.items():
            for run in runs(rows, lambda a, b, t=test: t(a) and t(b)):
                if test(run[0]) and len(run) >= 3:
                    want.add((dev, kind, run[0]["event_id"], run[0]["timestamp"], run[-1]["timestamp"], len(run)))
    got = {tuple(r) for r in q.anomaly_episodes(spark, data_dir).collect()}
    assert got == want


def test_rolling_temperature(spark, data_dir, by_device):
    got = {r.event_id: r for r in q.rolling_temperature(spark, data_dir).collect()}
    for rows in by_device.values():
        for r in rows:
            win = [x["temperature"] for x in rows
                   if r["timestamp"] - dt.timedelta(seconds=900) <= x["timestamp"] <= r["timestamp"]]
            g = got[r["event_id"]]
            assert g.rolling_count == len(win)
            assert close(g.rolling_avg_15m, sum(win) / len(win))


def test_gap_fill_minutes(spark, data_dir, by_device):
    got = {(r.device_id, r.minute): r for r in q.gap_fill_minutes(spark, data_dir).collect()}
    want = {}
    for dev, rows in by_device.items():
        minute = rows[0]["timestamp"].replace(second=0, microsecond=0)
        end = rows[-1]["timestamp"].replace(second=0, microsecond=0)
        i, last = 0, None
        while minute <= end:
            nxt = minute + dt.timedelta(minutes=1)
            inside = False
            while i < len(rows) and rows[i]["timestamp"] < nxt:
                last, inside, i = rows[i], True, i + 1
            want[(dev, minute)] = (last["temperature"], last["humidity"], last["co2"], not inside)
            minute = nxt
    assert set(got) == set(want)
    for k, (t, h, c, filled) in want.items():
        g = got[k]
        assert (g.temperature, g.humidity, g.co2, g.filled) == (t, h, c, filled)


def test_device_daily_metrics(spark, data_dir, silver):
    groups = defaultdict(list)
    for r in silver:
        groups[(r["device_id"], r["timestamp"].date())].append(r)
    got = {(r.device_id, r.date): r for r in q.device_daily_metrics(spark, data_dir).collect()}
    assert set(got) == set(groups)
    for k, rows in groups.items():
        g = got[k]
        assert g.readings == len(rows)
        assert close(g.avg_co2, sum(r["co2"] for r in rows) / len(rows))
        assert g.min_battery == min(r["battery"] for r in rows)
        assert g.anomalies == sum(1 for r in rows for t in FLAGS.values() if t(r))


def test_device_outliers_zscore(spark, data_dir, by_device):
    want = set()
    for rows in by_device.values():
        temps = [r["temperature"] for r in rows]
        mean = sum(temps) / len(temps)
        sd = math.sqrt(sum((t - mean) ** 2 for t in temps) / len(temps))
        if sd > 0:
            want |= {r["event_id"] for r in rows if abs((r["temperature"] - mean) / sd) > 3}
    got = {r.event_id for r in q.device_outliers_zscore(spark, data_dir).collect()}
    assert got == want


def test_measure_histograms(spark, data_dir, silver):
    widths = {"temperature": 1, "humidity": 5, "co2": 100, "battery": 10}
    want = Counter((m, float(math.floor(r[m] / w) * w)) for r in silver for m, w in widths.items())
    got = {(r.measure, r.bin_low): r.readings for r in q.measure_histograms(spark, data_dir).collect()}
    assert got == dict(want)


def test_co2_ranking_is_top_twenty(spark, data_dir, silver):
    counts = Counter(r["device_id"] for r in silver if r["co2"] > 1000)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.device_id, r.high_co2_readings) for r in q.device_co2_ranking(spark, data_dir).orderBy("rank").collect()]
    assert got == want


def test_registry_current_and_asof(spark, data_dir, silver):
    devices = [
        {k: (v.replace(tzinfo=None) if isinstance(v, dt.datetime) else v) for k, v in r.items()}
        for r in pq.read_table(f"{data_dir}/devices.parquet").to_pylist()
    ]
    rooms = {r["room_code"]: r for r in pq.read_table(f"{data_dir}/rooms.parquet").to_pylist()}
    current = brute_current(devices)
    got = {r.device_id: r.asDict() for r in q.registry_current(spark, data_dir).collect()}
    assert set(got) == set(current)
    for d, row in current.items():
        assert got[d] == row
    versions = defaultdict(list)
    for row in {tuple(sorted(r.items())): r for r in devices}.values():
        versions[row["device_id"]].append(row)
    asof = {r.event_id: r for r in q.readings_with_registry_asof(spark, data_dir).collect()}
    assert len(asof) == len(silver)
    for r in silver:
        live = [v for v in versions.get(r["device_id"], []) if v["updated_at"] <= r["timestamp"]]
        pick = brute_current(live).get(r["device_id"]) if live else None
        g = asof[r["event_id"]]
        assert g.room_code == (pick["room_code"] if pick else None)
        assert g.firmware == (pick["firmware"] if pick else None)
        room = rooms.get(g.room_code)
        assert g.building == (room["building"] if room else None)


def test_quality_by_device_sums_to_report(spark, data_dir):
    report = q.raw_quality_report(spark, data_dir).first().asDict()
    rows = q.quality_by_device(spark, data_dir).collect()
    for c in ("total_records", "valid_records", "duplicates", "json_errors", "missing_mandatory"):
        assert sum(r[c] for r in rows) == report[c]


def test_delivery_reconciliation(spark, data_dir):
    dels = pq.read_table(f"{data_dir}/deliveries.parquet").to_pylist()
    lines = Counter(pq.read_table(f"{data_dir}/sensor_lines.parquet", columns=["delivery_id"]).column(0).to_pylist())
    top = defaultdict(int)
    for d in dels:
        top[d["source_file"]] = max(top[d["source_file"]], d["attempt"])
    got = {r.delivery_id: r for r in q.delivery_reconciliation(spark, data_dir).collect()}
    assert len(got) == len(dels)
    for d in dels:
        g = got[d["delivery_id"]]
        landed = lines.get(d["delivery_id"], 0)
        status = ("undeclared" if d["declared_lines"] is None else "complete" if landed == d["declared_lines"]
                  else "short" if landed < d["declared_lines"] else "long")
        assert (g.landed_lines, g.status, g.superseded) == (landed, status, d["attempt"] < top[d["source_file"]])


def test_fault_injection_is_reproducible(spark, data_dir, silver):
    got = {r.event_id: r for r in q.inject_faults(spark, data_dir).collect()}
    kinds = ("temp_out_of_range", "humidity_negative", "battery_invalid", "null_temperature",
             "null_timestamp", "bad_timestamp", "co2_negative", "missing_device_id")
    for r in silver:
        g = got[r["event_id"]]
        digits = r["event_id"][4:] if r["event_id"].startswith("evt_") else ""
        if not digits.isdigit():
            assert g.fault is None
            continue
        n = int(digits)
        kind = kinds[(n // 10) % 8] if n % 10 == 3 else None
        assert g.fault == kind
        if kind == "temp_out_of_range":
            assert g.temperature == (150.0, -50.0, 999.9)[(n // 80) % 3] and g.status == "ERROR"
        elif kind == "humidity_negative":
            assert close(g.humidity, -(100 + n % 1901) / 100)
        elif kind == "null_timestamp":
            assert g.timestamp == ""
        elif kind is None:
            assert g.timestamp == r["timestamp"].strftime("%Y-%m-%dT%H:%M:%S")
    summary = q.injection_summary(spark, data_dir).first()
    copies = sum(1 for r in silver if r["event_id"][4:].isdigit() and int(r["event_id"][4:]) % 97 == 0)
    assert summary.copies == copies and summary.total == len(silver) + copies
