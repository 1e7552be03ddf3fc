"""Raw validation, Silver and Gold against the plain-Python rules in ``brute``."""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sensorlake import queries as q
from tests import brute

FLAGS = {
    "low_battery": lambda r: r["battery"] < 20,
    "high_co2": lambda r: r["co2"] > 1000,
    "high_temp": lambda r: r["temperature"] > 26,
    "low_temp": lambda r: r["temperature"] < 20,
    "high_humidity": lambda r: r["humidity"] > 70,
    "low_humidity": lambda r: r["humidity"] < 40,
}


def load(base):
    lines = pq.read_table(f"{base}/sensor_lines.parquet").to_pylist()
    dels = pq.read_table(f"{base}/deliveries.parquet").to_pylist()
    rows = [(r["arrival_seq"], r["delivery_id"], r["line_no"], r["line"]) for r in lines]
    return brute.scan(brute.feed(rows, dels))


@pytest.fixture(scope="module")
def expected(data_dir):
    scanned = load(data_dir)
    classified = brute.classify(scanned)
    typed_rows = brute.typed(scanned)
    return {"scanned": scanned, "classified": classified, "typed": typed_rows, "silver": brute.silver(typed_rows)}


def close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def test_line_scan_drops_blank_lines(spark, data_dir, expected):
    got = {r.arrival_seq: r.text for r in q.raw_line_scan(spark, data_dir).collect()}
    assert got == dict(expected["scanned"])


def test_every_line_gets_its_first_failed_rule(spark, data_dir, expected):
    got = {r.arrival_seq: r.reason for r in q.raw_classified(spark, data_dir).collect()}
    want = {seq: reason for seq, _, _, reason in expected["classified"]}
    assert got == want


def test_quality_report_counters(spark, data_dir, expected):
    got = q.raw_quality_report(spark, data_dir).first().asDict()
    assert got == brute.report(expected["classified"])


def test_valid_and_quarantine_split(spark, data_dir, expected):
    valid = {r.arrival_seq for r in q.raw_valid_records(spark, data_dir).collect()}
    quarantine = {r.arrival_seq for r in q.raw_quarantine_records(spark, data_dir).collect()}
    assert valid == {seq for seq, _, _, reason in expected["classified"] if reason is None}
    assert quarantine == {
        seq for seq, _, _, reason in expected["classified"] if reason not in (None, "json_errors")
    }


def test_silver_keeps_earliest_valid_row_per_event(spark, data_dir, expected):
    got = {r.event_id: r.asDict() for r in q.silver_readings(spark, data_dir).collect()}
    want = expected["silver"]
    assert set(got) == set(want)
    for eid, row in want.items():
        g = got[eid]
        assert g["device_id"] == row["device_id"]
        assert g["timestamp"] == row["timestamp"]
        assert close(g["temperature"], row["temperature"]) and close(g["humidity"], row["humidity"])
        assert (g["co2"], g["battery"], g["status"]) == (row["co2"], row["battery"], row["status"])
        assert (g["year"], g["month"], g["day"], g["hour"]) == (
            row["timestamp"].year, row["timestamp"].month, row["timestamp"].day, row["timestamp"].hour,
        )


def test_silver_filtered_counts(spark, data_dir, expected):
    typed_rows = expected["typed"]
    ok = [
        r for r in typed_rows
        if all(r[c] is not None for c in ("event_id", "device_id", "timestamp", "temperature", "humidity", "co2", "battery"))
        and -20 <= r["temperature"] <= 80 and 0 <= r["humidity"] <= 100 and r["co2"] > 0 and 0 <= r["battery"] <= 100
    ]
    assert q.silver_typed(spark, data_dir).count() == len(typed_rows)
    assert q.silver_filtered(spark, data_dir).count() == len(ok)


def hourly(silver_rows, key=lambda r: ()):
    groups = defaultdict(list)
    for r in silver_rows:
        groups[(*key(r), r["timestamp"].strftime("%Y-%m-%d %H:00:00"))].append(r)
    return groups


def test_gold_hourly_matches_python(spark, data_dir, expected):
    got = {r.date_hour: r.asDict() for r in q.gold_hourly_metrics(spark, data_dir).collect()}
    groups = hourly(expected["silver"].values())
    assert set(got) == {k[-1] for k in groups}
    for (hour,), rows in groups.items():
        g = got[hour]
        assert g["num_events"] == len(rows)
        for m in ("temperature", "humidity", "co2", "battery"):
            vals = [r[m] for r in rows]
            assert close(g[f"avg_{m}"], sum(vals) / len(vals))
            assert close(g[f"max_{m}"], max(vals)) and close(g[f"min_{m}"], min(vals))
        total = 0
        for name, test in FLAGS.items():
            n = sum(1 for r in rows if test(r))
            assert g[f"num_{name}"] == n
            total += n
        assert g["total_anomalies"] == total


def test_gold_schema_has_21_columns_in_order(spark, small_dir):
    cols = q.gold_hourly_metrics(spark, small_dir).columns
    assert len(cols) == 21 and cols[0] == "date_hour" and cols[-1] == "total_anomalies"


def test_daily_from_gold_equals_daily_silver_means(spark, data_dir, expected):
    got = {str(r.date): r for r in q.daily_from_gold(spark, data_dir).collect()}
    days = defaultdict(list)
    for r in expected["silver"].values():
        days[r["timestamp"].strftime("%Y-%m-%d")].append(r)
    assert set(got) == set(days)
    for day, rows in days.items():
        assert close(got[day]["avg_temperature"], sum(r["temperature"] for r in rows) / len(rows))


def test_layer_row_counts_agree_with_layers(spark, data_dir, expected):
    got = {r.layer: r.rows for r in q.layer_row_counts(spark, data_dir).collect()}
    rep = brute.report(expected["classified"])
    assert got["raw_records"] == rep["total_records"]
    assert got["raw_valid"] == rep["valid_records"]
    assert got["raw_quarantine"] == rep["invalid_records"] - rep["json_errors"]
    assert got["silver"] == len(expected["silver"])


def test_silver_audit_passes_on_written_silver(spark, data_dir, expected):
    report = q.silver_audit(spark, data_dir).first().asDict()
    assert report["total_records"] == len(expected["silver"])
    counters = [k for k in report if k not in ("silver_path", "total_records", "silver_validation_passed")]
    assert len(counters) == 8 and all(report[k] == 0 for k in counters)
    assert report["silver_validation_passed"] is True


def test_typed_audit_counts_what_the_filters_remove(spark, data_dir, expected):
    rows = expected["typed"]
    report = q.typed_audit(spark, data_dir).first().asDict()
    bounds = {"temperature": lambda v: -20 <= v <= 80, "humidity": lambda v: 0 <= v <= 100,
              "co2": lambda v: v > 0, "battery": lambda v: 0 <= v <= 100}
    assert report["total_records"] == len(rows)
    for c in ("event_id", "device_id", "timestamp"):
        assert report[f"null_{c}"] == sum(1 for r in rows if r[c] is None)
    for m, ok in bounds.items():
        assert report[f"bad_{m}"] == sum(1 for r in rows if r[m] is not None and not ok(r[m]))
    distinct = len({r["event_id"] for r in rows})
    assert report["duplicate_event_ids"] == len(rows) - distinct
    assert report["silver_validation_passed"] is False
