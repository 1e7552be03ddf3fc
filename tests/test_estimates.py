"""Sketches, samples and fitted models against brute-force Python over the same tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from sensorlake import queries as q
from tests import brute
from tests.test_layers import load


EPOCH = dt.datetime(1970, 1, 1)


@pytest.fixture(scope="module")
def silver(data_dir):
    return list(brute.silver(brute.typed(load(data_dir))).values())


def _hour(ts):
    return ts.strftime("%Y-%m-%d %H:00:00")


def _rank_ok(values, q_, got):
    n = len(values)
    s = sorted(values)
    target = math.ceil(q_ * n)
    lo, hi = target - 0.01 * n - 1, target + 0.01 * n + 1
    return any(v == got and lo <= i + 1 <= hi for i, v in enumerate(s))


def test_battery_depletion_fit_matches_least_squares(spark, data_dir, silver):
    rows_by_dev = defaultdict(list)
    for r in silver:
        rows_by_dev[r["device_id"]].append(r)
    want = {}
    for dev, rows in rows_by_dev.items():
        rows.sort(key=lambda r: (r["timestamp"], r["event_id"]))
        start = 0
        for i in range(1, len(rows)):
            if rows[i]["battery"] - rows[i - 1]["battery"] >= 30:
                start = i
        seg = rows[start:]
        if len(seg) < 10:
            continue
        t0 = seg[0]["timestamp"]
        t = np.array([(r["timestamp"] - t0).total_seconds() / 86400 for r in seg])
        y = np.array([float(r["battery"]) for r in seg])
        if np.all(t == t[0]):
            continue
        b, a = np.polyfit(t, y, 1)
        low = None
        if b < 0:
            low = (t0 - EPOCH).total_seconds() + (20 - a) / b * 86400
        want[dev] = (len(seg), b, a + b * t[-1], low)
    got = {r.device_id: r for r in q.battery_depletion_forecast(spark, data_dir).collect()}
    assert set(got) == set(want)
    for dev, (used, b, now, low) in want.items():
        r = got[dev]
        assert r.readings_used == used
        assert math.isclose(r.slope_per_day, b, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(r.fitted_now, now, rel_tol=1e-6, abs_tol=1e-6)
        if low is None:
            assert r.predicted_low_at is None
        elif r.predicted_low_at is not None:
            assert abs((r.predicted_low_at - EPOCH).total_seconds() - low) <= 60


def _trimmed(values):
    kept = np.array(values, dtype=float)
    rounds = 0
    while True:
        rounds += 1
        m, s = kept.mean(), kept.std()
        if s == 0:
            return rounds, kept
        keep = np.abs(kept - m) <= 3 * s
        if keep.all():
            return rounds, kept
        kept = kept[keep]


def test_robust_baseline_trims_to_a_fixed_point(spark, data_dir, silver):
    temps = defaultdict(list)
    for r in silver:
        temps[r["device_id"]].append(r["temperature"])
    got = {r.device_id: r for r in q.device_robust_baseline(spark, data_dir).collect()}
    assert set(got) == set(temps)
    for dev, vals in temps.items():
        rounds, kept = _trimmed(vals)
        r = got[dev]
        assert (r.iterations, r.kept) == (rounds, len(kept)), dev
        assert math.isclose(r.mean, kept.mean(), rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(r.stddev, kept.std(), rel_tol=1e-6, abs_tol=1e-9)


def test_robust_baseline_on_made_up_rows(spark, tmp_path):
    # Made-up temperatures: one device with a far outlier that takes two rounds, one constant device.
    from sensorlake.operators import models

    rows = [("a", float(v)) for v in [20.0] * 30 + [21.0] * 30 + [35.0]] + [("b", 0.1)] * 3
    df = spark.createDataFrame(rows, "device_id STRING, temperature DOUBLE")
    got = {r.device_id: r for r in models.robust_baseline(spark, df, str(tmp_path)).collect()}
    assert (got["b"].iterations, got["b"].kept, got["b"].stddev) == (1, 3, 0.0)
    rounds, kept = _trimmed([v for d, v in rows if d == "a"])
    assert (got["a"].iterations, got["a"].kept) == (rounds, len(kept)) == (2, 60)


def test_anomaly_scores_match_the_fitted_gaussian(spark, data_dir, silver):
    x = np.array([[r["temperature"], r["humidity"], r["co2"], r["battery"]] for r in silver], dtype=float)
    mean = x.mean(axis=0)
    inv = np.linalg.pinv(np.cov(x, rowvar=False, bias=True))
    d = x - mean
    want = dict(zip((r["event_id"] for r in silver), np.einsum("ij,jk,ik->i", d, inv, d)))
    got = q.reading_anomaly_score(spark, data_dir).collect()
    assert len(got) == len(want)
    for r in got:
        assert math.isclose(r.score, want[r.event_id], rel_tol=1e-6, abs_tol=1e-6)
        assert 0.0 <= r.tail_probability <= 1.0
        assert r.unusual == (r.tail_probability < 1e-3)


def test_profile_clusters_cover_every_device(spark, data_dir, silver):
    devices = {r["device_id"] for r in silver}
    got = q.device_profile_clusters(spark, data_dir).collect()
    assert {r.device_id for r in got} == devices
    sizes = Counter(r.cluster for r in got)
    for r in got:
        assert r.cluster_size == sizes[r.cluster]
        assert r.distance >= 0


def test_co2_forecast_one_row_per_attributed_room(spark, data_dir):
    attributed = q.readings_with_registry_asof(spark, data_dir).where("room_code IS NOT NULL")
    rooms = {r.room_code for r in attributed.select("room_code").distinct().collect()}
    got = q.co2_next_hour_forecast(spark, data_dir).collect()
    assert {r.room_code for r in got} == rooms
    for r in got:
        assert 1 <= r.history_hours <= 6
        assert r.forecast_co2 >= 0
        assert (r.forecast_hour - r.last_hour).total_seconds() == 3600
