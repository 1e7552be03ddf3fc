"""Trailing windows that reach over several days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from sensorlake.operators.sequence import rolling_window


def test_a_window_of_three_days_counts_all_of_them(spark):
    start = dt.datetime(2026, 3, 1, 5)
    times = [start + dt.timedelta(hours=7 * i) for i in range(40)]
    frame = spark.createDataFrame([("d", t) for t in times], "device_id string, ts timestamp")
    found = rolling_window(frame, "device_id", "ts", 3 * 86_400, {"n": F.count("*")}).collect()
    assert {r.ts: r.n for r in found} == {t: sum(t - dt.timedelta(days=3) <= u <= t for u in times) for t in times}
