"""Lateness of readings against a loop in arrival order, cut into any micro-batches."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest

from sensorlake.session import run_dir
from sensorlake.sources.folders import read_folders
from sensorlake.streaming import lateness


def made_up_readings():
    """Event times that mostly go forward, with some up to four days late."""
    rng = random.Random(3)
    first = datetime(2026, 3, 2, tzinfo=timezone.utc)
    late = lambda: rng.choice([0, 0, 0, 0.01, 1, 2.5, 4])
    return [(10 * i + rng.randrange(9), first + timedelta(hours=i / 3, seconds=rng.randrange(900)) - timedelta(days=late())) for i in range(400)]


def expected(rows):
    counts, high = Counter(), None
    for _, at in sorted(rows):
        hour = at.replace(minute=0, second=0)
        limit = 0
        while high is not None and high - timedelta(days=limit) >= hour + timedelta(hours=1):
            limit += 1
        counts[hour.strftime("%Y-%m-%d %H:00:00"), limit] += 1
        high = at if high is None else max(high, at)
    return {(h, d, n, sum(m for (g, e), m in counts.items() if g == h and e > d)) for (h, d), n in counts.items()}


@pytest.mark.parametrize("cuts", [[400], [1, 150, 151, 400]])
def test_report(spark, cuts):
    rows, path = made_up_readings(), run_dir(spark, "lateness")
    write, begin = lateness.LatenessWriter(path, width=250), 0
    for batch_id, end in enumerate(cuts):
        batch = spark.createDataFrame(rows[begin:end], "arrival_seq long, timestamp timestamp")
        for _ in range(1 + batch_id % 2):  # every second micro-batch comes again, as after a stop
            write(batch, batch_id)
        begin = end
    found = [tuple(r) for r in lateness.late_reading_report(spark, path).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(rows)


def test_no_folders_are_known_to_be_empty(spark):
    """Joins with the marks of no earlier micro-batch need no task."""
    none = read_folders(spark, "unused", "batch", [], lateness.COUNTS_SCHEMA)
    assert none.schema == lateness.COUNTS_SCHEMA
    assert none._jdf.queryExecution().optimizedPlan().toString().startswith("LocalRelation <empty>")
