"""Progress per delivery against a plain loop over all lines, with a micro-batch that comes again."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from sensorlake.operators import raw
from sensorlake.session import run_dir
from sensorlake.sources import tables
from sensorlake.streaming import delivery_progress
from tests import brute


def test_progress(spark, small_dir):
    lines, deliveries = tables.sensor_lines(spark, small_dir), tables.deliveries(spark, small_dir)
    rows = sorted((r.arrival_seq, r.line, r.delivery_id) for r in lines.collect())
    cuts = [-1, rows[700][0], rows[701][0], rows[-1][0]]
    path = run_dir(spark, "progress")
    write = delivery_progress.ProgressWriter(path)
    for batch_id in (0, 1, 1, 2, 2):
        seq = F.col("arrival_seq")
        write(lines.where((seq > cuts[batch_id]) & (seq <= cuts[batch_id + 1])), batch_id)

    delivery = {seq: d for seq, _, d in rows}
    seen = Counter(delivery.values())
    valid = Counter(delivery[r[0]] for r in brute.classify([r[:2] for r in rows]) if r[3] is None)
    last = {delivery[seq]: sum(seq > cut for cut in cuts[1:]) for seq, _, _ in rows}
    found = {r.delivery_id: r for r in delivery_progress.delivery_progress(spark, path, deliveries).collect()}
    assert set(found) == set(seen) | {r.delivery_id for r in deliveries.collect()}
    for d, r in found.items():
        assert (r.lines_seen, r.lines_valid, r.micro_batch) == (seen[d], valid[d], last.get(d))


def test_valid_lines_shuffle_no_measures(spark):
    reading = '{"event_id": "%s", "device_id": "d", "timestamp": "2026-03-01T10:00:00", "temperature": %d, "humidity": 50, "co2": 450, "battery": 80}'
    made_up = [(1, reading % ("a", 21), 7), (2, reading % ("a", 21), 7), (3, reading % ("b", 99), 8), (4, reading % ("c", 21), 8), (5, reading % ("d", 21), 9)]
    lines = spark.createDataFrame(made_up, "arrival_seq long, line string, delivery_id long")
    decoded = raw.decode(raw.line_scan(lines, carry=("delivery_id",)), carry=("delivery_id",)).localCheckpoint()
    claims = "event_id string, arrival_seq long"
    own = spark.createDataFrame([("a", 1), ("b", 3), ("c", 4), ("d", 5)], claims)
    valid = delivery_progress.valid_lines(decoded, own.hint("merge"), spark.createDataFrame([("c", 0)], claims))
    assert sorted(r.delivery_id for r in valid.collect()) == [7, 9]
    plan = valid._jdf.queryExecution().optimizedPlan().toString()
    joined = next(line for line in plan.splitlines() if "Project [event_id" in line)
    assert "temperature" not in joined and "humidity" not in joined
