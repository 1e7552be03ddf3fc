"""Day-by-day runs, the index of first arrivals and versioned Gold, also after a stop."""

from __future__ import annotations

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from sensorlake.functions.flags import hour_label
from sensorlake.operators import gold, silver
from sensorlake.plans import daily, pipeline
from sensorlake.plans.layers import StagedLayers
from sensorlake.session import run_dir
from sensorlake.sources import landing
from tests.test_steps import rows_of, same_rows

LAST_DAY = "2026-03-06"


@pytest.fixture(scope="module")
def layers(spark, small_dir):
    return StagedLayers(spark, small_dir)


@pytest.fixture(scope="module")
def bronze(spark, layers):
    """Bronze of the first few batch dates."""
    loc = pipeline.Locations(run_dir(spark, "few_days"))
    pipeline.land(layers.feed.where(F.col("batch_date") <= LAST_DAY), loc)
    return loc.bronze


@pytest.fixture(scope="module")
def valid(layers):
    """All readings of these dates that pass the Silver rules, with their batch date and hour."""
    typed = silver.typed(layers.decoded, carry=("batch_date",)).where(F.col("batch_date") <= LAST_DAY)
    return sorted(silver.filtered(typed).withColumn("hour", hour_label(F.col("timestamp"))).collect(), key=lambda r: (r.batch_date, r.arrival_seq))


def expected_log(spark, bronze, valid):
    lines = {str(r.batch_date): r.lines for r in landing.bronze_partition_summary(landing.read_bronze(spark, bronze)).collect()}
    ids, hours, log = set(), set(), []
    for day in sorted(lines):
        rows = [r for r in valid if str(r.batch_date) == day]
        new = {r.event_id: r.hour for r in reversed(rows) if r.event_id not in ids}
        touched = set(new.values())
        ids |= set(new)
        log.append((day, lines[day], len(rows), len(new), len(touched - hours), len(touched & hours), len(ids)))
        hours |= touched
    return log


def log_of(tables):
    return sorted((str(r.batch_date), *r[1:]) for r in tables.log().collect())


def made_up_line(event_id, hour, day=2, temperature=21.5):
    return json.dumps({
        "event_id": event_id, "device_id": "d1", "timestamp": f"2026-03-{day:02d}T{hour:02d}:10:00",
        "temperature": temperature, "humidity": 40.0, "co2": 500, "battery": 90, "status": "OK",
    })


def test_gold_reads_the_readings_of_a_date_once(spark, monkeypatch):
    """The lines are made up: the second date adds to one of two hours of a day and brings no news for the other."""
    lines = [(1, 2, made_up_line("a", 8)), (2, 2, made_up_line("b", 9)), (3, 3, made_up_line("c", 9, temperature=25.5)), (4, 3, made_up_line("a", 8))]
    feed = spark.createDataFrame([(seq, "f", 1, line, date(2026, 3, day)) for seq, day, line in lines],
                                 "arrival_seq long, source_file string, line_no int, line string, batch_date date")
    loc = pipeline.Locations(run_dir(spark, "made_up"))
    pipeline.land(feed, loc)
    read, silver_of = [], daily.DailyTables.silver
    monkeypatch.setattr(daily.DailyTables, "silver", lambda tables, runs=None: read.append(runs) or silver_of(tables, runs))
    tables = daily.catch_up(spark, loc.bronze, f"{loc.root}/daily")
    assert read == [["2026-03-02"], ["2026-03-02", "2026-03-03"]]
    history = [(r.date_hour[11:13], r.valid_from.day, r.valid_to and r.valid_to.day, r.num_events, r.avg_temperature) for r in tables.gold_history().collect()]
    assert sorted(history, key=lambda r: r[:2]) == [("08", 2, None, 1, 21.5), ("09", 2, 3, 1, 21.5), ("09", 3, None, 2, 23.5)]


def test_gold_survives_a_stop_in_its_last_stage(spark, layers):
    path = run_dir(spark, "versions")
    full = gold.hourly_metrics(layers.silver).cache()
    assert gold.read_gold(spark, path).count() == 0
    early = full.where("date_hour < '2026-03-10'")
    gold.write_gold(early, path)
    last = full.agg(F.max("date_hour")).first()[0]
    stops = F.when(F.col("date_hour") == last, F.raise_error(F.lit("stopped"))).otherwise(F.col("num_events")).cast("long")
    with pytest.raises(Exception, match="stopped"):
        gold.write_gold(full.withColumn("num_events", stops), path)
    assert same_rows(rows_of(gold.read_gold(spark, path), 1), rows_of(early, 1))
    gold.write_gold(full, path)
    assert same_rows(rows_of(gold.read_gold(spark, path), 1), rows_of(full, 1))
