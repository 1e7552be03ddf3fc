"""Landing, refresh and publication steps: each must converge to the one-shot result."""

from __future__ import annotations

import glob
import math
import os

import pytest
from pyspark.sql import functions as F

from sensorlake import queries as q
from sensorlake.operators import gold, raw, silver
from sensorlake.plans import pipeline
from sensorlake.plans.layers import Layers, StagedLayers
from sensorlake.rules import GOLD_SCHEMA
from sensorlake.session import run_dir
from sensorlake.sources import landing, sinks
from tests import brute
from tests.test_layers import load


def rows_of(df, key):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple("" if v is None else str(v) for v in t[:key]))


def same_rows(got, want):
    """Row lists equal, with doubles compared to a relative 1e-9 (sums may run in another order)."""
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert len(g) == len(w)
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9), (g, w)
            else:
                assert a == b, (g, w)
    return True


@pytest.fixture(scope="module")
def full_silver(spark, small_dir):
    return rows_of(q.silver_readings(spark, small_dir), 1)


@pytest.fixture(scope="module")
def full_gold(spark, small_dir):
    return rows_of(q.gold_hourly_metrics(spark, small_dir), 1)


def test_bronze_holds_exactly_the_feed(spark, small_dir):
    layers = Layers(spark, small_dir)
    got = {r.arrival_seq: (r.source_file, r.line_no, r.line) for r in q.bronze_landing(spark, small_dir).collect()}
    want = {r.arrival_seq: (r.source_file, r.line_no, r.line) for r in layers.feed.collect()}
    assert got == want


def test_bronze_landing_fails_on_missing_input(spark, tmp_path):
    target = str(tmp_path / "bronze")
    with pytest.raises(Exception):
        pipeline.land(Layers(spark, str(tmp_path / "nowhere")).feed, pipeline.Locations(str(tmp_path)))
    assert not os.path.exists(target)


def test_written_valid_and_quarantine_lines(spark, small_dir):
    classified = brute.classify(load(small_dir))
    loc = pipeline.Locations(run_dir(spark, "written"))
    pipeline.validate_raw(spark, Layers(spark, small_dir).feed_lines, loc)
    for path, wanted in ((loc.raw_valid, [r[1] for r in classified if r[3] is None]),
                         (loc.raw_quarantine, [r[1] for r in classified if r[3] not in (None, "json_errors")])):
        lines = [line for name in glob.glob(f"{path.removeprefix('file:')}/part-*") for line in open(name, newline="\n").read().split("\n")[:-1]]
        assert sorted(lines) == sorted(wanted)


def test_each_line_is_parsed_once(spark, small_dir):
    plan = Layers(spark, small_dir).filtered._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 1
    staged = StagedLayers(spark, small_dir)
    for layer in (staged.classified, staged.silver, staged.gold):
        plan = layer._jdf.queryExecution().optimizedPlan().toString()
        assert "from_json" not in plan


def test_bronze_reads_only_the_days_asked_for(spark, small_dir):
    loc = pipeline.Locations(run_dir(spark, "bronze_days"))
    pipeline.land(Layers(spark, small_dir).feed, loc)
    some = landing.read_bronze(spark, loc.bronze, "2026-03-10", "2026-03-12")
    days = {str(r.d) for r in some.select(F.make_date("year", "month", "day").alias("d")).distinct().collect()}
    assert days and all("2026-03-10" <= d <= "2026-03-12" for d in days)
    assert "PartitionFilters: [isnotnull" in some._jdf.queryExecution().executedPlan().toString()


def test_publish_replaces_table_and_refuses_empty_gold(spark, small_dir, full_gold):
    assert same_rows(rows_of(q.gold_publish(spark, small_dir), 1), full_gold)
    assert same_rows(rows_of(q.gold_publish(spark, small_dir), 1), full_gold)
    empty = q.gold_hourly_metrics(spark, small_dir).where(F.lit(False))
    with pytest.raises(ValueError):
        sinks.publish_table(empty, "serving.never_created")
    assert not spark.catalog.tableExists("serving.never_created")


def test_end_to_end_serves_full_gold(spark, small_dir, full_gold):
    assert same_rows(rows_of(q.raw_to_serving_end_to_end(spark, small_dir), 1), full_gold)


def test_csv_export_has_one_header_and_ordered_rows(spark, small_dir, full_gold):
    gold = q.gold_hourly_metrics(spark, small_dir)
    path = run_dir(spark, "csv_check")
    sinks.write_csv_with_header(gold, path, order_by="date_hour")
    files = glob.glob(f"{path.removeprefix('file:')}/part-*.csv")
    assert len(files) == 1
    lines = open(files[0]).read().splitlines()
    assert lines[0].split(",") == gold.columns
    hours = [ln.split(",")[0] for ln in lines[1:]]
    assert hours == sorted(hours) and len(hours) == len(full_gold)
    assert same_rows(rows_of(sinks.read_csv_with_header(spark, path, GOLD_SCHEMA), 1), full_gold)


def test_date_range_reads_only_partitions_in_range(spark, small_dir, full_silver):
    got = q.silver_date_range(spark, small_dir, "2026-03-10", "2026-03-12")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan
    want = [r for r in full_silver if "2026-03-10" <= str(r[2].date()) <= "2026-03-12"]
    assert rows_of(got, 1) == want
    assert q.silver_date_range(spark, small_dir, "2030-01-01", "2030-01-02").count() == 0


def test_bronze_takes_less_room_than_its_text(spark, small_dir):
    loc = pipeline.Locations(run_dir(spark, "bronze_size"))
    feed = Layers(spark, small_dir).feed
    pipeline.land(feed, loc)
    files = spark.read.text(loc.bronze).select("_metadata.file_path", "_metadata.file_size").distinct()
    text = feed.selectExpr("sum(octet_length(line))").first()[0]
    assert files.selectExpr("sum(file_size)").first()[0] < text / 2


def test_filters_on_the_reason_do_not_repeat_the_rules(spark, small_dir):
    plan = raw.quarantine_records(Layers(spark, small_dir).classified)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("THEN missing_mandatory") == 1


def test_bronze_files_are_short_enough_to_share_a_day_among_tasks(spark, small_dir, monkeypatch):
    monkeypatch.setattr(landing, "LINES_PER_FILE", 20)
    path = run_dir(spark, "short-files")
    landing.land_bronze(Layers(spark, small_dir).feed, path)
    lines = spark.read.option("lineSep", "\n").text(path).groupBy(F.input_file_name()).count()
    assert lines.agg(F.max("count")).first()[0] == 20
