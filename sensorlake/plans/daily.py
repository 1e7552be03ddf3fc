"""Day by day from Bronze to Silver and Gold, with a log from which a stopped job goes on.

A run takes the lines of one batch date and writes four folders named for it: the first arrivals of
its event ids, the new Silver readings, the Gold hours that they change, and last its log.  It reads
only that date's Bronze and what earlier runs left behind.  Runs that are due together first index
their lines, then look up their new readings together.  A run without a log is done again from its
start and replaces its own folders, so a restart gives the same tables and the same log.

Gold keeps every state of an hour under the batch date that brought it, so each earlier version of
Gold can be read as well.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sensorlake.operators import gold, raw, silver
from sensorlake.plans import arrivals
from sensorlake.rules import GOLD_COLUMNS, GOLD_SCHEMA, SILVER_COLUMNS, SILVER_SCHEMA
from sensorlake.session import run_dir, stage
from sensorlake.sources import landing
from sensorlake.sources.folders import finished, read_folders

COUNTS = ("lines", "accepted", "inserted", "new_hours", "restated_hours", "silver_rows")
LOG_SCHEMA = T.StructType([T.StructField("batch_date", T.DateType()), *[T.StructField(c, T.LongType()) for c in COUNTS]])
PARTS = ("year", "month", "day")
_BATCH = T.StructField("batch_date", T.DateType())


@dataclass(frozen=True)
class DailyTables:
    """The tables that the daily runs keep under one root."""

    spark: SparkSession
    root: str

    @property
    def arrivals(self) -> str:
        return f"{self.root}/arrivals"

    def folder(self, table: str, day: str) -> str:
        return f"{self.root}/{table}/batch_date={day}"

    def runs(self) -> list[str]:
        """Batch dates of the finished runs."""
        return finished(self.spark, f"{self.root}/log", "batch_date")

    def log(self, runs: list[str] | None = None) -> DataFrame:
        """What these runs read and changed, by default all finished ones."""
        return read_folders(self.spark, f"{self.root}/log", "batch_date", self.runs() if runs is None else runs, LOG_SCHEMA)

    def silver(self, runs: list[str] | None = None) -> DataFrame:
        """Silver after these runs, by default all finished ones."""
        schema = T.StructType([*SILVER_SCHEMA.fields, _BATCH])
        return read_folders(self.spark, f"{self.root}/silver", "batch_date", self.runs() if runs is None else runs, schema)

    def gold_states(self, runs: list[str] | None = None) -> DataFrame:
        """Every state of every Gold hour, with the batch date that brought it."""
        schema = T.StructType([*GOLD_SCHEMA.fields, _BATCH])
        return read_folders(self.spark, f"{self.root}/gold", "batch_date", self.runs() if runs is None else runs, schema)

    def gold_history(self) -> DataFrame:
        """Gold's states with the dates of the first version that shows each and of the one that replaces it."""
        later = Window.partitionBy("date_hour").orderBy("batch_date")
        states = self.gold_states().withColumn("valid_to", F.lead("batch_date").over(later))
        return states.select("date_hour", F.col("batch_date").alias("valid_from"), "valid_to", *GOLD_COLUMNS[1:])

    def gold(self) -> DataFrame:
        """The latest Gold."""
        return self.gold_history().where("valid_to IS NULL").select(*GOLD_COLUMNS)


def run_day(tables: DailyTables, bronze_path: str, day: str) -> None:
    """Merge one batch date into Silver, bring the hours it changes up to date and log the run.

    Does nothing if the run is finished.  Runs must come in ascending order of their dates.
    """
    run_days(tables, bronze_path, [day])


def run_days(tables: DailyTables, bronze_path: str, days: list[str]) -> None:
    """Do the runs of these batch dates that are not finished, oldest first.

    Each date's lines are read and indexed first.  One look at the index then tells the new readings
    of all dates, so its earlier loads are read once and not again for every date.
    """
    spark, runs = tables.spark, tables.runs()
    days = sorted(set(days).difference(runs))
    if not days:
        return
    if runs and runs[-1] > days[0]:
        raise ValueError(f"the run for {runs[-1]} is finished; {days[0]} comes too late")
    taken = {day: _take_lines(tables, bronze_path, day) for day in days}
    first = arrivals.new_readings(spark, tables.arrivals, days, runs)
    if len(days) > 1:
        path = run_dir(spark, "new-readings")
        first.hint("rebalance", "load").write.partitionBy("load").parquet(path)
        first = spark.read.schema(first.schema).parquet(path)
    for day in days:
        typed, counts = taken[day]
        _merge_readings(tables, runs, day, typed, first.where(F.col("load") == day), counts)
        runs = [*runs, day]


def _take_lines(tables: DailyTables, bronze_path: str, day: str) -> tuple[DataFrame, dict[str, int]]:
    """Type one batch date's lines and index their first arrivals; the typed records and the log's first counts.

    All counts are observed in the tasks that write, which count once even if one is repeated.
    """
    spark, read, accepted = tables.spark, Observation(), Observation()
    bronze = landing.read_bronze(spark, bronze_path, day, day).observe(read, F.count(F.lit(1)).alias("lines"))
    typed = silver.typed(raw.decode(raw.line_scan(bronze))).observe(accepted, F.count_if(silver.passes_silver_rules()).alias("accepted"))
    typed = stage(spark, typed, "typed-day")
    arrivals.add_load(typed, tables.arrivals, day)
    return typed, {**read.get, **accepted.get}


def _merge_readings(tables: DailyTables, runs: list[str], day: str, typed: DataFrame, first: DataFrame, counts: dict[str, int]) -> None:
    """Write the new readings of one batch date, the Gold hours that they change and the log; ``runs`` are the finished ones."""
    spark, merged, restated = tables.spark, Observation(), Observation()
    inserts = silver.filtered(typed).join(first, ["event_id", "arrival_seq"], "left_semi")
    inserts = silver.with_calendar(inserts).select(*SILVER_COLUMNS).hint("rebalance", *PARTS)
    inserts = inserts.observe(merged, F.count(F.lit(1)).alias("inserted"), F.collect_set(F.to_date("timestamp")).alias("days"))
    inserts.write.mode("overwrite").partitionBy(*PARTS).parquet(tables.folder("silver", day))

    # Silver only grows, so the hours that this date changes are those with more readings than Gold last counted.
    touched = silver.on_days(tables.silver([*runs, day]), merged.get["days"])
    known = tables.gold_states(runs).groupBy("date_hour").agg(F.max("num_events").alias("counted"))
    hours = gold.hourly_metrics(touched).join(known, "date_hour", "left").where("counted IS NULL OR num_events > counted").coalesce(1)
    hours = hours.observe(restated, F.count(F.lit(1)).alias("hours"), F.count("counted").alias("restated"))
    hours.select(*GOLD_COLUMNS).write.mode("overwrite").parquet(tables.folder("gold", day))

    before = tables.log(runs[-1:]).first()
    counts = {
        **counts, "inserted": merged.get["inserted"],
        "new_hours": restated.get["hours"] - restated.get["restated"], "restated_hours": restated.get["restated"],
        "silver_rows": (before.silver_rows if before else 0) + merged.get["inserted"],
    }
    log = spark.range(1).select(*[F.lit(counts[c]).cast("long").alias(c) for c in COUNTS])
    log.write.mode("overwrite").parquet(tables.folder("log", day))


def catch_up(spark: SparkSession, bronze_path: str, root: str) -> DailyTables:
    """Run every batch date in Bronze that has no finished run yet, oldest first."""
    tables = DailyTables(spark, root)
    run_days(tables, bronze_path, landing.bronze_days(spark, bronze_path))
    return tables
