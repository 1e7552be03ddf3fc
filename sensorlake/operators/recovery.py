"""Readings that Silver rejects only because their device writes an older or newer format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.parsing import silver_timestamp, trim_line
from sensorlake.operators import silver

_DRIFTED_TIME = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})[T ]([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})(?:\.[0-9]+)?Z?\z"


def _plain_time(value: Column) -> Column:
    """The timestamp in Silver's form, from unpadded fields, a space for the T, a fraction or a final Z."""
    text = trim_line(value)
    parts = [F.regexp_extract(text, _DRIFTED_TIME, i) for i in range(1, 7)]
    year, month, day, hour, minute, second = [parts[0], *(F.lpad(p, 2, "0") for p in parts[1:])]
    plain = F.concat(year, F.lit("-"), month, F.lit("-"), day, F.lit("T"), hour, F.lit(":"), minute, F.lit(":"), second)
    return F.when(text.rlike(_DRIFTED_TIME), plain)


def recover_drifted(decoded: DataFrame, silver_rows: DataFrame) -> DataFrame:
    """The earliest repairable record of every event id that ``silver_rows`` lacks.

    ``decoded`` keeps the lines' text.  Two repairs apply: the key ``temp`` stands in for an absent
    or null ``temperature``, and timestamps are read in the drifted forms.  ``repair`` says which a
    record needed: ``key``, ``time`` or ``both``.  All other Silver rules hold.
    """
    missing = decoded.where(~F.col("json_error") & F.col("event_id").isNotNull()).join(
        silver_rows.select("event_id"), "event_id", "left_anti",
    )
    by_key, by_time = F.col("temperature").isNull(), silver_timestamp(F.col("timestamp")).isNull()
    repair = F.when(by_key & by_time, "both").when(by_key, "key").when(by_time, "time")
    repaired = missing.withColumns({
        "repair": repair,
        "temperature": F.coalesce("temperature", F.from_json("text", "temp string")["temp"]),
        "timestamp": F.when(by_time, _plain_time(F.col("timestamp"))).otherwise(F.col("timestamp")),
    })
    passing = silver.filtered(silver.typed(repaired, carry=("repair",)))
    columns = (*silver.TYPED_COLUMNS, "repair")
    first = passing.groupBy("event_id").agg(F.min_by(F.struct(*columns), "arrival_seq").alias("first"))
    return first.select("first.*")
