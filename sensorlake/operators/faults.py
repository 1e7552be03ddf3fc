"""Reproducible fault and duplicate injection, for testing quality rules against known faults.

A reading's number ``n`` (the digits of an ``evt_<digits>`` id) drives everything, so
the same input always gets the same faults, whatever the partitioning.  Rows with
``n mod 10 = 3`` get fault kind ``(n div 10) mod 8``; kinds with three candidate values
take the one at index ``(n div 80) mod 3``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Fault kinds in kind-number order (0..7).
FAULT_KINDS = (
    "temp_out_of_range", "humidity_negative", "battery_invalid", "null_temperature",
    "null_timestamp", "bad_timestamp", "co2_negative", "missing_device_id",
)
# Candidate values of the three-valued faults, in index order.
TEMP_OUT_OF_RANGE = (150.0, -50.0, 999.9)
BATTERY_INVALID = (-5, 130, 999)
CO2_NEGATIVE = (-100, 0, -1)

COPY_EVERY = 97
COPY_SEQ_OFFSET = 1_000_000_000


def _pick(values, idx):
    out = None
    for i, v in enumerate(values):
        out = F.when(idx == i, F.lit(v)) if out is None else out.when(idx == i, F.lit(v))
    return out


def _n():
    digits = F.regexp_extract(F.col("event_id"), r"^evt_([0-9]+)\z", 1)
    return F.when(digits != "", digits.try_cast("decimal(38,0)"))


def inject_faults(readings: DataFrame) -> DataFrame:
    """Dirty clean readings: about one in ten gets one of the eight fault kinds."""
    n = _n()
    with_n = readings.withColumn("_n", n)
    n = F.col("_n")
    faulty = F.pmod(n, F.lit(10)) == 3
    kind = F.when(faulty, F.floor(F.pmod(n, F.lit(80)).cast("int") / 10).cast("int"))
    idx = F.floor(F.pmod(n, F.lit(240)).cast("int") / 80).cast("int")
    k = F.col("_kind")
    ts_text = F.date_format("timestamp", "yyyy-MM-dd'T'HH:mm:ss")
    out = with_n.withColumn("_kind", kind).select(
        "event_id",
        F.when(k == 7, F.lit(None).cast("string")).otherwise(F.col("device_id")).alias("device_id"),
        F.when(k == 4, F.lit("")).when(k == 5, F.lit("not-a-date")).otherwise(ts_text).alias("timestamp"),
        F.when(k == 0, _pick(TEMP_OUT_OF_RANGE, idx)).when(k == 3, F.lit(None).cast("double"))
        .otherwise(F.col("temperature")).cast("double").alias("temperature"),
        F.when(k == 1, -(F.lit(100) + F.pmod(n, F.lit(1901))).cast("double") / 100)
        .otherwise(F.col("humidity")).cast("double").alias("humidity"),
        F.when(k == 6, _pick(CO2_NEGATIVE, idx)).otherwise(F.col("co2")).cast("int").alias("co2"),
        F.when(k == 2, _pick(BATTERY_INVALID, idx)).otherwise(F.col("battery")).cast("int").alias("battery"),
        F.when(k == 0, F.lit("ERROR")).otherwise(F.col("status")).alias("status"),
        _pick(FAULT_KINDS, k).alias("fault"),
        F.col("_n"),
    )
    return out.drop("_n")


def inject_duplicates(faulted: DataFrame) -> DataFrame:
    """Every row (``copy`` false, ``seq`` n) plus an exact copy of rows with n mod 97 = 0."""
    rows = faulted.withColumn("_n", _n())
    copied = F.when(F.pmod(F.col("_n"), F.lit(COPY_EVERY)) == 0, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    rows = rows.withColumn("copy", F.explode(copied))
    seq = F.col("_n").try_cast("bigint") + F.when(F.col("copy"), F.lit(COPY_SEQ_OFFSET)).otherwise(0)
    return rows.withColumn("seq", seq).select(*faulted.columns, "seq", "copy")


def injection_summary(injected: DataFrame) -> DataFrame:
    """Total, faulty, copied and "clean" counts (a faulty copy is subtracted twice)."""
    agg = injected.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("fault").isNotNull()).alias("faulty"),
        F.count_if(F.col("copy")).alias("copies"),
    )
    return agg.withColumn("clean", F.col("total") - F.col("faulty") - F.col("copies"))
