"""Rules shared by every layer: measure bounds, anomaly thresholds, patterns and schemas.

The raw validator, the Silver filter and the Silver audit all read the bounds from
here, so they can never drift apart.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Silver validity bounds per measure: (lower, upper, lower inclusive, upper inclusive).
# None means unbounded on that side.  co2 has no upper bound and an exclusive lower bound.
MEASURE_BOUNDS = {
    "temperature": (-20.0, 80.0, True, True),
    "humidity": (0.0, 100.0, True, True),
    "co2": (0, None, False, True),
    "battery": (0, 100, True, True),
}

MEASURES = ("temperature", "humidity", "co2", "battery")


@dataclass(frozen=True)
class Flag:
    """One anomaly flag: name, measure, comparison ('<' or '>') and strict threshold."""

    name: str
    measure: str
    op: str
    threshold: float


# The six comfort and battery anomaly flags, in report order.  All comparisons are strict.
ANOMALY_FLAGS = (
    Flag("low_battery", "battery", "<", 20),
    Flag("high_co2", "co2", ">", 1000),
    Flag("high_temp", "temperature", ">", 26),
    Flag("low_temp", "temperature", "<", 20),
    Flag("high_humidity", "humidity", ">", 70),
    Flag("low_humidity", "humidity", "<", 40),
)

FLAG_NAMES = tuple(f.name for f in ANOMALY_FLAGS)

# The reading fields a feed record carries, in Silver column order.
READING_FIELDS = (
    "event_id", "device_id", "timestamp", "temperature", "humidity", "co2", "battery", "status",
)

# Raw quality reasons, in the order the rules are applied (first failure wins).
REASONS = (
    "json_errors", "missing_mandatory", "duplicates", "null_or_bad_timestamps", "out_of_range_values",
)

# Characters Python's str.strip() treats as white space (str.isspace), used to trim feed
# lines the way the raw validator does.  U+FEFF (byte-order mark) and U+200B are not in it.
WHITESPACE_CLASS = (
    "\\t\\n\\x0B\\f\\r\\x1C\\x1D\\x1E\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)

# A text that reads in full as a decimal number (optional sign, digits with an optional
# fraction, optional exponent).  No surrounding spaces, no NaN or Infinity.
NUMERIC_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Raw validator's timestamp shape: four-digit year, one- or two-digit other fields.
RAW_TIMESTAMP_PATTERN = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})T([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})\z"

# Silver's timestamp shape: the exact zero-padded form yyyy-MM-dd'T'HH:mm:ss.
SILVER_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"
SILVER_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss"

# Hour label used by Gold: the UTC hour of the reading.
HOUR_LABEL_FORMAT = "yyyy-MM-dd HH:00:00"


SENSOR_LINES_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("delivery_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

DELIVERIES_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("batch_date", T.DateType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("declared_lines", T.IntegerType()),
])

DEVICES_SCHEMA = T.StructType([
    T.StructField("device_id", T.StringType()),
    T.StructField("room_code", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("firmware", T.StringType()),
    T.StructField("sample_seconds", T.IntegerType()),
    T.StructField("installed_at", T.TimestampType()),
    T.StructField("retired_at", T.TimestampType()),
    T.StructField("updated_at", T.TimestampType()),
])

ROOMS_SCHEMA = T.StructType([
    T.StructField("room_code", T.StringType()),
    T.StructField("building", T.StringType()),
    T.StructField("floor", T.IntegerType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("capacity", T.IntegerType()),
    T.StructField("area_m2", T.DoubleType()),
])

TABLE_SCHEMAS = {
    "sensor_lines": SENSOR_LINES_SCHEMA,
    "deliveries": DELIVERIES_SCHEMA,
    "devices": DEVICES_SCHEMA,
    "rooms": ROOMS_SCHEMA,
}

# Decoded feed record: every reading field as its JSON text (strings unescaped).
DECODED_SCHEMA = T.StructType([T.StructField(f, T.StringType()) for f in READING_FIELDS])

TYPED_SCHEMA = T.StructType([
    T.StructField("arrival_seq", T.LongType()),
    T.StructField("event_id", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("temperature", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("co2", T.IntegerType()),
    T.StructField("battery", T.IntegerType()),
    T.StructField("status", T.StringType()),
])

SILVER_SCHEMA = T.StructType(
    [f for f in TYPED_SCHEMA.fields if f.name != "arrival_seq"]
    + [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)

GOLD_SCHEMA = T.StructType([
    T.StructField("date_hour", T.StringType()),
    T.StructField("num_events", T.LongType()),
    T.StructField("avg_temperature", T.DoubleType()),
    T.StructField("max_temperature", T.DoubleType()),
    T.StructField("min_temperature", T.DoubleType()),
    T.StructField("avg_humidity", T.DoubleType()),
    T.StructField("max_humidity", T.DoubleType()),
    T.StructField("min_humidity", T.DoubleType()),
    T.StructField("avg_co2", T.DoubleType()),
    T.StructField("max_co2", T.IntegerType()),
    T.StructField("min_co2", T.IntegerType()),
    T.StructField("avg_battery", T.DoubleType()),
    T.StructField("max_battery", T.IntegerType()),
    T.StructField("min_battery", T.IntegerType()),
] + [T.StructField(f"num_{name}", T.LongType()) for name in FLAG_NAMES] + [
    T.StructField("total_anomalies", T.LongType()),
])
GOLD_COLUMNS = tuple(f.name for f in GOLD_SCHEMA.fields)

AUDIT_COUNTERS = (
    "null_event_id", "null_device_id", "null_timestamp",
    "bad_temperature", "bad_humidity", "bad_co2", "bad_battery", "duplicate_event_ids",
)

REPORT_COLUMNS = (
    "total_records", "valid_records", "invalid_records", "duplicates", "null_or_bad_timestamps",
    "out_of_range_values", "missing_mandatory", "json_errors",
)
