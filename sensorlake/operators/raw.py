"""Raw validation of the feed: scan, decode, classify, split and report.

The rules are applied in a fixed order and a line is charged to the first rule it
fails:

1. ``json_errors``            the trimmed line is not exactly one JSON object
2. ``missing_mandatory``      event_id or device_id is null or empty
3. ``duplicates``             an earlier line that passed rules 1-2 claimed the event_id
4. ``null_or_bad_timestamps`` the timestamp is not a real date and time
5. ``out_of_range_values``    a measure is missing, not numeric or out of bounds

Rule 3 depends on arrival order.  It is computed as "is this line's arrival_seq the
smallest among claims of its event_id": a grouped ``min`` (combined map-side, so a hot
event_id collapses before the shuffle) joined back on event_id (adaptive execution
splits a skewed join partition).  Lines that fail rules 1-2 never enter the join, so
null and empty ids cannot pile up in one partition.
"""

from __future__ import annotations

from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.functions.parsing import (
    field_text,
    is_numeric_text,
    is_single_json_object,
    numeric_value,
    parse_line,
    plain_field,
    plain_values,
    raw_timestamp_ok,
    trim_line,
)
from sensorlake.rules import MEASURE_BOUNDS, MEASURES, READING_FIELDS, REPORT_COLUMNS


def line_scan(feed_df: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Trim every feed line and drop the blank ones: ``arrival_seq, text`` (plus ``carry`` columns)."""
    return (
        feed_df.select("arrival_seq", trim_line(F.col("line")).alias("text"), *carry)
        .where(F.col("text") != "")
    )


@cache
def _decoding(columns: tuple[str, ...]) -> Column:
    """Rows of ``columns`` with ``_plain``, the ``plain_values`` of ``text``, or else ``_parsed``, its fields if it is one object.

    Built once: jobs that decode one day after the other spend most of a small day on building expressions.
    """
    text = F.col("text")

    def parsed(line: Column) -> Column:
        return F.when(is_single_json_object(text, line), F.array(*[field_text(line, f) for f in READING_FIELDS]))

    def read(values: Column) -> Column:
        is_plain = F.coalesce(values[0] == "", F.lit(False))
        fields = F.when(~is_plain, F.transform(F.array(parse_line(text)), parsed)[0])
        return F.struct(*columns, F.when(is_plain, values).alias("_plain"), fields.alias("_parsed"))

    return F.inline(F.transform(F.array(plain_values(text)), read))


def decode(scanned: DataFrame, keep_text: bool = False, carry: tuple[str, ...] = ()) -> DataFrame:
    """Decode each trimmed line as one strict JSON object and pull out the reading fields.

    ``json_error`` is true for anything that is not exactly one object; its fields are null.
    """
    # The one-element ``inline`` is a plan barrier: Catalyst pushes filters through plain
    # projections by inlining their expressions, which would re-run the JSON parser once
    # per referenced field.  Filters cannot move below a generator, so each line is
    # parsed exactly once.  It also keeps the parsing out of the code that Spark generates for
    # the whole stage, which the JVM runs many times slower once a method grows too long.
    columns = ("arrival_seq", *(["text"] if keep_text else []), *carry)
    plain, parsed = F.col("_plain"), F.col("_parsed")
    fields = [F.coalesce(plain_field(plain[place + 1]), parsed[place]).alias(f) for place, f in enumerate(READING_FIELDS)]
    return scanned.select(_decoding(columns)).select("arrival_seq", (plain.isNull() & parsed.isNull()).alias("json_error"), *fields, *columns[1:])


def in_bounds(value: Column, measure: str) -> Column:
    lo, hi, lo_incl, hi_incl = MEASURE_BOUNDS[measure]
    cond = F.lit(True)
    if lo is not None:
        cond = cond & ((value >= lo) if lo_incl else (value > lo))
    if hi is not None:
        cond = cond & ((value <= hi) if hi_incl else (value < hi))
    return cond


def _missing(c: Column) -> Column:
    return c.isNull() | (c == "")


def _claims_id() -> Column:
    return ~F.col("json_error") & ~_missing(F.col("event_id")) & ~_missing(F.col("device_id"))


def first_claims(decoded: DataFrame) -> DataFrame:
    """The first line that passes rules 1-2 of every event_id: ``event_id, first_seq``."""
    return decoded.where(_claims_id()).groupBy("event_id").agg(F.min("arrival_seq").alias("first_seq"))


def mark_duplicates(decoded: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Add ``_dup``: an earlier line passing rules 1-2 has the same event_id.

    ``earlier`` holds the first claims of lines that are not in ``decoded``.
    """
    claims_id = _claims_id()
    # Lines that claim no id have a null key; a second key spreads them over all partitions.
    spread = F.when(claims_id, F.lit(0)).otherwise(1 + F.pmod(F.col("arrival_seq"), F.lit(9973)))
    tagged = decoded.withColumns({"_claim_key": F.when(claims_id, F.col("event_id")), "_spread": spread.cast("long")})
    claims = tagged.where(F.col("_claim_key").isNotNull()).select("_claim_key", F.col("arrival_seq").alias("_first_seq"))
    if earlier is not None:
        claims = claims.unionByName(earlier.select(F.col("event_id").alias("_claim_key"), F.col("first_seq").alias("_first_seq")))
    claims = claims.groupBy("_claim_key").agg(F.min("_first_seq").alias("_first_seq"))
    first = claims.withColumn("_spread", F.pmod("_first_seq", F.lit(1)))
    return (
        tagged.join(first, ["_claim_key", "_spread"], "left")
        .withColumn("_dup", F.coalesce(F.col("arrival_seq") > F.col("_first_seq"), F.lit(False)))
        .drop("_first_seq", "_claim_key", "_spread")
    )


def reason_column() -> Column:
    measures_bad = reduce(
        lambda a, b: a | b,
        [
            ~F.coalesce(in_bounds(numeric_value(F.col(m)), m), F.lit(False))  # text that is no number has no value
            for m in MEASURES
        ],
    )
    return (
        F.when(F.col("json_error"), F.lit("json_errors"))
        .when(_missing(F.col("event_id")) | _missing(F.col("device_id")), F.lit("missing_mandatory"))
        .when(F.col("_dup"), F.lit("duplicates"))
        .when(~raw_timestamp_ok(F.col("timestamp")), F.lit("null_or_bad_timestamps"))
        .when(measures_bad, F.lit("out_of_range_values"))
    )


def classify(decoded: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Every decoded line with the first raw rule it fails (``reason``; null = valid).

    Keeps all decoded columns, so callers can project what they need.  ``earlier`` is as in ``mark_duplicates``.
    """
    marked = mark_duplicates(decoded, earlier)
    # As in decode, the generator keeps filters on the reason from working it out again for each use.
    return marked.select(*marked.columns, F.explode(F.array(reason_column())).alias("reason")).drop("_dup")


def sound_lines(decoded: DataFrame) -> DataFrame:
    """Decoded lines that fail no rule except perhaps the one on duplicates, which alone needs other lines."""
    return decoded.withColumn("_dup", F.lit(False)).where(reason_column().isNull()).drop("_dup")


def classified_view(classified: DataFrame) -> DataFrame:
    return classified.select("arrival_seq", "event_id", "device_id", "reason")


def quality_report(classified: DataFrame) -> DataFrame:
    """The eight-counter raw quality report, one row (zeros on an empty feed)."""
    reasons = ["duplicates", "null_or_bad_timestamps", "out_of_range_values", "missing_mandatory", "json_errors"]
    agg = classified.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_if(F.col("reason").isNull()).alias("valid_records"),
        *[F.count_if(F.col("reason") == r).alias(r) for r in reasons],
    )
    return agg.select(
        "total_records", "valid_records",
        (F.col("total_records") - F.col("valid_records")).alias("invalid_records"),
        *reasons,
    ).select(*REPORT_COLUMNS)


def valid_records(classified: DataFrame) -> DataFrame:
    """Lines passing every raw rule: ``arrival_seq, text`` (text keeps every key)."""
    return classified.where(F.col("reason").isNull()).select("arrival_seq", "text")


def quarantine_records(classified: DataFrame) -> DataFrame:
    """Parsed records that fail a rule; malformed lines are counted but not quarantined."""
    return (
        classified.where(F.col("reason").isNotNull() & (F.col("reason") != "json_errors"))
        .select("arrival_seq", "text")
    )


def field_profile(scanned: DataFrame) -> DataFrame:
    """Per top-level key of valid records: how often it appears and with which JSON value types.

    Each record's keys are decoded into a map of variants; a key repeated inside one
    record counts once, with its last value (as a JSON reader keeps it).
    """
    lines = scanned.select(F.inline(F.array(F.struct("text", parse_line(F.col("text")).alias("_line")))))
    records = lines.where(is_single_json_object(F.col("text"), F.col("_line"))).select(
        F.from_json("text", "map<string,variant>").alias("m")
    )
    entries = F.map_entries(F.col("m"))
    last_only = F.filter(
        entries,
        lambda e, i: ~F.exists(F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1))), lambda x: x["key"] == e["key"]),
    )
    kv = records.select(F.explode(last_only).alias("e")).select(
        F.col("e.key").alias("key_name"),
        F.schema_of_variant(F.col("e.value")).alias("_type"),
        F.col("e.value").alias("_value"),
    )
    kind = (
        F.when(F.col("_type") == "VOID", "null")
        .when(F.col("_type") == "STRING", "string")
        .when(F.col("_type").rlike("^(BIGINT|INT|SMALLINT|TINYINT|DECIMAL.*|DOUBLE|FLOAT)$"), "number")
        .otherwise("other")
    )
    as_text = F.when(F.col("_type") == "STRING", F.expr("variant_get(_value, '$', 'string')"))
    typed = kv.select("key_name", kind.alias("kind"), as_text.alias("s"))
    return typed.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("kind") == "null").alias("null_values"),
        F.count_if(F.col("kind") == "string").alias("string_values"),
        F.count_if(F.col("kind") == "number").alias("number_values"),
        F.count_if(F.col("kind") == "other").alias("other_values"),
        F.count_if(is_numeric_text(F.col("s"))).alias("numeric_strings"),
    )
