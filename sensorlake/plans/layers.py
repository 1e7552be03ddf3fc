"""Lazy layer graph over one landing zone: tables → feed → raw → Silver → Gold.

``Layers`` only builds DataFrame plans; nothing runs until a sink or the caller acts.
Each property is built once per ``Layers`` object, so queries that share a layer also
share its plan.  ``StagedLayers`` is for queries that need the decoded lines more than
once: it parses the feed once, writes the fields and builds every layer on that table.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from sensorlake.operators import gold, raw, registry, silver
from sensorlake.session import pin_utc, stage
from sensorlake.sources import landing, tables


class Layers:
    def __init__(self, spark: SparkSession, base: str):
        pin_utc(spark)
        self.spark = spark
        self.base = base

    @cached_property
    def lines(self) -> DataFrame:
        return tables.sensor_lines(self.spark, self.base)

    @cached_property
    def deliveries(self) -> DataFrame:
        return tables.deliveries(self.spark, self.base)

    @cached_property
    def devices(self) -> DataFrame:
        return tables.devices(self.spark, self.base)

    @cached_property
    def rooms(self) -> DataFrame:
        return tables.rooms(self.spark, self.base)

    @cached_property
    def feed(self) -> DataFrame:
        """Feed lines with their delivery's file, batch date and landing time."""
        return landing.feed(self.lines, self.deliveries)

    @cached_property
    def feed_lines(self) -> DataFrame:
        return landing.feed_lines(self.lines, self.deliveries)

    @cached_property
    def scan(self) -> DataFrame:
        return raw.line_scan(self.feed_lines)

    @cached_property
    def decoded(self) -> DataFrame:
        return raw.decode(self.scan)

    @cached_property
    def classified(self) -> DataFrame:
        return raw.classify(raw.decode(self.scan, keep_text=True))

    @cached_property
    def typed(self) -> DataFrame:
        return silver.typed(self.decoded)

    @cached_property
    def filtered(self) -> DataFrame:
        return silver.filtered(self.typed)

    @cached_property
    def silver(self) -> DataFrame:
        return silver.readings(self.filtered)

    @cached_property
    def silver_with_seq(self) -> DataFrame:
        return silver.readings_with_seq(self.filtered)

    @cached_property
    def gold(self) -> DataFrame:
        return gold.hourly_metrics(self.silver)

    @cached_property
    def registry(self) -> DataFrame:
        """The current registry version of every device."""
        return registry.registry_current(self.devices)

    @cached_property
    def attributed(self) -> DataFrame:
        """Silver readings with the room, building, room type and firmware in force, plus the measures."""
        return registry.attribute_readings(
            self.silver, self.devices, self.rooms, keep=("temperature", "humidity", "co2", "battery"),
        )


class StagedLayers(Layers):
    """Layers over decoded lines that are written once, with their delivery's columns beside the fields."""

    DELIVERY = ("batch_date", "source_file", "landed_at")

    def __init__(self, spark: SparkSession, base: str, keep_text: bool = False):
        super().__init__(spark, base)
        self.keep_text = keep_text

    @cached_property
    def decoded(self) -> DataFrame:
        lines = raw.line_scan(self.feed, carry=self.DELIVERY)
        return stage(self.spark, raw.decode(lines, keep_text=self.keep_text, carry=self.DELIVERY), "decoded")

    @cached_property
    def classified(self) -> DataFrame:
        return raw.classify(self.decoded)
