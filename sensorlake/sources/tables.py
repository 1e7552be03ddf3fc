"""Readers for the landing zone's four tables, always with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.rules import TABLE_SCHEMAS


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read ``<base>/<name>.parquet`` with the table's declared schema (no inference pass)."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{base.rstrip('/')}/{name}.parquet")


def sensor_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sensor_lines")


def deliveries(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "deliveries")


def devices(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "devices")


def rooms(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "rooms")
