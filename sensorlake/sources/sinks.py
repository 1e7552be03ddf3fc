"""Sinks: JSON lines, one-row JSON reports, CSV exports and the serving SQL table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def write_text_lines(df: DataFrame, column: str, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Write one text line per row (the column's value verbatim), replacing ``path``."""
    writer = df.select(F.col(column).alias("value"), *partition_by).write.mode("overwrite").option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def report_frame(spark: SparkSession, values: dict, schema: T.StructType) -> DataFrame:
    """A one-row DataFrame from a dict of already-computed figures."""
    return spark.createDataFrame([Row(**{f.name: values.get(f.name) for f in schema.fields})], schema)


def write_report(report: DataFrame, path: str) -> None:
    """Write a one-row report as a single JSON document (nulls kept)."""
    report.coalesce(1).write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_csv_with_header(df: DataFrame, path: str, order_by: str) -> None:
    """Write one CSV file with one header line, rows in ``order_by`` order.

    One task sorts and writes the file, so the export must be small: Gold has one row per hour.
    """
    (
        df.repartition(1).sortWithinPartitions(order_by)
        .write.mode("overwrite").option("header", True).option("lineSep", "\n")
        .csv(path)
    )


def read_csv_with_header(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).option("header", True).option("enforceSchema", False).csv(path)


def publish_table(df: DataFrame, table: str, jdbc_url: str | None = None, properties: dict | None = None,
                  column_types: str | None = None, location: str | None = None) -> None:
    """Replace the serving table with exactly the rows of ``df``; refuse on empty input.

    The emptiness check runs before the target is created, emptied or altered.  With a
    JDBC URL the rows are written 1,000 per batch through the JDBC sink; otherwise into
    a catalog table whose schema (database) is created when absent; with ``location``
    the schema and the table's files live under that folder rather than the warehouse.
    """
    if df.isEmpty():
        raise ValueError(f"refusing to publish {table}: the input has no rows")
    if jdbc_url:
        writer = df.write.format("jdbc").mode("overwrite").option("url", jdbc_url).option("dbtable", table)
        writer = writer.option("batchsize", 1000).option("truncate", "false")
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        for k, v in (properties or {}).items():
            writer = writer.option(k, v)
        writer.save()
        return
    spark = df.sparkSession
    if "." in table:
        schema_name = table.rsplit(".", 1)[0]
        where = f" LOCATION '{location}/{schema_name}.db'" if location else ""
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema_name}{where}")
    writer = df.write.mode("overwrite").format("parquet")
    if location:
        writer = writer.option("path", f"{location}/{table.replace('.', '/')}")
    writer.saveAsTable(table)
