"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the folder of the input
tables, and returns a table.  All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sensorlake.llm import mixing, near_duplicates, packing, personal_data, quality_model
from sensorlake.session import stage


def reject_poor_quality(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep the documents that the quality model, trained on the labels, does not reject."""
    labels = spark.read.parquet(f"{base.rstrip('/')}/labels.parquet")
    scored = quality_model.score(spark, docs, quality_model.train(spark, docs, labels), into="_score")
    return scored.where("_score >= 0.5").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.drop_near_duplicates(spark, docs)


def remove_personal_data(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Replace personal data and the terms that reveal it."""
    return personal_data.sanitise(spark, docs).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Take documents by source weight, some of them more than once."""
    return mixing.mixed_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Place the documents' tokens in training sequences of fixed length."""
    return packing.pack(spark, docs)


STAGES = [
    ("reject poor quality", reject_poor_quality),
    ("drop near-duplicates", drop_near_duplicates),
    ("remove personal data", remove_personal_data),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{base.rstrip('/')}/documents.parquet")
    for name, function in STAGES:
        docs = stage(spark, function(spark, docs, base), name.replace(" ", "-"))
    return docs
