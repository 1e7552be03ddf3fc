"""The corpus operators applied to whole tables.

Each function takes the session and the folder that holds ``documents``, ``embeddings``,
``pages``, ``conversations`` and ``labels`` as Parquet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm import chat_snapshots, hidden_markov, line_rules, main_text, mixing, near_duplicates, packing, personal_data, quality_model, repeated_lines, vector_search

#: Every how many vectors one is searched for, and how many neighbours it gets.
QUERY_EVERY = 50
NEIGHBOURS = 5


def _read(spark: SparkSession, base: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{table}.parquet")


def in_fold(doc_id: str, folds: int) -> Column:
    """True for the ids held out: those whose text has CRC-32 1 modulo ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 1, F.lit(False))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates."""
    found = near_duplicates.near_duplicates(spark, _read(spark, base, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The five vectors most like every fiftieth one, by exact integer inner product."""
    return vector_search.top_inner_products(spark, _read(spark, base, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0, NEIGHBOURS)


def personal_data_spans(spark: SparkSession, base: str) -> DataFrame:
    """Where every document holds personal data or terms that reveal it."""
    found = personal_data.sanitise(spark, _read(spark, base, "documents").select("doc_id", "text"), keep_text=False)
    spans = F.concat_ws(",", *[F.when(F.length(c) > 0, F.col(c)) for c in ("_found.spans", "_found.more")])
    counts = [F.col(f"_found.n_{k}") for k in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("_found.spans", 256).alias("base_sha256"), spans.alias("spans"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """The probability that a document is of good quality, learned from two thirds of the labels."""
    docs = _read(spark, base, "documents")
    model = quality_model.train(spark, docs, _read(spark, base, "labels"), ~in_fold("doc_id", 3))
    scored = quality_model.score(spark, docs.select("doc_id", "text"), model)
    return scored.select("doc_id", in_fold("doc_id", 3).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, base: str) -> DataFrame:
    """Every page's main text."""
    found = main_text.extract_main_text(_read(spark, base, "pages"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def latest_chats(spark: SparkSession, base: str) -> DataFrame:
    """Every logged conversation that no longer one continues, rendered for training."""
    return chat_snapshots.latest_conversations(spark, _read(spark, base, "conversations"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words a mix by source weights takes of every document."""
    return mixing.mix(spark, _read(spark, base, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def document_rules(spark: SparkSession, base: str) -> DataFrame:
    """Word and line counts of every document, and whether it passes the quality rules."""
    return line_rules.quality_rules(spark, _read(spark, base, "documents"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every piece of every document stands in the packed training sequences."""
    return packing.pack(spark, _read(spark, base, "documents"))


def document_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under a word model and a hidden Markov model."""
    found = hidden_markov.language_scores(spark, _read(spark, base, "documents"), ~in_fold("doc_id", 5))
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document's text without the long lines that later documents share."""
    found = repeated_lines.drop_repeated_lines(spark, _read(spark, base, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
