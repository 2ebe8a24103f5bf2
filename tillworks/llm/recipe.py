"""Corpus table readers and production settings shared by the queries and the pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillworks.llm.mixing import MixSettings
from tillworks.sources.tables import table_path

# File names in the tokenizer directory.
TRAINING_TOKENIZER = "word_bpe_49k.json"
SCAN_VOCABULARY = "byte_bpe_50k.tiktoken"

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)
MIX = MixSettings(volume=1.5, max_epochs=2)

# Rules as (verdict, host, path). They take precedence over the blocklist.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]
# Gambling, spam, tracking and adult sites.
BLOCKED_DOMAINS = [
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
]


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``embeddings`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``doc_id`` of each document that is labelled high quality and not labelled toxic."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )
