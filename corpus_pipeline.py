"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. All stages except the last preserve
their input columns, including extra columns with any name. This module is part of ``tillworks.llm``.

In every stage, texts are never truncated, a null language or source forms its own group, rows with a null id are
processed normally, and empty input produces empty output. Null or blank texts are dropped by quality filtering and
source mixing, pass through both dedup stages unchanged, and are packed as a single end token. Duplicate rows are
treated identically, collapse to one row in near dedup, and are counted individually in mixing and packing.
See each operator's docstring for its tie-breaking rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from tillworks.llm.line_dedup import drop_repeated_lines
from tillworks.llm.mixing import cyclic_weights, mix_documents
from tillworks.llm.near_dedup import drop_near_duplicates
from tillworks.llm.packing import pack_pieces
from tillworks.llm.quality import drop_low_quality
from tillworks.llm.recipe import (
    MIX,
    SOURCE_WEIGHTS,
    TRAINING_TOKENIZER,
    read_corpus_table,
    trusted_documents,
)
from tillworks.llm.tokenizing import tokenize_into_pieces
from tillworks.llm.vocabularies import resolve_vocabulary_path
from tillworks.sources.scratch import frees_scratch, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or whose perplexity is far above the norm for their language."""
    return drop_low_quality(docs, trusted_documents(spark, sf_dir))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep long lines shared by five or more documents in only one, and update ``n_chars``. No rows are dropped."""
    return drop_repeated_lines(docs, min_length=40, min_documents=5)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources by weight, including each non-blank document in full zero, one or two times."""
    return mix_documents(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and pack the pieces, with their ``ids``, into sequences of at most 2,048 tokens."""
    pieces = tokenize_into_pieces(docs, resolve_vocabulary_path(TRAINING_TOKENIZER))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_classifier", filter_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet in the shared directory."""
    return _materialize_stages(spark, sf_dir, len(STAGES))


@frees_scratch
def _materialize_stages(spark: SparkSession, sf_dir: str, n_stages: int) -> DataFrame:
    """Materialize the output of the first ``n_stages`` stages, deleting intermediate data once it is written."""
    if not n_stages:
        return read_corpus_table(spark, sf_dir, "documents")
    _, stage = STAGES[n_stages - 1]
    return materialize(
        stage(spark, _materialize_stages(spark, sf_dir, n_stages - 1), sf_dir)
    )
