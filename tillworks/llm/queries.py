"""Queries that run the corpus operators with production settings on full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from tillworks.llm import line_dedup, secret_scan
from tillworks.llm.embedding_dedup import near_duplicate_vectors
from tillworks.llm.lm_scoring import score_documents
from tillworks.llm.mixing import cyclic_weights, plan_mix
from tillworks.llm.near_dedup import near_duplicate_groups
from tillworks.llm.packing import pack_pieces
from tillworks.llm.quality import score_quality
from tillworks.llm.recipe import (
    BLOCKED_DOMAINS,
    MIX,
    SCAN_VOCABULARY,
    SOURCE_WEIGHTS,
    TRAINING_TOKENIZER,
    URL_RULES,
    read_corpus_table,
    trusted_documents,
)
from tillworks.llm.tokenizing import tokenize_into_pieces
from tillworks.llm.top_k_search import top_k_by_inner_product
from tillworks.llm.url_filter import judge_urls
from tillworks.llm.vocabularies import resolve_vocabulary_path


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group vectors that share a label and have a cosine similarity of at least 0.93."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), threshold=0.93
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the top 5 by inner product, using every 50th vector as a query."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_k_by_inner_product(
        vectors, vectors.filter(col("vec_id") % 50 == 0), k=5, scale=256
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose word bigram sets have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=2, threshold=0.8
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each document by its perplexity under a model trained on trusted documents in the same language."""
    return score_quality(
        read_corpus_table(spark, data_dir, "documents"),
        trusted_documents(spark, data_dir),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secret spans in each document, with counts and a digest of those that match a known pattern."""
    secrets = secret_scan.find_secrets(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(SCAN_VOCABULARY),
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return secrets.select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.SECRET_PATTERNS
        ],
        sha2(format_spans(filter_spans(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token training sequences, with a checksum of each piece's token ids."""
    pieces = tokenize_into_pieces(
        read_corpus_table(spark, data_dir, "documents"),
        resolve_vocabulary_path(TRAINING_TOKENIZER),
    )
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines removed from each document, with a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = line_dedup.apply_bitmaps(
        docs, line_dedup.keep_bitmaps(docs, min_length=40, min_documents=5)
    )
    digest = sha2(coalesce("kept_text", lit("")), 256)
    return deduplicated.select(
        "row.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a context-mixing model, holding one of five folds out of training."""
    held_out = crc32(col("doc_id").cast("string")) % 5 == 1
    return score_documents(read_corpus_table(spark, data_dir, "documents"), held_out)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to the domain blocklist."""
    rules = spark.createDataFrame(URL_RULES, "verdict string, host string, path string")
    blocklist = spark.createDataFrame(
        [(domain, "") for domain in BLOCKED_DOMAINS], "host string, path string"
    )
    return judge_urls(read_corpus_table(spark, data_dir, "pages"), rules, blocklist)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document for a weighted mix 1.5 times the size of the corpus."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(docs, cyclic_weights(docs, SOURCE_WEIGHTS), MIX)
