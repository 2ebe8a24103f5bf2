"""Group near-duplicate documents using MinHash LSH buckets and star-shaped candidate edges.

Documents with identical shingle sets collapse into one node. Candidate edges only connect each bucket's centre node to
its other members, so the edge count is linear in the bucket size. ``star_links`` verifies the candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)

from tillworks.llm.arrays import to_list_array, lengths_to_offsets, iter_text_chunks
from tillworks.llm.bloom import BloomFilter
from tillworks.llm.documents import select_sampled_rows, row_key
from tillworks.llm.link_groups import with_component_ids
from tillworks.llm.minhash import LshBanding, shingle_sets
from tillworks.llm.shipping import ship_library
from tillworks.llm.star_links import connect_stars
from tillworks.operators.joins import lookup
from tillworks.session import run_concurrently
from tillworks.sources.scratch import frees_scratch, materialize


@frees_scratch
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row (``doc_id``, ``text``).

    A document's shingle set holds 64-bit hashes of the distinct ``shingle_words``-word n-grams in its full text, with
    ASCII case folding. Documents that share a bucket are linked if the Jaccard similarity of their full sets is at least
    ``threshold``. ``component_id`` is the smallest id in the connected component, and that document is marked ``kept``.

    - Text shorter than ``shingle_words`` is a single shingle. Null, empty or blank text has none and is never linked.
    - The threshold is inclusive and is compared using integer arithmetic.
    - Duplicate rows get the same result. Sharing an id does not by itself link rows. A row with a null id is linked
      normally, but is kept only if all ids in its group are null.
    - Empty input returns no rows. Extra columns are ignored.
    """
    return _group_near_duplicates(docs, shingle_words, threshold, banding).select(
        "key.doc_id", "n_shingles", "component_id", "kept"
    )


@frees_scratch
def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    banding: LshBanding = LshBanding(),
) -> DataFrame:
    """Return one row per group found by ``near_duplicate_groups``, preserving all columns.

    The row with the smallest id is kept, with ties broken by text hash. Duplicate rows are returned only once.
    """
    kept_counts = (
        _group_near_duplicates(docs, shingle_words, threshold, banding)
        .filter("kept")
        .groupBy("key", "root")
        .count()
    )
    # A text without words has a null root and forms its own group.
    groups = kept_counts.groupBy("root", when(col("root").isNull(), col("key")))
    representatives = groups.agg(
        F.min(struct("key", col("count").alias("n_rows"))).alias("first")
    )
    sample_counts = representatives.select("first.*", lit(1).alias("copies"))
    return select_sampled_rows(docs, row_key(docs), sample_counts)


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, threshold: float, banding: LshBanding
) -> DataFrame:
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "a shingle has at least one word, and the threshold lies above 0 and up to 1"
        )
    ship_library(docs.sparkSession)
    texts = docs.select(row_key(docs).alias("key"), "text")
    sketches = materialize(_compute_sketches(texts, shingle_words, banding))
    distinct_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles", "buckets")
        .agg(
            F.min("key.doc_id").alias("least_id"),
            F.min("key.digest").alias("text_digest"),
        )
    )
    nodes = materialize(distinct_sets.withColumn("node", monotonically_increasing_id()))

    node_buckets = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = materialize(
        node_buckets.groupBy("bucket")
        .agg(count("*").alias("crowd"))
        .filter("crowd > 1")
    )
    members = materialize(lookup(node_buckets, shared_buckets, "bucket"))
    node_scores = members.groupBy("node").agg(F.sum("crowd").alias("popularity"))
    candidates = materialize(
        nodes.select("node", "set_digest", "text_digest").join(node_scores, "node")
    )
    edges, candidate_sets = run_concurrently(
        docs.sparkSession,
        [
            lambda: materialize(_build_star_edges(members, candidates)),
            lambda: materialize(
                _candidate_shingle_sets(texts, candidates, shingle_words)
            ),
        ],
    )
    roots = connect_stars(
        edges, candidate_sets, Fraction(threshold).limit_denominator(10_000)
    )

    components = materialize(
        with_component_ids(nodes, roots).select("set_digest", "root", "component_id")
    )
    component_id = coalesce("component_id", "key.doc_id")
    return lookup(
        sketches.drop("buckets"), components, "set_digest", "left"
    ).withColumns(
        {
            "component_id": component_id,
            "kept": component_id.eqNullSafe(col("key.doc_id")),
        }
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, banding: LshBanding
) -> DataFrame:
    """Compute each text's shingle count, 128-bit shingle set digest and LSH buckets."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_text_chunks(batches):
            sets = list(shingle_sets(chunk["text"], shingle_words))
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            signatures = np.array(
                [banding.signature(shingles) for shingles in sets if len(shingles)],
                np.uint64,
            )
            buckets = banding.buckets(signatures.reshape(-1, banding.n_bins))
            yield pa.record_batch(
                {
                    "key": chunk["key"],
                    "n_shingles": sizes,
                    "set_digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "buckets": to_list_array(
                        buckets.ravel(), banding.bands * lengths_to_offsets(sizes > 0)
                    ),
                }
            )

    schema = "key struct<doc_id: long, digest: long>, n_shingles long, set_digest binary, buckets array<long>"
    return texts.mapInArrow(sketch_batches, schema)


def _candidate_shingle_sets(
    texts: DataFrame, candidates: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute ``shingles`` per candidate ``node`` in a second scan, using a Bloom filter to skip most other texts."""
    candidate_filter = texts.sparkSession.sparkContext.broadcast(
        BloomFilter.of(candidates.select("text_digest"))
    )

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests, row_indices = np.unique(
                batch["digest"].to_numpy(), return_index=True
            )
            for chunk in iter_text_chunks(
                [batch.take(row_indices[candidate_filter.value.may_hold(digests)])]
            ):
                sets = list(shingle_sets(chunk["text"], shingle_words))
                yield pa.record_batch(
                    {
                        "set_digest": [
                            xxhash.xxh3_128_digest(shingles) for shingles in sets
                        ],
                        "shingles": to_list_array(
                            np.concatenate(sets).view(np.int64),
                            lengths_to_offsets(list(map(len, sets))),
                        ),
                    }
                )

    shingled = texts.select("key.digest", "text").mapInArrow(
        shingle_batches, "set_digest binary, shingles array<long>"
    )
    return (
        shingled.dropDuplicates(["set_digest"])
        .join(candidates, "set_digest")
        .select("node", "shingles")
    )


def _build_star_edges(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the distinct edges from each bucket's ``centre`` to every other ``node`` in the bucket.

    An original text appears in most of the buckets of its copies. The member with the largest total bucket size is
    therefore chosen as the centre, so most of a group's buckets produce the same star.
    """
    centres = (
        members.join(candidates, "node")
        .groupBy("bucket")
        .agg(max_by("node", struct("popularity", "text_digest")).alias("centre"))
    )
    return (
        lookup(members, centres, "bucket")
        .filter("node <> centre")
        .select("centre", "node")
        .distinct()
    )
