from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import xxhash64

from tests.llm.support import split_words
from tillworks.llm import bloom
from tillworks.llm.arrays import iter_text_chunks, hash_words


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.none() | st.text("aaaaaaAb\x00éÉ \n\x0b\x1c\u00a0", max_size=60),
        min_size=2,
        max_size=8,
    )
)
def test_hashes_match_iff_words_match(texts):
    hashes, offsets = hash_words(pa.array(texts, pa.string())[1:])
    words_per_text = [split_words(text) for text in texts[1:]]
    assert np.diff(offsets).tolist() == list(map(len, words_per_text))
    all_words = [word for words in words_per_text for word in words]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_chunking_preserves_rows_without_splitting_texts():
    texts = ["x" * size for size in (10, 5000, 0, 300, 300, 300)] + [None]
    chunks = list(
        iter_text_chunks(
            [pa.record_batch({"text": texts}), pa.record_batch({"text": texts})[:0]],
            1000,
        )
    )
    assert (
        len(chunks) > 2
        and [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    )


def test_bloom_filter_has_no_false_negatives_even_when_saturated(spark, monkeypatch):
    hashes_df = spark.range(20_000).select(xxhash64("id"))
    all_hashes = hashes_df.toArrow()[0].to_numpy()
    matches = bloom.BloomFilter.of(hashes_df.limit(10_000)).may_hold(all_hashes)
    assert matches[:10_000].all() and matches[10_000:].mean() < 0.02
    monkeypatch.setattr(bloom, "MAX_WORDS", 16)
    assert bloom.BloomFilter.of(hashes_df).may_hold(all_hashes).all()
