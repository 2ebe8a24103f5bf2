from __future__ import annotations

import math
import random
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer, normalizers

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    check_and_drop_passthrough_columns,
    generate_zipf_text,
    table,
)
from tests.support import assert_same_rows
from tillworks.llm import queries, tokenizing
from tillworks.llm.packing import BestFitPacker, assemble_sequences, pack_pieces
from tillworks.llm.recipe import TRAINING_TOKENIZER
from tillworks.llm.tokenizing import CachingEncoder, tokenize_into_pieces
from tillworks.llm.vocabularies import resolve_vocabulary_path


def load_tokenizer(name: str = TRAINING_TOKENIZER) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(name)))


def expected_token_pieces(
    rows: list[tuple], max_length: int
) -> list[tuple[int, int, bytes]]:
    """Return the document ID, start offset and serialized token IDs of each piece."""
    encodings = load_tokenizer().encode_batch(
        [text or "" for _, text in rows], add_special_tokens=False
    )
    documents = [
        (doc_id, np.array([*encoding.ids, 0], "<u4"))
        for (doc_id, _), encoding in zip(rows, encodings)
    ]
    return [
        (doc_id, start, ids[start : start + max_length].tobytes())
        for doc_id, ids in documents
        for start in range(0, len(ids), max_length)
    ]


def assert_contiguous(placements, max_length: int) -> int:
    """Assert that each sequence's pieces are contiguous from 0 and fit in ``max_length``; return the sequence count."""
    ordered = placements.sort_values(["sequence_id", "offset"])
    ends = ordered.groupby("sequence_id").length.cumsum()
    assert (ends - ordered.length == ordered.offset).all() and ends.max() <= max_length
    return ordered.sequence_id.nunique()


@pytest.mark.parametrize(
    "name, prefix",
    [(TRAINING_TOKENIZER, ""), ("byte_bpe_50k.json", ""), ("byte_bpe_50k.json", "_")],
)
def test_caching_encoder_matches_full_text_tokenization(name, prefix, monkeypatch):
    monkeypatch.setattr(tokenizing, "MEMO_SLOTS", 64)
    monkeypatch.setattr(tokenizing, "MEMO_IDS", 3000)
    tokenizer = load_tokenizer(name)
    rng = random.Random(1)
    if prefix:
        tokenizer.normalizer = normalizers.Prepend(prefix)
    characters = (
        "aB1.,!'&<|é\u0301Σİ東\U0001f9fa\x00\x1c\x85\u00a0\u2003\u3000\t\r\n\x0b   "
    )
    fragments = [*characters, "'s", "word", "<|endoftext|>"]
    encoder = CachingEncoder(tokenizer.to_str())
    for _ in range(20):
        texts = [
            "".join(rng.choices(fragments, k=rng.randint(0, 30))) for _ in range(100)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert encoder._allows_cuts == (not prefix)


@pytest.mark.parametrize("capacity", [1, 7, 64, 100])
def test_best_fit_packer_matches_linear_search(capacity):
    rng, packer, free_space = random.Random(capacity), BestFitPacker(capacity), []
    for size in rng.choices(range(1, capacity + 1), k=500):
        best_fit = min(
            (space for space in free_space if space >= size), default=capacity
        )
        free_space += [capacity] * (best_fit == capacity)
        bin_index, offset = packer.place(size)
        assert free_space[bin_index] == best_fit == capacity - offset
        free_space[bin_index] -= size


def test_edge_case_documents_round_trip_through_packing(spark):
    rows = [
        *EDGE_CASE_TEXTS,
        (1, "a " * 15),
        (2, "a " * 16),
        (3, generate_zipf_text(random.Random(2), 30_000)),
    ]
    pieces_df = tokenize_into_pieces(
        table(spark, rows), resolve_vocabulary_path(TRAINING_TOKENIZER), max_length=16
    )
    recovered = [
        (doc_id, bytes(row.ids[4 * start : 4 * end]))
        for row in assemble_sequences(pack_pieces(pieces_df, max_length=16)).collect()
        for doc_id, (start, end) in zip(
            row.doc_ids, pairwise([*row.offsets, row.length])
        )
    ]
    assert_same_rows(
        recovered, [(doc_id, ids) for doc_id, _, ids in expected_token_pieces(rows, 16)]
    )
    assert (
        pack_pieces(
            tokenize_into_pieces(
                table(spark, []), resolve_vocabulary_path(TRAINING_TOKENIZER)
            )
        ).collect()
        == []
    )


def test_sharded_packing_is_space_efficient_and_preserves_columns(cluster):
    rng = random.Random(3)
    rows = [(doc_id, 0, rng.randint(1, 60)) for doc_id in range(4000)] + [
        (None, 0, 25)
    ] * 2000
    invalid_rows = [(1, 1, None), (2, 1, 0), (3, 1, 101)]
    packed_df = pack_pieces(
        table(cluster, rows + invalid_rows, "doc_id long, piece int, length long"),
        100,
        shard_pieces=1000,
    )
    assert_same_rows(
        check_and_drop_passthrough_columns(packed_df.drop("sequence_id", "offset")),
        rows + invalid_rows,
    )
    placements = packed_df.select("sequence_id", "offset", "length").toPandas().dropna()
    assert (
        len(placements) == len(rows)
        and assert_contiguous(placements, 100) < 1.02 * placements.length.sum() / 100
    )


def test_sample_data_packs_into_near_minimum_sequence_count(spark, sample_data):
    docs = pq.read_table(sample_data / "sf0.001" / "documents.parquet").to_pylist()
    placements = queries.packed_documents(
        spark, str(sample_data / "sf0.001")
    ).toPandas()
    pieces = expected_token_pieces([(doc["doc_id"], doc["text"]) for doc in docs], 2048)
    expected = [
        (doc_id, start // 2048, start, len(ids) // 4, zlib.crc32(ids))
        for doc_id, start, ids in pieces
    ]
    assert_same_rows(
        placements.iloc[:, :5].itertuples(index=False, name=None), expected
    )
    assert (
        assert_contiguous(placements, 2048)
        <= math.ceil(placements.length.sum() / 2048) + 1
    )
