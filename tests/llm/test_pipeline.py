"""Tests for the five pipeline stages on a synthetic corpus with low-quality text, boilerplate and duplicates."""

from __future__ import annotations

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    check_and_drop_passthrough_columns,
    generate_zipf_text,
    table,
    split_words,
)
from tests.support import assert_same_rows, write_parquet_file
from tillworks.sources.scratch import materialize, scratch_scope


def write_corpus(data_dir: Path, rows: list[tuple], trusted_ids: range) -> str:
    schema = StructType.fromDDL(
        ", ".join(
            [DOCUMENT_SCHEMA, *[f"`{name}` string" for name in CONFLICTING_COLUMNS]]
        )
    )
    write_parquet_file(
        data_dir / "documents.parquet",
        [(*row, None, *CONFLICTING_COLUMNS) for row in rows],
        schema,
    )
    labels = [(doc_id, 1, 0) for doc_id in trusted_ids]
    write_parquet_file(
        data_dir / "labels.parquet",
        labels,
        StructType.fromDDL("doc_id long, quality int, toxic int"),
    )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path, monkeypatch):
    rng = random.Random(1)
    footer = generate_zipf_text(rng, 20)
    texts = {
        doc_id: generate_zipf_text(rng, 400) + (f"\n{footer}" if doc_id >= 90 else "")
        for doc_id in range(100)
    }
    texts |= {
        100: "w1 " * 300,
        101: f"{texts[70]} w1",
        102: texts[71],
        103: generate_zipf_text(rng, 50_000),
    }
    rows = [
        (doc_id, text, "en", "ab"[doc_id % 2]) for doc_id, text in texts.items()
    ] + [(*row, None, None) for row in EDGE_CASE_TEXTS]
    stage_outputs = []

    def capture_output(stage):
        def wrapper(*args):
            result = materialize(stage(*args))
            stage_outputs.append(check_and_drop_passthrough_columns(result))
            return result

        return wrapper

    *filter_stages, packing_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [
            *[(name, capture_output(stage)) for name, stage in filter_stages],
            packing_stage,
        ],
    )
    with scratch_scope() as scratch_tables:
        pieces = corpus_pipeline.run(
            spark, write_corpus(tmp_path, rows, range(50))
        ).collect()
        assert len(scratch_tables) == 1

    input_ids, filtered_ids, line_deduped_ids, doc_deduped_ids, mixed_ids = (
        Counter(row[0] for row in stage_rows) for stage_rows in (rows, *stage_outputs)
    )
    assert input_ids - filtered_ids == Counter([100, None, 9001, 9002, 9003])
    assert line_deduped_ids == filtered_ids and [
        row[0] for row in stage_outputs[1] if footer in row[1]
    ] == [99]
    assert all(
        n_chars == (len(text) if doc_id in range(90, 99) else None)
        for doc_id, text, _, _, n_chars in stage_outputs[1]
    )
    assert line_deduped_ids - doc_deduped_ids == Counter([101, 102, 9006])
    assert (
        set(stage_outputs[3]) <= set(stage_outputs[2])
        and max(Counter(stage_outputs[3]).values()) == 2
    )
    assert all(
        mixed_ids[doc_id] == 2
        for doc_id, text, _, source, _ in stage_outputs[2]
        if source == "a" and split_words(text)
    )
    assert Counter(piece.doc_id for piece in pieces if piece.piece == 0) == mixed_ids
    assert all(
        len(piece.ids) == 4 * piece.length and piece.offset + piece.length <= 2048
        for piece in pieces
    )


@pytest.mark.parametrize(
    "stage, ids",
    [
        (corpus_pipeline.dedup_lines, [1, 2, None, 3, 3]),
        (corpus_pipeline.dedup_documents, [1, 2, None, 3]),
        (corpus_pipeline.mix_sources, [3, 3, 3]),
        (corpus_pipeline.pack_sequences, [1, 2, None, 3, 3]),
    ],
)
def test_downstream_stages_handle_unfiltered_rows(spark, tmp_path, stage, ids):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id, text in [(1, None), (2, ""), (None, " "), (3, "a b"), (3, "a b")]
    ]
    assert_same_rows(
        stage(spark, table(spark, rows, DOCUMENT_SCHEMA), str(tmp_path)).select(
            "doc_id"
        ),
        zip(ids),
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(tmp_path, [], range(0))).collect() == []
    )
