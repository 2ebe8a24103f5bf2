from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.support import min_component_ids, table
from tests.support import assert_same_rows
from tillworks.llm import embedding_dedup, queries
from tillworks.llm.embedding_dedup import near_duplicate_vectors

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def expected_adjacency_matrix(vectors: np.ndarray, labels: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )


def test_recall_against_brute_force_with_dense_cluster_and_many_duplicates(
    cluster, monkeypatch
):
    monkeypatch.setattr(embedding_dedup, "MAX_BLOCK_ROWS", 100)
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(900, 64))
    # This noise level yields cosine similarities on both sides of the threshold.
    noisy_copies = base_vectors[:600] + 0.38 * rng.normal(size=(600, 64))
    dense_cluster = base_vectors[-1] + 0.25 * rng.normal(size=(500, 64))
    vectors = np.vstack(
        [
            base_vectors,
            noisy_copies,
            dense_cluster,
            np.tile(base_vectors[-2], (1000, 1)),
        ]
    )
    labels = np.where(np.arange(len(vectors)) < 1500, np.arange(len(vectors)) % 2, 0)
    rows = zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    result = (
        near_duplicate_vectors(table(cluster, rows, VECTOR_SCHEMA))
        .toPandas()
        .sort_values("vec_id")
    )

    adjacency = expected_adjacency_matrix(vectors, labels)
    actual_degrees = result.n_links.to_numpy()
    expected_degrees = adjacency.sum(axis=1)
    assert (actual_degrees <= expected_degrees).all()
    for subset in (slice(0, 600), slice(1500, 2000), slice(2000, None)):
        assert (
            expected_degrees[subset].sum() > 300
            and actual_degrees[subset].sum() >= 0.97 * expected_degrees[subset].sum()
        )
    assert (
        result.component_id
        == min_component_ids(list(range(len(vectors))), np.argwhere(adjacency).tolist())
    ).mean() > 0.995
    assert (result.kept == (result.vec_id == result.component_id)).all()


def test_query_finds_noisy_copies_of_sample_vectors(spark, sample_data, tmp_path):
    embeddings = pq.read_table(sample_data / "sf0.1" / "embeddings.parquet")
    vectors = np.array(embeddings["embedding"].to_pylist() * 2)
    labels = np.tile(embeddings["label"], 2)
    vectors = (
        vectors + 0.032 * np.random.default_rng(2).normal(size=vectors.shape)
    ).astype(np.float32)
    noisy_embeddings = pa.table(
        {"vec_id": np.arange(len(labels)), "embedding": list(vectors), "label": labels}
    )
    pq.write_table(noisy_embeddings, tmp_path / "embeddings.parquet")
    expected_degrees = expected_adjacency_matrix(vectors.astype(float), labels).sum(
        axis=1
    )
    actual_degrees = (
        queries.embedding_duplicates(spark, str(tmp_path))
        .toPandas()
        .sort_values("vec_id")
        .n_links
    )
    assert (
        expected_degrees.sum() > 1000
        and (actual_degrees <= expected_degrees).all()
        and actual_degrees.sum() >= 0.97 * expected_degrees.sum()
    )


def test_edge_case_rows(spark):
    def make_unit_vector(degrees: float) -> list[float]:
        return [math.cos(math.radians(degrees)), math.sin(math.radians(degrees))]

    # A cosine similarity of 0.93 corresponds to an angle of 21.565 degrees.
    cases = [
        ((5, make_unit_vector(0), 1), (1, 3)),
        ((4, make_unit_vector(21.56), 1), (2, 3)),
        ((3, make_unit_vector(43.12), 1), (1, 3)),
        ((2, make_unit_vector(64.69), 1), (0, 2)),
        ((6, make_unit_vector(0), 2), (0, 6)),
        ((7, make_unit_vector(0), None), (0, 7)),
        ((8, make_unit_vector(0), None), (0, 8)),
        ((9, [1.0, 0.0, 0.0], 1), (0, 9)),
        *[((10, [1e300, 1e300], 3), (2, 10))] * 2,
        ((None, [1e-300, 1e-300], 3), (2, 10)),
        ((None, [1.0], 3), (0, None)),
    ]
    for vec_id, invalid_vector in enumerate(
        [None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [math.inf, 0.0]] * 2, 20
    ):
        cases.append(((vec_id, invalid_vector, 1), (0, vec_id)))
    result = near_duplicate_vectors(
        table(spark, [row for row, _ in cases], VECTOR_SCHEMA)
    )
    assert_same_rows(
        result,
        [
            (row[0], n_links, min_id, row[0] == min_id)
            for row, (n_links, min_id) in cases
        ],
    )


def test_empty_input(spark):
    assert near_duplicate_vectors(table(spark, [], VECTOR_SCHEMA)).collect() == []
