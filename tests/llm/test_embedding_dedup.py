"""Tests for embedding deduplication, checked against a brute-force pairwise comparison."""

import math

import numpy as np
import pytest

from barcast.llm import embedding_dedup
from barcast.llm.embedding_dedup import (
    quantize_to_int8,
    dequantize_directions,
    embedding_duplicate_groups,
    num_lsh_passes,
)
from barcast.session import create_small_dataframe
from tests.llm.corpus import smallest_connected, add_conflicting_columns
from tests.support import index_by_key, setting

SCHEMA = "vec_id long, embedding array<float>, label int"


def make_vector_at_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to the unit vector ``vector``."""
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= (orthogonal @ vector) * vector
    return cosine * vector + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def make_test_vectors():
    """Generate random vectors, pairs on both sides of the threshold, a chain, and a large cluster with outliers."""
    rng = np.random.default_rng(1)
    vectors = [
        vector / np.linalg.norm(vector) for vector in rng.normal(size=(1500, 32))
    ]
    vectors += [
        make_vector_at_cosine(rng, vector, rng.uniform(0.925, 0.94))
        for vector in vectors[:300]
    ]
    for _ in range(30):
        vectors.append(make_vector_at_cosine(rng, vectors[-1], 0.95))
    vectors += [
        make_vector_at_cosine(rng, vectors[400], cosine)
        for cosine in [*rng.uniform(0.9, 1, 300), *[0.999] * 300, *[1] * 200]
    ]
    return (rng.permutation(vectors) * rng.uniform(0.1, 9, (len(vectors), 1))).astype(
        np.float32
    )


def test_matches_brute_force_when_groups_far_exceed_window(
    spark, monkeypatch, without_broadcasts
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 64)
    vectors = make_test_vectors()
    labels = (np.arange(len(vectors)) % 7 == 0).astype(int)
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = smallest_connected(
        range(len(labels)), np.argwhere(np.triu(adjacency)).tolist()
    )

    df = create_small_dataframe(
        spark, list(zip(range(len(labels)), vectors, labels)), SCHEMA
    )
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 700):
        actual = index_by_key(embedding_duplicate_groups(df, window=24), "vec_id")
    assert actual == {
        vec_id: {
            "vec_id": vec_id,
            "n_links": adjacency[vec_id].sum(),
            "component_id": root,
            "kept": root == vec_id,
        }
        for vec_id, root in roots.items()
    }


def beside_a_large_group(rng, centre):
    """Generate a tight cluster, outliers that each match just one member, and exact duplicates of some outliers."""
    cluster = [make_vector_at_cosine(rng, centre, 0.99) for _ in range(1500)]
    angle = math.acos(0.99) + math.acos(0.931)
    orthogonals = [
        (member - 0.99 * centre) / math.sqrt(1 - 0.99**2) for member in cluster[:60]
    ]
    outliers = [
        math.cos(angle) * centre + math.sin(angle) * orthogonal
        for orthogonal in orthogonals
    ]
    return cluster + outliers + outliers[:6] * 20


def within_a_cluster(rng, centre):
    """Generate a cluster with pairwise similarities below the threshold, plus near-duplicates of some members."""
    cluster = [make_vector_at_cosine(rng, centre, 0.93) for _ in range(1500)]
    return cluster + [
        make_vector_at_cosine(rng, vector, 0.931) for vector in cluster[:200]
    ]


@pytest.mark.parametrize("dense_vectors", [beside_a_large_group, within_a_cluster])
def test_finds_all_edges_when_runs_exceed_window(
    spark, monkeypatch, without_broadcasts, dense_vectors
):
    monkeypatch.setattr(embedding_dedup, "BLOCK_VECTORS", 128)
    rng = np.random.default_rng(3)
    unit_vectors = rng.permutation(dense_vectors(rng, np.full(64, 1 / 8)))
    labels = (np.arange(len(unit_vectors)) % 9 == 0).astype(int)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(labels), dtype=bool)
    )
    roots = smallest_connected(
        range(len(labels)), np.argwhere(np.triu(adjacency)).tolist()
    )

    df = create_small_dataframe(
        spark,
        list(zip(range(len(labels)), unit_vectors, labels)),
        SCHEMA.replace("float", "double"),
    )
    assert index_by_key(embedding_duplicate_groups(df, window=8), "vec_id") == {
        vec_id: {
            "vec_id": vec_id,
            "n_links": adjacency[vec_id].sum(),
            "component_id": root,
            "kept": root == vec_id,
        }
        for vec_id, root in roots.items()
    }


@pytest.mark.parametrize("length", [1, 2, 64, 1536, 100_000])
def test_quantization_angular_error_is_within_reported_bound(length):
    rng = np.random.default_rng(length)
    worst_case = np.append(127, np.full(length - 1, 0.4999))
    vectors = np.vstack(
        [rng.normal(size=(20, length)), rng.standard_cauchy((20, length)), worst_case]
    )
    directions, error_bounds = dequantize_directions(quantize_to_int8(vectors))
    cosines = (directions * vectors).sum(axis=1) / np.linalg.norm(vectors, axis=1)
    assert (np.arccos(cosines.clip(max=1)) <= error_bounds).all()


def test_borderline_pairs_are_verified_at_full_precision(spark):
    rng, rows = np.random.default_rng(2), []
    for pair in range(100):
        vector = rng.normal(size=64)
        vector /= np.linalg.norm(vector)
        rows += [
            (2 * pair, vector, 0),
            (
                2 * pair + 1,
                make_vector_at_cosine(rng, vector, 0.93 + (-1) ** pair * 1e-6),
                0,
            ),
        ]
    actual = index_by_key(
        embedding_duplicate_groups(
            create_small_dataframe(spark, rows, SCHEMA.replace("float", "double"))
        ),
        "vec_id",
    )
    assert {
        vec_id: (row["n_links"], row["component_id"]) for vec_id, row in actual.items()
    } == {
        vec_id: (1, vec_id - vec_id % 2) if vec_id % 4 < 2 else (0, vec_id)
        for vec_id in range(200)
    }


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (1, [1.0, 0.0], 1),
        (1, [1.0, 0.0], 1),
        (2, [3e38, 1e37], 1),
        (3, [1e-44, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    rows += [
        (4, [1.0, 0.0], 2),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, [1.0, 0.0, 0.0], 1),
    ]
    rows += [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 8)]
    actual = index_by_key(
        embedding_duplicate_groups(
            add_conflicting_columns(
                create_small_dataframe(spark, rows, SCHEMA), "vector"
            )
        ),
        "vec_id",
    )
    assert {
        vec_id: (row["n_links"], row["component_id"]) for vec_id, row in actual.items()
    } == {vec_id: (2, 1) if vec_id <= 3 else (0, vec_id) for vec_id in range(1, 22)}


def test_lsh_pass_count_is_one_within_window_and_grows_with_input_size():
    passes = [
        num_lsh_passes(n_vectors, 0.93, 256, 1e-4)
        for n_vectors in (0, 257, 258, 5_000, 10**6)
    ]
    assert passes[0] == passes[1] == 1 < passes[2] < passes[3] < passes[4]
