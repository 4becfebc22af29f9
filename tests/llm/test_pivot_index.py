import math

import numpy as np
import pyarrow as pa
import pytest

from boardpulse.llm import pivot_index
from boardpulse.llm.pivot_index import PivotIndex, find_near_duplicate_vectors
from tests.llm.corpora import create_partitioned_df, compute_component_ids, to_multiset


def create_embeddings_df(spark, rows):
    column_types = {
        "vec_id": pa.int64(),
        "embedding": pa.list_(pa.float32()),
        "label": pa.int32(),
    }
    return create_partitioned_df(spark, rows, **column_types)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def perturb_vectors(vectors, cosine, rng):
    """Randomly rotate each unit vector to the given cosine similarity with the original."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        noise - vectors * np.sum(noise * vectors, axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def compare_with_brute_force(spark, vectors, labels, index=PivotIndex()):
    """Return the actual and brute-force ``(n_links, component_id)`` for every vector."""
    vectors = vectors.astype(np.float32)
    unit_vectors = normalize_vectors(vectors.astype(np.float64))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = compute_component_ids(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    rows = list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    actual_rows = find_near_duplicate_vectors(
        create_embeddings_df(spark, rows), index=index
    ).collect()
    return (
        np.array([row[1:3] for row in sorted(actual_rows)]),
        np.c_[adjacency.sum(axis=1) - 1, component_ids],
    )


@pytest.mark.parametrize(
    "closeness", [0.0, 0.93], ids=["spread out", "in a narrow cone"]
)
def test_recall_for_pairs_just_above_threshold(spark, closeness):
    rng = np.random.default_rng(1)
    base_vectors = perturb_vectors(
        normalize_vectors(np.ones((1_500, 64))), closeness, rng
    )
    vectors = np.vstack(
        [
            base_vectors,
            perturb_vectors(base_vectors[:1_000], 0.9801, rng),
            perturb_vectors(base_vectors[1_000:], 0.979, rng),
        ]
    )
    actual, expected = compare_with_brute_force(
        spark, vectors, np.zeros(len(vectors), int)
    )
    assert np.all(actual[:, 0] <= expected[:, 0])
    assert actual[:, 0].sum() >= 0.95 * expected[:, 0].sum() > 0


def test_large_cluster_split_into_blocks_matches_brute_force(spark, no_broadcasts):
    rng = np.random.default_rng(2)
    cluster = perturb_vectors(normalize_vectors(np.ones((300, 16))), 0.992, rng)
    vectors = np.vstack(
        [rng.normal(size=(300, 16)), cluster, cluster[:40], 3 * cluster[:9]]
    )
    labels = np.arange(len(vectors)) % 2
    actual, expected = compare_with_brute_force(
        spark, vectors, labels, PivotIndex(block_size=40)
    )
    assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("broadcast_limit", ["10m", -1])
def test_dense_core_and_neighbors_match_brute_force(spark, configure, broadcast_limit):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    rng = np.random.default_rng(3)
    rings = [
        perturb_vectors(normalize_vectors(sign * np.ones((size, 16))), cosine, rng)
        for sign in (1, -1)
        for size, cosine in [(200, 0.999), (60, 0.995), (60, 0.99), (20, 0.98)]
    ]
    vectors = np.vstack([rng.normal(size=(20, 16)), *rings, rings[0][:30]])
    index = PivotIndex(block_size=40, min_core=10)
    actual, expected = compare_with_brute_force(
        spark, vectors, np.arange(len(vectors)) % 2, index
    )
    assert actual.tolist() == expected.tolist()


def test_large_dense_cluster_skips_pairwise_comparison(spark, monkeypatch):
    original_cells = pivot_index._cells
    cell_row_counts = []

    def cells_spy(*args):
        cells_df = original_cells(*args)
        cell_row_counts.append(cells_df.count())
        return cells_df

    monkeypatch.setattr(pivot_index, "_cells", cells_spy)
    rng = np.random.default_rng(4)
    cluster_size = 4_000
    index = PivotIndex(block_size=128)
    cluster = perturb_vectors(
        normalize_vectors(np.ones((cluster_size, 32))), 0.998, rng
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(cluster.tolist())]
    random_vectors = enumerate(
        rng.normal(size=(2 * cluster_size, 32)).tolist(), start=cluster_size
    )
    rows += [(vec_id, vector, vec_id % 10) for vec_id, vector in random_vectors]
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, rows), index=index
    )
    assert to_multiset(result_df) == to_multiset(
        (
            (vec_id, cluster_size - 1, 0, vec_id == 0)
            if vec_id < cluster_size
            else (vec_id, 0, vec_id, True)
        )
        for vec_id, *_ in rows
    )
    # Expect about one row per posting: only the few non-core vectors in the core's posting lists
    # are replicated.
    assert cell_row_counts[0] < 1.1 * index.posted * len(rows)


def test_vectors_with_different_dimensions_never_share_a_core(spark):
    rows = [
        (vec_id, [1.0, 1.0, vec_id / 1_000, *[0.0] * (vec_id % 2)], 0)
        for vec_id in range(20)
    ]
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, rows), index=PivotIndex(min_core=2)
    )
    assert to_multiset(result_df) == to_multiset(
        (vec_id, 9, vec_id % 2, vec_id < 2) for vec_id in range(20)
    )


def test_handles_nulls_duplicates_and_invalid_vectors(spark):
    base_vector = [1.0, 2.0, 3.0]
    cases = [
        ((5, base_vector, 1), (4, 2, False)),
        ((5, base_vector, 1), (4, 2, False)),
        ((2, [2.0, 4.0, 6.1], 1), (4, 2, True)),
        ((None, base_vector, 1), (4, 2, False)),
        ((6, [1e30, 2e30, 3e30], 1), (4, 2, False)),
        ((5, [-1.0, 0.0, 0.0], 1), (0, 5, True)),
        ((7, base_vector, 2), (0, 7, True)),
        ((8, [*base_vector, 0.0], 1), (0, 8, True)),
        ((None, None, None), (0, None, True)),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    invalid_duplicates = [(vector, 1) for vector in invalid_vectors * 2] + [
        (base_vector, None)
    ] * 2
    cases += [
        ((vec_id, *row), (0, vec_id, True))
        for vec_id, row in enumerate(invalid_duplicates, start=10)
    ]
    result_df = find_near_duplicate_vectors(
        create_embeddings_df(spark, [row for row, _ in cases])
    )
    assert to_multiset(result_df) == to_multiset(
        (row[0], *expected) for row, expected in cases
    )


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).isEmpty()
