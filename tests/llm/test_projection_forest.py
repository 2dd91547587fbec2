"""Tests for near-duplicate embedding detection, checked against brute-force pairwise comparison."""

import numpy as np
import pytest

from tests.llm import brute_force
from tests.llm.corpus import EMBEDDINGS_SCHEMA, random_vector_with_cosine
from tests.support import assert_rows_equal
from veilhouse.llm.projection_forest import Forest, find_near_duplicates


def brute_force_components(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    roots = brute_force.components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, int(adjacency[vec_id].sum()) - 1, root, vec_id == root)
        for vec_id, root in roots.items()
    ]


def test_finds_pairs_just_above_threshold_and_none_below(table):
    rng = np.random.default_rng(0)
    base_vectors = rng.standard_normal((2000, 32))
    neighbours = [
        random_vector_with_cosine(vector, 0.901 if i % 2 else 0.899, rng)
        for i, vector in enumerate(base_vectors)
    ]
    vectors = np.vstack([base_vectors, neighbours]).astype(np.float32)
    matches = (
        find_near_duplicates(table(EMBEDDINGS_SCHEMA, *enumerate(vectors.tolist())))
        .filter("n_links > 0")
        .collect()
    )
    assert set(matches) <= set(brute_force_components(vectors))
    assert len(matches) >= 0.97 * 2000


def test_link_counts_are_exact_when_one_cluster_holds_a_third_of_rows(
    table, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    center = rng.standard_normal(24)
    chain = [rng.standard_normal(24)]
    for _ in range(30):
        chain.append(random_vector_with_cosine(chain[-1], 0.93, rng))
    cluster = [
        random_vector_with_cosine(center, cosine, rng) * rng.uniform(0.1, 10)
        for cosine in [0.99] * 200 + [0.95] * 100
    ]
    vectors = rng.permutation(
        np.vstack([rng.standard_normal((500, 24)), cluster, chain, [center] * 70])
    )
    vectors = vectors.astype(np.float32)
    result_df = find_near_duplicates(
        table(EMBEDDINGS_SCHEMA, *enumerate(vectors.tolist())),
        recall=1 - 1e-7,
        block_rows=64,
    )
    assert_rows_equal(result_df, brute_force_components(vectors))


def test_edge_case_rows(cluttered):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [3e38]),
        (3, [1e-44, 0.0, -0.0]),
        (4, [0.0, 1.0]),
        (None, [1.0, 0.0]),
    ]
    result_df = find_near_duplicates(
        cluttered(EMBEDDINGS_SCHEMA, *rows, *enumerate(invalid_vectors * 2, 10))
    )
    expected_matches = [
        (1, 3, 1, True),
        (1, 3, 1, True),
        (2, 3, 1, False),
        (3, 3, 1, False),
    ]
    assert_rows_equal(
        result_df,
        [
            *expected_matches,
            *((vec_id, 0, vec_id, True) for vec_id in (4, None, *range(10, 22))),
        ],
    )


def test_similarity_threshold_is_inclusive(table):
    result_df = find_near_duplicates(
        table(EMBEDDINGS_SCHEMA, (1, [1.0, 0.0, 0.0, 0.0]), (2, [9.0, 3.0, 3.0, 1.0]))
    )
    assert_rows_equal(result_df, [(1, 1, 1, True), (2, 1, 1, False)])


def test_empty_input(table):
    assert find_near_duplicates(table(EMBEDDINGS_SCHEMA)).count() == 0


@pytest.mark.parametrize("rows", [10**4, 10**6, 10**9])
def test_forest_maintains_recall_and_bounded_leaf_size_across_dataset_sizes(rows):
    rng = np.random.default_rng(2)
    base_vectors = np.array(
        [
            random_vector_with_cosine(vector, 1, rng)
            for vector in rng.standard_normal((500, 64))
        ]
    )
    neighbours = np.array(
        [random_vector_with_cosine(vector, 0.9, rng) for vector in base_vectors]
    )
    forest = Forest.shaped_for(
        base_vectors, rows, threshold=0.9, recall=0.99, spill=0.1, seed=0
    )
    base_leaves, neighbour_leaves = (
        set(zip(*forest.leaves(unit_vectors)))
        for unit_vectors in (base_vectors, neighbours)
    )
    assert len({row for row, _ in base_leaves & neighbour_leaves}) >= 0.97 * 500
    assert len(base_leaves) > 500 * forest.trees
    assert rows * len(base_leaves) / 500 / forest.trees / 2**forest.depth < 5000


def test_trees_with_shared_upper_levels_count_each_link_once(table, monkeypatch):
    forest = Forest(
        width=16, trunks=12, trunk_depth=2, crowns=4, crown_depth=2, spill=0.1, seed=0
    )
    monkeypatch.setattr(Forest, "shaped_for", lambda *_: forest)
    rng = np.random.default_rng(3)
    center = rng.standard_normal(16)
    cluster = [
        random_vector_with_cosine(center, cosine, rng)
        for cosine in [0.999] * 2100 + [0.93] * 200
    ]
    vectors = rng.permutation(
        np.vstack([rng.standard_normal((700, 16)), cluster])
    ).astype(np.float32)
    assert_rows_equal(
        find_near_duplicates(table(EMBEDDINGS_SCHEMA, *enumerate(vectors.tolist()))),
        brute_force_components(vectors),
    )


def test_large_forest_shuffles_far_fewer_rows_than_leaf_assignments():
    vectors = np.random.default_rng(4).standard_normal((500, 64))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    forest = Forest.shaped_for(
        unit_vectors, 10**8, threshold=0.9, recall=0.99, spill=0.1, seed=0
    )
    assert 3 * len(forest.ends(unit_vectors)[0]) < len(forest.leaves(unit_vectors)[0])
