"""Tests that compare whitening with exact integer arithmetic and NumPy."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis.extra.numpy import array_shapes, arrays
from pyspark.sql.functions import col, lit

from tests.llm.corpus import EMBEDDINGS_SCHEMA
from veilhouse.llm import jobs
from veilhouse.llm.bit_scatter import compute_block_moments, compute_moments
from veilhouse.llm.whitening import Whitening

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def exact_moments(rows) -> list:
    width = max(map(len, rows))
    matrix = np.array([[1, *row, *[0] * (width - len(row))] for row in rows], object)
    return (matrix.T @ matrix).tolist()


@settings(max_examples=25, deadline=None, database=None)
@given(arrays(np.int64, array_shapes(min_dims=2, max_dims=2, max_side=4)))
def test_bit_plane_moments_are_exact_for_any_int64(block):
    rows = np.repeat(block, 33, axis=0)
    assert compute_block_moments(rows).tolist() == exact_moments(rows.tolist())


def test_moments_are_exact_across_partitions_and_vector_lengths(table, as_on_a_cluster):
    rng = np.random.default_rng(1)
    rows = [rng.integers(-50, 50, rng.integers(0, 5)).tolist() for _ in range(400)] + [
        [-(2**63), 2**63 - 1]
    ] * 9
    vectors_df = table("vector array<bigint>", *zip(rows)).repartition(3)
    assert compute_moments(vectors_df).tolist() == exact_moments(rows)


def test_whitening_is_invariant_to_large_offset_and_partitioning(cluttered):
    matrix = np.random.default_rng(2).integers(-9, 9, (200, 5)) @ np.triu(
        np.ones((5, 5), int)
    )
    base_df, shifted_df = (
        cluttered(VECTORS_SCHEMA, *enumerate((matrix + offset).tolist()))
        for offset in (0, 2**60)
    )
    results = []
    for vectors_df in (base_df, shifted_df.repartition(7)):
        model = Whitening.fit(vectors_df, 5)
        vector = col("vector")
        assert model.identity_error(vectors_df) < 1e-12
        results.append(
            sorted(
                vectors_df.select(
                    "vec_id", model.deviation(vector), model.whitened(vector)
                ).collect()
            )
        )
    assert [row[:2] for row in results[0]] == [row[:2] for row in results[1]]
    np.testing.assert_allclose(
        *([row[2] for row in rows] for rows in results), atol=1e-12
    )


def test_identity_error_detects_drift(table):
    model = Whitening.fit(table(VECTORS_SCHEMA, (1, [-1]), (2, [1])), 1)
    assert model.identity_error(
        table(VECTORS_SCHEMA, (1, [7]), (2, [11]))
    ) == pytest.approx(3)


def test_handles_edge_case_vectors_and_zero_variance(cluttered, table):
    edge_case_df = cluttered(
        VECTORS_SCHEMA,
        (1, None),
        (2, [1, None]),
        (3, []),
        (4, [2, 2]),
        (4, [2, 2]),
        (None, [4, 4]),
    )
    model, vector = Whitening.fit(edge_case_df, 2), col("vector")
    assert (model.count, model.sums, model.explained) == (4, (8, 8), [pytest.approx(1)])
    rows = edge_case_df.select(
        model.deviation(vector), model.whitened(vector)[0]
    ).collect()
    assert [row[0] for row in rows] == [None, None, 128, 0, 0, 128]
    assert [row[1] for row in rows] == [
        None,
        None,
        pytest.approx(-(2**0.5)),
        0,
        0,
        pytest.approx(2**0.5),
    ]
    assert edge_case_df.select(model.deviation(lit([2**40, 2**40]))).first()[0] is None
    for zero_variance_df in (
        table(VECTORS_SCHEMA),
        table(VECTORS_SCHEMA, (1, [5, 6]), (2, [5, 6])),
    ):
        model = Whitening.fit(zero_variance_df, 2)
        assert model.explained == [] and model.identity_error(zero_variance_df) == 0
        assert all(
            row[0] == []
            for row in zero_variance_df.select(model.whitened(vector)).collect()
        )


def test_job_matches_numpy(spark, sample_dir, table, tmp_path):
    invalid_df = table(
        EMBEDDINGS_SCHEMA,
        (-1, None),
        (-2, [None] * 64),
        (-3, [math.nan] * 64),
        (-4, [math.inf] * 64),
    )
    embeddings_df = jobs.read_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    embeddings_df.union(invalid_df).write.parquet(
        jobs.table_path(tmp_path, "embeddings")
    )
    ids, vectors = zip(*sorted(embeddings_df.collect()))
    x = np.floor(64 * np.array(vectors)).astype(np.int64) + 1_000_000
    centred = x - x.sum(axis=0) / len(x)
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / len(x))
    expected = (centred @ eigenvectors / np.sqrt(eigenvalues))[:, :-33:-1]

    result = (
        jobs.whitened_embeddings(spark, tmp_path)
        .toPandas()
        .sort_values(["vec_id", "component"])
    )
    actual = {name: result[name].to_numpy().reshape(len(x), 32) for name in result}
    assert actual["vec_id"][:, 0].tolist() == list(ids) and actual["component"][
        0
    ].tolist() == list(range(1, 33))
    assert (actual["n"] == len(x)).all() and actual["identity_error"].max() < 1e-12
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        actual["explained"][0], eigenvalues[:-33:-1] / eigenvalues.sum()
    )
    np.testing.assert_allclose(
        actual["whitened"] * np.sign(actual["whitened"][0] * expected[0]),
        expected,
        atol=1e-7,
    )


def test_job_returns_no_rows_for_empty_table(spark, table, tmp_path):
    table(EMBEDDINGS_SCHEMA).write.parquet(jobs.table_path(tmp_path, "embeddings"))
    assert jobs.whitened_embeddings(spark, tmp_path).collect() == []
