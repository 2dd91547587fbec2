"""Tests for exact top-k vector search, checked against brute-force scoring of all pairs."""

from operator import mul

import duckdb
import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.corpus import EMBEDDINGS_SCHEMA, random_vector_with_cosine
from tests.support import (
    assert_rows_equal,
    assert_matches_duckdb,
    get_shuffle_write_bytes,
)
from veilhouse.llm import jobs, jobs_sql
from veilhouse.llm.pivot_search import PivotIndex
from veilhouse.llm.vectors import quantize

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, rows, k, skip_own=True):
    for query_id, query in queries:
        scores = (
            (sum(map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if not skip_own or vec_id != query_id
        )
        ranked = sorted((-score, vec_id) for score, vec_id in scores)
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], 1)
        )


def generate_clustered_vectors(count: int) -> list[tuple[int, list[int]]]:
    rng = np.random.default_rng(0)
    centers = np.vstack([np.eye(8), -np.eye(8)]) * 1000
    vectors = centers[rng.integers(16, size=count)] + rng.normal(0, 30, (count, 8))
    return list(enumerate(vectors.astype(int).tolist()))


@pytest.mark.parametrize("job", ["nearest_embeddings", "embedding_duplicates"])
def test_jobs_match_reference_sql(spark, sample_dir, table, tmp_path, job):
    embeddings_df = jobs.read_table(spark, sample_dir, "embeddings").select(
        "vec_id", "embedding"
    )
    base_vectors = [np.array(row.embedding) for row in embeddings_df.take(9)]
    rng = np.random.default_rng(0)
    # Add synthetic neighbours for each base vector: two above the similarity threshold and one below it.
    neighbours = [
        random_vector_with_cosine(vector, cosine, rng).tolist()
        for vector in base_vectors
        for cosine in (0.99, 0.98, 0.8)
    ]
    embeddings_df.union(
        table(EMBEDDINGS_SCHEMA, *enumerate(neighbours, 10**6))
    ).write.parquet(f"{tmp_path}/embeddings.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/embeddings.parquet/*.parquet").create_view(
        "embeddings"
    )
    assert_matches_duckdb(
        getattr(jobs, job)(spark, tmp_path).toArrow(),
        connection,
        getattr(jobs_sql, job.upper()),
    )


def test_search_across_cells_handles_ties_duplicates_and_unequal_norms(
    table, as_on_a_cluster
):
    rng = np.random.default_rng(1)
    vectors = [
        *(rng.integers(-3, 4, (1400, 3)) * rng.choice([1, 2, 9], (1400, 1))).tolist(),
        *[[20, 20, 20]] * 700,
    ]
    rows = list(zip(rng.permutation(2100).tolist(), vectors))
    index = PivotIndex.build(table(VECTORS_SCHEMA, *rows), pivots=5, cell_rows=200)
    assert (
        index.entries.groupBy("pivot", "cell").count().agg(F.max("count")).first()[0]
        <= 200
    )
    assert_rows_equal(
        index.search(table(VECTORS_SCHEMA, *rows[::20]), k=7),
        brute_force_top_k(rows[::20], rows, 7),
    )


def test_search_prunes_most_clusters_without_shuffling_index(table):
    rng = np.random.default_rng(2)
    centers = rng.standard_normal((500, 64))
    centers *= 1024 / np.linalg.norm(centers, axis=1, keepdims=True)
    matrix = (
        centers[rng.integers(500, size=20_000)] + rng.normal(0, 8, (20_000, 64))
    ).astype(int)
    rows = list(enumerate(matrix.tolist()))
    index = PivotIndex.build(table(VECTORS_SCHEMA, *rows))
    queries_df = table(VECTORS_SCHEMA, *rows[::1000])
    result_df = index.search(queries_df)
    assert_rows_equal(result_df.collect(), brute_force_top_k(rows[::1000], rows, 10))
    assert index.visited_share(queries_df) < 0.02
    assert get_shuffle_write_bytes(result_df) < matrix.size / 4


def test_edge_case_rows(cluttered):
    valid_rows = [
        (1, [0, 0]),
        (2, []),
        (3, [5]),
        (4, [1, 2, 3]),
        (4, [1, 2, 3]),
        (5, [2**40 + 1, 3]),
        (6, [-(2**22), 1]),
    ]
    vectors_df = cluttered(
        VECTORS_SCHEMA, *valid_rows, (7, None), (8, [1, None]), (None, [9, 9])
    )
    assert_rows_equal(
        PivotIndex.build(vectors_df).search(vectors_df),
        brute_force_top_k(dict(valid_rows).items(), valid_rows, 10),
    )


def test_raises_when_score_overflows_int64(table):
    vectors_df = table(VECTORS_SCHEMA, (1, [2**40]), (2, [2**40]))
    with pytest.raises(PythonException, match="exceeds 64 bits"):
        PivotIndex.build(vectors_df).search(vectors_df).collect()


def test_reloaded_index_supports_unindexed_query_vectors(spark, table, tmp_path):
    rows = generate_clustered_vectors(300)
    queries = [(0, [1] * 12), (1, [-9000, 4]), (2, [0] * 8)]
    PivotIndex.build(table(VECTORS_SCHEMA, *rows)).save(str(tmp_path / "index"))
    result_df = PivotIndex.load(spark, str(tmp_path / "index")).search(
        table(VECTORS_SCHEMA, *queries), k=3, skip_own=False
    )
    assert_rows_equal(result_df, brute_force_top_k(queries, rows, 3, skip_own=False))


def test_empty_index_or_empty_queries(table):
    empty_df = table(VECTORS_SCHEMA)
    single_row_df = table(VECTORS_SCHEMA, (1, [1]))
    assert PivotIndex.build(empty_df).search(single_row_df).count() == 0
    assert PivotIndex.build(single_row_df).search(empty_df).count() == 0


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(table):
    vectors = [[0.5, -0.0001], None, [None], [float("nan")], [float("-inf")]]
    result_df = table(EMBEDDINGS_SCHEMA, *enumerate(vectors)).select(
        quantize(col("embedding"), 1024)
    )
    assert_rows_equal(result_df, [([512, -1],), *[(None,)] * 4])
