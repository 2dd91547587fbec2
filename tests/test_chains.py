"""Tests that compare predecessor chain traversal with a naive link-by-link implementation."""

import random

import pytest
from pyspark.sql.functions import col

from tests.support import assert_rows_equal
from veilhouse.operators.chains import Chain, successors_of, with_predecessors
from veilhouse.sources import scratch
from veilhouse.sources.scratch import materialize

CHAIN = Chain(scope=["graph"], id="id", link="ref")
SCHEMA = "graph int, id bigint, ref bigint, marked boolean"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Generate many small graphs with long paths, cycles, self-references and dangling links."""
    rng = random.Random(11)

    def generate_link(node_id: int) -> int | None:
        return (
            node_id - 1
            if rng.random() < 0.9
            else rng.choice([None, node_id, rng.randrange(70)])
        )

    def generate_flag() -> bool | None:
        return rng.choices([True, False, None], [1, 20, 4])[0]

    return [
        (graph, node_id, generate_link(node_id), generate_flag())
        for graph in range(60)
        for node_id in range(60)
    ]


def get_predecessor_paths(rows: list[tuple]) -> list[list[tuple]]:
    """Return one path per row, starting at that row and following its predecessor links."""
    by_key = {row[:2]: row for row in rows}
    paths = [[row] for row in rows]
    for path in paths:
        while (
            predecessor := by_key.get((path[-1][0], path[-1][2]))
        ) and predecessor not in path:
            path.append(predecessor)
    return paths


def test_successors_resolve_to_nearest_root(table, rows):
    expected = []
    for path in get_predecessor_paths(rows):
        expected += [
            (*path[0][:2], distance, row[1])
            for distance, row in enumerate(path)
            if row[3]
        ][:1]
    assert_rows_equal(
        successors_of(table(SCHEMA, *rows), CHAIN, col("marked")), expected
    )


def test_predecessors_have_minimum_distance(table, rows):
    min_distances = {}
    for path in get_predecessor_paths(rows):
        for distance, row in enumerate(path if path[0][3] else []):
            min_distances[row] = min(distance, min_distances.get(row, distance))
    result_df = with_predecessors(table(SCHEMA, *rows), CHAIN, col("marked"))
    assert_rows_equal(
        result_df, [(*row, distance) for row, distance in min_distances.items()]
    )


@pytest.mark.parametrize(
    ("follow", "start"), [(successors_of, 0), (with_predecessors, 128)]
)
@pytest.mark.parametrize("link", ["id - 1", "pmod(id - 1, 129)"], ids=["path", "cycle"])
def test_long_chain_converges_in_logarithmic_iterations(
    spark, monkeypatch, follow, start, link
):
    iterations = []
    monkeypatch.setattr(
        scratch,
        "materialize",
        lambda state: iterations.append(state) or materialize(state),
    )
    chain_df = spark.range(129).selectExpr("0 AS graph", "id", f"{link} AS ref")
    assert_rows_equal(
        follow(chain_df, CHAIN, col("id") == start).select("distance"), zip(range(129))
    )
    assert len(iterations) <= 10
