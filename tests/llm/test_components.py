"""Tests for connected components and for tiling pairwise comparisons within a bucket."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from veilhouse.llm.components import (
    LINKS_SCHEMA,
    connected_components,
    find_local_roots,
)
from veilhouse.llm.tiles import assign_tiles


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_local_roots_match_brute_force(links):
    roots = find_local_roots(20, *np.array(links, int).reshape(-1, 2).T)
    assert dict(enumerate(roots)) == brute_force.components(range(20), links)


def test_chains_stars_and_cycles_across_partitions(table, as_on_a_cluster):
    cycle_nodes = random.Random(0).sample(range(1000, 1200), 200)
    star_links = [(5000, leaf) for leaf in range(2000, 4000)]
    links = [
        *pairwise(range(200)),
        *pairwise([*cycle_nodes, cycle_nodes[0]]),
        *star_links,
        (7000, 7000),
        (-5, -9),
        (-9, -5),
    ]
    expected = brute_force.components({node for link in links for node in link}, links)
    actual = connected_components(table(LINKS_SCHEMA, *links, (None, 1))).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_empty_input(table):
    assert connected_components(table(LINKS_SCHEMA)).count() == 0


def test_tiles_cover_each_candidate_pair_once_and_have_bounded_size(table):
    members = [
        (1, member_id, 7 if member_id < 300 else None) for member_id in range(350)
    ] + [(2, 0, None), (2, 1, None)]
    tiles = defaultdict(list)
    for row in assign_tiles(
        table("bucket bigint, id bigint, clique int", *members), block_rows=20
    ).collect():
        tiles[row.bucket, row.low, row.high].append(row)
    candidate_pairs = [
        (bucket, *sorted([a.id, b.id]))
        for (bucket, low, high), rows in tiles.items()
        for a, b in combinations(rows, 2)
        if (a.block, b.block) == (low, high) and not (a.clique and b.clique)
    ]
    assert sorted(candidate_pairs) == [
        (1, a, b) for a, b in combinations(range(350), 2) if b >= 300
    ] + [(2, 0, 1)]
    assert max(map(len, tiles.values())) < 70
    assert len(tiles) == 1 + 6 + 3 * 15
