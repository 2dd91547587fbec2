"""Near-duplicate detection for embeddings, using a forest of random-projection trees.

Each tree node splits its vectors with a random hyperplane, and vectors close to the hyperplane spill into
both children. Vectors that share a leaf are compared exactly. A pair is counted only in the first leaf
that it shares, so links can be counted without materializing an edge list.

Several trees share their top levels, called a trunk; the subtrees below are called crowns. Vectors are shuffled
only to the trunks' end nodes (buckets), and the crowns under each bucket are traversed within a task. This
replicates far fewer rows than shuffling one copy per leaf.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import pairwise, product
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    exists,
    explode,
    expr,
    lit,
    size,
    struct,
    when,
    xxhash64,
)

from veilhouse.llm.batches import (
    Batches,
    apply_arrow_udf,
    to_list_array,
    map_batches,
    to_matrix,
    rebatch_by_group,
)
from veilhouse.llm.components import connected_components, find_local_roots
from veilhouse.llm.sampling import hash_sample
from veilhouse.llm.tiles import TILE_KEY, assign_tiles
from veilhouse.llm.vectors import is_finite
from veilhouse.operators.skew import join_lookup
from veilhouse.session import get_shuffle_partitions
from veilhouse.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_metrics,
)

# Nodes pick their hyperplane from a shared pool of this size, so trees of any depth need no per-node storage.
HYPERPLANES = 1024

# Search space for the forest's hyperparameters.
TRUNK_DEPTHS = range(2, 33)
CROWN_DEPTHS = range(13)
CROWNS = range(1, 17)

# Approximate cost, in comparisons, of shuffling one more copy of a vector and of assigning it to one more leaf.
COMPARISONS_PER_COPY = 5000
COMPARISONS_PER_LEAF = 500

# Approximate limits on the vectors and total components per block. A task holds two blocks at a time.
BLOCK_ROWS, BLOCK_COMPONENTS = 1 << 15, 1 << 23

# Minimum number of sampled vectors for a cluster to be treated as a clique.
MIN_CLIQUE_SAMPLE = 8

_ROWS_PER_BATCH = 1024
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Forest:
    """Random-projection trees over unit vectors of dimension ``width``, with ``crowns`` trees per shared trunk.

    Projections of a unit vector are standard normal; those within ``spill`` of zero go to both children.
    """

    width: int
    trunks: int
    trunk_depth: int
    crowns: int
    crown_depth: int
    spill: float
    seed: int

    @classmethod
    def shaped_for(
        cls,
        sample: np.ndarray,
        num_rows: int,
        threshold: float,
        recall: float,
        spill: float,
        seed: int,
    ) -> Self:
        """Return the lowest-cost forest in which a pair at ``threshold`` shares a leaf with probability ``recall``.

        Deeper trees have smaller leaves but separate more pairs, so more trees are needed. Node size by depth
        is estimated from the pairwise cosine similarities in a ``sample`` of the ``num_rows`` unit vectors.
        """
        counts, edges = np.histogram(sample @ sample.T, bins=50, range=(-1, threshold))
        collision_probs = np.array(
            [
                _collision_probability(cosine, spill)
                for cosine in (edges[1:] + edges[:-1]) / 2
            ]
        )
        threshold_prob = min(_collision_probability(threshold, spill), 1 - 1e-9)

        def estimate_collisions(depth: int) -> float:
            return num_rows * (counts @ collision_probs**depth) / max(counts.sum(), 1)

        def build_candidate(trunk_depth: int, crowns: int, crown_depth: int) -> Self:
            trunk_recall = threshold_prob**trunk_depth * (
                1 - (1 - threshold_prob**crown_depth) ** crowns
            )
            trunks = math.ceil(math.log1p(-recall) / math.log1p(-trunk_recall))
            return cls(
                sample.shape[1], trunks, trunk_depth, crowns, crown_depth, spill, seed
            )

        def estimate_cost(forest: Self) -> float:
            # Bucket sizes vary, so the average should fill only half a block. Larger buckets are replicated to tiles.
            bucket_size = (
                estimate_collisions(forest.trunk_depth)
                / forest.growth**forest.trunk_depth
            )
            shuffle_cost = (
                COMPARISONS_PER_COPY
                * forest.copies
                * max(1, 2 * bucket_size / forest.block_rows)
            )
            tree_cost = (
                COMPARISONS_PER_LEAF * forest.growth**forest.depth
                + estimate_collisions(forest.depth)
            )
            return shuffle_cost + forest.trees * tree_cost

        return min(
            (
                build_candidate(*shape)
                for shape in product(TRUNK_DEPTHS, CROWNS, CROWN_DEPTHS)
            ),
            key=estimate_cost,
        )

    @property
    def trees(self) -> int:
        return self.trunks * self.crowns

    @property
    def depth(self) -> int:
        return self.trunk_depth + self.crown_depth

    @property
    def growth(self) -> float:
        """Expected number of children that a vector is routed to at each split."""
        return 1 + math.erf(self.spill / math.sqrt(2))

    @property
    def copies(self) -> float:
        """Expected number of buckets per vector (the shuffle replication factor)."""
        return self.trunks * self.growth**self.trunk_depth

    @property
    def block_rows(self) -> int:
        """Number of vectors of this dimension that fit in a block."""
        return max(1, min(BLOCK_ROWS, BLOCK_COMPONENTS // self.width))

    def ends(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to buckets. Return parallel arrays of row indices and bucket ids, sorted by row."""
        return self._by_slice(unit_vectors, self._up_the_trunks)

    def leaves(
        self, unit_vectors: np.ndarray, end: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Assign vectors to leaves. Return parallel arrays of row indices and leaf ids, sorted by row.

        Leaf ids are unique across trees. If ``end`` is given, only the leaves under that bucket are returned,
        and every row must belong to it.
        """

        def traverse(projections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            row = np.arange(len(projections))
            row, node = (
                self._up_the_trunks(projections)
                if end is None
                else (row, np.full(len(row), end))
            )
            pair, crown = np.divmod(np.arange(len(row) * self.crowns), self.crowns)
            return self._split(
                projections,
                row[pair],
                node[pair] * self.crowns + crown,
                self.crown_depth,
            )

        return self._by_slice(unit_vectors, traverse)

    def _up_the_trunks(self, projections: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row, trunk = np.divmod(np.arange(len(projections) * self.trunks), self.trunks)
        return self._split(projections, row, self.trunks + trunk, self.trunk_depth)

    def _split(
        self, projections: np.ndarray, row: np.ndarray, node: np.ndarray, levels: int
    ) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(levels):
            margin = projections[row, _get_hyperplane_indices(node)]
            parent, child = np.nonzero(
                np.column_stack([margin <= self.spill, margin > -self.spill])
            )
            row, node = row[parent], 2 * node[parent] + child
        return row, node

    def _by_slice(
        self, unit_vectors: np.ndarray, traverse: Callable[[np.ndarray], tuple]
    ) -> tuple[np.ndarray, np.ndarray]:
        rows, nodes = [], []
        for offset in range(0, len(unit_vectors), _ROWS_PER_BATCH):
            row, node = traverse(
                unit_vectors[offset : offset + _ROWS_PER_BATCH] @ self._normals
            )
            rows.append(offset + row)
            nodes.append(node)
        return np.concatenate(rows), np.concatenate(nodes)

    @cached_property
    def _normals(self) -> np.ndarray:
        return np.random.RandomState(self.seed).standard_normal(
            (self.width, HYPERPLANES)
        )


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    spill: float = 0.1,
    block_rows: int | None = None,
    sample_rows: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link ``embeddings`` (``vec_id``, ``embedding``) whose float64 cosine similarity is at least ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of other rows linked to it),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the row has that id).
    Empty input produces empty output.

    Vectors that are null, zero or empty, contain a null or non-finite component, or have a null id are never
    linked. Shorter vectors are zero-padded. Identical vectors, including duplicate rows, are always linked
    and are deduplicated before traversing the forest. Different vectors that share an id also share their links.
    Other columns are ignored.

    :param recall: probability of finding a pair exactly at the threshold. More similar pairs have higher recall.
    :param block_rows: block size. Larger buckets are split across tasks in tiles of two blocks. The default is
        derived from memory limits and the number of partitions. It does not affect the result.
    :param sample_rows: maximum number of vectors collected to the driver to tune the forest and detect large clusters.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must be in (0, 1], and the recall in (0, 1)")
    hashed_df = embeddings.select(
        col("vec_id").cast("bigint"), "embedding", _hash_vector().alias("digest")
    )
    distinct_df = (
        hashed_df.dropna()
        .groupBy("digest", "embedding")
        .agg(F.min("vec_id").alias("id"), expr("count(*) copies"))
    )
    distinct_df, metrics = materialize_with_metrics(
        distinct_df, count=count("*"), width=F.max(size("embedding"))
    )

    sample_table = hash_sample(
        distinct_df.select("id", "embedding"), "id", metrics["count"], sample_rows
    ).toArrow()
    sample = _l2_normalize(
        _rescale_vectors(
            sample_table["embedding"].combine_chunks(), metrics["width"] or 1
        )
    )
    forest = Forest.shaped_for(sample, metrics["count"], threshold, recall, spill, seed)
    assign = partial(_place, forest, _find_clique_centers(sample, threshold), threshold)
    assigned_df = distinct_df.withColumn(
        "place",
        apply_arrow_udf(assign, col("embedding"), "clique int, ends array<bigint>"),
    )
    assigned_df = materialize(
        assigned_df.select("digest", "id", "copies", "embedding", "place.*")
    )
    release_materialized(distinct_df)

    rows_per_partition = int(
        metrics["count"]
        * forest.copies
        / get_shuffle_partitions(embeddings.sparkSession)
    )
    block_rows = block_rows or min(
        forest.block_rows, max(2 * rows_per_partition, _ROWS_PER_BATCH)
    )
    bucketed_df = assigned_df.withColumn("bucket", explode("ends")).drop(
        "digest", "ends"
    )
    compare = partial(_compare_tiles, forest, threshold)
    edges = materialize(
        map_batches(
            assign_tiles(bucketed_df, block_rows),
            compare,
            "id bigint, root bigint, links bigint",
        )
    )
    edges = edges.unionByName(_link_clique_members(assigned_df))
    link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    components = assigned_df.join(link_counts, "id", "left").join(
        connected_components(edges), "id", "left"
    )
    components = components.selectExpr(
        "digest",
        "copies - 1 + coalesce(links, 0) AS links",
        "coalesce(root, id) AS root",
    )
    components = materialize(components.filter("links > 0"))
    release_materialized(assigned_df)
    return (
        join_lookup(hashed_df.drop("embedding"), components, ["digest"])
        .selectExpr(
            "vec_id",
            "coalesce(links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
    )


def _hash_vector() -> Column:
    """Return a 128-bit hash of the embedding, or null if the row is not eligible for linking."""
    vector = col("embedding")
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite(vector)
        & exists(vector, lambda value: value != 0)
    )
    return when(
        is_valid,
        struct(
            *(xxhash64(lit(salt), vector).alias(salt) for salt in ("first", "second"))
        ),
    )


def _rescale_vectors(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow when squaring. Cosine similarity is unaffected."""
    matrix = to_matrix(vectors, width, np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _get_hyperplane_indices(nodes: np.ndarray) -> np.ndarray:
    hashes = nodes.astype(np.uint64) * _GOLDEN_RATIO
    return ((hashes ^ (hashes >> 32)) * _GOLDEN_RATIO >> 32) % HYPERPLANES


def _collision_probability(cosine: float, spill: float) -> float:
    """Return the probability that two vectors with this cosine similarity share a child after a random split.

    They are separated if their projections fall outside the spill margin on opposite sides. That is an orthant
    probability of two correlated normal variables, integrated here over the angle between the vectors.
    """
    angle = math.acos(cosine)
    midpoints = (np.arange(100) + 0.5) * angle / 100
    return 1 - angle / math.pi * float(
        np.mean(np.exp(-(spill**2) / np.maximum(1 - np.cos(midpoints), 1e-12)))
    )


def _clique_cosine_threshold(threshold: float) -> float:
    """Return the minimum cosine similarity to a center required for clique membership.

    Vectors within just under half the threshold angle of a center are all within the threshold angle of each other.
    """
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _find_clique_centers(sample: np.ndarray, threshold: float) -> np.ndarray:
    """Find the centers of dense clusters that are large enough to detect in a sample of unit vectors."""
    adjacency = sample @ sample.T >= threshold
    centers = []
    while (sizes := adjacency.sum(axis=1)).max(initial=0) >= MIN_CLIQUE_SAMPLE:
        cluster_mask = adjacency[sizes.argmax()].copy()
        centers.append(sample[cluster_mask].mean(axis=0))
        adjacency[:, cluster_mask] = False
    return _l2_normalize(np.reshape(centers, (-1, sample.shape[1])))


def _place(
    forest: Forest, centers: np.ndarray, threshold: float, vectors: pa.ListArray
) -> pa.Array:
    unit_vectors = _l2_normalize(_rescale_vectors(vectors, forest.width))
    clique = np.full(len(vectors), -1, np.int32)
    for index, center in enumerate(centers):
        clique[
            (clique < 0)
            & (unit_vectors @ center >= _clique_cosine_threshold(threshold))
        ] = index
    rows, buckets = forest.ends(unit_vectors)
    columns = [
        pa.array(clique, mask=clique < 0),
        to_list_array(buckets, np.bincount(rows)),
    ]
    return pa.StructArray.from_arrays(columns, ["clique", "ends"])


def _link_clique_members(assigned_df: DataFrame) -> DataFrame:
    """Link the members of each clique without comparing them. The sample size bounds the number of cliques."""
    members = assigned_df.dropna(subset="clique")
    cliques = members.groupBy("clique").agg(
        F.min("id").alias("root"), F.sum("copies").alias("size")
    )
    return members.join(broadcast(cliques), "clique").selectExpr(
        "id", "root", "size - copies AS links"
    )


def _compare_tiles(forest: Forest, threshold: float, batches: Batches) -> Batches:
    for batch, bounds in rebatch_by_group(batches, TILE_KEY):
        tiles = (
            batch.slice(start, stop - start)
            for start, stop in pairwise(bounds)
            if stop - start > 1
        )
        if link_batches := [
            links
            for tile in tiles
            for links in _find_new_links(forest, threshold, tile)
        ]:
            yield pa.concat_batches(link_batches)


def _find_new_links(
    forest: Forest, threshold: float, tile: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield a tile's newly linked vectors, each with its link count (including duplicates) and a local ``root``."""
    vectors = _rescale_vectors(tile["embedding"], forest.width)
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)
    clique = tile["clique"].fill_null(-1).to_numpy()
    group_ids = np.where(clique < 0, -1 - np.arange(len(tile)), clique)
    for leaf, left, right in _iter_candidate_blocks(
        forest, tile, _l2_normalize(vectors), group_ids
    ):
        adjacency = (
            vectors[left] @ vectors[right].T / np.outer(norms[left], norms[right])
            >= threshold
        )
        adjacency &= (left[:, None] < right) & (
            group_ids[left, None] != group_ids[right]
        )
        if not adjacency.any():
            continue
        left_matched = adjacency.any(axis=1)
        right_matched = adjacency.any(axis=0)
        left = left[left_matched]
        right = right[right_matched]
        adjacency = adjacency[np.ix_(left_matched, right_matched)]
        adjacency &= ~_share_earlier_leaf(
            forest, leaf, _l2_normalize(vectors[left]), _l2_normalize(vectors[right])
        )

        vertices, (rows, columns) = np.concatenate([left, right]), np.nonzero(adjacency)
        link_counts = np.concatenate(
            [adjacency @ copies[right], copies[left] @ adjacency]
        )
        roots = find_local_roots(len(vertices), rows, len(left) + columns)
        yield pa.record_batch(
            {"id": ids[vertices], "root": ids[vertices[roots]], "links": link_counts}
        ).filter(link_counts > 0)


def _iter_candidate_blocks(
    forest: Forest,
    tile: pa.RecordBatch,
    unit_vectors: np.ndarray,
    group_ids: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(leaf, left, right)``: size-limited batches of a leaf's row indices from the tile's two blocks.

    Batch pairs whose rows all belong to the same group are skipped.
    """
    rows, leaves = forest.leaves(unit_vectors, end=tile["bucket"][0].as_py())
    order = np.lexsort((group_ids[rows], leaves))
    rows, leaves = rows[order], leaves[order]
    block_masks = [
        tile["block"].to_numpy() == tile[side][0].as_py() for side in ("low", "high")
    ]
    for start, stop in pairwise([0, *np.flatnonzero(np.diff(leaves)) + 1, len(leaves)]):
        leaf_rows = rows[start:stop]
        for left, right in product(
            *(_split_into_batches(leaf_rows[mask[leaf_rows]]) for mask in block_masks)
        ):
            if (
                not group_ids[left[0]]
                == group_ids[left[-1]]
                == group_ids[right[0]]
                == group_ids[right[-1]]
            ):
                yield leaves[start], left, right


def _split_into_batches(values: np.ndarray) -> list[np.ndarray]:
    return [
        values[offset : offset + _ROWS_PER_BATCH]
        for offset in range(0, len(values), _ROWS_PER_BATCH)
    ]


def _share_earlier_leaf(
    forest: Forest, leaf: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix marking the ``left``/``right`` unit vector pairs that share a leaf before ``leaf``."""
    assignments = [
        (len(unit_vectors), *forest.leaves(unit_vectors))
        for unit_vectors in (left, right)
    ]
    shared_leaves = np.intersect1d(
        *(leaves[leaves < leaf] for _, _, leaves in assignments)
    )
    shares_leaf = np.zeros((len(left), len(right)), bool)
    for leaf_batch in _split_into_batches(shared_leaves):
        left_incidence, right_incidence = (
            _build_incidence_matrix(leaf_batch, *side) for side in assignments
        )
        shares_leaf |= left_incidence @ right_incidence.T > 0
    return shares_leaf


def _build_incidence_matrix(
    target_leaves: np.ndarray, num_rows: int, rows: np.ndarray, leaves: np.ndarray
) -> np.ndarray:
    matrix = np.zeros((num_rows, len(target_leaves)), np.float32)
    is_target = np.isin(leaves, target_leaves)
    matrix[rows[is_target], np.searchsorted(target_leaves, leaves[is_target])] = 1
    return matrix
