"""Exact maximum inner product search (MIPS) over integer vectors, using a pivot-distance index.

Each vector is keyed by its nearest pivot and its distance to that pivot. By the triangle inequality, the distance
between a query and a vector is at least the difference of their pivot distances, which gives an upper bound on
their inner product. A query first searches its home cell, which covers its distance to its nearest pivot. Those
scores are used to prune other cells, and within a cell any annulus that cannot improve the top k is skipped.

Cells are stored in a bucketed table, so a search shuffles only the queries, once per probed cell.
Pruning is ineffective on data with no cluster structure. The search then degrades to comparing every query
with every cell, still in blocks of bounded size.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from math import isqrt
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    forall,
    greatest,
    isnotnull,
    lag,
    lead,
    lit,
    nvl,
    posexplode,
    row_number,
    size,
)

from veilhouse.llm.batches import (
    Batches,
    apply_arrow_udf,
    find_group_bounds,
    to_list_array,
    map_batches,
    to_matrix,
)
from veilhouse.llm.sampling import hash_sample
from veilhouse.operators.skew import skew_aware_join
from veilhouse.session import get_shuffle_partitions
from veilhouse.sources.buckets import Buckets
from veilhouse.sources.scratch import (
    release_materialized,
    create_local_dataframe,
    materialize,
)
from veilhouse.sources.warehouse import Warehouse

ANNULUS_ROWS = 256
QUERIES_PER_BATCH = 1024

# The default pivot count is PIVOTS_PER_ROOT * sqrt(number of vectors), capped at MAX_PIVOTS.
PIVOTS_PER_ROOT = 4
MAX_PIVOTS = 4096

_NO_SCORE = np.iinfo(np.int64).min

# Relative slack added to the bounds. It far exceeds any rounding error that could make them too tight.
_TOLERANCE = 1e-6


@dataclass(frozen=True, eq=False)
class PivotIndex:
    """A pivot-distance index made up of ``pivots``, ``entries`` and their ``extents``.

    ``entries`` has the columns ``id``, ``vector``, ``norm``, ``pivot``, ``distance`` and ``cell``. A cell is a
    size-limited range of entries sorted by pivot and distance, so it may hold several small clusters, while
    a heavily duplicated vector is spread over many cells.

    Input vectors and queries need the columns ``vec_id`` and ``vector`` (an integer array); other columns are
    ignored. Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. An empty index
    or query set produces no matches.
    """

    pivots: np.ndarray
    entries: DataFrame
    extents: DataFrame
    buckets: Buckets

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        pivots: int | None = None,
        cell_rows: int = 32_768,
        sample_rows: int = 32_768,
    ) -> Self:
        """Build an index over ``vectors``.

        :param pivots: number of pivots, ideally at least the number of clusters. The default scales with the data.
        :param cell_rows: maximum number of vectors that a task holds in memory at a time.
        :param sample_rows: maximum number of vectors collected to the driver to fit the pivots.
        """
        valid_df = _filter_valid_vectors(vectors)
        count, width = valid_df.agg(F.count("*"), F.max(size("vector"))).first()
        sample = (
            hash_sample(valid_df, "id", count, sample_rows)
            .toArrow()["vector"]
            .combine_chunks()
        )
        pivots = pivots or min(PIVOTS_PER_ROOT * isqrt(count), MAX_PIVOTS)
        centroids = _fit_k_means(to_matrix(sample, width or 1, np.float64), pivots)
        sort_cols = ("pivot", "distance", "id")
        sorted_df = (
            _assign_pivots(valid_df, centroids)
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
        )
        entries = materialize(
            sorted_df.selectExpr(
                "*", f"monotonically_increasing_id() div {cell_rows} AS cell"
            )
        )
        index = cls._in_buckets(centroids, entries)
        release_materialized(entries)
        return index

    def search(
        self, queries: DataFrame, k: int = 10, skip_own: bool = True
    ) -> DataFrame:
        """Return up to ``k`` top matches per query, as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Ties are broken by ascending id. Queries are deduplicated by id, keeping the minimum vector, whereas
        duplicate index rows can each match. The search fails if a score overflows 64 bits.

        :param skip_own: whether to exclude entries with the same id as the query.
        """
        bounded_queries = self._with_floors(queries, k, skip_own)
        return self._best(
            bounded_queries, self._promising(bounded_queries), k, skip_own
        )

    def visited_share(
        self, queries: DataFrame, k: int = 10, skip_own: bool = True
    ) -> float:
        """Return the fraction of query-vector pairs that remain after extent-level pruning."""
        bounded_queries = self._with_floors(queries, k, skip_own)
        extent_dfs = self._promising(bounded_queries), self.extents
        candidate_pairs, indexed_rows = (
            extents.agg(F.sum("rows")).first()[0] or 0 for extents in extent_dfs
        )
        return candidate_pairs / max(bounded_queries.count() * indexed_rows, 1)

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.entries.write.parquet(f"{path}/entries")
        pivots_df = create_local_dataframe(
            self.entries.sparkSession,
            [[self.pivots.tolist()]],
            "pivots array<array<double>>",
        )
        pivots_df.write.parquet(f"{path}/pivots")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an index written by ``save``, bucketing it once for all searches in this Spark application."""
        pivots = np.array(spark.read.parquet(f"{path}/pivots").first().pivots)
        return cls._in_buckets(pivots, spark.read.parquet(f"{path}/entries"))

    @classmethod
    def _in_buckets(cls, pivots: np.ndarray, entries: DataFrame) -> Self:
        """Create an index by bucketing ``entries`` by cell and computing their extents.

        An extent summarizes one pivot's entries in one cell, including their minimum and maximum distance
        and the maximum distance of that pivot's previous extent.
        """
        buckets = Buckets(("cell",), get_shuffle_partitions(entries.sparkSession))
        bucketed_df = Warehouse.scratch(entries.sparkSession).replace(
            "entries", buckets.arrange(entries), buckets
        )
        window = Window.partitionBy("cell_pivot").orderBy("cell")
        agg_exprs = (
            "min(distance) AS near",
            "max(distance) AS far",
            "max(norm) AS longest",
            "count(*) AS rows",
        )
        extents = bucketed_df.groupBy(col("pivot").alias("cell_pivot"), "cell").agg(
            *map(expr, agg_exprs)
        )
        boundary_cols = {
            "below": lag("far").over(window),
            "is_last": lead("far").over(window).isNull(),
        }
        return cls(
            pivots,
            bucketed_df,
            materialize(extents.withColumns(boundary_cols)),
            buckets,
        )

    def _with_floors(self, queries: DataFrame, k: int, skip_own: bool) -> DataFrame:
        """Add ``floor``, a lower bound on each query's ``k``-th best score, by searching its home cell."""
        if k < 1:
            raise ValueError("k must be at least 1")
        queries = (
            _filter_valid_vectors(queries)
            .groupBy("id")
            .agg(F.min("vector").alias("vector"))
        )
        queries = materialize(_assign_pivots(queries, self.pivots))
        is_home_cell = expr(
            "(below IS NULL OR below < distance) AND (is_last OR distance <= far)"
        )
        home_cells = skew_aware_join(
            queries.drop("vector"),
            self.extents,
            {"pivot": "cell_pivot"},
            "inner",
            also=is_home_cell,
        )
        initial_matches = self._best(
            queries.withColumn("floor", lit(_NO_SCORE)), home_cells, k, skip_own
        )
        lower_bounds = initial_matches.filter(col("rank") == k).selectExpr(
            "query_id AS id", "score AS floor"
        )
        bounded_queries = materialize(
            queries.join(lower_bounds, "id", "left").withColumn(
                "floor", nvl("floor", lit(_NO_SCORE))
            )
        )
        release_materialized(queries)
        return bounded_queries

    def _promising(self, bounded_queries: DataFrame) -> DataFrame:
        """Return each query's candidate extents: those whose score upper bound is at least its ``floor``."""
        distances = apply_arrow_udf(
            partial(_compute_pivot_distances, self.pivots),
            col("vector"),
            "array<double>",
        )
        query_pivots = bounded_queries.select(
            "id", "norm", "floor", posexplode(distances).alias("pivot", "distance")
        )
        upper_bound = _score_upper_bound(
            *map(col, ("norm", "distance", "near", "far", "longest")), greatest
        )
        return skew_aware_join(
            query_pivots,
            self.extents,
            {"pivot": "cell_pivot"},
            "inner",
            also=upper_bound >= col("floor"),
        )

    def _best(
        self, queries: DataFrame, candidate_cells: DataFrame, k: int, skip_own: bool
    ) -> DataFrame:
        """Return each query's top ``k`` matches in its candidate cells. A task loads a cell, then streams its queries."""
        columns = [col("cell").alias("at"), "pivot", "distance", "id", "vector", "norm"]
        probes = self.buckets.arrange(
            queries.join(candidate_cells.select("id", "cell").distinct(), "id")
        )
        query_rows = probes.select(*columns, "floor", lit(True).alias("is_query"))
        entry_rows = self.entries.select(
            *columns, lit(_NO_SCORE).alias("floor"), lit(False).alias("is_query")
        )
        # Spark eliminates this shuffle when it detects that both sides of the union are already bucketed.
        combined_df = entry_rows.union(query_rows).repartition(self.buckets.count, "at")
        matches = map_batches(
            combined_df.sortWithinPartitions(
                "at", "is_query", "pivot", "distance", "id"
            ),
            partial(_search_cells, self.pivots, k, skip_own),
            "query_id bigint, vec_id bigint, score bigint",
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        return matches.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
            col("rank") <= k
        )


class _Vectors:
    """A batch of index entries or queries as NumPy arrays, with each vector's distance to its nearest pivot."""

    def __init__(self, batch: pa.RecordBatch, width: int):
        self.ids, self.norms, self.distances = (
            batch[name].to_numpy() for name in ("id", "norm", "distance")
        )
        self.pivots = batch["pivot"].to_numpy()
        self.values = to_matrix(batch["vector"], width, np.int64)

    def scores(
        self, rows: np.ndarray, other: "_Vectors", skip_mask: np.ndarray
    ) -> np.ndarray:
        """Compute exact inner products between the selected ``rows`` and ``other``.

        Uses float64 where possible, since it is much faster than Python integers and exact below 2**53.
        """
        dtype = (
            np.float64
            if self.norms[rows].max() * other.norms.max() < 2.0**52
            else object
        )
        products = self.values[rows].astype(dtype) @ other.values.T.astype(dtype)
        if dtype is object and np.abs(products[~skip_mask]).max(initial=0) >= 2**63:
            raise OverflowError(
                "an inner product exceeds 64 bits; put the vectors on a coarser grid"
            )
        products[skip_mask] = _NO_SCORE
        return products.astype(np.int64)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(
        col("vec_id").cast("bigint").alias("id"), col("vector").cast("array<bigint>")
    )
    return df.filter(col("id").isNotNull() & forall("vector", isnotnull))


def _assign_pivots(df: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Add each vector's ``norm``, nearest ``pivot`` and ``distance`` to that pivot."""

    def assign_batch(vectors: pa.ListArray) -> pa.Array:
        matrix = to_matrix(vectors, pivots.shape[1], np.float64)
        nearest = _find_nearest_pivots(matrix, pivots)
        norms, distances = (
            np.linalg.norm(values, axis=1)
            for values in (matrix, matrix - pivots[nearest])
        )
        return pa.record_batch(
            {"norm": norms, "pivot": nearest, "distance": distances}
        ).to_struct_array()

    assignment = apply_arrow_udf(
        assign_batch, col("vector"), "norm double, pivot int, distance double"
    )
    return df.select("id", "vector", assignment.alias("place")).select(
        "id", "vector", "place.*"
    )


def _find_nearest_pivots(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    chunks = np.array_split(matrix, len(matrix) // QUERIES_PER_BATCH + 1)
    return np.concatenate(
        [_pairwise_distances(chunk, pivots).argmin(axis=1) for chunk in chunks]
    ).astype(np.int32)


def _compute_pivot_distances(pivots: np.ndarray, vectors: pa.ListArray) -> pa.ListArray:
    chunks = np.array_split(
        to_matrix(vectors, pivots.shape[1], np.float64),
        len(vectors) // QUERIES_PER_BATCH + 1,
    )
    return pa.concat_arrays(
        [
            to_list_array(
                _pairwise_distances(chunk, pivots).ravel(), [len(pivots)] * len(chunk)
            )
            for chunk in chunks
        ]
    )


def _pairwise_distances(matrix: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    sq_distances = (
        np.square(matrix).sum(axis=1)[:, None]
        + np.square(pivots).sum(axis=1)
        - 2 * matrix @ pivots.T
    )
    return np.sqrt(np.maximum(sq_distances, 0))


def _fit_k_means(
    sample: np.ndarray, max_clusters: int, iterations: int = 3
) -> np.ndarray:
    """Fit up to ``max_clusters`` centroids, using farthest-first initialization so that no cluster is missed."""
    if not len(sample):
        return np.zeros((1, sample.shape[1]))
    seed_indices = []
    min_sq_distances = np.full(len(sample), np.inf)
    sq_norms = np.square(sample).sum(axis=1)
    while len(seed_indices) < max_clusters and min_sq_distances.max() > 0:
        seed_indices.append(farthest := min_sq_distances.argmax())
        min_sq_distances = np.minimum(
            min_sq_distances,
            sq_norms + sq_norms[farthest] - 2 * (sample @ sample[farthest]),
        )
    centroids = sample[seed_indices]
    for _ in range(iterations):
        nearest = _find_nearest_pivots(sample, centroids)
        centroids = np.array(
            [sample[nearest == cluster].mean(axis=0) for cluster in np.unique(nearest)]
        )
    return centroids


def _score_upper_bound[T](
    norm: T,
    distance: T,
    min_distance: T,
    max_distance: T,
    max_norm: T,
    max_fn: Callable[[T, T], T],
) -> T:
    """Bound a query's score in an annulus using 2 dot(q, x) = |q|^2 + |x|^2 - |q - x|^2. Accepts Columns or arrays."""
    slack = _TOLERANCE * (norm + max_norm + max_distance)
    distance_bound = (
        max_fn(max_fn(min_distance - distance, distance - max_distance), slack) - slack
    )
    return (
        (norm * norm + max_norm * max_norm) * (1 + _TOLERANCE)
        - distance_bound * distance_bound
    ) / 2


def _search_cells(
    pivots: np.ndarray, k: int, skip_own: bool, batches: Batches
) -> Batches:
    cell, annuli, width = None, [], pivots.shape[1]
    for batch in filter(len, batches):
        for start, stop in pairwise(find_group_bounds(batch, ["at", "is_query"])):
            rows = batch.slice(start, stop - start)
            if cell != (cell := rows["at"][0].as_py()):
                annuli = []
            if rows["is_query"][0].as_py():
                for offset in range(0, len(rows), QUERIES_PER_BATCH):
                    queries = rows.slice(offset, QUERIES_PER_BATCH)
                    yield _search_annuli(
                        annuli,
                        pivots,
                        _Vectors(queries, width),
                        queries["floor"].to_numpy(),
                        k,
                        skip_own,
                    )
                continue
            for begin, end in pairwise(find_group_bounds(rows, ["pivot"])):
                chunks = (
                    rows[offset : min(offset + ANNULUS_ROWS, end)]
                    for offset in range(begin, end, ANNULUS_ROWS)
                )
                annuli += [_Vectors(chunk.sort_by("id"), width) for chunk in chunks]


def _search_annuli(
    annuli: list[_Vectors],
    pivots: np.ndarray,
    queries: _Vectors,
    lower_bounds: np.ndarray,
    k: int,
    skip_own: bool,
) -> pa.RecordBatch:
    """Return each query's top ``k`` matches in one cell, excluding scores below its lower bound.

    All queries scan the annuli in the same order, starting with those that give the highest upper bound
    for the most queries.
    """
    extents = np.array(
        [
            (ring.distances.min(), ring.distances.max(), ring.norms.max())
            for ring in annuli
        ]
    ).T
    distances = _pairwise_distances(
        queries.values.astype(np.float64), pivots[[ring.pivots[0] for ring in annuli]]
    )
    upper_bounds = _score_upper_bound(
        queries.norms[:, None], distances, *extents, np.maximum
    )
    votes = np.bincount(upper_bounds.argmax(axis=1), minlength=len(annuli))
    best_scores = np.full((len(lower_bounds), k), _NO_SCORE)
    best_ids = np.zeros((len(lower_bounds), k), np.int64)

    for index in np.lexsort((-upper_bounds.mean(axis=0), -votes)):
        annulus = annuli[index]
        lower_bounds = np.maximum(lower_bounds, best_scores[:, -1])
        if not len(rows := np.flatnonzero(upper_bounds[:, index] >= lower_bounds)):
            continue
        scores = queries.scores(
            rows, annulus, (queries.ids[rows, None] == annulus.ids) & skip_own
        )
        can_improve = scores.max(axis=1) >= lower_bounds[rows]
        rows, scores = rows[can_improve], scores[can_improve]
        # Each annulus is sorted by id, so a stable sort breaks score ties by id.
        top_k = np.argsort(~scores, axis=1, kind="stable")[:, :k]
        scores = np.hstack(
            [best_scores[rows], np.take_along_axis(scores, top_k, axis=1)]
        )
        ids = np.hstack([best_ids[rows], annulus.ids[top_k]])
        top_k = np.lexsort((ids, ~scores), axis=1)[:, :k]
        best_scores[rows], best_ids[rows] = (
            np.take_along_axis(values, top_k, axis=1) for values in (scores, ids)
        )

    matches = np.nonzero(
        (best_scores > _NO_SCORE) & (best_scores >= lower_bounds[:, None])
    )
    return pa.record_batch(
        {
            "query_id": queries.ids[matches[0]],
            "vec_id": best_ids[matches],
            "score": best_scores[matches],
        }
    )
