"""Traverse predecessor links in a self-referencing table to any depth.

Each row has at most one predecessor, which allows pointer jumping: after k iterations a row points
2^k links ahead, so a chain of a million rows takes twenty iterations. Cycles need no special handling,
since traversal stops at the first iteration that finds nothing new. Each iteration carries forward only
the rows whose chain continues, and is materialized so that executor loss never recomputes earlier ones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from veilhouse.frames import with_join_hint, order_keys_for_sort, union_all
from veilhouse.functions.logic import is_true
from veilhouse.functions.sql import quoted
from veilhouse.operators.skew import join_lookup
from veilhouse.sources.scratch import materialize_with_count


@dataclass(frozen=True)
class Chain:
    """A self-reference: column ``link`` holds the ``id`` of a row's predecessor with the same ``scope`` values."""

    scope: Sequence[str]
    id: str
    link: str

    @property
    def key(self) -> list[str]:
        return [*self.scope, self.id]

    def via(self, pointer: str) -> dict[str, str]:
        """Return the join keys from a row to the row referenced by its ``pointer`` column."""
        return {**{name: name for name in self.scope}, pointer: self.id}


def successors_of(rows: DataFrame, chain: Chain, is_root: Column) -> DataFrame:
    """Return the keys of the roots and their transitive successors, with the nearest ``root`` and its ``distance``."""
    is_root = is_true(is_root)
    # Until a row is resolved, its root column points to its furthest known predecessor.
    state = rows.filter(is_root | col(chain.link).isNotNull()).select(
        *chain.key,
        when(is_root, col(chain.id)).otherwise(col(chain.link)).alias("root"),
        when(is_root, 0).otherwise(1).cast("bigint").alias("distance"),
        is_root.alias("found"),
    )
    state, num_new = materialize_with_count(state, col("found"))
    resolved = []
    while num_new:
        lookup = union_all([state, *resolved]).select(
            *chain.key, struct("root", "distance", "found").alias("target")
        )
        resolved.append(state.filter("found"))
        # The inner join drops rows whose chain ends without a root. Many rows may share a target, causing skew.
        joined = join_lookup(
            state.filter("NOT found"), lookup, chain.via("root"), "inner"
        )
        joined = joined.selectExpr(
            *chain.key,
            "target.root",
            "distance + target.distance AS distance",
            "target.found",
        )
        state, num_new = materialize_with_count(joined, col("found"))
    return union_all([state.filter("found"), *resolved]).select(
        *chain.key, col("distance").cast("int"), "root"
    )


def with_predecessors(rows: DataFrame, chain: Chain, is_wanted: Column) -> DataFrame:
    """Return the seed rows matching ``is_wanted`` and all their predecessors, with ``distance`` to the nearest seed."""
    seeds = rows.filter(is_true(is_wanted))
    non_seeds = rows.filter(~is_true(is_wanted))
    # A shortest path never passes through a second seed, so only non-seed rows are traversed.
    links = non_seeds.select(
        *chain.key,
        col(chain.link).alias("ahead"),
        lit(None).cast("bigint").alias("distance"),
    )
    sources = seeds.select(
        *chain.scope,
        col(chain.link).alias("ahead"),
        lit(0).cast("bigint").alias("distance"),
    )
    state, num_new = materialize_with_count(
        _propagate_distances(links.dropna(subset="ahead"), sources, chain, 1),
        col("is_new"),
    )

    visited, stride = [state.filter("is_new")], 1
    while num_new:
        links = state.dropna(subset="ahead")
        lookup = links.select(*chain.key, col("ahead").alias("further"))
        doubled = join_lookup(links, lookup, chain.via("ahead")).selectExpr(
            *chain.key, "further AS ahead", "distance"
        )
        state, num_new = materialize_with_count(
            _propagate_distances(doubled, links, chain, stride), col("is_new")
        )
        visited.append(state.filter("is_new"))
        stride *= 2

    keys = order_keys_for_sort(chain.key)
    distances = (
        union_all(visited)
        .groupBy(*keys)
        .agg(F.min("distance").cast("int").alias("distance"))
    )
    predecessors = non_seeds.join(with_join_hint(distances, non_seeds), keys).select(
        *map(quoted, rows.columns), "distance"
    )
    return seeds.withColumn("distance", lit(0)).unionByName(predecessors)


def _propagate_distances(
    links: DataFrame, sources: DataFrame, chain: Chain, stride: int
) -> DataFrame:
    """Propagate each known distance in ``sources`` to the id ``stride`` links ahead and merge it into ``links``."""
    candidates = sources.dropna(subset=["ahead", "distance"]).select(
        *chain.scope,
        col("ahead").alias(chain.id),
        (col("distance") + stride).alias("offered"),
    )
    return (
        union_all([links, candidates])
        .groupBy(*chain.key)
        .agg(
            F.max("ahead").alias("ahead"),
            F.min(coalesce("distance", "offered")).alias("distance"),
            ((count("distance") == 0) & (count("offered") > 0)).alias("is_new"),
        )
    )
