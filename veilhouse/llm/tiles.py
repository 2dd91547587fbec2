"""Partition buckets into bounded-size tiles for pairwise comparison.

A regular bucket is a single tile. A skewed bucket is split into blocks, and each pair of blocks forms a tile
that can run in its own task. Any two members of a bucket therefore share a tile, regardless of bucket size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from veilhouse.operators.skew import join_lookup
from veilhouse.sources.scratch import materialize

TILE_KEY = ("bucket", "low", "high")

# Approximate rows sampled per block to estimate bucket sizes. Estimates affect only the layout, not the result.
SAMPLED_PER_BLOCK = 32


def assign_tiles(members: DataFrame, block_rows: int) -> DataFrame:
    """Replicate ``members`` (``bucket``, ``id``, ...) to their tiles, partitioned and sorted by ``TILE_KEY``.

    A tile pairs blocks ``low`` and ``high``, each with about ``block_rows`` rows. The ``block`` column
    identifies which one a row belongs to, and rows from ``low`` sort first.

    An optional ``clique`` column marks members already known to match, which need no comparison. Blocks of
    a bucket's largest clique are not paired with each other, so that clique's cost is linear in its size.
    """
    has_cliques = "clique" in members.columns
    members = (
        members if has_cliques else members.withColumn("clique", lit(None).cast("int"))
    )
    skewed_buckets = materialize(_find_skewed_buckets(members, block_rows))
    mixed_blocks = coalesce("mixed_blocks", lit(1))
    clique_blocks = coalesce("clique_blocks", lit(0))
    in_clique = col("clique") == col("largest_clique")
    id_hash = F.hash("id")
    return (
        join_lookup(members, skewed_buckets, ["bucket"])
        .withColumn(
            "block",
            when(in_clique, mixed_blocks + pmod(id_hash, clique_blocks)).otherwise(
                pmod(id_hash, mixed_blocks)
            ),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0),
                    when(in_clique, mixed_blocks).otherwise(
                        mixed_blocks + clique_blocks
                    )
                    - 1,
                )
            ),
        )
        .selectExpr(
            *members.columns,
            "block",
            "least(block, other) AS low",
            "greatest(block, other) AS high"
        )
        .drop(*([] if has_cliques else ["clique"]))
        .repartition(*TILE_KEY)
        .sortWithinPartitions(*TILE_KEY, "block", "id")
    )


def _find_skewed_buckets(members: DataFrame, block_rows: int) -> DataFrame:
    """Return the buckets that need splitting, with block counts for the largest clique and for the remaining rows."""
    stride = max(1, block_rows // SAMPLED_PER_BLOCK)
    sample = members.filter(pmod(xxhash64("id"), lit(stride)) == 0)
    sizes = sample.groupBy("bucket", "clique").agg((count("*") * stride).alias("size"))
    largest_clique = F.max(when(col("clique").isNotNull(), struct("size", "clique")))
    clique_size = coalesce("largest.size", lit(0))
    return (
        sizes.groupBy("bucket")
        .agg(F.sum("size").alias("total"), largest_clique.alias("largest"))
        .filter(col("total") > block_rows)
        .select(
            "bucket",
            col("largest.clique").alias("largest_clique"),
            ceil(clique_size / block_rows).cast("int").alias("clique_blocks"),
            greatest(ceil((col("total") - clique_size) / block_rows), lit(1))
            .cast("int")
            .alias("mixed_blocks"),
        )
    )
