"""Near-duplicate text detection with SimHash.

Fingerprints are split into bit blocks. Two fingerprints within Hamming distance ``d`` differ in at most ``d``
blocks and match on the rest. Bucketing by every combination of the remaining blocks therefore finds every
near-duplicate pair, with no false negatives. Candidates are then verified by their exact distance.
"""

import math
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit, struct, when
from xxhash import xxh64_intdigest

from veilhouse.frames import fingerprint as row_hash
from veilhouse.llm.batches import (
    Batches,
    apply_arrow_udf,
    map_batches,
    rebatch_by_group,
    sanitize_text,
)
from veilhouse.llm.components import (
    LINKS_SCHEMA,
    to_link_batch,
    connected_components,
    find_local_roots,
)
from veilhouse.llm.tiles import TILE_KEY, assign_tiles
from veilhouse.operators.changes import get_latest_per_key
from veilhouse.operators.skew import join_lookup
from veilhouse.session import get_shuffle_partitions
from veilhouse.sources.scratch import materialize, materialize_with_count

BITS = 64
HASH_SEED = 42

# Bucket keys are widened until at most this many unrelated fingerprints are expected to collide on a key,
# unless that would require more than MAX_KEYS keys per fingerprint.
EXPECTED_COLLISIONS = 2
MAX_KEYS = 256

# Skewed buckets are split into blocks sized to a fraction of a partition, clamped to these limits.
MIN_BLOCK_ROWS, MAX_BLOCK_ROWS = 1 << 9, 1 << 16
BLOCKS_PER_PARTITION = 4

# Tiles with more rows than this use breadth-first search instead of pairwise comparison.
SMALL_TILE_ROWS = 128

# Per-batch limits on hashes unpacked and pairs compared. The pair limit is approximate.
_HASHES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 20


def simhash(text: str = "text", shingle_words: int = 4) -> Column:
    """Compute the SimHash fingerprint of the full text as a signed 64-bit integer.

    Text is split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in more than
    half of the shingles' XXH64 hashes. Text with fewer than ``shingle_words`` words forms a single shingle.
    Null or blank text has fingerprint 0.
    """
    return apply_arrow_udf(
        partial(_compute_fingerprints, shingle_words), sanitize_text(text), "bigint"
    )


def build_block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Build bit masks such that fingerprints within ``max_distance`` match under at least one mask.

    Larger corpora use more, smaller blocks. This produces more keys, but wider ones, which keeps buckets small.
    """
    num_blocks = max_distance + 1
    while num_fingerprints > EXPECTED_COLLISIONS * 2 ** (
        BITS * (num_blocks - max_distance) / num_blocks
    ):
        if num_blocks == BITS or math.comb(num_blocks + 1, max_distance) > MAX_KEYS:
            break
        num_blocks += 1
    masks = [
        sum(1 << bit for bit in range(block, BITS, num_blocks))
        for block in range(num_blocks)
    ]
    return (
        np.array(
            list(map(sum, combinations(masks, num_blocks - max_distance))), np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int = 4, block_rows: int | None = None
) -> DataFrame:
    """Add ``component_id``, the minimum ``doc_id`` in each row's connected component.

    Fingerprints are deduplicated before comparison, and each bucket emits one edge per member, not per pair.

    :param fingerprints: ``doc_id`` and ``fingerprint`` columns. Read several times, so materialize it first.
    :param block_rows: larger buckets are distributed across tasks as tiles of two blocks of this size. The default
        scales with the corpus, since smaller blocks replicate each row more often. Does not affect the result.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"the distance must be from 0 to {BITS - 1}")
    distinct = (
        fingerprints.dropna()
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("id"), count("*").alias("copies"))
    )
    distinct, num_distinct = materialize_with_count(distinct, lit(True))
    masks = build_block_masks(max_distance, num_distinct)
    target_rows = (
        num_distinct
        * len(masks)
        // (BLOCKS_PER_PARTITION * get_shuffle_partitions(fingerprints.sparkSession))
    )
    block_rows = block_rows or min(max(target_rows, MIN_BLOCK_ROWS), MAX_BLOCK_ROWS)
    exploded = distinct.select("id", "fingerprint", explode(lit(masks)).alias("mask"))
    members = exploded.selectExpr(
        "id", "fingerprint", "xxhash64(mask, fingerprint & mask) AS bucket"
    )
    tiles = assign_tiles(members, block_rows).select(*TILE_KEY, "id", "fingerprint")
    roots = connected_components(
        map_batches(tiles, partial(_link_tile_members, max_distance), LINKS_SCHEMA)
    )
    duplicates = distinct.join(roots, "id", "left").filter(
        "copies > 1 OR root IS NOT NULL"
    )
    duplicates = materialize(
        duplicates.select("fingerprint", coalesce("root", "id").alias("root"))
    )
    component_id = when(col("doc_id").isNotNull(), coalesce("root", "doc_id"))
    return join_lookup(fingerprints, duplicates, ["fingerprint"]).select(
        "doc_id", "fingerprint", component_id.alias("component_id")
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents``.

    Blank texts share a fingerprint, so they form one component. Duplicate input rows are preserved. Rows with
    a null id are never linked and get a null component. Columns other than ``doc_id`` and ``text`` are
    ignored. Long texts are not truncated. Empty input returns an empty result.
    """
    fingerprints = documents.select(
        col("doc_id").cast("bigint"),
        simhash("text", shingle_words).alias("fingerprint"),
    )
    return link_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``documents``, keeping the row with the lowest id in each ``near_duplicates`` component.

    Rows are returned unchanged. At most one row is kept per id, but all rows with a null id are kept.
    """
    components = near_duplicates(documents, shingle_words, max_distance).dropna()
    drop_flags = components.groupBy("doc_id").agg(
        expr("every(doc_id != component_id) AS goes"), count("*").alias("rows")
    )
    drop_flags, num_duplicate_ids = materialize_with_count(
        drop_flags.filter("goes OR rows > 1").drop("rows"), ~col("goes")
    )
    rows = documents.select(
        col("doc_id").cast("bigint"),
        struct("*").alias("document"),
        row_hash(documents).alias("tie_break"),
    )
    deduplicated = join_lookup(rows, drop_flags.select("doc_id"), ["doc_id"], "anti")
    if num_duplicate_ids:
        duplicate_rows = join_lookup(
            rows, drop_flags.filter("NOT goes").select("doc_id"), ["doc_id"], "semi"
        )
        deduplicated = deduplicated.unionByName(
            get_latest_per_key(duplicate_rows, ["doc_id"], ["tie_break"])
        )
    return deduplicated.select("document.*")


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    bits = np.zeros((len(texts), BITS), bool)
    for row, text in enumerate(texts.cast(pa.binary()).to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8")
        chunks = (
            hashes[start : start + _HASHES_PER_BATCH]
            for start in range(0, len(hashes), _HASHES_PER_BATCH)
        )
        bits[row] = 2 * sum(map(_count_set_bits, chunks)) > len(hashes)
    return pa.array(np.packbits(bits, bitorder="little").view("<i8"))


def _count_set_bits(hashes: np.ndarray) -> np.ndarray:
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return bits.sum(axis=0, dtype=np.uint16).astype(np.int64)


def _link_tile_members(max_distance: int, batches: Batches) -> Batches:
    """Yield edges connecting the near-duplicates in each tile. Small tiles of equal size are batched together."""
    for batch, bounds in rebatch_by_group(batches, TILE_KEY):
        ids = batch["id"].to_numpy()
        fingerprints = batch["fingerprint"].to_numpy().view(np.uint64)
        sizes = np.diff(bounds)
        link_batches = []
        for size in np.unique(sizes[sizes > 1]):
            starts = bounds[:-1][sizes == size]
            is_small = size <= SMALL_TILE_ROWS
            find_roots, step = (
                (_find_roots_pairwise, _PAIRS_PER_BATCH // size**2)
                if is_small
                else (_find_roots_bfs, 1)
            )
            for offset in range(0, len(starts), step):
                rows = starts[offset : offset + step, None] + np.arange(size)
                link_batches.append(
                    to_link_batch(
                        ids[rows.ravel()], find_roots(fingerprints[rows], max_distance)
                    )
                )
        if link_batches:
            yield pa.concat_batches(link_batches)


def _find_roots_pairwise(tiles: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the lowest flat index in each fingerprint's component. ``tiles`` is a matrix with one tile per row."""
    distances = np.bitwise_count(tiles[:, :, None] ^ tiles[:, None, :])
    tile, left, right = np.nonzero(np.triu(distances <= max_distance, 1))
    return find_local_roots(
        tiles.size, tile * tiles.shape[1] + left, tile * tiles.shape[1] + right
    )


def _find_roots_bfs(tile: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the lowest index in each fingerprint's component, using breadth-first search over one large tile.

    Visited members leave the candidate set, so most pairs in a near-duplicate cluster are never compared.
    """
    fingerprints = tile.ravel()
    roots = np.arange(tile.size)
    frontier = np.arange(1)
    unvisited = np.arange(1, tile.size)
    while len(unvisited):
        current, frontier = np.split(
            frontier, [max(1, _PAIRS_PER_BATCH // len(unvisited))]
        )
        is_match = (
            np.bitwise_count(fingerprints[current, None] ^ fingerprints[unvisited]).min(
                axis=0
            )
            <= max_distance
        )
        roots[unvisited[is_match]] = roots[current[0]]
        frontier = np.append(frontier, unvisited[is_match])
        unvisited = unvisited[~is_match]
        if not len(frontier):
            frontier, unvisited = unvisited[:1], unvisited[1:]
    return roots
