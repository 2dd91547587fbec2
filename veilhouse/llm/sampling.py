"""Deterministic, size-limited sampling for fitting models and indexes."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from veilhouse.llm.batches import apply_arrow_udf, apply_row_udf, sanitize_text
from veilhouse.operators.changes import get_latest_per_key
from veilhouse.operators.skew import join_lookup
from veilhouse.sources.scratch import release_materialized, materialize

# Shingle size in words, and the minimum Jaccard similarity for two labelled texts to count as near-duplicates.
SHINGLE_WORDS = 5
DUPLICATE_SIMILARITY_THRESHOLD = 0.8

_HASH_RANGE = 1 << 62


def hash_sample(
    df: DataFrame, key_col: str, total_rows: int, max_rows: int
) -> DataFrame:
    """Return up to ``max_rows`` rows with the lowest ``key_col`` hashes, regardless of row order and partitioning.

    A hash cutoff derived from ``total_rows`` is applied first, so partitions don't each send a full sample.
    """
    key_hash = shiftrightunsigned(xxhash64(key_col, lit("sample")), 2)
    fraction = min(1.0, (2 * max_rows + 100) / max(total_rows, 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, *df.columns)
        .limit(max_rows)
    )


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, label_col: str, max_rows: int, folds: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents and materialize their ``text``, ``label`` and ``fold`` for reuse.

    Labels other than 0 and 1, and labels with no matching document, are ignored. Conflicting labels resolve to 1.
    Texts are deduplicated within each label so that models don't overfit to frequently duplicated text.
    Deduplication drops a text only if it is an exact duplicate or a verified near-duplicate of a retained one.
    """
    valid_labels = labels.select(
        "doc_id", col(label_col).try_cast("int").alias("label")
    ).filter(col("label").isin(0, 1))
    valid_labels = (
        valid_labels.dropna().groupBy("doc_id").agg(F.max("label").alias("label"))
    )
    sampled_labels = hash_sample(valid_labels, "doc_id", valid_labels.count(), max_rows)
    labelled_df = documents.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    distinct_df = labelled_df.select(sanitize_text().alias("text"), "label").distinct()
    examples = materialize(
        distinct_df.withColumn(
            "family", apply_arrow_udf(_compute_min_hashes, col("text"), "bigint")
        )
    )
    representatives = materialize(
        get_latest_per_key(examples, ["label", "family"], ["text"]).withColumnRenamed(
            "text", "head"
        )
    )
    is_duplicate = apply_row_udf(
        _is_near_duplicate, "boolean", col("text"), col("head")
    )
    deduplicated_df = join_lookup(
        examples, representatives, ["label", "family"]
    ).filter(~is_duplicate)
    result_df = materialize(
        deduplicated_df.select(
            "text", "label", pmod(F.hash("text"), lit(folds)).alias("fold")
        )
    )
    release_materialized(examples, representatives)
    return result_df


def _is_near_duplicate(text: str, head: str) -> bool:
    if text == head:
        return False
    shingles, head_shingles = (
        set(zip(*(words[i:] for i in range(SHINGLE_WORDS))))
        for words in (text.split(), head.split())
    )
    return bool(shingles) and len(
        shingles & head_shingles
    ) >= DUPLICATE_SIMILARITY_THRESHOLD * len(shingles | head_shingles)


def _compute_min_hashes(texts: pa.Array) -> pa.Array:
    """Compute each text's MinHash over word trigrams. Texts with more overlap are more likely to share a hash."""

    def compute_min_hash(text: bytes) -> int:
        words = text.split()
        return min(
            map(zlib.crc32, map(b" ".join, zip(words, words[1:], words[2:]))),
            default=zlib.crc32(text),
        )

    return pa.array(
        map(compute_min_hash, texts.cast(pa.binary()).to_pylist()), pa.int64()
    )
