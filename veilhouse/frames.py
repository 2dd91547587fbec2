"""DataFrame utilities for unions, row hashing, size estimation and join hints."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import AtomicType, VariantType

from veilhouse.functions.sql import quoted
from veilhouse.session import get_shuffle_partitions

_BYTE_UNITS = "bkmgtp"

# Approximate in-memory size of one key column value in a join's hash table.
UNPACKED_VALUE_BYTES = 32


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null.

    Spark analyzes both sides of every union, so build a balanced tree instead of a chain.
    """
    first, *rest = dfs
    if not rest:
        return first
    mid = len(rest) // 2
    return union_all([first, *rest[:mid]]).unionByName(
        union_all(rest[mid:]), allowMissingColumns=True
    )


def order_keys_for_sort[T](keys: Iterable[T]) -> list[T]:
    """Reverse keys listed from low to high cardinality (e.g. system, client, document) for faster sorting.

    Spark sorts on a short prefix of the first column and compares whole rows only to break ties.
    With a low-cardinality column such as the system first, nearly every prefix comparison is a tie.
    """
    return list(keys)[::-1]


def atomic_columns(df: DataFrame) -> list[str]:
    """Return the names of atomic, non-variant columns, which can always be hashed and sorted."""
    atomic_fields = (
        field for field in df.schema if isinstance(field.dataType, AtomicType)
    )
    return [
        field.name
        for field in atomic_fields
        if not isinstance(field.dataType, VariantType)
    ]


def fingerprint(df: DataFrame) -> Column:
    """Return a 64-bit hash of each row's atomic columns that accounts for null positions."""
    quoted_names = list(map(quoted, atomic_columns(df)))
    return expr(
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in quoted_names)})"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filter selectivity."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``, and so fit one task."""
    return not df.isStreaming and estimate_size_bytes(df) <= _broadcast_limit(
        df.sparkSession
    )


def fits_broadcast_unpacked(
    keys_df: DataFrame, key_count: int, num_splits: int = 1
) -> bool:
    """Like ``fits_broadcast``, but for the in-memory size of each even split, since keys compress well on disk."""
    in_memory_bytes = max(
        key_count * len(keys_df.columns) * UNPACKED_VALUE_BYTES,
        estimate_size_bytes(keys_df),
    )
    return in_memory_bytes / num_splits <= _broadcast_limit(keys_df.sparkSession)


def fits_hash_join(lookup_df: DataFrame, df: DataFrame) -> bool:
    """Check whether ``lookup_df`` is at most half the size of ``df`` and has small partitions, assuming no skew.

    Tasks share a broadcast but build their own hash tables, so a partition gets a quarter of the broadcast threshold.
    """
    size_bytes = estimate_size_bytes(lookup_df)
    spark = lookup_df.sparkSession
    fits_memory = (
        size_bytes / get_shuffle_partitions(spark) <= _broadcast_limit(spark) / 4
    )
    return (
        fits_memory and not df.isStreaming and 2 * size_bytes <= estimate_size_bytes(df)
    )


def with_join_hint(lookup_df: DataFrame, df: DataFrame) -> DataFrame:
    """Hint ``lookup_df`` (one row per join key) with the cheapest strategy its size allows for joining to ``df``.

    A broadcast join avoids shuffling ``df``, and a shuffle hash join avoids sorting it. Above both
    thresholds, Spark falls back to a sort-merge join, which works at any size.
    """
    if fits_broadcast(lookup_df):
        return broadcast(lookup_df)
    return (
        lookup_df.hint("shuffle_hash") if fits_hash_join(lookup_df, df) else lookup_df
    )


def _broadcast_limit(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number = threshold.rstrip(_BYTE_UNITS)
    unit = threshold[len(number) :] or "b"
    return int(number) * 1024 ** _BYTE_UNITS.index(unit[0])
