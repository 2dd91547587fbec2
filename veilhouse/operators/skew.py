"""Skew-aware joins, for data in which a single key accounts for a large share of the rows.

One interface user can produce a third of all changes, and one document can have a third of all line items.
If the right side is small enough it is broadcast, so the large side is not shuffled at all. Otherwise, rows
with hot keys are salted across all partitions, and only the matching right-side rows are replicated.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, expr

from veilhouse.frames import with_join_hint, order_keys_for_sort, fits_broadcast
from veilhouse.functions.sql import quoted
from veilhouse.session import get_shuffle_partitions

# Hot keys are detected from a sample. Sampling only affects partitioning, never the join result.
SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 10

# A key is hot if this many keys of its size would fill an average partition.
HOT_KEYS_PER_PARTITION = 4

_SALT = "_salt"
_RIGHT_SALT = "_partner_salt"


@dataclass(frozen=True)
class HotKeys:
    """Keys that would each fill a large part of a shuffle partition.

    Keys are stored as hashes, so no user id leaks into a query plan or view definition. A hash collision
    only causes a non-hot key to be salted. The methods take and return SQL expressions, so they work
    for both DataFrames and persistent views.
    """

    hashes: tuple[int, ...]
    estimated_rows: int
    partitions: int

    def holds(self, key: Iterable[str]) -> str:
        """Return a SQL predicate that tests whether the key is hot."""
        return f"{_key_hash_sql(key)} IN ({', '.join(f'{key_hash}L' for key_hash in self.hashes)})"

    def salt(self, key: Iterable[str], salt_source: str) -> str:
        """Return a row's salt expression: derived from the integer ``salt_source`` for a hot key, otherwise 0."""
        return f"if({self.holds(key)}, pmod({salt_source}, {self.partitions}), 0)"

    def all_salts(self, key: Iterable[str]) -> str:
        """Return an expression that explodes into every possible salt for this key."""
        return f"explode(sequence(0, if({self.holds(key)}, {self.partitions - 1}, 0)))"


def find_hot_keys(df: DataFrame, *keys: Iterable[str]) -> HotKeys | None:
    """Detect hot values in any of the ``keys``, each a list of SQL expressions. Return None if there are none.

    Scans the key columns once, or not at all if the data fits in a single task. The limit never drops a
    hot key: regardless of the row count, only a few keys per partition can reach the threshold.
    """
    if not keys or df.isStreaming or fits_broadcast(df):
        return None
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample_df = df.sample(SAMPLE_FRACTION, seed=0)
    hashes_df = sample_df.selectExpr(
        f"explode(array({', '.join(map(_key_hash_sql, keys))})) AS key"
    )
    max_hot_keys = HOT_KEYS_PER_PARTITION * num_partitions
    top_keys_df = (
        hashes_df.rollup("key")
        .count()
        .orderBy(desc("count"), "key")
        .limit(max_hot_keys * len(keys) + 1)
    )
    counts = dict(top_keys_df.collect())
    sample_size = counts.pop(None, 0) / len(keys)
    threshold = max(MIN_SAMPLED_ROWS, sample_size / max_hot_keys)
    hot_counts = {key: count for key, count in counts.items() if count >= threshold}
    return (
        HotKeys(
            tuple(hot_counts),
            int(sum(hot_counts.values()) / SAMPLE_FRACTION),
            num_partitions,
        )
        if hot_counts
        else None
    )


def build_equi_join_condition(on: Mapping[str, str]) -> str:
    """Build an equi-join condition from pairs of SQL expressions, listed from coarsest to finest key."""
    return (
        " AND ".join(
            f"{left_key} = {right_key}"
            for left_key, right_key in order_keys_for_sort(on.items())
        )
        or "true"
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Mapping[str, str],
    how: str,
    hot_keys: HotKeys | None,
    also: Column | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti join, salting the ``hot_keys`` of ``left_df`` if there are any.

    The salt is derived from the row's input partition id. This distributes even exact duplicates, reads no
    extra columns and, unlike a random salt, is deterministic across task retries.

    :param on: equi-join keys, as SQL expressions of the same type: ``{left key: right key}``.
    :param also: an additional join condition.
    """
    condition = (
        expr(build_equi_join_condition(on))
        if also is None
        else expr(build_equi_join_condition(on)) & also
    )
    if hot_keys is None:
        return left_df.join(right_df, condition, how)
    salted_df = left_df.selectExpr(
        "*", f"{hot_keys.salt(on, 'spark_partition_id()')} AS {_SALT}"
    )
    replicated_df = right_df.selectExpr(
        "*", f"{hot_keys.all_salts(on.values())} AS {_RIGHT_SALT}"
    )
    return salted_df.join(
        replicated_df, condition & expr(f"{_SALT} = {_RIGHT_SALT}"), how
    ).drop(_SALT, _RIGHT_SALT)


def skew_aware_join(
    left_df: DataFrame,
    right_df: DataFrame,
    on: Mapping[str, str],
    how: str,
    also: Column | None = None,
    like: DataFrame | None = None,
    unique: bool = False,
) -> DataFrame:
    """Use a broadcast join if ``right_df`` is small enough, otherwise fall back to ``salted_join``.

    :param like: a cheaper DataFrame with the same key distribution as ``left_df``, used to detect hot keys.
        Usually the table it was derived from or, for a stream, its historical data.
    :param unique: whether ``right_df`` has one row per key, which allows a hash join.
    """
    if fits_broadcast(right_df):
        return salted_join(left_df, broadcast(right_df), on, how, None, also)
    like = left_df if like is None else like
    return salted_join(
        left_df,
        with_join_hint(right_df, like) if unique else right_df,
        on,
        how,
        find_hot_keys(like, on),
        also,
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Mapping[str, str] | Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the non-key columns of ``lookup_df``, which must have one row per key, using ``skew_aware_join``.

    :param on: join key columns, as ``{df column: lookup_df column}`` or as a list if the names match.
    """
    key_mapping = on if isinstance(on, Mapping) else {name: name for name in on}
    key_aliases = {
        right_key: f"_key_{index}"
        for index, right_key in enumerate(key_mapping.values())
    }
    join_keys = {
        quoted(left_key): key_aliases[right_key]
        for left_key, right_key in key_mapping.items()
    }
    joined_df = skew_aware_join(
        df,
        lookup_df.withColumnsRenamed(key_aliases),
        join_keys,
        how,
        like=like,
        unique=True,
    )
    return joined_df.drop(*key_aliases.values())


def _key_hash_sql(key: Iterable[str]) -> str:
    return f"xxhash64({', '.join(key)})"
