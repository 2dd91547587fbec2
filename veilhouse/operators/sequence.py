"""Skew-tolerant ``row_number`` and ``lead`` per key, with hot keys split across multiple tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count_if,
    explode,
    expr,
    lead,
    lit,
    row_number,
    sort_array,
    struct,
)

from veilhouse.frames import order_keys_for_sort
from veilhouse.functions.logic import all_of
from veilhouse.functions.sql import quoted, quoted_list
from veilhouse.operators.skew import HotKeys, find_hot_keys
from veilhouse.sources.scratch import materialize

SLICES_PER_PARTITION = 8
MAX_SLICES = 100_000


def add_sequence_columns(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    following: Sequence[str] = (),
    position: str | None = None,
    like: DataFrame | None = None,
) -> DataFrame:
    """Deduplicate ``df`` and add next-row values, a row number, or both, within each key.

    Non-skewed keys use ``lead`` and ``row_number`` over a regular window. The rows of hot keys
    are range-partitioned into slices, and each slice is a separate window partition.

    :param order_by: sort columns (ascending, nulls first); must uniquely identify the distinct rows of a key.
    :param following: columns whose value in the next row is added as ``next_<column>``.
    :param position: the name of the 1-based row number column to add.
    :param like: a DataFrame that is cheaper to compute and has exactly the same values of ``keys`` and ``order_by``.
    """
    like = df if like is None else like
    key_expressions = [quoted(key) for key in keys]
    output_columns = [
        *df.columns,
        *(f"next_{column}" for column in following),
        *([position] if position else []),
    ]

    def add_window_columns(
        input_df: DataFrame, partition_keys: Sequence[str]
    ) -> DataFrame:
        window = Window.partitionBy(*order_keys_for_sort(partition_keys)).orderBy(
            *order_by
        )
        lead_columns = {
            f"next_{column}": lead(quoted(column)).over(window) for column in following
        }
        return input_df.withColumns(
            lead_columns
            | ({position: row_number().over(window).cast("bigint")} if position else {})
        )

    hot_keys = find_hot_keys(like, key_expressions)
    if hot_keys is None:
        return add_window_columns(df.repartition(*keys).distinct(), keys)

    is_hot = expr(hot_keys.holds(key_expressions))
    cold_df = add_window_columns(df.filter(~is_hot).repartition(*keys).distinct(), keys)
    boundaries_df = _sample_slice_boundaries(
        like.filter(is_hot), keys, order_by, hot_keys
    )
    sliced_df = _assign_slices(
        df.filter(is_hot).distinct(),
        boundaries_df,
        keys,
        order_by,
        _max_slice_boundaries(hot_keys),
    )
    hot_df = add_window_columns(sliced_df, [*keys, "_slice"]).filter("NOT _is_guest")
    if position:
        hot_df = _join_slice_stats(
            hot_df, _rows_before(sliced_df, keys), [*keys, "_slice"]
        )
        hot_df = hot_df.withColumn(position, col(position) + col("_rows_before"))
    return cold_df.unionByName(hot_df.select(*map(quoted, output_columns)))


def _max_slice_boundaries(hot_keys: HotKeys) -> int:
    return min(2 * SLICES_PER_PARTITION * hot_keys.partitions, MAX_SLICES)


def _sample_slice_boundaries(
    hot_df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Sample a sorted array of slice boundaries for each hot key, at most ``MAX_SLICES`` boundaries in total.

    Random sampling adapts the slices to how the data is distributed over time. Any boundaries give
    the same result, but all consumers must see the same ones, so the sample is materialized.
    """
    max_boundaries = _max_slice_boundaries(hot_keys)
    sort_keys_df = hot_df.select(*keys, struct(*order_by).alias("_place"))
    sample_df = sort_keys_df.sample(
        min(1.0, max_boundaries / 2 / hot_keys.estimated_rows), seed=0
    ).limit(max_boundaries)
    return materialize(
        sample_df.groupBy(*keys).agg(sort_array(collect_set("_place")).alias("_cuts"))
    )


def _assign_slices(
    df: DataFrame,
    boundaries_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_boundaries: int,
) -> DataFrame:
    """Add ``_slice``, the number of boundaries at or before the row, using binary search.

    Each boundary row is also copied to the end of the previous slice and flagged ``_is_guest``, so that ``lead``
    works across slices.
    """
    sort_key = f"struct({quoted_list(order_by)})"
    df = _join_slice_stats(df, boundaries_df, keys).withColumn("_slice", lit(0))
    for step in (1 << bit for bit in reversed(range(max_boundaries.bit_length()))):
        df = df.withColumn(
            "_slice",
            expr(
                f"_slice + if(get(_cuts, _slice + {step - 1}) <= {sort_key}, {step}, 0)"
            ),
        )
    overlap_flags = expr(
        f"if(get(_cuts, _slice - 1) = {sort_key}, array(false, true), array(false))"
    )
    return (
        df.withColumn("_is_guest", explode(overlap_flags))
        .withColumn("_slice", col("_slice") - col("_is_guest").cast("int"))
        .drop("_cuts")
    )


def _rows_before(sliced_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each slice's row offset: the number of rows in earlier slices of the same key."""
    slice_counts_df = sliced_df.groupBy(*keys, "_slice").agg(
        count_if(~col("_is_guest")).alias("_rows")
    )
    running_total = F.sum("_rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    return slice_counts_df.select(
        *keys, "_slice", (running_total - col("_rows")).alias("_rows_before")
    )


def _join_slice_stats(
    df: DataFrame, stats_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to ``stats_df`` on ``keys`` using null-safe equality.

    ``stats_df`` is safe to broadcast: it has one entry per slice, so at most ``MAX_SLICES`` plus one per hot key.
    """
    key_aliases = {key: f"_of_{index}" for index, key in enumerate(keys)}
    join_condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(
        broadcast(stats_df.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).drop(*key_aliases.values())
