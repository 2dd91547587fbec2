"""Full load: select the rows and columns to extract from a source table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    dense_rank,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
)

from veilhouse.conventions import LOAD_TS, SYSTEM
from veilhouse.errors import RuleError
from veilhouse.frames import fingerprint
from veilhouse.functions.sql import quoted
from veilhouse.functions.times import time_literal
from veilhouse.operators.links import Link
from veilhouse.operators.sequence import add_sequence_columns
from veilhouse.operators.skew import join_lookup
from veilhouse.sources.scratch import materialize
from veilhouse.specs import TablePolicy, TableSpec


def select_required(rows: DataFrame, policy: TablePolicy) -> DataFrame:
    """Select the columns that the policy requires.

    If the policy marks no column as not required, all columns are kept, listed or not. Otherwise only
    the listed, required columns are kept, plus the keys and change timestamp that a merge needs.
    """
    return rows.select(*map(quoted, filter(policy.lands, rows.columns)))


def filter_rows(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the spec's ``time_filter`` and ``other_filter``, where set."""
    rows = rows.alias(spec.table)
    for condition in (spec.time_filter, spec.other_filter):
        if condition:
            rows = rows.filter(condition)
    return rows


def filter_by_parent(
    rows: DataFrame, parents: DataFrame | None, spec: TableSpec
) -> DataFrame:
    """Return the rows with a parent that passes the spec's parent filter, or all rows if there is no parent table."""
    if not spec.parent_table:
        return rows
    if not spec.join_condition:
        raise RuleError(f"parent table {spec.parent_table} has no join condition")
    if parents is None:
        raise RuleError(f"parent table {spec.parent_table} is not available")
    matched, _ = Link(
        spec.table, spec.parent_table, spec.join_condition, spec.parent_filter
    ).split(rows, parents)
    return matched


def cap_rows(
    rows: DataFrame, cap: int, order_by: Sequence[str] = (), distinct: bool = False
) -> DataFrame:
    """Return the first ``cap`` rows of each system, for reproducible trial runs. A cap of 0 means no limit.

    Ties in ``order_by`` are broken by a hash of the row.

    :param distinct: whether to deduplicate rows, so that duplicates count only once towards the cap.
    """
    if cap < 0:
        raise ValueError("a row cap cannot be negative")
    if cap == 0:
        return rows
    keyed_rows = rows.withColumns(
        {
            "_group": col(SYSTEM) if SYSTEM in rows.columns else lit(""),
            "_fingerprint": fingerprint(rows),
        }
    )
    use_group_limit = cap <= int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    limit_rows = _limit_by_rank if use_group_limit else _limit_by_cutoff
    return limit_rows(keyed_rows, cap, [*order_by, "_fingerprint"], distinct).drop(
        "_group", "_fingerprint"
    )


def load_full(
    rows: DataFrame,
    spec: TableSpec,
    load_ts: datetime,
    parents: DataFrame | None = None,
    row_cap: int = 0,
) -> DataFrame:
    """Build a landing table: filter rows, prune columns, apply the optional row cap and add ``load_ts``.

    Filters run first because they may reference pruned columns. The cap takes rows in key order.

    :param spec: the table spec, with its horizon parameters bound.
    :param parents: the unfiltered rows of the spec's parent table, if it has one.
    """
    filtered = select_required(
        filter_by_parent(filter_rows(rows, spec), parents, spec), spec.policy
    )
    capped = cap_rows(filtered, row_cap, spec.policy.keys(filtered.columns))
    return capped.withColumn(LOAD_TS, time_literal(load_ts))


def _limit_by_rank(
    rows: DataFrame, cap: int, order_by: Sequence[str], distinct: bool
) -> DataFrame:
    """Limit each group with a window rank. For small caps, Spark trims each partition before the shuffle."""

    def take_top_n(df: DataFrame, rank: Column, *partition_by: str) -> DataFrame:
        ranked = df.withColumn(
            "_rank", rank.over(Window.partitionBy(*partition_by).orderBy(*order_by))
        )
        return ranked.filter(col("_rank") <= cap).drop("_rank")

    if distinct:
        # Duplicates share a dense rank, so deduplicate before a group's candidates are shuffled to a single task.
        candidates = take_top_n(
            rows.withColumn("_part", spark_partition_id()),
            dense_rank(),
            "_group",
            "_part",
        )
        rows = candidates.drop("_part").distinct()
    return take_top_n(rows, row_number(), "_group")


def _limit_by_cutoff(
    rows: DataFrame, cap: int, order_by: Sequence[str], distinct: bool
) -> DataFrame:
    """Limit each group by filtering on a cutoff sort key.

    Duplicates tie in the first pass. Unless they are removed, a second pass breaks the ties with a unique row id.
    """
    candidates = _filter_to_cutoff(rows, cap, order_by)
    if distinct:
        return candidates.distinct()
    numbered = materialize(
        candidates.withColumn("_copy", monotonically_increasing_id())
    )
    return _filter_to_cutoff(numbered, cap, [*order_by, "_copy"]).drop("_copy")


def _filter_to_cutoff(rows: DataFrame, cap: int, order_by: Sequence[str]) -> DataFrame:
    """Find each group's sort key at rank ``cap`` using only the sort columns, then keep the rows at or before it."""
    ranked = add_sequence_columns(
        rows.select("_group", *order_by), ["_group"], order_by, position="_rank"
    )
    cutoffs = materialize(
        ranked.filter(col("_rank") == cap).select(
            "_group", struct(*order_by).alias("_last")
        )
    )
    is_within_cutoff = col("_last").isNull() | (struct(*order_by) <= col("_last"))
    return join_lookup(rows, cutoffs, ["_group"]).filter(is_within_cutoff).drop("_last")
