"""Incremental (delta) load: read new records from a change feed and upsert them into a keyed table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    concat_ws,
    desc_nulls_last,
    expr,
    lit,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import StructType

from veilhouse.conventions import CHANGE_ORDER, CHANGE_TS, DML_FLAG, LOAD_TS, SYSTEM
from veilhouse.errors import SchemaError
from veilhouse.frames import with_join_hint, order_keys_for_sort, union_all
from veilhouse.functions.logic import all_of, any_of
from veilhouse.functions.sql import quoted
from veilhouse.functions.times import time_literal
from veilhouse.operators.extract import cap_rows
from veilhouse.operators.skew import join_lookup
from veilhouse.sources.buckets import Buckets
from veilhouse.sources.footers import find_schema_drift
from veilhouse.sources.scratch import (
    release_materialized,
    materialize,
    materialize_with_count,
)

# Each load re-reads this window before its high-water mark to pick up late-arriving changes.
LOOKBACK = timedelta(minutes=10)

MAX_INLINED_MARKS = 128


def is_delete() -> Column:
    """Return whether a change is flagged as a delete. The result is never null."""
    return col(DML_FLAG).eqNullSafe("D")


def with_change_flag(df: DataFrame) -> DataFrame:
    """Add a null ``dml_flag`` column if it is missing."""
    return (
        df
        if DML_FLAG in df.columns
        else df.withColumn(DML_FLAG, lit(None).cast("string"))
    )


def get_high_water_marks(target: DataFrame) -> DataFrame:
    """Return the latest loaded change timestamp for each system, as ``mark``."""
    return target.groupBy(SYSTEM).agg(F.max(CHANGE_TS).alias("mark"))


def filter_new_changes(
    changes: DataFrame, target: DataFrame, lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return each system's changes since its high-water mark minus ``lookback``, or all of them if it has no mark.

    With few systems, the marks are inlined as literals so that predicate pushdown can skip
    old changes. With many systems they are joined instead.
    """
    cutoffs = (
        get_high_water_marks(target)
        .dropna()
        .select(SYSTEM, (col("mark") - lit(lookback)).alias("_start"))
    )
    inlined = dict(
        cutoffs.withColumn("_start", col("_start").cast("string")).take(
            MAX_INLINED_MARKS + 1
        )
    )
    if len(inlined) > MAX_INLINED_MARKS:
        joined = join_lookup(changes, materialize(cutoffs), [SYSTEM])
        return joined.filter(
            col("_start").isNull() | (col(CHANGE_TS) >= col("_start"))
        ).drop("_start")
    ts_type = target.schema[CHANGE_TS].dataType
    filters = [
        (col(SYSTEM) == name) & (col(CHANGE_TS) >= lit(ts).cast(ts_type))
        for name, ts in inlined.items()
    ]
    # An "any other system" predicate defeats data skipping on file statistics, so add it only if such rows exist.
    has_no_mark = all_of(~col(SYSTEM).eqNullSafe(name) for name in inlined)
    return changes.filter(
        any_of(
            filters
            if changes.filter(has_no_mark).isEmpty()
            else [*filters, has_no_mark]
        )
    )


def get_latest_per_key(
    changes: DataFrame, keys: Sequence[str], order_by: Sequence[str] = CHANGE_ORDER
) -> DataFrame:
    """Return the latest row for each key according to ``order_by``, treating nulls as oldest.

    Spark plans this as a partial window group limit: each input partition emits only its top row per
    key, so a hot key sends one row per partition into the shuffle.
    """
    window = Window.partitionBy(*order_keys_for_sort(keys)).orderBy(
        *map(desc_nulls_last, order_by)
    )
    return (
        changes.withColumn("_rank", row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def require_columns(changes: DataFrame, target_schema: StructType) -> None:
    """Raise ``SchemaError`` if the changes lack a column of ``target_schema`` or have a different type for it.

    The change flag and sequence number are optional in a feed.
    """
    drifts = find_schema_drift({}, changes.schema, target_schema)
    if missing := [drift.column for drift in drifts if drift.found is None]:
        raise SchemaError(f"the changes lack the columns {', '.join(missing)}")
    if drifts:
        raise SchemaError(str(drifts[0]))


@dataclass(frozen=True)
class Merge:
    """The ``count`` changes to apply to a target, one per key, materialized so that each later step is one join."""

    applied: DataFrame
    count: int
    keys: Sequence[str]
    has_null_keys: bool

    @classmethod
    def of(
        cls,
        target: DataFrame,
        changes: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str] = CHANGE_ORDER,
    ) -> "Merge":
        """Build a merge from the latest change per key, skipping keys that have a newer row in the target.

        Only the target's key and version columns are read.
        """
        latest, num_null_keys = materialize_with_count(
            _get_latest_changes(target, changes, keys, order_by), _has_null(keys)
        )
        version_columns = _get_common_columns(order_by, target)
        columns = list(map(quoted, [*keys, *version_columns]))
        is_stale = ~_change_wins(version_columns)
        newer = _join_by_key(
            target.select(*columns),
            latest.select(*columns),
            keys,
            num_null_keys,
            "semi",
            is_stale,
        )
        applied, count = materialize_with_count(
            _join_by_key(latest, newer, keys, num_null_keys, "anti"), lit(True)
        )
        release_materialized(latest)
        return cls(applied, count, keys, bool(num_null_keys))

    def replaced(self, target: DataFrame) -> DataFrame:
        """Return the target rows that the changes replace."""
        return self._joined(target, "semi")

    def into(self, target: DataFrame, buckets: Buckets | None = None) -> DataFrame:
        """Return the union of the unaffected target rows and the changes, arranged by the target's ``buckets``."""
        applied = self.applied.select(*map(quoted, target.columns))
        return self._joined(target, "anti").unionByName(
            buckets.arrange(applied) if buckets else applied
        )

    def _joined(self, target: DataFrame, how: str) -> DataFrame:
        return _join_by_key(
            target,
            self.applied.select(*map(quoted, self.keys)),
            self.keys,
            self.has_null_keys,
            how,
        )


def upsert(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = CHANGE_ORDER,
) -> DataFrame:
    """Merge the latest change for each key into ``target``.

    A change is inserted, or replaces all target rows with its key, unless one of them is newer according to the
    ``order_by`` columns present in the target. The change wins ties, and merging a batch is idempotent.
    Duplicates of other keys are preserved. Delete flags are stored, not applied. The result has the target's columns.

    The target is not shuffled if the changed keys are small enough to broadcast, or if it is bucketed by its keys.
    """
    return Merge.of(target, changes, keys, order_by).into(target)


def upsert_outcomes(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = CHANGE_ORDER,
) -> DataFrame:
    """Return the result of ``upsert`` with an ``outcome`` column: inserted, replaced, kept_newer or untouched."""
    latest = materialize(_get_latest_changes(target, changes, keys, order_by))
    version_columns = _get_common_columns(order_by, target)
    columns = list(map(quoted, [*keys, *version_columns]))
    keys_match = _build_join_condition(keys, "<=>")
    joined = (
        target.select(*columns)
        .alias("target")
        .join(latest.select(*columns).alias("change"), keys_match)
    )
    per_key = joined.groupBy(*(f"change.{quoted(key)}" for key in keys))
    matched_keys = per_key.agg(bool_and(_change_wins(version_columns)).alias("_wins"))
    retained = (
        target.alias("target")
        .join(matched_keys.alias("change"), keys_match, "left")
        .filter("_wins IS NOT TRUE")
    )
    applied = (
        latest.alias("change")
        .join(matched_keys.alias("target"), keys_match, "left")
        .filter("_wins IS NOT FALSE")
    )
    retained = retained.selectExpr(
        "target.*", "if(_wins IS NULL, 'untouched', 'kept_newer') AS outcome"
    )
    applied = applied.selectExpr(
        "change.*", "if(_wins IS NULL, 'inserted', 'replaced') AS outcome"
    )
    return retained.unionByName(applied.select(*map(quoted, retained.columns)))


def diff_tables(live: DataFrame, staged: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare two versions of a table and return the keys whose ``difference`` is 'added', 'removed' or 'changed'.

    ``changed_columns`` lists the shared columns that differ, sorted by name. The load timestamp is ignored.
    Values are shuffled only as hashes, and duplicate rows are collapsed before the shuffle.
    """
    columns = sorted(set(_get_common_columns(live.columns, staged)) - {*keys, LOAD_TS})
    hashes = [
        f"xxhash64({name}, {name} IS NULL) AS _hash_{i}"
        for i, name in enumerate(map(quoted, columns))
    ]
    sides = (
        df.selectExpr(*map(quoted, keys), *hashes, f"{i} AS _side")
        for i, df in enumerate([live, staged])
    )
    column_diffs = (
        when(F.min(f"_hash_{i}") < F.max(f"_hash_{i}"), name)
        for i, name in enumerate(columns)
    )
    difference = expr(
        "CASE WHEN min(_side) = 1 THEN 'added' WHEN max(_side) = 0 THEN 'removed' ELSE 'changed' END"
    )
    changed_columns = when(difference == "changed", concat_ws(",", *column_diffs))
    per_key = union_all(sides).groupBy(*map(quoted, keys))
    diff = per_key.agg(
        difference.alias("difference"), changed_columns.alias("changed_columns")
    )
    return diff.filter("changed_columns IS DISTINCT FROM ''")


def load_delta(
    target: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    load_ts: datetime,
    lookback: timedelta = LOOKBACK,
    row_cap: int = 0,
    buckets: Buckets | None = None,
) -> DataFrame:
    """Return the landing table ``target`` with the new changes from ``feed`` upserted and tagged with ``load_ts``.

    Load filters are not applied to changes, since a change may move a row out of their scope; the purge removes
    such rows. A row cap takes the oldest changes, so the high-water mark never advances past unread ones.

    :param buckets: the target's bucketing, which is also applied to the result.
    """
    target = with_change_flag(target)
    return delta_merge(
        target, filter_new_changes(feed, target, lookback), keys, load_ts, row_cap
    ).into(target, buckets)


def delta_merge(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    load_ts: datetime,
    row_cap: int = 0,
) -> Merge:
    """Build the merge for a delta load, pruning the changes to the target's columns and adding ``load_ts``."""
    order_by = _get_common_columns(CHANGE_ORDER, changes)
    changes = changes.select(
        *(
            quoted(name)
            for name in changes.columns
            if name in (*target.columns, *order_by)
        )
    )
    if row_cap:
        changes = cap_rows(
            changes.dropna(subset=CHANGE_TS), row_cap, order_by, distinct=True
        )
    return Merge.of(
        target, changes.withColumn(LOAD_TS, time_literal(load_ts)), keys, order_by
    )


def _get_latest_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest change per key with the target's columns. Only metadata columns may be missing."""
    require_columns(changes, target.schema)
    missing = {
        f.name: lit(None).cast(f.dataType)
        for f in target.schema
        if f.name not in changes.columns
    }
    columns = dict.fromkeys([*target.columns, *order_by])
    return get_latest_per_key(
        changes.withColumns(missing).select(*map(quoted, columns)), keys, order_by
    )


def _join_by_key(
    target: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    has_null_keys: int,
    how: str,
    also: Column | None = None,
) -> DataFrame:
    """Perform a null-safe semi or anti join.

    Spark uses bucketing only for plain equality, so rows with null keys are joined separately.
    """

    def join(left: DataFrame, right: DataFrame, eq_op: str) -> DataFrame:
        condition = (
            _build_join_condition(keys, eq_op)
            if also is None
            else _build_join_condition(keys, eq_op) & also
        )
        return left.alias("target").join(right.alias("change"), condition, how)

    if not has_null_keys:
        return join(target, with_join_hint(changes, target), "=")
    is_null_key = _has_null(keys)
    non_null_result = join(
        target.filter(~is_null_key), with_join_hint(changes, target), "="
    )
    return non_null_result.unionByName(
        join(target.filter(is_null_key), changes.filter(is_null_key), "<=>")
    )


def _has_null(keys: Sequence[str]) -> Column:
    return any_of(col(quoted(key)).isNull() for key in keys)


def _build_join_condition(keys: Sequence[str], eq_op: str) -> Column:
    return expr(
        " AND ".join(
            f"target.{key} {eq_op} change.{key}"
            for key in map(quoted, order_keys_for_sort(keys))
        )
    )


def _change_wins(version_columns: Sequence[str]) -> Column:
    """Return whether the change is at least as recent as the target row.

    Structs compare field by field with nulls first, so the result is never null.
    """
    new, old = (
        [f"{side}.{quoted(name)}" for name in version_columns]
        for side in ("change", "target")
    )
    return struct(*new) >= struct(*old)


def _get_common_columns(columns: Sequence[str], df: DataFrame) -> list[str]:
    return [name for name in columns if name in df.columns]
