"""A merge-on-read table that accepts streaming upserts without a rewrite for every micro-batch."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from veilhouse.conventions import BASE_SUFFIX, PENDING_SUFFIX
from veilhouse.frames import estimate_size_bytes, order_keys_for_sort
from veilhouse.functions.sql import quoted, quoted_list
from veilhouse.operators.changes import get_latest_per_key
from veilhouse.sources.buckets import Buckets
from veilhouse.sources.warehouse import ObjectType, Warehouse

# Every FOLD_EVERY batches, merge pending rows into the base table if they have reached FOLD_SHARE of its size.
FOLD_EVERY = 10
FOLD_SHARE = 0.2

# Otherwise, compact the pending table if its average file size is below this threshold.
SMALL_FILE_BYTES = 1024**2


@dataclass
class LiveTable:
    """A view ``name`` that merges ``<name>_PENDING`` into ``<name>_BASE`` on read, with ``upsert`` semantics.

    Readers of ``name``, including masked views, see each batch as soon as it is appended, and replaying
    a batch is idempotent. Pending rows are only written into the base table once they reach a fraction
    of its size, so the rewrite cost scales with the number of streamed rows rather than with
    the table size times the number of batches.

    If the base table is bucketed, the pending table uses the same bucketing, so reads shuffle neither.
    """

    warehouse: Warehouse
    name: str
    keys: Sequence[str]
    order_by: Sequence[str]
    _ranks_null_keys: bool = field(default=False, init=False)

    @property
    def base(self) -> str:
        return self.name + BASE_SUFFIX

    @property
    def pending(self) -> str:
        return self.name + PENDING_SUFFIX

    def exists(self) -> bool:
        """Return whether the table exists, even if only the base table remains after a crash."""
        return self.warehouse.exists(self.name) or self.warehouse.exists(self.base)

    def open(self, schema: StructType, buckets: Buckets | None = None) -> StructType:
        """Prepare the table for streaming, add any missing ``schema`` columns and return the full schema.

        If ``name`` is a regular table, as it is after any batch load or purge, it becomes the base table. If no
        table exists yet, the base table is created with the given ``buckets``.
        """
        warehouse = self.warehouse
        if warehouse.type_of(self.name) is ObjectType.TABLE:
            warehouse.drop(self.pending)
            warehouse.rename(self.name, self.base)
        warehouse.finish_switch(self.base)
        for table_name in (self.base, self.pending):
            if warehouse.exists(table_name):
                warehouse.ensure_columns(table_name, schema)
            else:
                warehouse.create_empty(table_name, schema, buckets)
            schema = warehouse.table(table_name).schema
            buckets = warehouse.buckets_of(table_name)
        self._publish(self._has_null_keys())
        return schema

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch to the pending table. The batch must have one row per key."""
        buckets = self.warehouse.buckets_of(self.pending)
        self.warehouse.append(
            self.pending, buckets.arrange(batch_df) if buckets else batch_df
        )
        if not self._ranks_null_keys and self._has_null_keys():
            self._publish(with_null_keys=True)
        if (batch_id + 1) % FOLD_EVERY == 0:
            self._tidy()

    def fold(self) -> None:
        """Merge pending rows into the base table, then clear them. After a crash, they are safely merged again."""
        buckets, period = self.warehouse.layout_of(self.base)
        merged_df = self.warehouse.replace(
            self.base, self.warehouse.table(self.name), buckets, period
        )
        self.warehouse.create_empty(self.pending, merged_df.schema, buckets)

    def _tidy(self) -> None:
        pending_df, base_df = (
            self.warehouse.table(table_name) for table_name in (self.pending, self.base)
        )
        if self.warehouse.layout_of(self.base)[1]:
            # Spark only estimates the size of a partitioned table when a partition filter is applied.
            base_df = self.warehouse.table(self.base, self.warehouse.periods(self.base))
        if estimate_size_bytes(pending_df) >= estimate_size_bytes(base_df) * FOLD_SHARE:
            self.fold()
        elif (
            estimate_size_bytes(pending_df)
            < len(pending_df.inputFiles()) * SMALL_FILE_BYTES
        ):
            compacted_df = get_latest_per_key(pending_df, self.keys, self.order_by)
            self.warehouse.replace(
                self.pending, compacted_df, self.warehouse.buckets_of(self.pending)
            )

    @property
    def _is_null_key(self) -> str:
        return " OR ".join(f"{quoted(key)} IS NULL" for key in self.keys)

    def _has_null_keys(self) -> bool:
        return (
            not self.warehouse.table(self.pending).filter(self._is_null_key).isEmpty()
        )

    def _publish(self, with_null_keys: bool) -> None:
        """Create or replace the merge-on-read view.

        The base table is only joined with plain equi-joins, which can use its bucketing or a broadcast.
        Null keys never match in those joins, so once a change has one, null-key rows are ranked with a window instead.
        A base row is replaced if any change supersedes it, so the latest change is only picked for the output rows.
        """
        base, pending = (
            self.warehouse.qualified(table_name)
            for table_name in (self.base, self.pending)
        )
        columns = quoted_list(self.warehouse.table(self.pending).columns)
        keys = order_keys_for_sort(self.keys)
        keys_match = " AND ".join(f"old.{key} = new.{key}" for key in map(quoted, keys))
        old_cols, new_cols = (
            ", ".join(f"{alias}.{quoted(name)}" for name in self.order_by)
            for alias in ("old", "new")
        )
        newest_first = ", ".join(
            f"{quoted(column)} DESC NULLS LAST" for column in self.order_by
        )
        window_spec = f"PARTITION BY {quoted_list(keys)} ORDER BY {newest_first}"
        null_key_filter = self._is_null_key if with_null_keys else "false"
        base_is_newer = f"{keys_match} AND struct({old_cols}) > struct({new_cols})"
        has_version = " OR ".join(
            f"old.{quoted(name)} IS NOT NULL" for name in self.order_by
        )
        # Without bucketing, prefilter with a broadcast semi join on the changes so that few base rows are shuffled.
        semi_join = (
            ""
            if self.warehouse.buckets_of(self.base)
            else f"SEMI JOIN changes AS new ON {base_is_newer}"
        )
        query = f"""
            WITH changes AS (
                SELECT * FROM {pending} WHERE NOT ({self._is_null_key})
            ), rivals AS (
                SELECT * FROM {base} AS old {semi_join} WHERE {has_version}
            ), winning AS (
                SELECT * FROM changes AS new ANTI JOIN rivals AS old ON {base_is_newer}
            ), ranked AS (
                SELECT *, row_number() OVER by_age AS _rank, first(_is_change) OVER by_age AS _change_wins FROM (
                    SELECT {columns}, true AS _is_change FROM {pending} WHERE {null_key_filter}
                    UNION ALL
                    SELECT {columns}, false FROM {base} WHERE {null_key_filter}
                ) WINDOW by_age AS ({window_spec}, _is_change DESC)
            )
            SELECT {columns} FROM {base} AS old ANTI JOIN winning AS new ON {keys_match} WHERE NOT ({null_key_filter})
            UNION ALL
            SELECT {columns} FROM (SELECT *, row_number() OVER ({window_spec}) AS _rank FROM winning) WHERE _rank = 1
            UNION ALL
            SELECT {columns} FROM ranked WHERE if(_change_wins, _rank = 1, NOT _is_change)"""
        self.warehouse.publish_view(self.name, query)
        self._ranks_null_keys = with_null_keys
