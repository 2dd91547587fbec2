"""Steps 1 to 3: load snapshots into landing tables and merge change feeds."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from veilhouse.conventions import (
    ARRIVED_TS,
    CHANGE_TS,
    DML_FLAG,
    LOAD_TS,
    STAGED_SUFFIX,
    SYSTEM,
    landing_name,
)
from veilhouse.errors import RuleError
from veilhouse.frames import union_all
from veilhouse.functions.horizons import Horizons
from veilhouse.functions.sql import literal, quoted, extract_words
from veilhouse.functions.times import time_literal, utc_now
from veilhouse.operators.changes import LOOKBACK, Merge, delta_merge, with_change_flag
from veilhouse.operators.extract import load_full
from veilhouse.plans.findings import Findings, FindingStatus
from veilhouse.sources.base import Source
from veilhouse.sources.buckets import Buckets
from veilhouse.sources.folder import FolderSource
from veilhouse.sources.footers import (
    SchemaDrift,
    Layouts,
    find_schema_conflicts,
    find_schema_drift,
)
from veilhouse.sources.periods import collect_periods
from veilhouse.sources.scratch import discarding, create_local_dataframe
from veilhouse.sources.warehouse import TableFiles, Warehouse
from veilhouse.specs import TableSpec


@dataclass(frozen=True)
class Landing:
    """The per-system landing tables of one logical table, for loads with the same rules in every system.

    These loads process all systems in a single Spark job instead of one job per system.
    """

    warehouse: Warehouse
    table: str
    schema: StructType
    systems: Sequence[str]

    @classmethod
    def load(
        cls,
        warehouse: Warehouse,
        table: str,
        df: DataFrame,
        systems: Sequence[str] = (),
    ) -> "Landing":
        """Write ``df``, overwriting the landing table of each system that appears in it or in ``systems``."""
        written_systems = warehouse.replace_by_system(
            partial(landing_name, table), df, systems
        )
        return cls(warehouse, table, df.schema, written_systems)

    def name(self, system: str) -> str:
        """Return the landing table name for a system."""
        return landing_name(self.table, system)

    def rows(self, systems: Sequence[str] | None = None) -> DataFrame:
        """Return the union of the current landing tables for the given systems, or for all systems by default."""
        table_names = [
            self.name(system)
            for system in (self.systems if systems is None else systems)
        ]
        return union_all(
            [
                create_local_dataframe(self.warehouse.spark, [], self.schema),
                *map(self.warehouse.table, table_names),
            ]
        )

    def replace(self, df: DataFrame, systems: Sequence[str]) -> "Landing":
        """Overwrite the tables of the given systems, and create tables for any new systems in ``df``."""
        updated_landing = Landing.load(self.warehouse, self.table, df, systems)
        return Landing(
            self.warehouse,
            self.table,
            df.schema,
            sorted({*self.systems, *updated_landing.systems}),
        )


def land_table(
    source: Source,
    warehouse: Warehouse,
    spec: TableSpec,
    horizons: Horizons,
    load_ts: datetime,
    findings: Findings,
    row_limit: int = 0,
    staged: bool = False,
    bucket_count: int | None = 0,
) -> TableFiles | None:
    """Overwrite or stage one system's landing table. An invalid spec or file is reported and nothing is written.

    An existing change flag column is preserved so that the table's views keep working. If the policy specifies a
    period column, the table is partitioned by month. The parent join is pushed down to sources that support it.

    :param bucket_count: the number of buckets for a table with a change feed, which is bucketed by its key.
        Use 0 to disable bucketing, or None to derive the count from the table size.
    """
    if not (
        snapshots := _read_snapshots(source, spec, findings)
    ) or findings.has_drifted(spec, _find_snapshot_drift(source, spec, *snapshots)):
        return None
    table_name = landing_name(spec.table, spec.system)
    files = None
    has_change_flag = (
        warehouse.exists(table_name) and DML_FLAG in warehouse.table(table_name).columns
    )
    feed_df = None if bucket_count == 0 else source.changes(spec.system, spec.table)
    with findings.watching_rules(spec), discarding():
        findings.check_link(spec, *snapshots)
        (snapshot_df, parent_df), bound_spec, buckets = (
            snapshots,
            spec.bound(horizons),
            None,
        )
        if (
            parent_df is not None
            and spec.join_condition
            and (linked_df := source.linked(bound_spec)) is not None
        ):
            snapshot_df, bound_spec = linked_df, replace(bound_spec, parent_table=None)
        loaded_df = load_full(snapshot_df, bound_spec, load_ts, parent_df, row_limit)
        loaded_df = with_change_flag(loaded_df) if has_change_flag else loaded_df
        if feed_df is not None and (
            merge_keys := _get_complete_key(
                source.feed_key(spec.table), spec, loaded_df, feed_df
            )
        ):
            buckets = (
                Buckets(merge_keys, bucket_count)
                if bucket_count
                else Buckets.sized_for(loaded_df, merge_keys)
            )
        files = warehouse.write(
            buckets.arrange(loaded_df) if buckets else loaded_df,
            buckets,
            _get_period_column(spec, loaded_df),
        )
    if files:
        warehouse.attach(table_name + STAGED_SUFFIX if staged else table_name, files)
    return files


def dry_run_load(
    source: Source, spec: TableSpec, horizons: Horizons, findings: Findings
) -> DataFrame | None:
    """Return an empty version of what ``land_table`` would write, or report a guaranteed failure and return None."""
    if snapshots := _read_snapshots(source, spec, findings):
        snapshot_df, parent_df = (df if df is None else df.limit(0) for df in snapshots)
        with findings.watching_rules(spec):
            loaded_df = load_full(
                snapshot_df, spec.bound(horizons), utc_now(), parent_df
            )
            _get_period_column(spec, loaded_df)
            return loaded_df
    return None


class InPlaceLanding:
    """Registers unfiltered Parquet tables as landing views over the source files, without copying data.

    The source files are never modified: overwriting such a landing table later writes to a different location.
    """

    def __init__(
        self,
        source: FolderSource,
        warehouse: Warehouse,
        load_ts: datetime | None = None,
    ):
        self._source = source
        self._warehouse = warehouse
        self._columns = f"*, {literal(load_ts)} AS {LOAD_TS}" if load_ts else "*"
        self._attached: set[str] = set()

    def land(self, table: str, system: str | None = None) -> str:
        """Create a table's landing view for one system, or for all systems, and return its name."""
        backing_table = f"{table}_FILES"
        if table not in self._attached:
            self._warehouse.attach(
                backing_table,
                TableFiles(self._source.path(table), self._source.schema(table)),
            )
            self._attached.add(table)
        view_name = table if system is None else landing_name(table, system)
        query = (
            f"SELECT {self._columns} FROM {self._warehouse.qualified(backing_table)}"
        )
        self._warehouse.drop(view_name)
        self._warehouse.publish_view(
            view_name,
            query if system is None else f"{query} WHERE {SYSTEM} = {literal(system)}",
        )
        return view_name


def add_change_flag(warehouse: Warehouse, table_name: str) -> None:
    """Add the change flag column, which delta loads populate, to a landing table."""
    warehouse.ensure_columns(table_name, StructType().add(DML_FLAG, "string"))


def merge_change_feed(
    source: Source,
    warehouse: Warehouse,
    spec: TableSpec,
    load_ts: datetime,
    findings: Findings,
    row_limit: int = 0,
    replay: bool = False,
) -> TableFiles | None:
    """Merge new records from a table's change feed, if any, into its landing table. Return None if nothing changes.

    The change timestamp column is added if missing. It is null for existing rows, so they count as the oldest. If the
    table is partitioned by month, only the partitions that gain or lose a row are rewritten.

    A missing feed or a feed file with schema drift is reported and leaves the table unchanged. A watermark later
    than ``load_ts`` is also reported, because it makes the load skip valid changes, but it is still applied.

    :param replay: read only the changes that had arrived by ``load_ts``, to reproduce a load at that time.
    """
    feed_df = source.changes(spec.system, spec.table)
    table_name = landing_name(spec.table, spec.system)
    warehouse.finish_switch(table_name)
    if feed_df is None:
        if source.expects_feed(spec.system, spec.table) or _has_merged_changes(
            warehouse.table(table_name)
        ):
            findings.add(
                spec.system,
                spec.table,
                FindingStatus.MISSING_FEED,
                "the source has no changes for it",
            )
        return None
    layouts = source.layouts(spec.system, feed_df)
    if not (
        merge_keys := resolve_merge_key(
            spec,
            warehouse.table(table_name),
            feed_df,
            findings,
            source.feed_key(spec.table),
            layouts,
        )
    ):
        return None
    # Adding these columns first keeps the schema stable, so swapping in the merged data only moves directories.
    warehouse.ensure_columns(table_name, feed_df.select(CHANGE_TS).schema)
    add_change_flag(warehouse, table_name)

    if replay:
        feed_df = feed_df.filter(col(ARRIVED_TS) < time_literal(load_ts))
    if (watermark := warehouse.mark_of(table_name)) is not None:
        feed_df = feed_df.filter(col(CHANGE_TS) >= watermark - lit(LOOKBACK))
        load_ts_df = create_local_dataframe(
            warehouse.spark, [(load_ts,)], "now timestamp_ntz"
        )
        for (future_watermark,) in (
            load_ts_df.filter(watermark > col("now"))
            .select(watermark.cast("string"))
            .collect()
        ):
            findings.add(
                spec.system,
                spec.table,
                FindingStatus.FUTURE_MARK,
                f"changes before {future_watermark} are skipped",
            )
    with discarding():
        merge = delta_merge(
            warehouse.table(table_name), feed_df, merge_keys, load_ts, row_limit
        )
        return (
            _write_merge_result(warehouse, table_name, merge) if merge.count else None
        )


def resolve_merge_key(
    spec: TableSpec,
    target_df: DataFrame,
    feed_df: DataFrame,
    findings: Findings,
    feed_key: Sequence[str] = (),
    layouts: Layouts | None = None,
) -> tuple[str, ...]:
    """Return the key for merging ``feed_df`` into one system's table, or report an unsafe merge and return ``()``."""
    if layouts and not any(layouts.values()):
        findings.has_drifted(spec, list(map(SchemaDrift, layouts)))
        return ()
    if not (merge_keys := _get_complete_key(feed_key, spec, target_df, feed_df)):
        findings.add(
            spec.system,
            spec.table,
            FindingStatus.NO_KEY,
            "a merge needs the whole key and a change time",
        )
        return ()
    return (
        ()
        if findings.has_drifted(
            spec, find_schema_drift(layouts or {}, feed_df.schema, target_df.schema)
        )
        else merge_keys
    )


def _write_merge_result(
    warehouse: Warehouse, table_name: str, merge: Merge
) -> TableFiles:
    (buckets, period_column), changed_periods = warehouse.layout_of(table_name), None
    if period_column and not warehouse.is_streamed(table_name):
        affected_dfs = (merge.applied, merge.replaced(warehouse.table(table_name)))
        changed_periods = collect_periods(
            union_all(df.select(quoted(period_column)) for df in affected_dfs),
            period_column,
        )
    files = warehouse.write(
        merge.into(warehouse.table(table_name, changed_periods), buckets),
        buckets,
        period_column,
        changed_periods,
    )
    warehouse.attach(table_name, files)
    return files


def _has_merged_changes(target_df: DataFrame) -> bool:
    return {CHANGE_TS, DML_FLAG} <= set(target_df.columns) and not target_df.filter(
        col(DML_FLAG).isNotNull()
    ).isEmpty()


def _get_period_column(spec: TableSpec, loaded_df: DataFrame) -> str | None:
    if spec.policy.period and dict(loaded_df.dtypes).get(spec.policy.period) != "date":
        raise RuleError(
            f"{spec.policy.period} is no landed date column, so it cannot divide the table by month"
        )
    return spec.policy.period


def _read_snapshots(
    source: Source, spec: TableSpec, findings: Findings
) -> tuple[DataFrame, DataFrame | None] | None:
    """Read the snapshots of a table and its parent. If the table cannot be loaded, report it and return None."""
    if not source.offers(spec.system, spec.table):
        findings.add(
            spec.system,
            spec.table,
            FindingStatus.MISSING_TABLE,
            "the source does not have it",
        )
        return None
    if findings.conflicts(spec):
        return None
    has_parent = spec.parent_table and source.offers(spec.system, spec.parent_table)
    parent_df = source.snapshot(spec.system, spec.parent_table) if has_parent else None
    return source.snapshot(spec.system, spec.table), parent_df


def _find_snapshot_drift(
    source: Source, spec: TableSpec, snapshot_df: DataFrame, parent_df: DataFrame | None
) -> list[SchemaDrift]:
    """Find schema conflicts among a snapshot's files, or its parent's, in columns that are loaded or filtered on."""
    conditions = (
        spec.time_filter,
        spec.other_filter,
        spec.join_condition,
        spec.parent_filter,
    )
    tokens = extract_words(" ".join([SYSTEM, *filter(None, conditions)]))

    def is_referenced(column: str) -> bool:
        return extract_words(column) <= tokens

    table_conflicts = find_schema_conflicts(
        source.layouts(spec.system, snapshot_df),
        lambda name: is_referenced(name) or spec.policy.lands(name),
    )
    return (
        table_conflicts
        if parent_df is None
        else table_conflicts
        + find_schema_conflicts(source.layouts(spec.system, parent_df), is_referenced)
    )


def _get_complete_key(
    feed_key: Sequence[str], spec: TableSpec, target_df: DataFrame, feed_df: DataFrame
) -> tuple[str, ...]:
    """Return the per-system merge key, or ``()`` if either side lacks a key column or the feed has no change timestamp.

    Merging on a partial key would let one change overwrite several rows. Key columns are ordered from coarsest to
    finest, and string codes such as the client code are assumed to be coarser than numeric columns.
    """
    column_types = dict(target_df.dtypes)
    declared_keys = (key for key in feed_key or spec.policy.keys() if key != SYSTEM)
    merge_keys = tuple(
        sorted(declared_keys, key=lambda key: column_types.get(key) != "string")
    )
    return (
        merge_keys
        if set(merge_keys) <= set(target_df.columns)
        and {*merge_keys, CHANGE_TS} <= set(feed_df.columns)
        else ()
    )
