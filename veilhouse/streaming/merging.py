"""Streaming upserts of change data into a keyed table.

The latest change for each key takes precedence regardless of when it arrives. The result is therefore independent
of batch boundaries, arrival order, duplicate deliveries and restarts, and the table itself is the only state.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from veilhouse.catalog.control import ControlCatalog
from veilhouse.catalog.tables import load_table_specs
from veilhouse.conventions import (
    BASE_SUFFIX,
    CHANGE_ORDER,
    DML_FLAG,
    LOAD_TS,
    SYSTEM,
    landing_name,
)
from veilhouse.errors import SchemaError
from veilhouse.functions.sql import quoted, quoted_list
from veilhouse.functions.times import time_literal, utc_now
from veilhouse.operators.changes import get_latest_per_key, require_columns
from veilhouse.operators.retention import RowRule
from veilhouse.plans.findings import Findings
from veilhouse.plans.loading import resolve_merge_key
from veilhouse.session import run_in_parallel
from veilhouse.sources.buckets import Buckets
from veilhouse.sources.footers import Layouts, find_schema_drift, read_file_layouts
from veilhouse.sources.warehouse import Warehouse
from veilhouse.streaming.launch import StreamLauncher
from veilhouse.streaming.live_table import LiveTable


def stream_delta(
    changes: DataFrame,
    warehouse: Warehouse,
    landing_table: str,
    keys: Sequence[str],
    launcher: StreamLauncher,
) -> StreamingQuery:
    """Merge ``changes`` into an existing landing table, adding the change sequence and DML flag columns.

    Full-load rows have no sequence number, so a change with the same timestamp takes precedence.
    Schema drift in any file fails the stream before that batch is merged.
    """
    target_schema = (
        warehouse.table(landing_table).schema
        if warehouse.exists(landing_table)
        else StructType()
    )
    require_columns(changes, target_schema)
    merger = _create_batch_merger(changes, warehouse, landing_table, keys)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if drift := find_schema_drift(
            _read_batch_layouts(changes, launcher, batch_id),
            changes.schema,
            target_schema,
        ):
            raise SchemaError(str(drift[0]))
        merger(batch_df, batch_id)

    return launcher.start(
        warehouse.spark, changes.writeStream.foreachBatch(merge_batch)
    )


def stream_to_landing_tables(
    changes: DataFrame,
    catalog: ControlCatalog,
    warehouse: Warehouse,
    table: str,
    launcher: StreamLauncher,
    findings: Findings,
) -> StreamingQuery:
    """Merge one table's ``changes`` into its existing landing table for each delta-enabled system.

    The masked views reflect each batch immediately. Merge keys come from the catalog; a landing table with no key,
    or with a column missing from ``changes``, is reported and skipped. Schema drift in any file is also reported,
    and fails the stream before that batch is merged. The batch is retried on restart.
    """
    mergers, schemas = {}, {}
    for spec in load_table_specs(catalog, catalog.system_specs.with_delta, [table]):
        landing_table = landing_name(table, spec.system)
        # A crash while a stream first opens a table can leave only the base table.
        target_dfs = [
            warehouse.table(name)
            for name in (landing_table, landing_table + BASE_SUFFIX)
            if warehouse.exists(name)
        ]
        if target_dfs and (
            keys := resolve_merge_key(spec, target_dfs[0], changes, findings)
        ):
            mergers[spec.system], schemas[spec] = (
                _create_batch_merger(changes, warehouse, landing_table, keys),
                target_dfs[0].schema,
            )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        layouts = _read_batch_layouts(changes, launcher, batch_id)
        if sum(
            findings.has_drifted(
                spec, find_schema_drift(layouts, changes.schema, schema)
            )
            for spec, schema in schemas.items()
        ):
            raise SchemaError(findings[-1].detail)
        run_in_parallel(
            warehouse.spark,
            lambda system: mergers[system](
                batch_df.filter(col(SYSTEM) == system), batch_id
            ),
            mergers,
        )

    return launcher.start(
        warehouse.spark, changes.writeStream.foreachBatch(merge_batch)
    )


def stream_with_retention(
    changes: DataFrame,
    warehouse: Warehouse,
    view_name: str,
    keys: Sequence[str],
    rule: RowRule,
    launcher: StreamLauncher,
    buckets: Buckets | None = None,
) -> StreamingQuery:
    """Maintain ``view_name`` as the latest change for each key, excluding rows purged by ``rule``.

    A purged change is stored as a tombstone holding only its key and ordering columns. This prevents
    an older, late-arriving change from restoring the row.

    :param buckets: bucketing for the state table; only applied on the first start.
    """
    value_columns = [
        column for column in changes.columns if column not in (*keys, *CHANGE_ORDER)
    ]
    flagged_df = changes.alias(rule.table).withColumn("is_purged", rule.is_hit())
    state_df = flagged_df.withColumns(
        {
            column: expr(f"if(is_purged, NULL, {quoted(column)})")
            for column in value_columns
        }
    )
    table = LiveTable(warehouse, f"{view_name}_STATE", keys, CHANGE_ORDER)
    table.open(state_df.schema, buckets)
    warehouse.publish_view(
        view_name,
        f"SELECT {quoted_list(changes.columns)} FROM {warehouse.qualified(table.name)} WHERE NOT is_purged",
    )
    writer = state_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: table.add(
            get_latest_per_key(batch_df, keys), batch_id
        )
    )
    return launcher.start(warehouse.spark, writer)


def _read_batch_layouts(
    changes: DataFrame, launcher: StreamLauncher, batch_id: int
) -> Layouts:
    return read_file_layouts(
        changes.sparkSession, launcher.parquet_files(changes, batch_id), changes.schema
    )


def _create_batch_merger(
    changes: DataFrame, warehouse: Warehouse, landing_table: str, keys: Sequence[str]
) -> Callable[[DataFrame, int], None]:
    """Open a landing table and return a function that upserts one micro-batch of ``changes`` into it."""
    table = LiveTable(warehouse, landing_table, keys, CHANGE_ORDER)
    schema = table.open(changes.select(*keys, DML_FLAG, *CHANGE_ORDER).schema)

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(
            get_latest_per_key(
                batch_df.withColumn(LOAD_TS, time_literal(utc_now())).to(schema), keys
            ),
            batch_id,
        )

    return merge_batch
