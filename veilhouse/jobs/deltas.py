"""Delta load jobs and change feed reports."""

from datetime import datetime
from itertools import compress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from veilhouse.analytics import feed as feed_reports
from veilhouse.catalog.control import ControlCatalog
from veilhouse.catalog.tables import load_table_specs
from veilhouse.conventions import (
    ARRIVED_TS,
    CHANGE_ORDER,
    CHANGE_SEQ,
    CHANGE_TS,
    DML_FLAG,
    LOAD_TS,
    SYSTEM,
    landing_name,
)
from veilhouse.frames import union_all
from veilhouse.functions.times import time_literal
from veilhouse.jobs.purchasing import (
    DELTA_TS,
    DOCUMENT_TABLES,
    HEADERS,
    HISTORY,
    HORIZONS,
    ROW_KEY_SCHEMA,
    SNAPSHOT_TS,
    header_spec,
)
from veilhouse.operators.changes import (
    filter_new_changes,
    load_delta,
    upsert_outcomes,
    with_change_flag,
)
from veilhouse.operators.extract import load_full
from veilhouse.operators.retention import RowRule
from veilhouse.plans.findings import Findings
from veilhouse.plans.loading import (
    Landing,
    add_change_flag,
    land_table,
    merge_change_feed,
)
from veilhouse.session import run_in_parallel
from veilhouse.sources.buckets import Buckets
from veilhouse.sources.folder import FolderSource
from veilhouse.sources.schemas import DOCUMENT_KEY
from veilhouse.sources.scratch import create_local_dataframe, materialize
from veilhouse.sources.warehouse import Warehouse
from veilhouse.specs import TableSpec

_STATE = [*DOCUMENT_KEY, "status", "amount", CHANGE_TS]
_MERGED_ROW = f"""
    {ROW_KEY_SCHEMA}, status string, amount decimal(15,2), quantity decimal(13,3), net_value decimal(15,2),
    deletion_flag string, change_ts timestamp_ntz, dml_flag string, load_ts timestamp_ntz"""


def delta_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the snapshot, then merge the change feed into the landing tables of delta-enabled systems."""
    source = FolderSource(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    landing = Landing.load(
        warehouse, HEADERS, _load_header_snapshot(source.table(HEADERS))
    )
    delta_systems = ControlCatalog.read(source).system_specs.with_delta
    systems = [system for system in landing.systems if system in delta_systems]
    for system in systems:
        add_change_flag(warehouse, landing.name(system))
    feed_df = source.table(HISTORY).filter(col(SYSTEM).isin(delta_systems))
    return landing.replace(
        load_delta(landing.rows(systems), feed_df, DOCUMENT_KEY, DELTA_TS), systems
    ).rows()


def trial_delta_load(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the 500 oldest new changes per system into a trial table and return the applied changes."""
    warehouse = warehouse or Warehouse.scratch(spark)
    source = FolderSource(spark, data_dir)
    headers_df = source.table(HEADERS)
    target_df = _load_header_snapshot(headers_df).withColumn(
        CHANGE_SEQ, lit(None).cast("bigint")
    )
    merged_df = load_delta(
        target_df, source.table(HISTORY), DOCUMENT_KEY, DELTA_TS, row_cap=500
    )
    applied_df = materialize(
        warehouse.replace(f"{HEADERS}_TRIAL", merged_df).dropna(subset=CHANGE_SEQ)
    )
    existing_df = headers_df.select(*DOCUMENT_KEY, lit(False).alias("is_insert")).join(
        applied_df, list(DOCUMENT_KEY), "semi"
    )
    return (
        applied_df.join(existing_df, list(DOCUMENT_KEY), "left")
        .fillna({"is_insert": True})
        .select(
            *DOCUMENT_KEY,
            CHANGE_SEQ,
            "status",
            "amount",
            CHANGE_TS,
            DML_FLAG,
            "is_insert",
        )
    )


def delta_catch_up(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run three monthly delta loads, each merging the changes received so far into the previous load's output.

    The table is bucketed by key once up front to avoid shuffling it on each load.
    """
    source = FolderSource(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    snapshot_df = _load_header_snapshot(source.table(HEADERS))
    buckets = Buckets.sized_for(snapshot_df, DOCUMENT_KEY)
    target_df = warehouse.replace(
        HEADERS, buckets.arrange(snapshot_df) if buckets else snapshot_df, buckets
    )
    for load_ts in (datetime(2025, month, 1) for month in (5, 6, 7)):
        changes_df = source.table(HISTORY).filter(
            col(ARRIVED_TS) < time_literal(load_ts)
        )
        merged_df = load_delta(
            target_df, changes_df, DOCUMENT_KEY, load_ts, buckets=buckets
        )
        target_df = warehouse.replace(HEADERS, merged_df, buckets)
    return target_df.select(*_STATE, DML_FLAG, LOAD_TS)


def load_merge_purge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run a filtered full load and an unfiltered delta load, then purge the out-of-scope rows from the delta."""
    source = FolderSource(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    headers_df = source.table(HEADERS)
    spec = header_spec(headers_df.columns, months=25, other_filter="doc_type <> 'TEST'")
    purge_rule = RowRule(
        "scope",
        HEADERS,
        (HORIZONS.bind("doc_date < :start_date_25"), "doc_type = 'TEST'"),
    )

    target_df = warehouse.replace(HEADERS, load_full(headers_df, spec, SNAPSHOT_TS))
    target_df = warehouse.replace(
        HEADERS, load_delta(target_df, source.table(HISTORY), DOCUMENT_KEY, DELTA_TS)
    )
    target_df = warehouse.replace(
        HEADERS, purge_rule.apply({HEADERS: target_df}).survivors
    )
    return target_df.select(
        *DOCUMENT_KEY, "doc_type", "doc_date", "status", "amount", CHANGE_TS, DML_FLAG
    )


def land_and_merge(
    source: FolderSource, catalog: ControlCatalog, warehouse: Warehouse
) -> list[TableSpec]:
    """Load the catalog's document tables, replay the May and July delta loads, and return the loaded tables' specs."""
    findings = Findings()
    system_specs = catalog.system_specs

    def land_and_merge_table(spec: TableSpec) -> bool:
        has_delta = system_specs[spec.system].has_delta
        bucket_count = None if has_delta else 0
        is_landed = land_table(
            source,
            warehouse,
            spec,
            HORIZONS,
            SNAPSHOT_TS,
            findings,
            bucket_count=bucket_count,
        )
        for load_ts in (
            (datetime(2025, 5, 1), DELTA_TS) if is_landed and has_delta else ()
        ):
            merge_change_feed(source, warehouse, spec, load_ts, findings, replay=True)
        return bool(is_landed)

    specs = load_table_specs(catalog, tables=DOCUMENT_TABLES)
    return list(
        compress(specs, run_in_parallel(source.spark, land_and_merge_table, specs))
    )


def delta_load_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge each landing table's change feed using the catalog's keys and columns, and union the results."""
    source, warehouse = FolderSource(spark, data_dir), warehouse or Warehouse.scratch(
        spark
    )
    landed_specs = land_and_merge(source, ControlCatalog.read(source), warehouse)
    table_dfs = (
        warehouse.table(landing_name(spec.table, spec.system))
        .withColumnRenamed("client_no", "client")
        .withColumn("table_name", lit(spec.table))
        for spec in landed_specs
    )
    empty_df = create_local_dataframe(spark, [], _MERGED_ROW)
    return union_all([empty_df, *table_dfs]).select(*empty_df.columns)


def changes_since_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed rows that the next delta load must read."""
    source = FolderSource(spark, data_dir)
    return filter_new_changes(source.table(HISTORY), source.table(HEADERS)).select(
        CHANGE_SEQ, *_STATE, DML_FLAG
    )


def delta_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each system's watermark and how many changes the next delta load would skip, re-read or read as new."""
    source = FolderSource(spark, data_dir)
    return feed_reports.delta_backlog(
        source.table(HEADERS), source.table(HISTORY), DOCUMENT_KEY
    )


def latest_change_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change feed to the latest change per document."""
    feed_df = FolderSource(spark, data_dir).table(HISTORY)
    return feed_reports.compact_feed(feed_df.drop("terminal", ARRIVED_TS), DOCUMENT_KEY)


def upsert_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's upsert outcome from merging the entire change feed into the snapshot."""
    source = FolderSource(spark, data_dir)
    target_df = with_change_flag(source.table(HEADERS).select(*_STATE))
    merged_df = upsert_outcomes(target_df, source.table(HISTORY), DOCUMENT_KEY)
    return merged_df.select(
        *DOCUMENT_KEY, "outcome", "status", "amount", CHANGE_TS, DML_FLAG
    )


def missed_late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving changes that nightly delta loads miss because they fall outside the lookback window."""
    return feed_reports.find_missed_late_changes(
        FolderSource(spark, data_dir).table(HISTORY), DOCUMENT_KEY
    )


def lookback_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes that nightly delta loads would miss with lookback windows from 0 to 30 days."""
    feed_df = FolderSource(spark, data_dir).table(HISTORY)
    return feed_reports.lookback_tradeoff(
        feed_df, DOCUMENT_KEY, [0, 10, 60, 24 * 60, 7 * 24 * 60, 30 * 24 * 60]
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that differ between the snapshot and the change feed. Significant drift warrants a reload."""
    source = FolderSource(spark, data_dir)
    compare_columns = ["status", "amount", "vendor_no", "changed_by"]
    snapshot_df = source.table(HEADERS)
    feed_df = source.table(HISTORY)
    return feed_reports.detect_snapshot_drift(
        snapshot_df, feed_df, DOCUMENT_KEY, SNAPSHOT_TS, compare_columns
    )


def version_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Write every document version with its validity period (SCD Type 2), keeping history a delta load overwrites."""
    warehouse = warehouse or Warehouse.scratch(spark)
    feed_df = FolderSource(spark, data_dir).table(HISTORY)
    versions_df = feed_reports.build_version_history(
        feed_df, DOCUMENT_KEY, ["status", "amount"]
    )
    return warehouse.replace("doc_versions", versions_df)


def state_at_month_ends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return document count and total amount by system and status at each month end from January to June 2025."""
    feed_df = FolderSource(spark, data_dir).table(HISTORY)
    changes_df = feed_df.select(
        *DOCUMENT_KEY, *CHANGE_ORDER, DML_FLAG, "status", "amount"
    )
    return (
        feed_reports.get_states_as_of(
            changes_df,
            DOCUMENT_KEY,
            [datetime(2025, month, 1) for month in range(2, 8)],
        )
        .groupBy("cutoff", SYSTEM, "status")
        .agg(count("*").alias("doc_count"), F.sum("amount").alias("total_amount"))
    )


def _load_header_snapshot(headers_df: DataFrame) -> DataFrame:
    return load_full(headers_df, header_spec(headers_df.columns), SNAPSHOT_TS)
