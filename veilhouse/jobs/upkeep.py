"""Landing table maintenance jobs: nightly merge and purge, and auditing of delta loads with bad deliveries."""

from collections.abc import Callable, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    create_map,
    lit,
    try_element_at,
)

from veilhouse.catalog.objects import Step
from veilhouse.catalog.scope import Scope
from veilhouse.conventions import LOAD_TS, landing_name
from veilhouse.errors import RunStopped
from veilhouse.frames import union_all
from veilhouse.functions.horizons import Horizons
from veilhouse.functions.sql import literal
from veilhouse.functions.times import time_literal
from veilhouse.jobs.purchasing import (
    HEADERS,
    HORIZONS,
    LINE_KEY,
    LINES,
    SNAPSHOT_DAY,
    SNAPSHOT_TS,
)
from veilhouse.ledger.requests import RunRequest
from veilhouse.plans.findings import (
    FEED_ERROR_STATUSES,
    Finding,
    Findings,
    FindingStatus,
)
from veilhouse.plans.loading import land_table, merge_change_feed
from veilhouse.plans.purging import Retention
from veilhouse.plans.runner import Runner
from veilhouse.session import run_in_parallel
from veilhouse.sources.base import Source
from veilhouse.sources.folder import FolderSource
from veilhouse.sources.periods import date_to_period
from veilhouse.sources.scratch import create_local_dataframe
from veilhouse.sources.warehouse import Warehouse
from veilhouse.specs import TablePolicy, TableSpec

# The column used to reconcile each document table with its source.
CONTROL_COLUMNS = {HEADERS: "amount", LINES: "net_value"}

_KEPT_LINE = """
    source_system string, client_no string, doc_id bigint, line_no bigint, quantity decimal(13,3),
    net_value decimal(15,2), delivery_date date, deletion_flag string, change_ts timestamp_ntz, dml_flag string,
    load_ts timestamp_ntz, period_changed date"""
_ACCOUNT = """
    source_system string, table_name string, finding string, delivery string, column_name string, row_count bigint,
    applied_rows bigint, filled_count bigint, value_sum decimal(38,2)"""


@dataclass(frozen=True)
class RollingTable:
    """A landing table partitioned by month, updated from a change feed, with a retention window of ``months``."""

    source: Source
    warehouse: Warehouse
    spec: TableSpec
    months: int
    findings: Findings

    @property
    def name(self) -> str:
        return landing_name(self.spec.table, self.spec.system)

    def night(
        self, run_date: date, should_stop: Callable[[], bool] | None = None
    ) -> None:
        """Merge changes that arrived before ``run_date``, then purge expired rows. A stopped run is safe to retry.

        :param should_stop: checked between the merge and the purge. If it returns true, ``RunStopped`` is raised.
        """
        merge_change_feed(
            self.source,
            self.warehouse,
            self.spec,
            datetime.combine(run_date, time()),
            self.findings,
            replay=True,
        )
        if should_stop and should_stop():
            raise RunStopped(f"the upkeep of {self.name} stopped before its purge")
        is_expired = f"{self.spec.policy.period} < add_months({literal(run_date)}, -{self.months})"
        spec = replace(self.spec, time_filter="true", delete_time_filter=is_expired)
        tables = {spec.system: {spec.table: self.warehouse.table(self.name)}}
        Retention([spec], tables, Horizons(run_date), self.findings).purge(
            self.warehouse
        )


def nightly_upkeep(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the document lines into monthly partitions, then run four nightly merge and purge cycles.

    Returns each remaining row with the date its partition was last rewritten. The second run is interrupted
    and retried. Superseded files are deleted after each run.
    """
    source, warehouse, findings = (
        FolderSource(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
        Findings(),
    )
    policy = replace(TablePolicy.of(LINE_KEY, keys=LINE_KEY), period="delivery_date")
    systems = sorted(
        {*source.systems_in(LINES), *source.systems_in(source.feed_of(LINES).table)}
    )
    tables = [
        RollingTable(
            source, warehouse, TableSpec(LINES, system, policy=policy), 25, findings
        )
        for system in systems
    ]
    run_dates = [SNAPSHOT_DAY + timedelta(days) for days in range(1, 5)]
    rewrite_dates: dict[str, dict[int, date]] = {table.name: {} for table in tables}

    def run_maintenance(table: RollingTable, run_date: date) -> None:
        periods_before = warehouse.periods(table.name)
        if run_date == run_dates[1]:
            with suppress(RunStopped):
                table.night(run_date, should_stop=lambda: True)
        table.night(run_date)
        rewrite_dates[table.name] |= {
            period: run_date
            for period, _ in warehouse.periods(table.name).items()
            - periods_before.items()
        }

    def read_with_rewrite_date(table: RollingTable) -> DataFrame:
        date_by_period = create_map(
            *(
                lit(value)
                for entry in rewrite_dates[table.name].items()
                for value in entry
            )
        )
        last_rewritten = try_element_at(
            date_by_period.cast("map<int, date>"), date_to_period(policy.period)
        )
        return warehouse.table(table.name).withColumn("period_changed", last_rewritten)

    run_in_parallel(
        spark,
        lambda table: land_table(
            source, warehouse, table.spec, HORIZONS, SNAPSHOT_TS, findings
        ),
        tables,
    )
    for run_date in run_dates:
        run_in_parallel(
            spark, lambda table, day=run_date: run_maintenance(table, day), tables
        )
        warehouse.erase_retired()
    return _union_with_schema(
        spark, _KEPT_LINE, list(map(read_with_rewrite_date, tables))
    )


def merge_and_audit(runner: Runner, load_ts: datetime) -> DataFrame:
    """Run a delta load of the runner's document tables and return an audit row per keyed table of each delta system.

    ``finding`` is the table's most severe finding, with the ``delivery`` folder and column of a file with schema
    drift. Totals are computed from the stored table after the load.
    """
    specs = [
        spec
        for spec in runner.specs
        if runner.catalog.system_specs[spec.system].has_delta
    ]
    warehouse = runner.warehouse
    systems = tuple(sorted({spec.system for spec in specs}))
    if not systems:
        return _union_with_schema(warehouse.spark, _ACCOUNT, [])
    findings = runner.run(
        RunRequest(Scope(systems=systems), (Step.DELTA_LOAD,), load_ts=load_ts)
    ).findings
    summary_dfs = []
    for spec in specs:
        table_findings = [
            finding
            for finding in findings
            if (finding.system, finding.subject) == (spec.system, spec.table)
        ]
        has_key = spec.policy.keys() and all(
            finding.status is not FindingStatus.NO_KEY for finding in table_findings
        )
        if has_key and warehouse.exists(name := landing_name(spec.table, spec.system)):
            most_severe = next(
                (
                    finding
                    for finding in table_findings
                    if finding.status
                    in (*FEED_ERROR_STATUSES, FindingStatus.FUTURE_MARK)
                ),
                None,
            )
            summary_dfs.append(
                _summarize_table_load(spec, warehouse.table(name), load_ts, most_severe)
            )
    return _union_with_schema(warehouse.spark, _ACCOUNT, summary_dfs)


def _summarize_table_load(
    spec: TableSpec, stored_df: DataFrame, load_ts: datetime, finding: Finding | None
) -> DataFrame:
    control_col = (
        col(CONTROL_COLUMNS[spec.table])
        if CONTROL_COLUMNS[spec.table] in stored_df.columns
        else lit(None)
    )
    labels = {"source_system": spec.system, "table_name": spec.table}
    if finding:
        delivery = finding.file and finding.file.split("/")[-2].rpartition("=")[2]
        labels |= {
            "finding": str(finding.status),
            "delivery": delivery,
            "column_name": finding.column,
        }
    return stored_df.agg(
        *(lit(label).cast("string").alias(name) for name, label in labels.items()),
        count("*").alias("row_count"),
        count_if(col(LOAD_TS) == time_literal(load_ts)).alias("applied_rows"),
        count(control_col).alias("filled_count"),
        coalesce(F.sum(control_col), lit(0)).cast("decimal(38,2)").alias("value_sum"),
    )


def _union_with_schema(
    spark: SparkSession, schema: str, parts: Sequence[DataFrame]
) -> DataFrame:
    empty_df = create_local_dataframe(spark, [], schema)
    return union_all([empty_df, *parts]).select(*empty_df.columns)
