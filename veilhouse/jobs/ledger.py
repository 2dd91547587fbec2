"""Jobs that rebuild the run ledger from the run log."""

import logging

from pyspark.sql import DataFrame, SparkSession

from veilhouse.catalog import scope
from veilhouse.catalog.control import ControlCatalog
from veilhouse.conventions import SYSTEM
from veilhouse.functions.text import join_list
from veilhouse.jobs.purchasing import RUN_LOG
from veilhouse.ledger import progress, requests
from veilhouse.ledger.store import RunLedger
from veilhouse.sources.folder import FolderSource
from veilhouse.sources.warehouse import Warehouse

log = logging.getLogger("veilhouse")


def validate_run_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scope type, effective steps and validation result of each run request."""
    validated_df = requests.validate_requests(
        FolderSource(spark, data_dir).table(RUN_LOG)
    )
    return validated_df.select(
        "entry_no",
        "run_id",
        "scope_kind",
        join_list("steps").alias("effective_steps"),
        "verdict",
    )


def tables_in_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog tables in scope for each request."""
    source = FolderSource(spark, data_dir)
    requests_df = requests.decode_requests(
        requests.get_logged_requests(source.table(RUN_LOG))
    )
    return scope.tables_in_scope(requests_df, ControlCatalog.read(source))


def run_scopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per requested step, use case, system and table for each run."""
    return requests.explode_run_scopes(FolderSource(spark, data_dir).table(RUN_LOG))


def record_runs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Record the accepted runs in the ledger and return one pending row per run, step and system."""
    source = FolderSource(spark, data_dir)
    ledger = RunLedger(warehouse or Warehouse.scratch(spark))
    return ledger.record_runs(
        requests.get_accepted_runs(source.table(RUN_LOG)), ControlCatalog.read(source)
    )


def apply_completions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Merge the logged completions into the pending rows, and store the result."""
    warehouse = warehouse or Warehouse.scratch(spark)
    source = FolderSource(spark, data_dir)
    if ignored_count := progress.misdirected_completions(
        progress.logged_completions(source.table(RUN_LOG))
    ).count():
        log.warning(
            "%d completions of steps 1 to 7 name no system and complete nothing",
            ignored_count,
        )
    return warehouse.replace("run_step_status", _completed_steps(source))


def pending_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's pending steps and the step a restart would resume from."""
    runs_df = progress.pending_steps(_completed_steps(FolderSource(spark, data_dir)))
    return _format_step_lists(runs_df).select(
        "run_id", "open_steps", "finished_steps", "next_step", "open_units"
    )


def pending_steps_by_system(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per run and system, the pending steps a restart must run and the completed steps it can skip."""
    steps_df = _format_step_lists(
        progress.pending_steps(
            _completed_steps(FolderSource(spark, data_dir)), by_system=True
        )
    )
    return steps_df.select(
        "run_id", SYSTEM, "open_steps", "finished_steps", "next_step", "last_end_time"
    )


def step_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duration statistics per step and system."""
    return progress.step_durations(FolderSource(spark, data_dir).table(RUN_LOG))


def _completed_steps(source: FolderSource) -> DataFrame:
    run_log_df = source.table(RUN_LOG)
    pending_df = requests.build_pending_rows(
        requests.get_accepted_runs(run_log_df), ControlCatalog.read(source)
    )
    return progress.apply_completions(
        pending_df, progress.logged_completions(run_log_df)
    )


def _format_step_lists(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {column: join_list(column) for column in ("open_steps", "finished_steps")}
    )
