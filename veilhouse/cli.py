"""Load, purge, mask and share business tables as the control catalog says."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from veilhouse.catalog.control import ControlCatalog
from veilhouse.catalog.objects import Mode, Step
from veilhouse.catalog.scope import Scope
from veilhouse.errors import VeilhouseError
from veilhouse.jobs import (
    catalog,
    deltas,
    ledger,
    loads,
    masking,
    purges,
    reports,
    runs,
    upkeep,
)
from veilhouse.jobs.streams import STREAM_JOBS
from veilhouse.ledger.requests import DEFAULT_STEPS, RunRequest
from veilhouse.ledger.store import RunLedger
from veilhouse.plans.findings import Findings
from veilhouse.plans.runner import Runner, RunResult
from veilhouse.session import build_session
from veilhouse.sources.folder import FolderSource
from veilhouse.sources.warehouse import Warehouse
from veilhouse.streaming.launch import StreamLauncher, read_stream
from veilhouse.streaming.merging import stream_to_landing_tables

# Commands that use a warehouse need the Hive metastore so that tables and views persist after the process exits.
LASTING_CATALOG = {"spark.sql.catalogImplementation": "hive"}

# Non-zero exit codes: the command was rejected, or the run finished but skipped some work.
REJECTED, SKIPPED = 2, 3


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("veilhouse").setLevel(logging.INFO)
    try:
        return options.command(options)
    except VeilhouseError as error:
        print(f"veilhouse: {error}", file=sys.stderr)
        return REJECTED


def discover_batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in batch jobs by name: the public functions in ``veilhouse.jobs`` that accept ``data_dir``."""
    return {
        name: function
        for module in (
            runs,
            loads,
            deltas,
            purges,
            upkeep,
            masking,
            catalog,
            ledger,
            reports,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def _cmd_run(options: argparse.Namespace) -> int:
    request = RunRequest(
        Scope(options.use_case, tuple(options.systems), tuple(options.tables)),
        steps=tuple(options.steps),
        mode=options.mode,
        as_of=options.as_of,
        row_cap=options.row_cap,
        reload=options.reload,
        audit_only=options.audit_only,
        buckets=options.buckets,
    )
    if options.dry_run:
        return _print_tsv(_build_runner(options).dry_run(request))
    return _report_result(_build_runner(options).run(request, options.run_id))


def _cmd_resume(options: argparse.Namespace) -> int:
    return _report_result(_build_runner(options).resume(options.run_id))


def _cmd_status(options: argparse.Namespace) -> int:
    run_ledger = RunLedger(_warehouse(options))
    print(run_ledger.request_of(options.run_id).scope)
    return _print_tsv(run_ledger.progress(options.run_id))


def _cmd_retired(options: argparse.Namespace) -> int:
    for folder in _warehouse(options).retired_folders():
        print(folder)
    return 0


def _cmd_list_jobs(options: argparse.Namespace) -> int:
    for name, job in discover_batch_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _cmd_job(options: argparse.Namespace) -> int:
    job = discover_batch_jobs()[options.name]
    if options.warehouse and "warehouse" in inspect.signature(job).parameters:
        warehouse = _warehouse(options)
        result_df = job(warehouse.spark, options.data, warehouse=warehouse)
    else:
        result_df = job(_create_session(options), options.data)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()
    return 0


def _cmd_stream(options: argparse.Namespace) -> int:
    warehouse = _warehouse(options)
    job = STREAM_JOBS[options.name](
        FolderSource(warehouse.spark, options.data), warehouse
    )
    df = read_stream(warehouse.spark, options.inbox, job.source.schema(job.follows))
    job.start(
        df,
        StreamLauncher(f"{warehouse.location}/progress/{options.name}", options.every),
    ).awaitTermination()
    return 0


def _cmd_follow(options: argparse.Namespace) -> int:
    warehouse = _warehouse(options)
    findings = Findings()
    source = FolderSource(warehouse.spark, options.data)
    feed_table = source.feed_of(options.table).table
    cdc_df = read_stream(
        warehouse.spark,
        options.inbox or source.path(feed_table),
        source.stored(feed_table).schema,
    )
    launcher = StreamLauncher(
        f"{warehouse.location}/progress/{warehouse.database}-{feed_table}",
        options.every,
    )
    query = stream_to_landing_tables(
        cdc_df,
        ControlCatalog.read(source),
        warehouse,
        options.table,
        launcher,
        findings,
    )
    try:
        query.awaitTermination()
    except StreamingQueryException:
        if not any(finding.file for finding in findings):
            raise
    return _exit_code(findings)


def _create_session(options: argparse.Namespace, lasting: bool = False) -> SparkSession:
    return build_session(
        settings=(LASTING_CATALOG if lasting else {}) | dict(options.conf)
    )


def _warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(
        _create_session(options, lasting=True), options.database, options.warehouse
    )


def _build_runner(options: argparse.Namespace) -> Runner:
    warehouse = _warehouse(options)
    source = FolderSource(warehouse.spark, options.data)
    if options.jdbc:
        return Runner.on_database(
            source, warehouse, **json.loads(options.jdbc.read_text())
        )
    return Runner.on_folder(source, warehouse)


def _report_result(result: RunResult) -> int:
    print(f"run {result.run_id} finished")
    return _exit_code(result.findings)


def _exit_code(findings: Findings) -> int:
    for finding in findings:
        print(finding)
    return SKIPPED if any(finding.is_skip for finding in findings) else 0


def _print_tsv(metadata_df: DataFrame) -> int:
    """Print a metadata DataFrame (one row per step or object) as sorted, tab-separated rows."""
    for row in [
        metadata_df.columns,
        *metadata_df.orderBy(metadata_df.columns).collect(),
    ]:
        print(*("" if value is None else value for value in row), sep="\t")
    return 0


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("veilhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable[..., int], summary: str, reads_data: bool
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=handler)
        if reads_data:
            subparser.add_argument(
                "--data",
                required=True,
                help="folder with the control, identity and business tables",
            )
        subparser.add_argument(
            "--warehouse",
            required=name != "job",
            help="folder for the warehouse's files",
        )
        subparser.add_argument(
            "--database",
            default="veilhouse",
            help="the warehouse's name in the metastore",
        )
        subparser.add_argument(
            "--conf",
            type=_parse_setting,
            action="append",
            default=[],
            metavar="KEY=VALUE",
        )
        return subparser

    run = add_command(
        "run",
        _cmd_run,
        "take a use case or whole systems through the steps",
        reads_data=True,
    )
    run.add_argument("--use-case")
    run.add_argument("--systems", nargs="+", default=[])
    run.add_argument(
        "--tables", nargs="+", default=[], help="names at the source; needs --systems"
    )
    run.add_argument(
        "--steps",
        nargs="+",
        type=int,
        choices=[step.value for step in Step],
        default=DEFAULT_STEPS,
    )
    run.add_argument("--mode", type=Mode, choices=list(Mode), default=Mode.UPDATE)
    run.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="the day that horizons count from; today by default",
    )
    run.add_argument(
        "--row-cap",
        type=int,
        default=0,
        help="for trials: the most rows per system and table",
    )
    run.add_argument(
        "--buckets",
        type=int,
        help="for tables that take changes; by default their size decides",
    )
    run.add_argument(
        "--reload",
        action="store_true",
        help="load beside the live tables, and swap in step 2",
    )
    run.add_argument(
        "--audit-only",
        action="store_true",
        help="in step 4, record what is due and delete nothing",
    )
    run.add_argument(
        "--dry-run",
        action="store_true",
        help="only list what the run would create, replace and drop",
    )
    run.add_argument("--run-id")

    resume = add_command("resume", _cmd_resume, "finish a stopped run", reads_data=True)
    resume.add_argument("run_id")
    for load_parser in (run, resume):
        load_parser.add_argument(
            "--jdbc",
            type=Path,
            help="load from the database that this JSON file describes",
        )

    add_command(
        "status", _cmd_status, "show how far a run has come", reads_data=False
    ).add_argument("run_id")
    add_command(
        "retired",
        _cmd_retired,
        "list the folders that no table shows any more",
        reads_data=False,
    )

    job = add_command("job", _cmd_job, "run one ready-made job", reads_data=True)
    # Jobs overwrite landing tables using their own rules, so they default to a separate database from runs.
    job.set_defaults(database="veilhouse_jobs")
    job.add_argument("name", choices=discover_batch_jobs(), metavar="NAME")
    job.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        command=_cmd_list_jobs
    )

    stream = add_command(
        "stream",
        _cmd_stream,
        "run a streaming job, or resume it where it stopped",
        reads_data=True,
    )
    stream.add_argument("name", choices=STREAM_JOBS)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder in which the Parquet files to follow arrive",
    )

    follow = add_command(
        "follow",
        _cmd_follow,
        "stream a table's changes into what runs have landed",
        reads_data=True,
    )
    follow.add_argument("table")
    follow.add_argument(
        "--inbox",
        help="folder in which the changes arrive, if not that of the table's feed",
    )
    for stream_parser in (stream, follow):
        stream_parser.add_argument(
            "--every",
            help="keep running at an interval such as '1 minute', rather than catch up",
        )
    return parser
