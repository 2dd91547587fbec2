"""Evaluate delete scripts in order without deleting rows, so that audit and purge results always match."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from veilhouse.operators.retention import (
    StatementRule,
    count_deletes_by_tag,
    build_statement_rules,
)
from veilhouse.operators.statements import DELETED_BY, has_subquery, filter_untagged
from veilhouse.plans.findings import Findings, FindingStatus
from veilhouse.plans.purging import append_audit, write_retained_rows
from veilhouse.session import run_in_parallel
from veilhouse.sources.scratch import release_materialized, materialize
from veilhouse.sources.warehouse import TableFiles, Warehouse
from veilhouse.specs import TableSpec

REPORT_SCHEMA = """source_system string, script_no bigint, table_name string, statement_no int, status string,
    statement string, deleted_rows bigint"""


class StatementStatus(StrEnum):
    """The outcome of a statement. A statement is cancelled if another one in the same script fails."""

    DONE = "done"
    FAILED = "failed"
    CANCELLED = "cancelled"
    SKIPPED = "skipped"


@dataclass
class ScriptRun:
    """The accumulated state of one system's delete scripts.

    :param tables: the system's tables by logical name. Rows are tagged with the statement that deletes them.
    :param report: one ``REPORT_SCHEMA`` row per statement. Only completed statements have a row count.
    """

    tables: dict[str, DataFrame]
    findings: Findings
    report: list[tuple] = field(default_factory=list)
    _stored: dict[str, DataFrame] = field(default_factory=dict, init=False)

    def run(self, script_no: int, spec: TableSpec) -> None:
        """Evaluate a bound spec's delete filter on the rows retained by earlier scripts, and apply it atomically.

        All statements on a table are counted in one pass. If that pass fails on a value, all are marked as failed.
        Tables tagged through joins are materialized so that later scripts and readers do not recompute the joins.
        """
        statements = dict(enumerate(build_statement_rules(spec, self.tables), 1))
        tagged_tables = {}
        active_statement_nos = ()
        counts = None
        with self.findings.watching_rules(spec):
            for statement_no, statement in statements.items():
                active_statement_nos, tag = [statement_no], expr(
                    f"struct({script_no}L AS script_no, {statement_no} AS statement_no)"
                )
                tagged_tables[statement.table] = statement.tag(
                    self.tables | tagged_tables, tag
                )
            active_statement_nos = statements
            joined_tables = {
                statement.table
                for statement in statements.values()
                if has_subquery(statement.condition)
            }
            materialized_tables = {
                table: materialize(tagged_tables[table]) for table in joined_tables
            }
            counts = count_deletes_by_tag(
                (tagged_tables | materialized_tables).values()
            )
            self.tables |= tagged_tables | materialized_tables
            release_materialized(
                *(self._stored[table] for table in joined_tables & self._stored.keys())
            )
            self._stored |= materialized_tables
        for statement_no, statement in statements.items():
            if counts is not None:
                outcome = StatementStatus.DONE, counts.get((script_no, statement_no), 0)
            else:
                outcome = (
                    StatementStatus.FAILED
                    if statement_no in active_statement_nos
                    else StatementStatus.CANCELLED
                ), None
            self._note(spec, script_no, statement_no, statement, *outcome)

    def skip(self, script_no: int, spec: TableSpec, reason: str) -> None:
        """Record a script as skipped without running it."""
        self.findings.add(
            spec.system,
            spec.table,
            FindingStatus.SKIPPED_SCRIPT,
            f"script {script_no}: {reason}",
        )
        for statement_no, statement in enumerate(
            build_statement_rules(spec, self.tables), 1
        ):
            self._note(
                spec, script_no, statement_no, statement, StatementStatus.SKIPPED, None
            )

    @property
    def reached(self) -> list[str]:
        """The sorted names of the tables that have rows to delete."""
        return sorted(
            {table for _, _, table, *_, deleted_rows in self.report if deleted_rows}
        )

    def due(self, table: str) -> DataFrame:
        """Return the rows to delete from a table in ``reached``, with their ``script_no`` and ``statement_no``."""
        return (
            self.tables[table]
            .filter(col(DELETED_BY).isNotNull())
            .select("*", f"{DELETED_BY}.*")
            .drop(DELETED_BY)
        )

    def purge(self, warehouse: Warehouse, names: Mapping[str, str]) -> None:
        """Replace the tables in ``reached`` with their retained rows. Each is written once, before any is swapped.

        :param names: maps each logical name to its warehouse table name.
        """

        def write_table(table: str) -> TableFiles:
            return write_retained_rows(
                warehouse,
                names[table],
                filter_untagged(self.tables[table]),
                [self.due(table)],
            )

        for table, files in zip(
            self.reached, run_in_parallel(warehouse.spark, write_table, self.reached)
        ):
            warehouse.attach(names[table], files)

    def _note(
        self,
        spec: TableSpec,
        script_no: int,
        statement_no: int,
        rule: StatementRule,
        status: str,
        row_count: int | None,
    ) -> None:
        self.report.append(
            (
                spec.system,
                script_no,
                rule.table,
                statement_no,
                str(status),
                rule.statement,
                row_count,
            )
        )


def audit_scripts(warehouse: Warehouse, report_df: DataFrame, as_of: date) -> None:
    """Append the row count of each completed statement in a ``REPORT_SCHEMA`` report to the persistent audit table."""
    rule_name_expr = (
        "format_string('script %d, statement %d', script_no, statement_no) AS rule_name"
    )
    completed_df = report_df.filter(col("status") == str(StatementStatus.DONE))
    counts_df = completed_df.selectExpr(
        "source_system", "table_name", rule_name_expr, "deleted_rows AS row_count"
    )
    append_audit(warehouse, counts_df, as_of)
