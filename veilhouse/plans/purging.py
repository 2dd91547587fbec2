"""Step 4: purge expired and out-of-scope rows, or count them in a dry run."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import date
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from veilhouse.conventions import SYSTEM, landing_name
from veilhouse.frames import union_all
from veilhouse.functions.horizons import Horizons
from veilhouse.functions.sql import quoted
from veilhouse.operators.ageing import find_periods_to_purge
from veilhouse.operators.retention import (
    RowRule,
    Rule,
    ScriptRule,
    Tables,
    find_missing_delete_filters,
    preview_purge,
    apply_rules_in_order,
    build_retention_rules,
)
from veilhouse.plans.findings import Findings, FindingStatus
from veilhouse.session import run_in_parallel
from veilhouse.sources.base import SnapshotSource
from veilhouse.sources.periods import date_to_period, collect_periods
from veilhouse.sources.scratch import discarding, create_local_dataframe
from veilhouse.sources.warehouse import TableFiles, Warehouse
from veilhouse.specs import TableSpec

AUDIT_TABLE = "retention_audit"

_PREVIEW_SCHEMA = "source_system string, table_name string, rule_name string, row_count bigint, table_rows bigint"


class Retention:
    """The catalog's retention rules for a set of tables, evaluated as of a given date.

    A table with conflicting requests or rules that cannot be evaluated is reported and left unchanged.

    :param tables: the pre-purge tables, keyed by system and then by logical name.
    """

    def __init__(
        self,
        specs: Sequence[TableSpec],
        tables: Mapping[str, Tables],
        horizons: Horizons,
        findings: Findings,
    ):
        self._tables = tables
        self._horizons = horizons
        self._findings = findings
        self._rules: dict[TableSpec, list[Rule]] = {}
        for spec in specs:
            for field in find_missing_delete_filters(spec):
                findings.add(
                    spec.system,
                    spec.table,
                    FindingStatus.INCOMPLETE,
                    f"a load filter is set, but {field} is not",
                )
            if not findings.conflicts(spec) and (
                rules := build_retention_rules(spec.bound(horizons))
            ):
                self._rules[spec] = rules

    @classmethod
    def of_source(
        cls,
        source: SnapshotSource,
        specs: Sequence[TableSpec],
        horizons: Horizons,
        findings: Findings,
    ) -> "Retention":
        """Create an instance from source snapshots, for tables that are landed unfiltered or not landed yet."""
        tables = {spec.system: {} for spec in specs}
        for system, name in product(
            tables, {name for spec in specs for name in (spec.table, spec.parent_table)}
        ):
            if source.offers(system, name):
                tables[system][name] = source.snapshot(system, name)
        return cls(specs, tables, horizons, findings)

    def purge(self, warehouse: Warehouse) -> dict[str, TableFiles]:
        """Replace the landing tables with their retained rows and return the files of each rewritten table.

        All retained rows are written before any table is swapped, and children are swapped before their
        parents, so a crash never leaves a child without the parent row that would trigger its deletion.
        Scripts with cross-table deletes run last, sequentially.

        For tables partitioned by month, fully expired partitions are dropped without being read, and only
        partially affected partitions are rewritten.
        """
        written_files: dict[tuple[str, str], TableFiles] = {}
        cross_table_systems = {
            spec.system
            for spec, rules in self._rules.items()
            if _has_cross_table_rules(rules)
        }
        for name in {
            landing_name(table, spec.system)
            for spec in self._rules
            for table in self._tables[spec.system]
        }:
            warehouse.finish_switch(name)

        def write_table(spec: TableSpec) -> None:
            tables = self._tables[spec.system]
            name = landing_name(spec.table, spec.system)
            with self._findings.watching_rules(spec), discarding():
                self._findings.check_link(
                    spec, tables[spec.table], tables.get(spec.parent_table)
                )
                if files := _purge_table(
                    warehouse, name, tables, spec.table, self._rules[spec]
                ):
                    written_files[spec.system, spec.table] = files

        run_in_parallel(
            warehouse.spark,
            write_table,
            [spec for spec in self._rules if spec.system not in cross_table_systems],
        )
        for files in run_in_parallel(
            warehouse.spark,
            lambda system: self._purge_together(warehouse, system),
            cross_table_systems,
        ):
            written_files |= files
        for system, table in sorted(
            written_files, key=lambda key: self._ancestor_count(*key), reverse=True
        ):
            warehouse.attach(landing_name(table, system), written_files[system, table])
        return {
            landing_name(table, system): files
            for (system, table), files in written_files.items()
        }

    def preview(self, spark: SparkSession) -> DataFrame:
        """Count the rows each rule would delete, without modifying any table.

        A script's cross-table deletes are listed under the target table, as the rule 'other of <script's table>'.
        """
        return self._count_hits(spark, self._rules)

    def forecast(self, spark: SparkSession, as_of_dates: Sequence[date]) -> DataFrame:
        """Count the current rows that the time rules will have expired by each date, in one scan per table."""
        rules_by_spec = {}
        for spec in self._rules:
            for as_of in as_of_dates:
                rules = build_retention_rules(
                    spec.bound(replace(self._horizons, as_of=as_of))
                )
                if time_rules := [
                    replace(rule, name=as_of.isoformat())
                    for rule in rules
                    if rule.name == "time"
                ]:
                    rules_by_spec.setdefault(spec, []).extend(time_rules)
        return self._count_hits(spark, rules_by_spec).selectExpr(
            SYSTEM,
            "table_name",
            "date(rule_name) AS as_of",
            "row_count AS due_rows",
            "table_rows",
        )

    def audit(self, warehouse: Warehouse) -> None:
        """Append the preview counts to the persistent audit table, stamped with the as-of date."""
        append_audit(
            warehouse,
            self.preview(warehouse.spark).drop("table_rows"),
            self._horizons.as_of,
        )

    def _count_hits(
        self, spark: SparkSession, rules_by_spec: Mapping[TableSpec, Sequence[Rule]]
    ) -> DataFrame:
        """Count matching rows in separate, concurrent jobs per table, each returning one row per rule.

        This isolates failures: a rule that fails on a row excludes only its own table from the result.
        """
        counts = []

        def count_table(spec: TableSpec) -> None:
            tables, rule_counts = self._tables[spec.system], []
            scripts = [
                rule for rule in rules_by_spec[spec] if isinstance(rule, ScriptRule)
            ]
            with self._findings.watching_rules(spec), discarding():
                if non_script_rules := [
                    rule for rule in rules_by_spec[spec] if rule not in scripts
                ]:
                    rule_counts += [
                        (spec.table, *row)
                        for row in preview_purge(
                            tables, spec.table, non_script_rules
                        ).collect()
                    ]
                for script in scripts:
                    for table, *row_counts in script.preview(tables).collect():
                        rule_name = (
                            script.name
                            if table == spec.table
                            else f"{script.name} of {spec.table}"
                        )
                        rule_counts.append((table, rule_name, *row_counts))
                counts.extend([(spec.system, *row) for row in rule_counts])

        run_in_parallel(spark, count_table, rules_by_spec)
        return create_local_dataframe(spark, sorted(counts), _PREVIEW_SCHEMA)

    @discarding()
    def _purge_together(
        self, warehouse: Warehouse, system: str
    ) -> dict[tuple[str, str], TableFiles]:
        """Write the retained rows of a system with cross-table scripts. Each table is written once, at the end."""
        original_tables, current_tables = self._tables[system], dict(
            self._tables[system]
        )
        deletes_by_table: dict[str, list[DataFrame]] = {}
        specs = (spec for spec in self._rules if spec.system == system)
        for spec in sorted(
            specs, key=lambda spec: _has_cross_table_rules(self._rules[spec])
        ):
            rules, statements = list(self._rules[spec]), []
            with self._findings.watching_rules(spec):
                self._findings.check_link(
                    spec,
                    original_tables[spec.table],
                    original_tables.get(spec.parent_table),
                )
                if _has_cross_table_rules(rules):
                    statements = rules.pop().statements_on(current_tables)
                after_rules, rule_deletes = apply_rules_in_order(
                    {**original_tables, spec.table: current_tables[spec.table]}, rules
                )
                after_script, script_deletes = apply_rules_in_order(
                    current_tables | after_rules, statements
                )
                # count() evaluates every row, so a rule that fails on a value raises before it takes effect.
                deletes = [
                    (rule.table, df)
                    for rule, df in zip(
                        rules + statements, rule_deletes + script_deletes
                    )
                    if df.count()
                ]
                current_tables |= after_rules | after_script
                for table, df in deletes:
                    deletes_by_table.setdefault(table, []).append(df)
        streamed_tables = [
            table
            for table in current_tables
            if warehouse.is_streamed(landing_name(table, system))
        ]
        to_rewrite = {
            table: []
            for table in streamed_tables
            if current_tables[table] is not original_tables[table]
        } | deletes_by_table
        return {
            (system, table): write_retained_rows(
                warehouse,
                landing_name(table, system),
                current_tables[table],
                deleted_dfs,
            )
            for table, deleted_dfs in to_rewrite.items()
        }

    def _ancestor_count(self, system: str, table: str) -> int:
        parent_by_table = {
            spec.table: spec.parent_table
            for spec in self._rules
            if spec.system == system
        }
        ancestors = set()
        table = parent_by_table.get(table)
        while table and table not in ancestors:
            ancestors.add(table)
            table = parent_by_table.get(table)
        return len(ancestors)


def append_audit(warehouse: Warehouse, counts_df: DataFrame, as_of: date) -> None:
    """Append a ``row_count`` per system, table and rule to the audit table."""
    warehouse.append(
        AUDIT_TABLE, counts_df.select(lit(as_of).alias("as_of"), "*").coalesce(1)
    )


def purge_stored_tables(
    warehouse: Warehouse, names: Mapping[str, str], rules: Sequence[Rule]
) -> list[DataFrame]:
    """Apply rules in order to warehouse tables and return the rows deleted by each rule.

    Each table is rewritten once regardless of its number of rules, and none is swapped until all are written.

    :param names: maps each logical name used by the rules to its warehouse table name.
    """
    for name in names.values():
        warehouse.finish_switch(name)
    retained_tables, deleted_dfs = apply_rules_in_order(
        {table: warehouse.table(name) for table, name in names.items()}, rules
    )

    def write_table(table: str) -> TableFiles:
        table_deletes = [
            (rule, df) for rule, df in zip(rules, deleted_dfs) if rule.table == table
        ]
        needs_repartition = not all(
            isinstance(rule, RowRule) for rule, _ in table_deletes
        )
        return write_retained_rows(
            warehouse,
            names[table],
            retained_tables[table],
            [df for _, df in table_deletes],
            needs_repartition,
        )

    for table, files in zip(
        retained_tables, run_in_parallel(warehouse.spark, write_table, retained_tables)
    ):
        warehouse.attach(names[table], files)
    return deleted_dfs


def write_retained_rows(
    warehouse: Warehouse,
    name: str,
    retained_df: DataFrame,
    deleted_dfs: Sequence[DataFrame],
    needs_repartition: bool = True,
) -> TableFiles:
    """Write retained rows in the table's layout. For a partitioned table, write only the months with deletes.

    :param needs_repartition: whether a join may have shuffled the rows out of their bucket partitioning.
    """
    period_column = _get_period_column(warehouse, name)
    return _write_with_table_layout(
        warehouse,
        name,
        retained_df,
        needs_repartition,
        (
            _collect_affected_periods(deleted_dfs, period_column)
            if period_column
            else None
        ),
    )


def _purge_table(
    warehouse: Warehouse, name: str, tables: Tables, table: str, rules: Sequence[Rule]
) -> TableFiles | None:
    """Apply a table's own rules and write the retained rows. Return None if there is nothing to delete."""
    conditions = (
        condition
        for rule in rules
        if isinstance(rule, RowRule)
        for condition in rule.conditions
    )
    combined_rule = RowRule("any", table, tuple(conditions))
    join_indices = [i for i, rule in enumerate(rules) if not isinstance(rule, RowRule)]
    if period_column := _get_period_column(warehouse, name):
        # Fail fast on conditions that Spark rejects, even if no partition needs to be read.
        combined_rule.apply(tables)
        stored_periods = warehouse.periods(name)
        expired_periods, boundary_periods = find_periods_to_purge(
            warehouse.spark,
            table,
            period_column,
            stored_periods,
            combined_rule.conditions,
        )
        df = warehouse.table(
            name,
            (
                stored_periods.keys() - expired_periods
                if join_indices
                else boundary_periods
            ),
        )
        retained_tables, deleted_dfs = apply_rules_in_order(
            {**tables, table: df}, rules
        )
        affected_periods = expired_periods | _collect_affected_periods(
            deleted_dfs, period_column
        )
        return (
            _write_with_table_layout(
                warehouse,
                name,
                retained_tables[table],
                bool(join_indices),
                affected_periods,
            )
            if affected_periods
            else None
        )

    retained_tables, deleted_dfs = apply_rules_in_order(tables, rules)
    # A streamed table also stores older row versions, which may need purging even if no current row does.
    if not warehouse.is_streamed(name):
        if combined_rule.apply(tables).hits.isEmpty() and all(
            deleted_dfs[i].isEmpty() for i in join_indices
        ):
            return None
    return _write_with_table_layout(
        warehouse, name, retained_tables[table], bool(join_indices), None
    )


def _has_cross_table_rules(rules: Sequence[Rule]) -> bool:
    return any(isinstance(rule, ScriptRule) and rule.reaches_out for rule in rules)


def _get_period_column(warehouse: Warehouse, name: str) -> str | None:
    return None if warehouse.is_streamed(name) else warehouse.layout_of(name)[1]


def _collect_affected_periods(dfs: Sequence[DataFrame], period_column: str) -> set[int]:
    return collect_periods(
        union_all(df.select(quoted(period_column)) for df in dfs), period_column
    )


def _write_with_table_layout(
    warehouse: Warehouse,
    name: str,
    retained_df: DataFrame,
    needs_repartition: bool,
    periods: Collection[int] | None,
) -> TableFiles:
    buckets, period_column = warehouse.layout_of(name)
    df = (
        retained_df
        if periods is None
        else retained_df.filter(date_to_period(period_column).isin(list(periods)))
    )
    return warehouse.write(
        buckets.arrange(df) if buckets and needs_repartition else df,
        buckets,
        period_column,
        periods,
    )
