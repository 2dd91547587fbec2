"""Purge rules. A rule deletes a row only if its condition is true; a null result retains the row.

Every rule has a ``name``, the ``table`` that it deletes from, and ``apply``, which takes a system's tables
keyed by logical name and returns a ``PurgeResult``. The caller is responsible for writing the retained rows.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, expr, inline, lit, struct

from veilhouse.conventions import SEPARATOR
from veilhouse.errors import RuleError
from veilhouse.frames import union_all
from veilhouse.functions.logic import any_of, is_true
from veilhouse.operators.links import Link
from veilhouse.operators.statements import (
    DELETED_BY,
    DeleteStatement,
    has_subquery,
    plain,
    parse_delete,
    resolve_name,
    split_deleted_rows,
    tag_deleted_rows,
)
from veilhouse.specs import TableSpec

type Tables = Mapping[str, DataFrame]


class PurgeResult(NamedTuple):
    """A table split into the rows that a rule deletes (``hits``) and the rows it retains (``survivors``)."""

    hits: DataFrame
    survivors: DataFrame


@dataclass(frozen=True)
class RowRule:
    """Deletes the rows for which any of the conditions is true."""

    name: str
    table: str
    conditions: tuple[str, ...]

    def is_hit(self) -> Column:
        """Return a non-null boolean column that is true for the rows to delete."""
        return is_true(any_of(map(expr, self.conditions)))

    def apply(self, tables: Tables) -> PurgeResult:
        df = _get_aliased_table(tables, self.table)
        return PurgeResult(
            df.filter(any_of(map(expr, self.conditions))), df.filter(~self.is_hit())
        )


@dataclass(frozen=True)
class ParentRule:
    """Deletes the rows that have a parent for which ``parent_condition`` is true. Orphan rows are retained."""

    name: str
    table: str
    parent_table: str
    join_condition: str
    parent_condition: str

    def apply(self, tables: Tables) -> PurgeResult:
        link = Link(
            self.table, self.parent_table, self.join_condition, self.parent_condition
        )
        return PurgeResult(
            *link.split(
                _get_aliased_table(tables, self.table),
                _get_aliased_table(tables, self.parent_table),
            )
        )


@dataclass(frozen=True)
class ChildlessRule:
    """Deletes the rows for which ``condition`` is true and that no child row references."""

    name: str
    table: str
    child_table: str
    join_condition: str
    condition: str

    def apply(self, tables: Tables) -> PurgeResult:
        candidate_df, retained_df = RowRule(
            self.name, self.table, (self.condition,)
        ).apply(tables)
        link = Link(self.table, self.child_table, self.join_condition)
        referenced_df, unreferenced_df = link.split(
            candidate_df, _get_aliased_table(tables, self.child_table)
        )
        return PurgeResult(unreferenced_df, retained_df.unionByName(referenced_df))


@dataclass(frozen=True)
class StatementRule:
    """A ``DELETE`` statement whose condition may contain subqueries on any of the tables being purged."""

    name: str
    table: str
    alias: str
    condition: str

    @classmethod
    def parse(
        cls, name: str, statement: str, known_tables: Iterable[str] = ()
    ) -> "StatementRule":
        """Parse a ``DELETE`` statement.

        It may contain comments and refer to ``known_tables`` case-insensitively or by their source names.
        """
        if not (delete := parse_delete(statement, known_tables)):
            raise RuleError(f"not a DELETE statement: {statement}")
        return cls(name, *delete)

    @property
    def statement(self) -> str:
        """The rule as SQL text."""
        alias = "" if self.alias == self.table else f" AS {self.alias}"
        return f"DELETE FROM {self.table}{alias} WHERE {self.condition.strip()}"

    def apply(self, tables: Tables) -> PurgeResult:
        _get_aliased_table(tables, self.table)
        return PurgeResult(
            *split_deleted_rows(
                DeleteStatement(self.table, self.alias, self.condition), tables
            )
        )

    def tag(self, tables: Tables, tag: Column) -> DataFrame:
        """Return the full target table with ``tag`` set on the rows this rule deletes, preserving existing tags."""
        _get_aliased_table(tables, self.table)
        return tag_deleted_rows(
            DeleteStatement(self.table, self.alias, self.condition), tables, tag
        )


@dataclass(frozen=True)
class ScriptRule:
    """Statements that run in order. They belong to ``table``, but may delete from any table in the same system."""

    name: str
    table: str
    statements: tuple[StatementRule, ...]

    @property
    def reaches_out(self) -> bool:
        """Whether any statement deletes from a table other than ``table``."""
        return any(statement.table != self.table for statement in self.statements)

    def statements_on(self, tables: Tables) -> list[StatementRule]:
        """Return the statements with their target table names resolved against ``tables``."""
        return [
            replace(statement, table=resolve_name(statement.table, tables))
            for statement in self.statements
        ]

    def apply(self, tables: Tables) -> PurgeResult:
        """Apply the statements in order and return the result for the script's own table."""
        statements = self.statements_on(tables)
        df = _get_aliased_table(tables, self.table)
        retained_tables, deleted_dfs = apply_rules_in_order(tables, statements)
        target_deleted_dfs = [
            deleted_df
            for statement, deleted_df in zip(statements, deleted_dfs)
            if statement.table == self.table
        ]
        return PurgeResult(
            union_all([df.limit(0), *target_deleted_dfs]),
            retained_tables.get(self.table, df),
        )

    def preview(self, tables: Tables) -> DataFrame:
        """Return ``table_name``, ``row_count`` and ``table_rows`` for ``table`` and every other target table."""
        tagged_tables = {
            self.table: _get_aliased_table(tables, self.table).withColumn(
                DELETED_BY, lit(None).cast("int")
            )
        }
        for index, statement in enumerate(self.statements_on(tables)):
            tagged_tables[statement.table] = statement.tag(
                {**tables, **tagged_tables}, lit(index)
            )
        counts = count(DELETED_BY).alias("row_count"), count("*").alias("table_rows")
        return union_all(
            df.agg(lit(table).alias("table_name"), *counts)
            for table, df in tagged_tables.items()
        )


type Rule = RowRule | ParentRule | ChildlessRule | StatementRule | ScriptRule


def split_delete_filter(spec: TableSpec) -> list[str]:
    """Split a spec's delete filter into individual conditions or statements."""
    return list(filter(None, map(plain, (spec.delete_filter or "").split(SEPARATOR))))


def build_statement_rules(
    spec: TableSpec, known_tables: Iterable[str] = ()
) -> list[StatementRule]:
    """Build one statement rule per entry in a spec's delete filter. A bare condition deletes from the spec's table."""
    known_tables = [spec.table, *known_tables]
    deletes = (
        parse_delete(entry, known_tables)
        or DeleteStatement(spec.table, spec.table, entry)
        for entry in split_delete_filter(spec)
    )
    return [
        StatementRule(f"statement {number}", *delete)
        for number, delete in enumerate(deletes, 1)
    ]


def build_retention_rules(spec: TableSpec) -> list[Rule]:
    """Build a table's fully configured rules. Each is the counterpart of a load filter, which must also be set."""
    rules: list[Rule] = []
    if spec.parent_table and spec.join_condition and spec.delete_parent_filter:
        rules.append(
            ParentRule(
                "parent",
                spec.table,
                spec.parent_table,
                spec.join_condition,
                spec.delete_parent_filter,
            )
        )
    if spec.time_filter and spec.delete_time_filter:
        rules.append(RowRule("time", spec.table, (spec.delete_time_filter,)))
    if spec.other_filter and spec.delete_filter:
        entries = split_delete_filter(spec)
        if any(parse_delete(entry) or has_subquery(entry) for entry in entries):
            rules.append(
                ScriptRule("other", spec.table, tuple(build_statement_rules(spec)))
            )
        else:
            rules.append(RowRule("other", spec.table, tuple(entries)))
    return rules


def find_missing_delete_filters(spec: TableSpec) -> list[str]:
    """Return the delete filter fields that are unset although their load filter is set, which lets rows accumulate."""
    filter_pairs = {
        "delete_parent_filter": (spec.parent_table, spec.delete_parent_filter),
        "delete_time_filter": (spec.time_filter, spec.delete_time_filter),
        "delete_filter": (spec.other_filter, split_delete_filter(spec)),
    }
    return [
        field
        for field, (load_filter, delete_filter) in filter_pairs.items()
        if load_filter and not delete_filter
    ]


def apply_rules_in_order(
    tables: Tables, rules: Sequence[Rule]
) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """Apply rules in order, each to the rows retained by the previous rules.

    Returns the retained rows of every table that has a rule, and the rows that each rule deleted.
    """
    current_tables = dict(tables)
    deleted_dfs = []
    for rule in rules:
        deleted_df, current_tables[rule.table] = rule.apply(current_tables)
        deleted_dfs.append(deleted_df)
    return {rule.table: current_tables[rule.table] for rule in rules}, deleted_dfs


def apply_retention(tables: Tables, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Return the retained rows of one table. Other tables are read unpurged, so table order doesn't matter."""
    df = _get_aliased_table(tables, table)
    for rule in _get_table_rules(table, rules):
        df = rule.apply({**tables, table: df}).survivors
    return df


def count_deletes_by_tag(tagged_dfs: Iterable[DataFrame]) -> dict:
    """Count the deleted rows per statement tag, in one pass over each tagged table."""
    tag_dfs = [
        df.select(DELETED_BY).filter(col(DELETED_BY).isNotNull()) for df in tagged_dfs
    ]
    return (
        dict(union_all(tag_dfs).groupBy(DELETED_BY).count().collect())
        if tag_dfs
        else {}
    )


def preview_purge(tables: Tables, table: str, rules: Sequence[Rule]) -> DataFrame:
    """Return ``rule_name``, ``row_count`` and ``table_rows`` for each rule of one table.

    Every rule is evaluated against the unpurged tables, so counts may overlap. All row rules share one scan.
    """
    count_exprs = [count("*").alias("table_rows")]
    count_dfs = []
    for index, rule in enumerate(_get_table_rules(table, rules)):
        if isinstance(rule, RowRule):
            count_exprs.append(count_if(rule.is_hit()).alias(f"hits_{index}"))
        else:
            count_dfs.append(
                rule.apply(tables).hits.agg(count("*").alias(f"hits_{index}"))
            )
    rule_counts = (
        struct(
            lit(rule.name).alias("rule_name"), F.sum(f"hits_{index}").alias("row_count")
        )
        for index, rule in enumerate(rules)
    )
    return (
        union_all([_get_aliased_table(tables, table).agg(*count_exprs), *count_dfs])
        .agg(
            array(*rule_counts).alias("rules"), F.sum("table_rows").alias("table_rows")
        )
        .select(inline("rules"), "table_rows")
    )


def _get_table_rules(table: str, rules: Sequence[Rule]) -> Sequence[Rule]:
    if other_tables := {rule.table for rule in rules} - {table}:
        raise RuleError(
            f"the rules of {table} may not delete from {', '.join(sorted(other_tables))}"
        )
    return rules


def _get_aliased_table(tables: Tables, name: str) -> DataFrame:
    if name not in tables:
        raise RuleError(f"table {name} is not available")
    return tables[name].alias(name)
