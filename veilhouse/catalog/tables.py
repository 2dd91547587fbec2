"""Table-level metadata aggregated from the control catalog's requests and column policies."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_contains,
    array_union,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    exists,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from veilhouse.catalog.control import TABLE_KEY, ControlCatalog
from veilhouse.conventions import CHANGE_TS, DML_FLAG, SYSTEM
from veilhouse.functions.logic import is_true
from veilhouse.sources.schemas import RULE_FIELDS
from veilhouse.specs import ColumnPolicy, TablePolicy, TableSpec


def table_columns(catalog: ControlCatalog) -> DataFrame:
    """Collect each table's policies into a ``columns`` array, sorted by position (nulls last), then by name."""
    policy_struct = struct(
        col("column_pos").isNull().alias("unnumbered"),
        "column_pos",
        col("column_name").alias("name"),
        "mask_class",
        "is_key",
        "not_required",
    )
    return catalog.policies.groupBy(*TABLE_KEY).agg(
        sort_array(collect_list(policy_struct)).alias("columns")
    )


def table_rules(catalog: ControlCatalog) -> DataFrame:
    """Return one row per requested table. Conflicting rules set ``has_conflict`` and make all rule fields null."""
    rule_columns = [
        expr(f"if(has_conflict, NULL, rules.{field}) AS {field}")
        for field in RULE_FIELDS
    ]
    return (
        catalog.requests.groupBy(*TABLE_KEY)
        .agg(
            sort_array(collect_set("use_case")).alias("use_cases"),
            F.min("source_schema").alias("source_schema"),
            sort_array(collect_set("source_table")).alias("source_tables"),
            F.min(struct(*RULE_FIELDS)).alias("rules"),
            _has_conflicting_rules().alias("has_conflict"),
        )
        .select(
            *TABLE_KEY,
            "use_cases",
            "source_schema",
            "source_tables",
            "has_conflict",
            *rule_columns,
        )
    )


def table_specs(catalog: ControlCatalog) -> DataFrame:
    """Join ``table_rules`` with each table's ``columns`` array, which is null for tables without policies."""
    return table_rules(catalog).join(table_columns(catalog), TABLE_KEY, "left")


def load_table_specs(
    catalog: ControlCatalog,
    systems: Iterable[str] | None = None,
    tables: Iterable[str] | None = None,
) -> list[TableSpec]:
    """Load specs for the given systems and tables (all by default). Each spec becomes a separate Spark plan."""
    return _collect_specs(table_specs(catalog), systems, tables, catalog.column_roles)


def load_rule_specs(
    catalog: ControlCatalog, tables: Iterable[str] | None = None
) -> list[TableSpec]:
    """Load specs without column policies, which purges do not need."""
    return _collect_specs(
        table_rules(catalog).withColumn("columns", lit(None)), None, tables, {}
    )


def extraction_columns(catalog: ControlCatalog) -> DataFrame:
    """Return the ``columns`` to read per table and ``load_kind``; null means all columns.

    Delta loads also need the change timestamp and DML flag, even if the catalog does not list them.
    """
    required = F.filter(
        "columns", lambda c: ~c["not_required"] | c["is_key"] | (c["name"] == CHANGE_TS)
    )
    full_columns = when(
        exists("columns", lambda c: c["not_required"]), array_compact(required["name"])
    )
    delta_columns = array_union(full_columns, lit([CHANGE_TS, DML_FLAG]))
    columns_by_kind = create_map(lit("full"), full_columns, lit("delta"), delta_columns)
    return table_columns(catalog).select(
        *TABLE_KEY, explode(columns_by_kind).alias("load_kind", "columns")
    )


def sensitive_tables(catalog: ControlCatalog) -> DataFrame:
    """Return tables that have required, masked business columns, with their count in ``masked_columns``."""
    return (
        catalog.policies.filter(_is_sensitive())
        .groupBy(*TABLE_KEY)
        .agg(count("*").alias("masked_columns"))
    )


def catalog_findings(catalog: ControlCatalog) -> DataFrame:
    """Return one row per requested table and validation ``finding`` that would break a load, purge or grant."""

    def is_missing_counterpart(field: str, required_field: str) -> Column:
        return bool_or(col(field).isNotNull() & col(required_field).isNull())

    parents_df = catalog.requests.select(
        SYSTEM, col("table_name").alias("parent_table"), lit(True).alias("parent")
    )
    request_checks = {
        "conflict": _has_conflicting_rules(),
        "parent_without_delete": is_missing_counterpart(
            "parent_table", "delete_parent_filter"
        ),
        "time_without_delete": is_missing_counterpart(
            "time_filter", "delete_time_filter"
        ),
        "other_without_delete": is_missing_counterpart("other_filter", "delete_filter"),
        "parent_not_requested": is_missing_counterpart("parent_table", "parent"),
    }
    request_flags_df = (
        catalog.requests.join(parents_df.distinct(), [SYSTEM, "parent_table"], "left")
        .groupBy(*TABLE_KEY)
        .agg(*(condition.alias(name) for name, condition in request_checks.items()))
    )
    policy_flags_df = catalog.policies.groupBy(*TABLE_KEY).agg(
        bool_or("is_key").alias("has_key"),
        bool_or(col("treatment") == "rejected").alias("unknown_class"),
        bool_or(_is_sensitive()).alias("is_sensitive"),
    )
    is_listed = is_true(array_contains("anon_tables", col("table_name")))
    return (
        request_flags_df.join(policy_flags_df, TABLE_KEY, "left")
        .join(catalog.systems, SYSTEM, "left")
        .withColumns(
            {
                "no_key": ~is_true(col("has_key")),
                "anon_view_missing": col("is_sensitive") & ~is_listed,
            }
        )
        .unpivot(
            TABLE_KEY,
            [*request_checks, "no_key", "unknown_class", "anon_view_missing"],
            "finding",
            "applies",
        )
        .filter("applies")
        .drop("applies")
    )


def _collect_specs(
    specs_df: DataFrame,
    systems: Iterable[str] | None,
    tables: Iterable[str] | None,
    roles: Mapping[tuple, dict],
) -> list[TableSpec]:
    for column, values in ((SYSTEM, systems), ("table_name", tables)):
        if values is not None:
            specs_df = specs_df.filter(col(column).isin(list(values)))
    return [
        TableSpec(
            table=row.table_name,
            system=row.source_system,
            source_schema=row.source_schema,
            source_tables=tuple(row.source_tables),
            use_cases=tuple(row.use_cases),
            policy=TablePolicy(
                tuple(
                    ColumnPolicy(c.name, c.mask_class, c.is_key, c.not_required)
                    for c in row.columns or ()
                ),
                **roles.get((row.source_system, row.table_name), {}),
            ),
            has_conflict=row.has_conflict,
            **{field: row[field] for field in RULE_FIELDS},
        )
        for row in sorted(
            specs_df.collect(), key=lambda row: (row.source_system, row.table_name)
        )
    ]


def _has_conflicting_rules() -> Column:
    return F.min(struct(*RULE_FIELDS)) != F.max(struct(*RULE_FIELDS))


def _is_sensitive() -> Column:
    """Match required, masked business columns. Names starting with / or _ are excluded as add-on or tooling columns."""
    is_business_column = ~col("column_name").rlike("^[/_]") & (
        col("column_name") != CHANGE_TS
    )
    return (col("treatment") == "masked") & ~col("not_required") & is_business_column
