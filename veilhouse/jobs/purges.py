"""Retention jobs. Each purge overwrites tables in its own warehouse and never modifies the source files."""

from collections.abc import Container, Iterable, Sequence
from dataclasses import replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from veilhouse.catalog.control import ControlCatalog
from veilhouse.catalog.tables import load_rule_specs
from veilhouse.conventions import (
    ACCOUNTS,
    BOT_LIST,
    CHANGE_TS,
    SYSTEM,
    USER_ORG,
    landing_name,
)
from veilhouse.frames import with_join_hint, order_keys_for_sort, union_all
from veilhouse.functions.horizons import Horizons
from veilhouse.functions.sql import extract_words
from veilhouse.jobs.deltas import land_and_merge
from veilhouse.jobs.purchasing import (
    DOCUMENT_TABLES,
    HEADERS,
    HISTORY,
    HORIZONS,
    LINE_HEADER_JOIN_CONDITION,
    LINES,
    ROW_KEY_SCHEMA,
    SNAPSHOT_TS,
    row_key_exprs,
)
from veilhouse.operators.chains import Chain, successors_of
from veilhouse.operators.changes import upsert
from veilhouse.operators.extract import load_full
from veilhouse.operators.retention import (
    ChildlessRule,
    ParentRule,
    RowRule,
    build_retention_rules,
)
from veilhouse.operators.skew import join_lookup
from veilhouse.plans.findings import Findings
from veilhouse.plans.loading import InPlaceLanding
from veilhouse.plans.purging import AUDIT_TABLE, Retention, purge_stored_tables
from veilhouse.plans.scripts import REPORT_SCHEMA, ScriptRun, audit_scripts
from veilhouse.session import run_in_parallel
from veilhouse.sources.folder import FolderSource
from veilhouse.sources.landed import LandedTables
from veilhouse.sources.schemas import DOCUMENT_KEY
from veilhouse.sources.scratch import create_local_dataframe, materialize
from veilhouse.sources.warehouse import TableFiles, Warehouse
from veilhouse.specs import TableSpec

_OWN_NAMES = {table: table for table in DOCUMENT_TABLES}

_line_spec_with_join = partial(
    TableSpec,
    LINES,
    parent_table=HEADERS,
    parent_filter="doc_headers.doc_type = 'RET'",
    delete_parent_filter="doc_headers.doc_type = 'TEST' AND doc_headers.status = 'CANCELLED'",
)
_header_spec_with_join = partial(
    TableSpec,
    HEADERS,
    parent_table=BOT_LIST,
    delete_parent_filter="startswith(bot_list.bot_user_id, 'RPA')",
)

# Table specs whose parent join is not a simple equi-join, keyed by rule name.
IRREGULAR_LINKS = {
    "block": _line_spec_with_join(
        join_condition="doc_lines.doc_id BETWEEN doc_headers.doc_id AND doc_headers.doc_id + 9"
    ),
    "span": _line_spec_with_join(
        join_condition="doc_lines.doc_id BETWEEN doc_headers.ref_doc_id AND doc_headers.doc_id"
    ),
    "text": _header_spec_with_join(
        join_condition="contains(doc_headers.ext_ref, bot_list.bot_user_id)"
    ),
    "alternatives": _header_spec_with_join(
        join_condition=" OR ".join(
            f"doc_headers.{column} = {bot_id_expr}"
            for column in ("created_by", "changed_by", "approved_by")
            for bot_id_expr in (
                "bot_list.bot_user_id",
                "lower(bot_list.bot_user_id)",
                "bot_list.bot_user_id || ' '",
            )
        )
    ),
}

# (table, delete filter) pairs that enforce referential integrity.
INTEGRITY_FILTERS = (
    (
        LINES,
        "(client_no,doc_id) IN (SELECT client,doc_id FROM doc_headers WHERE doc_type='TEST')",
    ),
    (
        HEADERS,
        "DELETE FROM doc_headers WHERE client||created_by NOT IN (SELECT client||user_id FROM user_accounts)",
    ),
    (
        HEADERS,
        "DELETE FROM doc_headers /* a /* nested */ comment */ "
        "WHERE NOT (ref_doc_id IN (SELECT doc_id FROM doc_headers))",
    ),
    (
        LINES,
        "DELETE FROM doc_lines WHERE (client_no,doc_id,shipper_no) NOT IN "
        "(SELECT client,doc_id,vendor_no FROM doc_headers)",
    ),
    (
        LINES,
        "DELETE FROM doc_lines WHERE (client_no,requested_by) IN "
        "(SELECT client,user_id FROM user_accounts NATURAL JOIN user_org WHERE user_type='B')",
    ),
)

type Script = tuple[int, TableSpec]


def retention_purge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Purge each system's headers and lines using the catalog's rules and return the remaining row keys."""
    source, warehouse = FolderSource(spark, data_dir), warehouse or Warehouse.scratch(
        spark
    )
    landing = InPlaceLanding(source, warehouse)
    landed = {
        landing.land(table, system): table
        for table in DOCUMENT_TABLES
        for system in source.systems_in(table)
    }
    Retention.of_source(source, _load_purge_specs(source), HORIZONS, Findings()).purge(
        warehouse
    )
    retained_dfs = (
        _select_row_keys(warehouse.table(name), table) for name, table in landed.items()
    )
    return union_all(
        [_select_row_keys(source.table(LINES), LINES).limit(0), *retained_dfs]
    )


def retention_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the catalog's retention rules and count the rows each would delete."""
    source = FolderSource(spark, data_dir)
    return Retention.of_source(
        source, _load_purge_specs(source), HORIZONS, Findings()
    ).preview(spark)


def retention_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append the rows due for deletion on two audit dates to the audit table and return that table."""
    source = FolderSource(spark, data_dir)
    warehouse = warehouse or Warehouse.scratch(spark)
    specs = _load_purge_specs(source)
    for as_of in (date(2025, 6, 30), date(2026, 3, 31)):
        Retention.of_source(source, specs, Horizons(as_of), Findings()).audit(warehouse)
    return warehouse.table(AUDIT_TABLE)


def retention_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that expire under the catalog's time-based rules by the start of each of the next 12 months."""
    source = FolderSource(spark, data_dir)
    forecast_dates = [
        HORIZONS.start_date(-months_ahead) for months_ahead in range(1, 13)
    ]
    return Retention.of_source(
        source, _load_purge_specs(source), HORIZONS, Findings()
    ).forecast(spark, forecast_dates)


def purge_by_parent(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Delete the lines of expired or cancelled documents and return the remaining lines."""
    warehouse = _init_document_warehouse(FolderSource(spark, data_dir), warehouse)
    purge_condition = HORIZONS.bind(
        "doc_headers.doc_date < :start_date_25 OR doc_headers.status = 'CANCELLED'"
    )
    purge_stored_tables(
        warehouse,
        _OWN_NAMES,
        [
            ParentRule(
                "parent", LINES, HEADERS, LINE_HEADER_JOIN_CONDITION, purge_condition
            )
        ],
    )
    return warehouse.table(LINES)


def load_and_purge_by_any_link(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load and purge using range, substring and OR parent joins, and flag which loaded rows were purged.

    Each ``IRREGULAR_LINKS`` entry uses one landing table for all systems, named after the rule instead of a system.
    """
    source, warehouse, findings = (
        FolderSource(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
        Findings(),
    )

    def load_and_purge(rule_name: str) -> DataFrame:
        spec = replace(IRREGULAR_LINKS[rule_name], system=rule_name)
        name = landing_name(spec.table, rule_name)
        parent_df = source.table(spec.parent_table)
        loaded_df = warehouse.replace(
            name, load_full(source.table(spec.table), spec, SNAPSHOT_TS, parent_df)
        )
        tables = {rule_name: {spec.table: loaded_df, spec.parent_table: parent_df}}
        Retention([spec], tables, HORIZONS, findings).purge(warehouse)
        before_df, after_df = (
            _select_row_keys(df, spec.table).drop("table_name")
            for df in (loaded_df, warehouse.table(name))
        )
        flagged_df = after_df.withColumn("purged", lit(False)).union(
            before_df.exceptAll(after_df).withColumn("purged", lit(True))
        )
        return flagged_df.select(lit(rule_name).alias("rule_name"), "*")

    return union_all(run_in_parallel(spark, load_and_purge, IRREGULAR_LINKS))


def purge_in_sequence(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Apply four order-dependent rules to headers and lines, and return each deleted row's key and rule number."""
    rules = [
        RowRule("deleted lines", LINES, ("deletion_flag = 'X'",)),
        ParentRule(
            "cancelled lines",
            LINES,
            HEADERS,
            LINE_HEADER_JOIN_CONDITION,
            "doc_headers.status = 'CANCELLED'",
        ),
        ChildlessRule(
            "emptied headers",
            HEADERS,
            LINES,
            LINE_HEADER_JOIN_CONDITION,
            "status IN ('CLOSED', 'CANCELLED')",
        ),
        RowRule("void lines", LINES, ("quantity <= 0",)),
    ]
    deleted_dfs = purge_stored_tables(
        _init_document_warehouse(FolderSource(spark, data_dir), warehouse),
        _OWN_NAMES,
        rules,
    )
    return union_all(
        _select_row_keys(df, rule.table).select(lit(rule_no).alias("rule_no"), "*")
        for rule_no, (rule, df) in enumerate(zip(rules, deleted_dfs), 1)
    )


def purge_with_source_statements(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run each delete filter as a sequence of DELETE statements and report each statement's status and row count."""
    source = FolderSource(spark, data_dir)
    specs = [
        spec
        for spec in _load_purge_specs(source)
        if spec.other_filter and spec.delete_filter
    ]
    runs = _run_purge_scripts(
        source, list(enumerate(specs)), purge_in=warehouse or Warehouse.scratch(spark)
    )
    return _build_purge_report(spark, runs).drop("script_no")


def purge_by_scripts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run each system's custom DELETE scripts in order and report each statement's status and row count.

    Each script is atomic. Scripts are skipped for systems that have purging disabled.
    """
    return _build_purge_report(
        spark,
        _run_stored_purge_scripts(
            FolderSource(spark, data_dir), warehouse or Warehouse.scratch(spark)
        ),
    )


def script_purge_audit(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Report which script statement would delete each row and append the statement counts to the audit table."""
    runs = _run_stored_purge_scripts(FolderSource(spark, data_dir), purge_in=None)
    audit_scripts(
        warehouse or Warehouse.scratch(spark),
        _build_purge_report(spark, runs),
        HORIZONS.as_of,
    )
    return _get_rows_to_purge(spark, runs)


def purge_by_any_sql(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Purge using subquery filters involving tuples, nulls and joins, and report which filter deleted each row."""
    source = FolderSource(spark, data_dir)
    scripts = [
        (filter_no, TableSpec(table, system, delete_filter=filter_sql))
        for system in {
            system for table in DOCUMENT_TABLES for system in source.systems_in(table)
        }
        for filter_no, (table, filter_sql) in enumerate(INTEGRITY_FILTERS, 1)
    ]
    runs = _run_purge_scripts(
        source,
        scripts,
        warehouse or Warehouse.scratch(spark),
        (*DOCUMENT_TABLES, ACCOUNTS, USER_ORG),
    )
    return _get_rows_to_purge(spark, runs).selectExpr(
        "int(script_no) AS filter_no", "* EXCEPT (script_no, statement_no)"
    )


def retention_escapes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load, merge and purge the documents, then find retained lines whose source header is due for deletion.

    The parent rule only evaluates landed headers, so it misses lines whose header was never loaded or is stale.
    """
    source, warehouse, findings = (
        FolderSource(spark, data_dir),
        warehouse or Warehouse.scratch(spark),
        Findings(),
    )
    catalog = ControlCatalog.read(source)
    specs = [
        s
        for s in land_and_merge(source, catalog, warehouse)
        if catalog.system_specs[s.system].has_filter
    ]
    landed = LandedTables(warehouse)
    landed_headers = {
        spec.system: landed.snapshot(spec.system, HEADERS)
        for spec in specs
        if spec.table == HEADERS
    }
    Retention.of_source(landed, specs, HORIZONS, findings).purge(warehouse)

    skipped_systems = {
        finding.system
        for finding in findings
        if finding.subject == LINES and finding.is_skip
    }
    rules = {
        spec.system: rule
        for spec in specs
        for rule in build_retention_rules(spec.bound(HORIZONS))
        if (spec.table, spec.parent_table, rule.name) == (LINES, HEADERS, "parent")
        and spec.system not in skipped_systems
    }
    referenced_names = extract_words(
        " ".join(
            f"{rule.join_condition} {rule.parent_condition}" for rule in rules.values()
        )
    )
    snapshot_df = source.table(HEADERS)
    snapshot_df = snapshot_df.select(
        *(
            name
            for name in snapshot_df.columns
            if name in {*DOCUMENT_KEY, CHANGE_TS, *referenced_names}
        )
    )
    current_headers_df = materialize(
        upsert(snapshot_df, source.table(HISTORY), DOCUMENT_KEY)
    )

    def find_missed_lines(system: str) -> DataFrame:
        tables = {
            LINES: landed.snapshot(system, LINES),
            HEADERS: current_headers_df.filter(col(SYSTEM) == system),
        }
        missed_df = (
            _select_row_keys(rules[system].apply(tables).hits, LINES)
            .drop("table_name")
            .distinct()
        )
        landed_keys_df = landed_headers[system].select(
            "client", "doc_id", lit("header_stale").alias("reason")
        )
        return join_lookup(missed_df, landed_keys_df, ["client", "doc_id"]).fillna(
            {"reason": "header_not_landed"}
        )

    empty_df = create_local_dataframe(
        spark, [], f"{ROW_KEY_SCHEMA}, reason string"
    ).drop("table_name")
    return union_all([empty_df, *run_in_parallel(spark, find_missed_lines, rules)])


def cascade_purge(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Purge expired and test documents and their descendants, and return each key with its root and distance."""
    warehouse = warehouse or Warehouse.scratch(spark)
    headers_df = FolderSource(spark, data_dir).table(HEADERS)
    chain = Chain(scope=[SYSTEM, "client"], id="doc_id", link="ref_doc_id")
    purged_df = successors_of(
        headers_df,
        chain,
        HORIZONS.condition("doc_date < :start_date_31 OR doc_type = 'TEST'"),
    )
    retained_df = headers_df.join(
        with_join_hint(purged_df, headers_df),
        order_keys_for_sort(chain.key),
        "left_anti",
    )
    warehouse.replace(HEADERS, retained_df.select(*headers_df.columns))
    return purged_df.select(*DOCUMENT_KEY, "distance", col("root").alias("root_doc_id"))


def _run_stored_purge_scripts(
    source: FolderSource, purge_in: Warehouse | None
) -> list[ScriptRun]:
    system_specs = ControlCatalog.read(source).system_specs
    scripts = [
        (
            row.script_no,
            TableSpec(
                row.table_name, row.source_system, delete_filter=row.delete_filter
            ),
        )
        for row in source.table("purge_scripts").collect()
    ]
    exempt_systems = {
        spec.system for _, spec in scripts if not system_specs[spec.system].has_filter
    }
    return _run_purge_scripts(source, scripts, purge_in, spared=exempt_systems)


def _run_purge_scripts(
    source: FolderSource,
    scripts: Sequence[Script],
    purge_in: Warehouse | None,
    tables: Sequence[str] = DOCUMENT_TABLES,
    spared: Container[str] = (),
) -> list[ScriptRun]:
    """Evaluate each system's delete filters in script order. If ``purge_in`` is set, land and purge tables there."""
    systems = sorted({spec.system for _, spec in scripts})
    landing = purge_in and InPlaceLanding(source, purge_in)
    landing_names = {
        system: {table: landing.land(table, system) for table in tables}
        for system in systems
        if landing
    }

    def read_table(system: str, table: str) -> DataFrame:
        return (
            purge_in.table(landing_names[system][table])
            if purge_in
            else source.snapshot(system, table)
        )

    def run_system(system: str) -> ScriptRun:
        run = ScriptRun(
            {table: read_table(system, table) for table in tables}, Findings()
        )
        for script_no, spec in sorted(
            script for script in scripts if script[1].system == system
        ):
            if system in spared:
                run.skip(script_no, spec, "its system allows no purges")
            else:
                run.run(script_no, spec.bound(HORIZONS))
        if purge_in:
            run.purge(purge_in, landing_names[system])
        return run

    return run_in_parallel(source.spark, run_system, systems)


def _build_purge_report(spark: SparkSession, runs: Iterable[ScriptRun]) -> DataFrame:
    return create_local_dataframe(
        spark, (row for run in runs for row in run.report), REPORT_SCHEMA
    )


def _get_rows_to_purge(spark: SparkSession, runs: Iterable[ScriptRun]) -> DataFrame:
    table_matches = ((table, run.due(table)) for run in runs for table in run.reached)
    key_dfs = (
        df.selectExpr("script_no", "statement_no", *row_key_exprs(table))
        for table, df in table_matches
    )
    return union_all(
        [
            create_local_dataframe(
                spark, [], f"script_no bigint, statement_no int, {ROW_KEY_SCHEMA}"
            ),
            *key_dfs,
        ]
    )


def _init_document_warehouse(
    source: FolderSource, warehouse: Warehouse | None
) -> Warehouse:
    """Return a warehouse whose header and line tables initially point to the source files."""
    warehouse = warehouse or Warehouse.scratch(source.spark)
    for table in DOCUMENT_TABLES:
        warehouse.attach(table, TableFiles(source.path(table), source.schema(table)))
    return warehouse


def _load_purge_specs(source: FolderSource) -> list[TableSpec]:
    catalog = ControlCatalog.read(source)
    system_specs = catalog.system_specs
    return [
        spec
        for spec in load_rule_specs(catalog, DOCUMENT_TABLES)
        if system_specs[spec.system].has_filter
    ]


def _select_row_keys(df: DataFrame, table: str) -> DataFrame:
    return df.selectExpr(*row_key_exprs(table))
