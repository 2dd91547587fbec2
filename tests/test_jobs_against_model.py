"""Tests that catalog-driven jobs match a DuckDB reference model that applies the same rules table by table."""

from datetime import date
from itertools import groupby

import pytest

from tests.model import (
    DOCUMENT_TABLES,
    ROW_KEYS,
    ReferenceModel,
    build_model_with_document_views,
)
from tests.support import assert_rows_equal, assert_matches_duckdb, to_multiset
from veilhouse.sources.schemas import DATA_TABLES


def landing_table(system: str, table: str) -> str:
    return f"{table.replace('bot_list', 'BOTLIST')}_{system}"


def land_all_tables(model: ReferenceModel) -> ReferenceModel:
    systems_sql = " UNION ".join(
        f"SELECT source_system FROM {table}"
        for table in (*DOCUMENT_TABLES, "table_requests")
    )
    for (system,) in model.db.sql(systems_sql).fetchall():
        for table in DATA_TABLES:
            model.land_unfiltered(system, table)
    return model


def expected_preview(model: ReferenceModel) -> list[tuple]:
    counts = []
    for system, table in land_all_tables(model).landed:
        rules, flagged = (
            model.hits(system, table) if table in DOCUMENT_TABLES else ([], None)
        )
        counts += [
            (
                system,
                table,
                r,
                model.count(f"{flagged} WHERE hit_{r}"),
                model.count(flagged),
            )
            for r in rules
        ]
    return counts


@pytest.mark.job("retention_preview")
def test_retention_preview(data_dir, result):
    assert_rows_equal(result, expected_preview(ReferenceModel(data_dir)))


@pytest.mark.job("retention_audit")
def test_retention_audit(data_dir, result):
    dates = (date(2025, 6, 30), date(2026, 3, 31))
    expected = [
        (as_of, *row[:-1])
        for as_of in dates
        for row in expected_preview(ReferenceModel(data_dir, as_of))
    ]
    assert_rows_equal(result, expected)


@pytest.mark.job("retention_purge")
def test_retention_purge(data_dir, result):
    model = land_all_tables(ReferenceModel(data_dir))
    model.purge()
    key_columns = {
        "doc_headers": "client, doc_id, NULL",
        "doc_lines": "client_no, doc_id, line_no",
    }
    expected = [
        row
        for (_, table), relation in model.landed.items()
        if table in key_columns
        for row in model.db.sql(
            f"SELECT '{table}', source_system, {key_columns[table]} FROM {relation}"
        ).fetchall()
    ]
    assert_rows_equal(result, expected)


@pytest.mark.job("purge_with_source_statements")
def test_statements_delete_each_row_once(data_dir, result):
    model = land_all_tables(ReferenceModel(data_dir))
    assert max(result["statement_no"].to_pylist()) > 1
    expected = []
    for (system, table), spec in sorted(model.specs.items()):
        if (
            table in DOCUMENT_TABLES
            and model.has(system, "has_filter")
            and spec["other_filter"]
            and spec["delete_filter"]
        ):
            counts = model.delete(system, table, spec["delete_filter"])
            expected += [
                (system, table, stmt_no, count is not None, count)
                for stmt_no, count in enumerate(counts, 1)
            ]
    actual = to_multiset(result.drop_columns("statement")).elements()
    assert_rows_equal(
        [
            (*statement_key, status == "done", count)
            for *statement_key, status, count in actual
        ],
        expected,
    )
    assert not all(is_done for *_, is_done, _ in expected)


@pytest.mark.job("redacted_views_catalog")
def test_redacted_views_catalog(data_dir, result):
    model = build_model_with_document_views(data_dir)
    expected = model.fill_profile(
        [name for name in model.views if name.endswith("_PERF")]
    )
    assert_rows_equal(result, expected)


@pytest.mark.job("anonymized_views_catalog")
def test_anonymized_views_catalog(data_dir, result):
    model = build_model_with_document_views(data_dir)
    expected = model.value_profile(
        [name for name in model.views if name.endswith("_ANON")]
    )
    assert_rows_equal(result, expected)


@pytest.mark.job("catalog_key_quality")
def test_catalog_key_quality(data_dir, result):
    model = ReferenceModel(data_dir)
    expected = []
    for (system, table), spec in model.specs.items():
        snapshot = model.snapshot(system, table)
        if table != "bot_list" and model.count(snapshot):
            keys = [
                key
                for key in spec["key_columns"].split(",")
                if key in model.columns(snapshot)
            ]
            has_null = " OR ".join(["false", *(f"{key} IS NULL" for key in keys)])
            group_sql = f"SELECT 1 FROM (SELECT DISTINCT * FROM {snapshot}) GROUP BY {', '.join(['source_system', *keys])}"
            counts = [
                model.count(f"({group_sql} HAVING {cond})")
                for cond in ("true", "count(*) > 1", has_null)
            ]
            expected.append(
                (system, table, ",".join(keys), model.count(snapshot), *counts)
            )
    assert_rows_equal(result, expected)


@pytest.mark.job("retention_forecast")
def test_retention_forecast_matches_preview_for_same_month(data_dir, result):
    forecast = [
        (*row[:2], *row[3:])
        for row in to_multiset(result).elements()
        if row[2] == date(2026, 3, 1)
    ]
    preview = expected_preview(ReferenceModel(data_dir, date(2026, 3, 31)))
    assert_rows_equal(
        forecast, [(*row[:2], *row[3:]) for row in preview if row[2] == "time"]
    )


def build_model_after_two_merges(data_dir: str) -> ReferenceModel:
    model = ReferenceModel(data_dir)
    model.land_documents()
    model.merge_feeds("2025-05-01")
    model.merge_feeds("2025-07-01")
    return model


@pytest.mark.job("delta_load_catalog")
def test_delta_load_catalog(data_dir, result):
    model = build_model_after_two_merges(data_dir)
    aliases = {"doc_headers": "", "doc_lines": ", client_no AS client"}
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT *, '{table}' AS table_name{aliases[table]} FROM {relation}"
        for (_, table), relation in model.landed.items()
    )
    assert_matches_duckdb(
        result, model.db, f"SELECT {', '.join(result.column_names)} FROM ({union_sql})"
    )


@pytest.mark.job("retention_escapes")
def test_retention_escapes(data_dir, result):
    assert result.num_rows > 0
    assert_rows_equal(result, build_model_after_two_merges(data_dir).escapes())


@pytest.mark.job("purge_by_scripts")
def test_script_delete_counts_match_duckdb(data_dir, result):
    model = ReferenceModel(data_dir)
    db = model.db
    statements = sorted(to_multiset(result), key=lambda row: (row[0], row[1], row[3]))
    unsuccessful = [
        (40, 1, "cancelled"),
        (40, 2, "failed"),
        (100, 1, "failed"),
        (100, 2, "cancelled"),
    ]
    assert_rows_equal(
        [
            (row[1], *row[3:5])
            for row in statements
            if row[4] not in ("done", "skipped")
        ],
        unsuccessful,
    )
    assert all(
        (row[4] == "skipped") != model.has(row[0], "has_filter") for row in statements
    )
    for system, system_statements in groupby(statements, key=lambda row: row[0]):
        db.execute(f"CREATE SCHEMA {system}; USE {system}")
        for table in DOCUMENT_TABLES:
            db.execute(
                f"CREATE TABLE {table} AS FROM main.{table} WHERE source_system = '{system}'"
            )
        for *_, statement, deleted_count in system_statements:
            statement = statement.replace("array(", "list_value(").replace("`", '"')
            assert (
                deleted_count is None
                or db.execute(statement).fetchone()[0] == deleted_count
            ), statement


@pytest.mark.job("script_purge_audit")
@pytest.mark.job("purge_by_scripts")
def test_audit_lists_rows_deleted_by_each_statement(data_dir, job_results):
    statements, audit = (
        job_results[name].result()
        for name in ("purge_by_scripts", "script_purge_audit")
    )
    db, expected = ReferenceModel(data_dir).db, []
    for system, script_no, table, stmt_no, status, statement, _ in sorted(
        to_multiset(statements), key=lambda row: row[1:4:2]
    ):
        db.execute(f"CREATE SCHEMA IF NOT EXISTS {system}; USE {system}")
        for name in DOCUMENT_TABLES:
            db.execute(
                f"CREATE TABLE IF NOT EXISTS {name} AS FROM main.{name} WHERE source_system = '{system}'"
            )
        if status == "done":
            statement = statement.replace("array(", "list_value(").replace("`", '"')
            select_sql = statement.replace("DELETE", f"SELECT {ROW_KEYS[table]}", 1)
            expected += [
                (script_no, stmt_no, table, system, *key)
                for key in db.sql(select_sql).fetchall()
            ]
            db.execute(statement)
    assert_rows_equal(audit, expected)
