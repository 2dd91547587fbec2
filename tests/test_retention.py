"""Tests for retention rules, purge previews and purges of stored tables."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.support import NO_BROADCAST, assert_rows_equal, get_query_plan
from veilhouse import Horizons, TableSpec
from veilhouse.errors import RuleError
from veilhouse.operators.retention import (
    ChildlessRule,
    RowRule,
    StatementRule,
    apply_retention,
    find_missing_delete_filters,
    preview_purge,
    apply_rules_in_order,
    build_retention_rules,
)
from veilhouse.operators.subqueries import SubqueryEvaluator
from veilhouse.plans.findings import Findings, FindingStatus
from veilhouse.plans.purging import Retention
from veilhouse.plans.scripts import REPORT_SCHEMA, ScriptRun, audit_scripts
from veilhouse.session import run_in_parallel, temporary_settings

HORIZONS = Horizons(date(2025, 6, 30))
JOIN_CONDITION = "child.of = parent.id"
CHILD_SPEC = TableSpec(
    "child",
    "S",
    parent_table="parent",
    join_condition=JOIN_CONDITION,
    delete_parent_filter="parent.status = 'F'",
    time_filter="child.year >= 2000",
    delete_time_filter="child.year < 2000",
    other_filter="child.flag <> 'R'",
    delete_filter="child.flag = 'R' _query_ \n _query_ child.flag = 'Z'",
)
PARENT_SPEC = TableSpec(
    "parent", "S", other_filter="status <> 'F'", delete_filter="parent.status = 'F'"
)


@pytest.fixture
def tables(table):
    return {
        "parent": table(
            "id int, status string", (1, "F"), (2, "O"), (3, None), (4, "O")
        ),
        "child": table(
            "id int, of int, year int, flag string",
            *[
                (1, 1, 2001, "A"),
                (2, 2, 1999, "A"),
                (3, 4, 2001, "R"),
                (4, 1, 1999, "R"),
            ],
            *[
                (5, 3, None, None),
                (6, 99, 2001, "A"),
                (7, 2, 2000, "A"),
                (7, 2, 2000, "A"),
            ],
        ),
    }


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_retention_keeps_orphans_and_rows_with_null_conditions(tables, either_join):
    assert ids(apply_retention(tables, "child", build_retention_rules(CHILD_SPEC))) == [
        5,
        6,
        7,
        7,
    ]


def test_preview_counts_each_rule_against_unpurged_table(tables):
    counts_df = preview_purge(tables, "child", build_retention_rules(CHILD_SPEC))
    assert_rows_equal(counts_df, [("parent", 2, 8), ("time", 2, 8), ("other", 2, 8)])


def test_rule_requires_both_load_and_delete_filters():
    spec = TableSpec("t", time_filter="a > 1", delete_filter="b = 1")
    assert build_retention_rules(spec) == []
    assert find_missing_delete_filters(spec) == ["delete_time_filter"]


def test_each_rule_applies_to_output_of_previous_rule(tables):
    childless_sql = "DELETE FROM parent AS p WHERE NOT EXISTS (SELECT 1 FROM child WHERE child.of = p.id);"
    for rule in (
        ChildlessRule("emptied", "parent", "child", JOIN_CONDITION, "true"),
        StatementRule.parse("sql", childless_sql),
    ):
        retained_tables, deleted_dfs = apply_rules_in_order(
            tables, [RowRule("returned", "child", ("flag = 'R'",)), rule]
        )
        assert [ids(df) for df in deleted_dfs] == [[3, 4], [4]]
        assert ids(retained_tables["parent"]) == [1, 2, 3]


def test_delete_filter_accepts_delete_statements_on_same_table(tables):
    spec = TableSpec(
        "child",
        other_filter="true",
        delete_filter="delete from child where flag = '{R}' _query_ id > 2",
    )
    assert ids(apply_retention(tables, "child", build_retention_rules(spec))) == [1, 2]
    assert_rows_equal(
        preview_purge(tables, "child", build_retention_rules(spec)), [("other", 6, 8)]
    )


@pytest.mark.parametrize(
    ("last", "parents", "children"),
    [
        ("id = 3", [1, 2], [1, 7, 7]),
        ("no_such_column", [1, 2, 3, 4], [*range(1, 8), 7]),
    ],
)
def test_multi_table_script_applies_all_statements_or_none(
    tables, warehouse, last, parents, children
):
    statements = [
        "-- it's returned\n DELETE FROM `child` WHERE flag = 'R' OR flag = '-- V_CUSN_'",
        "/* aged */ DELETE FROM CHILD WHERE YEAR < 2000;",
        "DELETE FROM V_CUSN_parent p WHERE NOT EXISTS (SELECT 1 FROM `V_CUSN_child` WHERE V_CUSN_child.of = p.id)",
        f"DELETE FROM PARENT WHERE {last}",
        "DELETE FROM child WHERE of NOT IN (SELECT id FROM parent)",
    ]
    spec = TableSpec(
        "child", "S", other_filter="true", delete_filter="_query_".join(statements)
    )
    findings = Findings()
    stored_tables = {
        name: warehouse.replace(f"{name}_S", df) for name, df in tables.items()
    }
    Retention([spec], {"S": stored_tables}, HORIZONS, findings).purge(warehouse)
    assert (ids(warehouse.table("parent_S")), ids(warehouse.table("child_S"))) == (
        parents,
        children,
    )
    assert len(findings) == (len(parents) == 4)


@pytest.mark.parametrize(
    ("condition", "deleted"),
    [
        ("year NOT IN (SELECT id + 1999 FROM parent)", [2, 4]),
        ("flag NOT IN (SELECT status FROM parent)", []),
        (
            "flag NOT IN (SELECT status FROM parent WHERE status = ')') AND id > 4",
            [5, 6, 7, 7],
        ),
        (
            "NOT (year NOT IN (SELECT id + 1999 FROM parent WHERE id NOT IN (SELECT 2)))",
            [7, 7],
        ),
        ("of IN (SELECT id FROM parent WHERE status = 'F') OR id = 5", [1, 4, 5]),
        ("(SELECT count(*) FROM child AS twin WHERE twin.id = child.id) > 1", [7, 7]),
    ],
)
def test_subqueries_follow_sql_null_semantics(spark, tables, condition, deleted):
    with temporary_settings(spark, NO_BROADCAST):
        deleted_df, retained_df = StatementRule.parse(
            "sql", f"DELETE FROM child WHERE {condition}"
        ).apply(tables)
        assert ids(deleted_df) == deleted
        assert_rows_equal(deleted_df.union(retained_df), tables["child"])


def test_subquery_deletes_match_spark_sql_results(spark, tables, table):
    def assert_matches_spark_sql(condition: str) -> None:
        query = f"WITH parent AS (FROM {{parent}}), child AS (FROM {{child}}) SELECT * FROM child WHERE {condition}"
        expected_ids = ids(spark.sql(query, **tables))
        spec = TableSpec("child", other_filter="true", delete_filter=condition)
        assert (
            ids(build_retention_rules(spec)[0].apply(tables).hits) == expected_ids
        ), condition

    tables["parent"] = tables["parent"].union(
        table("id int, status string", (None, "R"), (2, "A"))
    )
    tables["child"] = tables["child"].union(
        table(tables["child"].schema, (8, None, 1, "O"), (9, None, 1, "Z"))
    )
    conditions = [
        "of IN (SELECT id FROM parent WHERE status = 'F')",
        "NOT (of IN (SELECT id FROM parent WHERE id > 1))",
        "lower(flag) || '😀' NOT /* a /* nested */ comment, isn't it */ IN "
        "(SELECT lower(status) || '😀' FROM parent WHERE id < 3)",
        "(of, flag) NOT IN (SELECT * FROM parent)",
        "NOT ((of, flag) IN (SELECT bigint(id), status FROM parent) OR id = 1)",
        "(of, flag, id) NOT IN (SELECT id, status, 1 FROM parent WHERE false)",
        "id IN (SELECT id FROM child WHERE (of, flag) NOT IN (SELECT id, status FROM parent))",
        "of IN (SELECT of FROM child NATURAL JOIN parent WHERE status = 'O')",
        "EXISTS (SELECT 1 FROM parent WHERE parent.id > of)",
        "NOT EXISTS (SELECT * FROM parent p WHERE child.of BETWEEN p.id + 1 AND p.id + 2) AND year > 1999",
    ]
    with temporary_settings(spark, NO_BROADCAST):
        run_in_parallel(spark, assert_matches_spark_sql, conditions)


def test_in_subquery_returns_null_when_membership_is_unknown(tables):
    statement = "DELETE FROM child WHERE ((of, flag) IN (SELECT * FROM parent)) IS NULL"
    assert ids(StatementRule.parse("sql", statement).apply(tables).hits) == [5]


def test_rejects_correlated_aggregate_without_equality_predicate(tables):
    condition = "(SELECT count(*) FROM parent WHERE parent.id > of) > 1"
    with pytest.raises(RuleError, match="give it an equality"):
        StatementRule.parse("sql", f"DELETE FROM child WHERE {condition}").apply(tables)


def test_script_preview_matches_purge_counts_for_every_table(spark, tables, warehouse):
    script = "flag = 'R' _query_ DELETE FROM parent WHERE id NOT IN (SELECT of FROM child) _query_ year < 2000"
    stored_tables = {
        name: warehouse.replace(f"{name}_S", df) for name, df in tables.items()
    }
    spec = TableSpec("child", "S", other_filter="true", delete_filter=script)
    retention = Retention([spec], {"S": stored_tables}, HORIZONS, Findings())
    assert_rows_equal(
        retention.preview(spark),
        [("S", "child", "other", 3, 8), ("S", "parent", "other of child", 1, 4)],
    )
    assert {name: files.rows for name, files in retention.purge(warehouse).items()} == {
        "child_S": 5,
        "parent_S": 3,
    }


def test_scripts_tag_each_row_once_and_failed_scripts_tag_nothing(
    spark, tables, warehouse
):
    scripts = [
        "flag = 'R' _query_ DELETE FROM parent WHERE id NOT IN (SELECT of FROM child) _query_ id = 3",
        "id = 1 _query_ no_such_column",
        "id = 1 _query_ 1 / (id - 2) > 0",
        "1 / (id - 4) > 0.4 OR year < 2000",
    ]
    stored_names = {name: f"{name}_S" for name in tables}
    run = ScriptRun(
        {
            name: warehouse.replace(stored_names[name], df)
            for name, df in tables.items()
        },
        Findings(),
    )
    for script_no, script in enumerate(scripts):
        run.run(script_no, TableSpec("child", "S", delete_filter=script))
    run.skip(4, TableSpec("child", "S", delete_filter="true"), "not approved")
    assert [(row[4], row[-1]) for row in run.report] == [
        *[("done", 2), ("done", 1), ("done", 0), ("cancelled", None)],
        *[
            ("failed", None),
            ("failed", None),
            ("failed", None),
            ("done", 3),
            ("skipped", None),
        ],
    ]
    assert [finding.status for finding in run.findings] == [
        FindingStatus.INVALID,
        FindingStatus.INVALID,
        FindingStatus.SKIPPED_SCRIPT,
    ]
    assert_rows_equal(
        run.due("child").select("id", "script_no"),
        [(3, 0), (4, 0), (2, 3), (5, 3), (6, 3)],
    )

    audit_scripts(
        warehouse, spark.createDataFrame(run.report, REPORT_SCHEMA), HORIZONS.as_of
    )
    audit_counts_df = (
        warehouse.table("retention_audit")
        .groupBy("table_name")
        .agg({"row_count": "sum"})
    )
    assert_rows_equal(audit_counts_df, [("child", 5), ("parent", 1)])
    run.purge(warehouse, stored_names)
    assert (ids(warehouse.table("child_S")), ids(warehouse.table("parent_S"))) == (
        [1, 7, 7],
        [1, 2, 3],
    )


def test_script_joins_are_not_recomputed_downstream(spark):
    run = ScriptRun({"child": spark.range(10), "parent": spark.range(8)}, Findings())
    for script_no, script in enumerate(
        ["id NOT IN (SELECT id FROM parent)", "id + 6 IN (SELECT id FROM parent)"]
    ):
        run.run(script_no, TableSpec("child", "S", delete_filter=script))
    assert_rows_equal(
        run.due("child").select("id", "script_no"), [(8, 0), (9, 0), (0, 1), (1, 1)]
    )
    assert "Join" not in get_query_plan(run.due("child"))


def test_large_key_set_is_not_broadcast_despite_small_file_size(spark, warehouse):
    pairs_df = spark.range(40_000).selectExpr("id div 200 AS a", "id % 200 AS b")
    stored_tables = {
        "child": warehouse.replace("child", pairs_df),
        "parent": warehouse.replace("parent", pairs_df.filter("a < 99")),
    }
    rule = StatementRule(
        "orphans", "child", "child", "(a, b) NOT IN (SELECT a, b FROM parent)"
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        orphans_df = SubqueryEvaluator(
            "child", stored_tables["child"], stored_tables
        ).matching(rule.condition)
        for df in (orphans_df, rule.tag(stored_tables, lit(1)).dropna()):
            assert "Broadcast" not in get_query_plan(df)
            assert_rows_equal(df.select("a", "b"), pairs_df.filter("a >= 99"))


def test_rejects_non_delete_statements():
    with pytest.raises(RuleError, match="not a DELETE"):
        StatementRule.parse("sql", "DROP TABLE child")


def test_child_rows_join_to_pre_purge_parent_snapshot(tables, warehouse):
    stored_tables = {
        name: warehouse.replace(f"{name}_S", df) for name, df in tables.items()
    }
    Retention(
        [PARENT_SPEC, CHILD_SPEC], {"S": stored_tables}, HORIZONS, Findings()
    ).purge(warehouse)
    assert ids(warehouse.table("parent_S")) == [2, 3, 4]
    assert ids(warehouse.table("child_S")) == [5, 6, 7, 7]


def test_repeated_purge_does_not_rewrite_files(tables, warehouse):
    files_per_run = []
    for name, df in tables.items():
        warehouse.replace(f"{name}_S", df)
    for _ in range(2):
        stored_tables = {name: warehouse.table(f"{name}_S") for name in tables}
        Retention([CHILD_SPEC], {"S": stored_tables}, HORIZONS, Findings()).purge(
            warehouse
        )
        files_per_run.append(set(warehouse.table("child_S").inputFiles()))
    assert files_per_run[0] == files_per_run[1]


@pytest.mark.parametrize(
    "condition", ["missing = 1", "id = = 1", "1 / (id - 9000) > 0"]
)
def test_invalid_rule_leaves_table_unchanged(spark, warehouse, condition):
    stored_df = warehouse.replace("t_S", spark.range(10_000, numPartitions=1))
    findings = Findings()
    spec = TableSpec("t", "S", other_filter="true", delete_filter=condition)
    Retention([spec], {"S": {"t": stored_df}}, HORIZONS, findings).purge(warehouse)
    assert [finding.status for finding in findings] == [FindingStatus.INVALID]
    assert warehouse.table("t_S").count() == 10_000


def test_forecast_evaluates_only_time_rule_for_each_date(spark, table):
    df = table(
        "day date",
        (date(2024, 4, 30),),
        (date(2024, 5, 1),),
        (date(2024, 6, 1),),
        (None,),
    )
    time_filters = {"time_filter": "true", "delete_time_filter": "day < :start_date_13"}
    spec = TableSpec(
        "t", "S", other_filter="true", delete_filter="true", **time_filters
    )
    forecast_dates = [date(2025, 6, 30), date(2025, 7, 1), date(2030, 1, 1)]
    forecast_df = Retention([spec], {"S": {"t": df}}, HORIZONS, Findings()).forecast(
        spark, forecast_dates
    )
    assert_rows_equal(
        forecast_df,
        [
            ("S", "t", as_of, expired_count, 4)
            for expired_count, as_of in enumerate(forecast_dates, 1)
        ],
    )
