"""Tests for date horizons and for row filtering and column pruning in full loads."""

from datetime import date, datetime

import pytest

from tests.support import assert_rows_equal, get_query_plan
from veilhouse import FolderSource, Horizons, TablePolicy, TableSpec
from veilhouse.errors import RuleError
from veilhouse.jobs.purchasing import header_spec
from veilhouse.operators.extract import (
    cap_rows,
    filter_by_parent,
    load_full,
    select_required,
)
from veilhouse.session import temporary_settings

LOADED_AT = datetime(2025, 4, 1)


def test_horizons_start_on_first_day_of_month():
    horizons = Horizons(date(2025, 1, 31))
    assert horizons.start_date(13) == date(2023, 12, 1)
    assert horizons.years(13) == ["2023", "2024", "2025"]


@pytest.mark.parametrize(
    ("text", "bound"),
    [
        ("d >= :start_date_25", "d >= DATE'2023-05-01'"),
        ("y>=:start_year_31", "y>='2022'"),
        ("array_contains(:years_13, y)", "array_contains(array('2024', '2025'), y)"),
        ("n = ':years_13' -- :years_13", "n = ':years_13' -- :years_13"),
        ("d < :start_date_130", "d < :start_date_130"),
    ],
)
def test_parameters_are_bound_outside_quotes_and_comments(text, bound):
    assert Horizons(date(2025, 6, 30)).bind(text) == bound


def test_columns_are_pruned_only_if_policy_marks_a_column_not_required(table):
    df = table("id int, wanted int, unwanted int, unlisted int, change_ts int")
    policy_columns = ["id", "wanted", "unwanted"]
    assert select_required(df, TablePolicy.of(policy_columns)).columns == df.columns
    pruning_policy = TablePolicy.of(
        policy_columns, keys=["id"], not_required=["id", "unwanted"]
    )
    assert select_required(df, pruning_policy).columns == ["id", "wanted", "change_ts"]


def test_filters_apply_independently_and_can_reference_pruned_columns(table):
    df = table(
        "id int, a int, b int", (1, 1, 1), (2, 1, 9), (3, 2, 2), (4, None, 1), (5, 9, 2)
    )
    policy = TablePolicy.of(df.columns, not_required=["a", "b"])
    spec = TableSpec(
        "t",
        policy=policy,
        time_filter="t.a = 1 OR t.a = 2",
        other_filter="t.b = 1 OR t.b = 2",
    )
    assert_rows_equal(load_full(df, spec, LOADED_AT), [(1, LOADED_AT), (3, LOADED_AT)])


@pytest.mark.parametrize(
    "join_condition",
    ["child.of = parent.id", "(parent.id = child.of) AND child.of > 0"],
)
def test_filter_by_parent_semi_joins_within_source_system(
    table, either_join, join_condition
):
    child_df = table(
        "source_system string, of int",
        ("A", 1),
        ("A", 1),
        ("A", 2),
        ("A", 3),
        ("A", None),
        ("B", 1),
    )
    parent_df = table(
        "source_system string, id int, ok boolean",
        ("A", 1, True),
        ("A", 1, True),
        ("A", 2, None),
    )
    spec = TableSpec(
        "child",
        parent_table="parent",
        join_condition=join_condition,
        parent_filter="parent.ok",
    )
    assert_rows_equal(filter_by_parent(child_df, parent_df, spec), [("A", 1), ("A", 1)])


def test_filter_by_parent_requires_join_condition(table):
    with pytest.raises(RuleError, match="no join condition"):
        filter_by_parent(
            table("id int"), table("id int"), TableSpec("child", parent_table="parent")
        )


@pytest.mark.parametrize("group_limit_threshold", ["1000", "1"])
def test_cap_rows_keeps_first_n_rows_per_source_system(
    spark, table, group_limit_threshold
):
    df = table(
        "source_system string, id int", ("A", 3), ("A", 1), ("A", 1), ("A", 2), ("B", 9)
    )
    with temporary_settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": group_limit_threshold}
    ):
        assert_rows_equal(
            cap_rows(df, 2, ["id"], distinct=True), [("A", 1), ("A", 2), ("B", 9)]
        )
        assert_rows_equal(
            cap_rows(df.union(df), 3, ["id"]),
            [("A", 1), ("A", 1), ("A", 1), ("B", 9), ("B", 9)],
        )
        assert_rows_equal(cap_rows(df, 100, ["id"]), df)
    assert cap_rows(df, 0) is df


@pytest.mark.parametrize(("distinct", "trims"), [(False, 1), (True, 2)])
def test_cap_rows_applies_partial_limit_before_each_shuffle_by_system(
    spark, sample_dir, distinct, trims
):
    plan = get_query_plan(
        cap_rows(
            FolderSource(spark, sample_dir).table("doc_headers"),
            5,
            ["doc_id"],
            distinct,
        )
    )
    assert plan.count("Partial") == trims
    assert plan.rindex("Exchange") < plan.rindex("Partial")


def test_filters_and_column_pruning_are_pushed_down_to_scan(spark, sample_dir):
    headers_df = FolderSource(spark, sample_dir).snapshot("S01", "doc_headers")
    plan = get_query_plan(
        load_full(headers_df, header_spec(headers_df.columns, months=13), LOADED_AT),
        "formatted",
    )
    assert "GreaterThanOrEqual(doc_date,2024-05-01)" in plan
    assert "EqualTo(source_system,S01)" in plan
    assert "terminal" not in plan
