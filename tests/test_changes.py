"""Tests for watermarks, lookback windows and upserts."""

from datetime import datetime

import pytest

from tests.support import (
    NO_BROADCAST,
    assert_rows_equal,
    get_query_plan,
    find_shuffled_scans,
)
from veilhouse import Buckets, FolderSource
from veilhouse.errors import SchemaError
from veilhouse.operators import changes
from veilhouse.operators.changes import (
    filter_new_changes,
    get_latest_per_key,
    load_delta,
    upsert,
    upsert_outcomes,
)
from veilhouse.session import temporary_settings
from veilhouse.sources.schemas import DOCUMENT_KEY

TARGET_SCHEMA = "source_system string, id int, value string, change_ts timestamp_ntz, load_ts timestamp_ntz"
FEED_SCHEMA = "source_system string, id int, value string, change_ts timestamp_ntz, change_seq bigint, dml_flag string"
KEYS = ["source_system", "id"]
FULL = datetime(2025, 1, 2)
DELTA = datetime(2025, 1, 3)


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 1, 1, hour, minute)


@pytest.fixture
def target(table):
    hours = {1: 12, 2: 11, 3: 11, 4: 11, 6: 11, 7: 12, None: 11}
    return table(
        TARGET_SCHEMA,
        *(("S", key, "old", at(hour), FULL) for key, hour in hours.items()),
    )


@pytest.fixture
def feed(table):
    return table(
        FEED_SCHEMA,
        ("S", 1, "older than its row", at(11, 55), 1, "U"),
        ("S", 2, "superseded", at(12, 5), 9, "U"),
        ("S", 2, "loses the tie", at(12, 10), 2, "U"),
        *2 * [("S", 2, "newest", at(12, 10), 3, "U")],
        ("S", 3, "on the boundary", at(11, 50), 4, "U"),
        ("S", 4, "too late", at(11, 49), 5, "U"),
        ("S", 5, "inserted", at(12, 1), 6, "I"),
        ("S", 6, None, at(12, 2), 7, "D"),
        ("S", 7, "as old as its row", at(12), 8, "U"),
        ("S", 8, "untimed", None, 10, "I"),
        ("S", None, "null key", at(12, 3), 11, "U"),
        ("NEW", 1, "no mark", None, 12, "I"),
    )


def test_delta_load_applies_latest_change_within_lookback_window(
    target, feed, either_join
):
    assert_rows_equal(
        load_delta(target, feed, KEYS, DELTA).drop("change_ts"),
        [
            ("S", 1, "old", FULL, None),
            ("S", 2, "newest", DELTA, "U"),
            ("S", 3, "on the boundary", DELTA, "U"),
            ("S", 4, "old", FULL, None),
            ("S", 5, "inserted", DELTA, "I"),
            ("S", 6, None, DELTA, "D"),
            ("S", 7, "as old as its row", DELTA, "U"),
            ("S", None, "null key", DELTA, "U"),
            ("NEW", 1, "no mark", DELTA, "I"),
        ],
    )


def test_delta_load_is_idempotent(target, feed, warehouse):
    first_load_df = warehouse.replace("t", load_delta(target, feed, KEYS, DELTA))
    assert_rows_equal(load_delta(first_load_df, feed, KEYS, DELTA), first_load_df)


@pytest.mark.parametrize("changed", ["true", "id IS NOT NULL"])
def test_bucketing_does_not_change_result(
    target, feed, warehouse, either_join, changed
):
    buckets = Buckets(tuple(KEYS), 3)
    batch_df = feed.filter(changed)
    bucketed_df = warehouse.replace("t", target, buckets)
    for _ in range(2):
        bucketed_df = warehouse.replace(
            "t", load_delta(bucketed_df, batch_df, KEYS, DELTA), buckets
        )
    assert_rows_equal(bucketed_df, load_delta(target, batch_df, KEYS, DELTA))


def test_row_cap_selects_oldest_changes(target, feed):
    applied_df = load_delta(target, feed, KEYS, DELTA, row_cap=3).dropna(
        subset="dml_flag"
    )
    assert_rows_equal(
        applied_df.select("value"), [("on the boundary",), ("as old as its row",)]
    )


@pytest.mark.parametrize("buckets", [None, Buckets(tuple(KEYS), 3)])
def test_upsert_replaces_all_or_no_rows_of_duplicate_key(
    table, warehouse, either_join, buckets
):
    hours = [
        (1, 9),
        (1, 9),
        (1, 9),
        (2, 9),
        (2, 9),
        (3, 9),
        (3, 11),
        (None, 9),
        (None, 9),
    ]
    target_df = warehouse.replace(
        "t",
        table(
            TARGET_SCHEMA, *(("S", key, "old", at(hour), FULL) for key, hour in hours)
        ),
        buckets,
    )
    batch_df = table(
        FEED_SCHEMA, *(("S", key, "new", at(10), 1, "U") for key in (1, 3, None))
    )
    expected = [
        (1, "new"),
        (2, "old"),
        (2, "old"),
        (3, "old"),
        (3, "old"),
        (None, "new"),
    ]
    for merge in (upsert, upsert_outcomes):
        assert_rows_equal(
            merge(target_df, batch_df, KEYS).select("id", "value"), expected
        )


def test_rejects_feed_with_missing_column(target, feed):
    with pytest.raises(SchemaError, match="lack the columns value"):
        load_delta(target, feed.drop("value"), KEYS, DELTA)


def test_joined_and_inlined_watermarks_give_same_result(
    table, target, feed, monkeypatch
):
    feed = feed.union(table(FEED_SCHEMA, (None, 1, "no system", at(1), 13, "I")))
    inlined = filter_new_changes(feed, target).collect()
    monkeypatch.setattr(changes, "MAX_INLINED_MARKS", 0)
    assert_rows_equal(filter_new_changes(feed, target), inlined)


def test_watermark_filter_is_pushed_down_to_feed_scan(spark, sample_dir):
    source = FolderSource(spark, sample_dir)
    new_changes_df = filter_new_changes(
        source.table("doc_history"), source.table("doc_headers")
    )
    assert "GreaterThanOrEqual(change_ts," in get_query_plan(
        new_changes_df, "formatted"
    )
    assert "Not(" not in get_query_plan(new_changes_df, "formatted")


def test_changes_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_query_plan(
        get_latest_per_key(
            FolderSource(spark, sample_dir).table("doc_history"), DOCUMENT_KEY
        )
    )
    assert plan.index("Exchange") < plan.index("Partial")


def test_small_batch_does_not_shuffle_target(spark, sample_dir):
    source = FolderSource(spark, sample_dir)
    merged_df = upsert(
        source.table("doc_headers"), source.table("doc_history"), DOCUMENT_KEY
    )
    assert "hashpartitioning" not in get_query_plan(merged_df)


def test_large_batch_does_not_shuffle_bucketed_target(spark, target, feed, warehouse):
    buckets = Buckets(tuple(KEYS), 3)
    with temporary_settings(spark, NO_BROADCAST):
        plan = get_query_plan(
            upsert(
                warehouse.replace("t", target, buckets), feed.dropna(subset="id"), KEYS
            )
        )
    assert plan.count("Bucketed: true") == 1
    assert not any("Bucketed" in scan for scan in find_shuffled_scans(plan))


def test_upsert_uses_one_join_each_for_non_null_and_null_keys(spark, target, feed):
    with temporary_settings(spark, NO_BROADCAST):
        plans = [
            get_query_plan(upsert(target, batch_df, KEYS))
            for batch_df in (feed.dropna(subset="id"), feed)
        ]
    assert [plan.count("Join") for plan in plans] == [
        1,
        2,
    ] and "HashJoin" not in "".join(plans)
