"""Tests that skew handling distributes hot keys across tasks without changing results."""

import random
from itertools import groupby

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id

from tests.support import NO_BROADCAST, assert_rows_equal, get_query_plan
from veilhouse import FolderSource, IdentityTables, MaskClass, TablePolicy, TableSpec
from veilhouse.frames import with_join_hint, estimate_size_bytes
from veilhouse.operators.links import Link
from veilhouse.operators.sequence import add_sequence_columns
from veilhouse.operators.skew import find_hot_keys, join_lookup
from veilhouse.plans.findings import Findings, FindingStatus
from veilhouse.plans.publishing import publish_anonymized, store_directory
from veilhouse.session import temporary_settings

ROW_COUNT = 60_000
HOT_KEY_ROW_COUNT = ROW_COUNT // 3


@pytest.fixture(autouse=True)
def many_partitions_and_no_broadcast(spark):
    partition_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with temporary_settings(spark, NO_BROADCAST | partition_settings):
        yield


@pytest.fixture
def skewed(spark) -> DataFrame:
    """Return a DataFrame where a third of the rows are duplicates with key 0 and another third have a null key."""
    key_expr = "CASE pmod(id, 3) WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    return spark.range(ROW_COUNT, numPartitions=32).selectExpr(key_expr)


def get_max_partition_size(df: DataFrame) -> int:
    partition_ids = df.select(spark_partition_id().alias("partition"), "*").toPandas()[
        "partition"
    ]
    return partition_ids.value_counts().max()


def test_detects_only_high_frequency_keys_as_hot(spark, skewed):
    hot_keys = find_hot_keys(skewed, ["key"])
    assert_rows_equal(
        skewed.filter(hot_keys.holds(["key"])).distinct(), [(0,), (None,)]
    )
    assert find_hot_keys(spark.range(ROW_COUNT), ["id"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join_and_balances_partitions(spark, skewed, how):
    lookup_df = spark.range(0, ROW_COUNT, 2).selectExpr("id AS key", "id + 1 AS value")
    joined_df = join_lookup(skewed, lookup_df, ["key"], how)
    assert_rows_equal(joined_df, skewed.join(lookup_df, "key", how))
    assert get_max_partition_size(joined_df) < HOT_KEY_ROW_COUNT / 3


@pytest.mark.parametrize(
    ("share", "join"),
    [(1, "BroadcastHash"), (1 / 8, "ShuffledHash"), (1 / 9, "SortMerge")],
)
def test_lookup_size_determines_join_strategy(spark, share, join):
    df = spark.range(10 * ROW_COUNT)
    lookup_df = spark.range(ROW_COUNT)
    broadcast_threshold = int(estimate_size_bytes(lookup_df) * share)
    with temporary_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(broadcast_threshold)}
    ):
        assert join in get_query_plan(
            df.join(with_join_hint(lookup_df, df), "id", "left")
        )


@pytest.mark.parametrize(
    "condition",
    [
        "row.key = other.id",
        "((`row`.KEY = id) AND other.source_system <> ') OR (') -- a comment",
        "int(row.key) + 1 = other.id + 1 AND other.id BETWEEN 0 AND 1000000",
        "row.key <=> other.id",
        "row.key = other.id AND other.id < 10 OR -row.key = other.negated",
    ],
)
def test_link_uses_salted_equi_join_regardless_of_condition_syntax(
    spark, skewed, condition
):
    left_df = skewed.withColumn("source_system", lit("S"))
    right_df = spark.range(ROW_COUNT).selectExpr(
        "id", "-id AS negated", "'S' AS source_system"
    )
    link = Link("row", "other", condition)
    matched_df, unmatched_df = link.split(left_df, right_df)
    assert (
        link.is_keyed(left_df, right_df)
        and "salt" in get_query_plan(matched_df)
        and "NestedLoop" not in get_query_plan(matched_df)
    )
    assert (matched_df.count(), unmatched_df.count()) == (
        2 * HOT_KEY_ROW_COUNT,
        HOT_KEY_ROW_COUNT,
    )


def test_link_without_join_key_is_reported_as_slow_but_still_runs(spark, skewed):
    condition = "row.source_system = other.source_system AND (row.key = other.id OR row.key < 0)"
    findings = Findings()
    left_df, right_df = (
        df.withColumn("source_system", lit("S"))
        for df in (skewed, spark.range(ROW_COUNT))
    )
    findings.check_link(
        TableSpec("row", parent_table="other", join_condition=condition),
        left_df,
        right_df,
    )
    assert [finding.status for finding in findings] == [FindingStatus.SLOW_JOIN]
    assert (
        Link("row", "other", "row.key < other.id")
        .split(skewed, spark.range(ROW_COUNT))[0]
        .count()
        == 2 * HOT_KEY_ROW_COUNT
    )


def test_detects_all_hot_keys_when_there_are_many(spark):
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "300"}):
        assert len(find_hot_keys(spark.range(3_000_000), ["id % 400"]).hashes) == 400


def test_anonymized_view_distributes_duplicates_across_partitions(
    spark, skewed, sample_dir, warehouse
):
    store_directory(warehouse, IdentityTables.read(FolderSource(spark, sample_dir)))
    warehouse.replace("t", skewed)
    view_df = warehouse.table(
        publish_anonymized(
            warehouse, "t", TablePolicy.of(["key"], {"key": MaskClass.BOT_ONLY})
        )
    )
    with temporary_settings(spark, {"spark.sql.files.minPartitionNum": "32"}):
        assert get_max_partition_size(view_df) < HOT_KEY_ROW_COUNT / 3
    assert_rows_equal(view_df, ROW_COUNT * [(None, "A")])


def test_sequence_columns_match_python_reference(table):
    rng = random.Random(3)
    keys = [("a", None), (None, "a"), *((f"cold{i}", "b") for i in range(1000))]
    distinct_rows = [
        (
            *rng.choice(keys[:2] if seq < 12_000 else keys),
            rng.choice([None, *range(50)]),
            seq,
            value,
        )
        for seq, value in enumerate(rng.choices(["x", "y", None], k=18_000))
    ]
    expected_rows = []
    sorted_rows = sorted(
        distinct_rows,
        key=lambda row: (repr(row[:2]), -1 if row[2] is None else row[2], row[3]),
    )
    for _, group in groupby(sorted_rows, key=lambda row: row[:2]):
        rows = list(group)
        next_values = [row[-1] for row in rows[1:]] + [None]
        expected_rows += [
            (*row, value, position)
            for position, (row, value) in enumerate(zip(rows, next_values), 1)
        ]

    rows = table(
        "k1 string, k2 string, at int, seq int, value string",
        *distinct_rows,
        *distinct_rows[:3000],
    )
    sequenced_df = add_sequence_columns(
        rows, ["k1", "k2"], ["at", "seq"], following=["value"], position="place"
    )
    assert "_slice" in get_query_plan(sequenced_df)
    assert_rows_equal(sequenced_df, expected_rows)


def test_row_numbering_splits_hot_key_across_partitions(spark):
    df = spark.range(ROW_COUNT).selectExpr("if(pmod(id, 3) = 0, 0, id) AS key", "id")
    assert (
        get_max_partition_size(
            add_sequence_columns(df, ["key"], ["id"], position="place")
        )
        < HOT_KEY_ROW_COUNT / 3
    )
