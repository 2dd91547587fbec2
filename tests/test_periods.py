"""Tests for monthly partitioning: merges and purges rewrite only affected partitions, and watermarks need no scan."""

from dataclasses import replace
from datetime import date, datetime
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from tests.support import assert_rows_equal
from veilhouse import FolderSource, Horizons, TablePolicy, TableSpec, Warehouse
from veilhouse.operators.ageing import find_periods_to_purge
from veilhouse.plans.findings import Findings, FindingStatus
from veilhouse.plans.loading import land_table, merge_change_feed
from veilhouse.plans.publishing import publish_redacted
from veilhouse.plans.purging import Retention
from veilhouse.sources.periods import UNDATED_PERIOD

ROW_SCHEMA = "id int, day date, value string, change_ts timestamp_ntz"
NOW = datetime(2025, 6, 1)
HORIZONS = Horizons(date(2025, 6, 1))
POLICY = replace(TablePolicy.of(["id", "day", "value"], keys=["id"]), period="day")
SPEC = TableSpec("t", "S", policy=POLICY)
JANUARY, FEBRUARY, MARCH, APRIL, MAY = range(202501, 202506)


def at(hour: int) -> datetime:
    return datetime(2025, 5, 1, hour)


DAYS = [
    date(2025, 1, 31),
    date(2025, 2, 1),
    date(2025, 2, 20),
    date(2025, 3, 5),
    date(2025, 4, 5),
    None,
]
CHANGES = [
    (4, date(2025, 5, 9), "moved", at(11), 1),
    (2, DAYS[1], "new", at(15), 2),
    (6, None, "new", at(12), 3),
]
EXPECTED_MERGED_ROWS = [
    (1, "old"),
    (2, "new"),
    (3, "old"),
    (4, "moved"),
    (5, "old"),
    (6, "new"),
]


@pytest.fixture
def source(spark, table, tmp_path) -> FolderSource:
    snapshot_df = table(
        ROW_SCHEMA, *((key, day, "old", at(key)) for key, day in enumerate(DAYS, 1))
    )
    snapshot_df.coalesce(1).write.parquet(f"{tmp_path}/t.parquet")
    table(f"{ROW_SCHEMA}, change_seq bigint", *CHANGES).coalesce(1).write.parquet(
        f"{tmp_path}/t_history.parquet"
    )
    return FolderSource(spark, str(tmp_path))


def changed_by(warehouse: Warehouse, action) -> set[int]:
    partitions_before = warehouse.periods("t_S")
    action()
    return {
        period
        for period, _ in partitions_before.items() ^ warehouse.periods("t_S").items()
    }


def corrupt_input_files(df) -> None:
    """Overwrite the DataFrame's input files with invalid bytes so that any attempt to read them fails."""
    for file_uri in df.inputFiles():
        Path(unquote(urlparse(file_uri).path)).write_bytes(b"spoiled")


def mark(warehouse: Warehouse, table_name: str) -> datetime:
    return warehouse.spark.range(1).select(warehouse.mark_of(table_name)).first()[0]


def purge(
    warehouse: Warehouse, tables: dict | None = None, **rules: str
) -> list[FindingStatus]:
    findings = Findings()
    spec = replace(SPEC, **rules)
    Retention(
        [spec],
        {"S": {"t": warehouse.table("t_S"), **(tables or {})}},
        HORIZONS,
        findings,
    ).purge(warehouse)
    return [finding.status for finding in findings]


@pytest.mark.parametrize("buckets", [0, 2])
def test_merge_rewrites_old_and_new_partitions_of_changed_rows(
    source, warehouse, buckets
):
    land_table(source, warehouse, SPEC, HORIZONS, NOW, Findings(), bucket_count=buckets)
    view_name = publish_redacted(warehouse, "t_S", POLICY)
    layout = warehouse.layout_of("t_S")
    changed_partitions = changed_by(
        warehouse, lambda: merge_change_feed(source, warehouse, SPEC, NOW, Findings())
    )
    assert changed_partitions == {
        FEBRUARY,
        MARCH,
        MAY,
        UNDATED_PERIOD,
    } and MARCH not in warehouse.periods("t_S")
    assert warehouse.layout_of("t_S") == layout and mark(warehouse, "t_S") == at(15)

    assert len(warehouse.retired_folders()) == 3
    Warehouse(warehouse.spark, warehouse.database, warehouse.location).erase_retired()
    assert len(warehouse.retired_folders()) == 3
    warehouse.erase_retired()
    on_disk_df = warehouse.spark.read.option("recursiveFileLookup", True).parquet(
        warehouse.location
    )
    for df in (warehouse.table(view_name), on_disk_df):
        assert_rows_equal(df.select("id", "value"), EXPECTED_MERGED_ROWS)


def test_merge_recovers_from_crash_between_partition_swaps(
    source, warehouse, monkeypatch
):
    def move_latest_changed_partition_then_fail(self, name, period, folder):
        original_move_period(
            self, name, FEBRUARY, folder.replace(f"={period}", f"={FEBRUARY}")
        )
        raise ConnectionError("the metastore is gone")

    land_table(source, warehouse, SPEC, HORIZONS, NOW, Findings())
    original_move_period = Warehouse._move_period
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(
            Warehouse, "_move_period", move_latest_changed_partition_then_fail
        )
        merge_change_feed(source, warehouse, SPEC, NOW, Findings())
    restarted_warehouse = Warehouse(
        warehouse.spark, warehouse.database, warehouse.location
    )
    merge_change_feed(source, restarted_warehouse, SPEC, NOW, Findings())
    assert_rows_equal(
        restarted_warehouse.table("t_S").select("id", "value"), EXPECTED_MERGED_ROWS
    )


def test_purge_scans_only_boundary_partition(spark, source, warehouse):
    land_table(source, warehouse, SPEC, HORIZONS, NOW, Findings())
    for period in (JANUARY, MARCH, APRIL):
        corrupt_input_files(
            spark.read.schema(ROW_SCHEMA).parquet(warehouse.periods("t_S")[period])
        )
    time_rule = {
        "time_filter": "true",
        "delete_time_filter": "t.day < DATE'2025-02-10'",
    }
    assert changed_by(warehouse, lambda: purge(warehouse, **time_rule)) == {
        JANUARY,
        FEBRUARY,
    }
    assert changed_by(warehouse, lambda: purge(warehouse, **time_rule)) == set()
    assert_rows_equal(
        warehouse.table("t_S", [JANUARY, FEBRUARY, UNDATED_PERIOD]).select("id"),
        [(3,), (6,)],
    )


def test_join_rules_rewrite_only_partitions_with_deleted_rows(table, source, warehouse):
    land_table(source, warehouse, SPEC, HORIZONS, NOW, Findings())
    lookup_tables = {"gone": warehouse.replace("gone_S", table("id int", (3,), (6,)))}
    parent_rule = {
        "parent_table": "gone",
        "join_condition": "t.id = gone.id",
        "delete_parent_filter": "true",
    }
    assert changed_by(
        warehouse, lambda: purge(warehouse, lookup_tables, **parent_rule)
    ) == {FEBRUARY, UNDATED_PERIOD}
    assert mark(warehouse, "t_S") == at(5)
    script_rule = {
        "other_filter": "true",
        "delete_filter": "id + 1 IN (SELECT id FROM gone) _query_ DELETE FROM gone",
    }
    assert changed_by(
        warehouse, lambda: purge(warehouse, lookup_tables, **script_rule)
    ) == {FEBRUARY, APRIL}
    assert purge(
        warehouse, time_filter="true", delete_time_filter="year(day) > 0 OR no_such"
    ) == [FindingStatus.INVALID]
    assert_rows_equal(warehouse.table("t_S").select("id"), [(1,), (4,)])


@pytest.mark.parametrize(
    ("condition", "aged", "on_the_boundary"),
    [
        ("add_months(t.day, 25) < DATE'2027-03-01'", {JANUARY}, set()),
        ("NOT (day >= '2025-02-02')", {JANUARY}, {FEBRUARY}),
        ("day IS NULL OR month(day) = 3", {MARCH, UNDATED_PERIOD}, set()),
        ("day < '2025-03-01' AND value = 'x'", set(), {JANUARY, FEBRUARY}),
        (
            "NOT (day > '2025-01-31' AND value = 'x')",
            {JANUARY},
            {FEBRUARY, MARCH, UNDATED_PERIOD},
        ),
        ("rand() < 2", set(), {JANUARY, FEBRUARY, MARCH, UNDATED_PERIOD}),
    ],
)
def test_find_periods_to_purge_returns_expired_and_boundary_partitions(
    spark, condition, aged, on_the_boundary
):
    assert find_periods_to_purge(
        spark, "t", "day", [JANUARY, FEBRUARY, MARCH, UNDATED_PERIOD], [condition]
    ) == (aged, on_the_boundary)


def test_partitioning_requires_date_column(source, warehouse):
    findings = Findings()
    land_table(
        source,
        warehouse,
        replace(SPEC, policy=replace(POLICY, period="value")),
        HORIZONS,
        NOW,
        findings,
    )
    assert [finding.status for finding in findings] == [
        FindingStatus.INVALID
    ] and not warehouse.exists("t_S")


def test_watermark_tracks_appends_and_swaps_without_table_scan(table, warehouse):
    warehouse.replace("t", table(ROW_SCHEMA, (1, None, "", None)))
    assert warehouse.mark_of("t") is None
    warehouse.append("t", table(ROW_SCHEMA, (2, None, "", at(9))))
    assert mark(warehouse, "t") == at(9)
    warehouse.stage("t", table(ROW_SCHEMA, (3, None, "", at(3).replace(microsecond=7))))
    warehouse.swap("t")
    corrupt_input_files(warehouse.table("t"))
    assert mark(warehouse, "t") == at(3).replace(microsecond=7)
