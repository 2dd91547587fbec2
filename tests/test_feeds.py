"""Tests that schema drift and missing feeds are reported without corrupting stored data. All faults are synthetic."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal
from veilhouse import FolderSource, Horizons, TablePolicy, TableSpec
from veilhouse.errors import SchemaError
from veilhouse.operators.changes import upsert
from veilhouse.plans.findings import Findings, FindingStatus
from veilhouse.plans.loading import land_table, merge_change_feed
from veilhouse.streaming.launch import StreamLauncher, read_stream
from veilhouse.streaming.merging import stream_delta

ROW_SCHEMA = (
    "source_system string, id int, amount decimal(9,2), change_ts timestamp_ntz"
)
SPEC = TableSpec("t", "S", policy=TablePolicy.of(["id"], keys=["id"]))
LANDED, CHANGED, NOW = (datetime(2025, month, 1) for month in (1, 2, 3))
STORED_ROWS = [("S", key, Decimal(1), LANDED) for key in (1, 2, 3)]
TORN = b"PAR1 and then nothing"

INVALID_FEED_CASES = {
    "lacks a value": (
        lambda df: df.drop("amount"),
        FindingStatus.MISSING_COLUMN,
        "amount",
    ),
    "lacks the flag": (
        lambda df: df.drop("dml_flag"),
        FindingStatus.MISSING_COLUMN,
        "dml_flag",
    ),
    "sends text": (
        lambda df: df.withColumn("amount", lit("2")),
        FindingStatus.CHANGED_TYPE,
        "amount",
    ),
}


@pytest.fixture
def deliver(table, tmp_path):
    def write_change_file(key: int, transform=lambda df: df, system: str = "S") -> str:
        df = table(
            f"{ROW_SCHEMA}, change_seq bigint, dml_flag string",
            (system, key, Decimal(2), CHANGED, key, "U"),
        )
        folder = f"{tmp_path}/t_history.parquet/source_system={system}/delivery={key}"
        transform(df.drop("source_system")).coalesce(1).write.parquet(folder)
        return folder

    return write_change_file


@pytest.fixture
def merged(spark, table, warehouse, tmp_path):
    def run_merge(load_ts: datetime = NOW) -> Findings:
        merge_change_feed(
            FolderSource(spark, str(tmp_path)),
            warehouse,
            SPEC,
            load_ts,
            findings := Findings(),
        )
        return findings

    warehouse.replace("t_S", table(ROW_SCHEMA, *STORED_ROWS))
    return run_merge


@pytest.mark.parametrize(
    ("kind", "damaged"),
    [
        *((kind, 2) for kind in INVALID_FEED_CASES),
        ("sends text", 1),
        ("lacks the flag", 1),
    ],
)
def test_file_with_schema_drift_is_reported_and_aborts_merge(
    deliver, merged, warehouse, kind, damaged
):
    apply_drift, status, column = INVALID_FEED_CASES[kind]
    folders = {
        key: deliver(key, apply_drift) if key == damaged else deliver(key)
        for key in (1, 2, 3)
    }
    (finding,) = merged()
    assert (finding.status, finding.column) == (status, column) and folders[
        damaged
    ] in finding.file
    assert_rows_equal(warehouse.table("t_S"), STORED_ROWS)


def test_full_load_validates_required_columns_in_every_file(
    spark, table, merged, warehouse, tmp_path
):
    def run_full_load(spec: TableSpec) -> list[tuple]:
        land_table(
            FolderSource(spark, str(tmp_path)),
            warehouse,
            spec,
            Horizons(NOW.date()),
            NOW,
            findings := Findings(),
        )
        return [
            (finding.status, finding.column, Path(finding.file).parent.name)
            for finding in findings
        ]

    table(ROW_SCHEMA, *STORED_ROWS).drop("amount").write.parquet(
        f"{tmp_path}/t.parquet/part=1"
    )
    table(ROW_SCHEMA, *STORED_ROWS).write.parquet(f"{tmp_path}/t.parquet/part=2")
    spec_without_amount = replace(
        SPEC, policy=TablePolicy.of(["id", "amount"], not_required=["amount"])
    )
    for spec in (SPEC, replace(spec_without_amount, other_filter="t.amount > 0")):
        assert run_full_load(spec) == [
            (FindingStatus.MISSING_COLUMN, "amount", "part=1")
        ]
    assert_rows_equal(warehouse.table("t_S"), STORED_ROWS)
    assert run_full_load(spec_without_amount) == [] and warehouse.table(
        "t_S"
    ).count() == 2 * len(STORED_ROWS)


@pytest.mark.parametrize("name", ["torn.parquet", "at-the-start.parquet"])
def test_corrupt_file_is_reported(deliver, merged, warehouse, name):
    Path(deliver(1), name).write_bytes(TORN)
    (finding,) = merged()
    assert (finding.status, Path(finding.file).name) == (
        FindingStatus.UNREADABLE_FILE,
        name,
    )
    assert_rows_equal(warehouse.table("t_S"), STORED_ROWS)


def test_merge_ignores_corrupt_first_file_from_another_system(
    deliver, merged, warehouse
):
    Path(deliver(1, system="A"), "at-the-start.parquet").write_bytes(TORN)
    deliver(2)
    assert merged() == []
    assert_rows_equal(
        warehouse.table("t_S").select("id", "amount"), [(1, 1), (2, 2), (3, 1)]
    )


def test_snapshot_and_feed_with_no_readable_files_are_reported(
    spark, merged, warehouse, tmp_path
):
    file_names = ["t.parquet", "t_history.parquet"]
    for name in file_names:
        (tmp_path / name).write_bytes(TORN)
    land_table(
        FolderSource(spark, str(tmp_path)),
        warehouse,
        SPEC,
        Horizons(NOW.date()),
        NOW,
        findings := Findings(),
    )
    actual = [
        (finding.status, Path(finding.file).name) for finding in findings + merged()
    ]
    assert actual == [(FindingStatus.UNREADABLE_FILE, name) for name in file_names]
    assert_rows_equal(warehouse.table("t_S"), STORED_ROWS)


def test_merge_ignores_column_order_extra_columns_and_drift_in_other_systems(
    deliver, merged, warehouse
):
    deliver(1)
    deliver(2, lambda df: df.select(lit(0).alias("unknown"), *reversed(df.columns)))
    deliver(3, INVALID_FEED_CASES["sends text"][0], system="T")
    assert merged() == []
    assert warehouse.table("t_S").columns == [
        "source_system",
        "id",
        "amount",
        "change_ts",
        "dml_flag",
    ]
    assert_rows_equal(
        warehouse.table("t_S").select("id", "amount"), [(1, 2), (2, 2), (3, 1)]
    )


def test_future_watermark_is_reported_without_skipping_table(deliver, merged):
    deliver(1)
    (finding,) = merged(datetime(2024, 1, 1))
    assert finding.status is FindingStatus.FUTURE_MARK and not finding.is_skip


def test_missing_feed_is_reported_only_for_previously_merged_table(merged, warehouse):
    assert merged() == []
    warehouse.replace("t_S", warehouse.table("t_S").withColumn("dml_flag", lit("U")))
    assert [finding.status for finding in merged()] == [FindingStatus.MISSING_FEED]


def test_upsert_rejects_column_type_change(table):
    target_df = table(ROW_SCHEMA, *STORED_ROWS)
    with pytest.raises(SchemaError, match="amount as string"):
        upsert(
            target_df, target_df.withColumn("amount", lit("2")), ["id"], ["change_ts"]
        )


def test_stream_fails_on_schema_drift_and_resumes_after_file_is_fixed(
    spark, deliver, merged, warehouse, tmp_path
):
    def run_stream() -> None:
        changes_df = read_stream(spark, feed_path, schema)
        stream_delta(
            changes_df, warehouse, "t_S", ["id"], StreamLauncher(f"{tmp_path}/progress")
        ).awaitTermination()

    deliver(1)
    schema = spark.read.parquet(feed_path := f"{tmp_path}/t_history.parquet").schema
    run_stream()
    (drifted_file,) = Path(deliver(2, INVALID_FEED_CASES["lacks a value"][0])).glob(
        "*.parquet"
    )
    with pytest.raises(
        StreamingQueryException, match=f"{drifted_file.name} lacks the column amount"
    ):
        run_stream()
    assert_rows_equal(
        warehouse.table("t_S").select("id", "amount"), [(1, 2), (2, 1), (3, 1)]
    )

    (valid_file,) = Path(deliver(3)).glob("*.parquet")
    for pattern in ("{}", ".{}.crc"):
        target_path, source_path = (
            file.with_name(pattern.format(file.name))
            for file in (drifted_file, valid_file)
        )
        target_path.write_bytes(source_path.read_bytes())
    run_stream()
    assert_rows_equal(
        warehouse.table("t_S").select("id", "amount"), [(1, 2), (2, 1), (3, 2)]
    )
