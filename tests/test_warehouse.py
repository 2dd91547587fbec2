"""Tests for warehouse tables, views, scratch storage and folder sources."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal
from veilhouse import ControlCatalog, FolderSource, Warehouse
from veilhouse.errors import SchemaError, VeilhouseError
from veilhouse.sources.scratch import materialize, new_scratch_path
from veilhouse.sources.warehouse import ObjectType


def get_input_paths(df: DataFrame) -> set[Path]:
    return {Path(urlparse(uri).path) for uri in df.inputFiles()}


def test_replacing_table_from_itself_does_not_affect_existing_readers(spark, warehouse):
    original_df = warehouse.replace("t", spark.range(3))
    assert_rows_equal(
        warehouse.replace("t", original_df.filter("id > 0")), [(1,), (2,)]
    )
    assert original_df.count() == 3


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.replace("t", spark.range(2))
    with pytest.raises(PySparkException):
        warehouse.replace("t", spark.range(100).selectExpr("1 DIV (id - 99) AS id"))
    assert_rows_equal(warehouse.table("t"), [(0,), (1,)])


def test_swap_keeps_previous_version_and_is_idempotent(spark, warehouse):
    for row_count in (1, 2, 3):
        warehouse.stage("t", spark.range(row_count))
        assert (
            warehouse.table("t").count() if warehouse.exists("t") else 0
        ) == row_count - 1
        warehouse.swap("t")
        warehouse.swap("t")
    assert {name: warehouse.table(name).count() for name in warehouse.objects()} == {
        "t": 3,
        "t_OLD": 2,
    }


def test_added_column_propagates_to_views_without_rewriting_files(spark, warehouse):
    original_files = warehouse.replace("t", spark.range(1)).inputFiles()
    warehouse.publish_view("v", f"SELECT * FROM {warehouse.qualified('t')}")
    for _ in range(2):
        warehouse.ensure_columns("t", StructType().add("flag", "string"))
    assert_rows_equal(warehouse.table("v"), [(0, None)])
    assert sorted(warehouse.table("t").inputFiles()) == sorted(original_files)


def test_reopened_warehouse_preserves_case_and_special_characters_in_names(
    spark, warehouse
):
    names = ["Orders_S1", "orders_s1", "/odd name's {S1}", "_odd_name_s__s1_"]
    for i, name in enumerate(names):
        warehouse.publish_view(name, f"SELECT {i} AS number")
    reopened = Warehouse(spark, warehouse.database, warehouse.location)
    assert [reopened.table(name).first().number for name in reversed(names)] == [
        3,
        2,
        1,
        0,
    ]
    assert reopened.objects() == dict.fromkeys(names, ObjectType.VIEW)


def test_replace_by_system_writes_one_table_per_system(table, warehouse):
    df = table("source_system string, id int", ("A", 1), ("a/b", 2), ("", 3))
    assert warehouse.replace_by_system("t_{}".format, df, ["IDLE"]) == [
        "",
        "A",
        "IDLE",
        "a/b",
    ]
    assert_rows_equal(warehouse.table("t_a/b"), [("a/b", 2)])
    assert warehouse.table("t_IDLE").isEmpty()


def test_retired_folders_contain_exactly_the_unreferenced_files(table, warehouse):
    warehouse.replace_by_system(
        "t_{}".format, table("source_system string", ("A",), ("B",))
    )
    for _ in range(2):
        warehouse.replace("t_A", warehouse.table("t_A"))
    referenced_files = {
        file
        for name in warehouse.objects()
        for file in get_input_paths(warehouse.table(name))
    }
    retired_files = {
        file
        for folder in warehouse.retired_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    assert len(warehouse.retired_folders()) == 2
    assert (
        retired_files
        == set(Path(warehouse.location).rglob("*.parquet")) - referenced_files
    )


def test_wrong_catalog_does_not_report_active_files_as_retired(spark, warehouse):
    warehouse.replace("t", spark.range(1))
    assert (
        Warehouse(
            spark, f"{warehouse.database}_mistyped", warehouse.location
        ).retired_folders()
        == []
    )
    warehouse.drop("t")
    with pytest.raises(VeilhouseError, match="right metastore"):
        warehouse.retired_folders()


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert {
        file.is_relative_to(checkpoint_dir)
        for file in get_input_paths(materialize(spark.range(3)))
    } == {True}


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(VeilhouseError, match="spark.checkpoint.dir"):
        new_scratch_path(mock_spark, "rows")


def test_rejects_control_table_with_missing_column(spark, sample_dir, tmp_path):
    policies_df = FolderSource(spark, sample_dir).table("column_policies")
    policies_df.drop("mask_class").write.parquet(
        str(tmp_path / "column_policies.parquet")
    )
    with pytest.raises(SchemaError, match="mask_class"):
        ControlCatalog.read(FolderSource(spark, tmp_path)).policies.count()


def test_object_listing_excludes_concurrently_dropped_temp_view(
    spark, table, warehouse, monkeypatch
):
    def simulate_dropped_temp_view(statement: str) -> DataFrame:
        return original_sql(statement).replace(True, False)

    original_sql = spark.sql
    warehouse.replace("kept", table("id int", (1,)))
    table("id int").createTempView("fleeting")
    monkeypatch.setattr(spark, "sql", simulate_dropped_temp_view)
    try:
        assert warehouse.objects() == {"kept": ObjectType.TABLE}
    finally:
        spark.catalog.dropTempView("fleeting")
