"""Tests for JDBC reads, using an embedded in-memory Derby database that needs no server or port."""

import json
import uuid
from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.model import ReferenceModel
from tests.support import assert_rows_equal
from veilhouse import FolderSource, TablePolicy, TableSpec
from veilhouse.analytics.quality import fill_profile

ORDER = (
    "id bigint, text string, amount decimal(15,2), day date, change_ts timestamp_ntz"
)
ORDERS = [
    (None, "no id", None, None, None),
    (
        -5,
        "Grüße 😀 ",
        Decimal("-0.01"),
        date(1950, 1, 1),
        datetime(2025, 3, 30, 2, 30, 0, 123456),
    ),
    (7, "", Decimal("9999999999999.99"), date(2199, 1, 1), datetime(2025, 1, 1)),
    (10**12, " ", None, None, None),
]
CHANGED_ORDER = (7, "changed", None, None, datetime(2025, 4, 1))
SPEC = TableSpec(
    "orders",
    "S",
    "Raw 1",
    ("V_CUSN_orders",),
    policy=TablePolicy.of(["id"], keys=["id"]),
)


@pytest.fixture(scope="module")
def url(spark, tmp_path_factory) -> str:
    log_path = tmp_path_factory.mktemp("derby") / "derby.log"
    spark._jvm.java.lang.System.setProperty("derby.stream.error.file", str(log_path))
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def test_run_reads_tables_and_identities_over_jdbc(
    spark, url, sample_dir, warehouse, veilhouse, stored_in, tmp_path
):
    file_source = FolderSource(spark, sample_dir)
    for name in ("table_requests", "column_policies", "source_systems", "client_zones"):
        file_source.snapshot("S01", name).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    jdbc_tables = {
        name: f"V_CUSN_{name}"
        for name in ("doc_headers", "user_accounts", "user_org", "departments")
    }
    for name, jdbc_table in (
        jdbc_tables | {"doc_history": "V_HIST_doc_headers", "bot_list": "bot_list"}
    ).items():
        file_source.snapshot("S01", name).write.jdbc(url, f'RAW_S01."{jdbc_table}"')

    # Disable predicate pushdown: Spark writes strings to Derby as CLOB, which Derby cannot compare.
    (tmp_path / "database.json").write_text(
        json.dumps({"options": {"url": url, "pushDownPredicate": "false"}})
    )
    run_args = "--systems S01 --tables V_CUSN_doc_headers --steps 1 2 3 7 --as-of 2025-06-30".split()
    assert (
        veilhouse(
            "run",
            "--data",
            tmp_path,
            "--jdbc",
            tmp_path / "database.json",
            *stored_in,
            *run_args,
        )[0]
        == 0
    )

    model = ReferenceModel(sample_dir)
    view_name = "doc_headers_S01_ANON"
    model.land("S01", "doc_headers")
    model.merge()
    model.publish_masked()
    assert_rows_equal(
        fill_profile(spark, {view_name: warehouse.table(view_name)}),
        model.fill_profile([view_name]),
    )
