"""Tests for catalog-defined tables and incomplete sources. All tables and users are synthetic."""

from datetime import datetime

import pytest
from veilhouse import FolderSource
from veilhouse.errors import SchemaError
from veilhouse.frames import union_all
from veilhouse.sources.schemas import CONTROL_TABLES, DATA_TABLES

CHANGED_AT = datetime(2025, 1, 1)
CLIENT_SCHEMA = "source_system string, client string"
VENDOR_SCHEMA = "source_system string, tenant string, id int, contact string"
CHANGE_SCHEMA = (
    f"{VENDOR_SCHEMA}, change_ts timestamp_ntz, change_seq bigint, dml_flag string"
)


@pytest.fixture
def folder(table, tmp_path) -> str:
    """Write an unpartitioned source whose catalog requests vendors, the identity tables and one missing table."""
    tables = {
        "vendors": table(
            VENDOR_SCHEMA, *2 * [("S", "1", 1, "ANN"), ("S", "1", 2, "ANN")]
        ),
        "user_accounts": table(
            DATA_TABLES["user_accounts"], ("JOB", "S", "1", "B", "Z")
        ),
        "zone_defaults": table(
            f"{CLIENT_SCHEMA}, default_tzone string", ("S", "1", "HOME")
        ),
        "zones": table(
            f"{CLIENT_SCHEMA}, tzone string, zone_rule string, dst_rule string",
            ("S", "1", "Z", "P2", None),
        ),
        "zone_offsets": table(
            f"{CLIENT_SCHEMA}, zone_rule string, utc_sign string, utc_diff string",
            ("S", "1", "P2", "+", "020000"),
        ),
    }
    control_tables = {
        "table_requests": table(
            "source_system string, table_name string, other_filter string, delete_filter string",
            ("S", "vendors", "true", "contact = 'GONE'"),
            *(("S", name, None, None) for name in [*tables, "refunds"][1:]),
        ),
        "column_policies": table(
            "column_name string, is_key string, mask_class int, is_client string",
            *[("tenant", "X", 0, "X"), ("id", "X", 0, ""), ("contact", "", 2, "")],
        ).selectExpr("*", "'S' AS source_system", "'vendors' AS table_name"),
        "source_systems": table(
            "source_system string, has_delta int, has_timezone int, has_filter int, anon_tables array<string>",
            ("S", 1, 1, 1, ["vendors"]),
        ),
    }
    tables |= {
        name: union_all([table(CONTROL_TABLES[name]), df])
        for name, df in control_tables.items()
    }
    changes = [
        ("S", "1", 2, "JOB", CHANGED_AT, 1, "U"),
        ("S", "1", 3, "GONE", CHANGED_AT, 2, "I"),
    ]
    tables["vendors_history"] = table(CHANGE_SCHEMA, *changes)
    for name, df in tables.items():
        df.coalesce(1).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path)


def test_rejects_fixed_schema_table_with_missing_column(spark, sample_dir, tmp_path):
    FolderSource(spark, sample_dir).table("doc_history").drop("amount").write.parquet(
        f"{tmp_path}/doc_history.parquet"
    )
    with pytest.raises(SchemaError, match="lacks the columns amount"):
        FolderSource(spark, str(tmp_path)).table("doc_history")
