"""Shared dates, policies and load specs for the purchasing jobs."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import SparkSession

from veilhouse.functions.horizons import Horizons
from veilhouse.sources.folder import Feed, FolderSource
from veilhouse.sources.schemas import DATA_TABLES, DOCUMENT_KEY
from veilhouse.specs import MaskClass, TablePolicy, TableSpec

HEADERS = "doc_headers"
LINES = "doc_lines"
HISTORY = "doc_history"
RUN_LOG = "run_log"
DOCUMENT_TABLES = (HEADERS, LINES)
MAIN_SYSTEMS = ("S01", "S02", "S03", "S04")

SNAPSHOT_TS = datetime(2025, 4, 1)
SNAPSHOT_DAY = SNAPSHOT_TS.date()
DELTA_TS = datetime(2025, 7, 1)
HORIZONS = Horizons(as_of=date(2025, 6, 30))

LINE_KEY = ("source_system", "client_no", "doc_id", "line_no")
LINE_HEADER_JOIN_CONDITION = (
    "doc_lines.client_no = doc_headers.client AND doc_lines.doc_id = doc_headers.doc_id"
)
TABLE_KEYS = {HEADERS: DOCUMENT_KEY, LINES: LINE_KEY}
HEADER_FEED = {HEADERS: Feed(HISTORY, DOCUMENT_KEY)}

# Schema of the row key in results that combine headers and lines.
ROW_KEY_SCHEMA = "table_name string, source_system string, client string, doc_id bigint, line_no bigint"

HEADER_MASK_CLASSES = {
    "note": MaskClass.NULL,
    "created_by": MaskClass.USER,
    "changed_by": MaskClass.USER_ORG,
    "approved_by": MaskClass.BOT_ONLY,
    "vendor_no": MaskClass.HASH,
}
LINE_MASK_CLASSES = {
    "line_text": MaskClass.NULL,
    "received_by": MaskClass.USER,
    "requested_by": MaskClass.USER_ORG,
    "shipper_no": MaskClass.HASH,
}


def build_source_with_header_feed(spark: SparkSession, data_dir: str) -> FolderSource:
    """Build a source for the purchasing tables in ``data_dir``, with a change feed for the headers only."""
    return FolderSource(spark, data_dir, DATA_TABLES, HEADER_FEED)


def row_key_exprs(table: str) -> list[str]:
    """Return SQL expressions that select the ``ROW_KEY_SCHEMA`` columns from the headers or lines table."""
    client, line_no = (
        ("client_no", "line_no")
        if table == LINES
        else ("client", "CAST(NULL AS BIGINT)")
    )
    return [
        f"'{table}' AS table_name",
        "source_system",
        f"{client} AS client",
        "doc_id",
        f"{line_no} AS line_no",
    ]


def header_policy(columns: Sequence[str]) -> TablePolicy:
    """Return the default masking policy for the given document header columns."""
    mask_classes = {
        name: mask_class
        for name, mask_class in HEADER_MASK_CLASSES.items()
        if name in columns
    }
    return TablePolicy.of(
        columns, mask_classes, DOCUMENT_KEY, not_required=["terminal"]
    )


def line_policy(columns: Sequence[str]) -> TablePolicy:
    """Return the default masking policy for the document line columns."""
    return TablePolicy.of(
        columns, LINE_MASK_CLASSES, LINE_KEY, not_required=["bin_code"]
    )


def header_spec(
    columns: Sequence[str], months: int | None = None, other_filter: str | None = None
) -> TableSpec:
    """Return the load spec for the headers, optionally limited to document dates within the ``months`` horizon."""
    time_filter = months and f"doc_headers.doc_date >= :start_date_{months}"
    spec = TableSpec(
        HEADERS,
        policy=header_policy(columns),
        time_filter=time_filter,
        other_filter=other_filter,
    )
    return spec.bound(HORIZONS)
