"""Test helpers for comparing Spark results with DuckDB and inspecting query plans."""

import io
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from veilhouse.sources.schemas import FIXED_SCHEMAS

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in FIXED_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(name)
    return connection


def to_multiset(rows: DataFrame | pa.Table | Iterable) -> Counter:
    """Convert rows to a multiset of tuples, rounding floats to nine significant digits."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(tuple(map(_normalize_value, row)) for row in rows)


def assert_rows_equal(
    actual: DataFrame | pa.Table | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    extra = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert not (
        extra or missing
    ), f"{len(extra)} surplus: {extra[:3]}; {len(missing)} missing: {missing[:3]}"


def assert_matches_duckdb(
    actual: pa.Table, connection: duckdb.DuckDBPyConnection, sql: str
) -> None:
    """Assert that ``actual`` matches a DuckDB query's column names, type families and rows."""
    expected = connection.sql(sql)
    assert actual.column_names == expected.columns
    assert list(map(_get_type_family, actual.schema.types)) == list(
        map(_get_type_family, pa.table(expected.limit(0)).schema.types)
    )
    assert_rows_equal(actual, expected.fetchall())


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the output of ``df.explain`` as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def find_shuffled_scans(plan: str) -> list[str]:
    """Return the query plan lines for file scans that feed into a shuffle."""
    scans, shuffle_depths = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        shuffle_depths = [d for d in shuffle_depths if d < depth] + [depth] * (
            "hashpartitioning" in line
        )
        scans += [line] * ("FileScan" in line and bool(shuffle_depths))
    return scans


def get_shuffle_write_bytes(df: DataFrame) -> int:
    """Return the total shuffle bytes written by a DataFrame that has already been collected."""
    total = 0
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleBytesWritten").value()
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return total


def _get_type_family(data_type: pa.DataType) -> str:
    """Describe a type, ignoring engine-specific numeric width. DuckDB sums integers to zero-scale decimals."""
    if pa.types.is_integer(data_type) or pa.types.is_decimal(data_type):
        return f"number with {getattr(data_type, 'scale', 0)} decimals"
    return str(data_type)


def _normalize_value(value):
    if isinstance(value, float) and math.isfinite(value):
        return float(f"{value:.9g}")
    return tuple(value) if isinstance(value, list) else value
