"""Data quality checks and profiling for source tables and published views."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    trim,
    when,
)

from veilhouse.conventions import CHANGE_SEQ, DML_FLAG, SYSTEM
from veilhouse.frames import fingerprint, union_all
from veilhouse.functions.logic import any_of, is_true
from veilhouse.functions.sql import literal, quoted
from veilhouse.operators.directory import CLIENT_KEY, USER_KEY
from veilhouse.sources.schemas import DOCUMENT_KEY
from veilhouse.sources.scratch import create_local_dataframe

_VIEW_COLUMN = "view_name string, ordinal int, column_name string"
_TOTAL = "decimal(38,3)"


def check_source_integrity(
    headers: DataFrame, lines: DataFrame, feed: DataFrame
) -> DataFrame:
    """Count uniqueness and referential integrity ``violations`` in the document tables per system and ``check_name``.

    Counts from each table are unioned and summed by document key instead of joined, so hot keys
    are partially aggregated before the shuffle.
    """
    duplicate_count = count("*") - 1
    grouped_lines = lines.groupBy(
        SYSTEM, col("client_no").alias("client"), "doc_id", "line_no"
    )
    grouped_changes = feed.groupBy(*DOCUMENT_KEY, CHANGE_SEQ)
    counts = union_all(
        [
            headers.select(*DOCUMENT_KEY, lit(1).alias("headers")),
            headers.select(
                SYSTEM,
                "client",
                col("ref_doc_id").alias("doc_id"),
                lit(1).alias("links"),
            ).dropna(),
            grouped_lines.agg(
                lit(1).alias("lines"), duplicate_count.alias("line_copies")
            ),
            grouped_changes.agg(
                lit(1).alias("changes"),
                duplicate_count.alias("change_copies"),
                count_if(col(DML_FLAG) == "I").alias("inserts"),
            ),
        ]
    )
    count_cols = (
        "headers",
        "links",
        "lines",
        "line_copies",
        "changes",
        "change_copies",
        "inserts",
    )
    per_document = counts.groupBy(*DOCUMENT_KEY).agg(
        *(F.expr(f"coalesce(sum({c}), 0) AS {c}") for c in count_cols)
    )
    checks = {
        "repeated_lines": "sum(line_copies)",
        "repeated_changes": "sum(change_copies)",
        "orphan_lines": "sum(if(headers = 0, lines, 0))",
        "headers_without_lines": "sum(if(lines = 0, headers, 0))",
        "dangling_refs": "sum(if(headers = 0, links, 0))",
        "changes_without_origin": "count_if(changes > 0 AND headers = 0 AND inserts = 0)",
    }
    per_system = per_document.groupBy(SYSTEM).agg(
        *(F.expr(expr).alias(name) for name, expr in checks.items())
    )
    return per_system.unpivot(SYSTEM, list(checks), "check_name", "violations")


def check_key_quality(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Report per system whether ``keys`` uniquely identify rows, as a merge assumes.

    ``ambiguous_keys`` counts keys with conflicting rows, of which a merge would keep only one.
    Rows are compared by fingerprint to avoid shuffling their non-key columns.
    """
    per_key = df.groupBy(*map(quoted, dict.fromkeys([SYSTEM, *keys]))).agg(
        count("*").alias("_rows"),
        (F.min(fingerprint(df)) != F.max(fingerprint(df))).alias("_differ"),
    )
    return per_key.groupBy(SYSTEM).agg(
        F.sum("_rows").alias("row_count"),
        count("*").alias("key_count"),
        count_if("_differ").alias("ambiguous_keys"),
        count_if(any_of(col(quoted(key)).isNull() for key in keys)).alias(
            "keys_with_null"
        ),
    )


def zone_coverage(accounts: DataFrame, client_zones: DataFrame) -> DataFrame:
    """Count accounts per client and time zone, and flag whether the client has rules for that zone."""
    zone = coalesce("tzone", "default_tzone")
    per_zone = (
        accounts.select(*USER_KEY, "tzone")
        .distinct()
        .groupBy(*CLIENT_KEY, "tzone")
        .count()
    )
    return per_zone.join(client_zones, CLIENT_KEY, "left").select(
        *CLIENT_KEY,
        zone.alias("timezone"),
        col("tzone").isNull().alias("is_default"),
        col("count").alias("accounts"),
        is_true(array_contains("zones.tzone", trim(zone))).alias("is_known"),
    )


def row_counts(
    spark: SparkSession, label_schema: str, tables: Mapping[tuple, DataFrame | None]
) -> DataFrame:
    """Return the ``row_count`` of each label's table, or null if it has none. All tables are counted in one job."""
    label_rows = [
        (*label, index, df is not None)
        for index, (label, df) in enumerate(tables.items())
    ]
    labels = create_local_dataframe(
        spark, label_rows, f"{label_schema}, label_no int, has_table boolean"
    )
    labeled_dfs = [
        df.selectExpr(f"{index} AS label_no")
        for index, df in enumerate(tables.values())
        if df is not None
    ]
    counts = (
        union_all([create_local_dataframe(spark, [], "label_no int"), *labeled_dfs])
        .groupBy("label_no")
        .count()
    )
    row_count_expr = "if(has_table, coalesce(count, 0), NULL) AS row_count"
    return labels.join(counts, "label_no", "left").selectExpr(
        *labels.columns[:-2], row_count_expr
    )


def fill_profile(spark: SparkSession, views: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and non-null ``filled_count`` for each view and column."""
    return _aggregate_per_column(
        spark, views, "filled_count bigint", lambda column, _: f"count({column})"
    )


def text_profile(spark: SparkSession, views: Mapping[str, DataFrame]) -> DataFrame:
    """Extend ``fill_profile`` with each string column's minimum (``least_text``), to spot-check its masking."""

    def build_agg_sql(column: str, data_type: str) -> str:
        return f"count({column}), CAST({f'min({column})' if data_type == 'string' else 'NULL'} AS string)"

    return _aggregate_per_column(
        spark, views, "filled_count bigint, least_text string", build_agg_sql
    )


def control_totals(spark: SparkSession, views: Mapping[str, DataFrame]) -> DataFrame:
    """Extend ``fill_profile`` with each decimal column's ``value_sum``, to reconcile a view with its source."""

    def build_agg_sql(column: str, data_type: str) -> str:
        return f"count({column}), CAST({f'sum({column})' if data_type.startswith('decimal') else 'NULL'} AS {_TOTAL})"

    return _aggregate_per_column(
        spark, views, f"filled_count bigint, value_sum {_TOTAL}", build_agg_sql
    )


def _aggregate_per_column(
    spark: SparkSession,
    views: Mapping[str, DataFrame],
    schema: str,
    build_agg_sql: Callable[[str, str], str],
) -> DataFrame:
    """Evaluate the SQL aggregates from ``build_agg_sql(column, data_type)`` for every column, in one pass per view."""
    profiles = [
        create_local_dataframe(spark, [], f"{_VIEW_COLUMN}, row_count bigint, {schema}")
    ]
    for view_name, df in views.items():
        struct_exprs = ", ".join(
            f"struct({literal(view_name)}, {ordinal}, {literal(name)}, count(*), {build_agg_sql(quoted(name), data_type)})"
            for ordinal, (name, data_type) in enumerate(df.dtypes, 1)
        )
        per_column = df.agg(F.expr(f"array({struct_exprs})").alias("columns")).select(
            inline("columns")
        )
        profiles.append(per_column.toDF(*profiles[0].columns))
    return union_all(profiles)


def value_profile(spark: SparkSession, views: Mapping[str, DataFrame]) -> DataFrame:
    """Return exact ``filled_count`` and ``distinct_count`` per view and column, plus ``least_text`` for strings."""
    column_metadata = []
    value_dfs = [create_local_dataframe(spark, [], "column_no int, value string")]
    for view_name, df in views.items():
        cast_exprs = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in df.columns)
        exploded = df.selectExpr(f"posexplode(array({cast_exprs})) AS (index, value)")
        value_dfs.append(
            exploded.select(
                (col("index") + len(column_metadata)).alias("column_no"), "value"
            ).dropna()
        )
        for ordinal, (name, data_type) in enumerate(df.dtypes, 1):
            column_metadata.append(
                (view_name, ordinal, name, len(column_metadata), data_type == "string")
            )
    counts = (
        union_all(value_dfs)
        .groupBy("column_no", "value")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("filled_count"),
            count("*").alias("distinct_count"),
            F.min("value").alias("least"),
        )
    )
    return (
        create_local_dataframe(
            spark, column_metadata, f"{_VIEW_COLUMN}, column_no int, is_text boolean"
        )
        .join(counts, "column_no", "left")
        .fillna(0)
        .withColumn("least_text", when(col("is_text"), col("least")))
        .drop("column_no", "is_text", "least")
    )
