"""Derive the dependency order of catalog tables from their parent-child relationships."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from veilhouse.catalog.control import TABLE_KEY, ControlCatalog
from veilhouse.conventions import SYSTEM
from veilhouse.functions.logic import is_true
from veilhouse.sources.scratch import materialize_with_count


def table_dependency_order(catalog: ControlCatalog) -> DataFrame:
    """Return the ``depth``, ``ancestor_count`` and ``in_cycle`` flag for each requested table.

    Purging in descending depth order processes children before their parents. The depth is null if
    the table or any of its ancestors is in a cycle, since no topological order exists in that case.
    """
    tables = catalog.requests.select(*TABLE_KEY).distinct()
    edges = catalog.requests.select(
        *TABLE_KEY, col("parent_table").alias("ancestor"), lit(1).alias("length")
    )
    edges = edges.join(
        tables.withColumnRenamed("table_name", "ancestor"),
        [SYSTEM, "ancestor"],
        "left_semi",
    )
    paths = edges.unionByName(
        tables.withColumns({"ancestor": col("table_name"), "length": lit(0)})
    )

    # Invariant: `paths` holds the longest walk of at most `max_hops` edges from each table to each ancestor.
    max_hops, prev_pair_count = 1, None
    while True:
        paths, pair_count = materialize_with_count(_double_paths(paths), lit(True))
        max_hops *= 2
        if (
            pair_count == prev_pair_count
            and _summary(paths).filter(col("depth") >= max_hops).isEmpty()
        ):
            return _summary(paths)
        prev_pair_count = pair_count


def _double_paths(paths: DataFrame) -> DataFrame:
    ancestor_paths = paths.selectExpr(
        SYSTEM, "table_name AS ancestor", "ancestor AS further", "length AS rest"
    )
    return (
        paths.join(ancestor_paths, [SYSTEM, "ancestor"])
        .groupBy(*TABLE_KEY, col("further").alias("ancestor"))
        .agg(F.max(col("length") + col("rest")).alias("length"))
    )


def _summary(paths: DataFrame) -> DataFrame:
    is_self = col("ancestor") == col("table_name")
    cyclic = paths.filter(is_self & (col("length") > 0)).select(
        SYSTEM, "ancestor", lit(True).alias("cyclic")
    )
    return (
        paths.join(cyclic, [SYSTEM, "ancestor"], "left")
        .groupBy(*TABLE_KEY)
        .agg(
            when(count("cyclic") == 0, F.max("length")).alias("depth"),
            count_if(~is_self).alias("ancestor_count"),
            bool_or(is_self & is_true(col("cyclic"))).alias("in_cycle"),
        )
    )
