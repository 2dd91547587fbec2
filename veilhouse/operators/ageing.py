"""Period pruning: determine from the month alone whether a delete condition matches all, some or none of its rows."""

from collections.abc import Collection, Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, explode_outer, expr, lit

from veilhouse.functions.logic import all_of, any_of, is_true
from veilhouse.operators.conditions import children_of, columns_in, parsed, text_of
from veilhouse.sources.periods import PERIOD_COLUMN, period_to_dates
from veilhouse.sources.scratch import create_local_dataframe


def find_periods_to_purge(
    spark: SparkSession,
    table: str,
    column: str,
    periods: Collection[int],
    conditions: Sequence[str],
) -> tuple[set[int], set[int]]:
    """Return the periods in which every row matches a condition, and the other periods in which some rows may match.

    No table data is read. Deterministic predicates that depend only on the date ``column`` are evaluated for each
    day of each month, whatever functions they use. All other predicates are treated as unknown.
    """
    date_column_names = {column.lower(), f"{table}.{column}".lower()}

    def evaluate_predicate(node: JavaObject, expected: bool) -> tuple[Column, Column]:
        """Return whether the node must, and whether it may, evaluate to ``expected`` on a given day."""
        node_type = node.nodeName()
        if node_type == "Not":
            return evaluate_predicate(node.child(), not expected)
        if node_type in ("And", "Or"):
            combine = all_of if (node_type == "And") == expected else any_of
            return tuple(
                map(
                    combine,
                    zip(
                        *(
                            evaluate_predicate(child, expected)
                            for child in children_of(node)
                        )
                    ),
                )
            )
        if columns_in(node) <= date_column_names and (
            predicate_sql := text_of(spark, node)
        ):
            if (
                days.selectExpr(predicate_sql)
                ._jdf.queryExecution()
                .analyzed()
                .deterministic()
            ):
                return (is_true(expr(predicate_sql) == expected),) * 2
        return lit(False), lit(True)

    months = create_local_dataframe(spark, zip(periods), f"{PERIOD_COLUMN} int")
    days = (
        months.select(
            PERIOD_COLUMN,
            explode_outer(period_to_dates(col(PERIOD_COLUMN))).alias(column),
        )
        .coalesce(1)
        .alias(table)
    )
    evaluations = [
        evaluate_predicate(parsed(spark, condition), True) for condition in conditions
    ]
    must_match, may_match = (any_of(pair[i] for pair in evaluations) for i in (0, 1))
    per_period = (
        days.groupBy(PERIOD_COLUMN)
        .agg(bool_and(must_match), bool_or(may_match))
        .collect()
    )
    expired_periods = {period for period, is_expired, _ in per_period if is_expired}
    return (
        expired_periods,
        {period for period, _, may_have_matches in per_period if may_have_matches}
        - expired_periods,
    )
