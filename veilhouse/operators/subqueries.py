"""Rewrite subqueries that Spark would plan as nested loop joins or broadcast regardless of size.

Subqueries are located with Spark's own SQL parser. Each is evaluated with equi-joins and replaced by a result lookup.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from py4j.java_gateway import JavaObject
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, collect_set, count

from veilhouse.frames import fits_broadcast_unpacked
from veilhouse.functions.sql import (
    ALIAS_PATTERN,
    NAME,
    quoted,
    quoted_list,
    extract_words,
)
from veilhouse.operators.links import Link
from veilhouse.sources.scratch import release_materialized, materialize_with_metrics

# Parse tree nodes between a predicate and its clause under which null is still equivalent to false.
_PASS_THROUGH_NODES = {"LogicalBinary", "ParenthesizedExpression"}
_CLAUSE_NODES = {"SingleExpression", "WhereClause", "HavingClause", "JoinCriteria"}

_FILTERED_TABLE = re.compile(
    rf"select\s+(?:\*|[\w.`]+)\s+from\s+({NAME})(?:{ALIAS_PATTERN})?\s+where\b(.+)",
    re.I | re.S,
)


class SubqueryEvaluator:
    """Evaluates conditions on ``df``, aliased as ``alias``, whose subqueries may reference the named ``tables``."""

    def __init__(self, alias: str, df: DataFrame, tables: Mapping[str, DataFrame]):
        self._spark = df.sparkSession
        self._alias = alias
        self._tables = {**tables, "_judged": df}
        self._stored: list[DataFrame] = []

    def matching(self, condition: str) -> DataFrame:
        """Return the rows that satisfy the condition, with exact Spark SQL semantics. Valid until ``release``."""
        self._select("*", condition)
        # Iterate in reverse: inner subqueries follow their outer one, and a rewrite leaves earlier indexes unchanged.
        for index in reversed(range(len(self._queries_in(condition)))):
            parent_node = (query_node := self._queries_in(condition)[index]).getParent()
            if _get_node_type(parent_node) == "Predicate":
                parent_node = parent_node.getParent()
                replacement = self._membership(
                    condition, parent_node, _get_node_text(condition, query_node)
                )
            elif _get_node_type(
                parent_node
            ) == "Exists" and "Query" not in _iter_ancestor_types(parent_node):
                replacement = self._linked(_get_node_text(condition, query_node))
            else:
                continue
            if replacement:
                span = _get_node_span(parent_node)
                condition = f"{condition[: span.start]} ({replacement}) {condition[span.stop :]}"
        return self._select("*", condition)

    def release(self) -> None:
        """Release the materialized subquery results."""
        release_materialized(*self._stored)

    def _membership(self, condition: str, node: JavaObject, query: str) -> str | None:
        """Rewrite ``values [NOT] IN (query)`` as one equi-join per null pattern in the query, with SQL null semantics.

        A subquery row is a *possible match* if it equals the values wherever neither side is null. It is therefore
        joined on its non-null columns, expanded to every combination of nulls that the values can have there.
        """
        is_negated = node.predicate().errorCapturingNot() is not None
        null_is_false = (
            next(
                node_type
                for node_type in _iter_ancestor_types(node)
                if node_type not in _PASS_THROUGH_NODES
            )
            in _CLAUSE_NODES
        )
        is_nested = "Query" in _iter_ancestor_types(node)
        # A subquery extracted from an enclosing query would lose access to that query's CTEs.
        if (null_is_false and not is_negated) or (
            is_nested and "with" in extract_words(condition)
        ):
            return None
        value_exprs = [
            f"({_get_node_text(condition, value_node)})"
            for value_node in _unpack_tuple(node.valueExpression())
        ]
        try:
            subquery_df = self._sql(query)
        except AnalysisException:
            # The subquery is correlated, so Spark joins on the outer reference.
            return None
        if len(subquery_df.columns) != len(value_exprs):
            return None

        column_names = [f"_listed_{index}" for index in range(len(value_exprs))]
        null_patterns = collect_set(
            array(*(col(name).isNotNull() for name in column_names))
        )
        subquery_df, metrics = materialize_with_metrics(
            subquery_df.toDF(*column_names).distinct(),
            patterns=null_patterns,
            count=count("*"),
        )
        self._stored.append(subquery_df)
        build_exists = partial(
            self._has,
            is_large=not fits_broadcast_unpacked(subquery_df, metrics["count"]),
        )
        expr_by_column = dict(zip(column_names, value_exprs))
        nullable_columns = self._nullable(column_names, value_exprs, is_nested)

        def build_possible_match(pattern: Sequence[bool]) -> str:
            non_null_columns = [
                name for name, is_not_null in zip(column_names, pattern) if is_not_null
            ]
            if not non_null_columns:
                return "true"
            keys_df = subquery_df.filter(
                " AND ".join(
                    f"{name} IS {'NOT ' * (name in non_null_columns)}NULL"
                    for name in column_names
                )
            )
            for name in nullable_columns.intersection(non_null_columns):
                keys_df = keys_df.withColumn(
                    name, F.expr(f"explode(array({name}, NULL))")
                )
            return build_exists(
                keys_df.select(*non_null_columns).distinct(),
                [f"{name} <=> {expr_by_column[name]}" for name in non_null_columns],
            )

        possible_match = (
            " OR ".join(
                map(build_possible_match, sorted(map(list, metrics["patterns"] or ())))
            )
            or "false"
        )
        if null_is_false:
            return f"NOT ({possible_match})"
        exact_match = build_exists(
            subquery_df, [f"{name} = {expr}" for name, expr in expr_by_column.items()]
        )
        return f"{'NOT ' * is_negated}CASE WHEN {exact_match} THEN true WHEN {possible_match} THEN NULL ELSE false END"

    def _nullable(
        self, column_names: Sequence[str], value_exprs: Sequence[str], is_nested: bool
    ) -> set[str]:
        """Return the columns whose value may be null. Each doubles the join keys, so for tuples a scan is worthwhile."""
        if is_nested or len(value_exprs) == 1:
            return set(column_names)
        null_flags_df = self._select(
            ", ".join(f"{expr} IS NULL" for expr in value_exprs), "true"
        ).toDF(*column_names)
        return {
            name
            for name, has_nulls in zip(
                column_names, null_flags_df.agg(*map(bool_or, column_names)).first()
            )
            if has_nulls
        }

    def _linked(self, query: str) -> str | None:
        """Rewrite ``EXISTS (query)`` with a ``Link`` if it filters one table by more than correlated equalities."""
        if not (match := _FILTERED_TABLE.fullmatch(query)):
            return None
        outer_df = self._tables["_judged"]
        link = Link(self._alias, (match[2] or match[1]).strip("`"), match[3])
        inner_df = self._sql(f"SELECT * FROM {match[1]}")
        try:
            outer_df.alias(link.table).join(
                inner_df.alias(link.partner), F.expr(link.join_condition)
            )
        except AnalysisException:
            return None
        if link.is_plain(outer_df, inner_df):
            return None
        row_struct = f"struct({quoted_list(outer_df.columns)})"
        return self._has(
            link.split(outer_df, inner_df)[0].selectExpr(f"{row_struct} AS _row"),
            [f"_row = {row_struct}"],
        )

    def _has(
        self, df: DataFrame, conditions: Sequence[str], is_large: bool = False
    ) -> str:
        table_name = f"_answer_{len(self._tables)}"
        self._tables[table_name] = df
        hint = f"/*+ MERGE({table_name}) */ " if is_large else ""
        return f"EXISTS (SELECT {hint}1 FROM {table_name} WHERE {' AND '.join(conditions)})"

    def _select(self, columns: str, condition: str) -> DataFrame:
        # Wrapped in a function, a subquery that needs an unbounded broadcast appears in the plan as a nested loop join.
        return self._sql(
            f"SELECT {columns} FROM _judged AS {quoted(self._alias)} WHERE coalesce({condition}, false)"
        )

    def _sql(self, query: str) -> DataFrame:
        table_names = [
            name for name in self._tables if extract_words(name) <= extract_words(query)
        ]
        table_args = {
            f"table_{index}": self._tables[name]
            for index, name in enumerate(table_names)
        }
        if not table_args:
            return self._spark.sql(query)
        ctes = ", ".join(
            f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
            for name, placeholder in zip(table_names, table_args)
        )
        return self._spark.sql(
            f"WITH {ctes} ({query.replace('{', '{{').replace('}', '}}')})", **table_args
        )

    def _queries_in(self, condition: str) -> list[JavaObject]:
        antlr = self._spark._jvm.org.antlr.v4.runtime
        catalyst_parser = self._spark._jvm.org.apache.spark.sql.catalyst.parser
        lexer = catalyst_parser.SqlBaseLexer(
            catalyst_parser.UpperCaseCharStream(antlr.CharStreams.fromString(condition))
        )
        tree = catalyst_parser.SqlBaseParser(
            antlr.CommonTokenStream(lexer)
        ).singleExpression()
        return list(
            antlr.tree.Trees.findAllRuleNodes(
                tree, catalyst_parser.SqlBaseParser.RULE_query
            )
        )


def _unpack_tuple(node: JavaObject) -> list[JavaObject]:
    """Return the elements of a tuple, ignoring enclosing parentheses, or ``[node]`` if it is not a tuple."""
    inner_node = node
    while (
        inner_node.getChildCount() == 1
        or _get_node_type(inner_node) == "ParenthesizedExpression"
    ):
        inner_node = inner_node.getChild(inner_node.getChildCount() // 2)
    is_tuple = _get_node_type(inner_node) in ("RowConstructor", "Struct")
    return (
        [element.expression() for element in inner_node.namedExpression()]
        if is_tuple
        else [node]
    )


def _iter_ancestor_types(node: JavaObject) -> Iterator[str]:
    """Yield the types of a node's ancestors, innermost first, skipping single-child wrappers other than queries."""
    while (node := node.getParent()) is not None:
        if node.getChildCount() > 1 or _get_node_type(node) == "Query":
            yield _get_node_type(node)


def _get_node_type(node: JavaObject) -> str:
    return node.getClass().getSimpleName().removesuffix("Context")


def _get_node_span(node: JavaObject) -> slice:
    return slice(node.getStart().getStartIndex(), node.getStop().getStopIndex() + 1)


def _get_node_text(condition: str, node: JavaObject) -> str:
    return condition[_get_node_span(node)]
