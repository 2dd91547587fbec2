"""Apply the ``DELETE`` statements written in delete filters to tables that cannot be modified in place.

Only the statement header is parsed here. Spark evaluates the condition, in a query for the rows to delete.
"""

import re
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, when

from veilhouse.conventions import SNAPSHOT_PREFIX
from veilhouse.errors import RuleError
from veilhouse.frames import fits_broadcast_unpacked
from veilhouse.functions.logic import is_true
from veilhouse.functions.sql import (
    ALIAS_PATTERN,
    NAME,
    STRING_LITERAL_PATTERN,
    quoted,
    quoted_list,
    strip_comments,
    extract_words,
)
from veilhouse.operators.links import split_by_values
from veilhouse.operators.skew import find_hot_keys, salted_join
from veilhouse.operators.subqueries import SubqueryEvaluator
from veilhouse.session import get_shuffle_partitions
from veilhouse.sources.scratch import materialize

# Column of a tagged table that identifies the statement deleting each row. Null for retained rows.
DELETED_BY = "_deleted_by"

_FLAGS = re.IGNORECASE | re.DOTALL
_PREFIX = re.compile(
    rf"({STRING_LITERAL_PATTERN})|(`)(?:{SNAPSHOT_PREFIX})?([^`]*`)|\b{SNAPSHOT_PREFIX}",
    _FLAGS,
)
_DELETE = re.compile(
    rf"delete\s+from\s+({NAME})(?:{ALIAS_PATTERN})?(?:\s+where\b(.+?))?\s*;?", _FLAGS
)
_SUBQUERY = re.compile(r"\bselect\b|\(\s*(?:table|values|from)\b", _FLAGS)

# Unless it contains a function call, a wildcard, a column alias list or one of these keywords, a subquery depends
# only on the distinct values of the columns it references.
_NEEDS_WHOLE_TABLES = re.compile(
    r"\*|\b(?:limit|offset|all|natural|table)\b|\(\s*from\b|\b(?!(?:in|exists|and|or|not|where|from|on)\b)\w+`?\s*\(",
    _FLAGS,
)


class DeleteStatement(NamedTuple):
    """A parsed ``DELETE FROM table [[AS] alias] [WHERE condition]`` statement."""

    table: str
    alias: str
    condition: str


def plain(text: str) -> str:
    """Normalize SQL text by stripping comments and replacing source table names with logical names."""
    return _PREFIX.sub(
        lambda match: "".join(filter(None, match.groups())), strip_comments(text)
    ).strip()


def parse_delete(text: str, known_tables: Iterable[str] = ()) -> DeleteStatement | None:
    """Parse a ``DELETE`` statement, resolving its table against ``known_tables``. Return None for any other text."""
    if not (match := _DELETE.fullmatch(plain(text))):
        return None
    table = resolve_name(match[1].strip("`"), known_tables)
    return DeleteStatement(
        table, (match[2] or table).strip("`"), (match[3] or "true").strip()
    )


def resolve_name(name: str, known_names: Iterable[str]) -> str:
    """Return the case-insensitive match for ``name`` in ``known_names``, or ``name`` itself if there is none."""
    return next(
        (candidate for candidate in known_names if candidate.lower() == name.lower()),
        name,
    )


def has_subquery(condition: str) -> bool:
    """Return whether a condition contains a subquery. Comments must already be stripped."""
    return bool(_SUBQUERY.search(_strip_string_literals(condition)))


def split_deleted_rows(
    statement: DeleteStatement, tables: Mapping[str, DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split the statement's target table into deleted rows and retained rows.

    A condition with subqueries is evaluated once per distinct combination of the columns it references,
    which avoids skew in its joins. Rows are then matched to their combination with a salted join.
    """
    df = tables[statement.table].alias(statement.alias)
    if has_subquery(statement.condition):
        return split_by_values(df, _doomed(statement, tables))
    return df.filter(statement.condition), df.filter(
        ~is_true(expr(statement.condition))
    )


def tag_deleted_rows(
    statement: DeleteStatement, tables: Mapping[str, DataFrame], tag: Column
) -> DataFrame:
    """Return all rows of the target table, with ``DELETED_BY`` set to ``tag`` on those the statement deletes.

    Rows already tagged in any of the tables are treated as deleted. After a sequence of statements, a single scan
    of a table therefore shows both what each statement deletes and what is retained.
    """
    df = tables[statement.table].alias(statement.alias)
    should_delete = expr(statement.condition)
    if has_subquery(statement.condition):
        delete_keys_df = _doomed(
            statement,
            {name: filter_untagged(table_df) for name, table_df in tables.items()},
        )
        key_struct = f"struct({quoted_list(delete_keys_df.columns)})"
        should_delete = col("_doomed").isNotNull()
        right_df = delete_keys_df.selectExpr(f"{key_struct} AS _doomed")
        on = {key_struct: "_doomed"}
        key_count = delete_keys_df.count()
        if fits_broadcast_unpacked(delete_keys_df, key_count):
            df = salted_join(df, broadcast(right_df), on, "left", None)
        else:
            use_hash_join = fits_broadcast_unpacked(
                delete_keys_df, key_count, get_shuffle_partitions(df.sparkSession)
            )
            hinted_df = right_df.hint("shuffle_hash" if use_hash_join else "merge")
            df = salted_join(df, hinted_df, on, "left", find_hot_keys(df, on))
    existing_tags = [col(DELETED_BY)] if DELETED_BY in df.columns else []
    return df.withColumn(
        DELETED_BY, coalesce(*existing_tags, when(should_delete, tag))
    ).drop("_doomed")


def filter_untagged(df: DataFrame) -> DataFrame:
    """Return the rows that no statement has tagged as deleted."""
    return (
        df.filter(col(DELETED_BY).isNull()).drop(DELETED_BY)
        if DELETED_BY in df.columns
        else df
    )


def _doomed(statement: DeleteStatement, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Materialize the delete keys: the distinct combinations of referenced columns that satisfy the condition."""
    tokens = extract_words(statement.condition)

    def prune_and_deduplicate(df: DataFrame) -> DataFrame:
        referenced_columns = [
            name for name in df.columns if extract_words(name) <= tokens
        ] or df.columns[:1]
        return df.select(*map(quoted, referenced_columns)).distinct()

    needs_whole_tables = _NEEDS_WHOLE_TABLES.search(
        _strip_string_literals(statement.condition)
    )
    referenced_tables = {
        name: df if needs_whole_tables else prune_and_deduplicate(df)
        for name, df in tables.items()
        if extract_words(name) <= tokens
    }
    evaluator = SubqueryEvaluator(
        statement.alias,
        prune_and_deduplicate(tables[statement.table]),
        referenced_tables,
    )
    try:
        matched_df = evaluator.matching(statement.condition)
        if re.search(
            "NestedLoopJoin|CartesianProduct",
            matched_df._jdf.queryExecution().sparkPlan().toString(),
        ):
            raise RuleError(
                f"a subquery would compare all its rows with each of {statement.table}; give it an equality"
            )
        return materialize(matched_df)
    finally:
        evaluator.release()


def _strip_string_literals(condition: str) -> str:
    return re.sub(STRING_LITERAL_PATTERN, "''", condition, flags=_FLAGS)
