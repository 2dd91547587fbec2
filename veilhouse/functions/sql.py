"""Quoting helpers for cases where Spark only accepts SQL text: DDL and persistent views."""

import re
from collections.abc import Iterable
from datetime import date, datetime

# Patterns for string literals, table names and table aliases.
STRING_LITERAL_PATTERN = r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*\""""
NAME = r"(?:\w+|`[^`]+`)"
ALIAS_PATTERN = rf"\s+(?:as\s+)?(?!where\b)({NAME})"

_NON_COMMENT_PATTERN = re.compile(
    rf"(?:{STRING_LITERAL_PATTERN}|`[^`]*`|(?!--|/\*).)*+", re.DOTALL
)
_BLOCK_COMMENT_DELIMITER = re.compile(r"/\*|\*/")


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def quoted_list(names: Iterable[str]) -> str:
    """Quote identifiers and join them with commas."""
    return ", ".join(map(quoted, names))


def literal(value: str | date | datetime | list) -> str:
    """Format ``value`` as a Spark SQL literal. Datetimes use TIMESTAMP_NTZ to avoid session time zone shifts."""
    match value:
        case datetime():
            return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
        case date():
            return f"DATE'{value.isoformat()}'"
        case list():
            return f"array({', '.join(map(literal, value))})"
        case _:
            return "'" + re.sub(r"(['\\{])", r"\\\1", value) + "'"


def extract_words(sql: str) -> set[str]:
    """Return the lowercase word tokens in SQL text, including every name it references."""
    return set(re.findall(r"\w+", sql.lower()))


def strip_comments(sql: str) -> str:
    """Replace each SQL comment with a space. Block comments can be nested; unterminated ones are left unchanged."""
    pos = 0
    while (pos := _NON_COMMENT_PATTERN.match(sql, pos).end()) < len(sql) and (
        end := _find_comment_end(sql, pos)
    ):
        sql = f"{sql[:pos]} {sql[end:]}"
    return sql


def _find_comment_end(sql: str, start: int) -> int | None:
    if sql.startswith("--", start):
        return f"{sql}\n".index("\n", start)
    depth = 0
    for delimiter in _BLOCK_COMMENT_DELIMITER.finditer(sql, start):
        depth += 1 if delimiter[0] == "/*" else -1
        if depth == 0:
            return delimiter.end()
    return None
