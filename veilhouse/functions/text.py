"""String helpers for blank checks, comma-separated lists and hash-based holdout splits."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    lit,
    sha1,
    split,
    trim,
)


def is_not_blank(column: Column | str) -> Column:
    """Check that a string is not null, empty or all spaces. The result is never null."""
    return coalesce(trim(column), lit("")) != ""


def split_list(column: Column | str) -> Column:
    """Split a comma-separated string into non-empty items without trimming. Null yields an empty array."""
    return array_remove(split(coalesce(column, lit("")), ","), "")


def join_list(items: Column | str) -> Column:
    """Join an array into a comma-separated string. A null or empty array yields ''."""
    array_col = col(items) if isinstance(items, str) else items
    return concat_ws(",", array_col.cast("array<string>"))


def is_held_out(column: Column | str) -> Column:
    """Check whether a value is in the deterministic 25% holdout set, excluded from training for model evaluation."""
    return sha1(column) < "4"
