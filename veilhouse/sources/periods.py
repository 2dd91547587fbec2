"""Partition a table by the month of a date column so that merges and purges can skip most files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    collect_set,
    floor,
    last_day,
    lit,
    make_date,
    month,
    pmod,
    sequence,
    when,
    year,
)

from veilhouse.functions.sql import quoted

# The partition column stores the month as a yyyyMM integer, e.g. 202503. Rows with a null date get their own partition.
# The Hive metastore cannot filter on a column whose name starts with an underscore.
PERIOD_COLUMN = "veilhouse_period"
UNDATED_PERIOD = 0


def date_to_period(date_column: str) -> Column:
    """Convert a date column to its yyyyMM period. Null dates map to ``UNDATED_PERIOD``."""
    return coalesce(
        year(quoted(date_column)) * 100 + month(quoted(date_column)),
        lit(UNDATED_PERIOD),
    )


def period_to_dates(period: Column) -> Column:
    """Return an array of all dates in a period, or null for ``UNDATED_PERIOD``."""
    first_day = when(
        period != UNDATED_PERIOD,
        make_date(floor(period / 100), pmod(period, lit(100)), lit(1)),
    )
    return sequence(first_day, last_day(first_day))


def collect_periods(df: DataFrame, date_column: str) -> set[int]:
    """Return the distinct periods present in ``df``."""
    return set(df.agg(collect_set(date_to_period(date_column))).first()[0])
