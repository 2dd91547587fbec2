"""Retention horizons and parameter binding for the catalog conditions that reference them."""

import re
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr

from veilhouse.functions.sql import literal

# Retention horizons in months.
DEFAULT_HORIZON_MONTHS = (13, 25, 31)

# Also match quoted text and comments, so that a ":name" inside them is not substituted.
_PARAMETER = re.compile(
    r"""'(?:[^'\\]|\\.)*' | "(?:[^"\\]|\\.)*" | `[^`]*` | --[^\n]* | /\*.*?\*/ | (?<!:):(?P<name>\w+)""",
    re.VERBOSE | re.DOTALL,
)


@dataclass(frozen=True)
class Horizons:
    """Values of the ``:start_date_N``, ``:start_year_N`` and ``:years_N`` parameters for an as-of date."""

    as_of: date
    months: tuple[int, ...] = DEFAULT_HORIZON_MONTHS

    def start_date(self, months: int) -> date:
        """Return the first day of the month that is ``months`` before the as-of month."""
        year, month = divmod(self.as_of.year * 12 + self.as_of.month - 1 - months, 12)
        return date(year, month + 1, 1)

    def years(self, months: int) -> list[str]:
        """Return the years the horizon spans as strings, matching how sources store fiscal years."""
        return [
            str(year)
            for year in range(self.start_date(months).year, self.as_of.year + 1)
        ]

    def parameters(self) -> dict[str, date | str | list[str]]:
        """Return all parameter values by name."""
        params = {}
        for months in self.months:
            params[f"start_date_{months}"] = self.start_date(months)
            params[f"start_year_{months}"] = self.years(months)[0]
            params[f"years_{months}"] = self.years(months)
        return params

    def bind(self, sql: str) -> str:
        """Replace parameters in SQL text with literals, which allows predicate pushdown.

        Unknown parameters are left for Spark to reject.
        """
        params = self.parameters()
        return _PARAMETER.sub(
            lambda m: literal(params[m["name"]]) if m["name"] in params else m[0], sql
        )

    def condition(self, sql: str) -> Column:
        """Convert a catalog condition to a Column. Conditions are Spark SQL and are treated as trusted input."""
        return expr(self.bind(sql))
