"""Read the three control tables and normalize their raw flags."""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, expr, lit, when

from veilhouse.conventions import SYSTEM
from veilhouse.sources.folder import FolderSource
from veilhouse.sources.schemas import RULE_FIELDS
from veilhouse.specs import CLEAR_CLASSES, MASKED_CLASSES, SystemSpec, SystemSpecs

TABLE_KEY = [SYSTEM, "table_name"]
SYSTEM_FLAGS = ("prefixed_names", "has_delta", "has_timezone", "has_filter")

# Optional column policy flags that mark a table's client column and the date column used to partition it by month.
ROLE_FLAGS = {"client": "is_client", "period": "is_period"}


class ControlCatalog:
    """Normalized control tables, loaded lazily. ``table`` is a callable that returns a raw table by name."""

    def __init__(self, table: Callable[[str], DataFrame]):
        self._table = table

    @classmethod
    def read(cls, source: FolderSource) -> "ControlCatalog":
        """Create a catalog from the control tables in a folder."""
        return cls(partial(source.table, optional=ROLE_FLAGS.values()))

    @cached_property
    def requests(self) -> DataFrame:
        """``table_requests`` with blank rule fields converted to null."""
        cleaned_cols = {
            field: expr(f"if(trim({field}) = '', NULL, {field})")
            for field in RULE_FIELDS
        }
        return self._table("table_requests").withColumns(cleaned_cols)

    @cached_property
    def policies(self) -> DataFrame:
        """Deduplicated ``column_policies`` with boolean flags, ``mask_class`` defaulting to 0, and its ``treatment``."""
        mask_class = coalesce("mask_class", lit(0))
        return (
            self._table("column_policies")
            .select(
                *TABLE_KEY,
                "column_name",
                "column_pos",
                *(
                    col(flag).eqNullSafe("X").alias(flag)
                    for flag in ("is_key", "not_required")
                ),
                mask_class.alias("mask_class"),
                when(mask_class.isin(*CLEAR_CLASSES), "clear")
                .when(mask_class.isin(*MASKED_CLASSES), "masked")
                .otherwise("rejected")
                .alias("treatment"),
            )
            .distinct()
        )

    @cached_property
    def column_roles(self) -> dict[tuple[str, str], dict[str, str]]:
        """The ``client`` and ``period`` columns flagged in the policies, keyed by system and table."""
        policies = self._table("column_policies")
        roles = {}
        for role, flag in ROLE_FLAGS.items():
            for row in (
                policies.filter(col(flag) == "X").collect()
                if flag in policies.columns
                else ()
            ):
                roles.setdefault((row.source_system, row.table_name), {})[
                    role
                ] = row.column_name
        return roles

    @cached_property
    def systems(self) -> DataFrame:
        """``source_systems`` with boolean flags, null table lists replaced by empty ones, and null elements removed."""
        flag_cols = {flag: col(flag).eqNullSafe(1) for flag in SYSTEM_FLAGS}
        array_cols = {
            name: array_compact(coalesce(name, array()))
            for name in ("anon_tables", "landed_tables")
        }
        return self._table("source_systems").withColumns(flag_cols | array_cols)

    @cached_property
    def system_specs(self) -> SystemSpecs:
        """The capabilities of each registered system, collected to the driver."""
        rows = self.systems.select(
            SYSTEM, "has_delta", "has_timezone", "has_filter", "anon_tables"
        ).collect()
        return SystemSpecs(
            {
                row.source_system: SystemSpec(*row[:-1], tuple(row.anon_tables))
                for row in rows
            }
        )
