"""Resolve which catalog tables are in scope for a run or a use case."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col, count_distinct, expr, lit

from veilhouse.catalog.control import SYSTEM_FLAGS, ControlCatalog
from veilhouse.conventions import SYSTEM, object_name, with_source_prefix
from veilhouse.errors import ScopeError
from veilhouse.functions.logic import is_true
from veilhouse.operators.skew import skew_aware_join
from veilhouse.specs import TableSpec

# Valid scope kinds, keyed by whether a use case, systems and tables are specified.
SCOPE_KINDS = {
    (True, False, False): "use_case",
    (True, True, False): "use_case_systems",
    (False, True, True): "systems_tables",
    (False, True, False): "systems",
}


@dataclass(frozen=True)
class Scope:
    """Filters that select the tables for a run. ``tables`` holds source table names, including any prefix."""

    use_case: str | None = None
    systems: tuple[str, ...] = ()
    tables: tuple[str, ...] = ()

    def __post_init__(self):
        if self.kind is None:
            raise ScopeError(
                "give a use case, a use case and systems, systems and tables, or systems alone"
            )

    @property
    def kind(self) -> str | None:
        """One of the ``SCOPE_KINDS``, or None for an invalid combination."""
        return SCOPE_KINDS.get(
            (bool(self.use_case), bool(self.systems), bool(self.tables))
        )

    def covers(self, spec: TableSpec) -> bool:
        """Return whether a table matches all of the scope's filters."""
        return (
            (not self.use_case or self.use_case in spec.use_cases)
            and (not self.systems or spec.system in self.systems)
            and (not self.tables or not set(self.tables).isdisjoint(spec.source_tables))
        )

    def restrict(self, df: DataFrame) -> DataFrame:
        """Filter catalog rows to this scope, skipping filters on columns that ``df`` does not have."""
        filters = {
            "use_case": self.use_case and [self.use_case],
            SYSTEM: self.systems,
            "source_table": self.tables,
        }
        for column, values in filters.items():
            if values and column in df.columns:
                df = df.filter(col(column).isin(list(values)))
        return df


def tables_in_scope(runs: DataFrame, catalog: ControlCatalog) -> DataFrame:
    """Resolve the tables for a batch of decoded run requests, by ``entry_no``. Invalid scopes match no tables.

    Each catalog row is expanded to three join keys (use case, use case and system, system), with ''
    for an unspecified field. This turns a match on optional fields into a single equi-join.
    """
    run_scopes = runs.dropna(subset="scope_kind").selectExpr(
        "entry_no",
        "tables",
        "coalesce(use_case, '') AS asked_use_case",
        "explode(if(size(systems) > 0, array_distinct(systems), array(''))) AS asked_system",
    )
    scope_keys_expr = f"stack(3, use_case, '', use_case, {SYSTEM}, '', {SYSTEM}) AS (by_use_case, by_system)"
    catalog_tables = catalog.requests.selectExpr(
        SYSTEM, "table_name", "source_table", scope_keys_expr
    ).distinct()
    join_keys = {"asked_use_case": "by_use_case", "asked_system": "by_system"}
    is_requested = expr("size(tables) = 0 OR array_contains(tables, source_table)")
    matched = skew_aware_join(
        run_scopes, catalog_tables, join_keys, "inner", also=is_requested
    )
    return matched.select("entry_no", SYSTEM, "table_name", "source_table")


def systems_by_use_case(catalog: ControlCatalog) -> DataFrame:
    """List each use case's source systems and their capabilities."""
    return (
        catalog.requests.groupBy("use_case", SYSTEM)
        .agg(count_distinct("table_name").alias("table_count"))
        .join(catalog.systems.withColumn("is_registered", lit(True)), SYSTEM, "left")
        .select("use_case", SYSTEM, "table_count", "is_registered", *SYSTEM_FLAGS)
        .fillna(False)
    )


def landed_in_scope(catalog: ControlCatalog) -> DataFrame:
    """Report whether each table requested by a use case has a landing table in the catalog's inventory."""
    landing_table = object_name(with_source_prefix("source_table", ""))
    return (
        catalog.requests.join(catalog.systems, SYSTEM, "left")
        .select(
            "use_case",
            SYSTEM,
            "source_table",
            landing_table.alias("landing_table"),
            is_true(array_contains("landed_tables", landing_table)).alias("is_landed"),
        )
        .distinct()
    )
