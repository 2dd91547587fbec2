"""Tests for the control catalog and the ledger, with hand-computed expected results."""

import pytest
from pyspark.sql.types import StructType

from tests.support import assert_rows_equal
from veilhouse import ControlCatalog, Mode, Scope
from veilhouse.catalog.dependencies import table_dependency_order
from veilhouse.catalog.objects import reconcile_objects
from veilhouse.catalog.tables import load_table_specs
from veilhouse.errors import ScopeError
from veilhouse.ledger import requests
from veilhouse.sources.schemas import CONTROL_TABLES


@pytest.fixture(scope="module")
def control_table(table):
    """Return a factory that builds a control table from dicts, defaulting omitted columns to null."""

    def build(name: str, rows: list[dict]):
        schema = StructType.fromDDL(CONTROL_TABLES[name])
        return table(
            schema, *([row.get(column) for column in schema.names] for row in rows)
        )

    return build


@pytest.fixture(scope="module")
def catalog_of(control_table):
    return lambda **tables: ControlCatalog(
        lambda name: control_table(name, tables.get(name, []))
    )


def request(table: str, use_case: str = "UC", system: str = "S", **rules: str) -> dict:
    return dict(
        rules,
        use_case=use_case,
        source_system=system,
        table_name=table,
        source_table=f"V_CUSN_{table}",
    )


def test_reconcile_actions_depend_on_mode(catalog_of):
    systems = [{"source_system": "S", "landed_tables": ["a_S", "b_S"]}]
    catalog = catalog_of(
        table_requests=[request("b"), request("c")], source_systems=systems
    )
    actions = {
        "ADD": "keep keep create",
        "UPDATE": "keep replace create",
        "RECREATE": "drop replace create",
    }
    assert_rows_equal(
        reconcile_objects(catalog, list(Mode), Scope(systems=("S",))),
        [
            (mode, "S", f"{name}_S", action)
            for mode in actions
            for name, action in zip("abc", actions[mode].split())
        ],
    )
    with pytest.raises(ScopeError, match="whole systems"):
        reconcile_objects(catalog, [Mode.RECREATE], Scope("UC"))


def test_differing_rules_conflict_and_blank_rules_count_as_null(catalog_of):
    rows = [
        request("a"),
        request("a", "OTHER", time_filter=" "),
        request("b"),
        request("b", "OTHER", time_filter="x"),
    ]
    specs = load_table_specs(catalog_of(table_requests=rows))
    assert [(spec.has_conflict, spec.time_filter) for spec in specs] == [
        (False, None),
        (True, None),
    ]


def test_dependency_depth_uses_longest_path_and_stops_at_cycles(catalog_of):
    acyclic_requests = [
        request(f"t{child}", parent_table=f"t{parent}")
        for child in range(12)
        for parent in range(-1, child)
    ]
    cyclic_requests = [
        request(table, parent_table=parent) for table, parent in ("ab", "ba", "ca")
    ]
    assert_rows_equal(
        table_dependency_order(
            catalog_of(table_requests=acyclic_requests + cyclic_requests)
        ).drop("source_system"),
        [(f"t{depth}", depth, depth, False) for depth in range(12)]
        + [("a", None, 1, True), ("b", None, 1, True), ("c", None, 2, False)],
    )
