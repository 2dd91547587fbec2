"""Steps 5 to 7: publish the time-zone, redacted and anonymized views.

Masked views are not materialized. They read the landing table at query time, so they reflect every
load and purge immediately, and publishing copies no data regardless of table size.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from veilhouse.conventions import (
    ANONYMIZED_SUFFIX,
    REDACTED_SUFFIX,
    SYSTEM,
    landing_name,
    timezones_view_name,
)
from veilhouse.errors import PolicyError
from veilhouse.operators.directory import Directory, IdentityTables
from veilhouse.operators.masking import MaskingPlan, anonymization, redaction
from veilhouse.operators.timezones import timezone_dimension
from veilhouse.plans.findings import Findings
from veilhouse.session import run_in_parallel
from veilhouse.sources.warehouse import Warehouse
from veilhouse.specs import SystemSpecs, TablePolicy, TableSpec

# The backing table for each Directory relation.
DIRECTORY_TABLES = {
    "ids": "DIRECTORY_IDS",
    "bots": "DIRECTORY_BOTS",
    "default_zones": "DIRECTORY_ZONES",
}

type Publisher = Callable[[Warehouse, str, TablePolicy, bool], str]


def store_directory(warehouse: Warehouse, identities: IdentityTables) -> None:
    """Write the lookup tables shared by all anonymized views. Existing views pick up the new contents."""
    relations = Directory.of(identities).relations()
    run_in_parallel(
        warehouse.spark,
        lambda name: warehouse.replace(DIRECTORY_TABLES[name], relations[name]),
        relations,
    )


def publish_timezones(
    warehouse: Warehouse, identities: IdentityTables, systems: Sequence[str]
) -> list[str]:
    """Publish the time-zone view for each system, and return the view names.

    The dimension is small but requires a full scan of the accounts, so it is computed once and materialized.
    """

    def get_rules_table_name(system: str) -> str:
        return f"{timezones_view_name(system)}_RULES"

    dimension_df = timezone_dimension(identities.accounts, identities.client_zones)
    warehouse.replace_by_system(
        get_rules_table_name,
        dimension_df.filter(col(SYSTEM).isin(list(systems))),
        systems,
    )
    for system in systems:
        warehouse.publish_view(
            timezones_view_name(system),
            f"SELECT * FROM {warehouse.qualified(get_rules_table_name(system))}",
        )
    return [timezones_view_name(system) for system in systems]


def publish_redacted(
    warehouse: Warehouse, landing: str, policy: TablePolicy, delta: bool = False
) -> str:
    """Publish the redacted view of a landing table, and return its name."""
    return _publish(warehouse, landing, REDACTED_SUFFIX, redaction, policy, delta, {})


def publish_anonymized(
    warehouse: Warehouse, landing: str, policy: TablePolicy, delta: bool = False
) -> str:
    """Publish the anonymized view of a landing table, and return its name. Call ``store_directory`` first."""
    relations = {
        relation: warehouse.qualified(table_name)
        for relation, table_name in DIRECTORY_TABLES.items()
    }
    return _publish(
        warehouse, landing, ANONYMIZED_SUFFIX, anonymization, policy, delta, relations
    )


def publish_views(
    warehouse: Warehouse,
    publish: Publisher,
    specs: Sequence[TableSpec],
    systems: SystemSpecs,
    findings: Findings,
) -> list[str]:
    """Publish one type of view for each landing table, and return the view names. Invalid policies are reported."""
    view_names = []

    def publish_table_view(spec: TableSpec) -> None:
        landing = landing_name(spec.table, spec.system)
        has_delta = systems[spec.system].has_delta
        with findings.watching_policy(spec):
            view_names.append(publish(warehouse, landing, spec.policy, has_delta))

    run_in_parallel(warehouse.spark, publish_table_view, specs)
    return sorted(view_names)


def _publish(
    warehouse: Warehouse,
    landing: str,
    suffix: str,
    build_masking_plan: Callable[[DataFrame, TablePolicy, bool], MaskingPlan],
    policy: TablePolicy,
    delta: bool,
    relations: Mapping[str, str],
) -> str:
    """Publish a masked view. On a policy error, drop the existing view, as it may now expose sensitive data."""
    landing_df = warehouse.table(landing)
    try:
        masking_plan = build_masking_plan(landing_df, policy, delta)
    except PolicyError:
        warehouse.drop(landing + suffix)
        raise
    query = masking_plan.query(
        warehouse.qualified(landing),
        landing_df,
        relations,
        policy.keys(landing_df.columns),
    )
    warehouse.publish_view(landing + suffix, query)
    return landing + suffix
