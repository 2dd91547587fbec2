"""Plan the tables and views that a run would create, and reconcile them with existing objects."""

from enum import IntEnum, StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    struct,
    when,
)

from veilhouse import conventions as names
from veilhouse.catalog.control import ControlCatalog
from veilhouse.catalog.scope import Scope
from veilhouse.conventions import SYSTEM, object_name, with_source_prefix
from veilhouse.errors import ScopeError
from veilhouse.functions.logic import is_true


class Step(IntEnum):
    """Pipeline steps, in execution order."""

    FULL_LOAD = 1
    EXTEND = 2
    DELTA_LOAD = 3
    PURGE = 4
    TIMEZONES = 5
    REDACT = 6
    ANONYMIZE = 7
    PROVISION = 8


class Mode(StrEnum):
    """Run mode: ADD only creates objects, UPDATE also replaces them, and RECREATE also drops them."""

    ADD = "ADD"
    UPDATE = "UPDATE"
    RECREATE = "RECREATE"

    def decide(self, wanted: bool, exists: bool) -> str:
        """Return the action for a requested or existing object: 'create', 'keep', 'replace' or 'drop'."""
        if not exists:
            return "create"
        if wanted:
            return "keep" if self is Mode.ADD else "replace"
        return "drop" if self is Mode.RECREATE else "keep"

    def check(self, scope: Scope) -> None:
        """Reject RECREATE unless the scope is whole systems, as it would drop objects that other use cases need."""
        if self is Mode.RECREATE and scope.kind != "systems":
            raise ScopeError("RECREATE is only allowed for whole systems")


def needs_retention() -> Column:
    """Return whether a request, joined with its system, has retention rules for a purge to apply."""
    return (
        col("has_filter")
        & coalesce("parent_table", "time_filter", "delete_filter").isNotNull()
    )


def needs_redaction() -> Column:
    """Return whether a requested table needs a redacted view. Only tables that identify users are excluded."""
    return ~col("table_name").isin(*names.RESTRICTED_TABLES)


def needs_anonymization() -> Column:
    """Return whether a request, joined with its system, also needs an anonymized view."""
    return needs_redaction() & array_contains("anon_tables", col("table_name"))


def plan_objects(catalog: ControlCatalog, scope: Scope | None = None) -> DataFrame:
    """List the objects that steps 1 to 7 would process, for a scope or for all registered systems."""
    requests, systems = _filter_to_scope(catalog, scope)
    base_name = object_name(with_source_prefix("source_table", ""))
    supports_delta_load = col("has_delta") & array_contains("landed_tables", base_name)
    no_source = lit(None).cast("string")

    def plan_step(
        step: Step, condition: Column, target: Column, reads_from: Column = no_source
    ) -> Column:
        entry = struct(
            lit(int(step)).alias("step_id"),
            target.alias("object_name"),
            reads_from.alias("reads_from"),
        )
        return when(condition, entry)

    table_steps = array(
        plan_step(
            Step.FULL_LOAD, lit(True), _landing_table_name(), col("source_table")
        ),
        plan_step(Step.EXTEND, supports_delta_load, base_name),
        plan_step(
            Step.DELTA_LOAD,
            supports_delta_load,
            base_name,
            with_source_prefix("source_table", names.HISTORY_PREFIX),
        ),
        plan_step(Step.PURGE, needs_retention(), base_name),
        plan_step(
            Step.REDACT,
            needs_redaction(),
            concat(base_name, lit(names.REDACTED_SUFFIX)),
        ),
        plan_step(
            Step.ANONYMIZE,
            needs_anonymization(),
            concat(base_name, lit(names.ANONYMIZED_SUFFIX)),
        ),
    )
    system_steps = array(
        plan_step(
            Step.TIMEZONES, col("has_timezone"), object_name(lit(names.TIMEZONES_STEM))
        )
    )
    return (
        requests.join(systems, SYSTEM)
        .select(SYSTEM, inline(array_compact(table_steps)))
        .unionByName(systems.select(SYSTEM, inline(array_compact(system_steps))))
        .distinct()
    )


def reconcile_objects(
    catalog: ControlCatalog, modes: list[Mode], scope: Scope | None = None
) -> DataFrame:
    """Return each mode's ``decision`` for every landing table that is requested or in the catalog's inventory.

    If no scope is given, all tables of all registered systems are included.
    """
    for mode in modes if scope else ():
        mode.check(scope)
    requests, systems = _filter_to_scope(catalog, scope)
    keys = [SYSTEM, "object_name"]
    requested = requests.join(systems, SYSTEM, "left_semi").select(
        SYSTEM, _landing_table_name().alias("object_name")
    )
    existing = systems.select(SYSTEM, explode("landed_tables").alias("object_name"))
    objects = (
        requested.withColumn("wanted", lit(True))
        .unionByName(existing.withColumn("exists", lit(True)), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(*(is_true(bool_or(flag)).alias(flag) for flag in ("wanted", "exists")))
    )

    def build_decision(mode: Mode) -> Column:
        decision = (
            when(~col("exists"), mode.decide(wanted=True, exists=False))
            .when(col("wanted"), mode.decide(wanted=True, exists=True))
            .otherwise(mode.decide(wanted=False, exists=True))
        )
        return struct(lit(mode.value).alias("run_mode"), decision.alias("decision"))

    return objects.select(*keys, inline(array(*map(build_decision, modes)))).select(
        "run_mode", *keys, "decision"
    )


def _filter_to_scope(
    catalog: ControlCatalog, scope: Scope | None
) -> tuple[DataFrame, DataFrame]:
    if scope is None:
        return catalog.requests, catalog.systems
    return scope.restrict(catalog.requests), scope.restrict(catalog.systems)


def _landing_table_name() -> Column:
    is_bot_list = col("table_name") == names.BOT_LIST
    return object_name(
        when(is_bot_list, names.BOT_LIST_STEM).otherwise(
            with_source_prefix("source_table", "")
        )
    )
