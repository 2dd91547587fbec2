"""The ``RunRequest`` value object and DataFrame transformations for the requests in a run log."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    inline,
    lit,
    min_by,
    nullif,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from veilhouse.catalog.control import ControlCatalog
from veilhouse.catalog.objects import Mode, Step
from veilhouse.catalog.scope import SCOPE_KINDS, Scope
from veilhouse.conventions import SYSTEM
from veilhouse.errors import ScopeError
from veilhouse.functions.text import split_list
from veilhouse.functions.times import parse_log_time, utc_now
from veilhouse.operators.skew import join_lookup

DEFAULT_STEPS = (
    Step.FULL_LOAD,
    Step.EXTEND,
    Step.DELTA_LOAD,
    Step.REDACT,
    Step.ANONYMIZE,
    Step.PROVISION,
)


def get_allowed_steps(has_use_case: bool) -> list[Step]:
    """Return the steps allowed for a run with or without a use case.

    The purge and time zone steps affect all consumers of a system, so a single use case may not trigger them.
    """
    excluded = (Step.PURGE, Step.TIMEZONES) if has_use_case else (Step.PROVISION,)
    return [step for step in Step if step not in excluded]


@dataclass(frozen=True)
class RunRequest:
    """The full configuration of a run. It is persisted so that a resumed run uses the same settings.

    :param mode: how to handle existing objects, for all steps or per step. Steps missing from a
        mapping default to UPDATE.
    :param load_ts: the load timestamp written to loaded rows.
    :param as_of: the reference date for horizons; defaults to the date of ``load_ts``.
    :param row_cap: the maximum number of rows a trial run loads per system and table; 0 means no limit.
    :param reload: load into staging tables alongside the live tables in step 1, and swap them in step 2.
    :param audit_only: in step 4, append the rows due for deletion to the audit table without deleting them.
    :param buckets: in step 1, bucket each incrementally loaded table by its key into this many buckets. This adds
        one shuffle to the load and saves one in every later merge. The default depends on table size; 0 disables it.
    """

    scope: Scope
    steps: tuple[int, ...] = DEFAULT_STEPS
    mode: Mode | Mapping[int, Mode] = Mode.UPDATE
    load_ts: datetime = field(default_factory=utc_now)
    as_of: date | None = None
    row_cap: int = 0
    reload: bool = False
    audit_only: bool = False
    buckets: int | None = None

    def __post_init__(self):
        for step in self.effective_steps:
            self.mode_of(step).check(self.scope)
        if min(self.row_cap, self.buckets or 0) < 0:
            raise ScopeError(
                "neither the row cap nor the number of buckets can be negative"
            )
        if not self.effective_steps:
            raise ScopeError(
                f"none of the steps {list(map(int, self.steps))} can run in this scope"
            )

    @property
    def effective_steps(self) -> list[Step]:
        """The requested steps that the scope allows, in execution order."""
        return [
            step
            for step in get_allowed_steps(bool(self.scope.use_case))
            if step in self.steps
        ]

    def mode_of(self, step: Step) -> Mode:
        """Return the mode that ``step`` runs in."""
        return Mode(
            self.mode.get(step, Mode.UPDATE)
            if isinstance(self.mode, Mapping)
            else self.mode
        )


def get_logged_requests(run_log_df: DataFrame) -> DataFrame:
    """Return the raw request entries of a run log."""
    requests_df = run_log_df.filter(col("entry") == "request")
    return requests_df.select(
        "run_id",
        "entry_no",
        "step_list",
        "use_case",
        "system_list",
        "table_list",
        "logged_at",
    )


def deduplicate_requests(run_log_df: DataFrame) -> DataFrame:
    """Return the first request for each run id, dropping later requests that reuse the id."""
    requests_df = get_logged_requests(run_log_df)
    first_request = min_by(struct(*requests_df.columns[1:]), "entry_no")
    return (
        requests_df.groupBy("run_id")
        .agg(first_request.alias("request"))
        .select("run_id", "request.*")
    )


def decode_requests(requests_df: DataFrame) -> DataFrame:
    """Parse the list columns into arrays, and derive ``scope_kind`` (null if invalid) and the effective ``steps``."""

    def to_step_codes(steps: Iterable[Step]) -> Column:
        return lit([str(step.value) for step in steps])

    scope_flags = array(
        col("use_case").isNotNull(), size("systems") > 0, size("tables") > 0
    )
    requested_steps = when(size("asked") > 0, col("asked")).otherwise(
        to_step_codes(DEFAULT_STEPS)
    )
    allowed_steps = when(
        col("use_case").isNotNull(), to_step_codes(get_allowed_steps(True))
    ).otherwise(to_step_codes(get_allowed_steps(False)))
    return requests_df.withColumns(
        {
            "use_case": nullif("use_case", lit("")),
            "asked": split_list("step_list"),
            "systems": split_list("system_list"),
            "tables": split_list("table_list"),
        }
    ).select(
        "entry_no",
        "run_id",
        "use_case",
        "systems",
        "tables",
        coalesce(
            *(
                when(scope_flags == lit(list(flags)), kind)
                for flags, kind in SCOPE_KINDS.items()
            )
        ).alias("scope_kind"),
        sort_array(
            array_intersect(allowed_steps, requested_steps).cast("array<int>")
        ).alias("steps"),
        parse_log_time(col("logged_at")).alias("start_time"),
    )


def validate_requests(run_log_df: DataFrame) -> DataFrame:
    """Return every decoded request with a ``verdict``: repeated_id, bad_scope, no_steps or accepted."""
    requests_df = decode_requests(get_logged_requests(run_log_df))
    # Join on the entry number rather than the run id, so that a heavily reused id cannot skew the join.
    first_entries_df = requests_df.groupBy("run_id").agg(
        F.min("entry_no").alias("entry_no"), lit(True).alias("is_first")
    )
    return requests_df.join(first_entries_df.drop("run_id"), "entry_no", "left").select(
        *requests_df.columns,
        when(col("is_first").isNull(), "repeated_id")
        .when(col("scope_kind").isNull(), "bad_scope")
        .when(size("steps") == 0, "no_steps")
        .otherwise("accepted")
        .alias("verdict"),
    )


def get_accepted_runs(run_log_df: DataFrame) -> DataFrame:
    """Return the decoded requests that have a new run id, a valid scope and at least one step."""
    runs_df = decode_requests(deduplicate_requests(run_log_df))
    return runs_df.filter(col("scope_kind").isNotNull() & (size("steps") > 0)).drop(
        "entry_no", "scope_kind"
    )


def build_pending_rows(runs_df: DataFrame, catalog: ControlCatalog) -> DataFrame:
    """Build one pending row per run, step and system. A run with only a use case covers all its source systems."""
    use_case_systems_df = catalog.requests.groupBy("use_case").agg(
        collect_set(SYSTEM).alias("drawn_on")
    )
    systems = when(size("systems") > 0, array_distinct("systems")).otherwise(
        col("drawn_on")
    )
    return (
        join_lookup(runs_df, use_case_systems_df, ["use_case"])
        .withColumn("step_id", explode("steps"))
        .select(
            "run_id",
            "step_id",
            explode(systems).alias(SYSTEM),
            lit(False).alias("completed"),
            "start_time",
        )
    )


def explode_run_scopes(run_log_df: DataFrame) -> DataFrame:
    """Explode the lists of each run's first request into one row per item, keeping values exactly as logged."""
    use_case = array_remove(array(coalesce("use_case", lit(""))), "")
    items_by_kind = {
        **{kind: split_list(f"{kind}_list") for kind in ("step", "system", "table")},
        "use_case": use_case,
    }
    kind_structs = [
        struct(lit(kind).alias("item_kind"), items.alias("items"))
        for kind, items in items_by_kind.items()
    ]
    return (
        deduplicate_requests(run_log_df)
        .select("run_id", inline(array(*kind_structs)))
        .select("run_id", "item_kind", posexplode("items").alias("index", "item"))
        .select("run_id", "item_kind", (col("index") + 1).alias("item_no"), "item")
    )
