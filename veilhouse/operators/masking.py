"""Redaction and anonymization.

Redaction nulls every sensitive column and needs no join. Anonymization masks personal identifiers but keeps
the attributes needed for process analysis. By masking class:

* 1: always null.
* 2: a user id, kept for bots and technical users. Adds ``timezone_<c>`` and ``user_type_<c>``.
* 3: like 2, and also adds ``cost_center_<c>`` and ``department_<c>``, even for masked users.
* 5: a user id, kept for bots only. Adds ``user_type_<c>``. Needs no client column or account data.
* 6: unsalted SHA-1. The pseudonym is deterministic, so it is joinable but vulnerable to dictionary attacks.

Spark cannot save a DataFrame as a permanent view. A ``MaskingPlan`` therefore holds SQL expressions,
which produce the same rows whether they are applied to a DataFrame or published as a view.
"""

from collections.abc import Container, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from veilhouse.conventions import CLIENT_COLUMNS, DML_FLAG, LOAD_TS, SYSTEM
from veilhouse.errors import PolicyError
from veilhouse.frames import (
    atomic_columns,
    with_join_hint,
    order_keys_for_sort,
    fits_broadcast,
    fits_hash_join,
)
from veilhouse.functions.sql import quoted
from veilhouse.operators.directory import (
    BOT_TYPE,
    PERSON_TYPE,
    Directory,
    client_code,
    deduplicate_bots,
)
from veilhouse.operators.skew import (
    HotKeys,
    build_equi_join_condition,
    find_hot_keys,
    salted_join,
)
from veilhouse.specs import MaskClass, TablePolicy


@dataclass(frozen=True)
class LookupJoin:
    """A left join to one of the relations of a ``Directory``, on ``{input expression: lookup column}``.

    :ivar picked: fields to extract from the lookup table, as ``{name: path}``. They are projected right after the
        join, so that later shuffles carry only these fields instead of the full lookup row.
    """

    alias: str
    relation: str
    on: Mapping[str, str]
    picked: Mapping[str, str] = field(default_factory=dict)

    def join(
        self, rows: DataFrame, lookup_df: DataFrame, hot_keys: HotKeys | None
    ) -> DataFrame:
        """Left join ``rows`` to ``lookup_df``, salting any hot keys."""
        joined_df = salted_join(
            rows, lookup_df.alias(self.alias), self._aliased_keys(), "left", hot_keys
        )
        return joined_df.selectExpr("*", *self._picks()) if self.picked else joined_df

    def clause(
        self,
        table: str,
        columns: Sequence[str],
        hot_keys: HotKeys | None,
        salt_source: str,
    ) -> str:
        """Build the SQL join clause for a persisted lookup ``table`` with the given ``columns``.

        Grouping by the join key proves to Spark that the join adds no rows, so the optimizer eliminates
        the join from any query that reads none of its columns.
        """
        group_keys = order_keys_for_sort(self.on.values())
        condition = build_equi_join_condition(self._aliased_keys())
        aggregates = [
            f"any_value({name}) AS {name}" for name in columns if name not in group_keys
        ]
        if hot_keys:
            table = f"(SELECT *, {hot_keys.all_salts(self.on.values())} AS salt FROM {table})"
            group_keys.append("salt")
            condition += (
                f" AND {hot_keys.salt(self.on, salt_source)} = {self.alias}.salt"
            )
        dedup_query = f"SELECT {', '.join(group_keys + aggregates)} FROM {table} GROUP BY {', '.join(group_keys)}"
        lateral_join = (
            f" JOIN LATERAL (SELECT {', '.join(self._picks())})" if self.picked else ""
        )
        return f"LEFT JOIN ({dedup_query}) AS {self.alias} ON {condition}{lateral_join}"

    def _picks(self) -> list[str]:
        return [f"{self.alias}.{path} AS {name}" for name, path in self.picked.items()]

    def _aliased_keys(self) -> dict[str, str]:
        return {
            left_key: f"{self.alias}.{right_key}"
            for left_key, right_key in self.on.items()
        }


@dataclass
class MaskingPlan:
    """Output columns as SQL expressions over the input (aliased ``raw``) and the aliased lookup tables."""

    columns: dict[str, str] = field(default_factory=dict)
    lookups: list[LookupJoin] = field(default_factory=list)

    def apply(
        self,
        rows: DataFrame,
        relations: Mapping[str, DataFrame],
        like: DataFrame | None = None,
    ) -> DataFrame:
        """Return one masked row per input row. For streaming input, hot keys are detected from ``like``."""
        like = rows if like is None else like
        hot_keys = self._hot_keys(like, relations)
        joined_df, lookups = rows.alias("raw"), self._in_join_order(large=hot_keys)
        user_lookups = [lookup for lookup in lookups if lookup.relation == "ids"]
        if "ids" in hot_keys and len(user_lookups) > 1 and not rows.isStreaming:
            joined_df = _join_user_lookups(
                rows, user_lookups, relations["ids"], hot_keys["ids"]
            )
            lookups = [lookup for lookup in lookups if lookup not in user_lookups]
        for lookup in lookups:
            joined_df = lookup.join(
                joined_df,
                with_join_hint(relations[lookup.relation], like),
                hot_keys.get(lookup.relation),
            )
        return joined_df.selectExpr(*self._select_list())

    def query(
        self,
        table: str,
        rows: DataFrame,
        lookup_tables: Mapping[str, str],
        keys: Sequence[str] = (),
    ) -> str:
        """Build the SQL equivalent of ``apply`` over ``table`` and ``lookup_tables``, for a view that copies no data.

        Hot keys are detected from the table's current ``rows``. If the skew changes later, the view
        stays correct, and republishing it rebalances the joins.
        """
        relation_names = {lookup.relation for lookup in self.lookups}
        relations = {
            name: rows.sparkSession.table(lookup_tables[name])
            for name in relation_names
        }
        hot_keys = self._hot_keys(rows, relations)
        table, salt_source = (
            _build_salted_source(table, rows, keys)
            if any(hot_keys.values())
            else (table, "0")
        )
        joins = [
            lookup.clause(
                lookup_tables[lookup.relation],
                relations[lookup.relation].columns,
                hot_keys.get(lookup.relation),
                salt_source,
            )
            for lookup in self._in_join_order(large=hot_keys)
        ]
        hash_join_relations = {
            name for name in hot_keys if fits_hash_join(relations[name], rows)
        }
        hints = "".join(
            f"/*+ SHUFFLE_HASH({lookup.alias}) */ "
            for lookup in self.lookups
            if lookup.relation in hash_join_relations
        )
        return "\n".join(
            [
                f"SELECT {hints}{', '.join(self._select_list())}",
                f"FROM {table} AS raw",
                *joins,
            ]
        )

    def _hot_keys(
        self, rows: DataFrame, relations: Mapping[str, DataFrame]
    ) -> dict[str, HotKeys | None]:
        """Map each relation that is too large to broadcast to the hot keys to salt, detected in one shared pass."""
        large_relations = [
            name for name, relation in relations.items() if not fits_broadcast(relation)
        ]
        join_keys = [
            lookup.on for lookup in self.lookups if lookup.relation in large_relations
        ]
        return dict.fromkeys(
            large_relations, find_hot_keys(rows.alias("raw"), *join_keys)
        )

    def _in_join_order(self, large: Container[str]) -> list[LookupJoin]:
        """Order the lookups with shuffle joins first, starting with the narrowest, to keep shuffled rows small."""
        return sorted(
            self.lookups,
            key=lambda lookup: (
                lookup.relation not in large,
                lookup.relation != "bots",
            ),
        )

    def _select_list(self) -> list[str]:
        return [
            f"{expression} AS {quoted(name)}"
            for name, expression in self.columns.items()
        ]


def redaction(rows: DataFrame, policy: TablePolicy, delta: bool = False) -> MaskingPlan:
    """Build a plan that selects unmasked columns, sensitive columns as typed nulls, then technical columns."""
    published_columns = sorted(
        policy.published(rows.columns).items(), key=lambda entry: entry[1] != 0
    )
    plan = _build_masking_plan(
        rows,
        {
            name: MaskClass.NULL if mask_class else 0
            for name, mask_class in published_columns
        },
    )
    plan.columns |= _technical_columns(rows, delta)
    return plan


def anonymization(
    rows: DataFrame, policy: TablePolicy, delta: bool = False, client: str | None = None
) -> MaskingPlan:
    """Build a plan that selects unmasked columns, masked columns by class, context columns, then technical columns."""
    published_columns = sorted(
        policy.published(rows.columns).items(), key=lambda entry: entry[1]
    )
    plan = _build_masking_plan(rows, dict(published_columns), client or policy.client)
    plan.columns |= _technical_columns(rows, delta)
    return plan


def redact(rows: DataFrame, policy: TablePolicy, delta: bool = False) -> DataFrame:
    """Apply ``redaction``. With ``delta``, the output also includes the change flag."""
    return redaction(rows, policy, delta).apply(rows, {})


def anonymize(
    rows: DataFrame,
    policy: TablePolicy,
    directory: Directory,
    delta: bool = False,
    client: str | None = None,
) -> DataFrame:
    """Apply ``anonymization``. Pass ``client`` if the tenant column has a non-standard name."""
    return anonymization(rows, policy, delta, client).apply(rows, directory.relations())


def mask_null(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the given columns with typed nulls (class 1)."""
    return _plan_in_place_masking(rows, columns, MaskClass.NULL).apply(rows, {})


def mask_user(
    rows: DataFrame,
    columns: Iterable[str],
    directory: Directory,
    client: str | None = None,
) -> DataFrame:
    """Mask user ids except for bots and technical users, and add time zone and user type columns (class 2)."""
    return _plan_in_place_masking(rows, columns, MaskClass.USER, client).apply(
        rows, directory.relations()
    )


def mask_user_org(
    rows: DataFrame,
    columns: Iterable[str],
    directory: Directory,
    client: str | None = None,
) -> DataFrame:
    """Mask user ids like ``mask_user``, and also add cost center and department columns (class 3)."""
    return _plan_in_place_masking(rows, columns, MaskClass.USER_ORG, client).apply(
        rows, directory.relations()
    )


def mask_unless_bot(
    rows: DataFrame, columns: Iterable[str], bots_df: DataFrame
) -> DataFrame:
    """Mask user ids except for bots, and add user type columns (class 5)."""
    return _plan_in_place_masking(rows, columns, MaskClass.BOT_ONLY).apply(
        rows, {"bots": deduplicate_bots(bots_df)}
    )


def mask_hash(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace the given columns with their unsalted SHA-1 hashes (class 6)."""
    return _plan_in_place_masking(rows, columns, MaskClass.HASH).apply(rows, {})


def _join_user_lookups(
    rows: DataFrame,
    lookups: Sequence[LookupJoin],
    ids_df: DataFrame,
    hot_keys: HotKeys | None,
) -> DataFrame:
    """Apply several lookups against an ``ids_df`` that is too large to broadcast, minimizing shuffles per row.

    Each join resolves one id per row, across all columns that contain it. A row with n distinct ids goes through
    only the last n joins. Nulls are skipped, and the few hot ids are resolved by broadcast after the last shuffle.
    """
    keys = [key for lookup in lookups for key in lookup.on]
    projections = [
        (key, name, path)
        for key, lookup in zip(keys, lookups)
        for name, path in lookup.picked.items()
    ]
    pending_flags = {key: f"_is_open_{index}" for index, key in enumerate(keys)}
    new_id_conditions = (
        " AND ".join(
            [pending_flags[key], *(f"NOT {key} <=> {k}" for k in keys[:index])]
        )
        for index, key in enumerate(keys)
    )
    id_count = expr(" + ".join(f"int({condition})" for condition in new_id_conditions))
    next_id = (
        f"CASE {' '.join(f'WHEN {pending_flags[key]} THEN {key}' for key in keys)} END"
    )
    pending_df = rows.alias("raw").selectExpr(
        "*",
        *(
            f"{key} IS NOT NULL AND NOT {hot_keys.holds([key]) if hot_keys else 'false'} AS {pending_flags[key]}"
            for key in keys
        ),
        *(f"NULL AS {name}" for _, name, _ in projections),
    )

    joined_df = pending_df.filter(id_count == len(keys))
    lookup_df = with_join_hint(ids_df, rows).alias("_ids")
    for remaining_joins in reversed(range(len(keys))):
        enriched_df = joined_df.join(
            lookup_df, expr(f"{next_id} = _ids.user_id"), "left"
        ).selectExpr("*", f"{next_id} AS _met")
        resolved_df = enriched_df.selectExpr(
            *(f"raw.{quoted(name)}" for name in rows.columns),
            *(
                f"{pending_flags[key]} AND NOT {key} <=> _met AS {pending_flags[key]}"
                for key in keys
            ),
            *(
                f"if({key} = _met, _ids.{path}, {name}) AS {name}"
                for key, name, path in projections
            ),
        )
        joined_df = resolved_df.union(
            pending_df.filter(id_count == remaining_joins)
        ).alias("raw")
    for lookup in lookups if hot_keys else ():
        hot_joined_df = replace(lookup, picked={}).join(
            joined_df, broadcast(ids_df.filter(hot_keys.holds(["user_id"]))), None
        )
        resolved_columns = {
            name: expr(f"coalesce({name}, {lookup.alias}.{path})")
            for name, path in lookup.picked.items()
        }
        joined_df = hot_joined_df.withColumns(resolved_columns)
    return joined_df


def _build_salted_source(
    table: str, rows: DataFrame, keys: Sequence[str]
) -> tuple[str, str]:
    """Return the view's FROM source and an integer expression from which to derive the salt for hot users.

    Hashing the key, or failing that the whole row, preserves predicate pushdown. The input partition id
    blocks pushdown, so it is used only when there are many exact duplicates.
    """
    for names in (keys, atomic_columns(rows)):
        columns = [f"raw.{quoted(name)}" for name in names]
        if columns and not find_hot_keys(rows.alias("raw"), columns):
            return table, f"hash({', '.join(columns)})"
    return f"(SELECT *, spark_partition_id() AS _place FROM {table})", "raw._place"


def _plan_in_place_masking(
    rows: DataFrame,
    columns: Iterable[str],
    mask_class: MaskClass,
    client: str | None = None,
) -> MaskingPlan:
    return _build_masking_plan(
        rows,
        dict.fromkeys(rows.columns, 0) | dict.fromkeys(columns, mask_class),
        client,
    )


def _build_masking_plan(
    rows: DataFrame, mask_classes: Mapping[str, int], client: str | None = None
) -> MaskingPlan:
    """Build a plan that selects the given columns in order, followed by their derived context columns."""
    columns = {name: f"raw.{quoted(name)}" for name in mask_classes}
    lookups = []
    for index, (name, mask_class) in enumerate(mask_classes.items()):
        value = columns[name]
        lookup_alias = f"id_{index}"
        user = f"_user_{index}"
        is_bot = f"_is_bot_{index}"
        join_keys = {f"CAST({value} AS STRING)": "user_id"}
        if mask_class == MaskClass.NULL:
            columns[name] = f"if(false, {value}, NULL)"
        elif mask_class == MaskClass.HASH:
            columns[name] = f"sha1(CAST({value} AS STRING))"
        elif mask_class == MaskClass.BOT_ONLY:
            lookups.append(LookupJoin(lookup_alias, "bots", join_keys))
            columns[name] = f"if({lookup_alias}.is_bot, {value}, NULL)"
            columns[f"user_type_{name}"] = (
                f"if({lookup_alias}.is_bot, '{BOT_TYPE}', '{PERSON_TYPE}')"
            )
        elif mask_class in (MaskClass.USER, MaskClass.USER_ORG):
            client_account_path = (
                f"in_client[{client_code(*_client_key(rows, client))}]"
            )
            lookups.append(
                LookupJoin(
                    lookup_alias,
                    "ids",
                    join_keys,
                    {is_bot: "is_bot", user: client_account_path},
                )
            )
            columns[name] = f"if({is_bot} OR {user}.is_technical, {value}, NULL)"
            columns[f"timezone_{name}"] = (
                f"coalesce({user}.tzone, client_zone.default_tzone)"
            )
            columns[f"user_type_{name}"] = (
                f"if({is_bot}, '{BOT_TYPE}', {user}.user_type)"
            )
            if mask_class == MaskClass.USER_ORG:
                columns[f"cost_center_{name}"] = f"{user}.cost_center"
                columns[f"department_{name}"] = f"{user}.department"
    if any(lookup.relation == "ids" for lookup in lookups):
        lookups.append(
            LookupJoin("client_zone", "default_zones", _client_key(rows, client))
        )
    return MaskingPlan(columns, lookups)


def _client_key(rows: DataFrame, client: str | None) -> dict[str, str]:
    """Return the system and client join keys. They use the raw values, even if those columns are masked."""
    client = client or next(
        (name for name in CLIENT_COLUMNS if name in rows.columns), None
    )
    if client not in rows.columns or SYSTEM not in rows.columns:
        raise PolicyError(
            "users cannot be looked up in a table without a system and a client column"
        )
    return {f"raw.{SYSTEM}": SYSTEM, f"CAST(raw.{quoted(client)} AS STRING)": "client"}


def _technical_columns(rows: DataFrame, delta: bool) -> dict[str, str]:
    columns = {LOAD_TS: f"raw.{LOAD_TS}"} if LOAD_TS in rows.columns else {}
    if delta:
        columns[DML_FLAG] = (
            f"raw.{DML_FLAG}" if DML_FLAG in rows.columns else "CAST(NULL AS STRING)"
        )
    return columns
