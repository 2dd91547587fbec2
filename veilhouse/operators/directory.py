"""User directory lookups: account, bot status, organizational unit and time zone.

User ids are scoped to a system and client, except in the bot list. Identity tables are deduplicated
by key. If duplicate rows conflict, the user stays masked unless all of them mark the account
as technical.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from veilhouse.conventions import (
    ACCOUNTS,
    BOT_LIST,
    CLIENT_ZONES,
    DEPARTMENTS,
    POSITION,
    SYSTEM,
    USER_ORG,
    ZONE_DEFAULTS,
    ZONE_RELATIONS,
)
from veilhouse.frames import order_keys_for_sort, union_all
from veilhouse.functions.logic import is_true
from veilhouse.functions.text import is_not_blank
from veilhouse.operators.skew import join_lookup
from veilhouse.sources.base import SnapshotSource
from veilhouse.sources.folder import FolderSource
from veilhouse.sources.schemas import CONTROL_TABLES, DATA_TABLES
from veilhouse.sources.scratch import create_local_dataframe, materialize

# User type codes for personal accounts and for listed bots, as reported by masking.
PERSON_TYPE = "A"
BOT_TYPE = "R"

# The address version that holds a person's main department: exactly one space.
MAIN_ADDRESS_VERSION = " "

CLIENT_KEY = [SYSTEM, "client"]
USER_KEY = [*CLIENT_KEY, "user_id"]


@dataclass(frozen=True)
class IdentityTables:
    """The raw user lookup tables used for masking. Each holds the rows of all systems."""

    accounts: DataFrame
    org: DataFrame
    departments: DataFrame
    bots: DataFrame
    client_zones: DataFrame

    @classmethod
    def read(cls, source: FolderSource) -> "IdentityTables":
        """Read the identity tables from a folder."""
        return cls(
            *map(
                source.table, (ACCOUNTS, USER_ORG, DEPARTMENTS, BOT_LIST, CLIENT_ZONES)
            )
        )

    @classmethod
    def gather(
        cls,
        spark: SparkSession,
        source: SnapshotSource,
        systems: Sequence[str],
        client_zones: DataFrame | None = None,
    ) -> "IdentityTables":
        """Union the per-system snapshots of each table. If a system has no accounts, all its users stay masked.

        :param client_zones: the time zone rules. If omitted, they are built from the source's flat tables.
        """

        def union_systems(table: str, empty_df: DataFrame) -> DataFrame:
            snapshots = [
                source.snapshot(system, table)
                for system in systems
                if source.offers(system, table)
            ]
            df = union_all(snapshots or [empty_df])
            return df.select(
                *(name for name in df.columns if name in (*empty_df.columns, POSITION))
            )

        if client_zones is None:
            template = create_local_dataframe(spark, [], CONTROL_TABLES[CLIENT_ZONES])
            tables = {
                name: union_systems(name, template.select(*CLIENT_KEY, inline(name)))
                for name in ZONE_RELATIONS
            }
            client_zones = nest_zone_tables(
                union_systems(ZONE_DEFAULTS, template.drop(*ZONE_RELATIONS)), tables
            )
        names = (ACCOUNTS, USER_ORG, DEPARTMENTS, BOT_LIST)
        return cls(
            *(
                union_systems(
                    name, create_local_dataframe(spark, [], DATA_TABLES[name])
                )
                for name in names
            ),
            client_zones,
        )


@dataclass(frozen=True)
class Directory:
    """The identity tables denormalized into a few lookups, so that each masked column needs a single join.

    ``ids`` combines ``users`` and ``bots``, keyed by user id alone. Default time zones are kept separate
    because they also apply to unknown ids.
    """

    users: DataFrame
    bots: DataFrame
    default_zones: DataFrame
    ids: DataFrame

    @classmethod
    def of(cls, tables: IdentityTables) -> "Directory":
        """Build the lookups lazily, without materializing them."""
        org_units = get_org_units(tables.org, tables.departments)
        users = deduplicate_accounts(tables.accounts).join(
            org_units, order_keys_for_sort(USER_KEY), "full"
        )
        bots = deduplicate_bots(tables.bots)
        return cls(
            users,
            bots,
            default_zones(tables.client_zones),
            _build_user_lookup(users, bots),
        )

    @classmethod
    def build(cls, tables: IdentityTables) -> "Directory":
        """Build the lookups and materialize ``ids`` for reuse across masked columns and tables."""
        directory = cls.of(tables)
        return replace(directory, ids=materialize(directory.ids))

    def relations(self) -> dict[str, DataFrame]:
        """Return the three lookup tables that masking joins, keyed by name."""
        return {"ids": self.ids, "bots": self.bots, "default_zones": self.default_zones}

    def flattened(self) -> DataFrame:
        """Return one row per known user with all the attributes that masking would expose."""
        is_bot = is_true(col("is_bot"))
        users = self.users.join(self.bots, "user_id", "left")
        return join_lookup(users, self.default_zones, CLIENT_KEY).select(
            *USER_KEY,
            is_true(col("has_account")).alias("has_account"),
            when(is_bot, BOT_TYPE).otherwise(col("user_type")).alias("user_type"),
            (is_bot | is_true(col("is_technical"))).alias("is_visible"),
            coalesce("tzone", "default_tzone").alias("timezone"),
            "cost_center",
            "department",
        )


def client_code(system: str, client: str) -> str:
    """Return SQL for a string key that uniquely identifies a client across systems; null if either part is null."""
    return f"concat(CAST(length({system}) AS STRING), ':', {system}, {client})"


def deduplicate_accounts(accounts: DataFrame) -> DataFrame:
    """Return one row per account. A null or blank user type counts as non-technical, so those ids stay masked."""
    return accounts.groupBy(*order_keys_for_sort(USER_KEY)).agg(
        lit(True).alias("has_account"),
        F.min("user_type").alias("user_type"),
        bool_and(is_not_blank("user_type") & (col("user_type") != PERSON_TYPE)).alias(
            "is_technical"
        ),
        F.max("tzone").alias("tzone"),
    )


def deduplicate_bots(bots: DataFrame) -> DataFrame:
    """Return one row per listed bot, with columns ``user_id`` and ``is_bot``."""
    return (
        bots.select(col("bot_user_id").alias("user_id"))
        .dropna()
        .distinct()
        .withColumn("is_bot", lit(True))
    )


def get_org_units(org: DataFrame, departments: DataFrame) -> DataFrame:
    """Return the ``cost_center`` and main ``department`` of each user."""
    keys = [*CLIENT_KEY, "addr_no", "person_no"]
    main_depts = (
        departments.filter(col("addr_version") == MAIN_ADDRESS_VERSION)
        .select(*keys, "department")
        .distinct()
    )
    per_user = join_lookup(org, main_depts, keys).groupBy(
        *order_keys_for_sort(USER_KEY)
    )
    return per_user.agg(
        F.max("cost_center").alias("cost_center"),
        F.max("department").alias("department"),
    )


def nest_zone_tables(
    defaults: DataFrame, relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Build the nested ``client_zones`` table from flat tables that all have ``source_system`` and ``client``.

    :param defaults: one ``default_tzone`` per client.
    :param relations: ``zones``, ``zone_offsets``, ``dst_rules`` and ``dst_versions``, collected into arrays sorted by
        ``position`` if present. They are time zone reference data, so they do not grow with a client's business data.
    """
    nested = defaults.groupBy(*CLIENT_KEY).agg(
        F.max("default_tzone").alias("default_tzone")
    )
    for name, df in relations.items():
        entry = struct(
            *(column for column in df.columns if column not in (*CLIENT_KEY, POSITION))
        )
        sortable_entry = struct(
            col(POSITION) if POSITION in df.columns else lit(0), entry.alias("entry")
        )
        entries = df.groupBy(*CLIENT_KEY).agg(
            sort_array(collect_set(sortable_entry))["entry"].alias(name)
        )
        nested = nested.join(entries, CLIENT_KEY, "full")
    return nested


def default_zones(client_zones: DataFrame) -> DataFrame:
    """Return the ``default_tzone`` of each client."""
    return client_zones.select(*CLIENT_KEY, "default_tzone")


def lookup_user(
    df: DataFrame,
    user_column: str,
    client_column: str,
    accounts: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the ``user_type`` and ``tzone`` of the account referenced by ``user_column``."""
    lookup = deduplicate_accounts(accounts).select(*USER_KEY, "user_type", "tzone")
    return join_lookup(
        df,
        lookup,
        {SYSTEM: SYSTEM, client_column: "client", user_column: "user_id"},
        like=like,
    )


def lookup_bot(
    df: DataFrame, user_column: str, bots: DataFrame, like: DataFrame | None = None
) -> DataFrame:
    """Add ``is_bot``, which is never null."""
    joined = join_lookup(
        df, deduplicate_bots(bots), {user_column: "user_id"}, like=like
    )
    return joined.withColumn("is_bot", is_true(col("is_bot")))


def lookup_org(
    df: DataFrame,
    user_column: str,
    client_column: str,
    org: DataFrame,
    departments: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the ``cost_center`` and ``department`` of the user in ``user_column``, joining ``df`` only once."""
    org_units = materialize(get_org_units(org, departments))
    return join_lookup(
        df,
        org_units,
        {SYSTEM: SYSTEM, client_column: "client", user_column: "user_id"},
        like=like,
    )


def lookup_default_zone(
    df: DataFrame,
    client_column: str,
    client_zones: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add the ``default_tzone`` of each row's client."""
    return join_lookup(
        df,
        default_zones(client_zones),
        {SYSTEM: SYSTEM, client_column: "client"},
        like=like,
    )


def _build_user_lookup(users: DataFrame, bots: DataFrame) -> DataFrame:
    """Return one row per ``user_id`` with ``is_bot`` and ``in_client``, a map from ``client_code`` to user attributes.

    Each map has at most one entry per client, regardless of the number of users.
    """
    attributes = struct(
        "user_type", "is_technical", "tzone", "cost_center", "department"
    )
    entry = struct(expr(client_code(*CLIENT_KEY)), attributes)
    entries = users.dropna(subset=USER_KEY).select("user_id", entry.alias("entry"))
    per_id = union_all([entries, bots]).groupBy("user_id")
    return per_id.agg(
        F.max("is_bot").alias("is_bot"),
        map_from_entries(collect_list("entry")).alias("in_client"),
    )
