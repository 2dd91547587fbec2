"""Shared conventions for column names, table roles and warehouse object names."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_replace

# Metadata columns.
SYSTEM = "source_system"
CHANGE_TS = "change_ts"
CHANGE_SEQ = "change_seq"
ARRIVED_TS = "arrived_ts"
DML_FLAG = "dml_flag"
LOAD_TS = "load_ts"

# Changes to the same key are ordered by timestamp; the sequence number breaks ties.
CHANGE_ORDER = (CHANGE_TS, CHANGE_SEQ)

# Candidate tenant columns in priority order. The first one present is used unless the table policy overrides it.
CLIENT_COLUMNS = ("client", "client_no")

# User identity tables. They are landed, but never published or shared.
ACCOUNTS = "user_accounts"
USER_ORG = "user_org"
DEPARTMENTS = "departments"
BOT_LIST = "bot_list"
RESTRICTED_TABLES = (ACCOUNTS, USER_ORG, DEPARTMENTS, BOT_LIST)

# Each client's default time zone and zone rules.
CLIENT_ZONES = "client_zones"

# Flattened form of CLIENT_ZONES: a defaults table, plus one table per array with an optional position column.
ZONE_DEFAULTS = "zone_defaults"
ZONE_RELATIONS = ("zones", "zone_offsets", "dst_rules", "dst_versions")
POSITION = "position"

# Prefixes of snapshot and change tables in sources that use prefixed names.
SNAPSHOT_PREFIX = "V_CUSN_"
HISTORY_PREFIX = "V_HIST_"

# Delimiter between the conditions or statements in a delete filter.
SEPARATOR = "_query_"

# Fixed base names and suffixes of warehouse objects.
BOT_LIST_STEM = "BOTLIST"
TIMEZONES_STEM = "Z_TIMEZONES"
REDACTED_SUFFIX = "_PERF"
ANONYMIZED_SUFFIX = "_ANON"
STAGED_SUFFIX = "_RELOAD"
PREVIOUS_SUFFIX = "_OLD"

# While a stream writes to a table, the table is exposed as a view over its base and pending parts.
BASE_SUFFIX = "_BASE"
PENDING_SUFFIX = "_PENDING"


def landing_name(table: str, system: str) -> str:
    """Return the landing table name for a source table and system."""
    return f"{BOT_LIST_STEM if table == BOT_LIST else table}_{system}"


def timezones_view_name(system: str) -> str:
    """Return the name of a system's time zone view."""
    return f"{TIMEZONES_STEM}_{system}"


def object_name(base_name: Column, suffix: str = "") -> Column:
    """Build a ``<base_name>_<system><suffix>`` expression. Requires a ``source_system`` column."""
    return concat(base_name, lit("_"), SYSTEM, lit(suffix))


def with_source_prefix(source_table: str, prefix: str) -> Column:
    """Replace the snapshot prefix of a source table name, if present, with ``prefix``."""
    return regexp_replace(source_table, f"^{SNAPSHOT_PREFIX}", prefix)
