"""Process analytics that need only attributes preserved by masking: user types, departments, time zones, pseudonyms."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    when,
)

from veilhouse.conventions import CHANGE_ORDER, CHANGE_SEQ, CHANGE_TS, SYSTEM
from veilhouse.functions.logic import is_true
from veilhouse.functions.times import month_start, seconds_between
from veilhouse.operators.directory import (
    CLIENT_KEY,
    USER_KEY,
    Directory,
    IdentityTables,
    lookup_default_zone,
    lookup_org,
    lookup_user,
)
from veilhouse.operators.sequence import add_sequence_columns
from veilhouse.operators.skew import join_lookup
from veilhouse.operators.timezones import to_local_time
from veilhouse.sources.schemas import DOCUMENT_KEY


def local_change_times(feed: DataFrame, identities: IdentityTables) -> DataFrame:
    """Convert each change's timestamp to the local time of the user who made it."""
    raw_changes = feed.select(*CLIENT_KEY, *CHANGE_ORDER, "changed_by")
    changes = lookup_user(
        raw_changes.distinct(),
        "changed_by",
        "client",
        identities.accounts,
        like=raw_changes,
    )
    changes = lookup_default_zone(
        changes, "client", identities.client_zones, like=raw_changes
    )
    changes = changes.withColumn("timezone", coalesce("tzone", "default_tzone"))
    localized = to_local_time(changes, CHANGE_TS, "timezone", identities.client_zones)
    return localized.select(CHANGE_SEQ, "timezone", "is_dst", "local_ts")


def automation_rate(feed: DataFrame, directory: Directory) -> DataFrame:
    """Compute the share of changes made by bots and technical users per system, month and department.

    Changes are pre-aggregated by user and month, so high-volume users do not skew the joins.
    """
    activity = (
        feed.dropna(subset=CHANGE_TS)
        .groupBy(
            *CLIENT_KEY,
            col("changed_by").alias("user_id"),
            month_start(CHANGE_TS).alias("month_start"),
        )
        .agg(count_distinct(CHANGE_SEQ).alias("made"))
    )
    is_bot = is_true(col("is_bot"))
    is_technical = is_true(col("is_technical"))
    categories = {
        "bot": is_bot,
        "technical": ~is_bot & is_technical,
        "hidden": ~is_bot & ~is_technical,
    }
    return (
        activity.join(directory.users, USER_KEY, "left")
        .join(directory.bots, "user_id", "left")
        .groupBy(SYSTEM, "month_start", "department")
        .agg(
            F.sum("made").alias("changes"),
            *(
                F.sum(when(cond, col("made")).otherwise(0)).alias(f"{name}_changes")
                for name, cond in categories.items()
            ),
        )
        .withColumn(
            "automation_rate", expr("(bot_changes + technical_changes) / changes")
        )
    )


def department_handovers(feed: DataFrame, identities: IdentityTables) -> DataFrame:
    """Count direct document handovers between departments and compute the mean wait time."""
    raw_changes = feed.dropna(subset=CHANGE_TS).select(
        *DOCUMENT_KEY, *CHANGE_ORDER, "changed_by"
    )
    changes = lookup_org(
        raw_changes, "changed_by", "client", identities.org, identities.departments
    )
    changes = changes.select(*DOCUMENT_KEY, *CHANGE_ORDER, "department")
    handover_key = ["from_department", "to_department"]
    return (
        add_sequence_columns(
            changes,
            DOCUMENT_KEY,
            CHANGE_ORDER,
            following=["department", CHANGE_TS],
            like=raw_changes,
        )
        .withColumnsRenamed(
            {"department": "from_department", "next_department": "to_department"}
        )
        .filter(col("from_department") != col("to_department"))
        .groupBy(*DOCUMENT_KEY, *handover_key)
        .agg(
            count("*").alias("times"),
            F.sum(seconds_between(col(CHANGE_TS), col(f"next_{CHANGE_TS}"))).alias(
                "waited"
            ),
        )
        .groupBy(SYSTEM, *handover_key)
        .agg(
            F.sum("times").alias("handovers"),
            count("*").alias("doc_count"),
            (F.sum("waited").cast("double") / F.sum("times")).alias(
                "mean_wait_seconds"
            ),
        )
    )


def spend_by_vendor(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Aggregate documents, lines and net value by ``vendor_no``. IDs are only compared, so they can be pseudonymized."""
    join_keys = {SYSTEM: SYSTEM, "client_no": "client", "doc_id": "doc_id"}
    raw_lines = lines.select(*join_keys, "line_no", "net_value", "shipper_no")
    return (
        join_lookup(
            raw_lines.distinct(),
            headers.select(*DOCUMENT_KEY, "vendor_no"),
            join_keys,
            "inner",
            like=raw_lines,
        )
        .groupBy(*join_keys, "vendor_no")
        .agg(
            count("*").alias("lines"),
            F.sum("net_value").alias("net_value"),
            count_if(col("shipper_no") == col("vendor_no")).alias("own_shipments"),
        )
        .groupBy("vendor_no")
        .agg(
            count("*").alias("doc_count"),
            F.sum("lines").alias("line_count"),
            F.sum("net_value").cast("decimal(25,2)").alias("total_net_value"),
            F.sum("own_shipments").alias("own_shipments"),
        )
    )
