"""Reports on masking coverage and re-identification risk. None of them exposes a user ID."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    lower,
    split,
    when,
)

from veilhouse.catalog.control import TABLE_KEY
from veilhouse.conventions import CHANGE_SEQ, SYSTEM
from veilhouse.frames import union_all
from veilhouse.functions.sql import quoted
from veilhouse.functions.text import is_not_blank
from veilhouse.operators.directory import (
    CLIENT_KEY,
    PERSON_TYPE,
    USER_KEY,
    Directory,
    deduplicate_accounts,
    deduplicate_bots,
)
from veilhouse.operators.skew import join_lookup
from veilhouse.sources.scratch import create_local_dataframe
from veilhouse.specs import MaskClass


def masking_coverage(
    df: DataFrame, user_cols: Sequence[str], accounts: DataFrame, bots: DataFrame
) -> DataFrame:
    """Count values per system and user column, grouped by the reason they are masked or left unmasked.

    Values are aggregated before the lookups, so the joins process one row per user and column.
    """
    user_counts = (
        df.unpivot(CLIENT_KEY, list(user_cols), "column_name", "user_id")
        .groupBy(*USER_KEY, "column_name")
        .count()
    )
    outcome = (
        when(~is_not_blank("user_id"), "empty")
        .when(col("is_bot"), "bot")
        .when(col("has_account").isNull(), "unknown")
        .when(col("user_type") == PERSON_TYPE, "person")
        .when(col("is_technical"), "technical")
        .otherwise("untyped")
    )
    return (
        user_counts.join(deduplicate_accounts(accounts), USER_KEY, "left")
        .join(deduplicate_bots(bots), "user_id", "left")
        .groupBy(SYSTEM, "column_name", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("row_count"),
            count_distinct("user_id").alias("distinct_values"),
        )
    )


def find_clear_text_leaks(
    df: DataFrame,
    keys: Sequence[str],
    text_col: str,
    accounts: DataFrame,
    bots: DataFrame,
) -> DataFrame:
    """Find rows whose unmasked ``text_col`` contains IDs of masked users from the same client, ignoring case."""
    masked_users = (
        deduplicate_accounts(accounts)
        .filter(~col("is_technical"))
        .join(deduplicate_bots(bots), "user_id", "left_anti")
        .select(*CLIENT_KEY, lower("user_id").alias("word"))
        .distinct()
    )
    tokens = df.select(
        *keys, explode(array_distinct(split(lower(text_col), " "))).alias("word")
    )
    leaks = join_lookup(
        tokens.filter(col("word") != ""),
        masked_users,
        [*CLIENT_KEY, "word"],
        "left_semi",
    )
    return leaks.groupBy(*keys).agg(count("*").alias("leaked_words"))


def find_k_anonymity_violations(
    feed: DataFrame, directory: Directory, min_accounts: int = 5
) -> DataFrame:
    """Return quasi-identifier combinations shared by fewer than ``min_accounts`` active, masked users."""
    activity = feed.groupBy(*CLIENT_KEY, col("changed_by").alias("user_id")).agg(
        count_distinct(CHANGE_SEQ).alias("changes")
    )
    return (
        directory.flattened()
        .filter(col("has_account") & ~col("is_visible"))
        .join(activity, USER_KEY)
        .groupBy(*CLIENT_KEY, "timezone", "user_type", "cost_center", "department")
        .agg(count("*").alias("accounts"), F.sum("changes").alias("changes"))
        .filter(col("accounts") < min_accounts)
    )


def pseudonym_exposure(
    tables: Mapping[str, DataFrame], policies: DataFrame
) -> DataFrame:
    """Count the pseudonyms per hashed column that are reversible because a policy leaves their value unmasked.

    Pseudonyms are unsalted, so a vendor number published in clear text by one system is exposed in all
    systems. The search covers every column whose name matches that of a hashed column.
    """
    column_key = [*TABLE_KEY, "column_name"]
    published = policies.filter(
        col("table_name").isin(list(tables)) & ~col("not_required")
    )
    is_hashed = col("mask_class") == MaskClass.HASH.value
    hashed_cols = {
        row.column_name
        for row in published.filter(is_hashed)
        .select("column_name")
        .distinct()
        .collect()
    }

    value_dfs = [
        create_local_dataframe(
            policies.sparkSession,
            [],
            ", ".join(f"{name} string" for name in [*column_key, "value"]),
        )
    ]
    for table_name, df in tables.items():
        if string_cols := [
            col(quoted(name)).cast("string").alias(name)
            for name in df.columns
            if name in hashed_cols
        ]:
            value_dfs.append(
                df.unpivot(SYSTEM, string_cols, "column_name", "value").withColumn(
                    "table_name", lit(table_name)
                )
            )
    value_counts = (
        union_all(value_dfs)
        .dropna(subset="value")
        .groupBy("value", *column_key)
        .count()
    )
    # After aggregation, each value has at most one row per catalog column, however often it occurs.
    return (
        value_counts.join(published, column_key)
        .withColumn(
            "is_exposed", expr("bool_or(treatment = 'clear') OVER (PARTITION BY value)")
        )
        .filter(is_hashed)
        .groupBy(*column_key)
        .agg(
            count("*").alias("pseudonyms"),
            count_if("is_exposed").alias("exposed_pseudonyms"),
            expr("sum(if(is_exposed, count, 0))").alias("exposed_rows"),
        )
    )
