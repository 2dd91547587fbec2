"""Change feed analytics: historical state, and the changes that delta loads read or miss."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    lead,
    lit,
    struct,
    to_date,
    when,
)

from veilhouse.conventions import (
    ARRIVED_TS,
    CHANGE_ORDER,
    CHANGE_SEQ,
    CHANGE_TS,
    DML_FLAG,
    SYSTEM,
)
from veilhouse.frames import order_keys_for_sort
from veilhouse.functions.logic import is_true
from veilhouse.functions.times import time_literal
from veilhouse.operators.changes import (
    LOOKBACK,
    get_high_water_marks,
    is_delete,
    get_latest_per_key,
)
from veilhouse.operators.sequence import add_sequence_columns
from veilhouse.operators.skew import join_lookup
from veilhouse.sources.scratch import materialize


def delta_backlog(
    target: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    lookback: timedelta = LOOKBACK,
) -> DataFrame:
    """Report each system's high-water mark and how many changes the next delta load would skip, reread or read as new."""
    high_water_marks = materialize(get_high_water_marks(target))
    change_ts = col(CHANGE_TS)
    high_water_mark = col("mark")
    categories = {
        "untimed": change_ts.isNull(),
        "skipped": change_ts < high_water_mark - lit(lookback),
        "reread": change_ts.between(high_water_mark - lit(lookback), high_water_mark),
        "fresh": (change_ts > high_water_mark)
        | (change_ts.isNotNull() & high_water_mark.isNull()),
    }
    changes = feed.select(*keys, *CHANGE_ORDER)
    per_key = (
        join_lookup(changes.distinct(), high_water_marks, [SYSTEM], like=changes)
        .groupBy(*keys)
        .agg(
            *(count_if(cond).alias(name) for name, cond in categories.items()),
            F.max(change_ts).alias("newest"),
        )
    )
    return (
        per_key.unionByName(high_water_marks, allowMissingColumns=True)
        .groupBy(SYSTEM)
        .agg(
            F.max(high_water_mark).alias("mark"),
            (F.max(high_water_mark) - lit(lookback)).alias("read_from"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in categories),
            count_if(col("reread") + col("fresh") > 0).alias("touched_docs"),
            greatest(F.max(high_water_mark), F.max("newest")).alias("next_mark"),
        )
    )


def compact_feed(feed: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest change for each key, with the key's ``change_count``."""
    counts = feed.groupBy(*order_keys_for_sort(keys)).agg(
        count_distinct(CHANGE_SEQ).alias("change_count")
    )
    return (
        get_latest_per_key(feed, keys)
        .join(counts, order_keys_for_sort(keys))
        .select(*feed.columns, "change_count")
    )


def find_missed_late_changes(
    feed: DataFrame, keys: Sequence[str], lookback: timedelta = LOOKBACK
) -> DataFrame:
    """Return late-arriving changes that nightly delta loads miss because they predate the lookback window.

    ``is_newest`` flags missed changes that are not superseded by a later change to the same key.
    """
    changes = feed.select(
        CHANGE_SEQ, *keys, CHANGE_TS, ARRIVED_TS, to_date(ARRIVED_TS).alias("day")
    )
    prior_days = (
        Window.partitionBy(SYSTEM)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_max = changes.groupBy(SYSTEM, "day").agg(F.max(CHANGE_TS).alias("newest"))
    high_water_marks = materialize(
        daily_max.select(SYSTEM, "day", F.max("newest").over(prior_days).alias("mark"))
    )
    missed = join_lookup(changes, high_water_marks, [SYSTEM, "day"], "inner").filter(
        col(CHANGE_TS) < col("mark") - lit(lookback)
    )
    # Join on the change sequence number rather than the record key to avoid skew from hot keys.
    latest = get_latest_per_key(feed.select(*keys, *CHANGE_ORDER), keys).select(
        CHANGE_SEQ, lit(True).alias("is_newest")
    )
    return (
        missed.drop("day")
        .distinct()
        .join(latest, CHANGE_SEQ, "left")
        .fillna({"is_newest": False})
    )


def lookback_tradeoff(
    feed: DataFrame, keys: Sequence[str], minutes: Sequence[int]
) -> DataFrame:
    """Count the changes nightly delta loads would miss with each lookback, for systems with late-arriving changes.

    ``stale_keys`` counts missed changes that are not superseded by a later change.
    """

    def count_missed(lookback_minutes: int) -> Column:
        is_missed = col(CHANGE_TS) < col("mark") - lit(
            timedelta(minutes=lookback_minutes)
        )
        return struct(
            lit(lookback_minutes).alias("lookback_minutes"),
            count_if(is_missed).alias("missed_changes"),
            count_if(is_missed & col("is_newest")).alias("stale_keys"),
        )

    late_df = find_missed_late_changes(feed, keys, lookback=timedelta(0))
    return (
        late_df.groupBy(SYSTEM)
        .agg(array(*map(count_missed, minutes)).alias("losses"))
        .select(SYSTEM, inline("losses"))
    )


def detect_snapshot_drift(
    snapshot: DataFrame,
    feed: DataFrame,
    keys: Sequence[str],
    taken_at: datetime,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return the keys where a snapshot differs from the changes that arrived before ``taken_at``."""
    arrived_changes = feed.filter(col(ARRIVED_TS) < time_literal(taken_at)).select(
        *keys, *CHANGE_ORDER, *compare_cols
    )
    feed_state = get_latest_per_key(arrived_changes, keys).select(
        *keys,
        col(CHANGE_TS).alias("feed_ts"),
        struct(*compare_cols).alias("feed_values"),
    )
    snapshot_state = snapshot.select(
        *keys,
        col(CHANGE_TS).alias("snapshot_ts"),
        struct(*compare_cols).alias("values"),
    )
    snapshot_ts = col("snapshot_ts")
    feed_ts = col("feed_ts")
    drift_type = (
        when(col("values").isNull(), "missing_in_snapshot")
        .when(
            snapshot_ts.eqNullSafe(feed_ts),
            when(col("values") != col("feed_values"), "values_differ"),
        )
        .when(feed_ts.isNull() | is_true(snapshot_ts > feed_ts), "snapshot_newer")
        .otherwise("snapshot_older")
    )
    return (
        feed_state.join(snapshot_state, order_keys_for_sort(keys), "left")
        .select(*keys, drift_type.alias("verdict"), snapshot_ts, feed_ts)
        .dropna(subset="verdict")
    )


def build_version_history(
    feed: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one version per timestamped change, valid until the key's next change."""
    changes = feed.dropna(subset=CHANGE_TS).select(
        *keys, *CHANGE_ORDER, *value_cols, DML_FLAG
    )
    return add_sequence_columns(
        changes, keys, CHANGE_ORDER, following=[CHANGE_TS], position="version_no"
    ).select(
        CHANGE_SEQ,
        *keys,
        "version_no",
        col(CHANGE_TS).alias("valid_from"),
        col(f"next_{CHANGE_TS}").alias("valid_to"),
        (col(f"next_{CHANGE_TS}").isNull() & ~is_delete()).alias("is_current"),
        *value_cols,
        DML_FLAG,
    )


def get_states_as_of(
    feed: DataFrame, keys: Sequence[str], cutoffs: Sequence[datetime]
) -> DataFrame:
    """Return the latest change per key before each ``cutoff``, excluding keys deleted as of that cutoff.

    The feed is first reduced to one change per key and period between cutoffs, so the window that
    forward-fills state processes only a few rows per key, however many changes the key has.
    """
    boundaries = [time_literal(cutoff) for cutoff in sorted(cutoffs)]
    period = coalesce(
        *(
            when(col(CHANGE_TS) < boundary, index)
            for index, boundary in enumerate(boundaries)
        )
    )
    latest_per_period = get_latest_per_key(
        feed.withColumn("period", period).dropna(subset="period"), [*keys, "period"]
    )
    next_change_period = lead("period", 1, len(boundaries)).over(
        Window.partitionBy(*keys).orderBy("period")
    )
    return (
        latest_per_period.withColumn("lasts", next_change_period - col("period"))
        .filter(~is_delete())
        .withColumn(
            "cutoff",
            explode(F.slice(array(*boundaries), col("period") + 1, col("lasts"))),
        )
        .drop("period", "lasts")
    )
