"""Streaming aggregations over the change feed and the run log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from veilhouse.conventions import ARRIVED_TS, CHANGE_SEQ, CHANGE_TS, DML_FLAG, SYSTEM
from veilhouse.functions.times import hour_start, parse_log_time
from veilhouse.operators.changes import LOOKBACK, is_delete
from veilhouse.operators.directory import lookup_bot
from veilhouse.sources.warehouse import Warehouse
from veilhouse.streaming.launch import StreamLauncher
from veilhouse.streaming.live_table import LiveTable
from veilhouse.streaming.masking import deduplicate_changes


def hourly_changes(
    changes: DataFrame, bots: DataFrame, past: DataFrame | None = None
) -> DataFrame:
    """Count changes, deletes, bot changes and changes too late for a delta load, per system and hour.

    :param past: static DataFrame of historical changes, used to detect hot keys.
    """
    timestamped_df = changes.dropna(subset=CHANGE_TS).select(
        CHANGE_SEQ, SYSTEM, CHANGE_TS, ARRIVED_TS, DML_FLAG, "changed_by"
    )
    return (
        lookup_bot(
            deduplicate_changes(timestamped_df, past), "changed_by", bots, like=past
        )
        .groupBy(SYSTEM, hour_start(CHANGE_TS).alias("hour_start"))
        .agg(
            count("*").alias("changes"),
            count_if(is_delete()).alias("deletes"),
            count_if("is_bot").alias("bot_changes"),
            count_if(col(ARRIVED_TS) > col(CHANGE_TS) + lit(LOOKBACK)).alias(
                "late_changes"
            ),
        )
    )


def stream_aggregates(
    aggregates: DataFrame,
    warehouse: Warehouse,
    table_name: str,
    keys: Sequence[str],
    launcher: StreamLauncher,
) -> StreamingQuery:
    """Upsert a streaming aggregation into ``table_name``, with the ``batch_id`` that last updated each group.

    Each micro-batch writes only the groups it changed.
    """

    def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", lit(batch_id).cast("bigint"))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.add(with_batch_id(batch_df, batch_id), batch_id)

    table = LiveTable(warehouse, table_name, keys, ["batch_id"])
    table.open(with_batch_id(aggregates, 0).schema)
    return launcher.start(
        warehouse.spark,
        aggregates.writeStream.outputMode("update").foreachBatch(write_batch),
    )


def stream_run_progress(
    run_log: DataFrame, warehouse: Warehouse, view_name: str, launcher: StreamLauncher
) -> StreamingQuery:
    """Maintain a per-run view of requests, distinct completed (step, system) pairs and latest activity.

    Streaming aggregations do not support distinct counts, so the stream pre-aggregates by run, step and system,
    and the view rolls those rows up. This also reduces skew from heavily reused run ids.
    """
    group_keys = ["entry", "step_id", SYSTEM, "run_id"]
    aggregates = run_log.groupBy(*group_keys).agg(
        count("*").alias("entries"),
        F.max("entry_no").alias("last_entry_no"),
        F.max(parse_log_time(col("logged_at"))).alias("last_logged_at"),
    )
    query = stream_aggregates(
        aggregates, warehouse, f"{view_name}_UNITS", group_keys, launcher
    )
    warehouse.publish_view(
        view_name,
        f"""SELECT run_id,
                   sum(if(entry = 'request', entries, 0)) AS requests,
                   count_if(entry = 'done') AS done_units,
                   max_by(step_id, if(entry = 'done', last_entry_no, NULL)) AS last_step,
                   max(last_logged_at) AS last_logged_at
            FROM {warehouse.qualified(f"{view_name}_UNITS")}
            GROUP BY run_id""",
    )
    return query
