"""Tests for streaming results after each micro-batch, with duplicates, late data and restarts. Users are synthetic."""

from collections.abc import Callable
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tests.support import NO_BROADCAST, assert_rows_equal, get_query_plan
from veilhouse import Directory, MaskClass, TablePolicy
from veilhouse.operators.changes import upsert
from veilhouse.operators.directory import deduplicate_bots
from veilhouse.operators.retention import RowRule
from veilhouse.plans.publishing import publish_redacted
from veilhouse.session import temporary_settings
from veilhouse.sources.buckets import Buckets
from veilhouse.streaming import live_table, masking, merging, monitoring
from veilhouse.streaming.launch import StreamLauncher, read_stream
from veilhouse.streaming.live_table import LiveTable

CHANGE_SCHEMA = (
    "id int, value string, change_ts timestamp_ntz, change_seq bigint, dml_flag string"
)
ACTIVITY_SCHEMA = """change_seq bigint, source_system string, changed_by string, change_ts timestamp_ntz,
    arrived_ts timestamp_ntz, dml_flag string"""


def at(hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 1, 1, hour, minute)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows and runs the stream from its checkpoint until it has caught up."""

    def append_and_process(
        df: DataFrame,
        start_query: Callable[[DataFrame, StreamLauncher], StreamingQuery],
    ) -> None:
        input_dir = str(tmp_path / "inbox")
        df.write.mode("append").parquet(input_dir)
        start_query(
            read_stream(spark, input_dir, df.schema),
            StreamLauncher(str(tmp_path / "progress")),
        ).awaitTermination()

    return append_and_process


def test_live_table_is_unchanged_by_batch_replay_and_compaction(table, warehouse):
    live = LiveTable(warehouse, "t", ["id"], ["version"])
    schema = "id int, version int"
    live.open(warehouse.replace("t", table(schema, (1, 5), (2, 5), (None, 5))).schema)
    batch_df = table(schema, (1, 4), (None, 6), (3, 1))
    expected_rows = [(1, 5), (2, 5), (None, 6), (3, 1)]
    for batch_id, pending_count in ((0, 3), (0, 6), (live_table.FOLD_EVERY - 1, 0)):
        live.add(batch_df, batch_id)
        assert_rows_equal(warehouse.table("t"), expected_rows)
        assert warehouse.table(live.pending).count() == pending_count


def test_small_pending_table_is_compacted_without_rewriting_base(
    spark, table, warehouse
):
    live = LiveTable(warehouse, "t", ["id"], ["version"])
    base_df = warehouse.replace(
        "t", spark.range(100_000).selectExpr("id", "0 AS version")
    )
    live.open(base_df.schema)
    for batch_id in range(live_table.FOLD_EVERY - 3, live_table.FOLD_EVERY):
        live.add(table("id bigint, version int", (7, batch_id)), batch_id)
    assert_rows_equal(warehouse.table(live.pending), [(7, live_table.FOLD_EVERY - 1)])
    assert set(warehouse.table(live.base).inputFiles()) == set(base_df.inputFiles())


@pytest.mark.parametrize("buckets", [None, Buckets(("id",), 3)])
def test_live_table_matches_upsert_and_uses_bucketing_to_avoid_shuffle(
    spark, table, warehouse, buckets
):
    schema = "id int, version int, value string"
    live = LiveTable(warehouse, "t", ["id"], ["version"])
    base_rows = [
        (key, version, "old") for key in (1, 2, 3, 4, None) for version in (4, 5, 5)
    ]
    compaction_batch_id = live_table.FOLD_EVERY - 1
    batches = {
        0: [(1, 4, "a"), (2, 5, "a"), (9, None, "a")],
        compaction_batch_id: [(3, 6, "b")],
        compaction_batch_id + 1: [(3, 5, "c")],
    }
    batches |= {
        compaction_batch_id + 2: [(None, 4, "d")],
        compaction_batch_id + 3: [(None, 5, "e")],
    }
    expected_df = warehouse.replace("t", table(schema, *base_rows), buckets)
    live.open(expected_df.schema)
    for batch_id, rows in batches.items():
        live.add(table(schema, *rows), batch_id)
        expected_df = upsert(expected_df, table(schema, *rows), ["id"], ["version"])
        with temporary_settings(spark, NO_BROADCAST):
            assert_rows_equal(warehouse.table("t"), expected_df)
            assert ("Exchange" in get_query_plan(warehouse.table("t"))) == (
                buckets is None or rows[0][0] is None
            )


def test_read_plan_ranks_pending_rows_once_and_scans_them_twice(
    spark, table, warehouse
):
    schema = "id int, version int, value string"
    live = LiveTable(warehouse, "t", ["id"], ["version"])
    base_df = table(
        schema,
        (1, 5, "old"),
        (2, None, "old"),
        (3, 9, "old"),
        (3, None, "old"),
        (4, None, "old"),
    )
    live.open(warehouse.replace("t", base_df, Buckets(("id",), 3)).schema)
    live.add(table(schema, (1, 6, "a"), (2, None, "a"), (3, 8, "a")), 0)
    live.add(table(schema, (1, 4, "b"), (3, None, "b")), 1)
    with temporary_settings(spark, NO_BROADCAST):
        result_df = warehouse.table("t")
        plan = get_query_plan(result_df)
        assert_rows_equal(
            result_df,
            [
                (1, 6, "a"),
                (2, None, "a"),
                (3, 9, "old"),
                (3, None, "old"),
                (4, None, "old"),
            ],
        )
    assert (plan.count("Window ["), plan.count("t_pending[")) == (1, 2)


def test_stream_restart_does_not_restore_purged_rows(table, warehouse):
    live = LiveTable(warehouse, "t", ["id"], ["version"])
    batch_df = table("id int, version int", (1, 1), (2, 1))
    live.open(batch_df.schema)
    live.add(batch_df, 0)
    warehouse.replace("t", warehouse.table("t").filter("id = 2"))
    live.open(batch_df.schema)
    assert_rows_equal(warehouse.table("t"), [(2, 1)])


@pytest.mark.parametrize("fold_every", [1, 10])
def test_masked_views_reflect_each_merged_batch(
    table, warehouse, deliver, monkeypatch, fold_every
):
    def start_query(changes_df, launcher):
        return merging.stream_delta(changes_df, warehouse, "t", ["id"], launcher)

    monkeypatch.setattr(live_table, "FOLD_EVERY", fold_every)
    warehouse.replace(
        "t",
        table(
            "id int, value string, change_ts timestamp_ntz",
            (1, "old", at(9)),
            (2, "old", at(9)),
        ),
    )
    view_name = publish_redacted(warehouse, "t", TablePolicy.of(["id", "value"]))

    deliver(
        table(CHANGE_SCHEMA, (1, "tied", at(9), 5, "U"), (3, "new", at(8), 6, "I")),
        start_query,
    )
    assert_rows_equal(warehouse.table(view_name), [(1, "tied"), (2, "old"), (3, "new")])
    deliver(
        table(
            CHANGE_SCHEMA,
            (1, "earlier", at(9), 4, "U"),
            (2, "untimed", None, 7, "U"),
            (3, None, at(9), 1, "D"),
        ),
        start_query,
    )
    assert_rows_equal(warehouse.table(view_name), [(1, "tied"), (2, "old"), (3, None)])


def test_stream_continues_across_compactions_and_batch_replay(
    spark, table, warehouse, tmp_path, monkeypatch
):
    def add_then_fail_once(self, batch_df, batch_id):
        original_add(self, batch_df, batch_id)
        added_batch_ids.append(batch_id)
        if added_batch_ids == [0, 1, 2]:
            raise ConnectionError("lost before the batch was committed")

    def run_stream():
        changes_df = read_stream(
            spark, input_dir, table(CHANGE_SCHEMA).schema, files_per_batch=1
        )
        merging.stream_delta(
            changes_df,
            warehouse,
            "t",
            ["id"],
            StreamLauncher(str(tmp_path / "progress")),
        ).awaitTermination()

    input_dir = str(tmp_path / "inbox")
    original_add = LiveTable.add
    added_batch_ids = []
    rows = [(i, "new", at(9), i, "I") for i in range(5)]
    for row in rows:
        table(CHANGE_SCHEMA, row).write.mode("append").parquet(input_dir)
    warehouse.replace("t", table(CHANGE_SCHEMA))
    monkeypatch.setattr(live_table, "FOLD_EVERY", 2)
    monkeypatch.setattr(LiveTable, "add", add_then_fail_once)

    with pytest.raises(StreamingQueryException):
        run_stream()
    run_stream()
    assert added_batch_ids == [0, 1, 2, 2, 3, 4]
    assert_rows_equal(warehouse.table("t"), rows)


def test_only_newer_change_restores_purged_row(table, warehouse, deliver):
    def start_query(changes_df, launcher):
        rule = RowRule("cancelled", "t", ("t.value = 'gone'",))
        return merging.stream_with_retention(
            changes_df, warehouse, "t", ["id"], rule, launcher
        )

    deliver(
        table(
            CHANGE_SCHEMA,
            (1, "gone", at(9), 1, "U"),
            (2, "gone", at(9), 2, "U"),
            (3, None, at(9), 3, "U"),
        ),
        start_query,
    )
    assert_rows_equal(warehouse.table("t").select("id"), [(3,)])
    assert warehouse.table("t_STATE").filter("value IS NOT NULL").isEmpty()
    deliver(
        table(
            CHANGE_SCHEMA, (1, "late", at(8), 4, "U"), (2, "reopened", at(10), 5, "U")
        ),
        start_query,
    )
    assert_rows_equal(
        warehouse.table("t").select("id", "value"), [(2, "reopened"), (3, None)]
    )


@pytest.mark.parametrize("repeats_within", [None, "30 days"])
def test_anonymized_stream_deduplicates_and_masks_changes(
    spark, table, deliver, tmp_path, repeats_within
):
    def start_query(changes_df, launcher):
        policy = TablePolicy.of(
            ["change_seq", "changed_by"], {"changed_by": MaskClass.BOT_ONLY}
        )
        return masking.stream_anonymized(
            changes_df,
            policy,
            directory,
            output_dir,
            launcher,
            repeats_within=repeats_within,
        )

    bots_df = deduplicate_bots(table("bot_user_id string", ("BOT",)))
    output_dir = str(tmp_path / "output")
    directory = Directory(
        table("user_id string"),
        bots_df,
        table("client string"),
        table("user_id string"),
    )
    human_change = (1, "S", "PERSON", at(9), at(9), "I")
    deliver(table(ACTIVITY_SCHEMA, human_change, human_change), start_query)
    deliver(
        table(ACTIVITY_SCHEMA, human_change, (2, "S", "BOT", at(1), at(10), "U")),
        start_query,
    )
    assert_rows_equal(
        spark.read.parquet(output_dir), [(1, None, "A", "I"), (2, "BOT", "R", "U")]
    )


def test_hourly_counts_include_late_changes_and_ignore_duplicates(
    table, warehouse, deliver
):
    def start_query(changes_df, launcher):
        hourly_counts_df = monitoring.hourly_changes(
            changes_df, table("bot_user_id string", ("BOT",))
        )
        return monitoring.stream_aggregates(
            hourly_counts_df,
            warehouse,
            "hours",
            ["source_system", "hour_start"],
            launcher,
        )

    on_time_change = (1, "S", "BOT", at(9, 59), at(10, 9), "U")
    deliver(
        table(
            ACTIVITY_SCHEMA,
            on_time_change,
            (2, "S", None, at(20), at(20), None),
            (3, "S", "BOT", None, at(20), "D"),
        ),
        start_query,
    )
    deliver(
        table(ACTIVITY_SCHEMA, on_time_change, (4, "S", "PERSON", at(9), at(23), "D")),
        start_query,
    )
    assert_rows_equal(
        warehouse.table("hours"),
        [("S", at(9), 2, 1, 1, 1, 1), ("S", at(20), 1, 0, 0, 0, 0)],
    )


def test_hot_key_duplicates_are_reduced_before_shuffle(spark, deliver, tmp_path):
    def start_query(changes_df, launcher):
        deduplicated_df = masking.deduplicate_changes(changes_df, past=duplicates_df)
        queries.append(
            launcher.start(
                spark,
                deduplicated_df.writeStream.format("parquet").option(
                    "path", output_dir
                ),
            )
        )
        return queries[0]

    duplicates_df = spark.range(30_000, numPartitions=2).selectExpr(
        "least(id, 9) AS change_seq"
    )
    output_dir, queries = str(tmp_path / "output"), []
    with temporary_settings(spark, NO_BROADCAST):
        deliver(duplicates_df, start_query)
    assert_rows_equal(spark.read.parquet(output_dir), zip(range(10)))
    assert (
        queries[0]
        .lastProgress.stateOperators[0]
        .customMetrics["numDroppedDuplicateRows"]
        < 10
    )


def test_run_progress_counts_each_step_and_system_once(table, warehouse, deliver):
    def start_query(run_log_df, launcher):
        return monitoring.stream_run_progress(
            run_log_df, warehouse, "progress", launcher
        )

    log_schema = "entry_no bigint, run_id string, entry string, step_id string, source_system string, logged_at string"
    deliver(
        table(
            log_schema,
            (4, "r", "done", "2", "S", str(at(9))),
            (2, "r", "done", None, None, ""),
        ),
        start_query,
    )
    assert_rows_equal(warehouse.table("progress"), [("r", 0, 2, "2", at(9))])
    deliver(
        table(
            log_schema,
            (1, "r", "request", None, None, str(at(8))),
            (5, "r", "done", None, None, "soon"),
        ),
        start_query,
    )
    assert_rows_equal(warehouse.table("progress"), [("r", 1, 2, None, at(9))])


def test_widening_partition_filter_after_restart_reads_each_row_once(
    spark, table, tmp_path
):
    df = table("id int, source_system string", (1, "S01"), (2, "S02"), (3, "S01"))
    input_dir = str(tmp_path / "inbox")
    batches = []
    launcher = StreamLauncher(str(tmp_path / "progress"))
    df.write.partitionBy("source_system").parquet(input_dir)
    for partition_filter in (["source_system=S01"], []):
        writer = read_stream(
            spark, input_dir, df.schema, only=partition_filter
        ).writeStream
        writer = writer.foreachBatch(
            lambda batch_df, _: batches.append(sorted(batch_df.collect()))
        )
        launcher.start(spark, writer).awaitTermination()
    assert batches == [[(1, "S01"), (3, "S01")], [(2, "S02")]]
