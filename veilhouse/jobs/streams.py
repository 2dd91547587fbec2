"""Streaming jobs on the purchasing feed and the run log."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from veilhouse.catalog.control import ControlCatalog
from veilhouse.conventions import (
    BOT_LIST,
    CHANGE_ORDER,
    CHANGE_SEQ,
    CHANGE_TS,
    DML_FLAG,
    SYSTEM,
)
from veilhouse.jobs.purchasing import HEADERS, HISTORY, HORIZONS, RUN_LOG, header_policy
from veilhouse.operators.directory import Directory, IdentityTables
from veilhouse.operators.extract import select_required
from veilhouse.operators.retention import RowRule
from veilhouse.sources.buckets import Buckets
from veilhouse.sources.folder import FolderSource
from veilhouse.sources.schemas import DOCUMENT_KEY
from veilhouse.sources.warehouse import Warehouse
from veilhouse.streaming import masking, merging, monitoring
from veilhouse.streaming.launch import StreamLauncher
from veilhouse.streaming.live_table import LiveTable


@dataclass
class StreamJob(ABC):
    """A streaming job that writes to ``warehouse``. Its input schema is that of the ``follows`` table in ``source``."""

    source: FolderSource
    warehouse: Warehouse

    follows: ClassVar[str] = HISTORY
    output: ClassVar[str]

    @abstractmethod
    def start(self, stream_df: DataFrame, launcher: StreamLauncher) -> StreamingQuery:
        """Start the query on ``stream_df``. Restarting with the same ``launcher`` resumes from the checkpoint."""

    def result(self) -> DataFrame:
        """Return the output written so far. Safe to read while the stream is running."""
        return self.warehouse.table(self.output)


class DeltaMerge(StreamJob):
    """Lands the initial snapshot if missing, then continuously merges in changes from delta-enabled systems."""

    output = HEADERS

    def start(self, stream_df: DataFrame, launcher: StreamLauncher) -> StreamingQuery:
        if not LiveTable(
            self.warehouse, self.output, DOCUMENT_KEY, CHANGE_ORDER
        ).exists():
            headers_df = self.source.table(HEADERS)
            snapshot_df = select_required(headers_df, header_policy(headers_df.columns))
            buckets = Buckets.sized_for(snapshot_df, DOCUMENT_KEY)
            self.warehouse.replace(
                self.output,
                buckets.arrange(snapshot_df) if buckets else snapshot_df,
                buckets,
            )
        changes_df = stream_df.filter(
            col(SYSTEM).isin(ControlCatalog.read(self.source).system_specs.with_delta)
        )
        return merging.stream_delta(
            changes_df, self.warehouse, self.output, DOCUMENT_KEY, launcher
        )

    def result(self) -> DataFrame:
        return super().result().drop(CHANGE_SEQ)


class RetainedDocuments(StreamJob):
    """Maintains the current state of documents that are neither cancelled nor older than 13 months."""

    output = "retained_documents"

    def start(self, stream_df: DataFrame, launcher: StreamLauncher) -> StreamingQuery:
        changes_df = stream_df.select(
            *DOCUMENT_KEY,
            CHANGE_SEQ,
            "doc_date",
            "status",
            "amount",
            CHANGE_TS,
            DML_FLAG,
        )
        rule = RowRule(
            "retention",
            HEADERS,
            (HORIZONS.bind("doc_date < :start_date_13"), "status = 'CANCELLED'"),
        )
        buckets = Buckets.sized_for(
            self.source.table(HISTORY).select(changes_df.columns), DOCUMENT_KEY
        )
        return merging.stream_with_retention(
            changes_df,
            self.warehouse,
            self.output,
            DOCUMENT_KEY,
            rule,
            launcher,
            buckets,
        )


class AnonymizedChanges(StreamJob):
    """Appends deduplicated changes to a directory, with the user masked and the vendor pseudonymized."""

    output = "anonymized_changes"

    def start(self, stream_df: DataFrame, launcher: StreamLauncher) -> StreamingQuery:
        columns = [
            CHANGE_SEQ,
            *DOCUMENT_KEY,
            "status",
            "amount",
            CHANGE_TS,
            "changed_by",
            "vendor_no",
            DML_FLAG,
        ]
        policy = header_policy(columns)
        history_df = self.source.table(HISTORY)
        return masking.stream_anonymized(
            stream_df.select(columns),
            policy,
            self._directory,
            self._folder,
            launcher,
            history_df,
        )

    def result(self) -> DataFrame:
        return self.source.spark.read.parquet(self._folder)

    @cached_property
    def _directory(self) -> Directory:
        return Directory.build(IdentityTables.read(self.source))

    @property
    def _folder(self) -> str:
        return f"{self.warehouse.location}/{self.output}"


class HourlyChanges(StreamJob):
    """Counts changes, deletes, bot activity and late arrivals per system and hour."""

    output = "hourly_changes"

    def start(self, stream_df: DataFrame, launcher: StreamLauncher) -> StreamingQuery:
        totals_df = monitoring.hourly_changes(
            stream_df, self.source.table(BOT_LIST), past=self.source.table(HISTORY)
        )
        return monitoring.stream_aggregates(
            totals_df, self.warehouse, self.output, [SYSTEM, "hour_start"], launcher
        )

    def result(self) -> DataFrame:
        return super().result().drop("batch_id")


class RunProgress(StreamJob):
    """Maintains a live progress row for every run in the run log."""

    follows = RUN_LOG
    output = "run_progress"

    def start(self, stream_df: DataFrame, launcher: StreamLauncher) -> StreamingQuery:
        return monitoring.stream_run_progress(
            stream_df, self.warehouse, self.output, launcher
        )


STREAM_JOBS: dict[str, type[StreamJob]] = {
    "delta_merge": DeltaMerge,
    "retained_documents": RetainedDocuments,
    "anonymized_changes": AnonymizedChanges,
    "hourly_changes": HourlyChanges,
    "run_progress": RunProgress,
}
