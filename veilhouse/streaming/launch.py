"""Helpers for starting streaming queries with durable checkpoints and disk-backed state."""

import json
import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from veilhouse.session import temporary_settings
from veilhouse.sources.filesystem import Folder

# Without eviction, state grows with the input, so it must be kept off the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = threading.Lock()


def read_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = 1000,
    only: Sequence[str] = (),
) -> DataFrame:
    """Stream Parquet files from a directory, limiting the number of files per micro-batch.

    By default, Spark skips files over a week older than the newest one, so ``maxFileAge`` is raised to include
    late-arriving files.

    :param only: glob patterns for the subpaths to read, such as ``source_system=S01``. Partition columns are
        still discovered, and restarting with broader patterns reads only the newly matched files.
    """
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # Braces turn even a plain name into a glob. Spark ignores basePath for non-glob paths.
    return reader.option("basePath", path).parquet(
        f"{path}/{{{','.join(only)}}}" if only else path
    )


@dataclass(frozen=True)
class StreamLauncher:
    """Checkpoint, trigger and state settings for starting a streaming query.

    :param checkpoint: a shared directory for progress and state. Reusing it resumes the query.
    :param every: the trigger interval, such as '1 minute'. If omitted, the query processes available data and stops.
    :param partitions: the number of state partitions, fixed once the query first starts. Defaults to the session's
        shuffle partitions. Each partition costs a task and a commit per micro-batch, regardless of data volume.
    """

    checkpoint: str
    every: str | None = None
    partitions: int | None = None

    def start(self, spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query, applying any ``STATE_SETTINGS`` that are not already set on the session."""
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", self.checkpoint).trigger(**trigger)
        # A query copies the session config on start, so the overrides can be reverted immediately.
        with _start_lock:
            overrides = {
                key: value
                for key, value in STATE_SETTINGS.items()
                if spark.conf.get(key, None) is None
            }
            if self.partitions:
                overrides["spark.sql.shuffle.partitions"] = str(self.partitions)
            with temporary_settings(spark, overrides):
                return writer.start()

    def parquet_files(self, stream_df: DataFrame, batch_id: int) -> list[str]:
        """Return a micro-batch's input files from the checkpoint log, or an empty list for non-Parquet sources."""
        source = stream_df._jdf.queryExecution().analyzed().collectLeaves().head()
        if (
            source.nodeName() != "StreamingRelation"
            or source.dataSource().className().lower() != "parquet"
        ):
            return []
        log_dir = Folder(stream_df.sparkSession, f"{self.checkpoint}/sources/0")
        _, *entries = (
            log_dir.read_text(str(batch_id))
            or log_dir.read_text(f"{batch_id}.compact")
            or "\n"
        ).splitlines()
        return [
            entry["path"]
            for entry in map(json.loads, entries)
            if entry.get("batchId") == batch_id
        ]
