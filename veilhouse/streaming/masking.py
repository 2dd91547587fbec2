"""Publishing a change feed as an anonymized stream."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from veilhouse.conventions import ARRIVED_TS, CHANGE_SEQ
from veilhouse.operators.directory import Directory
from veilhouse.operators.masking import anonymization
from veilhouse.operators.skew import find_hot_keys
from veilhouse.specs import TablePolicy
from veilhouse.streaming.launch import StreamLauncher


def deduplicate_changes(
    changes_df: DataFrame,
    past: DataFrame | None = None,
    repeats_within: str | None = None,
) -> DataFrame:
    """Deduplicate a change stream by sequence number. The state holds one sequence number per change.

    :param past: a static DataFrame of historical changes. If it contains heavily duplicated sequence numbers,
        the stream is deduplicated locally before the shuffle to reduce skew.
    :param repeats_within: the maximum arrival delay between duplicates that the source guarantees, such
        as '30 days'. Older sequence numbers are evicted from the state. By default, they are kept indefinitely.
    """
    if past is not None and find_hot_keys(past, [CHANGE_SEQ]):
        changes_df = _deduplicate_arrow_batches(changes_df)
    if repeats_within is None:
        return changes_df.dropDuplicates([CHANGE_SEQ])
    df = changes_df.withColumn("_arrival", col(ARRIVED_TS).cast("timestamp"))
    return (
        df.withWatermark("_arrival", repeats_within)
        .dropDuplicatesWithinWatermark([CHANGE_SEQ])
        .drop("_arrival")
    )


def stream_anonymized(
    changes_df: DataFrame,
    policy: TablePolicy,
    directory: Directory,
    output_path: str,
    launcher: StreamLauncher,
    past: DataFrame | None = None,
    repeats_within: str | None = None,
) -> StreamingQuery:
    """Deduplicate and mask a change stream, and append it as Parquet to ``output_path``.

    The file sink's log guarantees exactly-once output across failures. Unmasked values are never written to
    the output or the state store. Restart the stream to pick up changes to ``directory``.

    :param past: a static DataFrame of historical changes, used to detect hot keys because a stream cannot be sampled.
    """
    deduped_df = deduplicate_changes(changes_df, past, repeats_within)
    masked_df = anonymization(deduped_df, policy, delta=True).apply(
        deduped_df, directory.relations(), like=past
    )
    return launcher.start(
        changes_df.sparkSession,
        masked_df.writeStream.format("parquet").option("path", output_path),
    )


def _deduplicate_arrow_batches(changes_df: DataFrame) -> DataFrame:
    """Deduplicate changes within each Arrow batch. Structured Streaming has no built-in stateless deduplication."""

    def keep_first_occurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(
                pc.index_in(pc.unique(batch[CHANGE_SEQ]), batch[CHANGE_SEQ])
            )

    return changes_df.mapInArrow(keep_first_occurrences, changes_df.schema)
