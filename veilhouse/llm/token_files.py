"""Write and read a corpus as binary shards of token ids, ordered by ``doc_id``.

The output folder contains ``shards`` (see ``token_shard``) and a Parquet ``manifest``. Each task attempt
writes uniquely named files, and only shards from the attempt Spark commits are listed in the manifest.
Failed or speculative attempts may leave orphan files, but never affect what is read.
"""

import uuid
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, xxhash64
from tokenizers import Tokenizer
from tokenizers.models import Model

from veilhouse.frames import with_join_hint
from veilhouse.llm.batches import (
    Batches,
    apply_arrow_udf,
    estimate_byte_sizes,
    to_list_array,
    map_batches,
    runs,
    sanitize_text,
)
from veilhouse.llm.pieces import Splitter
from veilhouse.llm.token_shard import TOKENS_AT_ONCE, TokenShard, serialize_shard
from veilhouse.llm.word_cache import WordCache, pack_ids
from veilhouse.session import get_shuffle_partitions
from veilhouse.sources.filesystem import Folder
from veilhouse.sources.scratch import release_materialized, materialize

MANIFEST_SCHEMA = (
    "part int, start_in_part bigint, documents bigint, tokens bigint, file string"
)


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 25,
) -> None:
    """Tokenize each document's full ``text``, append ``end_id``, and write the shards to a new folder.

    Text is tokenized once; token ids are materialized and counted before the shuffle. Null text is treated as
    empty and produces only ``end_id``. Null ``doc_id`` values sort first. Rows with duplicate ids are all written,
    ordered by content hash. Other columns are ignored, and empty input produces an empty manifest.

    :param folder: output path, accessible to both Spark and pyarrow from every executor.
    :param tokenizer_file: path to a ``tokenizers`` JSON file. Only required on the driver.
    :param shard_tokens: target tokens per shard. A single larger document produces a larger shard.
    """
    spark = documents.sparkSession
    tokenizer = _Tokenizer(Path(tokenizer_file).read_text(encoding="utf-8"))
    dtype = "<u2" if max(tokenizer.greatest_id(), end_id) < 1 << 16 else "<u4"
    shard_folder = Folder(spark, f"{folder}/shards")
    shard_folder.create(new=True)

    cache = spark.sparkContext.broadcast(WordCache(tokenizer.encode))
    ids = apply_arrow_udf(
        lambda texts: pack_ids(cache.value.ids(texts), dtype), sanitize_text(), "binary"
    )
    ids_with_eos = concat(ids, lit(np.array(end_id, dtype).tobytes()))
    encoded = materialize(
        documents.select(col("doc_id").cast("bigint"), ids_with_eos.alias("ids")),
        compression="zstd",
    )

    ordered = encoded.repartitionByRange(*_sort_keys()).sortWithinPartitions(
        *_sort_keys()
    )
    write_partition = partial(
        _write_shards,
        shard_folder.uri,
        dtype,
        _rank_ids_by_frequency(encoded, dtype),
        shard_tokens,
    )
    map_batches(ordered, write_partition, MANIFEST_SCHEMA).write.parquet(
        f"{folder}/manifest"
    )
    release_materialized(encoded)


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset) and token ``ids``.

    :param as_bytes: return ids as packed little-endian 32-bit integers, which is cheaper than an array.
    """
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    partitions = manifest.groupBy("part").agg(F.sum("tokens").alias("tokens"))
    partitions = partitions.select(
        "part",
        (F.sum("tokens").over(Window.orderBy("part")) - col("tokens")).alias("before"),
    )
    shards = manifest.join(with_join_hint(partitions, manifest), "part").selectExpr(
        "file", "before + start_in_part AS start"
    )
    return map_batches(
        shards.repartition(get_shuffle_partitions(spark)),
        partial(_read_shards, Folder(spark, f"{folder}/shards").uri, as_bytes),
        f"doc_id bigint, start bigint, ids {'binary' if as_bytes else 'array<bigint>'}",
    )


class _Tokenizer:
    """Tokenizer wrapper, lazily initialized once per worker from its JSON definition."""

    def __init__(self, definition: str):
        self._definition = definition

    def greatest_id(self) -> int:
        return max(Tokenizer.from_str(self._definition).get_vocab().values())

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        ids = list(map(self._ids, texts))
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32), list(map(len, ids))
        )

    def _ids(self, text: str) -> list[int]:
        tokenizer, model, splitter = self._built
        if pieces := splitter.plain_pieces(text):
            return [token.id for piece in pieces for token in model.tokenize(piece)]
        return tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _built(self) -> tuple[Tokenizer, Model, Splitter]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer, tokenizer.model, Splitter(tokenizer)


def _sort_keys() -> list:
    return [col("doc_id"), xxhash64("ids")]


def _flatten_ids(ids: pa.Array, dtype: str) -> np.ndarray:
    return np.frombuffer(b"".join(ids.to_pylist()), dtype)


def _rank_ids_by_frequency(encoded: DataFrame, dtype: str) -> np.ndarray:
    """Collect the distinct token ids in descending frequency order. The result is bounded by the vocabulary size."""

    def count_tokens(batches: Batches) -> Batches:
        for batch in batches:
            for rows in runs(estimate_byte_sizes(batch["ids"]), 8 * TOKENS_AT_ONCE):
                counts = np.bincount(_flatten_ids(batch["ids"][rows], dtype))
                yield pa.record_batch(
                    {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
                )

    counts = map_batches(encoded.select("ids"), count_tokens, "id bigint, count bigint")
    totals = counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return totals.sort_by([("count", "descending"), ("id", "ascending")])[
        "id"
    ].to_numpy()


def _write_shards(
    folder: str,
    dtype: str,
    by_frequency: np.ndarray,
    shard_tokens: int,
    batches: Batches,
) -> Batches:
    fs, path = FileSystem.from_uri(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    offset = 0
    itemsize = np.dtype(dtype).itemsize
    for shard_index, documents in enumerate(
        _rebatch_by_size(batches, shard_tokens * itemsize)
    ):
        filename = f"{partition_id:06}-{shard_index:04}-{attempt_id}.tokens"
        ids = _flatten_ids(documents["ids"], dtype)
        with fs.open_output_stream(f"{path}/{filename}") as shard:
            shard.writelines(
                serialize_shard(
                    documents["doc_id"],
                    estimate_byte_sizes(documents["ids"]) // itemsize,
                    ids,
                    by_frequency,
                )
            )
        stats = {
            "start_in_part": [offset],
            "documents": [len(documents)],
            "tokens": [len(ids)],
        }
        yield pa.record_batch(
            {"part": pa.array([partition_id], pa.int32()), **stats, "file": [filename]}
        )
        offset += len(ids)


def _rebatch_by_size(batches: Batches, target_bytes: int) -> Iterator[pa.RecordBatch]:
    """Rebatch documents so that each batch holds about ``target_bytes`` of token ids."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        *full_slices, remainder = runs(estimate_byte_sizes(batch["ids"]), target_bytes)
        yield from (batch[rows] for rows in full_slices)
        pending = [batch[remainder]]
    yield from pending


def _read_shards(folder: str, as_bytes: bool, batches: Batches) -> Batches:
    fs, path = FileSystem.from_uri(folder)
    for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{path}/{entry['file']}") as file:
            shard = TokenShard(file.read_buffer())
        for rows in runs(np.diff(shard.starts), TOKENS_AT_ONCE):
            ids = shard.ids(rows.start, rows.stop)
            offsets = entry["start"] + shard.starts[rows]
            ids = pack_ids(ids) if as_bytes else ids.cast(pa.list_(pa.int64()))
            yield pa.record_batch(
                {"doc_id": shard.doc_ids[rows], "start": offsets, "ids": ids}
            )
