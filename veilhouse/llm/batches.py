"""Helpers for running NumPy and Arrow code inside Spark tasks on size-bounded slices of rows."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Working memory is a multiple of the input size, so batches are split into slices of about this size.
SLICE_BYTES = 4 << 20

type Batches = Iterable[pa.RecordBatch]


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], column: Column, data_type: str
) -> Column:
    """Apply ``func`` to size-bounded slices of a string, binary or array column. Values are never split."""
    _add_package_to_worker_path(SparkSession.active())

    def process_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in runs(estimate_byte_sizes(batch), SLICE_BYTES):
                yield func(batch[row_slice])
                # Workers are reused across tasks, and Arrow's memory pool would otherwise retain its peak allocation.
                pa.default_memory_pool().release_unused()

    return arrow_udf(process_slices, data_type)(column)


def apply_row_udf(func: Callable, data_type: str, *columns: Column) -> Column:
    """Apply ``func`` to each row's values as Python objects, transferring the data in Arrow batches."""
    _add_package_to_worker_path(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(data_type))

    def process_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            map(func, *(values.to_pylist() for values in arrays)), arrow_type
        )

    return arrow_udf(process_batch, data_type)(*columns)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to the record batches of each partition."""
    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(func, schema)


def sanitize_text(column: str = "text") -> Column:
    """Make a text column safe to read in Python: replace invalid UTF-8 and convert nulls to empty strings."""
    return coalesce(make_valid_utf8(column), lit(""))


def estimate_byte_sizes(values: pa.Array) -> np.ndarray:
    """Estimate the size in bytes of each string, binary value or numeric list."""
    if pa.types.is_nested(values.type):
        return 8 * list_sizes(values)
    return pc.binary_length(values).fill_null(0).to_numpy()


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(
    values: pa.Array | np.ndarray, sizes: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into lists of the given sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def list_sizes(lists: pa.ListArray) -> np.ndarray:
    """Return the length of each list, or 0 for a null."""
    return pc.list_value_length(lists).fill_null(0).to_numpy()


def concat_lists(
    lists: pa.ListArray, counts: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Concatenate consecutive ``lists`` in groups, where ``counts`` gives the number of lists per group."""
    return to_list_array(
        lists.flatten(),
        np.diff(sizes_to_offsets(list_sizes(lists))[sizes_to_offsets(counts)]),
    )


def to_matrix(vectors: pa.ListArray, width: int, dtype: type) -> np.ndarray:
    """Build a matrix with one row per vector, truncated or zero-padded to ``width``."""
    vectors = (
        vectors
        if list_sizes(vectors).max(initial=0) <= width
        else pc.list_slice(vectors, 0, width)
    )
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < list_sizes(vectors)[:, None]] = (
        vectors.flatten().to_numpy()
    )
    return matrix


def find_group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start index of each run of equal ``keys``, followed by the row count. Keys must not be null."""
    columns = [batch[key].to_numpy(zero_copy_only=False) for key in keys]
    key_changed = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def rebatch_by_group(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``keys`` so that no group is split. Yield each batch with its ``find_group_bounds``."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        bounds = find_group_bounds(batch, keys)[:-1]
        pending = [batch.slice(bounds[-1])]
        if len(bounds) > 1:
            yield batch.slice(0, bounds[-1]), bounds
    for batch in pending:
        yield batch, np.array([0, len(batch)])


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """In local mode, add the package to the workers' ``PYTHONPATH`` so that it need not be installed."""
    context = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    python_paths = list(
        filter(None, context.environment.get("PYTHONPATH", "").split(os.pathsep))
    )
    if context.master.startswith("local") and root not in python_paths:
        context.environment["PYTHONPATH"] = os.pathsep.join([*python_paths, root])
