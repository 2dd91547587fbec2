"""Materialization of intermediate results to shared storage, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if
from pyspark.sql.types import StructType

from veilhouse.errors import VeilhouseError
from veilhouse.sources.filesystem import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scratch_roots: dict[str, str] = {}
_scratch_roots_lock = threading.Lock()

# Output directory of each DataFrame returned by ``materialize``. Only these directories are ever released.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# DataFrames materialized within the current thread's innermost ``discarding`` block.
_scoped_results: ContextVar[list[DataFrame]] = ContextVar("in_block")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path nobody has used yet, in the shared folder that ``spark.checkpoint.dir`` names.

    All such paths lie in one folder that this application makes for itself. It holds unmasked
    rows, so it is removed when the application ends.
    """
    with _scratch_roots_lock:
        checkpoint_dir = _get_checkpoint_dir(spark)
        if checkpoint_dir not in _scratch_roots:
            root = f"{checkpoint_dir.rstrip('/')}/veilhouse-{uuid.uuid4().hex}"
            Folder(spark, root).create(temporary=True)
            _scratch_roots[checkpoint_dir] = root
    return f"{_scratch_roots[checkpoint_dir]}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    Writing Parquet instead of checkpointing gives Spark accurate size statistics
    for planning the next join and allows column pruning on read.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path, compression=compression)
    materialized_df = spark.read.schema(rows.schema).parquet(path)
    _folders[materialized_df] = path
    _scoped_results.get([]).append(materialized_df)
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of ``materialize`` results that are no longer needed. Other DataFrames are ignored."""
    for df in dfs:
        if path := _folders.pop(df, None):
            Folder(df.sparkSession, path).remove()


@contextmanager
def discarding() -> Iterator[None]:
    """On exit, release everything this thread materialized in the block. Use for work that ends in a write."""
    materialized_dfs: list[DataFrame] = []
    token = _scoped_results.set(materialized_dfs)
    try:
        yield
    finally:
        _scoped_results.reset(token)
        release_materialized(*materialized_dfs)


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Materialize ``rows`` and return the result with aggregate metrics observed during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in aggregates.items())
        )
    )
    return materialized_df, observation.get


def materialize_with_count(rows: DataFrame, condition: Column) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return the result with the number of rows matching ``condition``."""
    materialized_df, metrics = materialize_with_metrics(
        rows, matching=count_if(condition)
    )
    return materialized_df, metrics["matching"]


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small metadata DataFrame of known size without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows = list(rows)
    columns = {
        name: [row[index] for row in rows]
        for index, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    if (
        configured_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    ):
        return configured_dir
    if not spark.sparkContext.master.startswith("local"):
        raise VeilhouseError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="veilhouse-"))
    return spark.sparkContext.getCheckpointDir()
