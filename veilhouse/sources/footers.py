"""Detect schema drift across a table's files. Spark infers the schema from one and reads missing columns as null."""

import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NullType, StructType

from veilhouse.conventions import CHANGE_ORDER, CHANGE_SEQ, DML_FLAG, LOAD_TS
from veilhouse.session import run_in_parallel
from veilhouse.sources.scratch import create_local_dataframe

FILES_PER_TASK = 500

# Maps one sample file per distinct layout to its schema, or to None if the file is not valid Parquet.
type Layouts = Mapping[str, StructType | None]


class SchemaDrift(NamedTuple):
    """A file that is unreadable, is missing ``column``, or stores it as the unexpected type ``found``."""

    file: str | None
    column: str | None = None
    expected: str | None = None
    found: str | None = None

    def __str__(self) -> str:
        subject = self.file or "the feed"
        if self.column is None:
            return f"{subject} is no readable Parquet file"
        if self.found is None:
            return f"{subject} lacks the column {self.column}"
        return f"{subject} holds {self.column} as {self.found}, not as {self.expected}"


def infer_schema(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> StructType | None:
    """Return the schema Spark infers for a path, or None if the sampled file's Parquet footer is unreadable."""
    try:
        return spark.read.load(path, file_format).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_READ_FILE_FOOTER" not in str(error):
            raise
        return None


def read_file_layouts(
    spark: SparkSession, files: Sequence[str], read_schema: StructType
) -> Layouts:
    """Return the layouts for Parquet file URIs, including partition columns with their types from ``read_schema``.

    Executors read every footer but no row data. Spark then infers the types of one file per distinct footer schema.
    """

    def infer_file_schema(file: str) -> StructType | None:
        if (
            file_schema := infer_schema(
                spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file)
            )
        ) is None:
            return None
        return StructType(
            [
                *file_schema,
                *(field for field in read_schema if f"/{field.name}=" in file),
            ]
        )

    sample_files = sorted(
        map(unquote, files if len(files) < 2 else _pick_file_per_layout(spark, files))
    )
    return dict(
        zip(sample_files, run_in_parallel(spark, infer_file_schema, sample_files))
    )


def find_schema_drift(
    layouts: Layouts, feed_schema: StructType, target_schema: StructType
) -> list[SchemaDrift]:
    """Return the schema drift that would erase or alter target values if the feed were merged, most severe first.

    Each file must have every target column with a matching type, plus the change ordering and DML flag columns if any
    file has them. Column order and other columns that are not in the target are ignored.
    """
    feed_columns = {
        name.lower()
        for schema in [feed_schema, *filter(None, layouts.values())]
        for name in schema.names
    }
    feed_fields = (
        field
        for schema in [*filter(None, layouts.values()), feed_schema]
        for field in schema
    )
    expected_types = {
        field.name: field.dataType
        for field in feed_fields
        if field.name in (*CHANGE_ORDER, DML_FLAG)
    }
    optional_columns = {LOAD_TS, *({DML_FLAG, CHANGE_SEQ} - feed_columns)}
    expected_types |= {
        field.name: field.dataType
        for field in target_schema
        if field.name not in optional_columns
    }
    file_drifts = [
        drift
        for file, schema in layouts.items()
        for drift in _find_file_drift(file, schema, expected_types)
    ]
    return sorted(
        file_drifts or _find_file_drift(None, feed_schema, expected_types),
        key=lambda drift: (bool(drift.column), bool(drift.found)),
    )


def find_schema_conflicts(
    layouts: Layouts, is_required: Callable[[str], bool]
) -> list[SchemaDrift]:
    """Find files where a required column is missing or differs in type from the first file that contains it."""
    fields = (
        field for schema in filter(None, reversed(layouts.values())) for field in schema
    )
    expected_types = {
        field.name: field.dataType for field in fields if is_required(field.name)
    }
    return [
        drift
        for file, schema in layouts.items()
        for drift in _find_file_drift(file, schema, expected_types)
    ]


def _find_file_drift(
    file: str | None, schema: StructType | None, expected_types: Mapping[str, DataType]
) -> Iterator[SchemaDrift]:
    if schema is None:
        yield SchemaDrift(file)
        return
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in schema
    }
    for name, data_type in expected_types.items():
        if actual_types.get(name.lower()) not in (
            data_type.simpleString(),
            NullType().simpleString(),
        ):
            yield SchemaDrift(
                file, name, data_type.simpleString(), actual_types.get(name.lower())
            )


def _pick_file_per_layout(spark: SparkSession, files: Collection[str]) -> list[str]:
    """Return one sample file per distinct footer schema.

    A file that Arrow cannot open, e.g. on a file system only Spark can access, counts as a separate layout.
    """

    # Keep this function self-contained so that executors do not need the library installed.
    def read_footers(batches):
        import pyarrow as pa
        from pyarrow import fs, parquet

        def read_layout_key(uri: str) -> str:
            try:
                filesystem, path = fs.FileSystem.from_uri(uri)
                return (
                    parquet.read_schema(path, filesystem=filesystem)
                    .remove_metadata()
                    .serialize()
                    .hex()
                    .decode()
                )
            except (OSError, pa.ArrowException):
                return uri

        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(map(read_layout_key, batch["file"].to_pylist()), pa.string()),
            )

    files_df = create_local_dataframe(spark, zip(files), "file string").coalesce(
        len(files) // FILES_PER_TASK + 1
    )
    files_by_layout = files_df.mapInArrow(
        read_footers, "file string, layout string"
    ).groupBy("layout")
    return [
        file for (file,) in files_by_layout.agg(F.min("file")).drop("layout").collect()
    ]
