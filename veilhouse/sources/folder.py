"""A file-based source that reads tables from folders."""

import re
import threading
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import quote, unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from veilhouse.conventions import SYSTEM
from veilhouse.errors import SchemaError
from veilhouse.sources.filesystem import Folder
from veilhouse.sources.footers import Layouts, infer_schema, read_file_layouts
from veilhouse.sources.schemas import CONTROL_TABLES, FIXED_SCHEMAS
from veilhouse.specs import TableSpec

# Appended to a table's name to form the default name of its change feed.
FEED_SUFFIX = "_history"


@dataclass(frozen=True)
class Feed:
    """A table's change feed: its name, and its key columns if they differ from the catalog's."""

    table: str
    key: tuple[str, ...] = ()


PURCHASING_FEEDS = {
    "doc_headers": Feed("doc_history"),
    "doc_lines": Feed("line_history"),
}


def get_system_table_name(system: str, table: str) -> str:
    """Return the name of a system-specific table, relative to the source folder."""
    return f"{SYSTEM}={quote(system, safe='')}/{table}"


class FolderSource:
    """Reads ``<folder>/<table>.<format>``, a file or folder containing the rows of all systems.

    Loads infer the schema from the files. Reading one system is a pushed-down filter, which prunes
    partitions if the table is partitioned by ``source_system``. A table without that column, such as
    the bot list, is shared by all systems. A system-specific table with its own schema can be stored
    at ``<folder>/source_system=<system>/<table>.<format>`` and takes precedence over the shared table.

    :param folder: a folder, or a list of folders where the first one containing a table takes precedence.
    :param tables: an allowlist of tables to load; defaults to all available tables.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | Sequence[str],
        tables: Collection[str] | None = None,
        feeds: Mapping[str, Feed] = PURCHASING_FEEDS,
        file_format: str = "parquet",
    ):
        self.spark = spark
        self.file_format = file_format
        self._folders = [
            str(path).rstrip("/")
            for path in (folder if isinstance(folder, list | tuple) else [folder])
        ]
        self._tables = tables
        self._feeds = feeds
        self._stored: dict[str, StructType] = {}
        self._broken_files: set[str] = set()
        self._lock = threading.Lock()

    def path(self, name: str) -> str:
        """Return the path of a table."""
        folder = self._folder_of.get(name) if len(self._folders) > 1 else None
        return f"{folder or self._folders[0]}/{name}.{self.file_format}"

    def has(self, name: str) -> bool:
        """Return whether a table of any kind exists, based on a folder listing cached on first use."""
        return name in self._folder_of

    def stored(self, name: str) -> DataFrame:
        """Read a table's rows for all systems, using the schema inferred from its files."""
        with self._lock:
            if name not in self._stored:
                inferred_schema = infer_schema(
                    self.spark, self.path(name), self.file_format
                )
                self._stored[name] = (
                    self._sound_schema(name)
                    if inferred_schema is None
                    else inferred_schema
                )
        return self.spark.read.load(
            self.path(name), self.file_format, self._stored[name]
        )

    def schema(self, name: str) -> StructType:
        """Return the fixed schema of a built-in table."""
        return StructType.fromDDL(FIXED_SCHEMAS[name])

    def table(self, name: str, optional: Collection[str] = ()) -> DataFrame:
        """Read a built-in table with its fixed schema, plus any ``optional`` columns that are present.

        Missing columns raise an error instead of being read as null. Nulls would overwrite existing values in
        a merge or, in the masking class column, cause all data to be published unmasked.
        """
        fixed_schema = self.schema(name)
        file_schema = self.stored(name).schema
        if missing := [
            column for column in fixed_schema.names if column not in file_schema.names
        ]:
            raise SchemaError(
                f"{self.path(name)} lacks the columns {', '.join(missing)}"
            )
        schema = StructType(
            [*fixed_schema, *(field for field in file_schema if field.name in optional)]
        )
        return self.spark.read.load(self.path(name), self.file_format, schema)

    def systems_in(self, name: str) -> list[str]:
        """Return the distinct source systems in a table, sorted by name."""
        return sorted(
            row[SYSTEM] for row in self.stored(name).select(SYSTEM).distinct().collect()
        )

    def feed_of(self, table: str) -> Feed:
        """Return the table's configured change feed, falling back to the default feed name."""
        return self._feeds.get(table, Feed(table + FEED_SUFFIX))

    def offers(self, system: str, table: str) -> bool:
        is_loadable = table not in CONTROL_TABLES and (
            self._tables is None or table in self._tables
        )
        return is_loadable and self.has(self._name_for(system, table))

    def snapshot(self, system: str, table: str) -> DataFrame:
        df = self.stored(name := self._name_for(system, table))
        if SYSTEM in df.columns:
            return df.filter(col(SYSTEM) == system)
        return df if name == table else df.withColumn(SYSTEM, lit(system))

    def changes(self, system: str, table: str) -> DataFrame | None:
        """Return the table's change feed for the given system, or None if it is missing or its folder is empty."""
        feed_table = self.feed_of(table).table
        try:
            return (
                self.snapshot(system, feed_table)
                if self.has(self._name_for(system, feed_table))
                else None
            )
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            return None

    def feed_key(self, table: str) -> tuple[str, ...]:
        return self.feed_of(table).key

    def expects_feed(self, system: str, table: str) -> bool:
        return table in self._feeds

    def layouts(self, system: str, df: DataFrame) -> Layouts:
        """Return file layouts, ignoring other systems' partitions. A single readable file reuses ``df.schema``."""

        def belongs_to_system(uri: str) -> bool:
            partition_match = re.search(f"/{SYSTEM}=([^/]*)/", unquote(uri))
            return partition_match is None or unquote(partition_match[1]) == system

        files = df.inputFiles() if self.file_format == "parquet" else []
        if len(files) < 2 and self._broken_files.isdisjoint(map(unquote, files)):
            return {unquote(file): df.schema for file in files}
        return read_file_layouts(
            self.spark, list(filter(belongs_to_system, files)), df.schema
        )

    def linked(self, spec: TableSpec) -> None:
        return None

    def _sound_schema(self, name: str) -> StructType:
        """Return the schema of the table's first readable file, falling back to the system and partition columns.

        Reading a corrupt file still fails, but the load gets far enough to report it and continue with other tables.
        """
        listing_df = self.spark.read.load(
            self.path(name), self.file_format, f"{SYSTEM} string"
        )
        layouts = read_file_layouts(
            self.spark, listing_df.inputFiles(), listing_df.schema
        )
        self._broken_files.update(
            file for file, schema in layouts.items() if schema is None
        )
        return next(filter(None, layouts.values()), listing_df.schema)

    def _name_for(self, system: str, table: str) -> str:
        return (
            get_system_table_name(system, table)
            if self.has(get_system_table_name(system, table))
            else table
        )

    @cached_property
    def _folder_of(self) -> dict[str, str]:
        extension = f".{self.file_format}"
        folder_by_table = {}
        for folder in reversed(self._folders):
            names = Folder(self.spark, folder).entries()
            for system_folder in [
                name for name in names if name.startswith(f"{SYSTEM}=")
            ]:
                names += [
                    f"{system_folder}/{name}"
                    for name in Folder(
                        self.spark, f"{folder}/{system_folder}"
                    ).entries()
                ]
            folder_by_table |= {
                name.removesuffix(extension): folder
                for name in names
                if name.endswith(extension)
            }
        return folder_by_table
