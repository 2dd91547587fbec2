"""Management of landing tables and views in a single Spark catalog database."""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, expr, lit
from pyspark.sql.types import StructType

from veilhouse.conventions import (
    BASE_SUFFIX,
    CHANGE_TS,
    PENDING_SUFFIX,
    PREVIOUS_SUFFIX,
    STAGED_SUFFIX,
    SYSTEM,
)
from veilhouse.errors import VeilhouseError
from veilhouse.functions.sql import literal, quoted, quoted_list
from veilhouse.sources.buckets import Buckets
from veilhouse.sources.filesystem import Folder
from veilhouse.sources.periods import PERIOD_COLUMN, date_to_period
from veilhouse.sources.scratch import new_scratch_path
from veilhouse.sources.summaries import Summary, max_change_timestamp

NAME_PROPERTY = "veilhouse.name"
BUCKETS_PROPERTY = "veilhouse.buckets"
PERIOD_PROPERTY = "veilhouse.period"

# Holds the target directory while a table's partition locations are being switched one at a time.
SWITCH_PROPERTY = "veilhouse.switching_to"


class ObjectType(StrEnum):
    """Catalog object types. The values are the SQL keywords."""

    TABLE = "TABLE"
    VIEW = "VIEW"


@dataclass(frozen=True)
class TableFiles:
    """A directory of Parquet files that can back a table.

    :param rows: the row count of the resulting table, if known from the write.
    :param period: the date column used to partition the files by month, if any.
    """

    folder: str
    schema: StructType
    buckets: Buckets | None = None
    rows: int | None = None
    period: str | None = None


class Warehouse:
    """A database of external Parquet tables and views, with a single writer per table.

    New table contents are always written to a new directory before the catalog entry is updated.
    As a result, a failed write leaves the old table readable, a table can be rebuilt from itself,
    concurrent readers are unaffected, and swaps never move data. Tables partitioned by month use
    native Spark partitioning, and only changed partitions are written and switched.
    Replaced files remain until ``erase_retired`` or the storage system's own cleanup deletes them.

    Original names are preserved, even though Spark's catalog lowercases them and rejects most punctuation.
    """

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = str(location).rstrip("/")
        self._names: dict[str, str] = {}
        self._namespaces: dict[str, Warehouse] = {}
        self._made: set[str] = set()
        if spark.catalog.databaseExists(database):
            self.objects()
        else:
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {quoted(database)} LOCATION {literal(self.location)}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse whose files are deleted when the application exits."""
        return cls(
            spark,
            f"veilhouse_{uuid.uuid4().hex[:12]}",
            new_scratch_path(spark, "warehouse"),
        )

    def namespace(self, use_case: str) -> "Warehouse":
        """Get or create the separate database for a use case."""
        if use_case not in self._namespaces:
            suffix = (
                _sanitize_name(use_case)
                if re.fullmatch(r"[A-Z0-9_]+", use_case)
                else _sanitize_name_with_hash(use_case)
            )
            location = f"{self.location}/namespaces/{suffix}"
            self._namespaces[use_case] = Warehouse(
                self.spark, f"{self.database}_{suffix}", location
            )
        return self._namespaces[use_case]

    def qualified(self, name: str) -> str:
        """Return the quoted, qualified SQL identifier. If sanitized names collide, later ones get a hash suffix."""
        identifier = _sanitize_name(name)
        if (
            self._names.setdefault(identifier, name) != name
            or _sanitize_name_with_hash(name) in self._names
        ):
            identifier = _sanitize_name_with_hash(name)
            self._names[identifier] = name
        return f"{quoted(self.database)}.{quoted(identifier)}"

    def exists(self, name: str) -> bool:
        """Return whether a table or view with this name exists."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def type_of(self, name: str) -> ObjectType | None:
        """Return the object's type, or None if it does not exist."""
        if not self.exists(name):
            return None
        identifier = self.qualified(name).rpartition(".")[2].strip("`")
        return (
            ObjectType.VIEW
            if self._identifiers("VIEWS", identifier)
            else ObjectType.TABLE
        )

    def table(self, name: str, periods: Collection[int] | None = None) -> DataFrame:
        """Read a table or view, optionally limited to the monthly partitions in ``periods``.

        For an unpartitioned table, the DataFrame is unaffected if the table is later replaced.
        """
        df = self.spark.table(self.qualified(name))
        if periods is not None:
            df = df.filter(col(PERIOD_COLUMN).isin(list(periods)))
        return df.drop(PERIOD_COLUMN) if PERIOD_COLUMN in df.columns else df

    def objects(self) -> dict[str, ObjectType]:
        """Return the type of every object in the database, keyed by name."""
        views = self._identifiers("VIEWS")
        object_types = {}
        for identifier in sorted(self._identifiers("TABLES") | views):
            if identifier not in self._names:
                properties = self._properties(
                    f"{quoted(self.database)}.{quoted(identifier)}"
                )
                self._names[identifier] = properties.get(NAME_PROPERTY, identifier)
            object_types[self._names[identifier]] = (
                ObjectType.VIEW if identifier in views else ObjectType.TABLE
            )
        return object_types

    def buckets_of(self, name: str) -> Buckets | None:
        """Return a table's bucket spec, or None if it is unbucketed or does not exist."""
        return self.layout_of(name)[0]

    def layout_of(self, name: str) -> tuple[Buckets | None, str | None]:
        """Return a table's bucket spec and partitioning date column, if any. Streaming tables use their base table."""
        physical_name = name + BASE_SUFFIX if self.is_streamed(name) else name
        properties = (
            self._properties(self.qualified(physical_name))
            if self.exists(physical_name)
            else {}
        )
        num_buckets, *keys = json.loads(properties.get(BUCKETS_PROPERTY, "[0]"))
        return (
            Buckets(tuple(keys), num_buckets) if num_buckets else None
        ), properties.get(PERIOD_PROPERTY)

    def periods(self, name: str) -> dict[int, str]:
        """Return the location of each monthly partition of a table."""
        session_state = self.spark._jsparkSession.sessionState()
        jvm = self.spark._jvm
        identifier = session_state.sqlParser().parseTableIdentifier(
            self.qualified(name)
        )
        partitions = session_state.catalog().listPartitions(
            identifier, jvm.scala.Option.empty()
        )
        return {
            int(partition.spec().apply(PERIOD_COLUMN)): jvm.org.apache.hadoop.fs.Path(
                partition.location()
            ).toString()
            for partition in jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                partitions
            )
        }

    def mark_of(self, name: str) -> Column | None:
        """Return a table's high-water mark (latest change timestamp) as a constant, or None if it has none.

        The value comes from the table's summary files. The table is scanned only if they are missing.
        """
        if self.type_of(name) is ObjectType.VIEW:
            locations = None
        elif self.layout_of(name)[1]:
            locations = [path.rsplit("/", 1) for path in self.periods(name).values()]
        else:
            locations = [(self._folder_of(name), "")]
        marks_by_root = {
            root: Summary.read(self.spark, root).marks
            for root in {root for root, _ in locations or ()}
        }
        df = self.table(name)
        if locations is not None and all(
            partition in marks_by_root[root] for root, partition in locations
        ):
            marks = {marks_by_root[root][partition] for root, partition in locations}
        else:
            marks = set(df.agg(max_change_timestamp(df)).first())
        marks = sorted(marks - {None})
        return (
            expr(
                f"array_max(CAST({literal(marks)} AS array<{dict(df.dtypes)[CHANGE_TS]}>))"
            )
            if marks
            else None
        )

    def attach(self, name: str, files: TableFiles) -> None:
        """Register existing Parquet files as the table ``name`` without copying or modifying them.

        If the table exists with the same schema and layout, this is a single atomic catalog update, or one per
        overwritten partition. For a streaming table, the base and pending tables are dropped.
        """
        schema_ddl = files.schema.toNullable().toDDL()
        layout = (files.buckets, files.period)
        is_table = self.type_of(name) is ObjectType.TABLE
        if not (
            is_table
            and (self.table(name).schema.toDDL(), self.layout_of(name))
            == (schema_ddl, layout)
        ):
            self._create(name, files)
        elif not files.period:
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET LOCATION {literal(files.folder)}"
            )
        if files.period:
            self.finish_switch(name)
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} SET {_tblproperties_clause({SWITCH_PROPERTY: files.folder})}"
            )
            self.finish_switch(name)

    def finish_switch(self, name: str) -> None:
        """Complete any pending partition switch, such as one interrupted by a crash.

        Every writer calls this before reading the table. Otherwise, the high-water mark could be ahead of
        changes that the table is still missing.
        """
        if not (
            target_dir := self.exists(name)
            and self._properties(self.qualified(name)).get(SWITCH_PROPERTY)
        ):
            return
        summary = Summary.read(self.spark, target_dir)
        old_paths = self.periods(name)
        new_paths = {
            int(subdir.partition("=")[2]): f"{target_dir}/{subdir}"
            for subdir in summary.marks
        }
        to_drop = set(old_paths if summary.replaces is None else summary.replaces) & (
            old_paths.keys() - new_paths
        )
        alter_table = f"ALTER TABLE {self.qualified(name)}"
        if to_add := [
            f"PARTITION ({PERIOD_COLUMN} = {p}) LOCATION {literal(new_paths[p])}"
            for p in new_paths.keys() - old_paths
        ]:
            self.spark.sql(f"{alter_table} ADD {' '.join(to_add)}")
        for period in new_paths.keys() & old_paths:
            self._move_period(name, period, new_paths[period])
        if to_drop:
            self.spark.sql(
                f"{alter_table} DROP {', '.join(f'PARTITION ({PERIOD_COLUMN} = {period})' for period in to_drop)}"
            )
        self.spark.sql(
            f"{alter_table} UNSET TBLPROPERTIES ({literal(SWITCH_PROPERTY)})"
        )

    def is_streamed(self, name: str) -> bool:
        """Return whether ``name`` is a streaming table, i.e. a view over a stream's base and pending tables."""
        return self.exists(name + BASE_SUFFIX) and self.type_of(name) is ObjectType.VIEW

    def write(
        self,
        df: DataFrame,
        buckets: Buckets | None = None,
        period: str | None = None,
        overwrite_periods: Collection[int] | None = None,
    ) -> TableFiles:
        """Write ``df`` and a summary of its high-water marks to a new directory, without attaching it to a table.

        Each task writes one file per bucket it has rows for, so ``df`` should already be partitioned to match
        ``buckets``. Filtering or upserting a bucketed table preserves that partitioning.

        :param period: the date column used to partition the files by month.
        :param overwrite_periods: limits the overwrite to these partitions. Must include every partition in ``df``.
        """
        path = self._new_folder()
        schema = df.schema
        observation = Observation()
        metrics = count("*").alias("rows"), max_change_timestamp(df).alias("mark")
        if not period:
            self._save(df.observe(observation, *metrics).write, path, buckets)
            Summary({"": observation.get["mark"]}).write(self.spark, path)
            return TableFiles(path, schema, buckets, observation.get["rows"])

        with_period_df = df.withColumn(PERIOD_COLUMN, date_to_period(period))
        output_df = (
            with_period_df
            if buckets
            else with_period_df.hint("rebalance", PERIOD_COLUMN)
        )
        self._save(output_df.write.partitionBy(PERIOD_COLUMN), path, buckets)
        stats = (
            self.spark.read.schema(with_period_df.schema)
            .parquet(path)
            .groupBy(PERIOD_COLUMN)
            .agg(*metrics)
            .collect()
        )
        marks = {
            f"{PERIOD_COLUMN}={partition_value}": mark
            for partition_value, _, mark in stats
        }
        Summary(
            marks, None if overwrite_periods is None else sorted(overwrite_periods)
        ).write(self.spark, path)
        return TableFiles(
            path,
            schema,
            buckets,
            sum(row.rows for row in stats) if overwrite_periods is None else None,
            period,
        )

    def replace(
        self,
        name: str,
        df: DataFrame,
        buckets: Buckets | None = None,
        period: str | None = None,
    ) -> DataFrame:
        """Overwrite a table with ``df`` and return the stored table."""
        self.attach(name, self.write(df, buckets, period))
        return self.table(name)

    def create_empty(
        self, name: str, schema: StructType, buckets: Buckets | None = None
    ) -> None:
        """Create or replace ``name`` as an empty table."""
        self.attach(name, TableFiles(self._empty_folder(), schema, buckets))

    def replace_by_system(
        self,
        get_table_name: Callable[[str], str],
        df: DataFrame,
        systems: Iterable[str] = (),
    ) -> list[str]:
        """Overwrite one table per system in a single pass over ``df`` and return the system names.

        The given ``systems`` get a table even if they have no rows.
        """
        path = self._new_folder()
        # Hex encoding makes any system name, including the empty string, safe to use as a directory name.
        df.withColumn("_code", concat(lit("x"), F.hex(SYSTEM))).write.partitionBy(
            "_code"
        ).parquet(path)
        paths_by_system = {
            bytes.fromhex(subdir.removeprefix("_code=x")).decode(): f"{path}/{subdir}"
            for subdir in Folder(self.spark, path).subfolders()
        }
        for system, system_path in paths_by_system.items():
            self.attach(get_table_name(system), TableFiles(system_path, df.schema))
        empty_systems = set(systems) - set(paths_by_system)
        for system in empty_systems:
            self.create_empty(get_table_name(system), df.schema)
        return sorted({*paths_by_system, *empty_systems})

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        if not self.exists(name):
            self.replace(name, df)
            return
        if CHANGE_TS in df.columns:
            Summary({}).write(self.spark, self._folder_of(name))
        # A micro-batch DataFrame belongs to a different session, which has its own cache of table locations.
        df.sparkSession.catalog.refreshTable(self.qualified(name))
        df.select(*map(quoted, self.table(name).columns)).write.insertInto(
            self.qualified(name)
        )
        self.spark.catalog.refreshTable(self.qualified(name))

    def stage(self, name: str, df: DataFrame) -> None:
        """Load ``df`` into a staging table, where it can be inspected before ``swap``."""
        self.replace(name + STAGED_SUFFIX, df)

    def swap(self, name: str) -> None:
        """Promote the staging table and keep the current table as the previous version.

        This is a no-op without a staging table, so an interrupted swap is safe to retry.
        """
        if not self.exists(name + STAGED_SUFFIX):
            return
        if self.is_streamed(name):
            self.replace(name, self.table(name))
        if self.exists(name):
            self.rename(name, name + PREVIOUS_SUFFIX)
        self.rename(name + STAGED_SUFFIX, name)

    def ensure_columns(self, name: str, schema: StructType) -> None:
        """Add any missing columns to a table. No files are rewritten; existing rows read them as null."""
        existing_columns = self.table(name).columns
        if missing_fields := [
            field for field in schema if field.name not in existing_columns
        ]:
            columns_ddl = StructType(missing_fields).toNullable().toDDL()
            self.spark.sql(
                f"ALTER TABLE {self.qualified(name)} ADD COLUMNS ({columns_ddl})"
            )

    def publish_view(self, name: str, query: str) -> None:
        """Create or replace a permanent view. A ``SELECT *`` picks up later schema changes."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(name)} {_name_property_clause(name)} WITH SCHEMA EVOLUTION AS {query}"
        )

    def rename(self, name: str, new_name: str) -> None:
        """Rename a table or view, replacing any existing object named ``new_name``. No files are moved."""
        object_type = self.type_of(name) or ObjectType.TABLE
        self.drop(new_name)
        self.spark.sql(
            f"ALTER {object_type} {self.qualified(name)} RENAME TO {self.qualified(new_name)}"
        )
        self.spark.sql(
            f"ALTER {object_type} {self.qualified(new_name)} SET {_name_property_clause(new_name)}"
        )

    def drop(self, name: str) -> None:
        """Drop a table or view from the catalog if it exists."""
        if object_type := self.type_of(name):
            self.spark.sql(f"DROP {object_type} IF EXISTS {self.qualified(name)}")

    def drop_with_parts(self, name: str) -> None:
        """Drop a table or view, including the base and pending tables of a streaming table."""
        was_streamed = self.is_streamed(name)
        self.drop(name)
        if was_streamed:
            self._drop_parts(name)

    def retired_folders(self) -> list[str]:
        """List directories that no table references. Deleting them permanently removes purged rows.

        Call only when no writes are running, because a directory still being written is also unreferenced.
        """
        prefix = f"{self.database}-"
        write_dirs = [
            name
            for name in Folder(self.spark, self.location).subfolders()
            if name.startswith(prefix)
        ]
        tables = [
            name
            for name, object_type in self.objects().items()
            if object_type is ObjectType.TABLE
        ]
        partitioned = [name for name in tables if self.layout_of(name)[1]]
        paths = [
            *map(self._folder_of, tables),
            *(path for name in partitioned for path in self.periods(name).values()),
        ]
        referenced_dirs = {prefix + path.rpartition(f"/{prefix}")[2] for path in paths}
        if write_dirs and not any(
            path.partition("/")[0] in write_dirs for path in referenced_dirs
        ):
            raise VeilhouseError(
                f"no table of {self.database} lies in {self.location}; is this the right metastore?"
            )

        unreferenced_dirs = []
        for write_dir in set(write_dirs) - referenced_dirs:
            subdirs = [
                f"{write_dir}/{name}"
                for name in Folder(
                    self.spark, f"{self.location}/{write_dir}"
                ).subfolders()
            ]
            unreferenced_subdirs = [
                subdir for subdir in subdirs if subdir not in referenced_dirs
            ]
            unreferenced_dirs += (
                [write_dir] if unreferenced_subdirs == subdirs else unreferenced_subdirs
            )
        return sorted(f"{self.location}/{path}" for path in unreferenced_dirs)

    def erase_retired(self) -> None:
        """Delete the ``retired_folders`` written by this instance. They must have no active readers."""
        for path in self.retired_folders():
            if path in self._made or path.rpartition("/")[0] in self._made:
                Folder(self.spark, path).remove()

    def _create(self, name: str, files: TableFiles) -> None:
        schema_ddl = files.schema.toNullable().toDDL()
        buckets = files.buckets
        was_streamed = self.is_streamed(name)
        properties, clauses = {NAME_PROPERTY: name}, []
        if files.period:
            properties[PERIOD_PROPERTY] = files.period
            clauses.append(f"PARTITIONED BY ({PERIOD_COLUMN} int)")
        if buckets:
            properties[BUCKETS_PROPERTY] = json.dumps([buckets.count, *buckets.keys])
            clauses.append(
                f"CLUSTERED BY ({quoted_list(buckets.columns)}) INTO {buckets.count} BUCKETS"
            )
        clauses.append(
            f"LOCATION {literal(self._empty_folder() if files.period else files.folder)}"
        )
        self.drop(name)
        table_ddl = f"{self.qualified(name)} ({schema_ddl})"
        self.spark.sql(
            f"CREATE TABLE {table_ddl} USING parquet {' '.join(clauses)} {_tblproperties_clause(properties)}"
        )
        if was_streamed:
            self._drop_parts(name)

    def _save(
        self, writer: DataFrameWriter, path: str, buckets: Buckets | None
    ) -> None:
        if buckets is None:
            writer.parquet(path)
            return
        # Spark only supports bucketing with saveAsTable. Dropping the external table keeps its files.
        temp_table = f"writing_{uuid.uuid4().hex}"
        writer.bucketBy(buckets.count, *buckets.columns).saveAsTable(
            self.qualified(temp_table), "parquet", path=path
        )
        self.drop(temp_table)

    def _move_period(self, name: str, period: int, path: str) -> None:
        partition = f"{self.qualified(name)} PARTITION ({PERIOD_COLUMN} = {period})"
        self.spark.sql(f"ALTER TABLE {partition} SET LOCATION {literal(path)}")

    def _drop_parts(self, name: str) -> None:
        for suffix in (PENDING_SUFFIX, BASE_SUFFIX):
            self.drop(name + suffix)

    def _new_folder(self) -> str:
        path = f"{self.location}/{self.database}-{uuid.uuid4().hex}"
        self._made.add(path)
        return path

    def _empty_folder(self) -> str:
        path = self._new_folder()
        Folder(self.spark, path).create()
        return path

    def _folder_of(self, name: str) -> str:
        details = self.spark.sql(
            f"DESCRIBE TABLE EXTENDED {self.qualified(name)}"
        ).collect()
        return {row.col_name: row.data_type for row in details}["Location"]

    def _properties(self, qualified_name: str) -> dict[str, str]:
        return dict(self.spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())

    def _identifiers(self, kind: str, pattern: str = "*") -> set[str]:
        rows = self.spark.sql(
            f"SHOW {kind} IN {quoted(self.database)} LIKE {literal(pattern)}"
        ).collect()
        # A temporary view dropped by another thread during the listing is reported as permanent, with no database.
        return {
            identifier
            for database, identifier, is_temporary in rows
            if database and not is_temporary
        }


def _sanitize_name(name: str) -> str:
    return re.sub(r"\W", "_", name, flags=re.ASCII).lower()


def _sanitize_name_with_hash(name: str) -> str:
    return f"{_sanitize_name(name)}_{hashlib.sha1(name.encode()).hexdigest()[:8]}"


def _name_property_clause(name: str) -> str:
    return _tblproperties_clause({NAME_PROPERTY: name})


def _tblproperties_clause(properties: dict[str, str]) -> str:
    return f"TBLPROPERTIES ({', '.join(f'{literal(key)} = {literal(value)}' for key, value in properties.items())})"
