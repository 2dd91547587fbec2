"""Storage-agnostic source interfaces used by the load steps."""

from typing import Protocol

from pyspark.sql import DataFrame

from veilhouse.sources.footers import Layouts
from veilhouse.specs import TableSpec


class SnapshotSource(Protocol):
    """A source of table snapshots, identified by system and logical table name."""

    def offers(self, system: str, table: str) -> bool:
        """Return whether the table can be read. The catalog may list tables that the source does not have."""

    def snapshot(self, system: str, table: str) -> DataFrame:
        """Return the table's current rows for the given system."""


class Source(SnapshotSource, Protocol):
    """A source of table snapshots and their change feeds."""

    def changes(self, system: str, table: str) -> DataFrame | None:
        """Return the table's change feed for the given system, or None if there is none."""

    def feed_key(self, table: str) -> tuple[str, ...]:
        """Return the change feed's key columns, or an empty tuple if the key must come from the catalog."""

    def expects_feed(self, system: str, table: str) -> bool:
        """Return whether the table requires a change feed, in which case a missing feed is an error."""

    def layouts(self, system: str, df: DataFrame) -> Layouts:
        """Return the file layouts of a system's ``snapshot`` or ``changes``; empty if there are no input files."""

    def linked(self, spec: TableSpec) -> DataFrame | None:
        """Return the snapshot rows whose parent matches a bound spec, or None if the source cannot push this down."""
