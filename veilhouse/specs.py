"""Per-table catalog configuration, as plain value objects passed to operators."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from enum import IntEnum

from veilhouse.conventions import CHANGE_TS, DML_FLAG, LOAD_TS, SEPARATOR
from veilhouse.errors import PolicyError
from veilhouse.functions.horizons import Horizons
from veilhouse.sources.schemas import RULE_FIELDS


class MaskClass(IntEnum):
    """The masking method for a column. The values match the codes in the catalog."""

    NULL = 1
    USER = 2
    USER_ORG = 3
    BOT_ONLY = 5
    HASH = 6


CLEAR_CLASSES = (0, 4)
MASKED_CLASSES = tuple(int(mask_class) for mask_class in MaskClass)


@dataclass(frozen=True)
class ColumnPolicy:
    """The catalog entry for a single column."""

    name: str | None
    mask_class: int = 0
    is_key: bool = False
    not_required: bool = False


@dataclass(frozen=True)
class TablePolicy:
    """A table's column policies, in catalog order.

    :param client: the client column, if it has a nonstandard name.
    :param period: the date column used to partition the table by month, if any.
    """

    columns: tuple[ColumnPolicy, ...] = ()
    client: str | None = None
    period: str | None = None

    @classmethod
    def of(
        cls,
        columns: Sequence[str],
        masked_columns: Mapping[str, int] | None = None,
        keys: Sequence[str] = (),
        not_required: Sequence[str] = (),
    ) -> "TablePolicy":
        """Build a policy programmatically.

        Columns not in ``masked_columns`` are left unmasked, so an unknown name there raises an error to catch typos.
        """
        mask_classes = masked_columns or {}
        if unknown_columns := sorted(set(mask_classes) - set(columns)):
            raise PolicyError(f"no such columns to mask: {', '.join(unknown_columns)}")
        return cls(
            tuple(
                ColumnPolicy(c, mask_classes.get(c, 0), c in keys, c in not_required)
                for c in columns
            )
        )

    def keys(self, available_columns: Sequence[str] | None = None) -> list[str]:
        """Return the key columns, limited to ``available_columns`` if given."""
        keys = [
            column.name
            for column in self.columns
            if column.is_key and column.name is not None
        ]
        return (
            keys
            if available_columns is None
            else [key for key in keys if key in available_columns]
        )

    def lands(self, name: str) -> bool:
        """Return whether a load retains this column, using the same rule as ``select_required``."""
        required_columns = (
            column.name
            for column in self.columns
            if column.is_key or not column.not_required
        )
        return name in (CHANGE_TS, *required_columns) or not any(
            column.not_required for column in self.columns
        )

    def published(self, available_columns: Sequence[str]) -> dict[str, int]:
        """Return the masking class of each column exposed in a view, with 0 for unmasked columns.

        Columns without a policy are never exposed, and an unknown class raises an error instead of
        defaulting to unmasked, so a catalog mistake cannot leak data.
        """
        mask_classes = {
            column.name: 0 if column.mask_class in CLEAR_CLASSES else column.mask_class
            for column in self.columns
            if column.name in available_columns
            and column.name not in (LOAD_TS, DML_FLAG)
            and not column.not_required
        }
        if unknown := {
            name: code
            for name, code in mask_classes.items()
            if code and code not in MASKED_CLASSES
        }:
            raise PolicyError(f"unknown masking classes: {unknown}")
        return mask_classes


@dataclass(frozen=True)
class TableSpec:
    """Load, purge and masking configuration for a table.

    Conditions are Spark SQL expressions over ``<table>.<column>`` and may use ``Horizons`` parameters.
    ``has_conflict`` means that use cases define conflicting conditions, so all conditions are treated as unknown.
    """

    table: str
    system: str | None = None
    source_schema: str | None = None
    source_tables: tuple[str, ...] = ()
    use_cases: tuple[str, ...] = ()
    policy: TablePolicy = TablePolicy()
    has_conflict: bool = False
    time_filter: str | None = None
    other_filter: str | None = None
    parent_table: str | None = None
    join_condition: str | None = None
    parent_filter: str | None = None
    delete_parent_filter: str | None = None
    delete_time_filter: str | None = None
    delete_filter: str | None = None

    def bound(self, horizons: Horizons) -> "TableSpec":
        """Return a copy of the spec with horizon parameters substituted in all conditions."""
        conditions = {
            field: text.split(SEPARATOR)
            for field in RULE_FIELDS
            if (text := getattr(self, field))
        }
        return replace(
            self,
            **{
                field: SEPARATOR.join(map(horizons.bind, exprs))
                for field, exprs in conditions.items()
            },
        )


@dataclass(frozen=True)
class SystemSpec:
    """The capabilities of a source system. All are disabled for an unregistered system."""

    name: str
    has_delta: bool = False
    has_timezone: bool = False
    has_filter: bool = False
    anon_tables: tuple[str, ...] = ()


class SystemSpecs(dict[str, SystemSpec]):
    """Registered systems keyed by name. Unknown names return a spec with all capabilities disabled."""

    def __missing__(self, name: str) -> SystemSpec:
        return SystemSpec(name)

    @property
    def with_delta(self) -> list[str]:
        """Names of the systems that support delta loads."""
        return [name for name, system in self.items() if system.has_delta]

    @property
    def with_timezones(self) -> list[str]:
        """Names of the systems that get a time zone view."""
        return [name for name, system in self.items() if system.has_timezone]
