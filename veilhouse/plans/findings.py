"""Catalog errors and source data problems found during a run. Each affects one table and never fails the whole run."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from enum import StrEnum

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame

from veilhouse.errors import PolicyError, RuleError
from veilhouse.operators.links import Link
from veilhouse.sources.footers import SchemaDrift
from veilhouse.specs import TableSpec

log = logging.getLogger("veilhouse")

# SQLSTATE class for data exceptions, such as a failed cast, division by zero or an invalid pattern.
DATA_EXCEPTION_SQLSTATE = "22"


class FindingStatus(StrEnum):
    """The type of problem that a finding reports."""

    CONFLICT = "conflict"
    INVALID = "invalid"
    REJECTED = "rejected"
    NO_KEY = "no_key"
    MISSING_TABLE = "missing_table"
    MISSING_FEED = "missing_feed"
    UNREADABLE_FILE = "unreadable_file"
    MISSING_COLUMN = "missing_column"
    CHANGED_TYPE = "changed_type"
    FUTURE_MARK = "future_mark"
    MISSING_VIEW = "missing_view"
    SKIPPED_SCRIPT = "skipped_script"
    INCOMPLETE = "incomplete"
    SLOW_JOIN = "slow_join"


# Errors that can be fixed at the source. They leave changes unmerged, so the system's delta load stays open.
FEED_ERROR_STATUSES = (
    FindingStatus.MISSING_FEED,
    FindingStatus.UNREADABLE_FILE,
    FindingStatus.MISSING_COLUMN,
    FindingStatus.CHANGED_TYPE,
)


@dataclass(frozen=True)
class Finding:
    """The reason a table or view was skipped or needs review. Source file errors also set ``file`` and ``column``."""

    system: str | None
    subject: str
    status: FindingStatus
    detail: str
    file: str | None = None
    column: str | None = None

    @property
    def is_skip(self) -> bool:
        """Whether work requested by the catalog was skipped."""
        return self.status not in (
            FindingStatus.INCOMPLETE,
            FindingStatus.SLOW_JOIN,
            FindingStatus.FUTURE_MARK,
        )

    def __str__(self) -> str:
        return f"{self.subject} of system {self.system}: {self.status} ({self.detail})"


class Findings(list[Finding]):
    """The findings collected during one run."""

    def add(
        self,
        system: str | None,
        subject: str,
        status: FindingStatus,
        detail: str,
        **location: str | None,
    ) -> None:
        """Record a finding and log it as an error if work was skipped, otherwise as a warning."""
        finding = Finding(system, subject, status, detail, **location)
        log.log(logging.ERROR if finding.is_skip else logging.WARNING, "%s", finding)
        self.append(finding)

    def conflicts(self, spec: TableSpec) -> bool:
        """Return whether use cases define conflicting rules for the table, and record a finding if so."""
        if spec.has_conflict:
            self.add(
                spec.system,
                spec.table,
                FindingStatus.CONFLICT,
                "its requests differ in their rules",
            )
        return spec.has_conflict

    def has_drifted(self, spec: TableSpec, drifts: Sequence[SchemaDrift]) -> bool:
        """Record a finding for each schema drift in a table's source files, and return whether there were any."""
        for drift in drifts:
            column_status = (
                FindingStatus.CHANGED_TYPE
                if drift.found
                else FindingStatus.MISSING_COLUMN
            )
            status = column_status if drift.column else FindingStatus.UNREADABLE_FILE
            self.add(
                spec.system,
                spec.table,
                status,
                str(drift),
                file=drift.file,
                column=drift.column,
            )
        return bool(drifts)

    def check_link(
        self, spec: TableSpec, df: DataFrame, parent_df: DataFrame | None
    ) -> None:
        """Warn if the spec's join condition compares each row with every parent row in its system."""
        link = Link(spec.table, spec.parent_table, spec.join_condition)
        if (
            parent_df is not None
            and spec.join_condition
            and not link.is_keyed(df, parent_df)
        ):
            self.add(
                spec.system,
                spec.table,
                FindingStatus.SLOW_JOIN,
                "its join condition has no key, range or text",
            )

    @contextmanager
    def watching_policy(self, spec: TableSpec) -> Iterator[None]:
        """Record a finding instead of raising if the policy of ``spec`` cannot be applied safely."""
        try:
            yield
        except PolicyError as error:
            self.add(spec.system, spec.table, FindingStatus.REJECTED, str(error))

    @contextmanager
    def watching_rules(self, spec: TableSpec) -> Iterator[None]:
        """Record a finding instead of raising if a rule of ``spec`` cannot be evaluated.

        Storage and cluster failures are not caused by the rule, so they propagate. Spark also reports
        metastore failures as analysis errors, so tables should be swapped after this block.
        """
        try:
            yield
        except RuleError as error:
            self.add(spec.system, spec.table, FindingStatus.INVALID, str(error))
        except PySparkException as error:
            if not (
                isinstance(error, AnalysisException)
                or (error.getSqlState() or "").startswith(DATA_EXCEPTION_SQLSTATE)
            ):
                raise
            self.add(
                spec.system,
                spec.table,
                FindingStatus.INVALID,
                str(error).strip().partition("\n")[0],
            )
