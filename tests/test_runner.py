"""Tests for end-to-end runs: scopes, modes, sharing and resuming after a failure."""

from dataclasses import replace
from datetime import datetime

import pytest

from tests.support import assert_rows_equal
from veilhouse import FolderSource, Mode, RunRequest, Scope, Step
from veilhouse.errors import ScopeError
from veilhouse.jobs import ledger

LOADED_AT = datetime(2025, 6, 30)
S01 = Scope(systems=("S01",))


class FailingSource(FolderSource):
    """A source that raises ConnectionError when reading a snapshot from S02."""

    def snapshot(self, system, table):
        if system == "S02":
            raise ConnectionError(system)
        return super().snapshot(system, table)


@pytest.mark.parametrize(
    "given", [(), (None, (), ("t",)), ("UC", (), ("t",)), ("UC", ("S01",), ("t",))]
)
def test_rejects_invalid_scopes(given):
    with pytest.raises(ScopeError):
        Scope(*given)


def test_scope_determines_allowed_steps_and_modes():
    assert RunRequest(Scope("UC"), tuple(Step)).effective_steps == [1, 2, 3, 6, 7, 8]
    assert RunRequest(S01, (8, 4, 1), Mode.RECREATE).effective_steps == [1, 4]
    with pytest.raises(ScopeError, match="none of the steps"):
        RunRequest(Scope("UC"), (Step.PURGE,))
    with pytest.raises(ScopeError, match="whole systems"):
        RunRequest(Scope("UC"), mode={Step.REDACT: Mode.RECREATE})


def test_record_runs_is_idempotent(spark, sample_dir, warehouse):
    first_result = ledger.record_runs(spark, sample_dir, warehouse).collect()
    run_count = warehouse.table("runs").count()
    assert_rows_equal(ledger.record_runs(spark, sample_dir, warehouse), first_result)
    assert warehouse.table("runs").count() == run_count
