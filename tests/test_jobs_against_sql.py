"""Tests that every job with a reference SQL query returns exactly the same rows as that query."""

from importlib import import_module

import pytest

from tests.support import assert_matches_duckdb, connect_duckdb


def discover_jobs_with_sql():
    for module_name in (
        "loads",
        "deltas",
        "purges",
        "upkeep",
        "masking",
        "catalog",
        "ledger",
        "reports",
    ):
        jobs, queries = (
            vars(import_module(f"veilhouse.jobs.{module_name}{suffix}"))
            for suffix in ("", "_sql")
        )
        for name, sql in queries.items():
            if name.isupper() and callable(jobs.get(name.lower())):
                yield pytest.param(
                    sql, id=name.lower(), marks=pytest.mark.job(name.lower())
                )


@pytest.mark.parametrize("sql", list(discover_jobs_with_sql()))
def test_job_matches_reference_sql(data_dir, result, sql):
    assert result.num_rows > 0
    assert_matches_duckdb(result, connect_duckdb(data_dir), sql)
