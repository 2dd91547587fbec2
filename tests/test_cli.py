"""CLI tests, run in-process against the shared test Spark session."""

import os
import time

import pyarrow.parquet as pq

from veilhouse import cli


def test_run_lifecycle_from_dry_run_to_completion(
    veilhouse, sample_dir, warehouse, stored_in
):
    run_args = [
        "run",
        "--data",
        sample_dir,
        *stored_in,
        "--systems",
        "S01",
        "--tables",
        "V_CUSN_doc_headers",
        "--steps",
        1,
    ]
    exit_code, output = veilhouse(*run_args, "--dry-run")
    assert (exit_code, output.splitlines()[1:]) == (
        0,
        ["1\tS01\tdoc_headers_S01\tcreate"],
    )
    assert warehouse.objects() == {}

    assert (
        veilhouse(
            *run_args, "--run-id", "night", "--row-cap", 4, "--as-of", "2025-06-30"
        )[0]
        == 0
    )
    assert warehouse.table("doc_headers_S01").count() == 4
    assert "1\tS01\tTrue" in veilhouse("status", "night", *stored_in)[1]
    exit_code, output = veilhouse("resume", "night", "--data", sample_dir, *stored_in)
    assert exit_code == cli.REJECTED
    assert "no open steps" in output


def test_skipped_table_sets_exit_code(veilhouse, sample_dir, stored_in):
    exit_code, output = veilhouse(
        "run", "--data", sample_dir, *stored_in, "--systems", "S05", "--steps", 1
    )
    assert exit_code == cli.SKIPPED
    assert "doc_headers of system S05: conflict" in output


def test_rejects_invalid_scope(veilhouse, sample_dir, stored_in):
    assert (
        veilhouse("run", "--data", sample_dir, *stored_in, "--tables", "t")[0]
        == cli.REJECTED
    )


def test_lists_jobs_and_writes_job_output(
    spark, veilhouse, sample_dir, warehouse, stored_in, tmp_path
):
    assert "redacted_headers" in veilhouse("jobs")[1]
    assert (
        veilhouse(
            "job",
            "redacted_headers",
            "--data",
            sample_dir,
            *stored_in,
            "--output",
            tmp_path / "out",
        )[0]
        == 0
    )
    assert (
        spark.read.parquet(str(tmp_path / "out")).count()
        == warehouse.table("doc_headers_PERF").count()
        > 0
    )


def test_stream_resumes_and_ingests_files_regardless_of_age(
    veilhouse, sample_dir, warehouse, stored_in, tmp_path
):
    run_log = pq.read_table(f"{sample_dir}/run_log.parquet")
    for name, batch, mtime in (
        ("first", run_log[:50], time.time()),
        ("late", run_log[50:], 0),
    ):
        pq.write_table(batch, tmp_path / name)
        os.utime(tmp_path / name, (mtime, mtime))
        assert (
            veilhouse(
                "stream",
                "run_progress",
                "--data",
                sample_dir,
                *stored_in,
                "--inbox",
                tmp_path,
            )[0]
            == 0
        )
    request_count = sum(
        run.requests for run in warehouse.table("run_progress").collect()
    )
    assert request_count == run_log["entry"].to_pylist().count("request")


def test_jobs_use_separate_database_from_runs(spark, veilhouse, sample_dir, tmp_path):
    assert (
        veilhouse(
            "job", "redacted_headers", "--data", sample_dir, "--warehouse", tmp_path
        )[0]
        == 0
    )
    assert spark.catalog.tableExists("veilhouse_jobs.doc_headers_PERF")
    assert not spark.catalog.databaseExists("veilhouse")
