"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.awkward import write_edge_case_tables
from tests.support import NO_BROADCAST
from veilhouse import Warehouse, build_session, cli
from veilhouse.session import temporary_settings
from veilhouse.sources.scratch import create_local_dataframe

# Test runtime is dominated by planning many small queries, which these options speed up.
JVM_OPTIONS = "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseTransparentHugePages -XX:+UseParallelGC -Xms4g"


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "veilhouse-tests",
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, sample_dir) -> str:
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(output_dir, schemas_from=Path(sample_dir))
    return str(output_dir)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def data_dir(request, spark) -> Iterator[str]:
    """Yield the sample directory, or the edge-case directory with broadcast joins disabled and a non-UTC time zone."""
    edge_case_settings = {**NO_BROADCAST, "spark.sql.session.timeZone": "Europe/Berlin"}
    with temporary_settings(
        spark, edge_case_settings if request.param == "awkward" else {}
    ):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="module")
def job_results(request, spark, data_dir) -> dict[str, Future[pa.Table]]:
    """Run the jobs named by ``job`` markers on the module's selected tests. The jobs are small, so they run concurrently."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    job_names = dict.fromkeys(
        mark.args[0] for item in module_tests for mark in item.iter_markers("job")
    )
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(),
                cli.discover_batch_jobs()[name],
            )
            for name in job_names
        }


@pytest.fixture
def result(request, job_results) -> pa.Table:
    """Return the output of the job named by the test's ``job`` marker."""
    return job_results[request.node.get_closest_marker("job").args[0]].result()


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark) -> Iterator[None]:
    """Run a test twice: once with broadcast joins enabled and once with shuffle joins."""
    with temporary_settings(spark, NO_BROADCAST if request.param == "shuffled" else {}):
        yield


@pytest.fixture(scope="session")
def table(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def warehouse(spark) -> Warehouse:
    return Warehouse.scratch(spark)


@pytest.fixture
def veilhouse(spark, capsys, monkeypatch) -> Callable[..., tuple[int, str]]:
    """Provide a CLI runner that uses the test Spark session and returns the exit code and captured output."""
    monkeypatch.setattr(cli, "build_session", lambda settings: spark)
    return lambda *args: (cli.main(list(map(str, args))), "".join(capsys.readouterr()))


@pytest.fixture
def stored_in(warehouse) -> list[str]:
    """Return the CLI arguments that point a command at the test warehouse."""
    return ["--warehouse", warehouse.location, "--database", warehouse.database]
