"""Shared fixtures for the corpus tests."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_DOCUMENTS,
)
from tests.support import NO_BROADCAST
from veilhouse.llm import jobs
from veilhouse.session import temporary_settings


@pytest.fixture(scope="session")
def cluttered(table) -> Callable[..., DataFrame]:
    """Like ``table``, but add columns whose names collide with the operators' internal columns."""
    return lambda schema, *rows: table(schema, *rows).select(
        "*", *(lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def odd_documents(cluttered) -> DataFrame:
    return cluttered(DOCUMENTS_SCHEMA, *EDGE_CASE_DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(table) -> DataFrame:
    return table(DOCUMENTS_SCHEMA)


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        jobs.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(jobs.tokenizer_file())


@pytest.fixture
def as_on_a_cluster(spark) -> Iterator[None]:
    """Simulate a cluster: disable broadcast joins and partition coalescing, and split groups across Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
    }
    with temporary_settings(spark, NO_BROADCAST | settings):
        yield
