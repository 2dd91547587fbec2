"""Tests that jobs write complete tables to the warehouse, even when they return only a subset."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests.support import assert_rows_equal, to_multiset
from veilhouse import FolderSource
from veilhouse.jobs import deltas, purges, reports
from veilhouse.jobs.purchasing import row_key_exprs
from veilhouse.sources.schemas import DOCUMENT_KEY


@pytest.mark.parametrize(
    ("job", "name", "returned", "stored"),
    [
        (
            deltas.trial_delta_load,
            "doc_headers_TRIAL",
            "true",
            "change_seq IS NOT NULL",
        ),
        (deltas.delta_catch_up, "doc_headers", "true", "true"),
        (deltas.load_merge_purge, "doc_headers", "true", "true"),
    ],
)
def test_stored_documents_match_complete_source_rows(
    spark, sample_dir, warehouse, job, name, returned, stored
):
    source = FolderSource(spark, sample_dir)
    result_df = job(spark, sample_dir, warehouse)
    columns = source.table("doc_headers").drop("terminal").columns
    versions = to_multiset(source.table("doc_headers").select(columns)) + to_multiset(
        source.table("doc_history").select(columns)
    )
    assert Counter() < to_multiset(warehouse.table(name).select(columns)) <= versions
    stored_keys_df = warehouse.table(name).filter(stored).select(*DOCUMENT_KEY)
    assert_rows_equal(stored_keys_df, result_df.filter(returned).select(*DOCUMENT_KEY))


def test_cascade_purge_deletes_exactly_the_reported_documents(
    spark, sample_dir, warehouse
):
    purged_keys = set(
        to_multiset(
            purges.cascade_purge(spark, sample_dir, warehouse).select(*DOCUMENT_KEY)
        )
    )
    headers = FolderSource(spark, sample_dir).table("doc_headers").collect()
    assert_rows_equal(
        warehouse.table("doc_headers"),
        [r for r in headers if tuple(r[k] for k in DOCUMENT_KEY) not in purged_keys],
    )


def test_sequential_purge_deletes_exactly_the_reported_rows(
    spark, sample_dir, warehouse
):
    purged_keys = set(
        to_multiset(
            purges.purge_in_sequence(spark, sample_dir, warehouse).drop("rule_no")
        )
    )
    for table_name in ("doc_headers", "doc_lines"):
        rows = (
            FolderSource(spark, sample_dir)
            .table(table_name)
            .selectExpr(*row_key_exprs(table_name), "*")
            .collect()
        )
        assert_rows_equal(
            warehouse.table(table_name),
            [row[5:] for row in rows if row[:5] not in purged_keys],
        )


def test_bot_model_is_saved_in_warehouse(spark, sample_dir, warehouse):
    reports.bot_candidates(spark, sample_dir, warehouse)
    (model_path,) = Path(warehouse.location, "models").iterdir()
    assert LogisticRegressionModel.load(str(model_path)).numFeatures > 0
