"""Tests for materializing and releasing intermediate results."""

from pathlib import Path
from urllib.parse import urlparse

from veilhouse.sources.scratch import (
    release_materialized,
    discarding,
    materialize,
    materialize_with_count,
)


def test_release_deletes_files_and_keeps_downstream_materialized_results(spark):
    df = spark.range(10)
    upstream_df, _ = materialize_with_count(df, df.id > 4)
    downstream_df = materialize(upstream_df.filter("id > 4"))
    release_materialized(upstream_df, upstream_df)
    assert not Path(urlparse(upstream_df.inputFiles()[0]).path).parent.exists()
    assert downstream_df.count() == 5


def test_release_ignores_source_tables_and_derived_dataframes(spark, tmp_path):
    spark.range(10).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    materialized_df = materialize(source_df)
    release_materialized(source_df, materialized_df.filter("id > 4"))
    assert (source_df.count(), materialized_df.count()) == (10, 10)


def test_context_manager_releases_only_results_materialized_inside_it(spark):
    outer_df = materialize(spark.range(10))
    with discarding():
        inner_df = materialize(outer_df.filter("id > 4"))
    assert not Path(urlparse(inner_df.inputFiles()[0]).path).parent.exists()
    assert outer_df.count() == materialize(outer_df).count() == 10
