"""Tests that compare approximate aggregates with exact results, and models with baselines on held-out data."""

import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import NO_BROADCAST, assert_rows_equal, connect_duckdb
from veilhouse import ControlCatalog, FolderSource
from veilhouse.analytics.quality import check_key_quality
from veilhouse.analytics.suggestions import suggest_mask_classes
from veilhouse.functions.text import is_held_out
from veilhouse.jobs import reports
from veilhouse.session import temporary_settings


@pytest.fixture(params=["larger", "awkward"])
def folder(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def approx_estimate(expected: int):
    return pytest.approx(expected, rel=0.05, abs=3)


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_active_keys(spark, folder):
    exact = connect_duckdb(folder).sql("""
        SELECT source_system, date_trunc('month', change_ts)::DATE, count(*), count(DISTINCT (client, doc_id)),
               count(DISTINCT (client, changed_by)) FILTER (changed_by IS NOT NULL)
        FROM doc_history WHERE change_ts IS NOT NULL GROUP BY ALL""")
    expected = {
        row[:2]: (row[2], approx_estimate(row[3]), approx_estimate(row[4]))
        for row in exact.fetchall()
    }
    assert {
        row[:2]: row[2:] for row in reports.approx_active_keys(spark, folder).collect()
    } == expected


def test_column_profile(spark, folder):
    lines = connect_duckdb(folder).table("doc_lines")
    expected = {}
    for name in set(lines.columns) - {"source_system"}:
        agg_exprs = f"count(*), count({name}), count(*) FILTER (trim({name}::VARCHAR, ' ') = ''), count(DISTINCT {name})"
        for system, total, non_null, blank, distinct in lines.aggregate(
            f"source_system, {agg_exprs}"
        ).fetchall():
            expected[system, name] = (
                total,
                total - non_null,
                blank,
                approx_estimate(distinct),
            )
    assert {
        row[:2]: row[2:]
        for row in reports.approx_column_profile(spark, folder).collect()
    } == expected


def test_lag_quantiles(spark, folder):
    query = "SELECT source_system, (epoch_us(arrived_ts) - epoch_us(change_ts)) / 1e6 AS lag FROM doc_history"
    lags_by_system = dict(
        list(
            connect_duckdb(folder)
            .sql(query)
            .df()
            .dropna()
            .groupby("source_system")["lag"]
        )
    )
    quantiles = reports.approx_lag_quantiles(spark, folder).collect()
    assert len(quantiles) == 4 * len(lags_by_system)
    for system, percentile, count, seconds in quantiles:
        lags = lags_by_system[system]
        assert count == len(lags)
        assert (lags < seconds).sum() <= (percentile / 100 + 0.002) * count + 1
        assert (lags <= seconds).sum() >= (percentile / 100 - 0.002) * count - 1


def test_hot_keys_match_exact_counts_at_one_percent_threshold(spark, folder):
    heavy_hitters = connect_duckdb(folder).sql("""
        SELECT name, value, count(*) FROM (
            UNPIVOT (SELECT concat_ws('/', source_system, client, doc_id) AS document, changed_by AS user,
                            vendor_no AS vendor FROM doc_history) ON *)
        GROUP BY ALL HAVING count(*) * 100 >= (SELECT count(*) FROM doc_history)""")
    assert_rows_equal(reports.approx_hot_keys(spark, folder), heavy_hitters.fetchall())


def test_key_quality_distinguishes_exact_duplicates_from_conflicts(table):
    df = table(
        "source_system string, id int, a string, b string",
        *[
            ("S", 1, "x", None),
            ("S", 1, "x", None),
            ("S", 2, "x", None),
            ("S", 2, None, "x"),
            ("S", None, "x", "x"),
        ],
        ("T", 1, "y", None),
    )
    assert_rows_equal(
        check_key_quality(df, ["id"]), [("S", 5, 3, 1, 1), ("T", 1, 1, 0, 0)]
    )


def test_bot_scores_beat_weekend_share_baseline_on_held_out_users(spark, larger_dir):
    active_users = (
        connect_duckdb(larger_dir)
        .sql(
            """
        SELECT changed_by AS user_id, count(*) AS changes, (user_id IN (FROM bot_list)) IS TRUE AS is_listed,
               sha1(user_id)[1] IN ('0', '1', '2', '3') AS held_out,
               count(*) FILTER (isodow(change_ts) > 5) / count(*) AS weekend_share
        FROM (SELECT DISTINCT * FROM doc_history WHERE changed_by IS NOT NULL) GROUP BY 1 HAVING changes >= 5"""
        )
        .df()
    )
    scored_users = (
        reports.bot_candidates(spark, larger_dir)
        .toPandas()
        .merge(active_users, how="outer")
    )
    assert len(scored_users) == len(active_users)
    assert scored_users["score"].between(0, 1).all()
    holdout = scored_users[scored_users["held_out"]]
    assert holdout["is_listed"].sum() >= 30
    model_auc, baseline_auc = (
        compute_roc_auc(holdout[name], holdout["is_listed"])
        for name in ("score", "weekend_share")
    )
    assert model_auc > baseline_auc


def test_bot_scores_are_independent_of_partitioning(spark, awkward_dir):
    expected = sorted(reports.bot_candidates(spark, awkward_dir).collect())
    with temporary_settings(
        spark, NO_BROADCAST | {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert sorted(reports.bot_candidates(spark, awkward_dir).collect()) == expected


def test_suggestions_match_or_beat_majority_vote_on_held_out_tables(spark, larger_dir):
    suggestions = reports.mask_class_suggestions(spark, larger_dir).toPandas()
    train = suggestions[~suggestions["held_out"]]
    holdout = suggestions[suggestions["held_out"]]
    majority_class = train.groupby("column_name")["given_class"].agg(
        lambda classes: classes.mode().min()
    )
    baseline_correct = (
        holdout["column_name"].map(majority_class).fillna(0) == holdout["given_class"]
    )
    assert (
        holdout["suggested_class"] == holdout["given_class"]
    ).mean() >= baseline_correct.mean()


def test_held_out_labels_do_not_leak_into_suggestions(spark, larger_dir):
    policies_df = ControlCatalog.read(FolderSource(spark, larger_dir)).policies
    train_labels_only_df = policies_df.withColumn(
        "treatment", when(~is_held_out("table_name"), col("treatment"))
    )
    assert_rows_equal(
        *(
            suggest_mask_classes(df).drop("given_class", "needs_review")
            for df in (policies_df, train_labels_only_df)
        )
    )
