"""Tests for weighted source mixing."""

import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql.functions import col

from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS
from tests.support import assert_rows_equal, get_query_plan
from veilhouse.llm import jobs, mixing
from veilhouse.llm.mixing import Mix, weights_by_name


def assert_meets_targets(rows: list, weights: dict, budget: float = 1.0) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in brute_force.allocate_targets(
        sizes, weights, budget * sum(sizes.values())
    ).items():
        source_rows = rows_by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            3, 1 + min(row.copies for row in source_rows)
        )


def test_source_mix_job_meets_targets(spark, sample_dir, sample_texts):
    rows = jobs.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(brute_force.split_words(text))
        for doc_id, text in sample_texts.items()
    }
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_meets_targets(
        rows,
        {
            source: i % 3 + 1
            for i, source in enumerate(sorted({row.source for row in rows}))
        },
    )


def test_mix_is_monotonic_in_budget_and_independent_of_bucketing_and_partitioning(
    table, monkeypatch, as_on_a_cluster
):
    rng = random.Random(0)
    weights = {"hot": 1, "small": 5, "medium": 4, None: 2, "unwanted": 0, "empty": 3}
    sources = (
        ["hot"] * 3000
        + ["small"] * 20
        + ["medium"] * 500
        + [None] * 900
        + ["unwanted"] * 50
    )
    rows = [
        (doc_id, source, rng.randrange(200)) for doc_id, source in enumerate(sources)
    ] + [(-1, "empty", None)]
    documents_df = table("doc_id bigint, source string, tokens int", *rows)
    budgets = (0, 0.1, 1, 9)
    mix = Mix.plan(documents_df, weights_by_name(weights), budgets, size=col("tokens"))
    copy_counts = Counter()
    for budget in budgets:
        allocations = mix.allotment(budget).collect()
        assert_meets_targets(allocations, weights, budget)
        assert copy_counts <= (
            copy_counts := Counter({row.doc_id: row.copies for row in allocations})
        )

    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    repartitioned_mix = Mix.plan(
        documents_df.repartition(5), weights_by_name(weights), size=col("tokens")
    )
    assert_rows_equal(repartitioned_mix.allotment(), mix.allotment())


def test_edge_case_rows_are_sampled_unchanged_without_shuffle(odd_documents):
    mix = jobs.plan_mix(odd_documents)
    allocations = mix.allotment().collect()
    expected_sizes = [
        (doc_id, source, len(brute_force.split_words(text)))
        for doc_id, text, source in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal([row[:3] for row in allocations], expected_sizes)
    copy_counts = {row.doc_id: row.copies for row in allocations}
    sampled_df = mix.take(odd_documents)
    assert (
        sampled_df.dtypes == odd_documents.dtypes
        and "partitioning" not in get_query_plan(sampled_df)
    )
    assert_rows_equal(
        sampled_df,
        [
            row
            for row in odd_documents.collect()
            for _ in range(copy_counts[row.doc_id])
        ],
    )


def test_source_with_null_ids_meets_target(table):
    rows = [
        (i, f"text {i}", "named") if i % 3 else (None, f"text {i}", "nameless")
        for i in range(300)
    ]
    documents_df = table(DOCUMENTS_SCHEMA, *rows)
    weights = {"named": 1, "nameless": 1}
    mix = Mix.plan(documents_df, weights_by_name(weights))
    assert_meets_targets(mix.allotment().collect(), weights)
    assert_rows_equal(
        mix.take(documents_df).groupBy("source").count(),
        [("named", 150), ("nameless", 150)],
    )


def test_empty_input(no_documents):
    assert jobs.plan_mix(no_documents).take(no_documents).count() == 0


def test_selection_matches_full_sort_by_hash(spark, sample_dir):
    mix = jobs.plan_mix(jobs.read_table(spark, sample_dir, "documents"))
    rows_by_source = defaultdict(list)
    hashes = dict(mix.sizes.select("doc_id", "draw").collect())
    for row in sorted(mix.allotment().collect(), key=lambda row: hashes[row.doc_id]):
        rows_by_source[row.source].append(row)
    for source_rows in rows_by_source.values():
        epochs, remainder = divmod(source_rows[0].target, source_rows[0].source_size)
        errors = [
            abs(prefix_sum - remainder)
            for prefix_sum in accumulate((row.size for row in source_rows), initial=0)
        ]
        cutoff = errors.index(min(errors))
        expected = [
            row.size * (epochs + (rank < cutoff))
            for rank, row in enumerate(source_rows)
        ]
        assert [row.size * row.copies for row in source_rows] == expected
