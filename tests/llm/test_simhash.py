"""Tests for SimHash fingerprints and near-duplicate components, checked against brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest

from tests.llm import brute_force
from tests.llm.corpus import DOCUMENTS_SCHEMA, EDGE_CASE_DOCUMENTS, prose
from tests.support import assert_rows_equal
from veilhouse.llm import jobs
from veilhouse.llm.simhash import (
    SMALL_TILE_ROWS,
    build_block_masks,
    drop_near_duplicates,
    link_fingerprints,
    near_duplicates,
)


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


@pytest.mark.parametrize("fingerprints", [0, 10**5, 10**8, 10**12])
def test_fingerprints_at_hamming_distance_four_share_a_blocking_key(fingerprints):
    masks = build_block_masks(4, fingerprints)
    for bits in combinations(range(14), 4):
        assert any(sum(1 << bit for bit in bits) & mask == 0 for mask in masks)
    assert fingerprints / 2 ** min((mask % 2**64).bit_count() for mask in masks) < 16


def test_text_duplicates_job_matches_brute_force(spark, sample_dir, sample_texts):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in sample_texts.items()
    }
    components = brute_force.find_near_duplicate_components(fingerprints)
    assert len(set(components.values())) < len(components)
    assert_rows_equal(
        jobs.text_duplicates(spark, sample_dir),
        [
            (doc_id, f"{fingerprints[doc_id]:016x}", components[doc_id])
            for doc_id in fingerprints
        ],
    )


@pytest.mark.parametrize("block_rows", [16, None])
def test_skewed_buckets_and_chains_match_brute_force(
    table, as_on_a_cluster, block_rows
):
    rng = random.Random(1)

    def flip_random_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    center = rng.getrandbits(64)
    values = [rng.getrandbits(64)]
    for num_bits in [4, 4, 4, 5] * 20:
        values.append(flip_random_bits(values[-1], num_bits))
    values += [center] * 300 + [
        flip_random_bits(center, rng.randint(1, 7)) for _ in range(500)
    ]
    fingerprints = dict(zip(rng.sample(range(10**6), len(values)), values))
    fingerprints_df = table(
        "doc_id bigint, fingerprint bigint",
        *((doc_id, to_signed_int64(value)) for doc_id, value in fingerprints.items()),
    )
    result_df = link_fingerprints(fingerprints_df, block_rows=block_rows).select(
        "doc_id", "component_id"
    )
    assert_rows_equal(
        result_df, brute_force.find_near_duplicate_components(fingerprints).items()
    )


@pytest.mark.parametrize("block_rows", [SMALL_TILE_ROWS, 1000])
def test_large_tile_does_not_merge_distinct_components(table, block_rows):
    rng = random.Random(2)
    shared_mask = build_block_masks(4, 600)[0]
    varying_bits = [bit for bit in range(64) if not shared_mask >> bit & 1][:22]
    fingerprints = {
        doc_id: sum(rng.getrandbits(1) << bit for bit in varying_bits)
        for doc_id in range(600)
    }
    components = brute_force.find_near_duplicate_components(fingerprints)
    assert 50 < len(set(components.values())) < 400
    result_df = link_fingerprints(
        table("doc_id bigint, fingerprint bigint", *fingerprints.items()),
        block_rows=block_rows,
    )
    assert_rows_equal(result_df.select("doc_id", "component_id"), components.items())


def test_edge_case_rows(odd_documents):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    }
    components = brute_force.find_near_duplicate_components(
        {doc_id: value for doc_id, value in fingerprints.items() if doc_id is not None}
    )
    assert components[1002] == components[1001] == 1000
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), components.get(doc_id))
        for doc_id, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(near_duplicates(odd_documents), expected)


def test_deduplication_keeps_one_unchanged_document_per_component(
    odd_documents, cluttered, either_join
):
    original_text = prose(7, 3000)
    extra_df = cluttered(
        DOCUMENTS_SCHEMA,
        (2, f"{original_text} indeed", "a"),
        (1, original_text, "b"),
        (3, prose(8), "a"),
    )
    documents_df = odd_documents.union(extra_df)
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_rows_equal(
        deduplicated_df,
        {
            row
            for row in documents_df.collect()
            if row.doc_id not in (2, 1001, 1002, 2**63 - 1)
        },
    )


def test_empty_input(no_documents):
    assert drop_near_duplicates(no_documents).count() == 0
