"""Tests for binary token files: varbyte encoding, shard format, and corpus round trips."""

import shutil
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import EDGE_CASE_DOCUMENTS
from tests.support import assert_rows_equal
from veilhouse.llm import jobs, token_shard, varbyte
from veilhouse.llm.__main__ import main
from veilhouse.llm.token_files import read_token_files, write_token_files
from veilhouse.llm.token_shard import TokenShard, serialize_shard


def expected_token_layout(texts, tokenizer, end_id):
    """Return the expected (document ID, start offset, token IDs) for each document."""
    texts = sorted(texts, key=lambda row: (row[0] is not None, row[0]))
    token_ids = [
        [*tokenizer.encode(row[1] or "", add_special_tokens=False).ids, end_id]
        for row in texts
    ]
    return list(
        zip(
            (row[0] for row in texts),
            accumulate(map(len, token_ids), initial=0),
            token_ids,
        )
    )


def test_varbyte_group_layout():
    control, data = varbyte.encode(np.array([0x01, 0x0302, 0x060504, 0x0A090807, 0x0B]))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [*range(1, 12), 0, 0, 0]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 2**32 - 1)
        | st.sampled_from([255, 256, 65535, 65536, 2**24 - 1, 2**24])
    )
)
def test_varbyte_round_trip(values):
    assert (
        varbyte.decode(*varbyte.encode(np.array(values, np.uint32)))[
            : len(values)
        ].tolist()
        == values
    )


def test_shard_supports_random_access_by_document(monkeypatch):
    monkeypatch.setattr(token_shard, "TOKENS_AT_ONCE", 64)
    rng = np.random.default_rng(0)
    documents = [rng.integers(70_000, size=size) for size in (1, 63, 64, 2, 0, 300, 5)]
    sizes = np.array(list(map(len, documents)))
    doc_ids = pa.array([None, *range(6)])
    shard = TokenShard(
        b"".join(
            serialize_shard(
                doc_ids, sizes, np.concatenate(documents), rng.permutation(70_000)
            )
        )
    )
    assert shard.doc_ids == doc_ids
    assert [shard.ids(index, index + 1).to_pylist() for index in range(7)] == [
        [ids.tolist()] for ids in documents
    ]
    with pytest.raises(ValueError):
        TokenShard(b"something else" * 9)


def test_token_export_job_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, tokenizer, tmp_path
):
    documents = expected_token_layout(sample_texts.items(), tokenizer, end_id=1)
    expected = [
        (doc_id, start, len(ids), crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in documents
    ]
    main(["token_export", "--data", sample_dir, "--output", str(tmp_path)])
    assert_rows_equal(spark.read.parquet(str(tmp_path / "result")), expected)
    stored_bytes = sum(file.stat().st_size for file in tmp_path.glob("tokens/shards/*"))
    assert stored_bytes < 1.7 * sum(row[2] for row in expected)


def test_sharded_edge_cases_round_trip_ignoring_orphan_files(
    spark, odd_documents, tokenizer, tmp_path, as_on_a_cluster
):
    output_dir = tmp_path / "token files"
    write_token_files(
        odd_documents,
        str(output_dir),
        jobs.tokenizer_file(),
        end_id=70_000,
        shard_tokens=50,
    )
    shards = list(output_dir.glob("shards/*"))
    shutil.copy(shards[0], output_dir / "shards" / "000000-0000-stray.tokens")
    assert len(shards) > 8
    assert_rows_equal(
        read_token_files(spark, str(output_dir)),
        expected_token_layout(EDGE_CASE_DOCUMENTS, tokenizer, 70_000),
    )


def test_empty_corpus_round_trips_and_overwrite_is_rejected(
    spark, no_documents, tmp_path
):
    write_token_files(no_documents, str(tmp_path), jobs.tokenizer_file(), end_id=1)
    assert read_token_files(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_token_files(no_documents, str(tmp_path), jobs.tokenizer_file(), end_id=1)
