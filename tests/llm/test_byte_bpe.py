"""Test that byte-level encoding matches tiktoken and that decoding is a lossless round trip."""

import hashlib
import random
from collections import Counter
from itertools import pairwise

import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.llm.corpus import prose
from tests.support import assert_rows_equal, get_query_plan
from veilhouse.llm import byte_bpe, jobs
from veilhouse.llm.byte_bpe import ByteLevelCodec
from veilhouse.llm.byte_ranks import BYTES, SPLIT_PATTERN, read_ranks

SINGLE_BYTE_RANKS = {byte: rank for rank, byte in enumerate(BYTES)}


def build_tiktoken_encoding(ranks: dict[bytes, int]) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "expected", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return read_ranks(jobs.tokenizer_file(name=jobs.BYTE_RANKS))


@pytest.fixture(scope="module")
def codec(spark, ranks) -> ByteLevelCodec:
    return ByteLevelCodec.of(spark, ranks)


def assert_matches_tiktoken(
    codec: ByteLevelCodec, ranks: dict[bytes, int], docs_df
) -> None:
    encoded_df = docs_df.select("text", codec.encode().alias("tokens"))
    reference = build_tiktoken_encoding(ranks)
    rows = encoded_df.select(
        "*", codec.decode(col("tokens")).alias("decoded")
    ).collect()
    assert len(rows) == docs_df.count()
    for text, ids, decoded in rows:
        assert ids == reference.encode_ordinary(text or ""), repr(text[:80])
        assert decoded == (text or "").encode()


def test_edge_case_documents_match_tiktoken_with_partial_word_cache(
    codec, ranks, odd_documents
):
    assert_matches_tiktoken(
        codec.remembering(odd_documents, max_words=500), ranks, odd_documents
    )


def test_words_beyond_common_word_limit_match_tiktoken(
    codec, ranks, odd_documents, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "COMMON_WORDS", 3)
    assert_matches_tiktoken(codec.remembering(odd_documents), ranks, odd_documents)


def test_word_cache_has_low_task_serialization_overhead(spark, codec):
    def get_serialized_size(byte_codec: ByteLevelCodec) -> int:
        expr = (
            docs_df.select(byte_codec.encode().alias("ids"))
            ._jdf.queryExecution()
            .optimizedPlan()
            .expressions()
            .head()
        )
        return (
            spark._jvm.org.apache.spark.SparkEnv.get()
            .closureSerializer()
            .newInstance()
            .serialize(expr, None)
            .limit()
        )

    num_words = 120_000
    docs_df = spark.range(2 * num_words).selectExpr(
        f"format_string(' %06d', id % {num_words}) AS text"
    )
    assert (
        get_serialized_size(codec.remembering(docs_df)) - get_serialized_size(codec)
        < 60 * num_words
    )


def test_unicode_splitting_matches_tiktoken(codec, ranks, table):
    rng = random.Random(1)
    edge_cases = [
        *'  \n\t\r\x1c\x85\xa0᠎ 　﻿ab1.\x00"\\',
        "'s",
        "'ll",
        "\U00013460",
        "\U00010d40",
    ]

    def sample_fragment() -> str:
        code_point = rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x33000)])
        return rng.choice(
            [chr(code_point), rng.choice(edge_cases), rng.choice(edge_cases)]
        )

    docs_df = table(
        "text string",
        *(("".join(sample_fragment() for _ in range(40)),) for _ in range(1500)),
    )
    assert_matches_tiktoken(codec.remembering(docs_df), ranks, docs_df)


def test_parallel_merges_in_long_words_match_tiktoken(codec, ranks, table):
    rng = random.Random(2)
    alphabets = ("abcdefghijklmnop", "ha", "e", "0123", "日本語の", ".-")
    words = ["".join(rng.choices(alphabet, k=1000)) for alphabet in alphabets]
    words += [
        "".join(filter(str.isalpha, prose(1, 400))),
        "a" * 30_001,
        " " * 999 + "x",
    ]
    assert_matches_tiktoken(codec, ranks, table("text string", *zip(words)))


def test_overlapping_pairs_in_dense_vocabulary_merge_left_to_right(spark, table):
    rng = random.Random(3)
    dense_ranks = dict(SINGLE_BYTE_RANKS)
    words = [
        "".join(rng.choices(["a", "b", "aaaaaaa", "ab"], k=rng.randrange(1, 120)))
        for _ in range(200)
    ]
    for _ in range(25):
        encoding = build_tiktoken_encoding(dense_ranks)
        pair_counts = Counter(
            pair for word in words for pair in pairwise(encoding.encode_ordinary(word))
        )
        dense_ranks[
            encoding.decode_bytes(rng.choice(pair_counts.most_common(4))[0])
        ] = len(dense_ranks)
    assert_matches_tiktoken(
        ByteLevelCodec.of(spark, dense_ranks),
        dense_ranks,
        table("text string", *zip(words)),
    )


def test_rejects_invalid_merge_ranks(spark):
    with pytest.raises(ValueError, match="lacks the byte"):
        ByteLevelCodec.of(spark, {b"a": 0})
    with pytest.raises(ValueError, match="abc"):
        ByteLevelCodec.of(spark, SINGLE_BYTE_RANKS | {b"abc": 256, b"ab": 257})


def test_decode_preserves_partial_utf8_and_rejects_unknown_ids(codec, ranks, table):
    decoded_col = codec.decode(col("ids")).alias("decoded")
    ids_df = table(
        "ids array<int>", ([ranks[b"\xe6"], ranks[b"\x00"]],), ([],), (None,)
    )
    assert_rows_equal(ids_df.select(decoded_col), [(b"\xe6\x00",), (b"",), (None,)])
    with pytest.raises(PySparkException, match="unknown token id 50256"):
        table("ids array<int>", ([50256],)).select(decoded_col).collect()


def test_empty_input_returns_no_rows(codec, no_documents):
    assert (
        no_documents.select(
            codec.remembering(no_documents).encode().alias("ids")
        ).collect()
        == []
    )


def test_round_trip_job_encodes_without_shuffle_or_python_udf(
    spark, sample_dir, sample_texts, ranks
):
    actual_df = jobs.byte_level_round_trip(spark, sample_dir)
    encoding = build_tiktoken_encoding(ranks)
    expected = []
    for doc_id, text in sample_texts.items():
        ids = encoding.encode_ordinary(text)
        digests = (
            hashlib.sha256(data.encode()).hexdigest()
            for data in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows_equal(actual_df, expected)
    operators = [
        line.lstrip(" +-*(1234)").partition(" ")[0]
        for line in get_query_plan(actual_df, "formatted").splitlines()[:8]
    ]
    assert "Project" in operators and not any(
        "Exchange" in name or "Python" in name for name in operators
    )
