"""Test byte-pair encoding and decoding against the tokenizers library and a naive reference implementation."""

import json
import os
from hashlib import sha256
from itertools import pairwise, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose
from tests.support import assert_rows_equal
from veilhouse.llm import jobs
from veilhouse.llm.bpe import BytePairCodec
from veilhouse.llm.merge_tree import MIN_LOCKSTEP, MergeRules
from veilhouse.llm.pieces import Splitter
from veilhouse.llm.word_cache import WordCache

MERGES = [
    ("b", "b"),
    ("a", "a"),
    ("aa", "a"),
    ("a", "b"),
    ("c", "ab"),
    ("ab", "ab"),
    ("bb", "c"),
    ("aa", "aa"),
]
VOCABULARY = {
    token: token_id for token_id, token in enumerate([*"abc", *map("".join, MERGES)])
}


def encode_naive(piece: str) -> list[int]:
    tokens = list(piece)
    while candidates := [
        (MERGES.index(pair), index)
        for index, pair in enumerate(pairwise(tokens))
        if pair in MERGES
    ]:
        _, index = min(candidates)
        tokens[index : index + 2] = [tokens[index] + tokens[index + 1]]
    return [VOCABULARY[token] for token in tokens]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("abc", max_size=70), max_size=8),
    st.sampled_from([1, MIN_LOCKSTEP]),
)
def test_merge_tree_merges_leftmost_lowest_rank_pair_first(pieces, num_copies):
    pieces *= num_copies
    symbols = np.array([VOCABULARY[c] for c in "".join(pieces)], int)
    sizes = np.array(list(map(len, pieces)), int)
    ids, token_counts = MergeRules(VOCABULARY, MERGES).apply(symbols, sizes)
    assert ids.tolist() == [
        token_id for piece in pieces for token_id in encode_naive(piece)
    ]
    assert token_counts.tolist() == [len(encode_naive(piece)) for piece in pieces]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_codec_matches_tokenizers_on_edge_case_texts(odd_documents, name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    codec = BytePairCodec.from_file(path)
    reference = Tokenizer.from_file(path)
    actual_df = odd_documents.select("doc_id", codec.encode().alias("ids")).withColumn(
        "text", codec.decode(col("ids"))
    )
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text, _ in EDGE_CASE_DOCUMENTS
    ]
    assert_rows_equal(
        actual_df,
        [
            (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
            for doc_id, ids in expected
        ],
    )


def test_round_trip_job_matches_tokenizers(
    spark, sample_dir, sample_texts, tokenizer, as_on_a_cluster
):
    def summarize_round_trip(text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    assert_rows_equal(
        jobs.byte_pair_round_trip(spark, sample_dir),
        [(key, *summarize_round_trip(t)) for key, t in sample_texts.items()],
    )


def test_plain_word_fast_path_matches_full_split(tokenizer):
    splitter = Splitter(tokenizer)
    characters = list(map(chr, range(256)))
    words = map("".join, product("É", characters, characters))
    fast_splits = {
        word: pieces for word in words if (pieces := splitter.plain_pieces(word))
    }
    assert len(fast_splits) > 10_000 and all(
        pieces == splitter.pieces(word) for word, pieces in fast_splits.items()
    )
    assert Splitter(Tokenizer(tokenizer.model)).plain_pieces("word.") is None


def test_decode_skips_invalid_token_ids(table):
    codec = BytePairCodec.from_file(jobs.tokenizer_file())
    id_lists = [None, [], [0, None, -1, 10**6, 1]]
    assert_rows_equal(
        table("ids array<int>", *zip(id_lists)).select(codec.decode(col("ids"))),
        zip(["", "", '! "']),
    )


def test_empty_input_returns_no_rows(no_documents):
    assert jobs.tokenize_documents(no_documents).collect() == []


def test_rejects_options_that_change_token_ids():
    tokenizer_config = json.loads(
        Path(jobs.tokenizer_file()).read_text(encoding="utf-8")
    )
    tokenizer_config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        BytePairCodec(json.dumps(tokenizer_config))


@pytest.mark.parametrize("capacity", [1, 1 << 20])
def test_cache_capacity_does_not_affect_token_ids(tokenizer, capacity):
    cache_misses = []

    def encode(strings):
        cache_misses.extend(strings)
        return pa.array(
            [tokenizer.encode(string).ids for string in strings], pa.list_(pa.int32())
        )

    cache = WordCache(encode, capacity)
    for texts in ([prose(1, 5000), ""], [prose(2, 5000)], [prose(1, 5000)]):
        cache_misses.clear()
        assert cache.ids(pa.array(texts)).to_pylist() == [
            tokenizer.encode(text).ids for text in texts
        ]
    assert bool(cache_misses) == (capacity == 1)
