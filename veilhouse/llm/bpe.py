"""Byte-pair encoding (BPE) and decoding with a vocabulary from a ``tokenizers`` JSON file.

The file's normalizer and pre-tokenizer split text into pieces. This module implements merging and decoding.
"""

import json
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from veilhouse.llm.batches import (
    apply_arrow_udf,
    concat_lists,
    list_sizes,
    to_list_array,
    sizes_to_offsets,
    runs,
    sanitize_text,
)
from veilhouse.llm.merge_tree import MergeRules
from veilhouse.llm.pieces import Splitter
from veilhouse.llm.word_cache import WordCache, pack_ids

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_FLAGS = ("single_word", "lstrip", "rstrip", "normalized")
_CHARS_PER_BATCH = 1 << 19


class BytePairCodec:
    """A BPE codec that matches ``tokenizers`` with no truncation or padding, and no special tokens added or skipped.

    A special token that appears literally in the text is encoded as that token. Null text is treated as empty
    and produces no ids. Texts and words of any length are encoded in full. The methods return column expressions,
    so they work on any DataFrame, including an empty one, and cause no shuffle.
    """

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        settings = json.loads(tokenizer_json)
        unsupported = [
            option for option in _UNSUPPORTED_OPTIONS if settings["model"].get(option)
        ]
        unsupported += [
            flag
            for flag in _UNSUPPORTED_FLAGS
            if any(token[flag] for token in settings["added_tokens"])
        ]
        unsupported += {
            settings["model"]["type"],
            (settings["decoder"] or {}).get("type"),
        } - {"BPE", "ByteLevel", None}
        if unsupported:
            raise ValueError(
                f"this tokenizer needs {', '.join(unsupported)}, which is not supported"
            )

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Load a codec from a tokenizer file. Executors do not need access to the file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def encode(self, column: str = "text") -> Column:
        """Encode each text as an array of token ids."""
        return self._of_ids(lambda _, ids: ids, column, "array<int>")

    def decode(self, ids: Column) -> Column:
        """Decode each array of ids to text. Null and unknown ids are skipped, and a null array is treated as empty."""
        broadcast = SparkSession.active().sparkContext.broadcast(
            _Vocabulary(self._definition)
        )
        return apply_arrow_udf(
            lambda id_lists: broadcast.value.decode(id_lists), ids, "string"
        )

    def round_trip(self, column: str = "text") -> Column:
        """Encode and decode in one pass, returning ``ids`` (packed little-endian int32) and the ``decoded`` text."""

        def pack_and_decode(vocabulary: _Vocabulary, ids: pa.ListArray) -> pa.Array:
            return pa.StructArray.from_arrays(
                [pack_ids(ids), vocabulary.decode(ids)], ["ids", "decoded"]
            )

        return self._of_ids(pack_and_decode, column, "ids binary, decoded string")

    def _of_ids(
        self,
        postprocess: Callable[["_Vocabulary", pa.ListArray], pa.Array],
        column: str,
        data_type: str,
    ) -> Column:
        vocabulary = _Vocabulary(self._definition)
        broadcast = SparkSession.active().sparkContext.broadcast(
            (vocabulary, WordCache(vocabulary.encode))
        )

        def encode_batch(texts: pa.Array) -> pa.Array:
            worker_vocabulary, cache = broadcast.value
            return postprocess(worker_vocabulary, cache.ids(texts))

        return apply_arrow_udf(encode_batch, sanitize_text(column), data_type)


class _Vocabulary:
    """Worker-side encoder and decoder for a tokenizer file. Its lookup tables are built lazily."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        chunks = [
            self._encode(texts[row_slice])
            for row_slice in runs(list(map(len, texts)), _CHARS_PER_BATCH)
        ]
        return pa.chunked_array(chunks, pa.list_(pa.int32())).combine_chunks()

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tables = self._tables
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = tables.spellings.take(
            pa.array(
                flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(tables.spellings))
            )
        )
        sizes = list_sizes(ids)
        if tokens.null_count:
            sizes = np.diff(
                sizes_to_offsets(tokens.is_valid().to_numpy(zero_copy_only=False))[
                    sizes_to_offsets(sizes)
                ]
            )
        tokens = to_list_array(tokens.drop_null(), sizes)
        if not tables.spells_bytes:
            return pc.binary_join(tokens, " ")
        byte_strings = pc.binary_join(tokens, b"").to_pylist()
        return pa.array(
            [data.decode(errors="replace") for data in byte_strings], pa.string()
        )

    @cached_property
    def _tables(self) -> "_Tables":
        return _Tables(json.loads(self._definition))

    def _encode(self, texts: Sequence[str]) -> pa.ListArray:
        tables = self._tables
        pieces = []
        special_id_by_piece = {}
        text_offsets = [0]
        for text in texts:
            if plain_pieces := tables.splitter.plain_pieces(text):
                pieces += plain_pieces
            else:
                for index, part in enumerate(tables.special_pattern.split(text)):
                    if index % 2:
                        # A single-symbol piece is never merged, so any character works as the token's placeholder.
                        special_id_by_piece[len(pieces)] = tables.special_ids[part]
                    pieces += ["?"] if index % 2 else tables.splitter.pieces(part)
            text_offsets.append(len(pieces))

        piece_offsets = sizes_to_offsets(list(map(len, pieces)))
        code_points = np.frombuffer("".join(pieces).encode("utf-32-le"), "<u4")
        symbols = tables.inner_ids.take(code_points, mode="clip")
        symbols[piece_offsets[1:] - 1] = tables.final_ids.take(
            code_points[piece_offsets[1:] - 1], mode="clip"
        )
        symbols[piece_offsets[list(special_id_by_piece)]] = list(
            special_id_by_piece.values()
        )
        is_known = symbols >= 0
        ids, sizes = tables.rules.apply(
            symbols[is_known], np.diff(sizes_to_offsets(is_known)[piece_offsets])
        )
        return concat_lists(
            to_list_array(ids.astype(np.int32), sizes), np.diff(text_offsets)
        )


class _Tables:
    """Lookup tables precomputed from a tokenizer file for fast encoding and decoding."""

    def __init__(self, settings: dict):
        model = settings["model"]
        self.special_ids = {
            token["content"]: token["id"] for token in settings["added_tokens"]
        }
        vocabulary = model["vocab"] | self.special_ids
        self.rules = MergeRules(
            vocabulary,
            [m.split(" ") if isinstance(m, str) else m for m in model["merges"]],
        )
        self.inner_ids = _build_char_id_lookup(model["vocab"], "")
        self.final_ids = _build_char_id_lookup(
            model["vocab"], model.get("end_of_word_suffix") or ""
        )

        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self.special_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self.splitter = Splitter(
            Tokenizer.from_str(json.dumps(settings | {"model": model | {"merges": []}}))
        )

        self.spells_bytes = settings["decoder"] is not None
        decode_token = _token_to_bytes if self.spells_bytes else str
        id_to_token = {
            token_id: decode_token(token) for token, token_id in vocabulary.items()
        }
        self.spellings = pa.array(
            [id_to_token.get(token_id) for token_id in range(max(id_to_token) + 1)]
        )


def _build_char_id_lookup(vocabulary: dict[str, int], suffix: str) -> np.ndarray:
    """Map each code point to the id of that character plus ``suffix``. Missing entries and the last entry are -1."""
    ids = {
        ord(token[0]): token_id
        for token, token_id in vocabulary.items()
        if token and token[1:] == suffix
    }
    table = np.full(max(ids, default=0) + 2, -1)
    table[list(ids)] = list(ids.values())
    return table


def _build_char_to_byte_map() -> dict[str, int]:
    """Map the characters of a byte-level vocabulary back to bytes.

    Visible Latin-1 bytes represent themselves, and the remaining bytes use code points from 256 upward.
    """
    remapped_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }


_CHAR_TO_BYTE = _build_char_to_byte_map()


def _token_to_bytes(token: str) -> bytes:
    return (
        bytes(map(_CHAR_TO_BYTE.get, token))
        if _CHAR_TO_BYTE.keys() >= set(token)
        else token.encode()
    )
