"""Convert a byte-level tokenizer's vocabulary and split pattern for use in Spark."""

import base64
import re
from collections.abc import Iterable, Iterator, Mapping
from functools import cache, reduce
from itertools import pairwise
from operator import or_
from pathlib import Path

import numpy as np
import tiktoken

# GPT-2's published split pattern: matches contractions and runs of letters, numbers, other characters or whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BYTES = tuple(bytes([value]) for value in range(256))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read the token-to-rank mapping from a ``.tiktoken`` file. A token's rank is also its id."""
    lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def derive_merges(ranks: Mapping[bytes, int]) -> Iterator[tuple[int, int, int]]:
    """Yield the BPE merge that produces each multi-byte token, as ``(left id, right id, merged id)``.

    Raises ``ValueError`` for ranks that BPE training could not produce: every byte must be a token, and every
    other token must merge two earlier ones. This guarantees that merges apply in rank order, so distant parts
    of a long word can be merged in parallel.
    """
    if missing := [byte for byte in BYTES if byte not in ranks]:
        raise ValueError(f"the vocabulary lacks the byte {missing[0]!r}")
    for token, rank in ranks.items():
        parts = [BYTES[value] for value in token]
        while len(parts) > 2:
            min_rank, idx = min(
                (ranks.get(left + right, rank), idx)
                for idx, (left, right) in enumerate(pairwise(parts))
            )
            if min_rank >= rank:
                raise ValueError(f"no merges of lower rank lead to the token {token!r}")
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        if len(parts) == 2:
            yield ranks[parts[0]], ranks[parts[1]], rank


def compute_pair_offsets(pairs: Iterable[tuple[int, int]]) -> dict[int, int]:
    """Assign each left id a distinct offset so that ``offsets[left] + right`` is a perfect hash of the pairs."""
    rights_by_left: dict[int, list[int]] = {}
    for left, right in pairs:
        rights_by_left.setdefault(left, []).append(right)
    offsets, used_offsets_mask, used_slots_mask = {}, 0, 0
    for left in sorted(rights_by_left, key=lambda left: -len(rights_by_left[left])):
        collision_mask = reduce(
            or_,
            (used_slots_mask >> right for right in rights_by_left[left]),
            used_offsets_mask,
        )
        lowest_free_bit = ~collision_mask & (collision_mask + 1)
        offsets[left] = lowest_free_bit.bit_length() - 1
        used_offsets_mask |= lowest_free_bit
        used_slots_mask = reduce(
            or_,
            (lowest_free_bit << right for right in rights_by_left[left]),
            used_slots_mask,
        )
    return offsets


def to_java_pattern(pattern: str) -> str:
    """Translate a split pattern to Java regex, where whitespace is ASCII-only and the Unicode tables may be older.

    Java tries every alternative at each word, so the shared apostrophe is factored out of the leading contractions.
    A single-category run is first matched with Java's faster built-in class, and falls back to the extended class
    only if it ends at a newer character.
    """

    def extend_category(category: str) -> str:
        return rf"[{category}[\p{{Cn}}&&[{_get_unicode_ranges(category)}]]]"

    def translate_escape(match: re.Match) -> str:
        if run_category := match[1]:
            return rf" ?{run_category}+(?![{run_category}\p{{Cn}}])| ?{extend_category(run_category)}+"
        if match[0].startswith(r"\p"):
            return extend_category(match[0])
        return {r"\s": r"\p{IsWhite_Space}", r"\S": r"\P{IsWhite_Space}"}.get(
            match[0], match[0]
        )

    def factor_contractions(match: re.Match) -> str:
        suffixes = match[0].replace("'", "").rstrip("|")
        return f"'(?:{suffixes})|"

    escape_pattern = r"(?<=\|) \?(\\p\{\w+\})\+(?=\|)|\\p\{\w+\}|\\."
    return re.sub(
        escape_pattern,
        translate_escape,
        re.sub(r"^(?:'[a-z]+\|)+", factor_contractions, pattern),
    )


@cache
def _get_unicode_ranges(category: str) -> str:
    """Return a category's code point ranges in tiktoken's Unicode version. Relies on tiktoken dropping unmatched text."""
    ranks = {byte: rank for rank, byte in enumerate(BYTES)}
    encoding = tiktoken.Encoding(
        category, pat_str=category, mergeable_ranks=ranks, special_tokens={}
    )
    all_chars = (
        np.r_[0:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    code_points = np.frombuffer(
        encoding.decode(encoding.encode_ordinary(all_chars)).encode("utf-32-le"), "<u4"
    )
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return "".join(rf"\x{{{run[0]:x}}}-\x{{{run[-1]:x}}}" for run in runs)
