"""Synthetic texts and vectors for the corpus tests."""

import random

import numpy as np

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"
EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<float>"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "id",
        "key",
        "size",
        "score",
        "label",
        "fold",
        "features",
        "probability",
        "prediction",
        "document",
        "copies",
    ),
    *(
        "origin",
        "draw",
        "plan",
        "bucket",
        "root",
        "fingerprint",
        "digest",
        "spans",
        "cuts",
        "ids",
        "_salt",
        "a.b",
    ),
)

_SYLLABLES = ("ba", "ke", "li", "mo", "nu", "ra", "se", "ti", "vo", "zu", "ñe", "öl")


def prose(seed: int, words: int = 120) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )
    return " ".join(
        word + rng.choices(["", " the", " and", ",", "."], [8, 1, 1, 1, 1])[0]
        for word in random_words
    )


EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "it's 1984 'n' WE'LL see: a-b_c ... (x)",
    "ÉCOLE école İstanbul ΟΔΟΣ ẞ ǅ J̌",
    "no break em\u0085next line\x1cfile\x00nul﻿mark",
    "日本語のテキスト 😀👍🏽 𝒳 ½ ٣",
    "a <|endoftext|>b<|startoftext|> <|ENDOFTEXT|>",
    "ha" * 3000,
    prose(9001, 40_000),
)

# Covers edge-case texts, a null source, duplicate texts, a duplicate row, min/max bigint IDs and a null ID.
EDGE_CASE_DOCUMENTS = (
    *(
        (1000 + index, text, None if index % 3 else "odd")
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ),
    (-(2**63), prose(9002), "odd"),
    (2**63 - 1, prose(9002), "odd"),
    (1100, prose(9003), "odd"),
    (1100, prose(9003), "odd"),
    (None, prose(9004), "odd"),
)


def random_vector_with_cosine(
    vector: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """Return a random unit vector with the given cosine similarity to ``vector``."""
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )
