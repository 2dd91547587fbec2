"""Dense feature extraction and lexicon learning for the toxicity classifier.

Features are computed once per distinct word in a batch, then aggregated per text.
"""

import string
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, when

from veilhouse.llm.batches import (
    SLICE_BYTES,
    Batches,
    estimate_byte_sizes,
    list_sizes,
    to_list_array,
    map_batches,
    runs,
)

# Common English insults, matched even if they appear in no labelled document.
SEED_WORDS = (
    "asshole",
    "bastard",
    "bitch",
    "dumbass",
    "idiot",
    "imbecile",
    "jerk",
    "moron",
    "scumbag",
    "stupid",
)

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = (
    *("you", "your", "you're", "yours", "yourself"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "vous", "votre"),
    *("tú", "usted", "ustedes", "vosotros"),
)

# Leetspeak substitutions used to evade filters.
LOOKALIKES = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

# Prefix lengths of the stems stored alongside whole words, so that unseen inflections also match.
STEM_LENGTHS = (3, 4, 5, 7)

# A stem is dropped if a single longer stem accounts for at least this fraction of its toxic count.
MAX_STEM_SHARE = 2 / 3

# Cap on a term's count per document. Each distinct word that matches the term counts once.
MAX_VOTES = 3

# Pseudocount added to the clean class: weight = toxic / (toxic + clean + SMOOTHING).
SMOOTHING = 3

# Weight thresholds. Lexicon hits at or above each one are counted separately.
TIERS = (0.4, 0.55, 0.7, 0.85)

# A hit counts as directed at the reader if a second-person pronoun is within this many words.
NEARBY_WORDS = 5

FEATURES = (
    *(
        f"{lexicon}_{metric}"
        for lexicon in ("seed", *(f"tier_{t}" for t in TIERS))
        for metric in ("hits", "density")
    ),
    "heaviest_hit",
    "weighted_hits",
    "second_person_density",
    "second_person_proximity",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

_STRIP_CHARS = string.punctuation.replace("$", "").replace("@", "") + "¡¿«»“”„‘’…"
_OBFUSCATION_PATTERN = r"\pL[0-9@$!*#]+\pL|^[@$]\pL|^(\pL[.*_-]){2,}\pL"


@dataclass(frozen=True)
class Lexicon:
    """Learned ``terms`` with ``weights`` in [0, 1], plus fixed ``seed_words``. A trailing space marks a stem."""

    terms: Sequence[str] = ()
    weights: Sequence[float] = ()
    seed_words: Sequence[str] = SEED_WORDS

    def features(self, texts: pa.Array) -> pa.Array:
        """Compute the ``FEATURES`` vector for each text. Blank texts get all zeros."""
        words = _WordIndex(texts)
        terms = pa.array(self.terms, pa.string())
        weights = np.append(self.weights, 0.0)
        word_weights = np.max(
            [
                weights[pc.index_in(form, terms).fill_null(-1).to_numpy()]
                for form in words.terms()
            ],
            axis=0,
        )
        is_seed = words.among(self.seed_words)
        hits = words.places(is_seed | (word_weights > 0))
        pronouns = words.places(words.among(SECOND_PERSON))

        max_weights = np.zeros(len(texts))
        hit_weights = word_weights[words.code[hits]]
        np.maximum.at(max_weights, words.text[hits], hit_weights)
        word_counts = np.maximum(words.sizes, 1)
        hit_counts = [
            words.count(words.places(mask))
            for mask in (is_seed, *(word_weights >= tier for tier in TIERS))
        ]
        style_masks = (
            pc.and_(
                pc.utf8_is_upper(words.bare), pc.greater(pc.utf8_length(words.bare), 1)
            ),
            pc.or_(pc.ends_with(words.written, "!"), pc.ends_with(words.written, "?")),
            words.is_obfuscated,
        )
        columns = [
            *(
                metric
                for count in hit_counts
                for metric in (count, count / word_counts)
            ),
            max_weights,
            # Sum only the weight above the lowest tier, so incidental hits add little even in long texts.
            np.bincount(
                words.text[hits], np.maximum(hit_weights - TIERS[0], 0), len(texts)
            ),
            words.count(pronouns) / word_counts,
            words.count(words.near(hits, pronouns)) / np.maximum(words.count(hits), 1),
            *(
                words.count(words.places(_to_numpy_mask(mask))) / word_counts
                for mask in style_masks
            ),
        ]
        return to_list_array(
            np.column_stack(columns).ravel(), np.full(len(texts), len(columns))
        )


def learn_lexicons(
    examples: DataFrame, num_folds: int, seed_words: Sequence[str]
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by one learned from all labelled ``examples``.

    Trees must be trained on out-of-fold features, since in-sample lexicon features leak the labels.
    """
    cells = [
        f"{label}_{fold}" for label in ("clean", "toxic") for fold in range(num_folds)
    ]
    schema = ", ".join(["term string", *(f"{cell} bigint" for cell in cells)])
    counts = map_batches(examples, partial(_count_votes, cells), schema)
    counts = counts.groupBy("term").agg(*(F.sum(cell).alias(cell) for cell in cells))

    def compute_weight(held_out_fold: int):
        train_folds = [fold for fold in range(num_folds) if fold != held_out_fold]
        clean, toxic = (
            reduce(add, (col(f"{label}_{fold}") for fold in train_folds))
            for label in ("clean", "toxic")
        )
        weight = toxic / (toxic + clean + SMOOTHING)
        return when(weight >= TIERS[0], weight).otherwise(0.0)

    toxic_count = reduce(
        add, (col(f"toxic_{fold}") for fold in range(num_folds))
    ).alias("votes")
    weighted_terms = counts.select(
        "term",
        array(*map(compute_weight, range(num_folds + 1))).alias("weights"),
        toxic_count,
    )
    rows = _drop_redundant_stems(
        sorted(weighted_terms.filter(array_max("weights") > 0).collect())
    )
    weight_maps = (
        {row.term: row.weights[index] for row in rows if row.weights[index]}
        for index in range(num_folds + 1)
    )
    return [
        Lexicon(list(weights), list(weights.values()), seed_words)
        for weights in weight_maps
    ]


def _drop_redundant_stems(rows: Sequence[Row]) -> list[Row]:
    """Drop stems dominated by a single longer stem, since the shorter prefix only adds false positives."""
    max_longer_counts = Counter()
    for row in rows:
        for length in (
            length
            for length in STEM_LENGTHS
            if row.term.endswith(" ") and length < len(row.term) - 1
        ):
            stem = f"{row.term[:length]} "
            max_longer_counts[stem] = max(max_longer_counts[stem], row.votes)
    return [
        row for row in rows if max_longer_counts[row.term] < MAX_STEM_SHARE * row.votes
    ]


class _WordIndex:
    """Dictionary-encoded words of a batch. Word ``i`` has text index ``text[i]`` and dictionary index ``code[i]``."""

    def __init__(self, texts: pa.Array):
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        is_word = pc.not_equal(tokens.flatten(), "")
        encoded = tokens.flatten().filter(is_word).dictionary_encode()
        self.code = encoded.indices.to_numpy()
        self.written = encoded.dictionary
        self.text = np.repeat(np.arange(len(texts)), list_sizes(tokens))[
            _to_numpy_mask(is_word)
        ]
        self.sizes = np.bincount(self.text, minlength=len(texts))
        self.bare = pc.utf8_trim(self.written, _STRIP_CHARS)
        self.is_obfuscated = pc.match_substring_regex(self.bare, _OBFUSCATION_PATTERN)
        lowercased, translation_table = pc.utf8_lower(self.bare), str.maketrans(
            LOOKALIKES | dict.fromkeys(".*_-#")
        )
        deobfuscated = [
            word.translate(translation_table)
            for word in lowercased.filter(self.is_obfuscated).to_pylist()
        ]
        self.plain = pc.replace_with_mask(
            lowercased, self.is_obfuscated, pa.array(deobfuscated, pa.string())
        )

    def terms(self) -> Iterator[pa.Array]:
        """Yield the normalized dictionary words, then their stems at each length (null if a word is too short)."""
        yield self.plain
        for length in STEM_LENGTHS:
            stems = pc.binary_join_element_wise(
                pc.utf8_slice_codeunits(self.plain, 0, length), "", " "
            )
            yield pc.if_else(
                pc.greater_equal(pc.utf8_length(self.plain), length), stems, None
            )

    def among(self, words: Sequence[str]) -> np.ndarray:
        """Return a mask of the dictionary entries whose normalized form is in ``words``."""
        return _to_numpy_mask(pc.is_in(self.plain, pa.array(words, pa.string())))

    def places(self, mask: np.ndarray) -> np.ndarray:
        """Return the positions of all occurrences of the dictionary entries selected by ``mask``."""
        return np.flatnonzero(mask[self.code])

    def count(self, positions: np.ndarray) -> np.ndarray:
        """Count the ``positions`` that fall in each text."""
        return np.bincount(self.text[positions], minlength=len(self.sizes))

    def near(self, positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the ``positions`` within ``NEARBY_WORDS`` of any of the ``targets`` in the same text."""
        offsets, target_offsets = (
            indices + NEARBY_WORDS * self.text[indices]
            for indices in (positions, targets)
        )
        return positions[
            np.searchsorted(target_offsets, offsets - NEARBY_WORDS)
            < np.searchsorted(target_offsets, offsets + NEARBY_WORDS + 1)
        ]


def _count_votes(cells: Sequence[str], batches: Batches) -> Batches:
    """Yield partial term counts for each slice of examples. ``cells`` names one count column per (label, fold)."""
    for examples in (
        batch[rows]
        for batch in batches
        for rows in runs(estimate_byte_sizes(batch["text"]), SLICE_BYTES)
    ):
        words = _WordIndex(examples["text"])
        num_texts = len(examples)
        cell_ids = (
            examples["label"].to_numpy() * (len(cells) // 2)
            + examples["fold"].to_numpy()
        )
        word_ids, text_ids = np.divmod(
            np.unique_counts(
                words.code.astype(np.int64) * num_texts + words.text
            ).values,
            num_texts,
        )
        for form in words.terms():
            terms = form.dictionary_encode(null_encoding="encode")
            pairs, pair_counts = np.unique_counts(
                terms.indices.to_numpy().astype(np.int64)[word_ids] * num_texts
                + text_ids
            )
            counts = np.zeros((len(cells), len(terms.dictionary)), np.int64)
            np.add.at(
                counts,
                (cell_ids[pairs % num_texts], pairs // num_texts),
                np.minimum(pair_counts, MAX_VOTES),
            )
            yield pa.record_batch(
                {"term": terms.dictionary, **dict(zip(cells, counts))}
            ).drop_null()


def _to_numpy_mask(values: pa.BooleanArray) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)
