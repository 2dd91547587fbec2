"""A quality classifier that compares a text's compressed size under dictionaries trained on good and bad text.

It is language-agnostic, needs no tokenizer or feature engineering, and scores at zstandard compression speed.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, xxhash64

from veilhouse.llm.batches import Batches, apply_arrow_udf, map_batches, sanitize_text
from veilhouse.llm.sampling import sample_labelled_examples
from veilhouse.sources.scratch import release_materialized, create_local_dataframe

FOLDS = 3
COMPRESSION_LEVEL = 3

# Compress in passages of this size, since back-references within a long text would soon outweigh the dictionary.
PASSAGE_BYTES = 512

# Smoothing strength: at this size, a text's own evidence and the learned prior for short texts have equal weight.
PRIOR_BYTES = 100

# The trainer needs a minimum number of samples, so every training set is padded with these non-text samples.
_PADDING = [bytes(range(256))] * 10

_MODEL_SCHEMA = "bad array<binary>, good array<binary>, weights array<double>"


@dataclass(frozen=True)
class CompressionClassifier:
    """A classifier with one ``bad`` and one ``good`` dictionary per fold, plus logistic calibration ``weights``."""

    bad: Sequence[bytes]
    good: Sequence[bytes]
    weights: Sequence[float]

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = 10_000,
        max_passages: int = 4_000,
        dictionary_bytes: int = 300 << 10,
    ) -> Self:
        """Train on the ``documents`` (``doc_id``, ``text``) that ``labels`` marks as good (1) or bad (0).

        Each fold's dictionaries are trained on the other folds, so calibration uses only held-out texts.
        With no labels every score is 0.5; with a single class, scores are biased toward that class.

        :param max_rows: maximum number of labelled documents to train on.
        :param max_passages: maximum number of passages per class and fold collected to train the dictionaries.
        """
        examples = sample_labelled_examples(
            documents, labels, label_col, max_rows, FOLDS
        )
        passages = _sample_passages(examples, max_passages)

        def train_fold_dictionaries(target_label: int) -> list[bytes]:
            class_rows = [row for row in passages if row.label == target_label]
            training_sets = (
                [row.passage for row in class_rows if row.fold != fold]
                for fold in range(FOLDS)
            )
            return [
                _train_dictionary(samples, dictionary_bytes)
                for samples in training_sets
            ]

        bad = train_fold_dictionaries(0)
        good = train_fold_dictionaries(1)
        scored_df = map_batches(
            examples,
            partial(_score_out_of_fold, bad, good),
            "saving double, size double, label double",
        )
        savings, sizes, targets = np.array(sorted(scored_df.collect())).reshape(-1, 3).T
        release_materialized(examples)
        return cls(
            bad,
            good,
            _fit_logistic(
                _build_calibration_features(savings, sizes), targets
            ).tolist(),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that the whole ``text`` is good. Requires no shuffle.

        Null text is treated as empty and, like any very short text, gets the prior score for short texts.
        All rows are preserved, and an existing ``score`` column is overwritten.
        """
        return documents.withColumn(
            "score", apply_arrow_udf(self._scores, sanitize_text(), "double")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the classifier to a new directory."""
        create_local_dataframe(spark, [astuple(self)], _MODEL_SCHEMA).write.parquet(
            path
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by ``save``."""
        return cls(*spark.read.schema(_MODEL_SCHEMA).parquet(path).first())

    def _scores(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.binary()).to_pylist()
        savings = [
            list(map(_CompressionScorer(bad, good).saving, texts))
            for bad, good in zip(self.bad, self.good)
        ]
        features = _build_calibration_features(
            np.mean(savings, axis=0), np.array(list(map(len, texts)))
        )
        return pa.array(_sigmoid(features @ self.weights))


class _CompressionScorer:
    """Compares compressed sizes under one pair of bad and good dictionaries."""

    def __init__(self, *dictionaries: bytes):
        self._with_bad, self._with_good = (
            zstandard.ZstdCompressor(
                COMPRESSION_LEVEL,
                zstandard.ZstdCompressionDict(data),
                write_dict_id=False,
            ).compress
            for data in dictionaries
        )

    def saving(self, text: bytes) -> float:
        """Sum each passage's relative size reduction with the good versus the bad dictionary, weighted by length."""
        total = 0.0
        for start in range(0, len(text), PASSAGE_BYTES):
            passage = text[start : start + PASSAGE_BYTES]
            bad_size = len(self._with_bad(passage))
            good_size = len(self._with_good(passage))
            total += len(passage) * (bad_size - good_size) / max(bad_size, good_size)
        return total


def _sample_passages(examples: DataFrame, max_passages: int) -> list:
    """Collect up to ``max_passages`` distinct passages per label and fold, ranked deterministically by content hash."""
    offsets_expr = f"sequence(0, length(data) - 1, {PASSAGE_BYTES})"
    passages = (
        examples.filter("text != ''")
        .selectExpr("label", "fold", "CAST(text AS BINARY) AS data")
        .selectExpr(
            "label",
            "fold",
            f"explode(transform({offsets_expr}, at -> substr(data, at + 1, {PASSAGE_BYTES}))) passage",
        )
    )
    rank = row_number().over(
        Window.partitionBy("label", "fold").orderBy(xxhash64("passage"))
    )
    sampled_df = (
        passages.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= max_passages)
    )
    return sorted(sampled_df.collect(), key=lambda row: (row.place, row.fold))


def _train_dictionary(samples: Sequence[bytes], size: int) -> bytes:
    """Train a zstandard dictionary, using short segments to capture recurring phrases rather than whole sentences."""
    padded = [*_PADDING, *map(bytes, samples)]
    return zstandard.train_dictionary(
        size, padded, k=16, d=8, level=COMPRESSION_LEVEL, split_point=1.0
    ).as_bytes()


def _score_out_of_fold(
    bad: Sequence[bytes], good: Sequence[bytes], batches: Batches
) -> Batches:
    scorers = list(map(_CompressionScorer, bad, good))
    for batch in batches:
        texts = batch["text"].cast(pa.binary()).to_pylist()
        savings = [
            scorers[fold].saving(text)
            for fold, text in zip(batch["fold"].to_pylist(), texts)
        ]
        columns = {
            "saving": savings,
            "size": list(map(len, texts)),
            "label": batch["label"].to_pylist(),
        }
        yield pa.record_batch(
            {name: pa.array(values, pa.float64()) for name, values in columns.items()}
        )


def _build_calibration_features(savings: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build the feature matrix: normalized size difference in percent, weight of the prior, and intercept."""
    smoothed_sizes = sizes + PRIOR_BYTES
    return np.column_stack(
        [
            100 * savings / smoothed_sizes,
            PRIOR_BYTES / smoothed_sizes,
            np.ones(len(sizes)),
        ]
    )


def _fit_logistic(
    features: np.ndarray,
    targets: np.ndarray,
    l2_penalty: float = 0.1,
    iterations: int = 60,
) -> np.ndarray:
    """Fit a logistic regression with damped Newton steps.

    L2 regularization keeps the weights finite if the classes are separable or one is missing.
    """
    weights = np.zeros(features.shape[1])
    for _ in range(iterations):
        predictions = _sigmoid(features @ weights)
        hessian = features.T * (
            predictions * (1 - predictions)
        ) @ features + l2_penalty * np.eye(len(weights))
        weights -= (
            np.linalg.solve(
                hessian, features.T @ (predictions - targets) + l2_penalty * weights
            )
            / 2
        )
    return weights


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
