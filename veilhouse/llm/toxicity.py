"""A toxicity classifier: gradient-boosted trees over dense features, with isotonic calibration."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial
from typing import Self

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from veilhouse.llm.batches import (
    SLICE_BYTES,
    Batches,
    apply_arrow_udf,
    estimate_byte_sizes,
    map_batches,
    runs,
    sanitize_text,
)
from veilhouse.llm.sampling import sample_labelled_examples
from veilhouse.llm.toxicity_features import SEED_WORDS, Lexicon, learn_lexicons
from veilhouse.sources.scratch import release_materialized, create_local_dataframe

# One fold is held out for calibration; the rest are used to train the trees.
FOLDS = 4

MIN_LEAF_EXAMPLES = 8

# Anchor points at probabilities 0 and 1 keep the calibration curve from being flat if its fold has only one class.
_CALIBRATION_ENDPOINTS = [(0, [1.0, 0.0]), (1, [0.0, 1.0])]

_EXAMPLES_SCHEMA = "fold int, label int, values array<double>"
_LEXICON_SCHEMA = "terms array<string>, weights array<double>, seed_words array<string>"


@dataclass(frozen=True)
class ToxicityClassifier:
    """Combines a ``lexicon`` for feature extraction with a ``model`` pipeline of boosted trees and calibration."""

    lexicon: Lexicon
    model: PipelineModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label: str = "toxic",
        max_rows: int = 20_000,
        num_trees: int = 12,
        seed_words: Sequence[str] = SEED_WORDS,
    ) -> Self:
        """Train on the ``documents`` (``doc_id``, ``text``) marked toxic (1) or clean (0) in ``labels``.

        The lexicon is also learned, so it adapts to the corpus's languages. A missing class is filled in with a
        synthetic example: the first seed word for toxic, or an empty text for clean. Calibration uses only
        held-out examples, however few there are.

        :param max_rows: maximum number of labelled documents to train on. Only their features and the terms
            associated with the toxic class are collected to the driver.
        """
        spark = documents.sparkSession
        examples = sample_labelled_examples(documents, labels, label, max_rows, FOLDS)
        *fold_lexicons, lexicon = learn_lexicons(examples, FOLDS, seed_words)
        rows = sorted(
            map(
                tuple,
                map_batches(
                    examples,
                    partial(_extract_out_of_fold_features, fold_lexicons),
                    _EXAMPLES_SCHEMA,
                ).collect(),
            )
        )
        fallback_features = lexicon.features(
            pa.array(["", " ".join(seed_words[:1])])
        ).to_pylist()
        missing_classes = [
            class_id
            for class_id, count in enumerate(_count_by_class(rows))
            if not count
        ]
        rows += [
            (fold, class_id, fallback_features[class_id])
            for class_id in missing_classes
            for fold in range(FOLDS)
        ] * MIN_LEAF_EXAMPLES
        release_materialized(examples)

        def build_features_df(subset: list[tuple]) -> DataFrame:
            """Build a DataFrame with a single sorted partition so that training is deterministic."""
            ordered = (
                create_local_dataframe(spark, subset, _EXAMPLES_SCHEMA)
                .repartition(1)
                .sortWithinPartitions("values", "label")
            )
            return ordered.withColumn("features", array_to_vector("values"))

        gbt = GBTClassifier(
            maxIter=num_trees,
            maxDepth=2,
            stepSize=0.2,
            maxBins=128,
            minInstancesPerNode=MIN_LEAF_EXAMPLES,
            seed=0,
        )
        # If the training folds are empty, fit on one empty text per class to get a neutral model.
        gbt_model = gbt.fit(
            build_features_df(
                [row for row in rows if row[0] > 0]
                or [(1, k, fallback_features[0]) for k in (0, 1)]
            )
        )
        predictions = gbt_model.transform(
            build_features_df([row for row in rows if row[0] == 0])
        ).select("label", "probability")
        endpoints = create_local_dataframe(
            spark, _CALIBRATION_ENDPOINTS, "label int, odds array<double>"
        ).select("label", array_to_vector("odds"))
        isotonic = IsotonicRegression(
            featuresCol="probability", featureIndex=1, predictionCol="score"
        )
        return cls(
            lexicon,
            PipelineModel(
                [gbt_model, isotonic.fit(predictions.union(endpoints).coalesce(1))]
            ),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that ``text`` is toxic. Requires no shuffle.

        Null text is scored as empty text, with all-zero features. Long texts are not truncated. All rows are
        preserved, and empty input returns an empty result. An existing ``score`` column is replaced.
        """
        return self._scored(documents.drop("score")).select("document.*", "score")

    def keep_clean(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the ``documents`` that score below ``threshold``, with their original columns."""
        return (
            self._scored(documents)
            .filter(col("score") < threshold)
            .select("document.*")
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the classifier to a new folder."""
        create_local_dataframe(
            spark, [astuple(self.lexicon)], _LEXICON_SCHEMA
        ).write.parquet(f"{path}/lexicon")
        self.model.save(f"{path}/model")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a classifier written by ``save``."""
        lexicon = Lexicon(
            *spark.read.schema(_LEXICON_SCHEMA).parquet(f"{path}/lexicon").first()
        )
        return cls(lexicon, PipelineModel.load(f"{path}/model"))

    def _scored(self, documents: DataFrame) -> DataFrame:
        features = array_to_vector(
            apply_arrow_udf(self.lexicon.features, sanitize_text(), "array<double>")
        )
        return self.model.transform(
            documents.select(struct("*").alias("document"), features.alias("features"))
        )


def _extract_out_of_fold_features(
    lexicons: Sequence[Lexicon], batches: Batches
) -> Batches:
    for batch in batches:
        for fold, lexicon in enumerate(lexicons):
            fold_batch = batch.filter(pc.equal(batch["fold"], fold))
            for chunk in (
                fold_batch[rows]
                for rows in runs(estimate_byte_sizes(fold_batch["text"]), SLICE_BYTES)
            ):
                yield chunk.select(["fold", "label"]).append_column(
                    "values", lexicon.features(chunk["text"])
                )


def _count_by_class(rows: Sequence[tuple]) -> list[int]:
    return [sum(label == class_id for _, label, _ in rows) for class_id in (0, 1)]
