"""Tests for the quality and toxicity classifiers. All low-quality and toxic text is synthetic."""

import math
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import DOCUMENTS_SCHEMA, prose
from tests.support import assert_rows_equal, get_query_plan
from veilhouse.llm import jobs
from veilhouse.llm.quality import CompressionClassifier
from veilhouse.llm.sampling import sample_labelled_examples
from veilhouse.llm.toxicity import ToxicityClassifier
from veilhouse.llm.toxicity_features import FEATURES, Lexicon

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
JOBS = [(jobs.quality_scores, "quality", 5, 0), (jobs.toxicity_scores, "toxic", 4, 2)]


def spoiled(seed: int) -> str:
    return f"{prose(seed).replace(' ', ' | ')} you grobnitz"


def compute_reference_score(classifier, text: str) -> float:
    """Compute the expected score for a single text without running a Spark job."""
    if isinstance(classifier, ToxicityClassifier):
        tree_model, calibration = classifier.model.stages
        features = Vectors.dense(
            classifier.lexicon.features(pa.array([text]))[0].as_py()
        )
        return np.interp(
            tree_model.predictProbability(features)[1],
            calibration.boundaries,
            calibration.predictions,
        )
    data, compression_gain = text.encode(), 0
    for dict_pair in zip(classifier.bad, classifier.good):
        compressors = [
            zstandard.ZstdCompressor(
                3, zstandard.ZstdCompressionDict(dict_data), write_dict_id=False
            )
            for dict_data in dict_pair
        ]
        for chunk in (data[start : start + 512] for start in range(0, len(data), 512)):
            bad_size, good_size = (
                len(compressor.compress(chunk)) for compressor in compressors
            )
            compression_gain += (
                len(chunk)
                * (bad_size - good_size)
                / max(bad_size, good_size)
                / len(classifier.bad)
            )
    slope, prior, intercept = classifier.weights
    return 1 / (
        1
        + math.exp(
            -(100 * (slope * compression_gain + prior) / (len(data) + 100) + intercept)
        )
    )


@pytest.mark.parametrize("job, label, folds, fold", JOBS)
def test_accuracy_and_calibration_on_held_out_documents(
    spark, larger_dir, job, label, folds, fold
):
    scored = (
        job(spark, larger_dir)
        .join(jobs.read_table(spark, larger_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % folds == fold)
        for row in scored
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in scored
    )
    y_true, y_pred, y_score = np.array(
        [(row[label], row.predicted, row.score) for row in scored if row.held_out]
    ).T
    for class_label in (0, 1):
        assert np.mean(y_pred[y_true == class_label] == class_label) > 0.85
        assert np.mean(y_true[y_pred == class_label] == class_label) > 0.9
    assert np.mean((y_score - y_true) ** 2) < 0.02


@pytest.mark.parametrize("job, label, folds, fold", JOBS)
def test_held_out_labels_and_metadata_do_not_leak_into_scores(
    spark, sample_dir, tmp_path, job, label, folds, fold
):
    flipped_label = expr(
        f"if(crc32(string(doc_id)) % {folds} = {fold}, 1 - {label}, {label})"
    )
    overrides = {
        "labels": {label: flipped_label},
        "documents": {"lang": lit("xx"), "source": lit("other")},
    }
    for table_name, columns in overrides.items():
        modified_df = jobs.read_table(spark, sample_dir, table_name).withColumns(
            columns
        )
        modified_df.repartition(3).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    assert_rows_equal(job(spark, str(tmp_path)), job(spark, sample_dir))


@pytest.mark.parametrize(
    "kind, positive, negative",
    [(CompressionClassifier, prose, spoiled), (ToxicityClassifier, spoiled, prose)],
)
def test_reloaded_model_scores_regular_and_edge_case_rows(
    spark, cluttered, odd_documents, no_documents, tmp_path, kind, positive, negative
):
    regular_df = cluttered(
        DOCUMENTS_SCHEMA,
        *(
            (doc_id, (positive if doc_id % 2 else negative)(doc_id), "a")
            for doc_id in range(120)
        ),
    )
    edge_case_labels = [
        (None, 1, 1),
        (1, None, None),
        (2, 7, 7),
        (3, 1, 1),
        (1000, 0, 0),
        (1100, 0, 0),
        (9999, 1, 1),
    ]
    labels_df = cluttered(
        LABELS_SCHEMA,
        *((doc_id, doc_id % 2, doc_id % 2) for doc_id in range(100)),
        *edge_case_labels,
    )
    kind.fit(regular_df.union(odd_documents), labels_df).save(
        spark, str(tmp_path / "model")
    )
    classifier = kind.load(spark, str(tmp_path / "model"))

    assert all(
        round(row.score) == row.doc_id % 2
        for row in classifier.score(regular_df.filter("doc_id >= 100")).collect()
    )
    scored_df = classifier.score(odd_documents)
    assert "Exchange" not in get_query_plan(scored_df)
    assert_rows_equal(scored_df.drop("score"), odd_documents.drop("score"))
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[1000] == scores[1001]
    )
    for text, score in scored_df.select("text", "score").collect():
        assert score == pytest.approx(
            compute_reference_score(classifier, text or ""), abs=1e-9
        )
    assert classifier.score(no_documents).collect() == []


def test_fit_without_labels(table):
    documents_df = table(
        DOCUMENTS_SCHEMA, (1, "what an 1d10t", "a"), (2, prose(2), "a"), (3, None, "a")
    )
    labels_df = table(LABELS_SCHEMA)
    assert {
        row.score
        for row in CompressionClassifier.fit(documents_df, labels_df)
        .score(documents_df)
        .collect()
    } == {0.5}
    assert_rows_equal(
        ToxicityClassifier.fit(documents_df, labels_df).keep_clean(documents_df, 0.3),
        documents_df.filter("doc_id > 1"),
    )


def test_toxicity_features():
    texts = [
        "YOU st.u.pid? (Grobnitzes) m0ron!",
        "you",
        "one two three four five grobnitz",
        "",
        " \n",
    ]
    rows = Lexicon(["grob ", "two"], [0.9, 0.5]).features(pa.array(texts)).to_pylist()
    toxic, pronoun_only, lexicon_only = (
        dict(zip(FEATURES, row, strict=True)) for row in rows[:3]
    )
    assert (toxic["seed_hits"], toxic["tier_0.85_density"], toxic["heaviest_hit"]) == (
        1,
        0.25,
        0.9,
    )
    assert [
        toxic[f"{style}_rate"] for style in ("capitals", "punctuation", "obfuscation")
    ] == [0.25, 0.5, 0.25]
    assert [
        row["second_person_proximity"] for row in (toxic, pronoun_only, lexicon_only)
    ] == [1, 0, 0]
    assert (
        lexicon_only["tier_0.4_hits"],
        lexicon_only["tier_0.55_hits"],
        pronoun_only["second_person_density"],
    ) == (2, 1, 1)
    assert not np.any(rows[3:])


def test_training_sample_is_bounded_and_deduplicated(table):
    documents_df = table(
        DOCUMENTS_SCHEMA,
        *((doc_id, prose(min(doc_id, 50)), "a") for doc_id in range(200)),
    )
    labels_df = table(LABELS_SCHEMA, *((doc_id, 1, 0) for doc_id in range(200)))
    assert (
        sample_labelled_examples(
            documents_df, labels_df, "quality", max_rows=200, folds=3
        ).count()
        == 51
    )
    assert (
        sample_labelled_examples(
            documents_df, labels_df, "quality", max_rows=20, folds=3
        ).count()
        <= 20
    )


def test_training_sample_keeps_texts_with_shared_footer_but_drops_near_duplicates(
    table,
):
    texts = [f"{prose(i, 60)} {prose(-1, 47)}" for i in range(100)] + [
        f"{prose(500)} {i}" for i in range(20)
    ]
    documents_df = table(
        DOCUMENTS_SCHEMA, *((doc_id, text, "a") for doc_id, text in enumerate(texts))
    )
    labels_df = table(LABELS_SCHEMA, *((doc_id, 1, 0) for doc_id in range(len(texts))))
    sampled_texts = {
        row.text
        for row in sample_labelled_examples(
            documents_df, labels_df, "quality", max_rows=200, folds=3
        ).collect()
    }
    assert (
        sampled_texts >= set(texts[:100])
        and 1 <= len(sampled_texts & set(texts[100:])) <= 2
    )
