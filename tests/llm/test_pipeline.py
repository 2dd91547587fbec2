"""Stage-by-stage tests for the corpus pipeline. The injected toxic text and credentials are synthetic."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, prose
from tests.support import assert_rows_equal
from veilhouse.llm import jobs
from veilhouse.sources.scratch import materialize

TOXIC, ORIGINAL, NEAR_COPY, LEAK = range(2000, 2004)


def test_each_stage_processes_previous_stage_output(
    spark, cluttered, larger_dir, sample_texts, tokenizer
):
    injected_texts = {
        TOXIC: f"{prose(1)} stupid worthless idiot, pathetic moron",
        ORIGINAL: prose(2, 3000),
        NEAR_COPY: f"{prose(2, 3000)} again",
        LEAK: f"{prose(3)} password=made0up0for0this0test",
    }
    rows = [
        (doc_id, text, f"source{doc_id % 4}")
        for doc_id, text in (sample_texts | injected_texts).items()
    ]
    rows = [
        (doc_id, text, "xx", source, len(text or ""))
        for doc_id, text, source in (*rows, *EDGE_CASE_DOCUMENTS)
    ]
    stage_dfs = [
        cluttered(
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
            *rows,
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], larger_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, redacted, mixed, tokenized = (
        df.collect() for df in stage_dfs
    )

    assert set(deduplicated) < set(filtered) < set(raw) and len(
        deduplicated
    ) > 0.7 * len(raw)
    assert {row.doc_id for row in filtered} & injected_texts.keys() == {
        ORIGINAL,
        NEAR_COPY,
        LEAK,
    }
    assert {row.doc_id for row in deduplicated} & injected_texts.keys() == {
        ORIGINAL,
        LEAK,
    }

    ids_with_secrets = {
        row.doc_id for row in deduplicated if brute_force.find_secrets(row.text)
    }
    assert {row.doc_id for row in set(redacted) - set(deduplicated)} == ids_with_secrets
    assert len(redacted) == len(deduplicated) and not any(
        brute_force.find_secrets(row.text) for row in redacted
    )
    assert all(row.n_chars == len(row.text or "") for row in redacted)

    assert set(mixed) < set(redacted) and max(Counter(mixed).values()) in (2, 3)
    expected_token_ids = [
        (row.doc_id, tokenizer.encode(row.text or "", add_special_tokens=False).ids)
        for row in mixed
    ]
    assert_rows_equal(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in tokenized],
        expected_token_ids,
    )


def test_empty_corpus(spark, sample_dir, tmp_path):
    for table_name in ("documents", "labels"):
        jobs.read_table(spark, sample_dir, table_name).limit(0).write.parquet(
            str(tmp_path / f"{table_name}.parquet")
        )
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns
        == ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "ids"]
        and result_df.count() == 0
    )


def test_resume_from_checkpoint_reruns_only_incomplete_stages(
    spark, sample_dir, larger_dir, tmp_path, monkeypatch
):
    def filter_even_ids(spark, df, data_dir):
        stage_calls.append("even")
        return df.select("doc_id").filter("doc_id % 2 = 0")

    def fail_once(spark, df, data_dir):
        stage_calls.append("flaky")
        return df.filter(
            f"assert_true({stage_calls.count('flaky')} > 1, 'stopped') IS NULL"
        )

    stage_calls, output_dir = [], str(tmp_path)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("even", filter_even_ids), ("flaky", fail_once)]
    )
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run_with_checkpoints(spark, sample_dir, output_dir)
    checkpoint_dirs = corpus_pipeline.run_with_checkpoints(
        spark, sample_dir, output_dir
    )
    assert (
        corpus_pipeline.run_with_checkpoints(spark, f"{sample_dir}/", output_dir)
        == checkpoint_dirs
    )
    assert stage_calls == ["even", "flaky", "flaky"]
    input_rows = (
        jobs.read_table(spark, sample_dir, "documents").select("doc_id").collect()
    )
    assert_rows_equal(
        spark.read.parquet(checkpoint_dirs["flaky"]),
        [row for row in input_rows if row.doc_id % 2 == 0],
    )

    corpus_pipeline.run_with_checkpoints(spark, larger_dir, output_dir)
    assert stage_calls[3:] == ["even", "flaky"]
