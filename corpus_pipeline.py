"""Pipeline that turns raw documents into a tokenized training mix.

Each stage takes the Spark session, the previous stage's output, and the directory of the corpus
tables. All stages but the last preserve their input columns, regardless of name, and empty input
produces empty output. Every stage processes the full text of each document without truncation.
"""

import argparse
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from veilhouse.llm import jobs
from veilhouse.llm.simhash import drop_near_duplicates
from veilhouse.session import build_session
from veilhouse.sources.filesystem import Folder
from veilhouse.sources.scratch import release_materialized, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labels in ``sf_dir``. Null text is treated as empty."""
    return jobs.train_toxicity_classifier(spark, sf_dir).keep_clean(
        docs, jobs.THRESHOLD
    )


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest ID per near-duplicate cluster. Texts with no words form one cluster; null IDs are kept."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars`` where the text changed. No rows are dropped."""
    return jobs.scan_documents_for_secrets(docs).redacted(
        length_column="n_chars" if "n_chars" in docs.columns else None
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to reach the target source weights. Null counts as its own source."""
    return jobs.plan_mix(docs).take(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode and decode every row, including duplicates, and return its IDs and digests. Null text yields no tokens."""
    return jobs.tokenize_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_copies),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``.

    Each stage's output is materialized as Parquet and released once the next stage has materialized its own.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, str]:
    """Like ``run``, but checkpoint each stage under ``output`` and return the checkpoint paths by stage name.

    Stages that already completed for the same input path are skipped, so an interrupted run resumes where it
    left off. Use a new ``output`` if tables or settings change. Nothing is overwritten or deleted.
    """
    checkpoint_paths = {}
    input_path = jobs.table_path(sf_dir, "documents")
    for name, stage in STAGES:
        attempts = f"{output}/{name}/{uuid.uuid5(uuid.NAMESPACE_URL, Folder(spark, input_path).uri).hex[:12]}"
        if not (checkpoint_path := _find_successful_attempt(spark, attempts)):
            checkpoint_path = f"{attempts}/{uuid.uuid4().hex[:12]}"
            stage(spark, spark.read.parquet(input_path), sf_dir).write.parquet(
                checkpoint_path
            )
        checkpoint_paths[name] = input_path = checkpoint_path
    return checkpoint_paths


def main(arguments: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline, and print each stage's row count and output path."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and labels"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results of all stages"
    )
    args = parser.parse_args(arguments)
    spark = build_session()
    for name, path in run_with_checkpoints(spark, args.data, args.output).items():
        print(name, spark.read.parquet(path).count(), path, sep="\t")


def _find_successful_attempt(spark: SparkSession, attempts: str) -> str | None:
    attempts_dir = Folder(spark, attempts)
    paths = (
        f"{attempts}/{name}"
        for name in sorted(attempts_dir.subfolders() if attempts_dir.exists() else [])
    )
    return next(
        (path for path in paths if Folder(spark, f"{path}/_SUCCESS").exists()), None
    )


if __name__ == "__main__":
    main()
