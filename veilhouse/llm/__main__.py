"""Run one of the ready-made corpus jobs."""

import argparse
from collections.abc import Sequence

from veilhouse.llm import jobs
from veilhouse.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.quality_scores,
        jobs.toxicity_scores,
        jobs.text_duplicates,
        jobs.secret_spans,
        jobs.source_mix,
        jobs.embedding_duplicates,
        jobs.nearest_embeddings,
        jobs.whitened_embeddings,
        jobs.repaired_chats,
        jobs.chat_transcripts,
        jobs.byte_pair_round_trip,
        jobs.byte_level_round_trip,
        jobs.token_export,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job and write its result to ``<output>/result``. ``token_export`` also writes to ``<output>/tokens``."""
    parser = argparse.ArgumentParser("veilhouse.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("--data", required=True, help="folder with the corpus tables")
    parser.add_argument(
        "--output", required=True, help="a new folder for what the job makes"
    )
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    job_kwargs = {"output": f"{args.output}/tokens"} if job is jobs.token_export else {}
    job(build_session(), args.data, **job_kwargs).write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
