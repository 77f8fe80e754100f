"""Entry point for the corpus jobs: ``python -m flightlens.llm JOB DATA_DIR [options]``."""

from flightlens import cli
from flightlens.llm import jobs

COMMANDS = {
    job.__name__: job
    for job in (
        jobs.archive_pages,
        jobs.benchmark_overlap,
        jobs.chat_examples,
        jobs.document_shards,
        jobs.embedding_duplicates,
        jobs.near_duplicates,
        jobs.secret_spans,
        jobs.source_mix,
        jobs.token_counts,
        jobs.toxicity_scores,
    )
}

if __name__ == "__main__":
    cli.main(jobs=COMMANDS)
