"""CLI entry point for the corpus jobs: ``python -m rooftally.llm JOB --input FOLDER [--output FOLDER]``."""

from rooftally.cli import main
from rooftally.llm import jobs

JOBS = (
    jobs.chat_perspectives,
    jobs.token_round_trip,
    jobs.sequence_layout,
    jobs.near_duplicate_texts,
    jobs.deduplicated_lines,
    jobs.quality_scores,
    jobs.near_duplicate_vectors,
    jobs.shard_layout,
    jobs.document_languages,
    jobs.repetition_report,
    jobs.training_triples,
    jobs.whitened_components,
    jobs.whitened_embeddings,
    jobs.secret_report,
    jobs.redacted_documents,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
