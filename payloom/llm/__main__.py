"""CLI entry point for the corpus queries: ``python -m payloom.llm <query> <data_dir>``."""

import sys

from payloom.cli import main
from payloom.llm import queries

JOBS = (
    queries.toxicity_scores,
    queries.texts_without_boilerplate,
    queries.simhash_duplicates,
    queries.mixed_sources,
    queries.packed_documents,
    queries.training_sequences,
    queries.document_licenses,
    queries.chat_texts,
    queries.embedding_duplicates,
    queries.nearest_neighbours,
    queries.archived_pages,
)

if __name__ == "__main__":
    sys.exit(main(jobs={job.__name__: job for job in JOBS}))
