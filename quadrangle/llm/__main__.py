"""Run a corpus operator from the command line: ``python -m quadrangle.llm JOB DATA_DIR``."""

from quadrangle.cli import main
from quadrangle.llm import queries

JOBS = (
    queries.embedding_duplicates,
    queries.document_languages,
    queries.repeated_substrings,
    queries.packed_pieces,
    queries.near_duplicates,
    queries.archived_captures,
    queries.common_lines_removed,
    queries.url_verdicts,
    queries.contaminated_documents,
    queries.formatted_conversations,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
