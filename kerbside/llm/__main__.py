"""Command-line entry point: `python -m kerbside.llm` runs one of the corpus queries."""

from kerbside.cli import main
from kerbside.llm import queries

JOBS = (
    queries.language_predictions,
    queries.url_verdicts,
    queries.text_duplicates,
    queries.embedding_duplicates,
    queries.benchmark_contamination,
    queries.secret_findings,
    queries.personal_data_findings,
    queries.language_model_scores,
    queries.source_mixture,
    queries.shard_placement,
)

if __name__ == "__main__":
    main(jobs=JOBS)
