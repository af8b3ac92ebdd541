"""Entry point for ``python -m tablewright.llm``: list or run the corpus jobs."""

from tablewright import cli
from tablewright.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.quality_scores,
    jobs.near_duplicate_documents,
    jobs.personal_data_report,
    jobs.document_licenses,
    jobs.token_round_trip,
    jobs.packed_documents,
    jobs.packed_conversations,
    jobs.nearest_embeddings,
    jobs.near_duplicate_embeddings,
)

if __name__ == "__main__":
    cli.main(offered={job.__name__: job for job in JOBS})
