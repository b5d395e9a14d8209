"""Command-line entry point for corpus jobs: ``python -m flightmart.llm --help``."""

from collections.abc import Sequence

from flightmart.cli import build_parser, run_command
from flightmart.llm import jobs

JOBS = (
    jobs.score_likelihood,
    jobs.pack_documents,
    jobs.find_benchmark_overlaps,
    jobs.find_neighbours,
    jobs.find_licenses,
    jobs.identify_languages,
    jobs.score_toxicity,
    jobs.group_near_duplicates,
    jobs.find_personal_data,
    jobs.archive_pages,
    jobs.unpack_archives,
    jobs.mend_conversations,
    jobs.find_top_scores,
    jobs.audit_quality_filters,
)


def main(argv: Sequence[str] | None = None) -> None:
    run_command(
        build_parser({job.__name__: job for job in JOBS}, "flightmart.llm"), argv
    )


if __name__ == "__main__":
    main()
