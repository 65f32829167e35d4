"""Run a corpus job, and store its result as Parquet."""

import argparse
from collections.abc import Sequence

from rollcall.llm import jobs
from rollcall.session import build_session

FILE_WRITING_JOBS = (jobs.token_file_contents, jobs.archived_pages)
JOBS = {
    job.__name__: job
    for job in (
        jobs.url_verdicts,
        jobs.document_languages,
        jobs.toxicity_scores,
        jobs.exact_duplicates,
        jobs.near_duplicates,
        jobs.benchmark_overlap,
        jobs.packed_pieces,
        *FILE_WRITING_JOBS,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="rollcall.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--corpus", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument("--output", required=True, help="a new folder for the result")
    parser.add_argument(
        "--files",
        help="a new folder for the token files or archives, which else go to scratch space",
    )
    args = parser.parse_args(argv)

    job = JOBS[args.job]
    if args.files and job not in FILE_WRITING_JOBS:
        parser.error(f"{args.job} writes no files")
    paths = [args.corpus, args.files] if args.files else [args.corpus]
    job(build_session(), *paths).write.parquet(args.output)


if __name__ == "__main__":
    main()
