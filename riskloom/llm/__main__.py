"""Command-line interface for running a corpus job by name and writing its result as Parquet."""

import argparse
from collections.abc import Sequence

from riskloom.llm import jobs
from riskloom.session import build_session

JOBS = (
    jobs.judge_urls,
    jobs.extract_articles,
    jobs.score_toxicity,
    jobs.report_licenses,
    jobs.remove_repeated_lines,
    jobs.remove_repeated_passages,
    jobs.group_near_duplicates,
    jobs.report_contamination,
    jobs.locate_benchmark_matches,
    jobs.mix_sources,
    jobs.search_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m riskloom.llm",
        epilog="jobs:\n"
        + "\n".join(f"  {name:26} {job.__doc__}" for name, job in jobs_by_name.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB")
    parser.add_argument("input", metavar="INPUT", help="folder of the corpus's tables")
    parser.add_argument("output", metavar="OUTPUT", help="new folder for the result")
    args = parser.parse_args(argv)
    jobs_by_name[args.job](build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
