"""Run a job from :mod:`reelcast.llm.queries` on the command line."""

import argparse
from collections.abc import Sequence

from reelcast.llm import queries
from reelcast.session import build_session

JOBS = (
    queries.line_dedup,
    queries.source_mix,
    queries.jaccard_join,
    queries.token_counts,
    queries.quality_rules,
    queries.substring_dedup,
    queries.url_filter,
    queries.benchmark_decontamination,
    queries.secret_scan,
    queries.personal_data,
    queries.embedding_whitening,
    queries.web_archive,
    queries.spelling_variants,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="reelcast.llm")
    parser.add_argument("job", choices=jobs)
    parser.add_argument(
        "--data",
        metavar="FOLDER",
        required=True,
        help="the folder that holds the input tables",
    )
    parser.add_argument(
        "--output",
        metavar="FOLDER",
        required=True,
        help="a new folder for the Parquet result",
    )
    args = parser.parse_args(argv)
    jobs[args.job](build_session(f"reelcast {args.job}"), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
