"""Run one corpus job and store its result: ``python -m farepick.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from farepick.llm import queries
from farepick.session import build_session

JOBS = (
    queries.page_articles,
    queries.url_verdicts,
    queries.text_languages,
    queries.license_report,
    queries.secret_report,
    queries.exact_duplicates,
    queries.simhash_groups,
    queries.benchmark_overlaps,
    queries.source_mix,
    queries.token_index,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job in the active session, or in a new one."""
    parser = argparse.ArgumentParser(
        prog="farepick.llm", description="Prepare a text corpus for training."
    )
    commands = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        command.add_argument(
            "data_dir",
            help="the folder of documents.parquet, pages.parquet and benchmark.parquet",
        )
        command.add_argument("output", help="a new folder for the result, as Parquet")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(
        SparkSession.getActiveSession() or build_session(), args.data_dir
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
