"""Run one corpus operator on a folder of stored tables, and save its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from tillstream.llm import queries
from tillstream.session import build_session

JOBS = (
    queries.license_notices,
    queries.deduplicated_lines,
    queries.document_languages,
    queries.source_mix,
    queries.document_fingerprints,
    queries.benchmark_contamination,
    queries.shard_manifest,
    queries.toxicity_scores,
    queries.near_duplicate_groups,
    queries.token_files,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m tillstream.llm", description=__doc__
    )
    subcommands = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subcommands.add_parser(
            job.__name__.replace("_", "-"), help=inspect.getdoc(job)
        )
        subparser.add_argument("tables", help="the folder of the input tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    arguments = parser.parse_args(argv)
    spark = build_session(f"tillstream {arguments.job.__name__}")
    arguments.job(spark, arguments.tables).write.parquet(arguments.output)


if __name__ == "__main__":
    main()
