"""Run one corpus job over a folder of tables and write its result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tierhouse.llm import jobs
from tierhouse.session import build_session

JOBS = (
    jobs.near_duplicate_groups,
    jobs.deduplicated_texts,
    jobs.benchmark_leaks,
    jobs.quality_rule_report,
    jobs.quality_scores,
    jobs.toxicity_scores,
    jobs.personal_data_report,
    jobs.credential_findings,
    jobs.piece_digests,
    jobs.shard_assignment,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("tierhouse.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("``", "")
        )
        subparser.add_argument(
            "inputs",
            help="the folder with documents.parquet, and the other tables that the job needs",
        )
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
