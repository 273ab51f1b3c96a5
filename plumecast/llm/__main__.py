"""Command-line interface for the corpus jobs: `python -m plumecast.llm`."""

import argparse
import inspect
import json
from collections.abc import Sequence

from plumecast.llm.jobs import JOBS
from plumecast.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="plumecast.llm", description="Training data for language models, on Spark."
    )
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=inspect.getdoc(job).splitlines()[0]
        )
        command.set_defaults(job=job)
        command.add_argument("data_dir")
        command.add_argument(
            "--options",
            type=json.loads,
            default={},
            metavar="JSON",
            help="keyword arguments",
        )
        command.add_argument(
            "--save", metavar="PATH", help="write the result as a new Parquet table"
        )
    args = parser.parse_args(argv)
    result = args.job(build_session(args.local), args.data_dir, **args.options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
