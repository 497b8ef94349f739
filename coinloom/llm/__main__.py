"""Run one corpus job on a data directory and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from coinloom.llm import jobs
from coinloom.session import build_session
from coinloom.sources.workspace import scratch_scope

JOBS = {
    name: job
    for name, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m coinloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job).splitlines()[0]
        )
        subparser.add_argument("--data", required=True, help="folder with the tables")
        subparser.add_argument(
            "--save", required=True, help="new folder for the result"
        )
    arguments = parser.parse_args(argv)
    with scratch_scope():
        result_df = JOBS[arguments.job](build_session(arguments.job), arguments.data)
        result_df.write.parquet(arguments.save)


if __name__ == "__main__":
    main()
