"""Run one corpus job on a directory of Parquet tables, and write the full result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from claimstar.llm import jobs
from claimstar.runtime.scratch import scratch_scope
from claimstar.runtime.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m claimstar.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("run_"):
            doc = inspect.getdoc(job)
            subparser = subparsers.add_parser(
                name.removeprefix("run_"), help=doc.replace("%", "%%"), description=doc
            )
            subparser.add_argument("data", help="folder of Parquet tables")
            subparser.add_argument(
                "output", help="folder for the result, which must not exist yet"
            )
            subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the chosen job, and remove its scratch tables once the result is written."""
    args = _parser().parse_args(argv)
    with scratch_scope():
        args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
