"""Provision, load, maintain and report on a claims warehouse."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from claimstar.cli import analysis, loading, streams, upkeep
from claimstar.cli.options import Command, print_metrics
from claimstar.jobs import all_jobs
from claimstar.runtime.scratch import scratch_scope
from claimstar.runtime.session import build_session


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="claimstar", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        doc = command.__doc__
        subparser = subparsers.add_parser(
            name, help=doc, description=doc, parents=parents
        )
        subparser.set_defaults(command=command)
        return subparser

    for module in (loading, upkeep, streams, analysis):
        module.add_commands(add_command)
    subparsers.add_parser("jobs", help="List the ready-made jobs.").set_defaults(
        command=None
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    if args.command is None:
        print_metrics({name: inspect.getdoc(job) for name, job in all_jobs().items()})
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("claimstar").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope():
        return 0 if args.command(spark, args) else 1
