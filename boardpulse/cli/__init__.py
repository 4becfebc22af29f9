"""The ``boardpulse`` CLI, with one subcommand for each job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from boardpulse.cli.commands import COMMANDS
from boardpulse.exceptions import BoardpulseError
from boardpulse.session import build_session

logger = logging.getLogger("boardpulse")


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="boardpulse",
        description="Load, validate and report on a forum's activity log.",
    )
    parser.add_argument(
        "--master", help="where Spark runs; by default spark-submit decides"
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="command"
    )
    for name, (handler, *option_groups) in COMMANDS.items():
        subparser = subcommands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return its exit code: 0 on success, 1 on a ``BoardpulseError``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        args.run(build_session(f"boardpulse {args.command}", args.master), args)
    except BoardpulseError as error:
        logger.error("%s", error, exc_info=error.__cause__)
        return 1
    return 0
