"""CLI entry point. Run ``python -m viewtally COMMAND`` or pass the package's ``__main__.py`` to ``spark-submit``."""

import argparse
import logging
from collections.abc import Sequence

from viewtally.cli.commands import COMMANDS
from viewtally.cli.options import UsageError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse arguments and run the command. Exceptions propagate so the process exits with a non-zero status."""
    parser = argparse.ArgumentParser(
        prog="viewtally", description="Banner-view reporting on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for add_option in options:
            add_option(subparser)
    arguments = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("viewtally").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except UsageError as error:
        parser.error(str(error))
