"""Command-line entry point: `python -m dockwise COMMAND`."""

import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dockwise.cli.options import build_parser
from dockwise.errors import DockwiseError
from dockwise.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("dockwise").setLevel(logging.INFO)
    try:
        arguments.command(spark or build_session(dict(arguments.conf)), arguments)
    except DockwiseError as error:
        print(f"dockwise: {error}", file=sys.stderr)
        return 1
    return 0
