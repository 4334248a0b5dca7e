"""The `footfall` CLI, with one subcommand per job. A failed job exits with an error."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from footfall.cli import analysis, stages, streams, upkeep
from footfall.session import build_session
from footfall.workspace import scratch_scope


def build_parser() -> ArgumentParser:
    parser = ArgumentParser("footfall", description="Clickstream jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (
        *stages.COMMANDS,
        *upkeep.COMMANDS,
        *streams.COMMANDS,
        *analysis.COMMANDS,
    ):
        subparser = subparsers.add_parser(
            command.name, help=command.summary, description=command.summary
        )
        for add_option in command.options:
            add_option(subparser)
        subparser.set_defaults(run=command.run)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a command in the given Spark session or a new one, then clean up its scratch files."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("footfall").setLevel(logging.INFO)
    with scratch_scope():
        args.run(spark or build_session(), args)
