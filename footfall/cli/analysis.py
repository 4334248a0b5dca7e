"""Analysis commands that query data without modifying it."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from datetime import date, datetime, timedelta
from inspect import Parameter, signature
from textwrap import fill

from pyspark.sql import SparkSession

from footfall.cli.options import (
    command,
    deliver,
    hours,
    key_and_value,
    option,
    output_options,
    path,
    time_options,
)
from footfall.functions.times import TimeArgument, resolve_time
from footfall.jobs.reporting import REPORT_DIR_KEY
from footfall.operators.periods import Period, filter_events_in_period
from footfall.plans import Query, discover_queries
from footfall.session import settings
from footfall.sources.lake import read_lake

# Parsers for `--set` values, keyed by the parameter's type annotation.
_ARGUMENT_PARSERS = {
    TimeArgument: resolve_time,
    datetime: resolve_time,
    date: date.fromisoformat,
    timedelta: hours,
    float: float,
    int: int,
    str: str,
}


@command("recent", path("lake", "the lake"), time_options, output_options)
def _recent(spark: SparkSession, args: Namespace) -> None:
    """Fetch events in a trailing time window, scanning only the relevant date partitions."""
    period = Period.trailing(args.processing_time, args.span)
    deliver(filter_events_in_period(read_lake(spark, args.lake), period), args)


def _get_query_parameters(query: Query) -> dict[str, Parameter]:
    """Return a query's parameters, excluding the Spark session and data directory."""
    return dict(list(signature(query).parameters.items())[2:])


def _format_query_help(name: str, query: Query) -> str:
    entry = f"{name:28}{query.__doc__.splitlines()[0]}"
    if parameters := _get_query_parameters(query):
        entry += f" [{', '.join(parameters)}]"
    return fill(entry, 100, subsequent_indent=" " * 28)


def _query_name(parser: ArgumentParser) -> None:
    queries = discover_queries()
    parser.add_argument(
        "name", choices=queries, metavar="NAME", help="one of the queries below"
    )
    parser.formatter_class = RawDescriptionHelpFormatter
    parser.epilog = "\n".join(
        _format_query_help(name, query) for name, query in queries.items()
    )


def _parse_query_arguments(query: Query, raw_args: dict[str, str]) -> dict[str, object]:
    parameters = _get_query_parameters(query)
    if unknown := raw_args.keys() - parameters.keys():
        raise ValueError(
            f"{query.__name__} takes {list(parameters)}, not {sorted(unknown)}"
        )
    return {
        name: _ARGUMENT_PARSERS[parameters[name].annotation](text)
        for name, text in raw_args.items()
    }


@command(
    "query",
    _query_name,
    path("data-dir", "the folder of input tables"),
    output_options,
    option(
        "--reports",
        metavar="PATH",
        help="keep side reports, such as a model's quality, here",
    ),
    option(
        "--set",
        type=key_and_value,
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="one of the query's parameters, listed in brackets; a span is in hours",
    ),
)
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named report, model or job simulation on a directory of input tables."""
    query = discover_queries()[args.name]
    query_kwargs = _parse_query_arguments(query, dict(args.set))
    with settings(spark, {REPORT_DIR_KEY: args.reports} if args.reports else {}):
        deliver(query(spark, args.data_dir, **query_kwargs), args)


COMMANDS = (_recent, _query)
