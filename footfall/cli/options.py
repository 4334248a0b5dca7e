"""Command declaration helpers and shared CLI options."""

import json
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.times import resolve_time
from footfall.jobs.enrich import PREVIEW_ROWS
from footfall.operators.periods import DEFAULT_SPAN, Period
from footfall.sources import files
from footfall.sources.topics import FolderTopic, KafkaTopic, StartPosition, Topic
from footfall.streaming.running import EVERY_MINUTE, AVAILABLE_NOW

Option = Callable[[ArgumentParser], object]
Action = Callable[[SparkSession, Namespace], None]

TOKEN_ENV_VAR = "FOOTFALL_TOKEN"

_PERIOD_FACTORIES = {"cumulative": Period.cumulative, "trailing": Period.trailing}


@dataclass(frozen=True)
class Command:
    name: str
    summary: str
    options: tuple[Option, ...]
    run: Action


def command(name: str, *options: Option) -> Callable[[Action], Command]:
    """Turn the decorated function into a command, using its docstring as the help text."""
    return lambda func: Command(name, func.__doc__, options, func)


def option(*flags: str, **kwargs: object) -> Option:
    return lambda parser: parser.add_argument(*flags, **kwargs)


def path(name: str, help_text: str) -> Option:
    return option(f"--{name}", required=True, metavar="PATH", help=help_text)


def hours(text: str) -> timedelta:
    duration = timedelta(hours=float(text))
    if duration <= timedelta(0):
        raise ValueError(f"{text} is not a positive number")
    return duration


def start_position(text: str) -> StartPosition:
    if text in ("earliest", "latest"):
        return text
    if text.startswith("{"):
        return {
            int(partition): int(offset)
            for partition, offset in json.loads(text).items()
        }
    return resolve_time(text)


def key_and_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def token_option(parser: ArgumentParser) -> None:
    token = os.environ.get(TOKEN_ENV_VAR)
    help_text = f"the token that requests must carry; better given in ${TOKEN_ENV_VAR}"
    parser.add_argument("--token", default=token, required=not token, help=help_text)


def topic_options(parser: ArgumentParser) -> None:
    backend_group = parser.add_mutually_exclusive_group(required=True)
    backend_group.add_argument(
        "--brokers", metavar="HOST:PORT,...", help="the Kafka brokers"
    )
    backend_group.add_argument(
        "--topic-dir", metavar="PATH", help="a folder that stands in for the topic"
    )
    parser.add_argument(
        "--topic", default=KafkaTopic.name, help="the Kafka topic (%(default)s)"
    )
    parser.add_argument(
        "--kafka-option",
        type=key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="an option of Spark's Kafka connector; may be repeated",
    )


def topic_from_args(args: Namespace) -> Topic:
    if args.topic_dir:
        return FolderTopic(args.topic_dir)
    return KafkaTopic(args.brokers, args.topic, dict(args.kafka_option))


def stream_options(parser: ArgumentParser) -> None:
    path("checkpoint", "where the stream records its progress")(parser)
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--trigger",
        default=EVERY_MINUTE,
        metavar="INTERVAL",
        help="between batches (%(default)s)",
    )
    trigger_group.add_argument(
        "--once",
        dest="trigger",
        action="store_const",
        const=AVAILABLE_NOW,
        help="process the input that is there, then stop",
    )


def time_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--processing-time",
        type=resolve_time,
        metavar="TIME",
        help="ISO 8601, in UTC unless it has a zone, or epoch seconds (now)",
    )
    parser.add_argument(
        "--span", type=hours, default=DEFAULT_SPAN, metavar="HOURS", help="(3)"
    )


def period_options(parser: ArgumentParser) -> None:
    time_options(parser)
    parser.add_argument(
        "--count",
        choices=_PERIOD_FACTORIES,
        default="cumulative",
        help="count all history up to a span after the processing time, or the span before it",
    )


def period_from_args(args: Namespace) -> Period:
    return _PERIOD_FACTORIES[args.count](args.processing_time, args.span)


def output_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", metavar="PATH", help="write the result to a new Parquet table"
    )


def deliver(df: DataFrame, args: Namespace) -> None:
    """Write the DataFrame to `--output` as Parquet if set; otherwise show a preview."""
    if args.output:
        files.write_parquet(df, args.output)
    else:
        df.show(PREVIEW_ROWS, truncate=False)
