"""Synthetic traffic for load tests, deterministic for a given seed regardless of partitioning."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import EPOCH, TimeArgument, to_micros, resolve_time

# Each field is sampled independently and uniformly from these values. User IDs start at 1.
USERS = 6
APP_NAMES = ("product_1", "product_2", "product_3")
EVENT_ACTIONS = ("page_view", "button_click", "scroll", None)
EVENT_CATEGORIES = ("category_1", "category_2", "category_3")
EVENT_VALUES = (5, 8, 12, 37, 54, None)


def generate_arrivals(
    spark: SparkSession,
    count: int,
    start: TimeArgument = None,
    interval: timedelta = timedelta(milliseconds=1),
) -> DataFrame:
    """Generate `count` rows of `request_id` and `received_at`, evenly spaced from `start`."""
    received_micros = to_micros(resolve_time(start) - EPOCH) + F.col("id") * to_micros(
        interval
    )
    return spark.range(count).select(
        F.col("id").alias("request_id"),
        F.timestamp_micros(received_micros).alias("received_at"),
    )


def generate_requests(
    arrivals: DataFrame, token: str, num_users: int = USERS, seed: int = 0
) -> DataFrame:
    """Generate a request log with a valid synthetic event per `request_id` and `received_at`."""

    def sample_index(field: str, num_choices: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(f"{seed}:{field}"), "request_id"), num_choices
        ).cast("int")

    def sample_value(field: str, values: Sequence[str | int | None]) -> Column:
        return F.lit(list(values))[sample_index(field, len(values))].alias(field)

    event = F.struct(
        (sample_index("user_id", num_users) + 1).alias("user_id"),
        sample_value("app_name", APP_NAMES),
        sample_value("event_action", EVENT_ACTIONS),
        sample_value("event_category", EVENT_CATEGORIES),
        sample_value("event_value", EVENT_VALUES),
    )
    body = F.to_json(event, {"ignoreNullFields": "false"}).alias("body")
    return arrivals.select(
        "request_id", "received_at", F.lit(token).alias("x_token"), body
    )
