"""Frequent itemset mining over the categories that a user visits on the same day."""

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.frames import drop_null_rows
from footfall.functions.times import utc_date
from footfall.session import shuffle_partitions
from footfall.workspace import store, store_with_metrics


def _extend_patterns(patterns: DataFrame) -> DataFrame:
    """Extend the `categories` prefix by each item in `rest`, keeping later items as the suffix."""
    exploded = patterns.select("*", F.posexplode("rest").alias("index", "item"))
    return exploded.filter(F.col("index") + 1 < F.size("rest")).select(
        F.array_append("categories", F.col("item")).alias("categories"),
        F.slice("rest", F.col("index") + 2, F.size("rest")).alias("rest"),
        "baskets",
    )


def find_frequent_itemsets(
    events: DataFrame,
    min_support: float = 0.005,
    min_baskets: int = 5,
    max_size: int = 5,
) -> DataFrame:
    """Return frequent itemsets of 2 to `max_size` categories, using one basket per user and day.

    Patterns grow one item at a time, and infrequent extensions are pruned. Infrequent categories
    are dropped before baskets are collected, which bounds basket size by the mean size divided by
    `min_support`. MLlib's FP-growth has no itemset size limit, so a single high-volume user would
    make it enumerate every subset of the categories common to their baskets.
    """
    basket_keys = ["user_id", "day"]
    items = store(
        drop_null_rows(events, "user_id", "event_time", "event_category")
        .select("user_id", utc_date("event_time"), "event_category")
        .toDF(*basket_keys, "item")
        .distinct()
    )
    num_baskets = items.select(*basket_keys).distinct().count()
    is_frequent = F.col("baskets") >= max(
        min_baskets, ceil(num_baskets * Fraction(str(min_support)))
    )

    frequent_items = store(
        items.groupBy("item").agg(F.count("*").alias("baskets")).filter(is_frequent)
    )
    patterns = store(
        items.join(frequent_items, "item", "semi")
        .groupBy(*basket_keys)
        .agg(F.sort_array(F.collect_list("item")).alias("rest"))
        .filter(F.size("rest") > 1)
        .groupBy("rest")
        .agg(F.count("*").alias("baskets"))
        .repartition(shuffle_partitions(events.sparkSession), "rest")
    ).withColumn("categories", F.array().cast("array<string>"))

    levels = []
    for _ in range(2, max_size + 1):
        patterns = _extend_patterns(patterns)
        extensions, metrics = store_with_metrics(
            patterns.select("categories", F.explode("rest").alias("item"), "baskets")
            .groupBy("categories", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .filter(is_frequent),
            found=F.count("*"),
        )
        levels.append(extensions)
        if not metrics["found"]:
            break
        allowed_items = extensions.groupBy("categories").agg(
            F.collect_list("item").alias("allowed")
        )
        patterns = patterns.join(
            allowed_items.filter(F.size("allowed") > 1), "categories"
        )
        patterns = patterns.withColumn("rest", F.array_intersect("rest", "allowed"))

    itemset = F.array_append("categories", F.col("item"))
    return reduce(DataFrame.unionByName, levels).select(
        itemset.alias("categories"),
        F.size(itemset).alias("set_size"),
        "baskets",
        F.try_divide("baskets", F.lit(num_baskets)).alias("support"),
    )
