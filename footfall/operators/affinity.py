"""Exact audience overlap between categories, without a quadratic self-join on crawler visits.

A *light* user visits a bounded number of categories, so each of their visits produces a bounded
number of pairs. A *heavy* user, such as the shared id of signed-out visitors, may have visited all
of them. Heavy users are indexed by descending category count, and each category stores its heavy
users in a bitmap of 64-bit words. The first word, `mask`, covers the 64 heaviest: the *crawlers*.

Exact counts over light users alone, and over crawlers alone, give a threshold that a related
category must reach. Other heavy users are joined only where a pair could still reach it, and the
bitmaps then complete the counts. Every join that can fan out is split into tiles of categories.

Until the last step, `category` is a numeric surrogate key that sorts like the category name.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.frames import drop_null_rows, top_per_group
from footfall.operators.stretches import rank_by_count
from footfall.operators.tiles import TILE_SIZE, tiled_join
from footfall.session import shuffle_partitions
from footfall.workspace import store

LIGHT_USER_LIMIT = 100

# Maximum number of heavy users per category that prefix filtering skips when finding candidates.
_MAX_SKIPPED = 64

# Each mask is first compared with this many of the densest masks to get a pruning threshold.
_NUM_PROBES = 64

_WORD_BITS = 64
_PAIR_KEYS = ["category", "related"]


def get_distinct_visits(events: DataFrame) -> DataFrame:
    """Return the distinct non-null (`user_id`, `event_category`) pairs."""
    visits = drop_null_rows(events, "user_id", "event_category")
    return visits.select("user_id", "event_category").distinct()


def _index_heavy_users(visits: DataFrame, narrow_limit: int) -> DataFrame:
    """Assign each heavy user an index (`number`) and a bitmap position (`word` and `bit`)."""
    heavy_users = store(
        visits.groupBy("user_id").count().filter(F.col("count") > narrow_limit)
    )
    ranked = rank_by_count(heavy_users, "count", "user_id")
    indexed = ranked.selectExpr("user_id", "rank - 1 AS number")
    position = (
        f"number div {_WORD_BITS} AS word",
        f"1L << int(number % {_WORD_BITS}) AS bit",
    )
    return store(indexed.selectExpr("*", *position))


def _count_shared_bits(bits: str, other_bits: Column | str) -> Column:
    other_bits = F.col(other_bits) if isinstance(other_bits, str) else other_bits
    return F.bit_count(F.col(bits).bitwiseAND(other_bits))


def _index_categories(visits: DataFrame, min_audience: int) -> DataFrame:
    """Compute each category's id, `audience` size, crawler `mask` and heavy user summary.

    `broad_users` is the number of heavy users, and `signature` is a hash of that set of users.
    """
    is_heavy = F.col("number").isNotNull()
    hashes = [
        F.bit_xor(F.when(is_heavy, F.xxhash64(F.lit(seed), "user_id")))
        for seed in range(2)
    ]
    return (
        visits.groupBy("event_category")
        .agg(
            F.count("*").alias("audience"),
            F.count("number").alias("broad_users"),
            F.bit_or(F.when(F.col("word") == 0, F.col("bit")).otherwise(0)).alias(
                "mask"
            ),
            F.struct(*hashes).alias("signature"),
        )
        .filter(F.col("audience") >= min_audience)
        .orderBy("event_category")
        .withColumn("category", F.monotonically_increasing_id())
    )


def _count_shared_light_users(light_visits: DataFrame) -> DataFrame:
    """Count the light users `shared` by each ordered category pair, omitting pairs with none."""
    by_user = light_visits.repartition(
        shuffle_partitions(light_visits.sparkSession), "user_id"
    )
    baskets = by_user.groupBy("user_id").agg(
        F.sort_array(F.collect_list("category")).alias("seen")
    )
    pair_counts = store(
        baskets.select("seen", F.posexplode("seen").alias("index", "a"))
        .select(
            "a",
            F.explode(F.slice("seen", F.col("index") + 2, F.size("seen"))).alias("b"),
        )
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"))
    )
    return pair_counts.union(pair_counts.select("b", "a", "shared")).toDF(
        *_PAIR_KEYS, "shared"
    )


def _count_shared_crawlers(
    categories: DataFrame, top_k: int, min_shared: int, tile_size: int
) -> DataFrame:
    """Find each category's `top_k` related categories by number of `shared` crawlers.

    No other pair can reach the top k on crawlers alone. Only distinct masks are compared, and the
    join drops pairs below the threshold obtained from the probe masks.
    """
    crawled = categories.filter(F.bit_count("mask") >= min_shared).select(
        "category", "mask"
    )
    top_per_mask = store(top_per_group(crawled, ["mask"], ["category"], top_k + 1))
    masks = top_per_mask.filter(F.col("rank") == 1).select(
        "mask", F.lit(0).alias("word")
    )
    densest_masks = (
        masks.orderBy(F.bit_count("mask").desc()).limit(_NUM_PROBES).collect()
    )
    probes = F.lit([str(row.mask) for row in densest_masks]).cast("array<long>")
    scores = F.sort_array(
        F.transform(probes, lambda probe: _count_shared_bits("mask", probe)), asc=False
    )
    thresholds = store(
        masks.withColumn("bar", F.greatest(F.get(scores, top_k), F.lit(min_shared)))
    )

    pairs = tiled_join(
        thresholds, masks.toDF("other_mask", "word"), ["word"], tile_size
    )
    pairs = pairs.withColumn("shared", _count_shared_bits("mask", "other_mask")).filter(
        "shared >= bar"
    )
    candidates = pairs.join(
        top_per_mask.drop("rank").toDF("related", "other_mask"), "other_mask"
    )
    top_matches = top_per_group(
        candidates, ["mask"], [F.desc("shared"), "related"], top_k + 1
    )
    related = crawled.join(store(top_matches), "mask").filter(
        F.col("category") != F.col("related")
    )
    return related.select(*_PAIR_KEYS, "shared")


def _with_top_k_threshold(
    categories: DataFrame, counts: DataFrame, top_k: int, min_shared: int
) -> DataFrame:
    """Add `bar`, a lower bound on the shared users needed to enter each category's top k.

    `counts` may contain a pair twice, for disjoint sets of users.
    """
    pair_counts = counts.groupBy(*_PAIR_KEYS).agg(F.sum("shared").alias("shared"))
    top_pairs = top_per_group(pair_counts, ["category"], [F.desc("shared")], top_k)
    threshold = F.greatest("shared", F.lit(min_shared)).alias("bar")
    kth_pairs = top_pairs.filter(F.col("rank") == top_k)
    return categories.join(kth_pairs, "category", "left").select(
        *categories.columns, threshold
    )


def _find_heavy_user_candidates(
    heavy_visits: DataFrame,
    thresholds: DataFrame,
    top_k: int,
    min_shared: int,
    tile_size: int,
) -> DataFrame:
    """Find pairs that could reach the threshold on heavy users alone, at least one a non-crawler.

    Uses prefix filtering: a match must share `bar` heavy users, so it is still found after skipping
    the `bar` - 1 heaviest. Among categories with identical heavy users, only the first few by name
    can win the tie-break.
    """
    non_crawlers = heavy_visits.filter(F.col("word") > 0).select("category", "number")
    thresholds = thresholds.withColumn(
        "others", F.col("broad_users") - F.bit_count("mask")
    )
    viable = non_crawlers.join(
        thresholds.filter(F.col("broad_users") >= F.col("bar")), "category"
    )
    heaviest = top_per_group(viable, ["category"], ["number"], _MAX_SKIPPED)
    skipped = heaviest.filter(F.bit_count("mask") + F.col("rank") < F.col("bar"))
    left = viable.join(skipped, ["category", "number"], "anti")
    left = store(left.select("number", "category", "mask", "others", "bar"))

    eligible = thresholds.filter(F.col("broad_users") >= min_shared)
    top_per_signature = top_per_group(
        eligible, ["broad_users", "signature"], ["category"], top_k + 1
    )
    right = non_crawlers.join(top_per_signature, "category").select(
        "number", "category", "mask", "others"
    )
    right = store(right.toDF("number", "related", "other_mask", "other_others"))
    upper_bound = _count_shared_bits("mask", "other_mask") + F.least(
        "others", "other_others"
    )
    pairs = tiled_join(left, right, ["number"], tile_size)
    return pairs.filter(
        (F.col("category") != F.col("related")) & (upper_bound >= F.col("bar"))
    )


def _add_heavy_user_counts(candidates: DataFrame, heavy_visits: DataFrame) -> DataFrame:
    """Add each candidate pair's shared heavy users to its `shared` count of light users."""
    bitmaps = store(
        heavy_visits.groupBy("category", "word").agg(F.bit_or("bit").alias("bits"))
    )
    heavy_count = F.zeroifnull(F.sum(_count_shared_bits("bits", "other_bits")))
    return (
        candidates.join(bitmaps, "category", "left")
        .join(
            bitmaps.toDF("related", "word", "other_bits"), ["related", "word"], "left"
        )
        .groupBy(*_PAIR_KEYS)
        .agg((F.max("shared") + heavy_count).alias("shared"))
    )


def find_related_categories(
    events: DataFrame,
    top_k: int = 5,
    min_shared: int = 3,
    narrow_limit: int = LIGHT_USER_LIMIT,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return each category's `top_k` related categories, ranked by number of shared users.

    Pairs with fewer than `min_shared` shared users are excluded.
    """
    visits = store(get_distinct_visits(events))
    visits = visits.join(_index_heavy_users(visits, narrow_limit), "user_id", "left")
    categories = store(_index_categories(visits, min_shared))
    visits = visits.join(
        categories.select("event_category", "category"), "event_category"
    )
    heavy_visits = store(
        drop_null_rows(visits, "number").select("category", "number", "word", "bit")
    )

    light_counts = _count_shared_light_users(visits.filter(F.col("number").isNull()))
    crawler_counts = _count_shared_crawlers(categories, top_k, min_shared, tile_size)
    partial_counts = light_counts.union(crawler_counts).filter(
        F.col("shared") > min_shared
    )
    thresholds = store(
        _with_top_k_threshold(categories, partial_counts, top_k, min_shared)
    )
    can_qualify = F.col("shared") + F.col("broad_users") >= F.col("bar")
    light_pairs = (
        light_counts.join(thresholds, "category")
        .filter(can_qualify)
        .select(*_PAIR_KEYS, "shared")
    )
    heavy_pairs = _find_heavy_user_candidates(
        heavy_visits, thresholds, top_k, min_shared, tile_size
    )
    extra_pairs = (
        heavy_pairs.select(*_PAIR_KEYS)
        .union(crawler_counts.select(*_PAIR_KEYS))
        .withColumn("shared", F.lit(0))
    )
    candidates = (
        light_pairs.union(extra_pairs)
        .groupBy(*_PAIR_KEYS)
        .agg(F.max("shared").alias("shared"))
    )
    totals = _add_heavy_user_counts(candidates, heavy_visits).filter(
        F.col("shared") >= min_shared
    )

    category_lookup = categories.select(
        "category", "event_category", F.col("audience").cast("double")
    )
    return (
        top_per_group(
            totals, ["category"], [F.desc("shared"), "related"], top_k, "related_rank"
        )
        .join(category_lookup, "category")
        .join(
            category_lookup.toDF("related", "related_category", "other_audience"),
            "related",
        )
        .select(
            "event_category",
            "related_rank",
            "related_category",
            F.col("shared").alias("shared_users"),
            (
                F.col("shared") / F.sqrt(F.col("audience") * F.col("other_audience"))
            ).alias("cosine"),
        )
    )
