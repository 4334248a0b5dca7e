"""Find users with similar category sets using an exact similarity join with prefix filtering.

With categories sorted by ascending frequency, two similar sets must share an item in their
prefixes. Only prefixes are joined, so ubiquitous categories generate no candidates. Identical sets
are deduplicated first, and length, positional and bitmap filters prune most candidates in the join.

A first pass within small buckets resolves users who have many lookalikes, avoiding an all-pairs
comparison of dense clusters. A second pass finds every pair that is still needed. For popular
categories it compares sets locally and emits only each user's top matches.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.frames import shuffle_join, top_per_group
from footfall.operators.affinity import get_distinct_visits
from footfall.operators.crowds import EPSILON, find_top_matches_by_item
from footfall.operators.tiles import TILE_SIZE, tiled_join
from footfall.workspace import store

INITIAL_BUCKET_SIZE = 32
CHUNK_SIZE = 4_096

# Number of tiers used to break ties between items of equal frequency.
_NUM_TIERS = 64
# Maximum set suffix length attached to a visit row. Longer ones are compared in chunks.
_MOST_CARRIED = 256

_PAIR_KEYS = ["user_id", "similar_user_id"]
_BITMAP_COLUMNS = [f"word_{index}" for index in range(4)]
_OTHER_SIDE_ALIASES = {"user_id": "similar_user_id"} | {
    name: f"other_{name}" for name in ("size", "rest", *_BITMAP_COLUMNS)
}


def _summarize_sets(visits: DataFrame) -> DataFrame:
    """Return the `size`, 128-bit `digest` and bitmap (one bit per item) of each user's set."""
    word_index = F.pmod(F.shiftright("item", 6), len(_BITMAP_COLUMNS))
    bit_mask = F.expr("1L << int(item & 63)")
    bitmap_words = [
        F.bit_or(F.when(word_index == index, bit_mask).otherwise(0)).alias(name)
        for index, name in enumerate(_BITMAP_COLUMNS)
    ]
    digest = F.array(F.bit_xor("item"), F.bit_xor(F.xxhash64("item"))).alias("digest")
    return visits.groupBy("user_id").agg(
        F.count("*").alias("size"), digest, *bitmap_words
    )


def _get_shared_item_visits(visits: DataFrame) -> DataFrame:
    """Return visits to items that occur in more than one set.

    Adds the item frequency as `audience`, and a `tier` that sorts the rarest items first.
    """
    item_counts = (
        visits.groupBy("item")
        .agg(F.count("*").alias("audience"))
        .filter("audience > 1")
    )
    tier = F.col("audience") * _NUM_TIERS + F.pmod("item", _NUM_TIERS)
    return visits.drop("size").join(store(item_counts), "item").withColumn("tier", tier)


def _collect_most_common_items(shared_visits: DataFrame) -> DataFrame:
    """Collect up to `_MOST_CARRIED` items per user, most frequent first."""
    ranked = top_per_group(
        shared_visits, ["user_id"], [F.desc("tier"), "item"], _MOST_CARRIED
    )
    items = F.sort_array(F.collect_list(F.struct("rank", "item")))["item"]
    return ranked.groupBy("user_id").agg(items.alias("items"))


def _build_prefixes(
    shared_visits: DataFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Return each set's prefix: the items that could be the rarest one shared with a match.

    `rest` is the suffix length, counted from the item's tier. Tiers are sorted instead of items
    because even a crawler's set has few of them.
    """
    suffix_length = F.sum("count").over(
        Window.partitionBy("user_id").orderBy(F.desc("tier"))
    )
    tiers = (
        shared_visits.groupBy("user_id", "tier")
        .count()
        .withColumn("rest", suffix_length)
        .join(sets, "user_id")
    )
    prefix_tiers = tiers.filter(F.col("rest") >= threshold * F.col("size") - EPSILON)
    return shared_visits.join(prefix_tiers, ["user_id", "tier"]).select(
        "item", "audience", *_OTHER_SIDE_ALIASES
    )


def _get_smaller_set_prefixes(prefixes: DataFrame, threshold: float) -> DataFrame:
    """Return the shorter prefixes needed for a pair's smaller set, aliased for the self-join."""
    min_overlap = 2 * threshold / (1 + threshold) * F.col("size") - EPSILON
    return (
        prefixes.filter(F.col("rest") >= min_overlap)
        .drop("audience")
        .withColumnsRenamed(_OTHER_SIDE_ALIASES)
    )


def _pair_within_buckets(
    prefixes: DataFrame, threshold: float, cell_size: int
) -> DataFrame:
    """Self-join visits on item within hash buckets of up to roughly `cell_size` users."""
    num_buckets = F.ceil(F.col("audience") / cell_size)
    bucketed = prefixes.withColumn(
        "cell", F.pmod(F.xxhash64("user_id", "item"), num_buckets)
    )
    return bucketed.join(
        _get_smaller_set_prefixes(bucketed, threshold), ["item", "cell"]
    )


def _flag_visits(
    prefixes: DataFrame, resolved_users: DataFrame, is_popular: Column
) -> DataFrame:
    """Add the flags `served` (user has enough matches) and `in_crowd` (compared locally)."""
    flags = resolved_users.select("user_id", F.lit(True).alias("served"))
    flagged_visits = prefixes.join(flags, "user_id", "left").fillna(False, "served")
    return flagged_visits.withColumn(
        "in_crowd", is_popular & (F.col("rest") <= _MOST_CARRIED)
    )


def _pair_remaining_visits(
    flagged_visits: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Self-join visits on item, skipping pairs where both are `served` or both are `in_crowd`."""
    flags = ["served", "in_crowd"]
    smaller_prefixes = _get_smaller_set_prefixes(flagged_visits, threshold)
    for flag in flags:
        allowed_values = F.when(F.col(flag), F.lit([False])).otherwise(
            F.lit([False, True])
        )
        smaller_prefixes = smaller_prefixes.withColumn(flag, F.explode(allowed_values))
    return tiled_join(flagged_visits, smaller_prefixes, ["item", *flags], tile_size)


def _filter_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    """Return the distinct pairs, larger set first, that pass the positional and bitmap filters.

    Each bit that differs between two bitmaps implies an item found in only one of the sets.
    """
    size = F.col("size")
    other_size = F.col("other_size")
    is_ordered = (size > other_size) | (size == other_size) & (
        F.col(_PAIR_KEYS[0]) < F.col(_PAIR_KEYS[1])
    )
    hamming_distance = sum(
        F.bit_count(F.col(word).bitwiseXOR(F.col(_OTHER_SIDE_ALIASES[word])))
        for word in _BITMAP_COLUMNS
    )
    max_overlap = F.least(
        "rest", "other_rest", (size + other_size - hamming_distance) / 2
    )
    min_overlap = threshold / (1 + threshold) * (size + other_size) - EPSILON
    return (
        candidates.filter(is_ordered & (max_overlap >= min_overlap))
        .select(*_PAIR_KEYS, size, other_size)
        .distinct()
    )


def _chunk_count(size: Column, piece_size: int) -> Column:
    return F.pow(2, F.ceil(F.log2(F.ceil(size / piece_size)))).cast("int")


def _chunk_sets(visits: DataFrame, threshold: float, piece_size: int) -> DataFrame:
    """Split each user's set into bounded chunks, once per chunk count that a match could need."""
    size = F.col("size")
    min_chunks = _chunk_count(size, piece_size)
    max_chunks = _chunk_count(size / threshold + 1, piece_size)
    chunk_counts = F.filter(
        F.lit([2**power for power in range(31)]),
        lambda n: n.between(min_chunks, max_chunks),
    )
    return (
        visits.withColumn(
            "pieces",
            F.explode(F.when(max_chunks == 1, F.lit([1])).otherwise(chunk_counts)),
        )
        .groupBy("user_id", "pieces", F.pmod("item", "pieces").alias("piece"))
        .agg(F.collect_list("item").alias("items"))
    )


def _verify_pairs(
    pairs: DataFrame, chunks: DataFrame, threshold: float, piece_size: int
) -> DataFrame:
    """Return the pairs whose exact `jaccard` similarity is at least `threshold`."""
    other_chunks = chunks.toDF("similar_user_id", "pieces", "piece", "other_items")
    overlap = F.sum(F.size(F.array_intersect("items", "other_items")))
    return (
        pairs.withColumn(
            "pieces", _chunk_count(F.greatest("size", "other_size"), piece_size)
        )
        .join(chunks, ["user_id", "pieces"])
        .join(other_chunks, ["similar_user_id", "pieces", "piece"])
        .groupBy(*_PAIR_KEYS, "size", "other_size")
        .agg(
            (overlap / (F.col("size") + F.col("other_size") - overlap)).alias("jaccard")
        )
        .filter(F.col("jaccard") >= threshold)
        .select(*_PAIR_KEYS, "jaccard")
    )


def _select_top_matches(matches: DataFrame, max_matches: int) -> DataFrame:
    return top_per_group(
        matches, ["user_id"], [F.desc("jaccard"), "similar_user_id"], max_matches
    )


def _expand_matches_to_users(
    set_matches: DataFrame, users: DataFrame, sets: DataFrame, max_matches: int
) -> DataFrame:
    """Expand matches between deduplicated sets into matches between their users."""
    members = store(
        users.select("digest", F.col("user_id").alias("member")).join(sets, "digest")
    )
    members = members.select("user_id", "member")
    top_members = top_per_group(members, ["user_id"], ["member"], max_matches + 1).drop(
        "rank"
    )
    self_matches = sets.select("user_id", "user_id", F.lit(1.0))
    candidates = set_matches.union(self_matches).join(
        top_members.toDF("similar_user_id", "offer"), "similar_user_id"
    )
    pairs = members.join(store(candidates), "user_id").filter(
        F.col("member") != F.col("offer")
    )
    top_matches = _select_top_matches(
        pairs.select("member", "offer", "jaccard").toDF(*_PAIR_KEYS, "jaccard"),
        max_matches,
    )
    return users.select("user_id").join(top_matches.drop("rank"), "user_id", "left")


def lookalikes(
    events: DataFrame,
    max_matches: int = 5,
    threshold: float = 0.5,
    min_categories: int = 5,
    cell_size: int = INITIAL_BUCKET_SIZE,
    piece_size: int = CHUNK_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """For each user, return up to `max_matches` other users whose category sets have a Jaccard
    similarity of at least `threshold` with theirs.

    Users with fewer than `min_categories` categories are excluded. A user without a match gets a
    single row with null match columns.
    """
    item = F.xxhash64("event_category").alias("item")
    visits = store(get_distinct_visits(events).select("user_id", item))
    users = store(_summarize_sets(visits).filter(F.col("size") >= min_categories))
    representative_id = F.min("user_id").alias("user_id")
    duplicate_count = (F.count("*") - 1).alias("twins")
    sets = store(
        users.groupBy("size", "digest", *_BITMAP_COLUMNS).agg(
            representative_id, duplicate_count
        )
    )
    visits = visits.join(sets.select("user_id", "size"), "user_id")
    chunks = store(_chunk_sets(visits, threshold, piece_size))
    shared_visits = store(_get_shared_item_visits(visits))
    prefixes = store(_build_prefixes(shared_visits, sets, threshold))

    def find_matches(candidates: DataFrame) -> DataFrame:
        verified = _verify_pairs(
            _filter_candidates(candidates, threshold), chunks, threshold, piece_size
        )
        return verified.select(
            F.stack(F.lit(2), *_PAIR_KEYS, *reversed(_PAIR_KEYS)).alias(*_PAIR_KEYS),
            "jaccard",
        )

    first_pass = store(
        _select_top_matches(
            find_matches(_pair_within_buckets(prefixes, threshold, cell_size)),
            max_matches,
        )
    )
    partial_counts = first_pass.select("user_id", F.lit(1).alias("found")).union(
        sets.select("user_id", "twins")
    )
    match_counts = partial_counts.groupBy("user_id").agg(F.sum("found").alias("found"))
    is_popular = F.col("audience") > tile_size
    flagged_visits = store(
        _flag_visits(
            prefixes, match_counts.filter(F.col("found") >= max_matches), is_popular
        )
    )
    popular_items = _collect_most_common_items(shared_visits.filter(is_popular))
    local_matches = find_top_matches_by_item(
        flagged_visits.filter("in_crowd"),
        popular_items,
        threshold,
        max_matches,
        tile_size,
    )
    second_pass = find_matches(
        _pair_remaining_visits(flagged_visits, threshold, tile_size)
    ).union(local_matches)
    grouped_pairs = (
        first_pass.drop("rank")
        .union(second_pass)
        .repartition("user_id")
        .groupBy(*_PAIR_KEYS)
    )
    top_matches = _select_top_matches(
        grouped_pairs.agg(F.max("jaccard").alias("jaccard")), max_matches
    )
    return _expand_matches_to_users(
        top_matches.drop("rank"), users, sets.select("digest", "user_id"), max_matches
    )
