"""Test related categories, frequent itemsets and lookalikes against brute-force references."""

import math
import random
from collections import Counter, defaultdict
from collections.abc import Iterable
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from footfall.operators.affinity import find_related_categories
from footfall.operators.itemsets import find_frequent_itemsets
from footfall.operators.lookalikes import lookalikes
from footfall.operators.tiles import tiled_join
from tests.helpers import (
    assert_rows_equal,
    event,
    make_df,
    read_lake_rows,
    collect_rows,
    stage_totals,
)


def make_category_events(user_categories: dict[int, Iterable[str]]) -> list[tuple]:
    return [
        event(user=user, category=category)
        for user, categories in user_categories.items()
        for category in categories
    ]


def categories_by_user(rows: list[tuple]) -> dict[int, set[str]]:
    user_categories = defaultdict(set)
    for _, user, _, _, category, _ in rows:
        if user is not None and category is not None:
            user_categories[user].add(category)
    return user_categories


def random_category_sets() -> dict[int, list[str]]:
    """Generate categories per user: most have a few, some have many, three crawlers have all."""
    rng = random.Random(0)
    categories = [f"category-{i}" for i in range(80)]
    sizes = [
        *rng.choices(range(1, 9), k=100),
        *rng.choices(range(15, 50), k=8),
        80,
        80,
        80,
    ]
    return {
        user: rng.sample(categories[: 10 + 2 * size], size)
        for user, size in enumerate(sizes)
    }


def reference_related_categories(user_categories: dict[int, list[str]]) -> list[tuple]:
    pair_counts = Counter(
        (a, b)
        for categories in user_categories.values()
        for a in categories
        for b in categories
    )
    expected = []
    for category in {a for a, _ in pair_counts}:
        candidates = sorted(
            (-n, b)
            for (a, b), n in pair_counts.items()
            if a == category != b and n >= 3
        )
        expected += [
            (
                category,
                rank,
                other,
                -n,
                -n
                / math.sqrt(
                    pair_counts[category, category] * pair_counts[other, other]
                ),
            )
            for rank, (n, other) in enumerate(candidates[:5], start=1)
        ]
    return expected


@pytest.mark.parametrize("narrow_limit", [0, 5, 12, 100])
def test_related_categories_match_reference_for_any_narrow_limit(spark, narrow_limit):
    user_categories = random_category_sets()
    events = make_df(spark, make_category_events(user_categories))
    assert_rows_equal(
        find_related_categories(events, narrow_limit=narrow_limit),
        reference_related_categories(user_categories),
    )


@pytest.mark.parametrize("crawlers", [30, 90])
def test_related_categories_match_reference_for_high_cardinality_users(spark, crawlers):
    rng = random.Random(0)
    categories = [f"category-{i}" for i in range(240)]
    user_categories = {user: rng.sample(categories, 120) for user in range(crawlers)}
    events = make_df(spark, make_category_events(user_categories))
    assert_rows_equal(
        find_related_categories(events, tile_size=32),
        reference_related_categories(user_categories),
    )


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    left, right = (
        spark.range(300).selectExpr("0 AS key", f"id AS {side}") for side in "ab"
    )
    pairs = collect_rows(
        tiled_join(left, right, ["key"], 30).select("a", "b", F.spark_partition_id())
    )
    assert len(pairs) == len({pair[:2] for pair in pairs}) == 300**2
    assert max(
        Counter(partition_id for *_, partition_id in pairs).values()
    ) < 0.4 * len(pairs)


def test_frequent_itemsets_respect_max_size(spark):
    baskets = {
        user: categories
        for user, categories in random_category_sets().items()
        if len(categories) < 30
    }
    counts = Counter(
        itemset
        for categories in baskets.values()
        for size in (2, 3, 4)
        for itemset in combinations(sorted(categories), size)
    )
    expected = [
        (list(itemset), len(itemset), n, n / len(baskets))
        for itemset, n in counts.items()
        if n >= 3
    ]
    assert {size for _, size, *_ in expected} == {2, 3, 4}
    assert_rows_equal(
        find_frequent_itemsets(
            make_df(spark, make_category_events(baskets)), min_baskets=3, max_size=4
        ),
        expected,
    )


def assert_lookalikes(
    actual: list[tuple], user_categories: dict[int, set[str]]
) -> None:
    """Assert that each eligible user gets all valid matches, up to five, with exact Jaccard scores."""
    user_categories = {
        user: categories
        for user, categories in user_categories.items()
        if len(categories) >= 5
    }
    matches = defaultdict(dict)
    for user, other, jaccard in actual:
        matches[user][other] = jaccard
    assert matches.keys() == user_categories.keys() and sum(
        map(len, matches.values())
    ) == len(actual)

    expected_count = 0
    for user, categories in user_categories.items():
        scores = {
            other: len(categories & other_categories)
            / len(categories | other_categories)
            for other, other_categories in user_categories.items()
        }
        valid_matches = {
            other: score
            for other, score in scores.items()
            if score >= 0.5 and other != user
        }
        assert (
            matches[user] == {None: None}
            or matches[user].items() <= valid_matches.items()
        )
        assert len(matches[user]) <= 5
        expected_count += min(len(valid_matches), 5)
    assert sum(other is not None for _, other, _ in actual) == expected_count > 0


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_lookalikes_match_reference_on_lake_data(spark, request, tables):
    rows = read_lake_rows(request.getfixturevalue(tables))
    assert_lookalikes(
        collect_rows(lookalikes(make_df(spark, rows))), categories_by_user(rows)
    )


def test_lookalikes_handle_identical_sets_and_high_cardinality_users(spark):
    user_categories = random_category_sets() | {
        user: "abcde" for user in range(1000, 1300)
    }
    user_categories |= {
        -1: map(str, range(400)),
        -2: map(str, range(200)),
        -3: map(str, range(40, 440)),
    }
    rows = make_category_events(user_categories)
    actual = collect_rows(
        lookalikes(make_df(spark, rows), cell_size=2, piece_size=64, tile_size=8)
    )
    assert_lookalikes(actual, categories_by_user(rows))
    assert (-1, -3, 360 / 440) in actual


def test_categories_shared_by_all_users_add_no_candidate_pairs(spark, monkeypatch):
    def spy_tiled_join(*args):
        join_results.append(tiled_join(*args))
        return join_results[-1]

    join_results = []
    monkeypatch.setattr("footfall.operators.lookalikes.tiled_join", spy_tiled_join)
    user_categories = {
        user: [*"abcd", f"x{user}", f"y{user}", f"z{user // 2}"] for user in range(2000)
    }
    actual = lookalikes(make_df(spark, make_category_events(user_categories)))
    assert_rows_equal(actual, [(user, user ^ 1, 5 / 9) for user in user_categories])
    assert sum(pairs.count() for pairs in join_results) <= 2 * len(user_categories)


def test_lookalikes_avoid_shuffling_all_matches_in_dense_cluster(spark):
    rng = random.Random(0)
    categories = [f"category-{i}" for i in range(16)]
    actual = []
    user_categories = {user: set(rng.sample(categories, 8)) for user in range(1500)}
    match_count = sum(
        len(left & right) >= 6
        for left, right in combinations(user_categories.values(), 2)
    )
    events = make_df(spark, make_category_events(user_categories))
    shuffle_records = stage_totals(
        spark,
        lambda: actual.extend(
            collect_rows(lookalikes(events, cell_size=2, tile_size=256))
        ),
        "shuffleWriteRecords",
    )
    assert_lookalikes(actual, user_categories)
    assert max(shuffle_records) < match_count / 2


def test_lookalikes_are_consistent_across_comparison_strategies(spark, monkeypatch):
    rng = random.Random(0)
    categories = [f"category-{i}" for i in range(300)]
    sizes = [*rng.choices(range(5, 16), k=500), *rng.choices(range(150, 300), k=12)]
    user_categories = {
        user: rng.sample(categories[: 8 + size], size)
        for user, size in enumerate(sizes[:500])
    }
    user_categories |= {
        -user: rng.sample(categories, size)
        for user, size in enumerate(sizes[500:], start=1)
    }
    events = make_df(spark, make_category_events(user_categories))
    monkeypatch.setattr("footfall.operators.lookalikes._MOST_CARRIED", 200)
    assert_rows_equal(lookalikes(events, tile_size=4), collect_rows(lookalikes(events)))
