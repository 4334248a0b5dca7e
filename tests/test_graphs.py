"""Tests comparing graph and Markov chain algorithms with reference results on edge-case graphs."""

from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest

from footfall.actions import PAYMENT
from footfall.operators import graphs
from footfall.operators.elimination import BLOCK_STATES
from footfall.operators.markov import compute_removal_effects
from footfall.operators.timeline import SESSION_GAP
from footfall.session import MIN_TASK_ROWS, settings
from tests.helpers import (
    assert_rows_equal,
    at,
    event,
    make_df,
    read_lake_rows,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("small_tasks")

EDGE_SCHEMA = "node string, target string"


def test_shortest_distances_follow_edge_direction_without_depth_limit(spark):
    chain = [(f"page-{i}", f"page-{i + 1}") for i in range(20)]
    star = [("page-7", f"leaf-{i}") for i in range(200)]
    edges_df = make_df(
        spark,
        [*chain, *star, ("page-15", "page-2"), ("outside", "page-0")],
        EDGE_SCHEMA,
    )
    expected = [(f"page-{i}", i) for i in range(21)]
    distances_df = graphs.compute_shortest_distances(
        edges_df, make_df(spark, [("page-0",)], "node string")
    )
    assert_rows_equal(distances_df, expected + [(leaf, 8) for _, leaf in star])


def test_shortest_distances_on_long_chain(spark):
    chain = [f"page-{i}" for i in range(3000)]
    edges = [
        *pairwise(chain),
        *pairwise(chain[::-1]),
        ("island", chain[-1]),
        (chain[9], "side"),
    ]
    roots_df = make_df(spark, [(chain[0],)], "node string")
    with settings(spark, {MIN_TASK_ROWS: str(len(edges))}):
        distances_df = graphs.compute_shortest_distances(
            make_df(spark, edges, EDGE_SCHEMA), roots_df
        )
    assert_rows_equal(
        distances_df,
        [("side", 10), *((node, depth) for depth, node in enumerate(chain))],
    )


def test_shortest_distances_match_bfs_on_deep_graph_requiring_contraction(spark):
    rng, num_nodes = np.random.default_rng(0), 60_000
    edges = [*pairwise(range(num_nodes))]
    edges += [
        (node, node + rng.choice([-3, 2, 3])) for node in range(3, num_nodes - 3, 4)
    ]
    adjacency, depths, queue = defaultdict(list), {0: 0}, [0]
    for node, target in edges:
        adjacency[node].append(target)
    for node in queue:
        queue += (
            unvisited := [target for target in adjacency[node] if target not in depths]
        )
        depths |= dict.fromkeys(unvisited, depths[node] + 1)
    edges_df = make_df(
        spark, [(str(node), str(target)) for node, target in edges], EDGE_SCHEMA
    )
    with settings(spark, {MIN_TASK_ROWS: "20000"}):
        distances_df = graphs.compute_shortest_distances(
            edges_df, make_df(spark, [("0",)], "node string")
        )
    assert_rows_equal(
        distances_df, [(str(node), depth) for node, depth in depths.items()]
    )


def test_connected_components_of_chains_and_star_across_partitions(spark):
    components = [[f"{name}-{i}" for i in range(300)] for name in ("a", "b", "star")]
    edges = [*pairwise(components[0]), *pairwise(components[1])]
    edges += [(leaf, "star-0") for leaf in components[2][1:]]
    edges += [("", "x\x00a"), ("x\x00b", "😀")]
    labels_df = graphs.find_connected_components(
        make_df(spark, edges, EDGE_SCHEMA).repartition(4)
    )

    nodes_by_label = defaultdict(set)
    for node, label in collect_rows(labels_df):
        nodes_by_label[label].add(node)
    assert set(map(frozenset, nodes_by_label.values())) == set(
        map(frozenset, components + edges[-2:])
    )


def test_walk_matches_matrix_power(spark):
    rng = np.random.default_rng(0)
    weights = rng.random((30, 30)) * (rng.random((30, 30)) < 0.05)
    weights[0] = rng.random(30)
    edges = [(str(a), str(b), weights[a, b]) for a, b in np.argwhere(weights)]
    result_df = graphs.walk(
        make_df(spark, edges, f"{EDGE_SCHEMA}, weight double"), "0", 10
    )
    expected = np.linalg.matrix_power(weights, 10)[0].tolist()
    assert_rows_equal(
        result_df, [(str(node), value) for node, value in enumerate(expected)]
    )


def reference_removal_effects(rows: list[tuple]) -> list[tuple]:
    """Build a Markov chain from session paths and solve it with each action removed in turn."""
    start, dropoff = ("start",), ("lost",)
    events = [(user, time, action) for time, user, _, action, *_ in rows]
    paths = []
    for prev_row, row in pairwise(
        [(None,) * 3, *sorted(row for row in events if None not in row)]
    ):
        if prev_row[0] != row[0] or row[1] - prev_row[1] > SESSION_GAP:
            paths.append([start])
        if paths[-1][-1] != PAYMENT:
            paths[-1].append(row[2])
    transitions = Counter(step for path in paths for step in pairwise([*path, dropoff]))
    states = list({state for step in transitions for state in step} | {PAYMENT})
    counts = np.array([[transitions[a, b] for b in states] for a in states])
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def compute_conversion_prob(origin: object, removed: object = None) -> float:
        masked_matrix = transition_matrix * [state != removed for state in states]
        expected_visits = np.linalg.inv(np.identity(len(states)) - masked_matrix)
        return float(expected_visits[states.index(origin), states.index(PAYMENT)])

    actions = set(states) - {start, dropoff, PAYMENT}
    return [
        (
            action,
            compute_conversion_prob(start),
            compute_conversion_prob(action),
            compute_conversion_prob(start, action),
        )
        for action in actions
    ]


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_removal_effects_match_reference(spark, request, tables):
    rows = read_lake_rows(request.getfixturevalue(tables))
    assert_rows_equal(
        compute_removal_effects(make_df(spark, rows)), reference_removal_effects(rows)
    )


@pytest.mark.parametrize("block_states", [3, BLOCK_STATES])
def test_conversion_probability_is_exactly_zero_from_dead_end_or_without_bottleneck(
    spark, block_states
):
    paths = [
        ["a", "b", "a", "gate", PAYMENT, "after"],
        ["b", "b", "gate", "a"],
        ["a", "x", "y", "x"],
    ]
    paths += [["a", f"rare-{i}", "b"] for i in range(9)]
    rows = [
        event(at(position), user, action=action)
        for user, path in enumerate(paths)
        for position, action in enumerate(path)
    ]
    effects = collect_rows(
        compute_removal_effects(make_df(spark, rows), block_states=block_states)
    )
    assert_rows_equal(effects, reference_removal_effects(rows))
    assert {action for action, _, prob_from, _ in effects if prob_from == 0} == {
        "x",
        "y",
    }
    assert {action for action, *_, prob_without in effects if prob_without == 0} == {
        "gate"
    }


@pytest.mark.parametrize("block_states", [10, BLOCK_STATES])
def test_removal_effects_with_many_rare_actions(spark, block_states):
    rows = [event(at(), user, action=f"rare-{user}") for user in range(400)]
    rows += [event(at(1), user, action=PAYMENT) for user in range(100)]
    expected = [
        (f"rare-{user}", 0.25, float(user < 100), (100 - (user < 100)) / 400)
        for user in range(400)
    ]
    assert_rows_equal(
        compute_removal_effects(make_df(spark, rows), block_states=block_states),
        expected,
    )


def test_removal_effects_on_large_highly_connected_graph(spark):
    rng, num_actions = np.random.default_rng(0), 1100
    paths = [
        [*rng.integers(num_actions, size=40), num_actions + user % 2]
        for user in range(800)
    ]
    rows = [
        event(
            at(position / 60),
            user,
            action=PAYMENT if action == num_actions else str(action),
        )
        for user, path in enumerate(paths)
        for position, action in enumerate(path)
    ]
    counts = np.zeros((num_actions + 3,) * 2)
    start = num_actions + 2
    goal = num_actions
    np.add.at(
        counts,
        tuple(np.array([s for path in paths for s in pairwise([start, *path])]).T),
        1,
    )
    transition_matrix = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    def compute_conversion_probs(removed: int) -> np.ndarray:
        probs = np.zeros(len(transition_matrix))
        for _ in range(1200):
            probs[[goal, removed]] = 1, 0
            probs = np.bincount(sources, weights * probs[targets], len(probs))
        return probs

    sources, targets = np.nonzero(transition_matrix)
    weights = transition_matrix[sources, targets]
    with settings(spark, {MIN_TASK_ROWS: "50000"}):
        effects = {
            action: rest
            for action, *rest in collect_rows(
                compute_removal_effects(make_df(spark, rows))
            )
        }
    baseline_probs = compute_conversion_probs(start)
    for action in (0, 555, 1099):
        assert effects[str(action)] == pytest.approx(
            [0.5, baseline_probs[action], compute_conversion_probs(action)[start]]
        )
