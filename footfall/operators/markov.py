"""Markov chain attribution: measure each action's contribution to payments by its removal effect.

Results derive from the fundamental matrix N, where N(a, b) is the expected number of visits to b
starting from a. The conversion probability from a is N(a, goal), and the probability of converting
via a is N(start, a) * N(a, goal) / N(a, a). The chain is therefore solved once rather than once per
removed action.

Low-degree states are eliminated with joins. The remaining dense core is solved by block
elimination, and back substitution then extends the solution to the eliminated states.
"""

from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.actions import PAYMENT
from footfall.operators.elimination import BLOCK_STATES, compute_reverse_visits
from footfall.operators.timeline import SESSION_GAP, Timeline
from footfall.workspace import store, store_with_metrics

# Capping the degree of removable states bounds the fill-in edges that replace them. Elimination
# continues while each pass removes more than the minimum fraction of states.
_MAX_REMOVABLE_DEGREE = 32
_MIN_REMOVAL_FRACTION = 0.2

# Action states are prefixed so that their names cannot collide with the start and goal states.
_ACTION, _START, _GOAL = ">", "start", "goal"

# Relative tolerance below which a probability is treated as floating-point noise around 0.
_EPSILON = 1e-12

_EDGE_KEYS = ["source", "target"]


def _edge_struct(
    source: Column | str, target: Column | str, value: Column, value_name: str
) -> Column:
    source, target = (
        F.col(endpoint) if isinstance(endpoint, str) else endpoint
        for endpoint in (source, target)
    )
    return F.struct(
        source.alias("source"), target.alias("target"), value.alias(value_name)
    )


def _count_transitions(events: DataFrame, goal: str, gap: timedelta) -> DataFrame:
    """Count state transitions as `steps`, truncating each session at its first `goal`.

    Self-transitions are excluded because they do not affect the probability of reaching any state.
    """
    timeline = Timeline(events, "user_id", "event_time", "event_action")
    previous = F.col("previous")
    changes = timeline.steps(gap).filter(~previous.eqNullSafe(F.col("event_action")))
    # A path opens at the start of a session and closes at the first transition out of the goal.
    boundary = F.struct("event_time", "event_action", previous.isNull().alias("opens"))
    with_boundaries = changes.withColumn(
        "switch", F.when(previous.isNull() | (previous == goal), boundary)
    )
    path_steps = timeline.stretches.running(with_boundaries, {"switch": F.max}).filter(
        "switch.opens"
    )

    def to_state(action_col: str) -> Column:
        state_name = F.coalesce(F.concat(F.lit(_ACTION), action_col), F.lit(_START))
        return F.when(F.col(action_col) == goal, _GOAL).otherwise(state_name)

    counts = path_steps.groupBy("previous", "event_action").count()
    return counts.select(to_state("previous"), to_state("event_action"), "count").toDF(
        *_EDGE_KEYS, "steps"
    )


def _build_chain(transitions: DataFrame) -> DataFrame:
    """Build the chain's edges, with their transition probability in `chance`.

    Zero-probability edges are added wherever the result needs N(target, source). A state's exit
    count equals its entry count, so any probability missing from its outgoing edges is drop-off.
    """
    source, zero = F.col("source"), F.lit(0.0)
    starts = transitions.filter(source == _START).select("source", "steps")
    entries = transitions.filter(F.col("target") != _GOAL).select("target", "steps")
    states = (
        starts.union(entries).groupBy("source").agg(F.sum("steps").alias("leaving"))
    )
    observed_edges = transitions.join(states, "source").select(
        *_EDGE_KEYS, F.col("steps") / F.col("leaving")
    )
    placeholder_edges = F.array(
        _edge_struct("source", "source", zero, "chance"),
        _edge_struct("source", F.lit(_START), zero, "chance"),
        _edge_struct(F.lit(_GOAL), "source", zero, "chance"),
    )
    edges = states.select(F.inline(placeholder_edges)).union(observed_edges)
    return edges.groupBy(*_EDGE_KEYS).agg(F.sum("chance").alias("chance"))


def _find_removable_states(edges: DataFrame) -> DataFrame:
    """Return the low-degree states that rank below all their neighbours by degree.

    `stays` is the expected number of consecutive visits to the state.
    """
    source, target = F.col("source"), F.col("target")
    non_loop_edges = edges.filter(source != target)
    endpoints = non_loop_edges.select(
        *_EDGE_KEYS, F.explode(F.array(source, target)).alias("state")
    )
    state = F.col("state")
    is_core = (
        state.isin(_START, _GOAL) | (F.count("*") > _MAX_REMOVABLE_DEGREE)
    ).alias("is_core")
    weight = F.struct(is_core, F.count("*"), F.xxhash64(state), state)
    weights = store(endpoints.groupBy(state).agg(weight.alias("weight")))
    max_endpoints = (
        endpoints.join(weights, "state")
        .groupBy(*_EDGE_KEYS)
        .agg(F.max("weight").alias("weight"))
    )
    low_degree_states = weights.filter("NOT weight.is_core")
    local_minima = low_degree_states.join(
        max_endpoints.select("weight.state"), "state", "anti"
    )
    self_loops = edges.filter(source == target).select(
        source, 1 / (1 - F.col("chance"))
    )
    return self_loops.toDF("state", "stays").join(local_minima, "state", "semi")


def _eliminate_states(
    edges: DataFrame, removable: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Eliminate the `removable` states, preserving N for the remaining states.

    Returns the reduced chain and `detours`, the two-hop paths through the eliminated states.
    """
    source = F.col("source")
    target = F.col("target")
    state = F.col("state")
    non_loop_edges = edges.filter(source != target)
    incoming_edges = non_loop_edges.toDF("source", "state", "entering").join(
        removable, "state"
    )
    detours = store(
        incoming_edges.join(non_loop_edges.toDF("state", "target", "leaving"), "state")
    )
    remaining_edges = edges.join(removable, source == state, "anti").join(
        removable, target == state, "anti"
    )
    fill_in_edges = detours.select(
        *_EDGE_KEYS, F.col("entering") * F.col("stays") * F.col("leaving")
    )
    return (
        remaining_edges.union(fill_in_edges)
        .groupBy(*_EDGE_KEYS)
        .agg(F.sum("chance").alias("chance")),
        detours,
    )


def _back_substitute(solved: DataFrame, detours: DataFrame) -> DataFrame:
    """Extend a reduced chain's solution to the edges of states removed by `_eliminate_states`."""
    scaled_visits = F.col("stays") * F.col("visits")
    entry_prob = F.col("entering")
    exit_prob = F.col("leaving")
    terms = F.array(
        _edge_struct("source", "state", exit_prob * scaled_visits, "visits"),
        _edge_struct("state", "target", scaled_visits * entry_prob, "visits"),
        _edge_struct(
            "state",
            "state",
            F.col("stays") * exit_prob * scaled_visits * entry_prob,
            "visits",
        ),
    )
    initial_visits = (
        detours.select("state", "stays").distinct().select("state", "state", "stays")
    )
    restored_edges = (
        detours.join(solved, _EDGE_KEYS).select(F.inline(terms)).union(initial_visits)
    )
    return store(solved.union(restored_edges.groupBy(*_EDGE_KEYS).agg(F.sum("visits"))))


def _solve_chain(edges: DataFrame, block_states: int) -> DataFrame:
    """Compute the expected `visits` in the reverse direction, N(target, source), for each edge."""
    detours_by_pass = []
    while True:
        edges, chain_metrics = store_with_metrics(
            edges, states=F.count_if(F.col("source") == F.col("target"))
        )
        removable, removal_metrics = store_with_metrics(
            _find_removable_states(edges), states=F.count("*")
        )
        if removal_metrics["states"] <= _MIN_REMOVAL_FRACTION * chain_metrics["states"]:
            return reduce(
                _back_substitute,
                reversed(detours_by_pass),
                compute_reverse_visits(edges, block_states),
            )
        edges, detours = _eliminate_states(edges, removable)
        detours_by_pass.append(detours)


def compute_removal_effects(
    events: DataFrame,
    goal: str = PAYMENT,
    gap: timedelta = SESSION_GAP,
    block_states: int = BLOCK_STATES,
) -> DataFrame:
    """Return the probability of reaching `goal` overall, from each action, and with it removed.

    Removing an action treats every path through it as a drop-off.
    """
    solved = _solve_chain(
        _build_chain(store(_count_transitions(events, goal, gap))), block_states
    )
    source = F.col("source")
    target = F.col("target")
    visits = F.col("visits")

    def clamp_probability(value: Column, upper_bound: Column | float = 1.0) -> Column:
        return F.when(
            value > _EPSILON * upper_bound, F.least(value, F.lit(upper_bound))
        ).otherwise(0.0)

    baseline = solved.filter((source == _GOAL) & (target == _START)).agg(
        clamp_probability(F.sum(visits))
    )
    states = solved.groupBy(
        F.when(source == _GOAL, target).otherwise(source).alias("state")
    ).agg(
        clamp_probability(F.sum(F.when(source == _GOAL, visits))).alias("paid_from"),
        F.sum(F.when(target == _START, visits)).alias("from_start"),
        F.sum(F.when(target == source, visits)).alias("from_itself"),
    )
    paid_via_state = F.col("from_start") / F.col("from_itself") * F.col("paid_from")
    paid_overall = F.col("paid_overall")
    return (
        states.filter(F.col("state").startswith(_ACTION))
        .withColumn("paid_overall", baseline.scalar())
        .select(
            F.substr("state", F.lit(len(_ACTION) + 1)).alias("event_action"),
            paid_overall,
            "paid_from",
            clamp_probability(paid_overall - paid_via_state, paid_overall).alias(
                "paid_without"
            ),
        )
    )
