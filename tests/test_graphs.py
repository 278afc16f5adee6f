"""Test graph traversals and failure streaks against Python references on random, deep and cyclic inputs."""

import random
from datetime import datetime, timedelta

import pytest

from tests.compare import assert_rows_equal
from tierhouse.operators import graphs
from tierhouse.reports.runs import failure_streaks


def generate_random_graph(seed):
    """Return edges for a sparse random cyclic graph, a dense DAG, a self-loop, and a cycle with an outgoing edge."""
    rng = random.Random(seed)
    edges = [(rng.randrange(150), rng.randrange(150)) for _ in range(170)]
    edges += [tuple(sorted(rng.sample(range(200, 215), 2))) for _ in range(40)]
    return edges + [
        (300, 300),
        (300, 301),
        (310, 311),
        (311, 312),
        (312, 310),
        (312, 313),
    ]


def compute_shortest_distances(edges, origin):
    distances, frontier = {origin: 0}, {origin}
    while frontier:
        hops = distances[next(iter(frontier))] + 1
        frontier = {
            target
            for source, target in edges
            if source in frontier and target not in distances
        }
        distances.update(dict.fromkeys(frontier, hops))
    return distances


@pytest.fixture
def passes(monkeypatch):
    calls, original_pass = [], graphs._pass
    monkeypatch.setattr(
        graphs, "_pass", lambda df: calls.append(1) or original_pass(df)
    )
    return calls


def test_connected_components_match_flood_fill(frame):
    edges = generate_random_graph(1)
    undirected_edges = edges + [(b, a) for a, b in edges]
    expected = [
        (node, min(compute_shortest_distances(undirected_edges, node)))
        for node in {a for a, _ in undirected_edges}
    ]
    assert_rows_equal(
        graphs.connected_components(frame("a int, b int", *edges, (999, None))),
        [*expected, (999, 999)],
    )


def test_dependency_levels_match_topological_sort(frame):
    edges, levels = generate_random_graph(2), {}
    remaining = {node for edge in edges for node in edge}
    while ready := remaining - {
        target for source, target in edges if source in remaining
    }:
        levels.update(dict.fromkeys(ready, max(levels.values(), default=-1) + 1))
        remaining -= ready
    expected = [*levels.items(), *dict.fromkeys(remaining).items()]
    assert_rows_equal(
        graphs.compute_dependency_levels(frame("source int, target int", *edges)),
        expected,
    )


def test_reachable_nodes_match_breadth_first_search(frame):
    edges = generate_random_graph(3)
    origins = [*range(0, 150, 7), 200, 203, 300, 311, 999]
    expected = [
        (start, node, hops)
        for start in origins
        for node, hops in compute_shortest_distances(edges, start).items()
        if hops
    ]
    assert_rows_equal(
        graphs.find_reachable_nodes(
            frame("source int, target int", *edges), frame("origin int", *zip(origins))
        ),
        expected,
    )


def test_chain_roots_match_parent_traversal(frame):
    rng = random.Random(4)
    parents = {node: rng.choice([None, 999, *range(200)]) for node in range(200)} | {
        300: 300,
        301: 300,
    }
    expected = []
    for start in parents:
        node, steps = start, 0
        while parents[node] in parents and steps <= len(parents):
            node, steps = parents[node], steps + 1
        expected.append(
            (start, None, None) if steps > len(parents) else (start, node, steps)
        )
    assert_rows_equal(
        graphs.find_chain_roots(frame("node int, parent int", *parents.items())),
        expected,
    )


def test_long_chain_converges_in_few_passes(spark, frame, passes):
    chain_df = spark.range(500).selectExpr("id AS source", "id + 1 AS target")
    traversals = {
        "level = node": lambda: graphs.compute_dependency_levels(chain_df),
        "hops = node": lambda: graphs.find_reachable_nodes(
            chain_df, frame("origin bigint", (0,))
        ),
        "component = 0": lambda: graphs.connected_components(chain_df.toDF("a", "b")),
        "steps = node - 1": lambda: graphs.find_chain_roots(
            chain_df.toDF("parent", "node")
        ),
    }
    for predicate, traverse in traversals.items():
        passes.clear()
        assert traverse().filter(f"node > 0 AND {predicate}").count() == 500
        assert len(passes) <= 12


def test_failure_streaks_are_detected_within_and_across_hours(frame):
    rng = random.Random(6)
    base_time = datetime(2025, 6, 1)
    start_times = [
        base_time + timedelta(minutes=10 * rng.randrange(300)) for _ in range(400)
    ]
    runs = sorted(
        (start_time, f"run {i}", rng.choice(["Success", "Failure", "Failure"]))
        for i, start_time in enumerate(start_times)
    )
    expected, streak = [], []
    for start_time, run_id, status in [*runs, (None, None, "Success")]:
        if status == "Failure":
            streak.append(run_id)
        elif streak:
            expected.append((streak[0], len(streak), start_time))
            streak = []
    log_df = frame(
        "start_time timestamp_ntz, run_id string, status string", *runs
    ).selectExpr(
        "*",
        "start_time AS end_time",
        "1 AS workspace_id",
        "'t' AS target_object",
        "'e' AS error_class",
    )
    assert_rows_equal(
        failure_streaks(log_df).select("first_run_id", "failures", "recovered_at"),
        expected,
    )
