"""Tests comparing the graph algorithms with breadth-first search on adversarial graphs."""

import random

import pytest

from termloom.operators import graph
from termloom.sources import scratch
from tests.support import to_multiset, make_file_backed_df

rng = random.Random(5)
CHAIN_EDGES = [(node, node + 1) for node in range(1000, 1150)]
CYCLE_EDGES = [(2000 + offset, 2000 + (offset + 1) % 120) for offset in range(120)]
STAR_EDGES = [(leaf, 3999) for leaf in range(3000, 3300)]
RANDOM_EDGES = [
    (rng.randrange(-20, 60), rng.randrange(-20, 60)) for _ in range(110)
] * 2 + [(7, 7), (4000, 4000)]
# Two cycles connected in one direction by a node that belongs to neither.
BRIDGE_EDGES = [
    (5000, 5001),
    (5001, 5000),
    (5001, 5002),
    (5002, 5003),
    (5003, 5004),
    (5004, 5003),
]
EDGES = CHAIN_EDGES + CYCLE_EDGES + STAR_EDGES + RANDOM_EDGES + BRIDGE_EDGES

EDGE_SCHEMA = {"src": "bigint", "dst": "bigint"}


def shortest_path_lengths(edges):
    """Return the minimum hop count from each node to every other reachable node."""
    neighbours = {}
    for src, dst in edges:
        neighbours.setdefault(src, set()).add(dst)
    distances = {}
    for start in neighbours:
        visited, frontier, hops = {start}, {start}, 0
        while (
            frontier := {dst for node in frontier for dst in neighbours.get(node, ())}
            - visited
        ):
            visited |= frontier
            hops += 1
            distances.update({(start, dst): hops for dst in frontier})
    return distances


def expected_strong_components(edges):
    distances = shortest_path_lengths(edges)
    components = {}
    for src, dst in distances:
        if (dst, src) in distances:
            components.setdefault(src, {src}).add(dst)
    return set(map(frozenset, components.values()))


def collect_components(labelled_rows):
    assert len(labelled_rows) == len({row.node for row in labelled_rows})
    components = {}
    for row in labelled_rows:
        components.setdefault(row.label, set()).add(row.node)
    return {
        frozenset(component) for component in components.values() if len(component) > 1
    }


@pytest.fixture
def passes(monkeypatch):
    """Record the scratch folders requested by the code under test, one per iteration."""
    created_folders = []
    original_new_folder = scratch.new_folder
    monkeypatch.setattr(
        scratch,
        "new_folder",
        lambda *args: created_folders.append(original_new_folder(*args))
        or created_folders[-1],
    )
    return created_folders


def test_all_pairs_shortest_paths_converge_in_logarithmic_iterations(
    spark, tmp_path, passes
):
    edges_df = make_file_backed_df(
        spark, tmp_path / "edges", EDGE_SCHEMA, EDGES
    ).selectExpr("*", "true AS is_goal")
    assert to_multiset(graph.shortest_paths(edges_df)) == to_multiset(
        (*pair, hops) for pair, hops in shortest_path_lengths(EDGES).items()
    )
    assert len(passes) == 9
    written_df = spark.read.parquet(*(folder.location for folder in passes))
    assert written_df.count() == written_df.select("src", "dst").distinct().count()


def test_paths_from_starts_to_goals_traverse_intermediate_nodes(spark, tmp_path):
    goals = {1040, 2000, 3999, 3, 11, 5004}
    starts = [1000, 2060, 3001, 5000, *range(-20, 20)]
    flagged_edges = [(src, dst, dst in goals) for src, dst in EDGES]
    edges_df = make_file_backed_df(
        spark, tmp_path / "edges", {**EDGE_SCHEMA, "is_goal": "boolean"}, flagged_edges
    )
    starts_df = make_file_backed_df(
        spark, tmp_path / "starts", {"node": "bigint"}, [(node,) for node in starts]
    )
    actual = [
        row
        for row in graph.shortest_paths(edges_df, starts_df).collect()
        if row.src in starts
    ]
    assert to_multiset(actual) == to_multiset(
        (src, dst, hops)
        for (src, dst), hops in shortest_path_lengths(EDGES).items()
        if src in starts and dst in goals
    )


def test_connected_components(spark, tmp_path, passes):
    labelled_rows = graph.connected_components(
        make_file_backed_df(spark, tmp_path / "edges", EDGE_SCHEMA, EDGES)
    ).collect()
    assert collect_components(labelled_rows) == expected_strong_components(
        EDGES + [(dst, src) for src, dst in EDGES]
    )
    assert len(passes) < 20


def test_strong_components_are_computed_per_graph(spark, tmp_path, passes):
    graphs = {
        "a": CYCLE_EDGES + STAR_EDGES + RANDOM_EDGES + BRIDGE_EDGES,
        "b": [(5003, 5002), (5000, 5001), (1, 2), (2, 1)],
    }
    rows = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges = make_file_backed_df(
        spark, tmp_path / "edges", {"graph": "string", **EDGE_SCHEMA}, rows
    )
    labelled_rows = graph.strongly_connected_components(edges).collect()
    for name, edges in graphs.items():
        assert collect_components(
            [row for row in labelled_rows if row.graph == name]
        ) == expected_strong_components(edges)
    assert len(passes) < len(CYCLE_EDGES) / 3


def test_long_chains_into_and_out_of_a_cycle_converge_in_few_iterations(
    shuffling_spark, tmp_path, passes
):
    outgoing_chain = [(src + 500, dst + 500) for src, dst in CHAIN_EDGES]
    edges = CHAIN_EDGES + outgoing_chain + [(1150, 1), (1, 2), (2, 1), (2, 1500)]
    edges_df = make_file_backed_df(
        shuffling_spark,
        tmp_path / "edges",
        {"graph": "string", **EDGE_SCHEMA},
        [("a", *edge) for edge in edges],
    )
    assert collect_components(
        graph.strongly_connected_components(edges_df).collect()
    ) == {frozenset({1, 2})}
    assert len(passes) < 20
