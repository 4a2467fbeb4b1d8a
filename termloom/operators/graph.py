"""Shortest paths, connected components and cycle detection on edge lists of ``src`` and ``dst`` ids.

No algorithm has a depth limit or collects a node's adjacency list. Each iteration runs a few joins
and an aggregation and is materialized to the shared scratch directory. A chain of length n takes
O(log n) or O(log^2 n) iterations.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termloom.operators.joins import many_to_many_join, semi_join, anti_join, skew_join
from termloom.sources.scratch import Step, materialize, materialize_step

# Contraction reuses each random node ordering for this many iterations; a star graph needs two to collapse.
PASSES_PER_ORDER = 4
# Trimming continues while each iteration retains at most this fraction of the edges.
TRIM_STOP_RATIO = 0.9


def shortest_paths(edges: DataFrame, start_nodes: DataFrame | None = None) -> DataFrame:
    """Return ``src``, ``dst`` and ``hops`` for the shortest path from each node to every other reachable goal node.

    Uses path doubling: a shortest path of n + 1 to 2n hops is a path of exactly n hops followed by
    one already found. Paths to non-goal nodes are kept only to be extended in this way. Each
    iteration writes only the new paths.

    Args:
        edges: Edge list with ``src``, ``dst`` and ``is_goal``, which flags ``dst`` as a goal node.
        start_nodes: Single-column DataFrame of start nodes. If given, paths from other nodes may be omitted.
    """
    edges = edges.filter("src != dst")
    if start_nodes is not None:
        edges = semi_join(
            edges, start_nodes.toDF("src").union(edges.select("dst")), "src"
        )
    step = materialize_step(
        edges.selectExpr("src", "dst", "is_goal", "1 AS hops").distinct(), "is_goal"
    )
    max_hops = 1
    goal_paths = step.rows.filter("is_goal")
    while step.active:
        frontier = step.rows.filter(f"hops = {max_hops}")
        suffixes = goal_paths.union(frontier.filter("NOT is_goal"))
        suffixes = suffixes.selectExpr(
            "src AS via", "dst", "is_goal", f"hops + {max_hops} AS hops"
        )
        max_hops *= 2
        new_paths = (
            many_to_many_join(frontier.selectExpr("src", "dst AS via"), suffixes, "via")
            .filter(f"src != dst AND (is_goal OR hops = {max_hops})")
            .groupBy("src", "dst")
            .agg(F.expr("any(is_goal) AS is_goal"), F.expr("min(hops) AS hops"))
            .join(goal_paths, ["src", "dst"], "left_anti")
        )
        # Stop if no path to a goal has exactly max_hops: any longer shortest path would have one as a suffix.
        step = materialize_step(new_paths, f"is_goal AND hops = {max_hops}")
        goal_paths = goal_paths.union(step.rows.filter("is_goal"))
    return goal_paths.drop("is_goal")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its component's representative node as ``label``. Self-loops are ignored.

    Each iteration contracts every node into its minimum neighbour in a pseudo-random ordering, shrinking
    the graph by a constant factor until no edges remain. The contractions are then composed in reverse.
    """
    steps = [materialize_step(_to_undirected(edges))]
    contractions = []
    while steps[-1].active:
        remaining = steps[-1].rows
        contractions.append(
            remaining.selectExpr(
                "stack(4, src, src, src, dst, dst, dst, dst, src) AS (node, label)"
            )
            .groupBy("node")
            .agg(
                F.expr(
                    f"{_min_label_by_hash_sql(len(contractions) // PASSES_PER_ORDER)} AS label"
                )
            )
        )
        relabeled = remaining
        for endpoint in ("src", "dst"):
            relabeled = skew_join(
                relabeled,
                contractions[-1].toDF(endpoint, f"new_{endpoint}"),
                endpoint,
                probe=remaining,
            )
        steps.append(
            materialize_step(
                _to_undirected(relabeled.selectExpr("new_src AS src", "new_dst AS dst"))
            )
        )
    if not contractions:
        return steps[0].rows.toDF("node", "label")
    labels = materialize(reduce(_compose_labels, reversed(contractions)))
    for step in steps:
        step.discard()
    return labels


def _to_undirected(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def _min_label_by_hash_sql(seed: int) -> str:
    """Return SQL that selects the label with the lowest seeded hash. Distinct ids never have the same hash."""
    return f"min_by(label, xxhash64({seed}, label))"


def _compose_labels(later_labels: DataFrame, earlier_labels: DataFrame) -> DataFrame:
    joined = skew_join(
        earlier_labels, later_labels.toDF("label", "last_label"), "label", "left"
    )
    return joined.selectExpr("node", "coalesce(last_label, label) AS label")


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Return ``graph``, ``node`` and ``label``, where mutually reachable nodes within a graph share a label.

    Every node on a cycle is returned. Other nodes are either omitted or form singleton components.

    Nodes on the same cycle have the same minimum forward-reachable and backward-reachable nodes.
    If those two are equal, that node labels the component. Edges whose endpoints have different
    minimums cannot be on a cycle, so they are dropped and the search repeats on the remaining edges.
    """
    step = materialize_step(_trim_edges(edges.filter("src != dst")).distinct())
    components = [step.rows.selectExpr("graph", "src AS node", "src AS label").limit(0)]
    for seed in count():
        step = _trim_iteratively(step)
        if not step.active:
            break
        min_reachable = _find_min_reachable_nodes(step.rows, seed)
        components.append(
            min_reachable.filter("ahead = behind").selectExpr(
                "graph", "node", "ahead AS label"
            )
        )
        unassigned = min_reachable.filter("ahead != behind")
        remaining = step.rows
        for endpoint in ("src", "dst"):
            labels = unassigned.selectExpr(
                "graph",
                f"node AS {endpoint}",
                f"struct(ahead, behind) AS {endpoint}_firsts",
            )
            remaining = skew_join(
                remaining, labels, ["graph", endpoint], probe=step.rows
            )
        step = step.followed_by(
            remaining.filter("src_firsts = dst_firsts").selectExpr(
                "graph", "src", "dst"
            )
        )
    return reduce(DataFrame.union, components)


def _trim_edges(edges: DataFrame) -> DataFrame:
    """Keep edges whose source has an incoming edge and whose destination has an outgoing edge."""
    with_predecessor = semi_join(
        edges, edges.selectExpr("graph", "dst AS src"), ["graph", "src"]
    )
    return semi_join(
        with_predecessor,
        edges.selectExpr("graph", "src AS dst"),
        ["graph", "dst"],
        probe=edges,
    )


def _trim_iteratively(step: Step) -> Step:
    while step.active:
        previous_count = step.active
        step = step.followed_by(_trim_edges(step.rows))
        if step.active == previous_count:
            break
        if step.active > TRIM_STOP_RATIO * previous_count:
            return step.followed_by(_prune_dead_end_chains(step.rows))
    return step


def _prune_dead_end_chains(edges: DataFrame) -> DataFrame:
    """Drop non-branching chains to a sink or from a source, which trimming would remove one edge at a time."""

    def node_sql(column: str, forward: bool) -> str:
        return f"struct(graph, {forward} AS forward, {column} AS node)"

    stack_args = ", ".join(
        [
            node_sql("src", True),
            node_sql("dst", True),
            node_sql("dst", False),
            node_sql("src", False),
        ]
    )
    degrees = (
        edges.selectExpr(f"stack(2, {stack_args}) AS (src, dst)")
        .groupBy("src")
        .agg(F.expr("min(dst) AS dst"), F.expr("count(*) AS ways"))
    )
    chain_edges = skew_join(
        degrees.filter("ways = 1"),
        degrees.selectExpr("src AS dst", "false AS is_goal"),
        "dst",
        "left",
    )
    dead_end_nodes = shortest_paths(chain_edges.fillna(True, ["is_goal"])).selectExpr(
        "src.graph", "src.node"
    )
    remaining = anti_join(edges, dead_end_nodes.toDF("graph", "src"), ["graph", "src"])
    return anti_join(
        remaining, dead_end_nodes.toDF("graph", "dst"), ["graph", "dst"], probe=edges
    )


def _find_min_reachable_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """For each node, find the lowest-hash node reachable forward (``ahead``) and backward (``behind``).

    Labels propagate from neighbours, with pointer jumping to converge faster on long chains.
    """
    node_key = ["graph", "forward", "node"]
    arcs = edges.selectExpr(
        "graph", "stack(2, true, src, dst, false, dst, src) AS (forward, node, via)"
    )
    initial_labels = arcs.selectExpr(
        "graph",
        "stack(3, forward, node, node, forward, node, via, forward, via, via) AS (forward, node, label)",
    )
    step = materialize_step(
        initial_labels.groupBy(*node_key).agg(
            F.expr(f"{_min_label_by_hash_sql(seed)} AS label")
        )
    )
    while step.active:
        labels = step.rows.selectExpr(*node_key, "label")
        candidates = skew_join(
            arcs.union(labels),
            labels.withColumnRenamed("node", "via"),
            ["graph", "forward", "via"],
        )
        updated_labels = (
            labels.selectExpr("*", "label AS previous")
            .union(candidates.selectExpr(*node_key, "label", "NULL"))
            .groupBy(*node_key)
            .agg(
                F.expr(f"{_min_label_by_hash_sql(seed)} AS label"),
                F.expr("max(previous) AS previous"),
            )
        )
        step = step.followed_by(updated_labels, "label != previous")
    return step.rows.groupBy("graph", "node").agg(
        F.expr("max(label) FILTER (WHERE forward) AS ahead"),
        F.expr("max(label) FILTER (WHERE NOT forward) AS behind"),
    )
