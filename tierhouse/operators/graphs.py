"""Iterative graph algorithms for renewal chains, load lineage and market clusters of any depth.

Each algorithm repeats a join until convergence. Pointer jumping makes the number of iterations roughly
logarithmic in chain length. Every iteration is checkpointed to shared storage, which keeps query plans
small and lets work resume from the previous iteration after an executor is lost. Neighbours are only
aggregated or joined, never collected into lists, so node degree is not limited.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, lit, when

from tierhouse.operators.joins import lookup_join
from tierhouse.operators.unions import union_all
from tierhouse.sources.scratch import materialize, materialize_measured

# Distances double on every iteration inside a cycle, so cap them to prevent overflow.
MAX_DISTANCE = 2**31 - 1


def _pass(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize one iteration and report whether any row has its ``moved`` flag set."""
    materialized, metrics = materialize_measured(rows, "graph", moved=count_if("moved"))
    return materialized.drop("moved"), metrics["moved"] > 0


def find_chain_roots(parents: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` rows, one per node, to ``(node, root, steps)``.

    A node whose parent is not listed as a node is treated as a root. ``root`` and ``steps`` are null
    if the chain leads into a cycle.
    """
    known_nodes = parents.selectExpr("node", "true AS known")
    initial = lookup_join(parents, known_nodes, {"parent": "node"}).selectExpr(
        "node",
        "IF(known, parent, node) AS ancestor",
        "IF(known, 1L, 0L) AS steps",
        "known IS NULL AS done",
    )
    active = materialize(initial, "graph")
    resolved = []
    changed = True
    while changed:
        all_nodes = union_all([active, *resolved]).toDF(
            "node", "next_ancestor", "next_steps", "moved"
        )
        resolved.append(active.filter("done"))
        active, changed = _pass(
            lookup_join(
                active.filter("NOT done"), all_nodes, {"ancestor": "node"}, "inner"
            ).selectExpr(
                "node",
                "next_ancestor AS ancestor",
                f"least(steps + next_steps, {MAX_DISTANCE}) AS steps",
                "moved AS done",
                "moved",
            )
        )
    return union_all([active, *resolved]).selectExpr(
        "node",
        "IF(done, ancestor, NULL) AS root",
        "CAST(IF(done, steps, NULL) AS INT) AS steps",
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node with the smallest node in its connected component, given undirected ``(a, b)`` edges.

    An edge with one null endpoint only declares a node. Uses the alternating large-star, small-star
    algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """

    def get_min_neighbours(edges: DataFrame) -> DataFrame:
        return edges.groupBy("high").agg(F.min("low").alias("least"))

    edges = links.filter("a <> b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    changed = True
    while changed:
        # Connect each node's larger neighbours (large-star), then its smaller ones (small-star), to its minimum neighbour.
        large_star = lookup_join(
            edges, get_min_neighbours(edges), {"low": "high"}
        ).selectExpr(
            "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
        )
        small_star = lookup_join(
            large_star, get_min_neighbours(large_star), ["high"]
        ).selectExpr(
            "IF(low = least, high, low) AS high",
            "least AS low",
            "moved OR low <> least AS moved",
        )
        edges, changed = _pass(
            small_star.groupBy("high", "low").agg(F.max("moved").alias("moved"))
        )
    nodes = (
        links.selectExpr("explode(array(a, b)) AS node")
        .filter("node IS NOT NULL")
        .distinct()
    )
    return lookup_join(nodes, edges, {"node": "high"}).selectExpr(
        "node", "coalesce(low, node) AS component"
    )


def compute_dependency_levels(
    links: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each node's ``level``: the length of the longest path to it along ``(source, target)`` edges.

    The level is null for nodes in or downstream of a cycle. ``group_by`` columns separate independent graphs.

    Each state row is a lower bound: the node's level is at least ``floor``, and at least ``distance``
    above the level of ``source`` while that dependency is unresolved. A source with at most one pending
    dependency is replaced by that dependency, which never adds rows. Once an iteration resolves no
    dependencies, all remaining ones lead into a cycle.
    """
    dependencies = links.selectExpr(
        *group_by, "target AS node", "source", "1L AS distance", "0L AS floor"
    ).union(
        links.selectExpr(
            *group_by,
            "source AS node",
            "NULL AS source",
            "NULL AS distance",
            "0L AS floor",
        )
    )
    dependencies = materialize(dependencies.distinct(), "graph")
    changed = True
    join_keys = {**{name: name for name in group_by}, "source": "node"}

    def aggregate_by_node(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*group_by, "node").agg(
            count("source").alias("pending"),
            *(
                F.max(name).alias(f"its_{name}")
                for name in ("source", "distance", "floor")
            ),
        )

    while changed:
        propagated = lookup_join(
            dependencies,
            aggregate_by_node(dependencies).filter("pending <= 1"),
            join_keys,
        ).selectExpr(
            *group_by,
            "node",
            "IF(pending IS NULL, source, its_source) AS source",
            f"CASE WHEN pending IS NULL THEN distance WHEN pending = 1 THEN least(distance + its_distance, {MAX_DISTANCE})"
            " END AS distance",
            f"least(greatest(floor, its_floor + distance), {MAX_DISTANCE}) AS floor",
            "pending <=> 0 AS moved",
        )
        dependencies, changed = _pass(
            propagated.groupBy(*group_by, "node", "source").agg(
                *(F.max(name).alias(name) for name in ("distance", "floor", "moved"))
            )
        )
    return aggregate_by_node(dependencies).selectExpr(
        *group_by, "node", "CAST(IF(pending = 0, its_floor, NULL) AS INT) AS level"
    )


def find_reachable_nodes(
    links: DataFrame, origins: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Find all other nodes reachable from each ``origin`` along ``(source, target)`` edges, with the minimum ``hops``.

    Each state row is a path to a node from ``upstream``, which is either an origin (``found``) or an
    intermediate node. Each iteration extends unresolved paths with the origins known to reach that node, plus
    a pointer to follow next: its only unresolved source, the node itself if it has several, or none otherwise.
    """
    unresolved = links.filter("source <> target").selectExpr(
        *group_by,
        "target AS node",
        "source AS upstream",
        "false AS found",
        "1L AS hops",
    )
    paths = unresolved.union(
        origins.selectExpr(*group_by, "origin", "origin", "true", "0L")
    )
    paths = materialize(paths.distinct(), "graph")
    changed = True
    join_keys = {**{name: name for name in group_by}, "asked": "node"}
    while changed:
        resolved = paths.filter("found")
        unresolved = paths.filter("NOT found")
        has_single_source = count("*") == 1
        pointers = unresolved.groupBy(*group_by, "node").agg(
            when(has_single_source, F.max("upstream"))
            .otherwise(col("node"))
            .alias("upstream"),
            lit(False).alias("found"),
            when(has_single_source, F.max("hops")).otherwise(0).alias("hops"),
        )
        frontier = unresolved.selectExpr(
            *group_by, "node", "upstream AS asked", "hops AS hops_to_asked"
        )
        extended = lookup_join(
            frontier, resolved.union(pointers), join_keys, "inner"
        ).filter("node <> upstream")
        candidates = extended.selectExpr(
            *group_by,
            "node",
            "upstream",
            "found",
            f"least(hops + hops_to_asked, {MAX_DISTANCE}) AS hops",
            "NULL AS before",
        ).union(resolved.withColumn("before", col("hops")))
        paths, changed = _pass(
            candidates.groupBy(*group_by, "node", "upstream", "found").agg(
                F.min("hops").alias("hops"),
                expr("found AND NOT min(hops) <=> min(before) AS moved"),
            )
        )
    return paths.filter("found AND node <> upstream").selectExpr(
        *group_by, "upstream AS origin", "node", "CAST(hops AS INT) AS hops"
    )
