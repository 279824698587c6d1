"""Graph algorithms implemented as joins and aggregations over ``(source, target)`` edges.

Adjacency lists are never collected, so a high-degree node costs no more than its edges. State is
checkpointed to shared storage between iterations to truncate lineage and survive executor loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame

from orderloom.functions.sql import double_array, aliased_columns
from orderloom.sources.scratch import materialize, materialize_counted

_STEPS_PER_WRITE = 5
_LEVELS_PER_MERGE = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each linked ``node`` with its ``component`` (smallest node id) and component ``size``.

    Contracts the graph until no edges remain: each node is relabelled with a nearby representative
    and the resulting self-loops are dropped. Each iteration picks representatives with a new hash
    seed, so even a long chain shrinks by a constant factor and the iteration count is logarithmic
    (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    edges, edge_count = materialize_counted(_to_undirected(edges))
    mappings = []
    while edge_count or not mappings:
        mapping = materialize(_find_local_representatives(edges, seed=len(mappings)))
        mappings.append(mapping)
        for endpoint in ("source", "target"):
            edges = edges.join(mapping.toDF(endpoint, "leader"), endpoint).drop(
                endpoint
            )
            edges = edges.withColumnRenamed("leader", endpoint)
        edges, edge_count = materialize_counted(_to_undirected(edges))

    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("leader", "final")
        labels = mapping.join(final_labels, "leader", "left").selectExpr(
            "node", "coalesce(final, leader) AS leader"
        )
    labels = materialize(labels)
    components = labels.groupBy("leader").agg(
        *aliased_columns(component="min(node)", size="count(*)")
    )
    return labels.join(materialize(components), "leader").drop("leader")


def _to_undirected(edges: DataFrame) -> DataFrame:
    endpoints = aliased_columns(
        source="least(source, target)", target="greatest(source, target)"
    )
    return edges.where("source != target").select(*endpoints).distinct()


def _find_local_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a representative at most two hops away.

    Follows the lowest-hash neighbour twice and picks whichever of the two has the lower hash. The
    second hop collapses a star in one iteration, regardless of which node has the lowest hash.
    """
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (node, other)"
    )
    min_neighbours = materialize(
        symmetric_edges.groupBy("node").agg(
            *aliased_columns(near=f"min_by(other, xxhash64(other, {seed}))")
        )
    )
    return min_neighbours.join(min_neighbours.toDF("near", "far"), "near").selectExpr(
        "node",
        f"IF(xxhash64(near, {seed}) < xxhash64(far, {seed}), near, far) AS leader",
    )


def compute_in_degrees(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``in_degree``. Edges must be distinct."""
    endpoints = edges.selectExpr("stack(2, source, 0L, target, 1L) AS (node, arrives)")
    return endpoints.groupBy("node").agg(*aliased_columns(in_degree="sum(arrives)"))


def shortest_distances(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its ``distance`` from the nearest ``origin``.

    Uses multi-source breadth-first search. Ties are broken by the smallest origin.
    """
    initial_frontier = origins.selectExpr("node", "0 AS distance", "node AS origin")
    frontier, frontier_size = materialize_counted(initial_frontier)
    visited = [frontier]
    while frontier_size:
        if len(visited) > _LEVELS_PER_MERGE:
            visited = [materialize(reduce(DataFrame.union, visited))]
        neighbours = (
            edges.join(frontier.withColumnRenamed("node", "source"), "source")
            .groupBy(*aliased_columns(node="target"))
            .agg(*aliased_columns(distance="min(distance) + 1", origin="min(origin)"))
        )
        unvisited = neighbours.join(
            reduce(DataFrame.union, visited), "node", "left_anti"
        )
        frontier, frontier_size = materialize_counted(unvisited)
        visited.append(frontier)
    return reduce(DataFrame.union, visited)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank, returning each ``node`` with its ``in_degree`` and ``rank``.

    Edges must be distinct and have a ``weight``. Ranks are initialized uniformly, and dangling
    nodes distribute their rank over all nodes.

    Each iteration adds a uniform base rank to all nodes, which then propagates along the edges. The
    result is therefore a weighted sum of the contributions after 0, 1, 2, ... steps from unit rank
    on every node. These need no global aggregation between steps and only involve reached nodes.
    """
    out_weights = materialize(
        edges.groupBy("source").agg(*aliased_columns(total="sum(weight)"))
    )
    share_expr = f"{damping}D * weight / total AS share"
    transitions = materialize(
        edges.join(out_weights, "source").selectExpr("source", "target", share_expr)
    )
    nodes, node_count = materialize_counted(compute_in_degrees(transitions))
    contributions = _propagate_rank(transitions, iterations)

    mass_by_step = dict(contributions.groupBy("step").sum("amount").collect())
    base_ranks = [1 / max(node_count, 1)]
    for _ in range(iterations):
        propagated_mass = sum(
            mass_by_step.get(step, 0.0) * rank
            for step, rank in enumerate(base_ranks, start=1)
        )
        base_ranks.insert(0, (1 - propagated_mass) / max(node_count, 1))
    received = contributions.groupBy("node").agg(
        *aliased_columns(received=f"sum({double_array(base_ranks)}[step] * amount)")
    )
    return nodes.join(received, "node", "left").selectExpr(
        "node", "in_degree", f"{base_ranks[0]!r}D + coalesce(received, 0) AS rank"
    )


def _propagate_rank(transitions: DataFrame, steps: int) -> DataFrame:
    """Return the rank ``amount`` per ``node`` and ``step``, starting from 1 on every node."""
    current = materialize(
        transitions.groupBy(*aliased_columns(node="target")).agg(
            *aliased_columns(amount="sum(share)", step="1")
        )
    )
    reachable_edges = materialize(
        transitions.join(current.selectExpr("node AS source"), "source", "left_semi")
    )
    checkpoints = [current]
    for first_step in range(2, steps + 1, _STEPS_PER_WRITE):
        pending_steps = []
        for step in range(first_step, min(first_step + _STEPS_PER_WRITE, steps + 1)):
            current = (
                reachable_edges.join(
                    current.selectExpr("node AS source", "amount"), "source"
                )
                .groupBy(*aliased_columns(node="target"))
                .agg(*aliased_columns(amount="sum(amount * share)", step=str(step)))
            )
            pending_steps.append(current)
        checkpoint, row_count = materialize_counted(
            reduce(DataFrame.union, pending_steps)
        )
        if not row_count:
            break
        checkpoints.append(checkpoint)
        current = checkpoint.where(f"step = {step}")
    return reduce(DataFrame.union, checkpoints).where(f"step <= {steps}")
