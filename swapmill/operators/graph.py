"""Connected components and shortest paths using iterative joins, checkpointed after each iteration."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swapmill.scratch import (
    broadcast_if_small,
    checkpoint_and_count,
    prepare_lookup_table,
    write_and_count,
)


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each ``src`` to ``dst`` edge in both directions, preserving any other columns."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", *other_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with its ``component``, identified by a member node.

    Uses randomized contraction: each iteration maps every node to the node with the lowest hash
    among itself and its neighbours. This shrinks even a path graph by a constant factor, so the
    iteration count is logarithmic in the size of the largest component (Bögeholz, Brand and Todor,
    "In-database connected component analysis").
    """
    mappings = []
    for seed in count():
        candidates = symmetrize_edges(edges).selectExpr(
            "src AS node",
            f"least(struct(xxhash64({seed}, src) AS lot, src AS node),"
            f" struct(xxhash64({seed}, dst) AS lot, dst AS node)) AS draw",
        )
        mapping = prepare_lookup_table(
            candidates.groupBy("node").agg(F.expr("min(draw).node AS component"))
        )
        mappings.append(mapping)
        edges, edge_count = write_and_count(_contract_edges(edges, mapping))
        if not edge_count:
            break
    components = mappings[0]
    for next_mapping in mappings[1:]:
        with_parent = components.join(
            next_mapping.toDF("component", "parent"), "component", "left"
        )
        components = with_parent.selectExpr(
            "node", "coalesce(parent, component) AS component"
        )
    return components


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Map edge endpoints to their components, then drop self-loops and duplicate edges."""
    relabelled = edges.join(mapping.toDF("src", "a"), "src").join(
        mapping.toDF("dst", "b"), "dst"
    )
    cross_edges = relabelled.where("a <> b")
    return cross_edges.selectExpr(
        "least(a, b) AS src", "greatest(a, b) AS dst"
    ).distinct()


def nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Runs a multi-source breadth-first search, breaking ties by the smallest source. ``edges`` must
    be symmetric. A node's neighbours are then in the same or an adjacent BFS level, so only the
    last two frontiers need to be checked for visited nodes.
    """
    frontiers = [
        prepare_lookup_table(
            sources.selectExpr("source AS node", "source", "0 AS hops")
        )
    ]
    for hops in count(1):
        neighbours = edges.join(frontiers[-1].withColumnRenamed("node", "src"), "src")
        reached = neighbours.groupBy(F.expr("dst AS node")).agg(
            F.expr("min(source) AS source")
        )
        for visited in frontiers[-2:]:
            reached = reached.join(visited, "node", "left_anti")
        frontier, frontier_size = checkpoint_and_count(
            reached.withColumn("hops", F.lit(hops))
        )
        if not frontier_size:
            break
        frontiers.append(broadcast_if_small(frontier, frontier_size))
    return reduce(DataFrame.union, frontiers)


def shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum ``cost`` from each ``source`` to each reachable ``node``, with its ``hops``.

    ``edges`` are directed from ``src`` to ``dst`` and have a non-negative ``cost``. Ties are broken
    by fewest hops. Each iteration relaxes the outgoing edges of the paths that improved in the
    previous one (Bellman-Ford), until no path improves.
    """
    edges = prepare_lookup_table(edges.selectExpr("src AS node", "dst", "cost AS step"))
    paths = sources.selectExpr(
        "source", "source AS node", "0L AS cost", "0 AS hops", "true AS fresh"
    )
    improved = True
    while improved:
        extended = paths.where("fresh").join(edges, "node")
        candidates = extended.selectExpr(
            "source", "dst", "cost + step", "hops + 1", "true"
        )
        shortest = (
            paths.withColumn("fresh", F.lit(False))
            .union(candidates)
            .groupBy("source", "node")
            .agg(F.expr("min(struct(cost, hops, fresh)) AS path"))
        )
        paths, improved = checkpoint_and_count(
            shortest.select("source", "node", "path.*"), "fresh"
        )
    return paths.drop("fresh")
