"""Graph algorithms as iterative joins. Each takes a logarithmic number of iterations and checkpoints every one."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartulary.functions.columns import named
from cartulary.operators.primitives.frames import union
from cartulary.session import materialize


def resolve_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow ``node -> target`` edges, one per node, to a terminal node with no outgoing edge.

    Returns ``node``, ``target`` and ``depth``; the last two are null if the path leads into a cycle.
    Uses pointer jumping, doubling the distance covered per iteration. If any unresolved path terminates,
    at least one does so in the next iteration, so an iteration that resolves none leaves only cycles.
    """
    non_terminal = edges.selectExpr("node AS target", "false AS ended")
    paths = edges.join(non_terminal, "target", "left").selectExpr(
        "node", "target", "1L AS depth", "ended IS NULL AS ended"
    )
    paths = materialize(paths)
    resolved = paths.where("ended")
    active = paths.where("NOT ended")
    newly_resolved = resolved
    while not newly_resolved.isEmpty():
        next_hops = union(resolved, active).selectExpr(
            "node AS target", "target AS onward", "depth AS further", "ended"
        )
        extended = active.drop("ended").join(next_hops, "target")
        extended = materialize(
            extended.selectExpr(
                "node", "onward AS target", "depth + further AS depth", "ended"
            )
        )
        newly_resolved = extended.where("ended")
        active = extended.where("NOT ended")
        resolved = union(resolved, newly_resolved)
    return union(resolved.drop("ended"), active.select("node"))


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` for every ``source`` and ``target`` connected by one or more edges.

    A shortest path longer than n is one of exactly n edges followed by a shorter one, so each
    iteration extends only the paths of the current maximum length, and doubles that length.
    """
    paths = materialize(edges.distinct().withColumn("distance", F.lit(1)))
    length = 1
    frontier = paths
    while not frontier.isEmpty():
        prefixes = frontier.selectExpr("source", "target AS via")
        suffixes = paths.selectExpr(
            "source AS via", "target", f"distance + {length} AS distance"
        )
        candidates = (
            prefixes.join(suffixes, "via")
            .groupBy("source", "target")
            .agg(*named(distance="min(distance)"))
        )
        new_paths = materialize(
            candidates.join(paths, ["source", "target"], "left_anti")
        )
        paths = union(paths, new_paths)
        length = length * 2
        frontier = new_paths.where(f"distance = {length}")
    return paths


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each node of an undirected ``a - b`` edge list with the minimum node of its component.

    Returns ``node`` and ``component`` for all nodes except those minimums. This is the alternating
    star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each
    neighbourhood is reduced by an aggregate and a join, so a high-degree node's edges are never collected.
    """
    edges = input_edges.where("a != b").selectExpr(
        "greatest(a, b) AS high", "least(a, b) AS low"
    )
    edges = materialize(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.selectExpr("high AS node", "low AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbours = edges.groupBy(F.col("high").alias("centre")).agg(
        *named(least="min(low)")
    )
    return edges.join(min_neighbours, F.expr("low = centre"), "left").selectExpr(
        "high", "coalesce(least, low) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("high").agg(*named(least="min(low)"))
    return (
        edges.join(min_neighbours, "high")
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    return (
        endpoints.groupBy("node")
        .agg(*named(tangled="bool_or(is_leaf) AND count(*) > 1"))
        .where("tangled")
        .isEmpty()
    )
