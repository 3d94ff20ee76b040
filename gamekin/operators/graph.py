"""Graph algorithms as iterative joins. Messages are aggregated map-side to avoid skew from high-degree nodes."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamekin.kernels.components import contract_links
from gamekin.operators.joins import skew_aware_join
from gamekin.sources.workspace import checkpoint, stage, checkpoint_to_parquet

STEPS_PER_CHECKPOINT = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(id, component)`` for each node in the undirected edges ``(a, b)``.

    Each component is labelled with its lowest id. Alternates the large-star and small-star steps of Kiveris et al.,
    "Connected components in MapReduce and beyond" (2014), which converge in few iterations even on long chains. Each
    task also contracts the edges in its own partition.
    """
    while True:
        # Sort so that contraction is deterministic across task retries.
        contracted = edges.sortWithinPartitions("a", "b").mapInArrow(
            contract_links, "a long, b long"
        )
        edges = checkpoint_to_parquet(contracted.distinct())
        symmetric_edges = edges.toDF("other", "node").unionByName(
            edges.toDF("node", "other")
        )
        node_stats = stage(
            symmetric_edges.groupBy("node").agg(
                F.min("other").alias("lowest"), F.count("*").alias("degree")
            )
        )
        # The graph has converged to a set of stars once every node with a lower neighbour has no other neighbour.
        if node_stats.frame.filter("lowest < node AND degree > 1").isEmpty():
            return node_stats.frame.select(
                F.col("node").alias("id"), F.least("node", "lowest").alias("component")
            )

        # Large star: connect each node's higher neighbours to the minimum of the node and its neighbours.
        large_star_input = skew_aware_join(
            edges.toDF("node", "other"), node_stats, "node"
        )
        large_star_edges = checkpoint(
            large_star_input.select(
                F.least("node", "lowest").alias("a"), F.col("other").alias("b")
            ).distinct()
        )
        # Small star: connect each node and its lower neighbours to the minimum among them.
        small_star_input = skew_aware_join(
            large_star_edges,
            large_star_edges.groupBy("b").agg(F.min("a").alias("lowest")),
            "b",
        )
        edges = small_star_input.selectExpr("lowest AS a", "if(a = lowest, b, a) AS b")


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return PageRank as ``(id, value)`` after a fixed number of iterations over ``(source, target)`` edges.

    Dangling nodes are given a self-loop.
    """
    graph = stage(_build_adjacency_lists(nodes, edges))
    num_nodes = max(graph.rows, 1)
    targets = F.when(F.size("targets") > 0, F.col("targets")).otherwise(F.array("id"))
    adjacency = graph.frame.withColumn("targets", targets)
    ranks = adjacency.withColumn("value", F.lit(1 / num_nodes))
    for iteration in range(1, iterations + 1):
        contributions = ranks.select(
            F.explode("targets").alias("id"),
            (F.col("value") / F.size("targets")).alias("share"),
        )
        incoming = contributions.groupBy("id").agg(F.sum("share").alias("received"))
        if iteration % STEPS_PER_CHECKPOINT == 0:
            incoming = checkpoint(incoming)
        rank = (1 - damping) / num_nodes + damping * F.coalesce("received", F.lit(0.0))
        ranks = adjacency.join(incoming.hint("shuffle_hash"), "id", "left").withColumn(
            "value", rank
        )
    return ranks.select("id", "value")


def shortest_hops(nodes: DataFrame, edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return ``(id, hops, start_id)`` for each node's nearest source, using multi-source breadth-first search.

    Ties resolve to the lowest source id. ``hops`` and ``start_id`` are null for unreachable nodes.
    """
    adjacency = checkpoint(_build_adjacency_lists(nodes, edges))
    frontier = stage(
        sources.select("id").distinct().selectExpr("id", "0L AS hops", "id AS start_id")
    )
    visited = frontier.frame
    for hops in count(1):
        if not frontier.rows:
            break
        messages = adjacency.join(frontier.frame, "id").select(
            F.explode("targets").alias("id"), "start_id"
        )
        neighbors = messages.groupBy("id").agg(
            F.lit(hops).cast("long").alias("hops"), F.min("start_id").alias("start_id")
        )
        frontier = stage(neighbors.join(visited, "id", "left_anti"))
        visited = visited.unionByName(frontier.frame)
        if hops % (4 * STEPS_PER_CHECKPOINT) == 0:
            visited = checkpoint(visited)
    return adjacency.select("id").join(visited, "id", "left")


def _build_adjacency_lists(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row per node with its ``targets``. In-degree is unbounded, but out-degree must be small."""
    edges_and_nodes = edges.select(F.col("source").alias("id"), "target").unionByName(
        nodes.select("id"), allowMissingColumns=True
    )
    return edges_and_nodes.groupBy("id").agg(F.collect_list("target").alias("targets"))
