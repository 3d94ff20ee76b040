"""Test graph algorithms on graphs that require many iterations."""

import random
from itertools import pairwise

import numpy as np

from gamekin.operators.graph import connected_components, page_rank, shortest_hops
from gamekin.sources.workspace import create_local_table
from tests.brute_force import reference_connected_components
from tests.support import assert_close, rows_of, settings

EDGES_SCHEMA = "source long, target long"


def test_connected_components_on_shuffled_path_and_star_graphs(spark):
    rng = random.Random(8)
    edges = [
        *pairwise(rng.sample(range(400), 400)),
        *((900, leaf) for leaf in range(500, 800)),
        (-1, -2),
        (-2, -1),
    ]
    rng.shuffle(edges)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = dict(
            rows_of(
                connected_components(create_local_table(spark, edges, "a long, b long"))
            )
        )
    assert actual == reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_connected_components_with_no_edges(spark):
    assert (
        rows_of(connected_components(create_local_table(spark, [], "a long, b long")))
        == []
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [(0, 1), (0, 2), (1, 2), (2, 0), (3, 2), (3, 4)]
    adjacency = np.zeros((5, 5))
    adjacency[tuple(zip(*edges, (4, 4), strict=True))] = 1
    expected_ranks = np.full(5, 0.2)
    for _ in range(7):
        expected_ranks = 0.15 / 5 + 0.85 * expected_ranks @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    ranks_df = page_rank(
        spark.range(5), create_local_table(spark, edges, EDGES_SCHEMA), 7, 0.85
    )
    assert_close(rows_of(ranks_df), enumerate(expected_ranks.tolist()))


def test_shortest_hops_has_no_depth_limit_and_breaks_ties_by_lowest_source_id(spark):
    edges_df = create_local_table(
        spark,
        [*pairwise(range(25)), (30, 1), (31, 30), (24, 0), (32, 33), (2, 33)],
        EDGES_SCHEMA,
    )
    nodes_df = create_local_table(spark, zip([*range(25), 30, 31, 32, 33]), "id long")
    hops_df = shortest_hops(
        nodes_df,
        edges_df,
        create_local_table(spark, [(30,), (0,), (0,), (32,)], "id long"),
    )
    expected_path_rows = [(node, node, 0) for node in range(25)]
    assert rows_of(hops_df) == [
        *expected_path_rows,
        (30, 0, 30),
        (31, None, None),
        (32, 0, 32),
        (33, 1, 32),
    ]
