"""Test that iterative jobs produce correct results despite repeated executor loss."""

from __future__ import annotations

import pytest

from chattermap.operators import components, pagerank, traversal
from tests import brute_force
from tests.examples import generate_random_edges
from tests.support import assert_rows_equal, create_edges_df, losing_executors

EDGES = generate_random_edges(25, 70, seed=9)


@pytest.fixture(autouse=True)
def forgetful_executors(spark, large_scale):
    with losing_executors(spark):
        yield


def test_pagerank(spark):
    scores_df = pagerank.pagerank(create_edges_df(spark, EDGES), 7)
    assert_rows_equal(scores_df, brute_force.undamped_pagerank(EDGES, 7).items())


def test_bfs_distances(spark):
    distances, _ = brute_force.search(brute_force.build_directed_adjacency(EDGES), "u0")
    assert_rows_equal(
        traversal.bfs_distances(create_edges_df(spark, EDGES), "u0", 25),
        distances.items(),
    )


def test_weak_components(spark):
    components_df = components.weak_components(create_edges_df(spark, EDGES))
    assert_rows_equal(components_df, brute_force.weak_components(EDGES))
