"""Property-based tests for graph invariants on arbitrary edge lists."""

from __future__ import annotations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chattermap.operators import degrees, pagerank, traversal, triangles
from tests import brute_force
from tests.support import assert_rows_equal, create_edges_df

NAMES = ["A", "a", "", "o'b", "u10", "u2"]
named_edges = st.lists(
    st.tuples(*[st.sampled_from(NAMES)] * 2), min_size=4, max_size=25
)
any_edges = st.lists(
    st.tuples(*[st.sampled_from([*NAMES, None])] * 2), min_size=8, max_size=40
)
fast_settings = settings(max_examples=5, deadline=None, derandomize=True, database=None)


@fast_settings
@given(rows=named_edges)
def test_degrees_sum_to_edge_count_and_pagerank_to_one_without_nulls(spark, rows):
    edges_df = create_edges_df(spark, rows)
    assert_rows_equal(
        degrees.vertex_degrees(edges_df).groupBy().sum(), [(len(rows), len(rows))]
    )
    assert sum(
        row.score for row in pagerank.pagerank(edges_df, 2).collect()
    ) == pytest.approx(1)


@fast_settings
@given(rows=any_edges, renamed=st.permutations(NAMES))
def test_triangle_count_is_invariant_to_relabeling_reversal_and_duplicates(
    spark, rows, renamed
):
    name_map = dict(zip(NAMES, renamed))
    transformed_df = create_edges_df(
        spark, [(name_map.get(dst), name_map.get(src)) for src, dst in rows * 2]
    )
    assert_rows_equal(
        triangles.triangle_count(transformed_df),
        [(len(brute_force.find_triangles(rows)),)],
    )


@fast_settings
@given(rows=any_edges)
def test_bfs_distance_is_min_predecessor_distance_plus_one(spark, rows):
    distances = dict(
        traversal.bfs_distances(create_edges_df(spark, rows), "A", len(NAMES)).collect()
    )
    assert distances["A"] == 0
    for node in set(NAMES) - {"A"}:
        candidates = [
            distances[src] + 1 for src, dst in rows if dst == node and src in distances
        ]
        assert distances.get(node) == min(candidates, default=None)
