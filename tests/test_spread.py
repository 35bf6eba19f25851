"""Tests for audience coverage, coordinated accounts and cascades. All data is synthetic."""

from __future__ import annotations

from collections import defaultdict

import pytest

from chattermap.operators.cascades import mention_cascades
from chattermap.operators.coordination import coordinated_accounts
from chattermap.operators.coverage import audience_cover
from chattermap.queries.mentions import MENTION_EDGES_SQL
from tests import brute_force
from tests.examples import format_post_time, generate_random_edges
from tests.support import (
    assert_rows_equal,
    create_edges_df,
    measured_work,
    create_posts_df,
)


def greedy_cover(edges, k: int) -> list[tuple]:
    audiences, covered, selected = defaultdict(set), set(), []
    for src, dst in brute_force.clean_edges(edges):
        audiences[dst].add(src)
    for rank in range(1, k + 1):
        neg_gain, account = min(
            (-len(audience - covered), account)
            for account, audience in audiences.items()
        )
        if not neg_gain:
            break
        covered |= audiences[account]
        selected.append((rank, account, -neg_gain, len(covered)))
    return selected


@pytest.mark.parametrize(("k", "finalists"), [(4, 1), (100, 6)])
def test_audience_cover_matches_greedy_regardless_of_candidates_per_pass(
    spark, k, finalists
):
    edges = generate_random_edges(25, 90, seed=1)
    assert_rows_equal(
        audience_cover(create_edges_df(spark, edges), k, finalists),
        greedy_cover(edges, k),
    )


def test_coordination_requires_three_texts_within_five_minutes_and_groups_transitively(
    spark,
):
    offsets = {
        "a": [0, 0, 0],
        "b": [300, -300, 1],
        "c": [600, -301, 301],
        "late": [0, 0, -301],
    }
    posts = [
        (1, author, format_post_time(s), 0, text)
        for author in offsets
        for s, text in zip(offsets[author], "xyz")
    ]
    result_df = coordinated_accounts(create_posts_df(spark, posts * 2))
    assert_rows_equal(result_df, [("a", "a", 3, 1), ("b", "a", 3, 2), ("c", "a", 3, 1)])


def test_coordination_counts_two_viral_texts_without_join_explosion(spark):
    # A self-join on the viral texts would produce 400 million rows.
    text_expr = "explode(array('viral', 'also viral', 'couple' || id DIV 2)) AS text"
    posts_df = spark.range(20_000).selectExpr(
        "string(id) AS twitter_username",
        f"'{format_post_time(0)}' AS create_time",
        text_expr,
    )
    with measured_work(spark) as metrics:
        size_counts = (
            coordinated_accounts(posts_df).groupBy("size", "partners").count().collect()
        )
    assert_rows_equal(size_counts, [(2, 1, 20_000)])
    assert metrics.rows_shuffled < 50 * 60_000


def test_cascade_parent_is_latest_mention_within_one_day(spark, either_scale):
    day = 86_400
    mentions = [
        (1, "a", 5, "x"),
        (2, "b", 5, "x"),
        (3, "x", 5, "y"),
        (4, "x", day + 5, "z"),
    ]
    mentions += [
        (5, "x", day + 6, "q"),
        (6, "z", day + 9, "b"),
        (6, "z", day + 10, "a"),
    ]
    mentions += [
        (7, "b", day + 20, "w"),
        (None, "w", day + 30, "v"),
        (8, "w", day + 30, "w"),
    ]
    posts_df = create_posts_df(
        spark,
        [(i, src, format_post_time(s), 0, f"@{dst}") for i, src, s, dst in mentions],
    )
    assert_rows_equal(mention_cascades(posts_df), [(2, "b", 4, 3, 3, day + 15)])


def test_deep_cascade_has_bounded_job_count(spark):
    posts_df = create_posts_df(
        spark,
        [
            (i, "ab"[i % 2], format_post_time(i), 0, "@" + "ba"[i % 2])
            for i in range(1000)
        ],
    )
    with measured_work(spark) as metrics:
        assert_rows_equal(mention_cascades(posts_df), [(0, "a", 1000, 2, 999, 999)])
    assert metrics.jobs < 60
