"""Tests for mention graphs, degrees, popularity and timelines. All posts are synthetic."""

from __future__ import annotations

import pytest

from chattermap.operators import account_lists, degrees, mentions, popularity, timeline
from chattermap.sources.datasets import SCHEMAS
from tests.examples import GRAPH, POSTS, format_post_time
from tests.support import assert_rows_equal, create_edges_df, frame, create_posts_df

TARGETS = {
    "ann": ["bob", "cat"],
    "bob": ["ann", "cat"],
    "cat": ["ann", "bob", None],
    "dan": ["bob.", "example.com"],
    "eve": ["Bob", "ann", "eve", None],
}
EDGES = [(src, dst) for src, targets in TARGETS.items() for dst in targets]


@pytest.fixture
def posts(spark):
    return create_posts_df(spark, POSTS)


@pytest.fixture
def edges(spark):
    return create_edges_df(spark, EDGES)


def test_mention_edges_use_first_handle_verbatim(posts):
    assert_rows_equal(mentions.mention_edges(posts), EDGES)
    matched = [edge for edge in EDGES if edge[1] is not None]
    assert_rows_equal(mentions.mention_edges(posts, drop_unmatched=True), matched)


def test_all_mention_edges_skip_emails_and_lowercase_only_ascii(spark):
    rows = [(1, "İAnn", None, 0, "@Bob. @bob @@cat a@mail.example é@dan @eve@fay")] * 2
    rows += [(2, "Bob", None, 0, "@BOB"), (3, None, None, 0, "@bob")]
    expected = [("İann", handle, 2) for handle in ("bob", "cat", "dan", "eve")]
    assert_rows_equal(
        mentions.all_mention_edges(create_posts_df(spark, rows)), expected
    )


def test_audit_resolves_variants_to_most_active_author(spark):
    author_texts = [
        ("Bob", "@BOB.-"),
        ("bob+", "@Bob"),
        ("bob+", "@..."),
        (".", "@zed"),
        (None, "@zed"),
    ]
    posts = create_posts_df(
        spark, [(1, author, None, 0, text) for author, text in author_texts]
    )
    assert_rows_equal(
        mentions.mention_target_audit(posts),
        [
            ("BOB.-", 1, "variant", "bob+"),
            ("Bob", 1, "author", "Bob"),
            ("...", 1, "unknown", None),
            ("zed", 2, "unknown", None),
        ],
    )


def test_degrees_count_non_null_endpoints_and_keep_null_vertex(edges):
    expected = {"ann": 3, "bob": 2, "cat": 2, None: 2, "Bob": 1, "bob.": 1, "eve": 1}
    assert_rows_equal(degrees.in_degrees(edges), {**expected, "example.com": 1}.items())
    assert_rows_equal(
        degrees.out_degrees(edges), {**dict.fromkeys(TARGETS, 2), "eve": 3}.items()
    )
    assert degrees.vertices(edges).count() == 9


@pytest.mark.parametrize(
    ("graph", "values", "names"),
    [
        (GRAPH, [(3, 4)], [("D", "A")]),
        (EDGES, [(3, 3)], [("ann", "eve")]),
        ([("a", None)], [(1, 0)], []),
        ([("a", None), ("b", None), (None, "c")], [(2, 1)], [("c", "a")]),
        ([], [], []),
    ],
)
def test_max_degrees(spark, graph, values, names):
    assert_rows_equal(degrees.max_degrees(create_edges_df(spark, graph)), values)
    assert_rows_equal(degrees.max_degree_users(create_edges_df(spark, graph)), names)


def test_popularity_uses_mean_of_means_and_skips_unmentioned_authors(posts, edges):
    assert_rows_equal(popularity.popularity_thresholds(posts, edges), [(10.0, 1.625)])
    assert_rows_equal(popularity.popular_users(posts, edges), [("ann",), ("bob",)])
    assert_rows_equal(popularity.unpopular_users(posts, edges), [("eve",)])
    assert_rows_equal(popularity.upward_mention_rate(posts, edges), [(0.25,)])


def test_popularity_thresholds_are_inclusive(spark):
    # Three means of 0.1 average to slightly more than 0.1 in floating point.
    cycle = [("a", "@b"), ("b", "@c"), ("c", "@a")]
    rows = [
        (i, author, None, int(i == 0), text)
        for author, text in cycle
        for i in range(10)
    ]
    posts = create_posts_df(spark, rows)
    edges = mentions.mention_edges(posts)
    assert_rows_equal(popularity.popular_users(posts, edges), [("a",), ("b",), ("c",)])
    assert_rows_equal(popularity.upward_mention_rate(posts, edges), [(None,)])
    assert_rows_equal(
        popularity.likes_degree_correlation(posts, edges), [(3, None, None)]
    )


def test_cohort_mention_rate_ignores_duplicate_members(spark, edges):
    senders = frame(spark, [("cat",), ("cat",), (None,)], "twitter_username string")
    receivers = frame(spark, [("ann",), ("ann",), (None,)], "twitter_username string")
    assert_rows_equal(
        popularity.cohort_mention_rate(edges, senders, receivers), [(1 / 3,)]
    )


def test_list_mention_matrix_includes_lists_without_edges(spark, edges):
    members = frame(
        spark, [("eve", "x"), ("ann", "x"), ("zed", "y")], SCHEMAS["cohort_members"]
    )
    assert_rows_equal(
        account_lists.list_mention_matrix(edges, members),
        [
            ("x", "x", 6, 2, 1 / 3),
            ("x", "y", 6, 0, 0.0),
            ("y", "x", 0, 0, None),
            ("y", "y", 0, 0, None),
        ],
    )


def test_reply_must_be_strictly_later_and_within_one_day(spark):
    events = [
        ("a", "b", 10),
        ("b", "a", 10),
        ("a", "b", 20),
        ("a", "b", 20),
        ("b", "a", 86420),
    ]
    events += [
        ("c", "d", 86399),
        ("d", "c", 86400),
        ("d", "c", 86500),
        ("c", "c", 86600),
    ]
    posts = create_posts_df(
        spark,
        [
            (1, src, format_post_time(second), 0, f"@{dst}")
            for src, dst, second in events
        ],
    )
    assert_rows_equal(
        timeline.mention_reply_delay(posts),
        [("b", 2, 1, 86400.0), ("a", 2, 1, 10.0), ("d", 1, 1, 1.0), ("c", 2, 0, None)],
    )
