"""Tests for search, engagement, timestamp parsing and data quality. All posts are synthetic."""

from __future__ import annotations

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from chattermap.functions import times
from chattermap.functions.rows import row_digest
from chattermap.operators import engagement, quality, search
from chattermap.queries.posts import SAVED_SEARCH_MATCHES_SQL, preview_posts
from chattermap.sources.datasets import SCHEMAS, read_dataset, read_posts
from tests.examples import POSTS, format_post_time
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    frame,
    create_posts_df,
    fetch_sql_rows,
)


def test_keyword_search_matches_all_phrases_literally_in_any_order(spark):
    posts_df = create_posts_df(spark, POSTS)
    assert_rows_equal(search.keyword_search(posts_df).select("id"), [(1,), (10,)])
    assert_rows_equal(search.keyword_search(posts_df, ["%"]), [])
    assert_rows_equal(search.keyword_search(posts_df, ["h_"]), [])
    assert search.keyword_search(posts_df, []).count() == len(POSTS) - 1


def test_saved_search_without_inlined_rules_matches_sql(spark, tiny_data, either_scale):
    rules_df = read_dataset(spark, tiny_data, "search_rules")
    matches_df = search.saved_search_matches(
        read_posts(spark, tiny_data), rules_df, max_inline_rules=0
    )
    assert_matches_sql(matches_df, tiny_data, SAVED_SEARCH_MATCHES_SQL)


@pytest.mark.parametrize("max_inline_rules", [0, 200])
def test_saved_search_scans_full_text_and_preserves_duplicates(spark, max_inline_rules):
    post = (None, "ann", None, 0, "x" * 20_000 + "a\n🔥 it's a\\b")
    terms = [
        ["a\n🔥 it's"],
        ["🔥", "xx", "xxx"],
        ["a\\b", None],
        ["a\\b", "absent"],
        [""],
        None,
    ]
    rules_df = frame(spark, enumerate(terms), SCHEMAS["search_rules"])
    matches_df = search.saved_search_matches(
        create_posts_df(spark, [post, post]), rules_df, max_inline_rules
    )
    assert_rows_equal(matches_df, [(rule_id, None, "ann") for rule_id in (0, 1, 2)] * 2)


def test_best_day_and_likes_by_user(spark):
    posts_df = create_posts_df(spark, POSTS)
    assert_rows_equal(engagement.best_day(posts_df), [("Tue", 21.0)])
    expected_means = {
        "ann": 20.0,
        "bob": 30.0,
        "cat": 3.0,
        "dan": 1.0,
        "eve": 1.0,
        "fay": 5.0,
    }
    assert_rows_equal(engagement.likes_by_user(posts_df), expected_means.items())


def test_best_day_breaks_ties_alphabetically_with_nulls_last(spark):
    day_likes = [("Wed", 5), (None, 5), ("Tue", 5), ("Fri", None)]
    posts_df = create_posts_df(
        spark, [(1, "ann", day, likes, "") for day, likes in day_likes]
    )
    assert [row.day for row in engagement.best_day(posts_df, 4).collect()] == [
        "Tue",
        "Wed",
        None,
        "Fri",
    ]
    assert_rows_equal(engagement.best_day_per_user(posts_df), [("ann", "Tue", 5.0, 1)])


def test_median_is_exact_for_odd_and_even_counts_and_nulls(spark, either_scale):
    likes_by_hour = {
        0: [9, 1, 1, None, 4, 100],
        1: [-1, 2, 2, 7, 8, 8],
        2: [None],
        3: [2**63 - 1] * 2,
    }
    posts = [
        (1, "ann", format_post_time(3600 * hour), n, "")
        for hour, likes in likes_by_hour.items()
        for n in likes
    ]
    assert_rows_equal(
        engagement.likes_by_weekday_hour(create_posts_df(spark, posts)).drop("day"),
        [
            (0, 6, 23.0, 4.0),
            (1, 6, 26 / 6, 4.5),
            (2, 1, None, None),
            (3, 2, 2.0**63, 2.0**63),
        ],
    )


def test_rolling_seven_day_total_uses_calendar_days(spark):
    posts = [
        (1, "ann", format_post_time(86400 * day), 10**i, "")
        for i, day in enumerate([0, 6, 7, 14])
    ]
    summary_df = engagement.daily_author_summary(create_posts_df(spark, posts))
    assert_rows_equal(
        summary_df.select("likes", "likes_7d"),
        [(1, 1), (10, 11), (100, 110), (1000, 1000)],
    )


def test_timestamp_parsing_drops_malformed_and_invalid_values(spark):
    valid_timestamps = {
        "Tue Mar 05 14:07:09 +0000 2024": datetime(2024, 3, 5, 14, 7, 9),
        "Mon Feb 29 23:59:59 +0000 2024": datetime(2024, 2, 29, 23, 59, 59),
        "Sun Mar 10 02:30:00 +0000 2024": datetime(2024, 3, 10, 2, 30),
        "Wed Dec 31 23:59:59 +0000 1969": datetime(1969, 12, 31, 23, 59, 59),
        "Fri Dec 31 23:59:59 +0000 9999": datetime(9999, 12, 31, 23, 59, 59),
    }
    invalid_timestamps = [
        "Wed Feb 29 00:00:00 +0000 2023",
        "Tue Mar 00 14:07:09 +0000 2024",
        "Tue Mar 05 24:00:00 +0000 2024",
        "Tue Mar 05 14:07:60 +0000 2024",
        "Tue Mar 05 14:07:09 +0100 2024",
        "Tue Mar 05 14:07:09 +0000 0000",
        "Tue Mar 05 14:07:09 +0000 2024\n",
        "Tue Mar 5 14:07:09 +0000 2024",
        "Tue MAR 05 14:07:09 +0000 2024",
        "Xyz Mar 05 14:07:09 +0000 2024",
        "Tue Mar ٠٥ 14:07:09 +0000 2024",
        "",
        None,
    ]
    raw_df = frame(
        spark,
        [(raw,) for raw in [*valid_timestamps, *invalid_timestamps]],
        "create_time string",
    )
    time_cols = [
        times.utc_timestamp("second"),
        times.utc_date("second"),
        times.utc_hour("second"),
    ]
    assert_rows_equal(
        engagement.timestamped_posts(raw_df).select("create_time", *time_cols),
        [
            (raw, parsed, parsed.date(), parsed.hour)
            for raw, parsed in valid_timestamps.items()
        ],
    )


def test_weeks_start_on_monday(spark):
    raw_df = frame(
        spark,
        [(format_post_time(86399),), (format_post_time(86400),)],
        "create_time string",
    )
    weeks_df = engagement.timestamped_posts(raw_df).select(
        times.utc_week_start("second")
    )
    assert_rows_equal(weeks_df, [(date(2024, 3, 4),), (date(2024, 3, 11),)])


def test_row_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = [
        ("a", "b"),
        ("ab", ""),
        ("", "ab"),
        (None, "ab"),
        ("ab", None),
        ("-", "ab"),
        ("1:a", ""),
    ]
    digests_df = frame(spark, pairs * 2, "x string, y string").select(
        row_digest(["x", "y"])
    )
    assert digests_df.distinct().count() == len(pairs)


def test_validation_counts_violations_per_check(spark):
    posts = [
        (1, "ann", format_post_time(0), 1, "fine @bob"),
        (1, "ann", format_post_time(0), 1, "fine @bob"),
        (1, "ann\n", format_post_time(0), -1, "@ nobody"),
        (None, None, None, None, None),
        (None, None, None, None, None),
        (2, "", "Mon", 0, ""),
    ]
    expected_counts = {
        "null_id": 2,
        "repeated_id": 2,
        "repeated_row": 2,
        "bad_author": 4,
        "bad_time": 3,
    }
    expected_counts |= {
        "null_likes": 2,
        "negative_likes": 1,
        "no_text": 3,
        "no_target": 1,
    }
    assert_rows_equal(
        quality.validate_posts(create_posts_df(spark, posts)), expected_counts.items()
    )


def test_validation_reports_missing_column_or_type_mismatch(spark):
    posts_df = create_posts_df(spark, POSTS)
    with pytest.raises(quality.SchemaError, match="text is missing"):
        quality.validate_posts(posts_df.drop("text"))
    with pytest.raises(quality.SchemaError, match="like_num has type int"):
        quality.validate_posts(
            posts_df.withColumn("like_num", F.col("like_num").cast("int"))
        )


def test_preview_returns_three_stored_rows(spark, tiny_data):
    rows = [tuple(row) for row in preview_posts(spark, tiny_data).collect()]
    stored_rows = fetch_sql_rows(tiny_data, "SELECT * FROM posts")
    assert len(rows) == 3
    assert all(rows.count(row) <= stored_rows.count(row) for row in rows)
