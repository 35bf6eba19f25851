"""Tests for idempotency and crash recovery of table and file jobs. All posts are synthetic."""

from __future__ import annotations

from datetime import date

import pytest

from chattermap import cli
from chattermap.jobs import dated_folders, edge_tables, erasure, post_tables, report
from chattermap.operators import mentions
from chattermap.queries import maintenance
from chattermap.queries.posts import BEST_DAY_SQL
from chattermap.queries.stores import open_store_database
from chattermap.sources import tables
from chattermap.sources.datasets import SCHEMAS
from chattermap.sources.feed import parse_feed
from tests.examples import POSTS, format_post_time, datetime_at, payload
from tests.support import (
    SimulatedCrash,
    assert_matches_sql,
    assert_rows_equal,
    create_edges_df,
    frame,
    measured_work,
    create_posts_df,
    settings,
    stop,
    write_datasets,
)


def create_feed_df(spark, payloads):
    lines = [(i, datetime_at(40_000 * i), text) for i, text in enumerate(payloads)]
    return frame(spark, lines, SCHEMAS["post_feed"])


def test_parse_feed_assigns_first_matching_status(spark):
    # Synthetic payloads, most of them intentionally malformed.
    payloads_by_status = {
        "bad_json": [
            None,
            "",
            "null",
            "7",
            '[{"id":1}]',
            "{'id':1}",
            '{"id":1',
            '{"id":1,}',
            '{"id":01}',
            '{"id":1} x',
            '{"id":1}]',
            '{"id":1}}',
            '{"id":1}{"id":2}',
            '{"id":1},{"seal":0}',
            '{"id":1,"text":"a\tb"}',
            '{"id":1,"text":"a\\qb"}',
            '{"id":1,"like_num":NaN}',
            '{"id":"x","like_num":"y","text":"cut',
        ],
        "bad_id": [
            "{}",
            '{"id":null}',
            '{"id":"1"}',
            '{"id":1.0}',
            '{"id":1e3}',
            '{"ID":1}',
            '{"id":[1]}',
            '{"id":true,"like_num":"x"}',
            '{"via":{"id":7}}',
            '{"id":9223372036854775808}',
        ],
        "bad_likes": [
            '{"id":1,"like_num":"5"}',
            '{"like_num":2.5,"id":1}',
            '{"like_num":{"id":2},"id":1}',
            '{"id":1,"like_num":""}',
            '{"id":1,"like_num":-9223372036854775809}',
        ],
        "ok": [
            ' {"id":-9223372036854775808}\n',
            '{"\\u0069d":1,"like_num":null}',
            '{"via":{"id":"x"},"id":1,"like_num":-1}',
            '{"id":1,"rejected":"no","seal":"wax"}',
        ],
    }
    expected = [
        (text, status) for status, texts in payloads_by_status.items() for text in texts
    ]
    parsed = parse_feed(create_feed_df(spark, [text for text, _ in expected]))
    assert_rows_equal(parsed.select("payload", "status"), expected)


def test_parse_feed_decodes_fields_without_normalizing(spark):
    line = '{"text":" a\\n\\u00e9\\ud83d\\ude00","twitter_username":12,"create_time":[true],"id":5}'
    parsed = parse_feed(create_feed_df(spark, [line])).drop(
        "line_id", "received_at", "payload"
    )
    assert_rows_equal(parsed, [("ok", 5, "12", "[true]", None, " a\né😀")])


def test_non_string_values_in_string_fields_are_stored_verbatim(spark, tmp_path):
    values = [
        "1.50",
        "1709647629.250",
        "12345678901234567890.123",
        "1e400",
        '{"a": [1, 2]}',
    ]
    values += [
        "-0",
        "false",
        "[ ]",
        '{"text":\n\t"\\u00e9 \\" \\\\ ]}", "t": [true, null]}',
    ]
    template = (
        '{{"via":{{"text":1.0}}, "t\\u0065xt" : {0} ,"twitter_username":{0},"id":{1}}}'
    )
    feed = [
        (i, datetime_at(0), template.format(value, i)) for i, value in enumerate(values)
    ]
    data_dir = write_datasets(tmp_path, post_feed=feed)
    for query in (maintenance.load_post_feed, maintenance.upsert_posts):
        stored = query(spark, data_dir).select(
            "id", "text", "twitter_username", "create_time"
        )
        assert_rows_equal(
            stored, [(i, value, value, None) for i, value in enumerate(values)]
        )


@pytest.mark.parametrize("tables_done", [1, 2])
def test_interrupted_erasure_completes_all_tables_on_retry(
    spark, database, monkeypatch, tables_done
):
    table_names = [f"{database}.{name}" for name in ("posts", "readings", "edges")]
    author_texts = [
        ("Bob-", "@ann"),
        ("bob ", "@BOB. @bobby bob @@bob x@bob"),
        (None, None),
        ("", "@."),
    ]
    posts = create_posts_df(
        spark, [(i, author, None, 0, t) for i, (author, t) in enumerate(author_texts)]
    )
    like_updates = [(i, i, 5, datetime_at(0)) for i in (0, 0, 1, 9)]
    table_dfs = (
        posts,
        frame(spark, like_updates, SCHEMAS["like_updates"]),
        mentions.mention_edges(posts),
    )
    for df, name in zip(table_dfs, table_names):
        tables.save_table(df, name)
    accounts = frame(spark, [("boB.",), (".",), (None,)], "twitter_username string")

    side_effects = iter([tables.replace_table] * tables_done + [stop])
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "replace_table", lambda *args: next(side_effects)(*args))
        erasure.erase_accounts(accounts, *table_names)
    for _ in range(2):
        remaining = erasure.erase_accounts(accounts, *table_names).select("id", "text")
        redacted_text = "[removed] @bobby bob @[removed] x[removed]"
        assert_rows_equal(remaining, [(1, redacted_text), (2, None), (3, "@.")])
        assert_rows_equal(spark.table(table_names[1]), like_updates[2:])
        assert_rows_equal(spark.table(table_names[2]), [("bob ", "bobby"), ("", ".")])


def write_archive_tables(database: str, posts, like_updates=()) -> list[str]:
    table_names = [f"{database}.{name}" for name in ("posts", "readings", "edges")]
    likes = frame(posts.sparkSession, like_updates, SCHEMAS["like_updates"])
    for df, name in zip((posts, likes, mentions.mention_edges(posts)), table_names):
        tables.save_table(df, name)
    return table_names


def test_erasure_scans_posts_twice_and_shuffles_few_rows(spark, database):
    posts = spark.range(20_000).selectExpr(
        "id",
        "'ann' AS twitter_username",
        "id || IF(id % 20 = 0, ' @cy @bob', ' @bob') AS text",
    )
    table_names = write_archive_tables(database, posts)
    accounts = frame(spark, [("bob",)], "twitter_username string")
    # The account list fits under the broadcast threshold; the texts that mention it do not.
    broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    with settings(spark, broadcast_conf), measured_work(spark) as metrics:
        remaining = erasure.erase_accounts(accounts, *table_names)
    assert remaining.where("endswith(text, ' [removed]')").count() == 20_000
    # A third scan rebuilds the edges from the new table.
    assert metrics.rows_read < 3.5 * 20_000 and metrics.rows_shuffled < 20_000 / 4


@pytest.mark.parametrize("listed", [["bob", "BOB-", "cy", "", None], []])
def test_erasure_preserves_nulls_duplicates_and_extra_columns(
    spark, database, either_scale, listed
):
    redactions = {
        text: text
        for text in (None, "", "@", "@@", "@.", "bob", "@bobby", "@ann\n@bob_")
    }
    redactions |= {
        "é@Bob.+\n": "é[removed]\n",
        "@\n@bob": "@\n[removed]",
        "@bob@cy @ann @bob": "[removed][removed] @ann [removed]",
    }
    post_authors = [
        (1, "ann"),
        (1, "ann"),
        (2, "ann"),
        (None, None),
        (2, "Bob"),
        (None, "cy"),
    ]
    rows = [
        (i, author, text, "web") for i, author in post_authors for text in redactions
    ]
    posts = frame(
        spark, rows, "id bigint, twitter_username string, text string, src string"
    )
    like_updates = [(0, post_id, 5, datetime_at(0)) for post_id in (1, 1, None, 2)]
    table_names = write_archive_tables(database, posts, like_updates)

    accounts = frame(spark, [(name,) for name in listed], "twitter_username string")
    remaining = erasure.erase_accounts(accounts, *table_names)
    redacted_rows = [
        (i, author, text, "web")
        for i, author in post_authors[:4]
        for text in redactions.values()
    ]
    assert_rows_equal(remaining, redacted_rows if listed else rows)
    assert_rows_equal(
        spark.table(table_names[1]), like_updates[:3] if listed else like_updates
    )
    assert_rows_equal(
        spark.table(table_names[2]), mentions.mention_edges(remaining).collect()
    )


def test_loading_overlapping_feeds_creates_no_duplicates(spark, tmp_path):
    output_dirs = str(tmp_path / "posts"), str(tmp_path / "quarantine")
    feed = create_feed_df(
        spark, [payload(1), "junk", payload(1), payload("x"), payload(2)]
    )
    for predicate in ("line_id < 2", "true", "true"):
        dated_folders.load_feed(feed.where(predicate), *output_dirs)
    assert_rows_equal(
        dated_folders.read_loaded_lines(spark, *output_dirs).select(
            "line_id", "status", "id"
        ),
        [
            (0, "ok", 1),
            (1, "bad_json", None),
            (2, "ok", 1),
            (3, "bad_id", None),
            (4, "ok", 2),
        ],
    )
    assert_rows_equal(
        spark.read.parquet(output_dirs[1]).select("payload"),
        [("junk",), (payload("x"),)],
    )
    partitions = {path.name for path in (tmp_path / "posts").glob("received_date=*")}
    assert partitions == {"received_date=2024-03-10", "received_date=2024-03-11"}


def test_overwriting_date_partition_preserves_other_partitions(spark, tmp_path):
    rows = [
        (day, "ann", format_post_time(86400 * day), 10**day, "") for day in range(3)
    ]
    dated_folders.write_daily_summary(create_posts_df(spark, rows), str(tmp_path))
    other_files = {
        file for file in tmp_path.rglob("*.parquet") if "03-11" not in file.parent.name
    }

    posts = create_posts_df(
        spark, [*rows, (9, "ann", format_post_time(86401), 5, "late")]
    )
    summary = dated_folders.write_daily_summary(
        posts, str(tmp_path), [date(2024, 3, 11)]
    )
    aggregates = summary.select("n_posts", "likes", "likes_7d")
    assert_rows_equal(aggregates, [(1, 1, 1), (2, 15, 16), (1, 100, 111)])
    assert other_files < set(tmp_path.rglob("*.parquet"))


def test_deduplication_is_crash_safe_and_idempotent(spark, database, monkeypatch):
    table_names = f"{database}.posts", f"{database}.without_id"
    expected = [
        (1, "a", None, 2, None),
        (2, None, "Mon", None, "b"),
        (3, "b", "Tue", 0, "x"),
    ]
    duplicates = [
        (1, "z", "z", 1, "z"),
        (1, "z", "z", None, "z"),
        (2, "z", "z", None, "a"),
    ]
    duplicates += [(3, "b", "Mon", 0, "x"), (3, "a", "Wed", 0, "x"), *expected]
    null_id_rows = [(None, "a", None, 1, "x")] * 2
    tables.save_table(
        create_posts_df(spark, expected + duplicates + null_id_rows), table_names[0]
    )

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(tables, "replace_table", stop)
        post_tables.deduplicate_posts(spark, *table_names)
    assert_rows_equal(spark.table(table_names[0]), expected + duplicates + null_id_rows)
    for _ in range(2):
        assert_rows_equal(post_tables.deduplicate_posts(spark, *table_names), expected)
        assert_rows_equal(spark.table(table_names[1]), null_id_rows)


def test_latest_like_update_is_applied_idempotently(spark, database):
    table = f"{database}.posts"
    tables.save_table(
        create_posts_df(spark, [(i, "a", None, 50, "") for i in (1, 1, 2, None)]), table
    )
    rows = [(1, 1, 70, 5), (2, 1, -1, 5), (9, 1, 90, 4), (3, 1, None, 6), (4, 8, 1, 1)]
    updates = frame(
        spark, [(*r[:3], datetime_at(r[3])) for r in rows * 2], SCHEMAS["like_updates"]
    )
    for _ in range(2):
        updated = post_tables.apply_like_readings(table, updates).select(
            "id", "like_num"
        )
        assert_rows_equal(updated, [(1, -1), (1, -1), (2, 50), (None, 50)])


def test_merge_feed_is_idempotent(spark, database):
    table = f"{database}.posts"
    unchanged = [(2, "b", None, 0, "old"), (None, "c", None, 0, "old")] * 2
    tables.save_table(
        create_posts_df(spark, [(1, "a", None, n, "old") for n in (0, 1)] + unchanged),
        table,
    )
    feed = create_feed_df(
        spark, [payload(1), '{"id":1,"text":"new"}', payload(2, likes="1K"), '{"id":3}']
    )
    for _ in range(2):
        merged = post_tables.merge_feed(table, feed)
        assert_rows_equal(
            merged,
            [*unchanged, (1, None, None, None, "new"), (3, None, None, None, None)],
        )


def test_missing_edges_are_appended_once_with_lowest_batch_id(spark, database):
    table = f"{database}.edges"
    edge_tables.store_distinct_edges(
        create_edges_df(spark, ["ab", "ab", ("a", None)]), table
    )
    rows = [
        (7, None, None),
        (7, "b", "b"),
        (2, None, None),
        (2, None, None),
        (2, "a", None),
    ]
    for _ in range(2):
        stored = edge_tables.append_missing_batches(
            frame(spark, rows, SCHEMAS["edge_batches"]), table
        )
        assert_rows_equal(
            stored,
            [("a", "b", None), ("a", None, None), (None, None, 2), ("b", "b", 7)],
        )


def test_refresh_graph_recovers_from_crash_between_writes(spark, database, monkeypatch):
    table_names = f"{database}.edges", f"{database}.in_degrees"
    edge_tables.store_graph(create_posts_df(spark, POSTS), *table_names)
    author_texts = [
        ("ann", "@bob"),
        ("zed", "@bob"),
        ("zed", "@"),
        ("zed", "@new"),
        (None, "@nameless"),
    ]
    new_posts = create_posts_df(
        spark, [(1, author, None, 0, text) for author, text in author_texts]
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(edge_tables, "upsert_table", stop)
        edge_tables.refresh_graph(new_posts, *table_names)

    degree_changes = edge_tables.refresh_graph(new_posts, *table_names)
    assert_rows_equal(degree_changes, [("bob", 2, 3), (None, 2, 3), ("new", 0, 1)])
    assert_rows_equal(edge_tables.refresh_graph(new_posts, *table_names), [])
    assert spark.table(table_names[0]).count() == 13 + 4
    expected_degrees = spark.sql(
        f"SELECT dst, count(src) FROM {table_names[0]} GROUP BY dst"
    )
    assert_rows_equal(spark.table(table_names[1]), expected_degrees.collect())


def test_cli_list_run_and_report_commands(spark, tiny_data, tmp_path, capsys):
    cli.main(["list"])
    assert "pagerank_top" in capsys.readouterr().out

    cli.main(
        ["run", "best_day", "--data", tiny_data, "--output", str(tmp_path / "out")]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "out")), tiny_data, BEST_DAY_SQL
    )

    store_dir = str(tmp_path / "store")
    posts_path = f"{tiny_data}/posts.parquet"
    cli.main(
        [
            "report",
            "--posts",
            posts_path,
            "--store",
            store_dir,
            "--only",
            "best_day",
            "mention_edges",
        ]
    )
    assert "best_avg_likes" in capsys.readouterr().out
    stored = spark.table(f"{open_store_database(spark, store_dir)}.best_day")
    assert_matches_sql(stored, tiny_data, BEST_DAY_SQL)
    with pytest.raises(tables.TableExistsError):
        cli.main(["run", "mention_edges", "--data", tiny_data, "--store", store_dir])
    with pytest.raises(SystemExit, match="keeps nothing"):
        cli.main(["run", "best_day", "--data", tiny_data, "--store", store_dir])
