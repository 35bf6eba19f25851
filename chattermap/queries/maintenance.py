"""Queries that load, merge and update tables. They modify copies, never the source datasets."""

from __future__ import annotations

import string
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chattermap.jobs import dated_folders, edge_tables, erasure, post_tables
from chattermap.operators.mentions import mention_edges
from chattermap.queries.shared_sql import EDGES_CTE, FEED_CTE, TARGET_EXPR
from chattermap.queries.stores import open_store_database, get_job_folder
from chattermap.sources import tables
from chattermap.sources.datasets import read_dataset, read_posts
from chattermap.sources.feed import valid_lines

VERTEX_STATEMENT = "SELECT DISTINCT explode(array(src, dst)) AS node FROM {graph_edges}"


def save_query_result(
    spark: SparkSession,
    data_dir: str,
    statement: str = VERTEX_STATEMENT,
    name: str = "saved",
    store: str | None = None,
) -> DataFrame:
    """Save the result of a SQL statement over ``{graph_edges}``, replacing any existing table.

    A second save is then attempted to verify that it cannot overwrite the new table.
    """
    table = f"{open_store_database(spark, store)}.{name}"
    edges = read_dataset(spark, data_dir, "graph_edges")
    tables.drop_table(spark, table)
    result = tables.save_statement(spark, statement, table, graph_edges=edges)
    with suppress(tables.TableExistsError):
        tables.save_statement(spark, statement, table, graph_edges=edges)
        raise RuntimeError(f"table {table} was saved over")
    return result


SAVE_QUERY_RESULT_SQL = (
    "SELECT src AS node FROM graph_edges UNION SELECT dst FROM graph_edges"
)


def append_edges(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append all incoming batches to an edge table and return the row count per edge."""
    table = f"{open_store_database(spark, store)}.all_edges"
    edge_tables.load_edges(read_dataset(spark, data_dir, "graph_edges"), table)
    all_edges = edge_tables.append_batches(
        read_dataset(spark, data_dir, "edge_batches"), table
    )
    return all_edges.groupBy("src", "dst").agg(F.count("*").alias("copies"))


APPEND_EDGES_SQL = """
SELECT src, dst, count(*) AS copies
FROM (SELECT src, dst FROM graph_edges UNION ALL SELECT src, dst FROM edge_batches) GROUP BY ALL
"""


def append_missing_edges(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Append incoming edges not already in the table and return them with their batch number."""
    table = f"{open_store_database(spark, store)}.distinct_edges"
    edge_tables.store_distinct_edges(
        read_dataset(spark, data_dir, "graph_edges"), table
    )
    batches = read_dataset(spark, data_dir, "edge_batches")
    return edge_tables.append_missing_batches(batches, table).dropna(subset="batch_no")


APPEND_MISSING_EDGES_SQL = """
SELECT src, dst, min(batch_no) AS batch_no
FROM edge_batches b ANTI JOIN graph_edges g
    ON g.src IS NOT DISTINCT FROM b.src AND g.dst IS NOT DISTINCT FROM b.dst
GROUP BY ALL
"""


def deduplicate_posts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Deduplicate a posts table by post ID and overwrite it with the result."""
    database = open_store_database(spark, store)
    tables.save_table_if_absent(read_posts(spark, data_dir), f"{database}.posts")
    return post_tables.deduplicate_posts(
        spark, f"{database}.posts", f"{database}.posts_without_id"
    )


DEDUPLICATE_POSTS_SQL = """
SELECT DISTINCT ON (id) * FROM posts WHERE id IS NOT NULL
ORDER BY like_num DESC NULLS LAST, text DESC NULLS LAST, twitter_username DESC NULLS LAST,
    create_time DESC NULLS LAST
"""


def update_like_counts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Apply the latest like counts to a posts table and flag the updated rows."""
    table = f"{open_store_database(spark, store)}.updated_posts"
    posts = read_posts(spark, data_dir).withColumn("updated", F.lit(False))
    tables.save_table_if_absent(posts, table)
    like_updates = read_dataset(spark, data_dir, "like_updates")
    return post_tables.apply_like_readings(table, like_updates, flag="updated")


UPDATE_LIKE_COUNTS_SQL = """
WITH latest AS (
    SELECT post_id, first(like_num ORDER BY observed_at DESC, update_id DESC) AS reading
    FROM like_updates WHERE like_num IS NOT NULL GROUP BY post_id)
SELECT id, twitter_username, create_time, coalesce(reading, like_num) AS like_num, text,
    reading IS NOT NULL AS updated
FROM posts LEFT JOIN latest ON post_id = id
"""


def load_post_feed(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Ingest valid posts from the raw feed, quarantine the rest and return each line's status."""
    output_dir = get_job_folder(spark, store, "feed")
    output_paths = f"{output_dir}/posts", f"{output_dir}/quarantine"
    dated_folders.load_feed(read_dataset(spark, data_dir, "post_feed"), *output_paths)
    return dated_folders.read_loaded_lines(spark, *output_paths)


LOAD_POST_FEED_SQL = f"""
WITH {FEED_CTE}
SELECT line_id, lines.status, v.id, v.twitter_username, v.create_time, v.like_num, v.text
FROM lines LEFT JOIN valid v USING (line_id)
"""


def upsert_posts(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Upsert feed posts into an archive table by post ID."""
    table = f"{open_store_database(spark, store)}.merged_posts"
    tables.save_table_if_absent(read_posts(spark, data_dir), table)
    return post_tables.merge_feed(
        table, read_dataset(spark, data_dir, "post_feed"), "action"
    )


UPSERT_POSTS_SQL = f"""
WITH {FEED_CTE},
latest AS (
    SELECT DISTINCT ON (id) id, twitter_username, create_time, like_num, text FROM valid
    ORDER BY received_at DESC, line_id DESC)
SELECT *, 'kept' AS action FROM posts ANTI JOIN latest USING (id)
UNION ALL SELECT *, 'updated' FROM latest SEMI JOIN posts USING (id)
UNION ALL SELECT *, 'inserted' FROM latest ANTI JOIN posts USING (id)
"""


def refresh_mention_edges(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Refresh the stored mention graph from the feed and return the in-degrees that increased."""
    database = open_store_database(spark, store)
    table_names = f"{database}.refreshed_edges", f"{database}.in_degrees"
    edge_tables.store_graph(read_posts(spark, data_dir), *table_names)
    new_posts = valid_lines(read_dataset(spark, data_dir, "post_feed"))
    return edge_tables.refresh_graph(new_posts, *table_names)


REFRESH_MENTION_EDGES_SQL = f"""
WITH {EDGES_CTE}, {FEED_CTE},
added AS (
    SELECT twitter_username AS src, {TARGET_EXPR} AS dst FROM valid WHERE contains(text, '@')
    EXCEPT SELECT * FROM edges)
SELECT dst AS node, count(src) FILTER (is_old) AS old_in_degree, count(src) AS new_in_degree
FROM (SELECT *, true AS is_old FROM edges UNION ALL SELECT *, false FROM added)
GROUP BY dst HAVING new_in_degree > old_in_degree
"""


def erase_accounts(
    spark: SparkSession,
    data_dir: str,
    cohort: str = "watchlist",
    store: str | None = None,
) -> DataFrame:
    """Erase a cohort from the post, like update and edge tables; return the remaining posts."""
    database = open_store_database(spark, store)
    table_names = [
        f"{database}.erased_{name}" for name in ("posts", "readings", "edges")
    ]
    posts = tables.save_table_if_absent(read_posts(spark, data_dir), table_names[0])
    tables.save_table_if_absent(
        read_dataset(spark, data_dir, "like_updates"), table_names[1]
    )
    tables.save_table_if_absent(mention_edges(posts), table_names[2])
    members = read_dataset(spark, data_dir, "cohort_members").where(
        F.col("cohort") == cohort
    )
    return erasure.erase_accounts(members, *table_names)


_PLAIN = f"rtrim(translate({{}}, '{string.ascii_uppercase}', '{string.ascii_lowercase}'), '.+-')"
ERASE_ACCOUNTS_SQL = f"""
WITH erased AS (
    SELECT coalesce(list(DISTINCT '@' || plain), []) AS names FROM (
        SELECT {_PLAIN.format("twitter_username")} AS plain FROM cohort_members
        WHERE cohort = 'watchlist' AND plain <> ''))
SELECT id, twitter_username, create_time, like_num,
    array_to_string(list_transform(regexp_extract_all(text, '@[a-zA-Z0-9_.+-]*|[^@]+|^$'),
        lambda piece: IF({_PLAIN.format("piece")} IN names, '[removed]', piece)), '') AS text
FROM posts, erased
WHERE twitter_username IS NULL OR '@' || {_PLAIN.format("twitter_username")} NOT IN names
"""
