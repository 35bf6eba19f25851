"""DuckDB common table expressions (CTEs) shared by the queries' SQL definitions."""

from __future__ import annotations

TARGET_EXPR = "nullif(regexp_extract(text, '@([a-zA-Z0-9_.+-]+)', 1), '')"
IS_ANNOUNCEMENT_EXPR = "contains(text, 'going live') AND contains(text, 'www.twitch')"
POSTED_AT_EXPR = r"""
    CASE WHEN regexp_full_match(create_time,
        '(Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d \+0000 \d{4}')
    THEN try_strptime(substr(create_time, 5), '%b %d %H:%M:%S +0000 %Y') END"""

EDGES_CTE = f"""
edges AS (
    SELECT DISTINCT twitter_username AS src, {TARGET_EXPR} AS dst
    FROM posts WHERE contains(text, '@'))"""

LINKS_CTE = f"""{EDGES_CTE},
links AS (SELECT * FROM edges WHERE src <> dst),
linked AS (SELECT src AS node FROM links UNION SELECT dst FROM links),
neighbours AS (SELECT src, dst FROM links UNION SELECT dst, src FROM links)"""

TIMESTAMPED_POSTS_CTE = f"""
timed AS (SELECT * FROM (SELECT *, {POSTED_AT_EXPR} AS posted FROM posts) WHERE posted IS NOT NULL)"""

TIMESTAMPED_MENTIONS_CTE = f"""{TIMESTAMPED_POSTS_CTE},
mentions AS (
    SELECT id, twitter_username AS src, {TARGET_EXPR} AS dst, posted FROM timed WHERE src <> dst)"""

FEED_CTE = """
objects AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload::JSON END AS doc FROM post_feed),
lines AS (
    SELECT line_id, received_at,
        CASE WHEN json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'id' AS BIGINT) END AS id,
        doc ->> 'twitter_username' AS twitter_username,
        doc ->> 'create_time' AS create_time,
        CASE WHEN json_type(doc, '$.like_num') IN ('BIGINT', 'UBIGINT')
            THEN try_cast(doc ->> 'like_num' AS BIGINT) END AS like_num,
        doc ->> 'text' AS text,
        CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
            WHEN id IS NULL THEN 'bad_id'
            WHEN like_num IS NULL AND json_type(doc, '$.like_num') <> 'NULL' THEN 'bad_likes'
            ELSE 'ok' END AS status
    FROM objects),
valid AS (SELECT * FROM lines WHERE status = 'ok')"""

COHORTS_CTE = f"""{EDGES_CTE},
likes AS (SELECT twitter_username, avg(like_num) AS avg_likes FROM posts GROUP BY ALL),
targets AS (SELECT dst, count(src) AS in_degree FROM edges GROUP BY ALL),
margins AS (
    SELECT twitter_username, avg_likes, in_degree,
        avg_likes - (SELECT avg(avg_likes) FROM likes) AS liked,
        in_degree - (SELECT avg(in_degree) FROM targets) AS known
    FROM likes LEFT JOIN targets ON dst = twitter_username WHERE twitter_username IS NOT NULL),
cohorts AS (
    SELECT twitter_username, avg_likes, in_degree,
        CASE WHEN liked >= 0 AND known >= 0 THEN 'popular'
            WHEN liked < 0 AND known < 0 THEN 'unpopular' ELSE 'neither' END AS cohort
    FROM margins),
popular AS (SELECT twitter_username FROM cohorts WHERE cohort = 'popular'),
unpopular AS (SELECT twitter_username FROM cohorts WHERE cohort = 'unpopular')"""

TRIANGLES_CTE = f"""{EDGES_CTE},
triangles AS (
    SELECT x.src AS n1, y.src AS n2, z.src AS n3
    FROM edges x JOIN edges y ON y.src = x.dst JOIN edges z ON z.src = y.dst AND z.dst = x.src
    WHERE (x.src < y.src AND y.src < z.src) OR (x.src > y.src AND y.src > z.src))"""


def pagerank_cte(
    edges_table: str, accounts: str = "(SELECT count(*) FROM weights)"
) -> str:
    """Build CTEs ``weights(node, weight)`` and recursive ``ranks(step, node, score)`` (20 steps)."""
    return f"""
weights AS (
    SELECT node, 1 / nullif(count(src), 0) AS weight
    FROM (SELECT src AS node FROM {edges_table} UNION SELECT dst FROM {edges_table})
    LEFT JOIN {edges_table} ON src = node GROUP BY node),
moves AS (
    SELECT src, dst, weight AS share FROM {edges_table} JOIN weights ON node = src WHERE dst IS NOT NULL
    UNION ALL SELECT node, node, (weight IS NULL)::INT FROM weights),
ranks(step, node, score) AS (
    SELECT 0, node, 1 / {accounts} FROM weights
    UNION ALL
    SELECT step + 1, dst, sum(score * share) FROM ranks JOIN moves ON node IS NOT DISTINCT FROM src
    WHERE step < 20 GROUP BY step, dst)"""


def bfs_distances_cte(name: str, edges_table: str) -> str:
    """Build a recursive CTE for ``<name>(node, distance)``: vertices within five hops of 'A'."""
    return f"""
{name}_walks(node, hops) AS (
    SELECT 'A', 0::BIGINT
    UNION
    SELECT dst, hops + 1 FROM {name}_walks JOIN {edges_table} ON src = node
    WHERE hops < 5 AND dst IS NOT NULL),
{name} AS (SELECT node, min(hops) AS distance FROM {name}_walks GROUP BY node)"""


def components_cte(edges_table: str) -> str:
    """Build a recursive CTE for ``components(node, component, size)`` from symmetric edges."""
    return f"""
smallest(node, component) USING KEY (node) AS (
    SELECT DISTINCT src, src FROM {edges_table}
    UNION ALL
    SELECT dst, min(s.component) FROM smallest s JOIN {edges_table} ON src = s.node
    JOIN recurring.smallest known ON known.node = dst
    WHERE s.component < known.component GROUP BY dst),
components AS (SELECT *, count(*) OVER (PARTITION BY component) AS size FROM smallest)"""
