"""Classification of authors as popular or unpopular by mean likes and in-degree."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, union_all
from chattermap.functions.text import LIVE_PHRASES, contains_all
from chattermap.functions.times import utc_week_start
from chattermap.operators.degrees import degree_votes
from chattermap.operators.engagement import timestamped_posts
from chattermap.operators.mentions import mention_edges
from chattermap.operators.triangles import cycles
from chattermap.plans.checkpoints import checkpoint
from chattermap.plans.joins import join_lookup
from chattermap.plans.ordering import running_total

# Allow for floating-point error in a mean of means, so an author exactly at the threshold meets it.
_RELATIVE_TOLERANCE = 1e-12


def account_signals(
    posts: DataFrame, edges: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``avg_likes`` and ``in_degree`` for each author or target, including null."""
    likes = posts.select(
        *by, "twitter_username", "like_num", F.lit(True).alias("is_author")
    )
    in_edges = edges.selectExpr(
        *by, "dst AS twitter_username", "int(src IS NOT NULL) AS sources"
    )
    return aggregate(
        union_all([likes, in_edges]),
        [*by, "twitter_username"],
        avg_likes="avg(like_num)",
        in_degree="sum(sources)",
        is_author="bool_or(is_author)",
    )


def popularity_thresholds(posts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return one row with the mean of per-author mean likes and the mean in-degree of targets."""
    return _thresholds(account_signals(posts, edges), ())


def user_cohorts(posts: DataFrame, edges: DataFrame) -> DataFrame:
    """Classify each author as 'popular' (both thresholds met), 'unpopular' (none) or 'neither'.

    An author who is never mentioned or has no like counts is 'neither'.
    """
    return _assign_cohorts(checkpoint(account_signals(posts, edges)), ())


def popular_users(posts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the authors at or above both thresholds."""
    return (
        user_cohorts(posts, edges)
        .where("cohort = 'popular'")
        .select("twitter_username")
    )


def unpopular_users(posts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the authors strictly below both thresholds."""
    return (
        user_cohorts(posts, edges)
        .where("cohort = 'unpopular'")
        .select("twitter_username")
    )


def cohort_edges(
    edges: DataFrame, users: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the edges whose source matches a ``twitter_username`` in ``users``."""
    sources = users.selectExpr(*by, "twitter_username AS src").distinct()
    return join_lookup(edges, sources, [*by, "src"], "left_semi")


def cohort_mention_rate(
    edges: DataFrame, from_users: DataFrame, to_users: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return the fraction of edges from ``from_users`` that point to ``to_users``.

    The rate is null if ``from_users`` have no outgoing edges.
    """
    # Pre-aggregate per target so the second join is one-to-one, even for skewed targets.
    target_counts = cohort_edges(edges, from_users, by).groupBy(*by, "dst").count()
    targets = to_users.selectExpr(
        *by, "twitter_username AS dst", "true AS hit"
    ).distinct()
    rate = F.expr("try_divide(sum(IF(hit, count, 0)), sum(count)) AS popular_unpopular")
    return target_counts.join(targets, [*by, "dst"], "left").groupBy(*by).agg(rate)


def upward_mention_rate(posts: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the probability that an edge from an unpopular author points to a popular one."""
    return _upward_rate(edges, user_cohorts(posts, edges), ())


def weekly_upward_mention_rate(posts: DataFrame) -> DataFrame:
    """Compute ``upward_mention_rate`` per UTC week with posts, using only that week's posts."""
    week_key = ["week_start"]
    dated_posts = timestamped_posts(posts).withColumn(
        "week_start", utc_week_start("second")
    )
    edges = checkpoint(mention_edges(dated_posts, by=week_key))
    signals = checkpoint(account_signals(dated_posts, edges, week_key))
    rates = _upward_rate(edges, _assign_cohorts(signals, week_key), week_key)
    return signals.select(week_key).distinct().join(rates, week_key, "left")


def likes_degree_correlation(posts: DataFrame, edges: DataFrame) -> DataFrame:
    """Correlate mean likes with in-degree (Pearson and Spearman) over authors who have both."""
    signals = account_signals(posts, edges).dropna()
    authors = checkpoint(signals.select("avg_likes", "in_degree"))
    ranked = authors
    for signal in ("avg_likes", "in_degree"):
        ties = running_total(
            authors.groupBy(signal).count(), [], [signal], F.col("count"), "up_to"
        )
        mean_ranks = ties.selectExpr(
            signal, f"up_to - (count - 1) / 2 AS {signal}_rank"
        )
        ranked = join_lookup(ranked, mean_ranks, signal)

    def build_corr_expr(x: str, y: str) -> str:
        ratio = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) * stddev_pop({y}))"
        return f"IF(min({x}) < max({x}) AND min({y}) < max({y}), {ratio}, NULL)"

    return ranked.selectExpr(
        "count(*) AS authors",
        f"{build_corr_expr('avg_likes', 'in_degree')} AS pearson",
        f"{build_corr_expr('avg_likes_rank', 'in_degree_rank')} AS spearman",
    )


def influence_profile(posts: DataFrame, edges: DataFrame) -> DataFrame:
    """Summarize each author's posts, mean likes, announcements, degrees and directed triangles."""
    is_announcement = contains_all("text", LIVE_PHRASES).alias("announces")
    activity = posts.select(
        F.col("twitter_username").alias("node"), "like_num", is_announcement
    )
    triangle_nodes = cycles(edges).selectExpr(
        "explode(array(a, b, c)) AS node", "true AS corner"
    )
    profiles = aggregate(
        union_all([activity, degree_votes(edges), triangle_nodes]).dropna(
            subset="node"
        ),
        [F.col("node").alias("twitter_username")],
        n_posts="count(announces)",
        avg_likes="avg(like_num)",
        announcements="count_if(announces)",
        in_degree="coalesce(sum(in_degree), 0)",
        out_degree="coalesce(sum(out_degree), 0)",
        triangles="count(corner)",
    )
    return profiles.where("n_posts > 0")


def _thresholds(signals: DataFrame, by: Sequence[str]) -> DataFrame:
    return aggregate(
        signals, by, mean_likes="avg(avg_likes)", mean_in_degree="avg(in_degree)"
    )


def _assign_cohorts(signals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign each author a ``cohort``, using thresholds computed per ``by`` group."""
    authors = signals.where("is_author AND twitter_username IS NOT NULL")
    thresholds = _thresholds(signals, by)
    if by:
        enriched = join_lookup(authors, thresholds, by)
    else:
        means = thresholds.first().asDict()
        enriched = authors.withColumns(
            {name: F.lit(v).cast("double") for name, v in means.items()}
        )
    high_likes = F.expr(
        f"avg_likes >= mean_likes - abs(mean_likes) * {_RELATIVE_TOLERANCE}"
    )
    high_degree = F.expr("in_degree >= mean_in_degree")
    label = F.when(high_likes & high_degree, "popular").when(
        ~high_likes & ~high_degree, "unpopular"
    )
    cohort = label.otherwise("neither").alias("cohort")
    return enriched.select(*by, "twitter_username", "avg_likes", "in_degree", cohort)


def _upward_rate(edges: DataFrame, authors: DataFrame, by: Sequence[str]) -> DataFrame:
    unpopular = authors.where("cohort = 'unpopular'")
    popular = authors.where("cohort = 'popular'")
    return cohort_mention_rate(edges, unpopular, popular, by)
