"""Heuristic bot scoring for authors. Weights are set manually, so no labels are required."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions import times
from chattermap.functions.rows import aggregate
from chattermap.functions.text import HANDLE_PATTERN, first_mention
from chattermap.operators.mentions import symmetrize_edges, filter_links
from chattermap.plans.checkpoints import checkpoint, snapshot
from chattermap.plans.joins import join_edge_endpoints

# Weight of each signal in the log-odds of being a bot. All signals are in the range [0, 1].
SIGNAL_WEIGHTS = {
    "volume": 4.0,
    "sleeplessness": 4.0,
    "clockwork": 4.0,
    "repetition": 3.0,
    "cold_mentions": 3.0,
    "ignored": 2.0,
}
BASE_LOG_ODDS = -6.5
# The volume signal saturates at this many posts per active day, or at this many standard
# deviations above the mean log post count.
SATURATION_DAILY_POSTS = 50
SATURATION_DEVIATIONS = 6
# Post count at which an author's signals get half their full weight.
HALF_SATURATION_COUNT = 10
_VARIABLE_PARTS = rf"@{HANDLE_PATTERN}|/\S*|[0-9]+"


def automation_scores(posts: DataFrame) -> DataFrame:
    """Compute ``n_posts``, six signals and a ``bot_score`` between 0 and 1 for each author.

    - ``volume``: many posts per active day, or far more posts than other authors.
    - ``sleeplessness``: activity does not drop even in the least active six hours of the day.
    - ``clockwork``: timestamps cluster on the same second of the minute.
    - ``repetition``: texts are duplicates after stripping handles, URL paths and numbers.
    - ``cold_mentions``: mentions target many distinct accounts that never mention the author.
    - ``ignored``: posts get fewer likes than those of the average author.

    Posts are deduplicated first. Signals are down-weighted for authors with few posts.
    """
    deduped_posts = checkpoint(_deduplicate_posts(posts))
    author_stats = snapshot(
        _post_counts(deduped_posts)
        .join(_timing_counts(deduped_posts), "src", "left")
        .join(_cold_target_counts(deduped_posts), "src", "left"),
        usual_posts="avg(ln(n_posts))",
        spread="stddev_pop(ln(n_posts))",
        usual_likes="avg(log_likes)",
    )
    baselines = {
        name: F.lit(value).cast("double")
        for name, value in author_stats.measures.items()
    }
    daily_volume = f"log({SATURATION_DAILY_POSTS}, timed / active_days)"
    scaled_zscore = (
        f"(ln(n_posts) - usual_posts) / greatest(spread, 0.5) / {SATURATION_DEVIATIONS}"
    )
    signal_exprs = {
        "volume": f"greatest({daily_volume}, {scaled_zscore})",
        "sleeplessness": "quietest * 4 / timed",
        "clockwork": "try_divide(resultant / timed - 1, timed - 1)",
        "repetition": "1 - try_divide(templates, texts)",
        "cold_mentions": "cold_targets / (mentions + 1)",
        "ignored": "1 - try_divide(log_likes, usual_likes)",
    }
    signals = author_stats.frame.withColumns(baselines).selectExpr(
        "src AS twitter_username",
        "n_posts",
        *(
            f"least(greatest({sql}, 0D), 1D) AS {name}"
            for name, sql in signal_exprs.items()
        ),
    )
    confidence = F.col("n_posts") / (F.col("n_posts") + HALF_SATURATION_COUNT)
    raw_score = sum(F.col(name) * weight for name, weight in SIGNAL_WEIGHTS.items())
    return signals.withColumn(
        "bot_score", 1 / (1 + F.exp(-BASE_LOG_ODDS - confidence * raw_score))
    )


def remove_bot_edges(
    edges: DataFrame, scores: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Drop edges where either endpoint has a ``bot_score`` of at least ``threshold``."""
    bots = scores.where(F.col("bot_score") >= threshold).selectExpr(
        "twitter_username AS node"
    )
    return join_edge_endpoints(edges, snapshot(bots), "left_anti").select(edges.columns)


def _deduplicate_posts(posts: DataFrame) -> DataFrame:
    template_hash = F.xxhash64(F.regexp_replace("text", _VARIABLE_PARTS, ""))
    parsed_posts = posts.dropna(subset="twitter_username").select(
        F.col("twitter_username").alias("src"),
        "id",
        "like_num",
        times.epoch_second("create_time").alias("second"),
        first_mention("text").alias("dst"),
        F.when(F.col("text") != "", template_hash).alias("template"),
    )
    dedup_keys = ["src", "id", "second", "dst"]
    return aggregate(
        parsed_posts, dedup_keys, template="max(template)", like_num="max(like_num)"
    )


def _post_counts(posts: DataFrame) -> DataFrame:
    return aggregate(
        posts,
        ["src"],
        n_posts="count(*)",
        mentions="count(dst)",
        texts="count(template)",
        templates="count(DISTINCT template)",
        log_likes="avg(log1p(like_num))",
    )


def _timing_counts(posts: DataFrame) -> DataFrame:
    post_times = posts.dropna(subset="second").select(
        "src",
        times.period_number("second", times.DAY).alias("day"),
        times.utc_hour("second").alias("hour"),
        F.radians(F.pmod("second", 60) * 6).alias("hand"),
    )
    count_exprs = ", ".join(
        f"count_if(pmod(hour - {start}, 24) < 6)" for start in range(0, 24, 2)
    )
    return aggregate(
        post_times,
        ["src"],
        timed="count(*)",
        active_days="count(DISTINCT day)",
        quietest=f"least({count_exprs})",
        resultant="pow(sum(cos(hand)), 2) + pow(sum(sin(hand)), 2)",
    )


def _cold_target_counts(posts: DataFrame) -> DataFrame:
    pairs = aggregate(
        symmetrize_edges(filter_links(posts)),
        ["src", "dst"],
        unreturned="bool_and(forward)",
    )
    return aggregate(pairs, ["src"], cold_targets="count_if(unreturned)")
