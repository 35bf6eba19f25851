"""Score document quality from text and site-level priors using hierarchical empirical Bayes.

A text model scores each document, and scores are aggregated by (host, path) and by host. Each
host's mean quality is shrunk toward the corpus mean, and each path's toward its host's, with
strengths estimated from the between-host and between-path variance. The path's leave-one-out
estimate is the prior, which is then updated with the evidence from the document's text.

``host`` and ``path`` can be any columns or expressions; nulls are treated as empty strings.
Documents with null or blank text get quality 0, are rejected and do not affect site priors. Long
texts are not truncated. Every row is counted and scored, including duplicates and rows with no ID.
Other columns are ignored, and empty input produces an empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate
from chattermap.llm.columns import has_words, null_to_empty, pack, unpack
from chattermap.llm.text_model import TextModel
from chattermap.llm.workers import prepare_workers
from chattermap.plans.checkpoints import Snapshot, snapshot
from chattermap.plans.joins import join_lookup

MIN_QUALITY = 0.5
_WEAKEST, _STRONGEST = 1.0, 1e6
# Clamp site priors away from 0 and 1 so that text evidence can always override them.
_MIN_PRIOR = 0.001


class Shrinkage(NamedTuple):
    """Corpus mean quality and the prior strength at each level, in document pseudo-counts."""

    mean: float
    host_strength: float
    path_strength: float


def score_quality(
    docs: DataFrame,
    model: TextModel,
    host: Column | str = "source",
    path: Column | str = "lang",
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Return ``doc_id``, ``kept``, ``quality``, ``text_quality`` and the site priors for each row.

    ``quality`` is the posterior probability that the document is good; ``text_quality`` is the
    probability from its text alone. ``host_prior`` is estimated from the host's other paths, and
    ``path_prior`` also uses the path's other documents. ``kept`` is ``quality >= min_quality``.
    """
    scored = _with_text_scores(docs, model, host, path).withColumn(
        "doc_id", F.col("row.doc_id")
    )
    return _compute_posteriors(scored.drop("row")).select(
        "doc_id",
        (F.col("quality") >= min_quality).alias("kept"),
        "quality",
        *(
            F.round(name, 6).alias(name)
            for name in ("text_quality", "host_prior", "path_prior")
        ),
    )


def filter_by_quality(
    docs: DataFrame,
    model: TextModel,
    host: Column | str = "source",
    path: Column | str = "lang",
    min_quality: float = MIN_QUALITY,
) -> DataFrame:
    """Return the rows that ``score_quality`` marks as kept, with all their original columns."""
    posteriors = _compute_posteriors(_with_text_scores(docs, model, host, path))
    return unpack(posteriors.where(F.col("quality") >= min_quality))


def _with_text_scores(
    docs: DataFrame, model: TextModel, host: Column | str, path: Column | str
) -> DataFrame:
    prepare_workers(docs.sparkSession)
    evidence = F.when(has_words("text"), model.evidence("text"))
    scored = pack(
        docs, host=null_to_empty(host), path=null_to_empty(path), evidence=evidence
    )
    text_quality = _sigmoid(F.col("evidence") + model.base_log_odds)
    return scored.withColumn("text_quality", F.zeroifnull(text_quality))


def _compute_posteriors(scored: DataFrame) -> DataFrame:
    """Add site priors and posterior quality.

    Text scores are computed for the site totals and recomputed here to avoid persisting them.
    """
    evidence = F.col("evidence")
    site_stats, shrinkage = _site_totals(
        scored.withColumn("counted", evidence.isNotNull())
    )

    def shrink_mean(
        sum_sql: str, count_sql: str, prior_mean: Column | float, strength: float
    ) -> Column:
        return (F.expr(sum_sql) + strength * prior_mean) / (
            F.expr(count_sql) + strength
        )

    host_prior = shrink_mean(
        "host_good - good", "host_n - n", shrinkage.mean, shrinkage.host_strength
    )
    leave_one_out_sql = ("good - text_quality", "n - int(evidence IS NOT NULL)")
    path_prior = shrink_mean(*leave_one_out_sql, host_prior, shrinkage.path_strength)
    prior = F.greatest(F.least(path_prior, F.lit(1 - _MIN_PRIOR)), F.lit(_MIN_PRIOR))
    quality = F.zeroifnull(_sigmoid(evidence + F.log(prior / (1 - prior))))
    return join_lookup(scored, site_stats, ["host", "path"]).withColumns(
        {
            "host_prior": host_prior,
            "path_prior": path_prior,
            "quality": F.round(quality, 6),
        }
    )


def _site_totals(scored: DataFrame) -> tuple[Snapshot, Shrinkage]:
    """Return document counts and score sums per path and its host, plus shrinkage estimates."""
    path_stats = snapshot(
        aggregate(
            scored,
            ["host", "path"],
            n="double(count_if(counted))",
            good="sum(text_quality)",
            squares="sum(text_quality * text_quality)",
        ),
        n="sum(n)",
        good="sum(good)",
        squares="sum(squares)",
        groups="count_if(n > 0)",
        explained="sum(try_divide(good * good, n))",
        sizes="sum(n * n)",
    )
    host_stats = snapshot(
        aggregate(
            path_stats.frame, ["host"], n="sum(n)", good="sum(good)", sizes="sum(n * n)"
        ),
        groups="count_if(n > 0)",
        explained="sum(try_divide(good * good, n))",
        sizes="sum(n * n)",
        nested_sizes="sum(try_divide(sizes, n))",
    )
    host_totals = host_stats.select("host", "n AS host_n", "good AS host_good")
    site_stats = snapshot(
        join_lookup(path_stats.frame.drop("squares"), host_totals, "host")
    )
    return site_stats, _estimate_shrinkage(path_stats.measures, host_stats.measures)


def _estimate_shrinkage(path_stats: dict, host_stats: dict) -> Shrinkage:
    """Estimate shrinkage parameters by the method of moments, using a nested ANOVA.

    Each level's strength is the within-path variance divided by that level's between-group
    variance, so the less the groups differ beyond sampling noise, the more they are shrunk.
    """
    n = path_stats["n"]
    if not n:
        return Shrinkage(0.5, _STRONGEST, _STRONGEST)
    mean = path_stats["good"] / n

    def estimate_variance(sum_of_squares: float, divisor: float) -> float:
        return max(sum_of_squares / divisor, 0.0) if divisor > 0.5 else 0.0

    within_var = estimate_variance(
        path_stats["squares"] - path_stats["explained"], n - path_stats["groups"]
    )
    path_noise = (path_stats["groups"] - host_stats["groups"]) * within_var
    between_path_var = estimate_variance(
        path_stats["explained"] - host_stats["explained"] - path_noise,
        n - host_stats["nested_sizes"],
    )
    host_noise = (host_stats["groups"] - 1) * within_var
    host_noise += (
        host_stats["nested_sizes"] - path_stats["sizes"] / n
    ) * between_path_var
    between_host_var = estimate_variance(
        host_stats["explained"] - n * mean**2 - host_noise, n - host_stats["sizes"] / n
    )

    def estimate_strength(between_var: float) -> float:
        return (
            min(max(within_var / between_var, _WEAKEST), _STRONGEST)
            if between_var
            else _STRONGEST
        )

    return Shrinkage(
        mean, estimate_strength(between_host_var), estimate_strength(between_path_var)
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
