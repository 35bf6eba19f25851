"""Link prediction: which accounts each author will next mention for the first time.

The model is a mixture of three components: ``fame`` (popularity, the target's share of all links),
``contact`` (the target's share of the author's incoming and outgoing mentions, at any position in
a post), and ``introduction`` (a mutual contact's share times that contact's own share for the
target, maximised over mutual contacts). The mixture weights are fitted on the most recent links.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate, union_all
from chattermap.functions.text import first_mention, strict_mentions
from chattermap.functions.times import epoch_second
from chattermap.operators.mentions import symmetrize_edges, distinct_links, filter_links
from chattermap.plans.checkpoints import Snapshot, checkpoint, snapshot
from chattermap.plans.joins import (
    join_edge_endpoints,
    join_lookup,
    join_many_to_many,
    shuffle_partitions,
)
from chattermap.plans.ordering import explode_positions, number_rows, top_per_group

# Quantile for the temporal split: the mixture is fitted to predict later links from earlier ones.
HISTORY_SHARE = 0.8
_GRID_STEPS = 10
_PAIR_KEY = ["src", "dst"]
_NAMES_PER_PAGE = 32
_PAIRS_PER_SPLIT = 100


class MixtureWeights(NamedTuple):
    """Weights of the three mixture components."""

    fame: float = 1 / 3
    contact: float = 1 / 3
    introduction: float = 1 / 3


class Forecast(NamedTuple):
    """Predicted ``(src, position, dst)`` rows from the model and a popularity-only baseline."""

    model: DataFrame
    baseline: DataFrame


def mention_history(posts: DataFrame) -> DataFrame:
    """Aggregate by ``(src, dst)``: ``posts`` count, ``is_link`` and first link time ``since``."""
    mentions = posts.where("contains(text, '@')").select(
        F.col("twitter_username").alias("src"),
        epoch_second("create_time").alias("second"),
        first_mention("text").alias("target"),
        strict_mentions("text").alias("handles"),
    )
    history = aggregate(
        filter_links(
            mentions.selectExpr(
                "*", "explode(array_union(handles, array(target))) AS dst"
            )
        ),
        _PAIR_KEY,
        posts="count(*)",
        is_link="bool_or(dst = target)",
        since="min(IF(dst = target, second, NULL))",
    )
    return checkpoint(history)


def fit_mixture(history: DataFrame) -> MixtureWeights:
    """Grid-search maximum-likelihood weights on the latest links; uniform if there are none."""
    cutoff = history.agg(F.percentile_approx("since", HISTORY_SHARE)).first()[0]
    is_new = F.coalesce(F.col("since") > F.lit(cutoff), F.lit(False))
    examples = _link_likelihoods(
        history.where(is_new).select(_PAIR_KEY), history.where(~is_new)
    )

    steps = _GRID_STEPS
    grid = [
        f"({a}, {b}, {steps - a - b})"
        for a in range(1, steps)
        for b in range(1, steps - a)
    ]
    grid_examples = examples.where("fame + contact + introduction > 0").selectExpr(
        "*", f"inline(array({', '.join(grid)})) AS (a, b, c)"
    )
    log_likelihood = "round(sum(ln(a * fame + b * contact + c * introduction)), 6)"
    grid_scores = aggregate(grid_examples, ["a", "b", "c"], likelihood=log_likelihood)
    best = grid_scores.orderBy(F.desc("likelihood"), "a", "b").first()
    return (
        MixtureWeights(best.a / steps, best.b / steps, best.c / steps)
        if best
        else MixtureWeights()
    )


def forecast_mentions(
    history: DataFrame, weights: MixtureWeights, k: int = 10
) -> Forecast:
    """Predict the top ``k`` new targets, among linked accounts, for each author with a link.

    A candidate's score is the greater of its direct score (popularity plus contact) and its
    mutual-contact score, with ties broken by popularity. The result covers all eligible accounts
    and edges without a cross join of a hub's contacts: a non-contact can reach the top ``k`` only
    if it does so by popularity or in the ranking of a single contact's neighbours.
    """
    accounts = _rank_by_popularity(_account_stats(history))
    edges = _ranked_contact_pairs(history, accounts)
    popular = _popularity_candidates(edges, accounts, k)
    popularity_score = _in_degree_share("in_degree", accounts) * weights.fame
    contacts = edges.where("out_degree > 0 AND linked")
    candidates = [
        popular.withColumn("score", popularity_score),
        contacts.withColumn(
            "score", popularity_score + F.col("contact") * weights.contact
        ),
        _mutual_contact_candidates(edges, k).withColumn(
            "score", F.col("introduction") * weights.introduction
        ),
    ]
    top_k = checkpoint(_top_k_candidates(union_all(candidates), k))
    predictions = join_lookup(
        top_k, accounts.select("place AS dst", "node AS name"), "dst"
    )
    return Forecast(
        _resolve_account_names(predictions, accounts),
        _resolve_account_names(popular, accounts),
    )


def count_hits(future_edges: DataFrame, **predictions: DataFrame) -> DataFrame:
    """Count predicted pairs found in ``future_edges``, as one row with a column per keyword."""
    tagged = [
        pairs.select(*_PAIR_KEY, F.lit(1).alias(name))
        for name, pairs in predictions.items()
    ]
    future_links = snapshot(distinct_links(future_edges))
    hits = union_all(tagged).join(future_links.join_side, _PAIR_KEY, "left_semi")
    return hits.agg(*(F.count(name).alias(name) for name in predictions))


def _account_stats(history: DataFrame) -> Snapshot:
    """Compute each account's degrees, number of ``pairs`` and ``total`` posts across them."""
    counts = aggregate(
        symmetrize_edges(history),
        [F.expr("src AS node")],
        in_degree="count_if(is_link AND NOT forward)",
        out_degree="count_if(is_link AND forward)",
        pairs="count(*)",
        total="sum(posts)",
    )
    stats = counts.selectExpr("*", "in_degree + out_degree > 0 AS linked")
    return snapshot(stats, links="sum(in_degree)", linked_names="count_if(linked)")


def _contact_pairs(history: DataFrame) -> DataFrame:
    """Return undirected pairs (``src < dst``) with post counts and a link flag per direction."""
    return aggregate(
        history,
        [F.expr("least(src, dst) AS src"), F.expr("greatest(src, dst) AS dst")],
        posts="sum(posts)",
        src_links="bool_or(is_link AND src < dst)",
        dst_links="bool_or(is_link AND src > dst)",
    )


def _in_degree_share(in_degree_col: str, accounts: Snapshot) -> Column:
    return F.col(in_degree_col) / F.lit(accounts.measures["links"])


def _link_likelihoods(new_links: DataFrame, history: DataFrame) -> DataFrame:
    """Compute component likelihoods of new links from authors with a link to linked accounts.

    Two-hop paths are expanded from the endpoint with fewer pairs. A path via that endpoint itself
    represents the direct edge.
    """
    accounts = _account_stats(history)
    edges = snapshot(_contact_pairs(history).select(*_PAIR_KEY, "posts"))
    eligible = join_edge_endpoints(new_links, accounts.where("linked")).where(
        "src_out_degree > 0"
    )
    near = F.expr("IF(src_pairs <= dst_pairs, src, dst) AS near")
    popularity = _in_degree_share("dst_in_degree", accounts).alias("fame")
    pairs = checkpoint(eligible.select(*_PAIR_KEY, "src_total", near, popularity))

    starts = pairs.selectExpr(
        "near", "IF(near = src, dst, src) AS far", "near = src AS forward", "src_total"
    )
    hops = symmetrize_edges(edges.frame).selectExpr(
        "src AS near", "dst AS via", "posts AS near_posts"
    )
    first_hops = [
        join_many_to_many(starts, hops, ["near"]),
        starts.selectExpr("*", "near AS via"),
    ]
    paths = checkpoint(union_all(first_hops)).selectExpr(
        "*", "least(via, far) AS src", "greatest(via, far) AS dst"
    )
    matched = checkpoint(join_lookup(paths, edges, _PAIR_KEY).drop(*_PAIR_KEY))
    shares = join_lookup(
        matched, accounts.select("node AS via", "total"), "via"
    ).selectExpr(
        "IF(forward, near, far) AS src",
        "IF(forward, far, near) AS dst",
        "IF(via = near, posts / src_total, NULL) AS contact",
        "IF(forward, near_posts, posts) / src_total AS first_share",
        "IF(forward, posts, near_posts) / total AS onward",
    )
    likelihoods = aggregate(
        shares,
        _PAIR_KEY,
        contact="max(contact)",
        introduction="max(first_share * onward)",
    )
    return (
        pairs.select(*_PAIR_KEY, "fame")
        .join(likelihoods, _PAIR_KEY, "left")
        .fillna(0.0)
    )


def _rank_by_popularity(accounts: Snapshot) -> Snapshot:
    """Add popularity rank ``place`` (linked accounts first), a surrogate key and tie-breaker."""
    order = [F.desc("linked"), F.desc("in_degree"), "node"]
    ranked = snapshot(number_rows(accounts.frame, [], order, "place"))
    return replace(ranked, measures=accounts.measures)


def _ranked_contact_pairs(history: DataFrame, accounts: Snapshot) -> DataFrame:
    """Return contact edges in both directions, keyed by rank, with endpoint stats for scoring."""

    def build_edge_sql(src: str, dst: str) -> str:
        return f"""struct(
            {src}_place AS src, {src}_pairs AS src_pairs, {src}_out_degree AS out_degree,
            {dst}_place AS dst, {dst}_pairs AS dst_pairs, {dst}_in_degree AS in_degree,
            {dst}_linked AS linked, {src}_links AS is_link, posts / {src}_total AS contact)"""

    edges = checkpoint(
        join_edge_endpoints(checkpoint(_contact_pairs(history)), accounts).drop(
            *_PAIR_KEY
        )
    )
    return edges.selectExpr(
        f"inline(array({build_edge_sql('src', 'dst')}, {build_edge_sql('dst', 'src')}))"
    )


def _popularity_candidates(edges: DataFrame, accounts: Snapshot, k: int) -> DataFrame:
    """Select each author's top ``k`` by popularity, over-fetching to skip self and known links."""
    depth = f"least(out_degree + {k + 1:d}, {accounts.measures['linked_names']:d})"
    authors = accounts.frame.where("out_degree > 0").selectExpr(
        "place AS src", "pairs AS src_pairs", f"{depth} AS depth"
    )
    existing = edges.where(f"is_link AND dst <= {depth}").select(_PAIR_KEY)
    eligible = filter_links(explode_positions(authors, "depth", "dst")).join(
        existing, _PAIR_KEY, "left_anti"
    )
    top_k = snapshot(top_per_group(eligible, ["src"], ["dst"], k), deepest="max(dst)")
    top_accounts = accounts.frame.where(
        F.col("place") <= F.lit(top_k.measures["deepest"])
    )
    names = top_accounts.selectExpr("place AS dst", "node AS name", "in_degree")
    return join_lookup(top_k.frame, names, "dst")


def _mutual_contact_candidates(edges: DataFrame, k: int) -> DataFrame:
    """Select each contact's top neighbours, over-fetching to allow for self and known links.

    Rankings are paginated so that the join needs one lookup per page rather than per account.
    """
    second_hops = edges.where("linked").selectExpr(
        "src AS via", "dst", "contact AS onward"
    )
    ranked = number_rows(second_hops, ["via"], [F.desc("onward"), "dst"], "line")
    page = F.expr(f"(line - 1) DIV {_NAMES_PER_PAGE} AS page")
    pages = aggregate(
        ranked, ["via", page], names="collect_list(struct(line, dst, onward))"
    )

    first_hops = edges.where("out_degree > 0").selectExpr(
        "*", f"out_degree + {k + 1:d} AS depth"
    )
    page_ids = f"explode(sequence(0L, (least(depth, dst_pairs) - 1) DIV {_NAMES_PER_PAGE})) AS page"
    requests = first_hops.selectExpr(
        "src", "src_pairs", "dst AS via", "contact", "depth", page_ids
    )
    joined = join_lookup(requests, pages, ["via", "page"]).selectExpr(
        "*", "inline(names)"
    )
    candidates = filter_links(joined).where("line <= depth")
    return candidates.selectExpr(
        *_PAIR_KEY, "src_pairs", "contact * onward AS introduction"
    )


def _top_k_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Return each author's top ``k`` candidates by ``score``, excluding existing links.

    Deduplication, filtering and ranking share one shuffle of the candidates. Authors with many
    contacts are salted into buckets, and only each bucket's top ``k`` enter the final ranking.
    """
    salt = f"dst % (src_pairs DIV {_PAIRS_PER_SPLIT} + 1) AS part"
    salted = candidates.selectExpr(*_PAIR_KEY, "score", "is_link", salt).repartition(
        shuffle_partitions(candidates.sparkSession), "src", "part"
    )
    merged = aggregate(
        salted, [*_PAIR_KEY, "part"], score="max(score)", is_link="bool_or(is_link)"
    )
    order = [F.desc("score"), "dst"]
    bucket_top_k = top_per_group(
        merged.where("is_link IS NOT TRUE"), ["src", "part"], order, k
    )
    return top_per_group(bucket_top_k, ["src"], order, k).select(
        "src", "position", "dst"
    )


def _resolve_account_names(predictions: DataFrame, accounts: Snapshot) -> DataFrame:
    """Build forecast rows by mapping author ranks to usernames and using ``name`` as ``dst``."""
    authors = accounts.where("out_degree > 0").select("place AS src", "node")
    joined = predictions.join(authors.join_side, "src")
    return joined.selectExpr("node AS src", "position", "name AS dst")
