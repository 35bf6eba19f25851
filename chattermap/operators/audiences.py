"""Find accounts that are mentioned by largely the same authors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate
from chattermap.operators.mentions import distinct_links
from chattermap.plans.checkpoints import Snapshot, checkpoint, snapshot
from chattermap.plans.joins import join_lookup, join_many_to_many
from chattermap.plans.ordering import number_rows

_PAIR_COLUMNS = ["large", "large_size", "small", "small_size"]
# Relax the filters by this much so that floating-point error never drops a qualifying pair.
_ROUNDING_TOLERANCE = 1e-6


def similar_audiences(
    edges: DataFrame, threshold: float = 0.5, min_size: int = 3
) -> DataFrame:
    """Return pairs ``node_a < node_b`` whose audience Jaccard ``similarity`` meets ``threshold``.

    An audience is the set of authors linking to an account, and needs at least ``min_size``
    members. Candidates come from prefix filtering (Xiao et al., 2008): with members sorted by
    ascending frequency, similar audiences must have overlapping prefixes. Only those pairs are
    compared, with no false negatives. A high-frequency author appears in a prefix only if few
    members of that audience are rarer: at most a third at the default threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie in (0, 1]")
    members = _sorted_audiences(edges, min_size)
    candidates = checkpoint(_candidates(members.frame, threshold))
    small_members = members.frame.selectExpr("dst AS small", "src")
    large_members = members.select("dst AS large", "src")
    probes = join_many_to_many(small_members, candidates, ["small"])
    intersection = join_lookup(probes, large_members, ["large", "src"], "left_semi")
    scored = aggregate(intersection, _PAIR_COLUMNS, overlap="count(*)").selectExpr(
        "least(large, small) AS node_a",
        "greatest(large, small) AS node_b",
        "overlap / (large_size + small_size - overlap) AS similarity",
    )
    return scored.where(F.col("similarity") >= threshold)


def _sorted_audiences(edges: DataFrame, min_size: int) -> Snapshot:
    """Return links for audiences meeting ``min_size``, with audience size and author position."""
    links = checkpoint(distinct_links(edges))
    sizes = aggregate(links, ["dst"], size="count(*)").where(F.col("size") >= min_size)
    members = checkpoint(join_lookup(links, sizes, "dst"))
    with_frequency = join_lookup(
        members, aggregate(members, ["src"], targets="count(*)"), "src"
    )
    ordered = number_rows(with_frequency, ["dst"], ["targets", "src"])
    # An author with a single target occupies a position but cannot be in an intersection.
    return snapshot(ordered.where("targets > 1").drop("targets"))


def _candidates(members: DataFrame, threshold: float) -> DataFrame:
    """Return candidate pairs that pass the prefix, size and positional filters."""

    def select_prefix(role: str, min_overlap_ratio: float) -> DataFrame:
        remaining = F.col("size") - F.col("position")
        prefix = members.where(
            remaining + 1 >= F.col("size") * min_overlap_ratio - _ROUNDING_TOLERANCE
        )
        return prefix.select("src", "dst", "size", remaining).toDF(
            "src", role, f"{role}_size", f"{role}_rest"
        )

    large_prefixes = select_prefix("large", threshold)
    small_prefixes = select_prefix("small", 2 * threshold / (1 + threshold))
    matches = (
        join_many_to_many(large_prefixes, small_prefixes, ["src"])
        .where("small_size < large_size OR (small_size = large_size AND small < large)")
        .where(F.col("small_size") / F.col("large_size") >= threshold)
    )
    upper_bounds = aggregate(
        matches,
        _PAIR_COLUMNS,
        most="count(*) + least(min(large_rest), min(small_rest))",
    )
    min_overlap = F.expr("large_size + small_size") * (threshold / (1 + threshold))
    return upper_bounds.where(F.col("most") >= min_overlap - _ROUNDING_TOLERANCE).drop(
        "most"
    )
