"""Greedy maximum coverage: select the accounts whose combined audience has the most authors."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate
from chattermap.operators.mentions import distinct_links
from chattermap.plans.adjacency import Adjacency
from chattermap.plans.checkpoints import checkpoint, scratch_tables
from chattermap.sources import tables

# Authors are counted per subset of candidates they mention, so n candidates give at most 2**n rows.
CANDIDATES_PER_PASS = 18
_RESULT_SCHEMA = "position long, node string, gained long, covered long"


def audience_cover(
    edges: DataFrame, k: int = 100, max_candidates: int = CANDIDATES_PER_PASS
) -> DataFrame:
    """Greedily select up to ``k`` accounts by newly covered authors; ties go to the smallest name.

    The result matches the sequential greedy algorithm, but selections are batched. Marginal gains
    never increase, so the overlaps among the top candidates determine every selection that still
    outranks the best non-candidate. Gains are then updated from newly covered authors' links only.
    """
    spark = edges.sparkSession
    links = checkpoint(distinct_links(edges))
    picks: list[tuple[str, int]] = []
    with Adjacency(links) as adjacency, scratch_tables(spark) as store:
        gains = aggregate(links, ["dst"], gain="count(*)")
        covered = tables.empty_dataframe(spark, "node string")
        while len(picks) < k:
            gains = store(gains).frame
            top_rows = gains.orderBy(F.desc("gain"), "dst").take(max_candidates + 1)
            if not top_rows:
                break
            candidates = [row.dst for row in top_rows[:max_candidates]]
            uncovered_authors = store(
                _audience_bitmasks(links, candidates).join(covered, "node", "left_anti")
            )
            mask_counts = uncovered_authors.frame.groupBy("mask").count().collect()
            batch = dict(
                islice(
                    _guaranteed_greedy_picks(
                        candidates, mask_counts, top_rows[max_candidates:]
                    ),
                    k - len(picks),
                )
            )
            picks += batch.items()

            batch_mask = sum(1 << candidates.index(name) for name in batch)
            newly_covered = uncovered_authors.where(f"mask & {batch_mask} != 0").select(
                "node"
            )
            covered = covered.union(newly_covered.frame)
            gain_deltas = adjacency.follow(newly_covered).selectExpr("dst", "-1L")
            gains = aggregate(
                gains.union(gain_deltas), ["dst"], gain="sum(gain)"
            ).where("gain > 0")
    running_totals = accumulate(gain for _, gain in picks)
    rows = [
        (position, *pick, total)
        for position, (pick, total) in enumerate(zip(picks, running_totals), 1)
    ]
    return tables.literal_rows(spark, rows, _RESULT_SCHEMA)


def _audience_bitmasks(links: DataFrame, candidates: list[str]) -> DataFrame:
    """Return authors who mention a candidate, with one ``mask`` bit set per candidate mentioned."""
    position = (
        F.array_position(F.lit(candidates), F.col("dst")).cast("int").alias("place")
    )
    mentions = links.where(F.col("dst").isin(candidates)).select(
        F.col("src").alias("node"), position
    )
    return aggregate(mentions, ["node"], mask="bit_or(shiftleft(1L, place - 1))")


def _guaranteed_greedy_picks(
    candidates: list[str], mask_counts: Sequence[Row], non_candidates: Sequence[Row]
) -> Iterator[tuple[str, int]]:
    """Yield ``(name, gain)`` in greedy order until a non-candidate could rank higher."""
    masks, author_counts = np.array(mask_counts).T
    while len(masks):
        gains = [
            int(author_counts[masks >> i & 1 == 1].sum())
            for i in range(len(candidates))
        ]
        neg_gain, name, bit = min(
            (-gain, candidates[i], i) for i, gain in enumerate(gains)
        )
        if any((-row.gain, row.dst) < (neg_gain, name) for row in non_candidates):
            return
        yield name, -neg_gain
        uncovered = masks >> bit & 1 == 0
        masks, author_counts = masks[uncovered], author_counts[uncovered]
