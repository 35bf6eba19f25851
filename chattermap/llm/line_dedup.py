"""Remove boilerplate lines that occur on many different sites.

Text is split on ``\\n`` and lines are compared after trimming ASCII whitespace. A line counts once
per site, so duplicate rows have no effect; all rows with a null site count as one site. Blank lines
are never boilerplate. Text is never truncated, and ids and other columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import aggregate
from chattermap.llm.columns import (
    WHITE_SPACE,
    has_words,
    null_to_empty,
    pack,
    text_key,
    unpack,
)
from chattermap.plans.checkpoints import Snapshot, Store, scratch_tables, snapshot
from chattermap.plans.joins import join_lookup

MIN_SITES = 10
SKETCH_BITS = 12
MIRROR_CHARS = 200
# A HyperLogLog estimate has a relative standard error of 1.04 / sqrt(number of registers).
_ERROR_FACTOR = 1.04
_STANDARD_ERRORS = 6
# Small counts are exact except for hash collisions, each of which undercounts by one site.
_COLLISION_MARGIN = 2


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    min_sites: int = MIN_SITES,
    sketch_bits: int = SKETCH_BITS,
    mirror_chars: int | None = None,
) -> DataFrame:
    """Remove lines that occur on at least ``min_sites`` sites from ``text``, keeping every row.

    Adds or replaces ``n_lines_removed`` and preserves all other columns. Null text stays null,
    text that consists entirely of boilerplate becomes empty, and empty input produces an empty
    result.

    A document mirrored on many sites also looks like pure boilerplate, so every copy would be
    emptied. If ``mirror_chars`` is set, such a text is left intact when it has at least that many
    characters, so that document-level deduplication can keep one copy.
    """
    with scratch_tables(docs.sparkSession) as store:
        lines = store(_explode_lines(docs, site)).frame
        boilerplate_keys = _find_boilerplate_keys(lines, min_sites, sketch_bits, store)
        boilerplate_lines = join_lookup(
            lines, boilerplate_keys, "line_key", "left_semi"
        )
        removals = snapshot(
            aggregate(boilerplate_lines, ["text_key"], cut="collect_set(line_no)")
        )

    joined = join_lookup(
        pack(docs, text_key=text_key("text")), removals, "text_key", "left"
    )
    drop_idx, lines = F.col("cut"), F.col("lines")
    keep_idx = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), drop_idx)
    cleaned_text = F.array_join(
        F.transform(keep_idx, lambda line_no: lines[line_no]), "\n"
    )
    with_lines = joined.withColumn(
        "lines", F.when(drop_idx.isNotNull(), F.split("row.text", "\n"))
    )
    cleaned = with_lines.withColumn("rest", cleaned_text)
    if mirror_chars is not None:
        is_mirrored = ~has_words("rest") & (F.length("row.text") >= mirror_chars)
        cleaned = cleaned.withColumn(
            "cut", F.when(drop_idx.isNotNull() & ~is_mirrored, drop_idx)
        )
    return unpack(
        cleaned,
        text=F.when(drop_idx.isNull(), F.col("row.text")).otherwise(F.col("rest")),
        n_lines_removed=F.zeroifnull(F.array_size(drop_idx)).cast("long"),
    )


def _explode_lines(docs: DataFrame, site: Column | str) -> DataFrame:
    """Return one narrow row of keys per non-blank line, so that counting never shuffles text."""
    texts = docs.select(
        text_key("text").alias("text_key"),
        F.xxhash64(site).alias("site"),
        null_to_empty("text").alias("text"),
    )
    lines = texts.select(
        "*", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    line_key = text_key(F.btrim("line", F.lit(WHITE_SPACE))).alias("line_key")
    return lines.where(has_words("line")).select(
        "text_key", "site", "line_no", line_key
    )


def _find_boilerplate_keys(
    lines: DataFrame, min_sites: int, sketch_bits: int, store: Store
) -> Snapshot:
    """Return the keys of the lines that occur on at least ``min_sites`` sites.

    Sites per line are estimated with a bounded-size HyperLogLog sketch, merged before the shuffle.
    An exact distinct count is computed only for lines within the error margin of the threshold.
    """
    relative_error = _STANDARD_ERRORS * _ERROR_FACTOR / 2 ** (sketch_bits / 2)
    margin = relative_error * min_sites + _COLLISION_MARGIN
    estimate_expr = f"hll_sketch_estimate(hll_sketch_agg(site, {sketch_bits}))"
    n_sites = F.col("sites")
    approx_counts = aggregate(lines, ["line_key"], sites=estimate_expr)
    candidates = store(approx_counts.where(n_sites >= min_sites - margin))

    in_margin = n_sites <= min_sites + margin
    borderline = join_lookup(
        lines, candidates.where(in_margin).select("line_key"), "line_key", "left_semi"
    )
    exact_counts = aggregate(borderline, ["line_key"], sites="count(DISTINCT site)")
    confirmed = candidates.frame.where(~in_margin).union(
        exact_counts.where(n_sites >= min_sites)
    )
    return store(confirmed.select("line_key"))
