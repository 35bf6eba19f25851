"""Find and remove documents that contain exact or approximate matches of benchmark items.

Text is lowercased and runs of non-alphanumeric characters are collapsed to one space for matching.
``MatchRule`` sets how much of an item must match and how many edits are allowed. The corpus is
scanned without a shuffle; a benchmark larger than ``block_chars`` is searched one block at a time.
Short items require an exact match. A warning reports how many items have too few words to search.

Null or blank documents and items never match. Text is never truncated. Document rows are evaluated
independently, so duplicates and null ids get no special handling, while benchmark rows are
deduplicated. Other columns are ignored. An empty benchmark produces no matches.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chattermap.functions.rows import union_all
from chattermap.llm import arrays
from chattermap.llm.columns import null_to_empty
from chattermap.llm.qgrams import MatchRule, PassageIndex, PhraseIndex
from chattermap.llm.workers import prepare_workers
from chattermap.plans.checkpoints import checkpoint, snapshot

logger = logging.getLogger(__name__)

BLOCK_CHARS = 2_000_000
_MATCH_FIELDS = ["item_id", "start", "end", "edits"]
_MATCHES_TYPE = f"array<struct<{', '.join(f'{name}: long' for name in _MATCH_FIELDS)}>>"


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Return one row per document and benchmark item ``(item_id, text)`` with a matching passage.

    The columns are ``doc_id``, ``item_id``, the code point range ``[start, end)`` that covers all
    matching passages, and the number of ``edits`` in the closest match.
    """
    match_columns = _iter_match_columns(benchmark, rule, block_chars)
    return union_all(
        docs.select("doc_id", F.inline(matches)) for matches in match_columns
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Drop the rows in which ``benchmark_matches`` finds a match, preserving all columns."""
    for block, matches in enumerate(_iter_match_columns(benchmark, rule, block_chars)):
        # Without the checkpoint, one task would hold the indexes of all blocks at once.
        docs = (checkpoint(docs) if block else docs).where(F.size(matches) == 0)
    return docs


def _iter_match_columns(
    benchmark: DataFrame, rule: MatchRule, block_chars: int
) -> Iterator[Column]:
    """Split the benchmark into blocks by size and yield a column of ``text`` matches per block."""
    prepare_workers(benchmark.sparkSession)
    distinct_items = benchmark.select(
        "item_id", null_to_empty("text").alias("text")
    ).distinct()
    items = snapshot(distinct_items, chars="coalesce(sum(length(text)), 0)")
    n_blocks = items.measures["chars"] // block_chars + 1
    item_block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    n_unsearched = 0
    for block in range(n_blocks):
        rows = [
            tuple(item) for item in items.frame.where(item_block == block).collect()
        ]
        n_unsearched += PhraseIndex([text for _, text in rows], rule).n_unsearched
        yield _build_match_column(
            benchmark.sparkSession.sparkContext.broadcast(rows), rule
        )
    if n_unsearched:
        logger.warning(
            "%d of %d benchmark items have too few words to be searched",
            n_unsearched,
            items.rows,
        )


def _build_match_column(
    items_broadcast: Broadcast[list[tuple]], rule: MatchRule
) -> Column:
    @F.arrow_udf(_MATCHES_TYPE)
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        item_ids = pa.array(
            [item_id for item_id, _ in items_broadcast.value], pa.int64()
        )
        item_texts = [text for _, text in items_broadcast.value]
        passage_index = PassageIndex(item_texts, rule)
        phrase_index = PhraseIndex(item_texts, rule)

        def search(texts: pa.Array) -> pa.Array:
            strings = texts.to_pylist()
            matches = passage_index.search(strings)
            if phrase_index:
                matches = pa.concat_tables(
                    [matches, phrase_index.search(strings)]
                ).sort_by("text")
            matches_with_ids = matches.append_column(
                "item_id", item_ids.take(matches["item"])
            )
            fields = [matches_with_ids[name].combine_chunks() for name in _MATCH_FIELDS]
            offsets = matches["text"].to_numpy().searchsorted(np.arange(len(texts) + 1))
            return arrays.list_array(
                offsets, pa.StructArray.from_arrays(fields, _MATCH_FIELDS)
            )

        for texts in batches:
            yield arrays.map_slices(search, texts)

    return find_matches(null_to_empty("text"))
