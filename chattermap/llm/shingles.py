"""Word shingle sets for each distinct text, ordered by corpus-wide frequency, rarest first.

There is one shingle per word, so shingles are shuffled as packed arrays. Texts are hash-partitioned
into shards of a few megabytes. Each shard sends one array of counts to each bucket that aggregates
its shingles, and receives totals only for shingles that occur in more than one text. However common
a shingle is, its bucket receives just one pre-aggregated count per shard.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from chattermap.llm import arrays
from chattermap.llm.workers import prepare_workers

SHARD_BYTES = 2**22
_SHARDS_PER_BUCKET = 2
_COUNTS_SCHEMA = "shard long, bucket long, slots binary, counts binary"
_SETS_SCHEMA = "text_key binary, node long, size long, tokens array<long>"
# A token packs a frequency level above a 56-bit hash, so that tokens sort rarest first.
_HASH_BITS = 56
_LEVELS_PER_DOUBLING = 4
_TOP_LEVEL = 127


def build_ranked_shingle_sets(
    texts: DataFrame, text_bytes: int, shingle_words: int
) -> DataFrame:
    """Build one shingle set per distinct ``(text_key, text)`` row.

    ``text_bytes`` is the total size of the texts. Each set has a unique ``node`` id, its ``size``
    and ``tokens``: the shingles that may occur in another text, in ascending order. The remaining
    shingles are unique to the text and only count towards ``size``.
    """
    spark = texts.sparkSession
    prepare_workers(spark)
    n_shards = max(text_bytes // SHARD_BYTES + 1, spark.sparkContext.defaultParallelism)
    ranker = _ShingleRanker(shingle_words, buckets=n_shards // _SHARDS_PER_BUCKET + 1)

    keyed = texts.selectExpr(
        f"pmod(xxhash64(text_key), {n_shards}) AS shard", "text_key", "text"
    )
    sharded = keyed.mapInArrow(_deduplicate_partition, keyed.schema)
    counts = sharded.groupBy("shard").applyInArrow(
        lambda shard: ranker.count(shard), _COUNTS_SCHEMA
    )
    corpus_totals = counts.groupBy("bucket").applyInArrow(
        _sum_bucket_counts, _COUNTS_SCHEMA
    )
    cogrouped = sharded.groupBy("shard").cogroup(corpus_totals.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda shard, totals: ranker.rank(shard, totals), _SETS_SCHEMA
    )


@dataclass(frozen=True)
class _ShingleRanker:
    """Processes a shard in two passes: count its shingles, then rank them by frequency."""

    shingle_words: int
    buckets: int

    def count(self, shard: pa.Table) -> pa.Table:
        """Return one row per bucket with the shard's shingle slots and document frequencies."""
        _, hashes = _hash_shingles(
            _deduplicate_shard(shard)["text"], self.shingle_words
        )
        cells, counts = np.unique(self._cells(hashes), return_counts=True)
        buckets, starts = np.unique(cells >> 32, return_index=True)
        offsets = np.append(starts, len(cells))
        return pa.table(
            {
                "shard": np.full(len(buckets), shard["shard"][0].as_py()),
                "bucket": buckets,
                "slots": arrays.to_binary(offsets, cells.astype(np.uint32)),
                "counts": arrays.to_binary(offsets, counts.astype(np.uint32)),
            }
        )

    def rank(self, shard: pa.Table, totals: pa.Table) -> pa.Table:
        """Build the shard's ranked shingle sets from the corpus totals of its repeated shingles."""
        texts = _deduplicate_shard(shard)
        totals = totals.sort_by("bucket")
        offsets, slots = arrays.from_binary(totals["slots"], np.uint32)
        shared_cells = (
            np.repeat(totals["bucket"].to_numpy(), np.diff(offsets)) << 32 | slots
        )
        _, counts = arrays.from_binary(totals["counts"], np.uint32)
        levels = np.minimum(np.log2(counts) * _LEVELS_PER_DOUBLING, _TOP_LEVEL).astype(
            np.int64
        )

        text_ids, hashes = _hash_shingles(texts["text"], self.shingle_words)
        cell_idx = (
            pc.index_in(self._cells(hashes), pa.array(shared_cells))
            .fill_null(-1)
            .to_numpy()
        )
        is_shared = cell_idx >= 0
        truncated_hashes = (hashes[is_shared] >> (64 - _HASH_BITS)).astype(np.int64)
        tokens = levels[cell_idx[is_shared]] << _HASH_BITS | truncated_hashes
        bounds = arrays.lengths_to_offsets(
            np.bincount(text_ids[is_shared], minlength=len(texts))
        )
        return pa.table(
            {
                "text_key": texts["text_key"],
                "node": texts["shard"].to_numpy() << 32 | np.arange(len(texts)),
                "size": np.bincount(text_ids, minlength=len(texts)),
                "tokens": arrays.list_array(bounds, _sort_runs(tokens, bounds)),
            }
        )

    def _cells(self, hashes: np.ndarray) -> np.ndarray:
        """Map each shingle hash to a counter cell: a bucket and a 32-bit slot within it.

        Rare collisions overestimate a shingle's frequency. This changes its rank in the same way
        for every text, so results are unaffected.
        """
        return ((hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF).astype(
            np.int64
        )


def _deduplicate_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate a partition by ``text_key`` so that each task shuffles a text only once."""
    seen: set[bytes] = set()
    for batch in batches:
        keys = batch["text_key"].to_pylist()
        new_rows = {key: row for row, key in enumerate(keys) if key not in seen}
        seen.update(new_rows)
        yield batch.take(pa.array(new_rows.values(), pa.int64()))


def _deduplicate_shard(shard: pa.Table) -> pa.Table:
    """Deduplicate a shard by ``text_key``, sorting by key for a deterministic order."""
    row_by_key = {key: row for row, key in enumerate(shard["text_key"].to_pylist())}
    return shard.take([row_by_key[key] for key in sorted(row_by_key)])


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    """Sum slot counts across shards and return each shard's slots with a total above one."""
    offsets, slots = arrays.from_binary(bucket["slots"], np.uint32)
    _, counts = arrays.from_binary(bucket["counts"], np.uint32)
    _, inverse = np.unique(slots, return_inverse=True)
    totals = np.bincount(inverse, counts).clip(max=2**32 - 1).astype(np.uint32)[inverse]
    is_shared = totals > 1
    bounds = arrays.lengths_to_offsets(is_shared)[offsets]
    columns = {
        "shard": bucket["shard"],
        "bucket": bucket["bucket"],
        "slots": arrays.to_binary(bounds, slots[is_shared]),
        "counts": arrays.to_binary(bounds, totals[is_shared]),
    }
    return pa.table(columns).filter(np.diff(bounds) > 0)


def _hash_shingles(texts: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of text index and 64-bit hash for each text's distinct shingles."""
    words = arrays.split_words(pc.ascii_lower(texts.combine_chunks()))
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]

    n_words = np.diff(words.offsets)
    n_shingles = np.maximum(n_words - width + 1, n_words > 0)
    bounds = arrays.lengths_to_offsets(n_shingles)
    text_ids = arrays.offsets_to_run_ids(bounds)
    starts = arrays.concat_ranges(words.offsets[:-1], n_shingles)
    text_lengths = n_words[text_ids]
    hashes = np.zeros(len(starts), np.uint64)
    for step in range(width):
        hashes ^= word_hashes.take(starts + step, mode="clip") * (step < text_lengths)
        hashes *= arrays.MULTIPLIER
        hashes ^= hashes >> 29
    distinct_mask = arrays.run_start_mask(text_ids, _sort_runs(hashes, bounds))
    return text_ids[distinct_mask], hashes[distinct_mask]


def _sort_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    for run in np.split(values, offsets[1:-1]):
        run.sort()
    return values
