"""Approximate passage matching using the q-gram lemma (Rasmussen, Stoye and Myers, 2006).

A passage of n characters that occurs with at most k edits shares at least n + 1 - q(k + 1) q-grams
with the text, on at most k + 1 adjacent diagonals. Only diagonal bands that meet this hit
threshold are aligned, so the filter reduces work without introducing false negatives.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from chattermap.llm import arrays

_LONGEST_GRAM = 11
_BAND_STEP = 16
_HITS_AT_ONCE = 2**19
_ALIGNMENTS_AT_ONCE = 2**12
_SPACE = ord(" ")
# Unicode has no letters or digits at or above this code point.
_END_OF_LETTERS = 0x40000


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria for benchmark contamination.

    Each item is split into sliding windows (passages) of ``passage_chars``, one every ``stride``
    characters, plus a final window aligned to its end. A shorter item is a single passage. A match
    allows ``error_rate`` edits per character. Items shorter than ``min_chars`` require an exact
    whole-word match; those that also have fewer than ``min_words`` words are too short to indicate
    contamination and are skipped.

    The default stride covers every window. A larger stride can miss partial copies.
    """

    passage_chars: int = 80
    stride: int = 1
    min_chars: int = 40
    error_rate: float = 1 / 16
    min_words: int = 2

    def __post_init__(self) -> None:
        if not (
            0 < self.min_chars <= self.passage_chars
            and 0 < self.stride <= self.passage_chars
        ):
            raise ValueError("min_chars and stride must be between 1 and passage_chars")
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be in [0, 1)")
        if self.min_words < 1:
            raise ValueError("min_words must be at least 1")

    def edit_budget(self, length: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for a passage of the given length."""
        return np.floor(length * self.error_rate).astype(np.int64)

    @property
    def gram_chars(self) -> int:
        """The q-gram size that guarantees at least one hit for every matching passage."""
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        return int(
            min(_LONGEST_GRAM, (lengths // (self.edit_budget(lengths) + 1)).min())
        )


class _NormalizedTexts(NamedTuple):
    """Lowercased texts reduced to alphanumeric tokens, separated and padded by single spaces."""

    chars: np.ndarray
    offsets: np.ndarray
    origins: np.ndarray


class PassageIndex:
    """Q-gram index over the passages of benchmark items. Items must not be null."""

    def __init__(self, items: list[str], rule: MatchRule):
        self._rule, self._q = rule, rule.gram_chars
        self._most_edits = int(rule.edit_budget(rule.passage_chars))
        self._chars, offsets, _ = _normalize_texts(items)
        item_starts = offsets[:-1] + 1
        lengths = np.diff(offsets) - 2
        lengths[lengths < rule.min_chars] = 0
        passage_lengths = np.minimum(lengths, rule.passage_chars)

        max_offsets = lengths - passage_lengths
        n_passages = np.where(lengths > 0, -(-max_offsets // rule.stride) + 1, 0)
        self._item = arrays.offsets_to_run_ids(arrays.lengths_to_offsets(n_passages))
        passage_offsets = (
            arrays.concat_ranges(np.zeros_like(n_passages), n_passages) * rule.stride
        )
        self._start = item_starts[self._item] + np.minimum(
            passage_offsets, max_offsets[self._item]
        )
        self._end = self._start + passage_lengths[self._item]

        n_grams = np.maximum(lengths - self._q + 1, 0)
        item_positions = arrays.concat_ranges(item_starts, n_grams)
        self._hits_needed = np.ones(len(self._chars), np.int32)
        min_hits = (
            passage_lengths + 1 - self._q * (rule.edit_budget(passage_lengths) + 1)
        )
        self._hits_needed[item_positions] = np.repeat(min_hits, n_grams)
        hashes = _qgram_hashes(self._chars, self._q)[item_positions]
        order = np.argsort(hashes)
        self._grams = hashes[order]
        self._places = item_positions[order]
        prefix_bits = len(hashes).bit_length() + 4
        self._shift = 64 - prefix_bits
        self._present = np.zeros(2**prefix_bits, bool)
        self._present[hashes >> self._shift] = True

    def search(self, texts: list[str]) -> pa.Table:
        """Return one row per (``text``, ``item``) index pair with a matching passage.

        ``start`` and ``end`` span all matches, as code point offsets into the original text, and
        ``edits`` is their minimum edit distance. Rows are sorted by text index.
        """
        normalized = _normalize_texts(texts)
        matches = [self._align(normalized, np.empty((0, 3), np.int64))]
        for text_positions, item_positions in self._hits(normalized.chars):
            regions = self._regions(normalized, text_positions, item_positions)
            for start in range(0, len(regions), _ALIGNMENTS_AT_ONCE):
                matches.append(
                    self._align(
                        normalized, regions[start : start + _ALIGNMENTS_AT_ONCE]
                    )
                )
        return _merge_matches_by_item(pa.concat_tables(matches)).sort_by("text")

    def _hits(self, chars: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions of matching q-grams, in batches overlapping by the max match length."""
        hashes = _qgram_hashes(chars, self._q)
        text_positions = np.flatnonzero(
            self._present.take((hashes >> self._shift).view(np.int64))
        )
        lower_bounds = self._grams.searchsorted(hashes[text_positions])
        counts = (
            self._grams.searchsorted(hashes[text_positions], "right") - lower_bounds
        )
        batch_starts = np.flatnonzero(
            arrays.run_start_mask(np.cumsum(counts) // _HITS_AT_ONCE)
        )
        overlap = self._rule.passage_chars + self._most_edits
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(text_positions)]):
            batch = slice(
                start, text_positions.searchsorted(text_positions[stop - 1] + overlap)
            )
            item_positions = self._places[
                arrays.concat_ranges(lower_bounds[batch], counts[batch])
            ]
            yield np.repeat(text_positions[batch], counts[batch]), item_positions

    def _regions(
        self,
        normalized: _NormalizedTexts,
        text_positions: np.ndarray,
        item_positions: np.ndarray,
    ) -> np.ndarray:
        """Return distinct (text, passage, band) candidates that meet the lemma's hit threshold."""
        diagonals = text_positions - item_positions
        min_bands = (diagonals - self._most_edits) // _BAND_STEP
        n_bands = diagonals // _BAND_STEP - min_bands + 1
        bands = arrays.concat_ranges(min_bands, n_bands)
        text_positions = np.repeat(text_positions, n_bands)
        item_positions = np.repeat(item_positions, n_bands)
        order = np.argsort(bands * len(self._chars) + item_positions)
        bands = bands[order]
        text_positions = text_positions[order]
        item_positions = item_positions[order]

        last_hits = (
            np.arange(len(item_positions)) + self._hits_needed[item_positions] - 1
        )
        first_hits = np.flatnonzero(
            (last_hits < len(item_positions))
            & (bands.take(last_hits, mode="clip") == bands)
        )
        range_starts = self._end.searchsorted(
            item_positions[last_hits[first_hits]] + self._q
        )
        range_stops = self._start.searchsorted(item_positions[first_hits], "right")
        text_ids = (
            normalized.offsets.searchsorted(text_positions[first_hits], "right") - 1
        )
        bands = bands[first_hits]
        # Adjacent hits cover nearly the same passage range, so trim overlap with the previous one.
        trim_indices = np.flatnonzero(~arrays.run_start_mask(text_ids, bands))
        trim_indices = trim_indices[
            range_starts[trim_indices - 1] <= range_starts[trim_indices]
        ]
        range_starts[trim_indices] = np.maximum(
            range_starts[trim_indices], range_stops[trim_indices - 1]
        )
        counts = np.maximum(range_stops - range_starts, 0)
        regions = pa.table(
            {
                "text": np.repeat(text_ids, counts),
                "passage": arrays.concat_ranges(range_starts, counts),
                "band": np.repeat(bands, counts),
            }
        )
        distinct = regions.group_by(regions.column_names, use_threads=False).aggregate(
            []
        )
        return np.column_stack([column.to_numpy() for column in distinct.columns])

    def _align(self, normalized: _NormalizedTexts, regions: np.ndarray) -> pa.Table:
        """Run banded semi-global alignment of each full passage against any text substring."""
        text_ids, passage_ids, bands = regions.T
        starts = self._start[passage_ids]
        lengths = (self._end - self._start)[passage_ids]
        band_width = _BAND_STEP + self._most_edits
        window_starts = starts + bands * _BAND_STEP
        text_starts = normalized.offsets[text_ids]
        text_ends = normalized.offsets[text_ids + 1]
        positions = window_starts[:, None] + np.arange(
            self._rule.passage_chars + band_width
        )
        in_bounds = (positions >= text_starts[:, None]) & (
            positions < text_ends[:, None]
        )
        window = np.where(in_bounds, normalized.chars.take(positions, mode="clip"), 0)

        # Each DP cell encodes edits * band_width + the alignment's starting diagonal.
        dp = np.tile(np.arange(band_width), (len(regions), 1))
        insertion_costs = np.arange(band_width) * band_width
        for row in range(lengths.max(initial=0)):
            expected_chars = self._chars.take(starts + row, mode="clip")[:, None]
            next_dp = dp + band_width * (
                window[:, row : row + band_width] != expected_chars
            )
            np.minimum(next_dp[:, :-1], dp[:, 1:] + band_width, out=next_dp[:, :-1])
            next_dp = (
                np.minimum.accumulate(next_dp - insertion_costs, axis=1)
                + insertion_costs
            )
            dp = np.where(row < lengths[:, None], next_dp, dp)

        edits, start_diagonals = np.divmod(dp.min(axis=1), band_width)
        first_pos = (window_starts + start_diagonals).clip(
            text_starts + 1, text_ends - 2
        )
        last_pos = (window_starts + lengths + dp.argmin(axis=1) - 1).clip(
            text_starts + 1, text_ends - 2
        )
        alignments = {
            "text": text_ids,
            "item": self._item[passage_ids],
            "start": normalized.origins[first_pos]
            - normalized.origins[text_starts]
            - 1,
            "end": normalized.origins[last_pos] - normalized.origins[text_starts],
            "edits": edits,
        }
        return _merge_matches_by_item(
            pa.table(alignments).filter(edits <= self._rule.edit_budget(lengths))
        )


class PhraseIndex:
    """Index for exact whole-word matching of items too short for a ``PassageIndex``."""

    def __init__(self, items: list[str], rule: MatchRule):
        chars, offsets, _ = _normalize_texts(items)
        lengths = np.diff(offsets)
        n_words = np.diff(arrays.lengths_to_offsets(chars == _SPACE)[offsets]) - 1
        is_short = lengths - 2 < rule.min_chars
        indexed_ids = np.flatnonzero(is_short & (n_words >= rule.min_words))
        self.n_unsearched = int(is_short.sum()) - len(indexed_ids)

        # Phrases include their leading and trailing spaces to enforce word boundaries.
        starts, lengths = offsets[indexed_ids], lengths[indexed_ids]
        self._items: dict[bytes, list[int]] = {}
        for item_id, start, length in zip(indexed_ids.tolist(), starts, lengths):
            self._items.setdefault(chars[start : start + length].tobytes(), []).append(
                item_id
            )
        self._hashes = {
            length: np.unique(hashes[lengths == length])
            for length, hashes in _prefix_hashes(chars, starts, set(lengths.tolist()))
        }

    def __bool__(self) -> bool:
        return bool(self._items)

    def search(self, texts: list[str]) -> pa.Table:
        """Return exact matches in the ``PassageIndex.search`` schema, with ``edits`` set to 0."""
        chars, offsets, original_positions = _normalize_texts(texts)
        starts = np.flatnonzero(chars == _SPACE)
        spans: dict[tuple[int, bytes], list[int]] = {}
        for length, hashes in _prefix_hashes(chars, starts, self._hashes):
            indexed_hashes = self._hashes[length]
            hits = starts[
                indexed_hashes.take(indexed_hashes.searchsorted(hashes), mode="clip")
                == hashes
            ]
            for pos, text_id in zip(
                hits.tolist(), (offsets.searchsorted(hits, "right") - 1).tolist()
            ):
                span = spans.setdefault(
                    (text_id, chars[pos : pos + length].tobytes()), [pos + 1, 0]
                )
                span[1] = pos + length - 2
        rows = [
            (text_id, item_id, *span)
            for (text_id, phrase), span in spans.items()
            for item_id in self._items.get(phrase, ())
        ]
        text_ids, item_ids, first_pos, last_pos = (
            np.array(rows, np.int64).reshape(-1, 4).T
        )
        matches = {
            "text": text_ids,
            "item": item_ids,
            "start": original_positions[first_pos]
            - original_positions[offsets[text_ids]]
            - 1,
            "end": original_positions[last_pos] - original_positions[offsets[text_ids]],
            "edits": np.zeros_like(item_ids),
        }
        return pa.table(matches).sort_by("text")


def _prefix_hashes(
    chars: np.ndarray, starts: np.ndarray, lengths: Collection[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each length with the hashes of the substrings of that length at ``starts``."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(max(lengths, default=0)):
        hashes = hashes * arrays.MULTIPLIER + chars.take(starts + offset, mode="clip")
        if offset + 1 in lengths:
            yield offset + 1, hashes


def _merge_matches_by_item(matches: pa.Table) -> pa.Table:
    merged = matches.group_by(["text", "item"], use_threads=False).aggregate(
        [("start", "min"), ("end", "max"), ("edits", "min")]
    )
    return merged.rename_columns(
        {"start_min": "start", "end_max": "end", "edits_min": "edits"}
    )


def _normalize_texts(texts: list[str]) -> _NormalizedTexts:
    offsets = arrays.lengths_to_offsets(
        np.array([len(text) + 2 for text in texts], np.int64)
    )
    padded = "".join(f" {text} " for text in texts)
    chars = _normalization_table().take(
        np.frombuffer(padded.encode("utf-32-le"), np.int32), mode="clip"
    )
    keep_mask = chars != _SPACE
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[offsets[:-1]] = True
    original_positions = np.flatnonzero(keep_mask)
    return _NormalizedTexts(
        chars[original_positions],
        original_positions.searchsorted(offsets),
        original_positions,
    )


@cache
def _normalization_table() -> np.ndarray:
    chars = map(chr, range(_END_OF_LETTERS + 1))
    return np.fromiter(
        (ord(c.lower()[0]) if c.isalnum() else _SPACE for c in chars), np.uint32
    )


def _qgram_hashes(chars: np.ndarray, q: int) -> np.ndarray:
    """Hash the q-gram at each position by repeatedly doubling the hashed window."""
    hashes, window_size = chars * arrays.MULTIPLIER, 1
    while window_size < q:
        step = min(window_size, q - window_size)
        hashes = hashes[:-step] * (arrays.MULTIPLIER + 2 * window_size) + hashes[step:]
        window_size += step
    return hashes
