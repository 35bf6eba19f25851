"""Divide-and-conquer byte-level BPE, using a monoid to join the encodings of adjacent spans.

Two tokens are compatible if running BPE on their concatenated bytes returns the same two tokens.
A token sequence is the encoding of its bytes if and only if all adjacent pairs are compatible
(Berglund and van der Merwe, 2023), since the first merge across any boundary would also occur for
that pair in isolation. A join therefore only re-encodes a window around the boundary. Once both
ends of the window are compatible with the tokens outside it, those tokens cannot change.
"""

from __future__ import annotations

import base64
import heapq
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from chattermap.llm import arrays

# Pre-tokenization pattern. Contractions, letters, digits, other symbols and whitespace are
# encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# This engine matches the same letters as tiktoken; the regex module uses a newer Unicode version.
_PRE_TOKENIZER = Split(Regex(SPLIT_PATTERN), "isolated")
# UTF-8 lead bytes of non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_LEAF_BYTES = 8
_LEAF_IDS = 2**14
_CACHED_WINDOWS, _CACHED_WINDOW_BYTES = 2**17, 32

Tokens = tuple[int, ...]


class ByteBpe:
    """Byte-level BPE encoder and decoder for a rank file with one base64 token and id per line."""

    def __init__(self, rank_file: bytes):
        lines = map(bytes.split, filter(None, rank_file.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._spelling = {rank: token for token, rank in self._ranks.items()}
        self._table = pa.array(
            map(self._spelling.get, range(max(self._spelling) + 1)), pa.binary()
        )
        self._merge_cached = lru_cache(_CACHED_WINDOWS)(self._merge)
        self._segments = arrays.SegmentEncoder(self._encode_segments)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Texts must not be null."""
        return self._segments.encode(_segments(texts))

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, treating null lists as empty."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        token_counts = id_lists.value_lengths().fill_null(0).to_numpy()
        unknown_ids = ids[~np.isin(ids, np.flatnonzero(self._table.is_valid()))]
        if len(unknown_ids):
            raise ValueError(f"the vocabulary has no token {unknown_ids[0]}")
        token_lengths = np.diff(arrays.from_binary(self._table, np.uint8)[0])
        offsets = arrays.lengths_to_offsets(token_lengths[ids])[
            arrays.lengths_to_offsets(token_counts)
        ]
        return arrays.to_binary(
            offsets, np.frombuffer(self._decode_tree(ids), np.uint8)
        )

    def encode_tree(self, data: bytes) -> Tokens:
        """Recursively encode each half of ``data`` and join the results."""
        if len(data) <= _LEAF_BYTES:
            return self._encode_window(data)
        mid = len(data) // 2
        return self.join(self.encode_tree(data[:mid]), self.encode_tree(data[mid:]))

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two adjacent spans. Associative, with ``()`` as the identity."""
        if self._compatible(left, right):
            return left + right
        radius = 1
        while True:
            prefix, suffix = left[:-radius], right[radius:]
            window = self._reencode(left[-radius:] + right[:radius])
            if self._compatible(prefix, window) and self._compatible(window, suffix):
                return prefix + window + suffix
            radius *= 2

    def _compatible(self, left: Tokens, right: Tokens) -> bool:
        if not left or not right:
            return True
        boundary_pair = (left[-1], right[0])
        return self._reencode(boundary_pair) == boundary_pair

    def _reencode(self, tokens: Tokens) -> Tokens:
        return self._encode_window(
            b"".join([self._spelling[token] for token in tokens])
        )

    def _encode_window(self, data: bytes) -> Tokens:
        return (
            self._merge_cached(data)
            if len(data) <= _CACHED_WINDOW_BYTES
            else self._merge(data)
        )

    def _merge(self, data: bytes) -> Tokens:
        """Run standard BPE: repeatedly merge the lowest-rank adjacent pair, leftmost on ties."""
        get_rank, size = self._ranks.get, len(data)
        end_of = list(range(1, size + 1))
        start_of = list(range(-1, size))
        pairs = ((get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1))
        merge_heap = [pair for pair in pairs if pair[0] is not None]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, mid, end = heapq.heappop(merge_heap)
            if end_of[start] != mid or end_of[mid] != end:
                continue
            end_of[start], end_of[mid], start_of[end] = end, 0, start
            if start and (rank := get_rank(data[start_of[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, start_of[start], start, end))
            if end < size and (rank := get_rank(data[start : end_of[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, end, end_of[end]))
        return tuple(
            [self._ranks[data[start:end]] for start, end in enumerate(end_of) if end]
        )

    def _encode_segments(self, segments: list[str]) -> pa.ListArray:
        return pa.array(map(self._encode_segment, segments), arrays.ID_LIST_TYPE)

    def _encode_segment(self, segment: str) -> list[int]:
        ids: list[int] = []
        for match, _ in _PRE_TOKENIZER.pre_tokenize_str(segment):
            piece = match.encode()
            ids += (
                (self._ranks[piece],)
                if piece in self._ranks
                else self.encode_tree(piece)
            )
        return ids

    def _decode_tree(self, ids: np.ndarray) -> bytes:
        if len(ids) <= _LEAF_IDS:
            return arrays.from_binary(self._table.take(ids), np.uint8)[1].tobytes()
        mid = len(ids) // 2
        return self._decode_tree(ids[:mid]) + self._decode_tree(ids[mid:])


def _segments(texts: pa.Array) -> arrays.Segments:
    """Split texts into roughly word-sized segments at guaranteed ``SPLIT_PATTERN`` boundaries.

    Splits occur at a space followed by non-whitespace, or a newline preceded by non-whitespace.
    Segments repeat often, so few of them need pre-tokenization and tree encoding.
    """
    offsets, data = arrays.from_binary(texts, np.uint8)
    spaces = np.flatnonzero(data[:-1] == ord(" "))
    next_bytes = data[spaces + 1]
    newlines = np.flatnonzero(data[1:] == ord("\n")) + 1
    prev_bytes = data[newlines - 1]

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    is_boundary[
        spaces[
            (next_bytes > ord(" ")) & ~np.isin(next_bytes, _UNICODE_SPACE_LEAD_BYTES)
        ]
    ] = True
    is_boundary[newlines[(prev_bytes > ord(" ")) & (prev_bytes < 0x80)]] = True
    boundaries = np.flatnonzero(is_boundary)
    return arrays.Segments.of(
        boundaries.searchsorted(offsets), arrays.to_binary(boundaries, data)
    )
