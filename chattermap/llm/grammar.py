"""Re-Pair grammar compression of id sequences (Larsson and Moffat, 1999)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from chattermap.llm import arrays

# A rule takes as much storage as four symbols, so it only saves space from five occurrences.
_MIN_PAIR_COUNT = 5
_FIRST_ROUND_RULES, _RULES_GROWTH = 256, 4


class Grammar(NamedTuple):
    """A compressed sequence whose symbols number the ``alphabet`` from 0, then the ``rules``.

    Each rule is a pair of earlier symbols, and ``lengths`` holds the number of ids it expands to.
    """

    alphabet: np.ndarray
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the ids in ``[start, stop)``, expanding only the rules that overlap that range."""
        n_terminals = len(self.alphabet)
        lengths = np.concatenate([np.ones(n_terminals, np.int64), self.lengths])
        offsets = arrays.lengths_to_offsets(lengths[self.sequence])
        window = slice(
            offsets.searchsorted(start, "right") - 1, offsets.searchsorted(stop)
        )
        symbols = self.sequence[window].astype(np.int64)
        positions = offsets[window] - start
        lefts, rights = self.rules.astype(np.int64).T

        ids = np.empty(stop - start, self.alphabet.dtype)
        while len(symbols):
            in_range = (positions < len(ids)) & (positions + lengths[symbols] > 0)
            terminal_idx = np.flatnonzero(in_range & (symbols < n_terminals))
            ids[positions[terminal_idx]] = self.alphabet[symbols[terminal_idx]]
            nonterminal_idx = np.flatnonzero(in_range & (symbols >= n_terminals))
            rules = symbols[nonterminal_idx] - n_terminals
            positions = positions[nonterminal_idx]
            symbols = np.concatenate([lefts[rules], rights[rules]])
            positions = np.concatenate(
                [positions, positions + lengths[symbols[: len(rules)]]]
            )
        return ids


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs with new symbols until no further rule would save space.

    Each round replaces a batch of the most frequent pairs, and the batch size grows every round, so
    a few vectorized passes do the work of thousands of single replacements. If a pair is rare, so
    is any later pair that spans its position, so each round scans only the positions still active.
    """
    is_present = np.bincount(ids) > 0
    alphabet = np.flatnonzero(is_present).astype(np.int32)
    sequence = (np.cumsum(is_present) - 1).astype(_symbol_type(len(alphabet)))[ids]
    rules = np.empty((0, 2), sequence.dtype)
    lengths = np.ones(len(alphabet), np.uint32)

    # Until compaction, a symbol keeps its first id's position, so the next is at position + length.
    keep_mask = np.ones(len(sequence), bool)
    active = np.arange(len(sequence) - 1)
    max_rules = _FIRST_ROUND_RULES
    while len(active) >= _MIN_PAIR_COUNT:
        lefts = sequence.take(active)
        next_pos = active + lengths.take(lefts)
        rights = sequence.take(next_pos)
        bits = 8 * sequence.itemsize
        pairs = lefts.astype(f"uint{2 * bits}") << bits | rights
        equal_idx = np.flatnonzero(lefts == rights)
        frequent = _rank_frequent_pairs(
            np.delete(pairs, equal_idx[_is_odd_in_run(equal_idx, active, next_pos)])
        )
        if not len(frequent):
            break
        candidates, matches, ranks = _find_pair_occurrences(pairs, frequent, max_rules)
        matches, ranks = _resolve_overlaps(matches, ranks, active, next_pos)
        saves_space = np.bincount(ranks, minlength=len(frequent)) >= _MIN_PAIR_COUNT
        selected = np.flatnonzero(saves_space.take(ranks))
        matches = matches.take(selected)
        ranks = ranks.take(selected)

        sequence = sequence.astype(
            _symbol_type(len(lengths) + saves_space.sum()), copy=False
        )
        sequence[active.take(matches)] = (
            np.cumsum(saves_space) + len(lengths) - 1
        ).take(ranks)
        keep_mask[next_pos.take(matches)] = False
        new_rules = np.column_stack(np.divmod(frequent[saves_space], 2**bits)).astype(
            sequence.dtype
        )
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate(
            [lengths, lengths[new_rules].sum(axis=1, dtype=np.uint32)]
        )

        active = active.take(candidates)
        active = active.compress(keep_mask.take(active))
        if active[-1] + lengths[sequence[active[-1]]] == len(sequence):
            active = active[:-1]
        max_rules = min(max_rules * _RULES_GROWTH, len(sequence))
    return Grammar(
        alphabet, rules, lengths[len(alphabet) :], sequence.compress(keep_mask)
    )


def _symbol_type(n_symbols: int) -> type:
    return np.uint16 if n_symbols <= 2**16 else np.uint32


def _rank_frequent_pairs(pairs: np.ndarray) -> np.ndarray:
    """Return the pairs that occur at least ``_MIN_PAIR_COUNT`` times, most frequent first.

    Ties are broken by hash. By value, a run of ascending ids would shrink by one pair per round.
    """
    values, counts = np.unique(pairs, return_counts=True)
    frequent_idx = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    hashes = values[frequent_idx] * arrays.MULTIPLIER
    frequent_idx = frequent_idx[np.argsort((hashes ^ hashes >> 32) * arrays.MULTIPLIER)]
    return values[frequent_idx[np.argsort(-counts[frequent_idx], kind="stable")]]


def _find_pair_occurrences(
    pairs: np.ndarray, frequent: np.ndarray, max_rules: int
) -> tuple[np.ndarray, ...]:
    """Return candidates for any frequent pair, and the matches and ranks of the top ``max_rules``.

    On a hash collision, the lower-priority pair is deferred to a later round.
    """
    bits = len(frequent).bit_length() + 4

    def hash_to_slots(values: np.ndarray) -> np.ndarray:
        return (values * arrays.MULTIPLIER >> (64 - bits)).view(np.int64)

    rank_by_slot = np.full(2**bits, len(frequent), np.int32)
    np.minimum.at(
        rank_by_slot, hash_to_slots(frequent), np.arange(len(frequent), dtype=np.int32)
    )
    ranks = rank_by_slot.take(hash_to_slots(pairs))
    matches = np.flatnonzero(ranks < min(max_rules, len(frequent)))
    matches = matches.compress(
        frequent.take(ranks.take(matches)) == pairs.take(matches)
    )
    return np.flatnonzero(ranks < len(frequent)), matches, ranks.take(matches)


def _resolve_overlaps(
    matches: np.ndarray, ranks: np.ndarray, active: np.ndarray, next_pos: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the more frequent of two overlapping pairs, or alternate pairs in a one-symbol run."""
    overlaps = next_pos.take(matches[:-1]) == active.take(matches[1:])
    keep_mask = np.ones(len(matches), bool)
    keep_mask[1:] &= ~(overlaps & (ranks[:-1] < ranks[1:]))
    keep_mask[:-1] &= ~(overlaps & (ranks[1:] < ranks[:-1]))
    same_pair = overlaps & (ranks[:-1] == ranks[1:])
    run_idx = np.flatnonzero(np.append(same_pair, False) | np.append(False, same_pair))
    keep_mask[run_idx[_is_odd_in_run(matches[run_idx], active, next_pos)]] = False
    selected = np.flatnonzero(keep_mask)
    return matches[selected], ranks[selected]


def _is_odd_in_run(
    equal_idx: np.ndarray, active: np.ndarray, next_pos: np.ndarray
) -> np.ndarray:
    """Return a mask of the equal-symbol pairs at odd zero-based offsets within their runs."""
    indices = np.arange(len(equal_idx))
    run_starts = indices * (active[equal_idx] != np.roll(next_pos[equal_idx], 1))
    return (indices - np.maximum.accumulate(run_starts)) & 1 == 1
