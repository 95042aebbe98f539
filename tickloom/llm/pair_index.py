"""Vectorised byte-pair encoding (BPE) merges over many words, using an inverted index from pairs to positions."""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np

from tickloom.llm.arrays import find, lengths_to_offsets, runs

_DELETED = -1


class MergeTable(NamedTuple):
    """BPE merge rules. `rules[rank]` is (left, right, merged); `pair_ranks` has the ranks of the sorted `pair_keys`."""

    rules: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, rules: list[tuple[int, int, int]]) -> MergeTable:
        table = np.array(rules, np.int64).reshape(-1, 3)
        keys, ranks = np.unique(table[:, 0] << 32 | table[:, 1], return_index=True)
        return cls(table, keys, np.append(ranks, _DELETED))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule."""
        return self.pair_ranks[find(self.pair_keys, left << 32 | right)]


class _PairIndex:
    """An inverted index from merge rank to the start positions of its pair, with a min-heap of the indexed ranks."""

    def __init__(self) -> None:
        self.positions: dict[int, list[np.ndarray]] = {}
        self.active: list[int] = []

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = ranks.argsort()[np.count_nonzero(ranks == _DELETED) :]
        if not len(order):
            return
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self.positions:
                self.positions[rank] = []
                heapq.heappush(self.active, rank)
            self.positions[rank].append(positions[start:end])

    def pop_lowest(self) -> tuple[int, np.ndarray]:
        rank = heapq.heappop(self.active)
        return rank, np.concatenate(self.positions.pop(rank))


def apply_merges(
    symbols: np.ndarray, offsets: np.ndarray, merges: MergeTable
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise the non-empty words that `offsets` delimit in `symbols`. Return the tokens and per-word token offsets.

    Each word is a doubly linked list of symbols. Each step pops the lowest indexed rank, merges its pair at all of its
    positions, and indexes the pairs that the new tokens form with their neighbours. Deletion is lazy: entries made
    stale by a merge stay in the index and are skipped when their rank is popped.
    """
    sentinel = len(symbols)
    tokens = np.append(symbols, _DELETED).astype(np.int64)
    next_pos = np.arange(1, sentinel + 2)
    prev_pos = np.arange(-1, sentinel)
    next_pos[offsets[1:] - 1] = prev_pos[offsets[:-1]] = next_pos[sentinel] = sentinel
    index = _PairIndex()
    index.add(merges.ranks(tokens, tokens[next_pos]), np.arange(sentinel + 1))

    while index.active:
        rank, positions = index.pop_lowest()
        left, right, merged = merges.rules[rank].tolist()
        positions = positions[
            (tokens[positions] == left) & (tokens[next_pos[positions]] == right)
        ]
        if not len(positions):
            continue
        if left == right:
            positions = _select_non_overlapping(positions, next_pos)
        removed = next_pos[positions]
        successors = next_pos[removed]
        tokens[positions], tokens[removed] = merged, _DELETED
        next_pos[positions], prev_pos[successors] = successors, positions
        affected = np.concatenate([prev_pos[positions], positions])
        index.add(merges.ranks(tokens[affected], tokens[next_pos[affected]]), affected)

    keep_mask = tokens != _DELETED
    return tokens[keep_mask], lengths_to_offsets(keep_mask)[offsets]


def _select_non_overlapping(positions: np.ndarray, next_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of a repeated symbol, starting with the first, so that merges don't overlap."""
    positions = np.unique(positions)
    run_ids = np.cumsum(np.append(False, next_pos[positions[:-1]] != positions[1:]))
    return positions[(np.arange(len(positions)) - runs(run_ids)[0][run_ids]) % 2 == 0]
