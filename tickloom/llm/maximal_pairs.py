"""Find overlapping maximal pairs by bottom-up traversal of a sequence's LCP-interval tree (Abouelhoda et al., 2004).

Two suffixes in different children of an interval have an LCP equal to the interval's depth, so the repeat is
right-maximal. If their left symbols also differ, it is maximal. An overlapping maximal pair is a periodic run that
cannot be extended in either direction: its period is the pair's distance, and its length is distance plus depth.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tickloom.llm.arrays import runs


def periodic_runs(symbols: np.ndarray, min_length: int, min_repeats: int) -> np.ndarray:
    """Return sorted (start, length, smallest period) rows for runs that meet both `min_length` and `min_repeats`.

    `symbols` must end with a unique sentinel.
    """
    min_depth = min_length - min_length // min_repeats
    suffixes, lcps = _suffixes_with_close_repeats(symbols, min_depth, min_repeats)
    periods: dict[tuple[int, int], int] = {}
    # Multiples of a run's period also form pairs, but in shallower intervals that close later, so keep the first.
    for start, distance, depth in _maximal_pairs(
        suffixes, symbols[suffixes - 1], lcps, min_depth, min_repeats
    ):
        if depth + distance >= min_length:
            periods.setdefault((start, depth + distance), distance)
    result = np.array(
        [(*span, period) for span, period in periods.items()], np.int64
    ).reshape(-1, 3)
    return result[np.lexsort((result[:, 2], result[:, 0]))]


class _LeftSymbolLists:
    """The suffixes of an LCP interval, grouped by left symbol.

    The lists are bucketed by position into cells about as wide as the maximum pair distance. Suffixes with different
    left symbols cannot overlap much, so each cell holds only a few lists regardless of how many the interval has.
    """

    __slots__ = ("cells", "members", "shift")

    def __init__(self, start: int, left_symbol: int) -> None:
        self.members = [(start, left_symbol)]
        self.shift = -1

    def absorb(self, sibling: _LeftSymbolLists, max_gap: int) -> list[tuple[int, int]]:
        """Merge in a sibling and return the new (start, distance) pairs within `max_gap` whose left symbols differ."""
        shift, pairs = max_gap.bit_length(), []
        if shift != self.shift:
            self.shift, self.cells = shift, {}
            self._file(self.members)
        for start, left_symbol in sibling.members:
            for cell in range(start - max_gap >> shift, (start + max_gap >> shift) + 1):
                for other_symbol, others in (
                    self.cells[cell].items() if cell in self.cells else ()
                ):
                    if other_symbol != left_symbol:
                        pairs += [
                            (min(start, pos), abs(start - pos))
                            for pos in others
                            if abs(start - pos) <= max_gap
                        ]
        self.members += sibling.members
        self._file(sibling.members)
        return pairs

    def _file(self, members: list[tuple[int, int]]) -> None:
        for start, left_symbol in members:
            self.cells.setdefault(start >> self.shift, {}).setdefault(
                left_symbol, []
            ).append(start)


def _maximal_pairs(
    suffixes: np.ndarray,
    left_symbols: np.ndarray,
    lcps: np.ndarray,
    min_depth: int,
    min_repeats: int,
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, distance, depth) for pairs spanning at least `min_repeats` periods, merging small-to-large."""
    open_intervals: list[tuple[int, _LeftSymbolLists]] = []
    for start, left_symbol, next_lcp in zip(
        suffixes.tolist(), left_symbols.tolist(), [*lcps.tolist(), 0]
    ):
        current = _LeftSymbolLists(start, left_symbol)
        while open_intervals and open_intervals[-1][0] >= next_lcp:
            depth, sibling = open_intervals.pop()
            if len(sibling.members) > len(current.members):
                current, sibling = sibling, current
            for pair_start, distance in current.absorb(
                sibling, depth // (min_repeats - 1)
            ):
                yield pair_start, distance, depth
        if next_lcp >= min_depth:
            open_intervals.append((next_lcp, current))


def _suffixes_with_close_repeats(
    symbols: np.ndarray, min_depth: int, min_repeats: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and its LCP array, restricted to suffixes with a repeat close enough to form a pair."""
    is_candidate = np.zeros(len(symbols), bool)
    rank_levels = []
    for width, ranks, tied in _prefix_doubling_ranks(symbols):
        rank_levels.append((width, ranks))
        if 2 * width > min_depth:
            groups, starts = np.divmod(
                np.sort(ranks[tied].astype(np.int64) << 32 | tied), 2**32
            )
            is_near = (np.diff(groups) == 0) & (
                np.diff(starts) * (min_repeats - 1) < 2 * width
            )
            is_candidate[starts[:-1][is_near]] = is_candidate[starts[1:][is_near]] = (
                True
            )
    suffixes = np.flatnonzero(is_candidate)
    suffixes = suffixes[np.argsort(rank_levels[-1][1][suffixes])]
    lcps = np.zeros(len(suffixes[1:]), np.int64)
    for width, ranks in reversed(rank_levels):
        lcps += width * (ranks[suffixes[:-1] + lcps] == ranks[suffixes[1:] + lcps])
    return suffixes, lcps


def _prefix_doubling_ranks(
    symbols: np.ndarray,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (width, suffix ranks by that prefix width, suffixes still tied) for widths 1, 2, 4 and so on."""
    ranks = np.zeros(len(symbols), np.int32)
    keys = symbols
    width = 1
    tied = sorted_positions = np.arange(len(symbols))
    while len(tied):
        order = np.argsort(keys)
        starts, sizes = runs(keys[order])
        tied = tied[order]
        ranks = ranks.copy()
        still_tied = np.repeat(sizes > 1, sizes)
        ranks[tied] = np.repeat(sorted_positions[starts], sizes)
        tied = tied[still_tied]
        sorted_positions = sorted_positions[still_tied]
        yield width, ranks, tied
        keys = ranks[tied].astype(np.int64) << 32 | ranks[tied + width]
        width = 2 * width
