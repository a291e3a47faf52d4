"""A K2-treap over a grid of terms (rows) and documents (columns).

The grid is quartered again and again, and each quarter that holds anything is a
cell with the largest impact in it. A search goes down from the whole grid with
one cell for each of its terms, over the same range of documents. The sum of the
cells' maxima bounds every score in the range, so ranges are opened in the order
of their bounds, and those below the k-th best score never are.
"""

from __future__ import annotations

import numpy as np

HELD_CELLS = 1 << 22  # beyond this many waiting cells a search finishes ranges first
RANGES = 128  # ranges opened at a time


def _interleave(values: np.ndarray) -> np.ndarray:
    """Spread the 31 low bits of each value over the even bits."""
    v = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F),
                        (2, 0x3333333333333333), (1, 0x5555555555555555)):
        v = (v | v << np.uint64(shift)) & np.uint64(mask)
    return v


class Treap:
    """Cells of every level, the whole grid first; the last cell of each level is an empty one."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray):
        """Points of the grid, each (row, column) at most once, with impacts above 0."""
        self.depth = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        keys = _interleave(rows) << np.uint64(1) | _interleave(columns)
        order = np.argsort(keys)
        keys, top = keys[order], impacts[order].astype(np.int64)
        self.maxima, self.children = [np.r_[top, 0]], []
        for _ in range(self.depth):
            parents = keys >> np.uint64(2)
            starts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1]][:len(keys)])
            parent = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(keys)]))
            children = np.full((len(starts) + 1, 4), -1, np.int32)
            children[parent, (keys & np.uint64(3)).astype(np.int64)] = np.arange(len(keys))
            keys, top = parents[starts], np.maximum.reduceat(top, starts) if len(starts) else top
            self.maxima.insert(0, np.r_[top, 0])
            self.children.insert(0, children)

    def search(self, rows: np.ndarray, times: np.ndarray, k: int, floor: int,
               order: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The k columns with the highest sums of ``times`` x impact over ``rows``, and these sums.

        Only sums of at least ``floor`` count. Of equal sums, columns with the
        smaller ``order`` come first.
        """
        columns, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        start = np.zeros((1, len(rows)), np.int32)
        waiting = [(int(self.maxima[0][0] * times.sum()), 0, np.zeros(1, np.int64), start)]
        while waiting:
            held = sum(cells.size for *_, cells in waiting)
            at = max(range(len(waiting)), key=lambda i: waiting[i][0]) if held < HELD_CELLS else -1
            bound, level, ranges, cells = waiting.pop(at)
            if bound < floor:
                continue
            half = 2 * (rows >> self.depth - 1 - level & 1)
            cells = np.concatenate([self.children[level][cells, half], self.children[level][cells, half + 1]])
            ranges = np.concatenate([2 * ranges, 2 * ranges + 1])
            level += 1
            bounds = (self.maxima[level][cells] * times).sum(axis=1)
            if level == self.depth:
                good = bounds >= floor
                columns, scores = np.r_[columns, ranges[good]], np.r_[scores, bounds[good]]
                if len(scores) >= k:
                    best = np.lexsort([order[columns], -scores])[:k]
                    columns, scores = columns[best], scores[best]
                    floor = max(floor, int(scores[-1]))
                continue
            best = np.argsort(-bounds)[:np.count_nonzero(bounds >= floor)]
            step = max(1, min(RANGES, HELD_CELLS // max(len(rows), 1)))
            for first in reversed(range(0, len(best), step)):
                part = best[first:first + step]
                waiting.append((int(bounds[part[0]]), level, ranges[part], cells[part]))
        return columns, scores
