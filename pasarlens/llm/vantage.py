"""Vantage-point trees over 64-bit fingerprints under Hamming distance.

A tree node splits fingerprints by their distance from a vantage point: those
within its radius lie inside, the others outside. By the triangle inequality, a
fingerprint inside can only be within ``reach`` bits of one outside when its own
distance exceeds ``radius - reach``. Only those are sent to both sides, so every
close pair meets in at least one leaf, and all other branches are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BITS = 64


def distances(points: np.ndarray, point) -> np.ndarray:
    return np.bitwise_count(points ^ np.uint64(point))


def choose_split(points: np.ndarray, reach: int, tries: int = 8) -> tuple[int, int] | None:
    """(vantage point, radius) with the fewest fingerprints on both sides.

    None when no cut leaves each side at most four fifths of the fingerprints.
    """
    n, best, found = len(points), None, None
    for point in points[np.linspace(0, n - 1, min(tries, n)).astype(int)]:
        within = np.bincount(distances(points, point), minlength=BITS + 1).cumsum()
        both = within.copy()
        both[reach:] -= within[:BITS + 1 - reach]
        fair = np.maximum(within, n - within + both) <= 0.8 * n
        if fair.any():
            radius = int(np.where(fair, both, n + 1).argmin())
            if best is None or both[radius] < best:
                best, found = both[radius], (int(point), radius)
    return found


def sides(points: np.ndarray, point: int, radius: int, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Masks of the fingerprints that belong inside and outside; some are in both."""
    d = distances(points, point).astype(np.int16)
    return d <= radius, d > radius - reach


def build(points: np.ndarray, leaf_size: int, reach: int) -> list[tuple]:
    """A tree as a list of nodes (point, radius, inner, outer); a child below 0 is leaf -1 - child."""
    nodes: list[tuple] = []
    leaves = 0

    def grow(part: np.ndarray) -> int:
        nonlocal leaves
        split = choose_split(part, reach) if len(part) > leaf_size else None
        if split is None:
            leaves += 1
            return -leaves
        at = len(nodes)
        nodes.append(())
        inner, outer = sides(part, *split, reach)
        nodes[at] = (*split, grow(part[inner]), grow(part[outer]))
        return at

    grow(points)
    return nodes


def route(nodes: list[tuple], points: np.ndarray, reach: int) -> Iterator[tuple[int, np.ndarray]]:
    """(leaf, fingerprints) for all leaves that a close pair of these could meet in."""
    waiting = [(0 if nodes else -1, points)]
    while waiting:
        at, part = waiting.pop()
        if not len(part):
            continue
        if at < 0:
            yield -1 - at, part
            continue
        point, radius, inside, outside = nodes[at]
        inner, outer = sides(part, point, radius, reach)
        waiting += [(inside, part[inner]), (outside, part[outer])]


def roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest reachable index of each of ``n`` items linked by pairs (a, b)."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        while not np.array_equal(new, new[new]):
            new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    return label


def _near(points: np.ndarray, reach: int, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for start in range(0, len(points), block):
        rows = points[start:start + block]
        for other in range(start, len(points), block):
            close = np.bitwise_count(rows[:, None] ^ points[None, other:other + block]) <= reach
            i, j = np.nonzero(close)
            yield i + start, j + other


def spanning_links(points: np.ndarray, reach: int, leaf_size: int = 256,
                   block: int = 1024) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect exactly what pairs within ``reach`` bits connect.

    Each leaf of the tree yields at most one link for each of its fingerprints,
    however many close pairs it holds.
    """
    low, high = [], []
    waiting = [np.unique(points)]
    while waiting:
        part = waiting.pop()
        split = choose_split(part, reach) if len(part) > leaf_size else None
        if split:
            inner, outer = sides(part, *split, reach)
            waiting += [part[inner], part[outer]]
            continue
        label = np.arange(len(part))
        for i, j in _near(part, reach, block):
            apart = label[i] != label[j]
            label = roots(len(part), np.r_[np.arange(len(part)), i[apart]], np.r_[label, j[apart]])
        linked = label != np.arange(len(part))
        low.append(part[label[linked]])
        high.append(part[linked])
    empty = np.empty(0, np.uint64)
    return np.concatenate([empty, *low]), np.concatenate([empty, *high])
