"""Binary fuse filters: fixed sets of 64-bit keys in about nine bits for each key.

A key owns one cell in each of three neighbouring segments, and the three cells
xor to its fingerprint. Keys of the set always pass, others with a chance of 1
in 256. A filter cannot take up further keys: it belongs to a set that is final.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np


class Filter(NamedTuple):
    seed: int
    bits: int  # a segment has 2 ** bits cells
    cells: np.ndarray


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """Spread every bit of the keys over all 64 (the finishing steps of SplitMix64)."""
    h = keys + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    h = (h ^ h >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ h >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return h ^ h >> np.uint64(31)


def _places(keys: np.ndarray, seed: int, bits: int, n_cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The three cells of every key, one row for each key, and the fingerprints."""
    start, offset = _mix(keys, 2 * seed), _mix(keys, 2 * seed + 1)
    segment = (start >> np.uint64(32)) * np.uint64((n_cells >> bits) - 2) >> np.uint64(32)
    cells = [(segment + np.uint64(i) << np.uint64(bits)) + (offset >> np.uint64(20 * i) & np.uint64((1 << bits) - 1))
             for i in range(3)]
    return np.stack(cells, axis=1).astype(np.int64), (start & np.uint64(255)).astype(np.uint8)


def _peel(places: np.ndarray, n_cells: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, cells) in which each key has its cell to itself among the keys still left.

    None when some keys share all their cells with each other.
    """
    load = np.bincount(places.ravel(), minlength=n_cells)
    total = np.zeros(n_cells, np.int64)
    np.add.at(total, places, np.arange(len(places))[:, None])
    rounds, left, cells = [], len(places), np.flatnonzero(load == 1)
    while len(cells):
        keys, first = np.unique(total[cells], return_index=True)
        rounds.append((keys, cells[first]))
        left -= len(keys)
        touched = places[keys]
        np.subtract.at(load, touched, 1)
        np.subtract.at(total, touched, keys[:, None])
        touched = np.unique(touched)
        cells = touched[load[touched] == 1]
    return None if left else rounds


def build(keys: np.ndarray) -> Filter:
    """A filter of distinct keys; their number is bounded only by memory (about 60 bytes each)."""
    size = math.log(max(len(keys), 2))
    bits = min(18, int(size / math.log(3.33) + 2.25))
    wanted = len(keys) * max(1.125, 0.875 + 0.25 * math.log(1e6) / size)
    n_cells = max(3, math.ceil(wanted / 2 ** bits)) << bits
    for seed in count():
        places, prints = _places(keys, seed, bits, n_cells)
        rounds = _peel(places, n_cells)
        if rounds is not None:
            break
    cells = np.zeros(n_cells, np.uint8)
    for owners, own in reversed(rounds):
        cells[own] = prints[owners] ^ np.bitwise_xor.reduce(cells[places[owners]], axis=1)
    return Filter(seed, bits, cells)


def passes(found: Filter, keys: np.ndarray) -> np.ndarray:
    """Whether each key may be in the filter's set."""
    places, prints = _places(keys, found.seed, found.bits, len(found.cells))
    return np.bitwise_xor.reduce(found.cells[places], axis=1) == prints
