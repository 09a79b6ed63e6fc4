"""Static binary fuse filters: small tables that tell for a 64-bit key whether it may be in a fixed set."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

from tickwright.llm.words import mixed

#: Seeds tried; one fails with a small chance only.
SEEDS = 100


class FuseFilter(NamedTuple):
    """A key is in the set, or in about 1 of 256 cases isn't, if its three cells and its own byte cancel out."""

    seed: int
    segment: int
    starts: int
    cells: bytes

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cells = np.frombuffer(self.cells, np.uint8)
        own, places = _places(keys, self.seed, self.segment, self.starts)
        return (cells[places[0]] ^ cells[places[1]] ^ cells[places[2]]) == own


def _places(keys: np.ndarray, seed: int, segment: int, starts: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """A key's byte, and its cells in three neighbouring segments."""
    h = mixed(keys + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64)))
    first = ((h >> np.uint64(32)) * np.uint64(starts)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return (mixed(h) & np.uint64(255)).astype(np.uint8), [x.astype(np.int64) for x in (first, second, third)]


def build(keys: np.ndarray) -> FuseFilter:
    """The filter of a set of keys, with about 9 bits a key if they are many.

    Keys that are alone in a cell are taken off, round by round, until none is
    left; in the opposite order each gets the cell where it was alone.
    """
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, int(math.log(n) / math.log(3.33) + 2.25)))
    room = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    starts = max(1, math.ceil(room / segment) - 2) * segment
    for seed in range(SEEDS):
        own, places = _places(keys, seed, segment, starts)
        cells = np.zeros(starts + 2 * segment, np.uint8)
        table = np.stack(places)
        left, rounds = np.arange(len(keys)), []
        counts = np.bincount(table.ravel(), minlength=len(cells))
        while len(left):
            alone = counts[table[:, left]] == 1
            free = alone.any(axis=0)
            if not free.any():
                break
            taken = left[free]
            rounds.append((taken, table[alone.argmax(axis=0)[free], taken]))
            np.subtract.at(counts, table[:, taken].ravel(), 1)
            left = left[~free]
        if len(left):
            continue
        for taken, cell in reversed(rounds):
            cells[cell] = own[taken] ^ cells[table[0, taken]] ^ cells[table[1, taken]] ^ cells[table[2, taken]]
        return FuseFilter(seed, segment, starts, cells.tobytes())
    raise ValueError(f"no filter for {len(keys)} keys after {SEEDS} seeds")
