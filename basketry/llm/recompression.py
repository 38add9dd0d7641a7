"""Longest common extensions in a sequence, by a grammar that recompression builds.

Each level of the grammar first replaces every block of one repeated symbol by a symbol of
its own, then every pair whose first symbol falls on the left side of a random split of the
alphabet and whose second falls on the right. Equal stretches are therefore compressed
alike except near their ends, and a few symbols on each level are enough to compare them.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from basketry.llm.textarrays import mix64

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class _Level:
    """How the symbols of one level (``names``) group into those of the next.

    ``parent`` gives the next level's symbol of each symbol, ``first`` the first symbol of
    each of the next level's ones. ``blocks`` says whether the level joins blocks or pairs.
    """

    names: np.ndarray
    parent: np.ndarray
    first: np.ndarray
    blocks: bool


def _grouped(names: np.ndarray, starts: np.ndarray, above: np.ndarray, blocks: bool) -> tuple[_Level, np.ndarray]:
    first = np.flatnonzero(starts)
    parent = (np.cumsum(starts) - 1).astype(np.int32)
    return _Level(names, parent, np.append(first, names.size).astype(np.int32), blocks), above[first]


class Grammar:
    """A run-length grammar of a sequence of 64-bit symbols whose last symbol stands nowhere else.

    Symbols of the grammar are named by 64-bit hashes of what they stand for.
    """

    def __init__(self, symbols: np.ndarray):
        self.levels: list[_Level] = []
        names, salt = symbols, np.full(1, _STEP)
        while names.size > 1:
            salt = mix64(salt)
            starts = np.concatenate(([True], names[1:] != names[:-1]))
            if not starts.all():
                first = np.flatnonzero(starts)
                sizes = np.diff(np.append(first, names.size)).astype(np.uint64)
                above = names.copy()
                above[first] = np.where(sizes > 1, mix64(names[first] + sizes * _STEP), names[first])
                level, names = _grouped(names, starts, above, True)
                self.levels.append(level)
            left = (mix64(names ^ salt) & np.uint64(1)).astype(bool)
            second = np.concatenate(([False], left[:-1] & ~left[1:]))
            if second.any():
                above = names.copy()
                at = np.flatnonzero(second)
                above[at - 1] = mix64(names[at - 1] * _STEP + mix64(names[at] + _STEP))
                level, names = _grouped(names, ~second, above, False)
                self.levels.append(level)

    def common(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        """How many symbols from ``i`` on equal those from ``j`` on, for each pair of different places.

        Both places climb the levels while the symbols there agree and come down again where
        they part. On each level they pass at most one symbol, or one block.
        """
        a, b = i.copy(), j.copy()
        reached = np.full(i.size, len(self.levels))
        live = np.arange(i.size)
        for depth, level in enumerate(self.levels):
            x, y = a[live], b[live]
            px, py = level.parent[x], level.parent[y]
            inside = (level.first[px] != x) | (level.first[py] != y)
            # Where both places start a group, the group is compared on the next level.
            same = level.names[x] == level.names[y]
            rest_x, rest_y = level.first[px + 1] - x, level.first[py + 1] - y
            move = np.where(inside & same, np.minimum(rest_x, rest_y) if level.blocks else 1, 0)
            x, y = x + move, y + move
            parted = ~same | (inside & (rest_x != rest_y)) if level.blocks else ~same
            a[live], b[live] = x, y
            reached[live[parted]] = depth
            live, x, y = live[~parted], x[~parted], y[~parted]
            a[live], b[live] = level.parent[x], level.parent[y]
            if not live.size:
                break
        for depth in range(len(self.levels) - 1, -1, -1):
            level = self.levels[depth]
            live = np.flatnonzero(reached > depth)
            if not live.size:
                continue
            above_x, above_y = a[live], b[live]
            x, y = level.first[above_x], level.first[above_y]
            same = level.names[x] == level.names[y]
            if level.blocks:
                move = np.minimum(level.first[above_x + 1] - x, level.first[above_y + 1] - y)
            else:
                move = 1
            move = np.where(same, move, 0)
            a[live], b[live] = x + move, y + move
        return a - i
