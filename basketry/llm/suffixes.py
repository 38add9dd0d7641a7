"""Suffix sorting by difference cover, in numpy.

Positions whose remainder by three is 1 or 2 form the sample. Their triples of symbols are
sorted and named; if names repeat, the sequence of names is sorted in the same way. The
remaining positions then sort by their first symbol and the rank of the sample after it,
and both lists merge, since any two positions have a sampled one at the same distance.
"""

from __future__ import annotations

import numpy as np


def _paired(first: np.ndarray, second: np.ndarray, size: int) -> tuple[np.ndarray, int]:
    """One number for each pair, in the order of the pairs, and a bound on it; ``second`` is below ``size``."""
    most = int(first.max(initial=0)) + 1
    if most >= (1 << 62) // size:
        values, first = np.unique(first, return_inverse=True)
        most = values.size
    return first.astype(np.int64) * size + second, most * size


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes of ``symbols`` (whole numbers above 0) in sorted order."""
    n = symbols.size
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: symbols[i:].tolist()), dtype=np.int64)
    size = int(symbols.max()) + 1
    text = np.concatenate([symbols.astype(np.int64), np.zeros(4, dtype=np.int64)])
    # One position past the end closes the first half of the sample where it would end on text.
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sample = np.concatenate([ones, twos])
    key, _ = _paired(text[sample] * size + text[sample + 1], text[sample + 2], size)
    values, names = np.unique(key, return_inverse=True)
    if values.size < sample.size:
        deeper = suffix_order(names + 1)
        names = np.empty(sample.size, dtype=np.int64)
        names[deeper] = np.arange(sample.size)
    rank = np.zeros(n + 4, dtype=np.int64)
    rank[sample] = names + 1
    ranks = sample.size + 2
    # The sample in order, by remainder; then the rest.
    order = np.empty(sample.size, dtype=np.int64)
    order[names] = sample
    order = order[order < n]
    rest = np.arange(0, n, 3)
    rest_key = text[rest] * ranks + rank[rest + 1]
    by_key = np.argsort(rest_key, kind="stable")
    rest, rest_key = rest[by_key], rest_key[by_key]
    is_one = order % 3 == 1
    one, two = order[is_one], order[~is_one]
    before = np.searchsorted(text[one] * ranks + rank[one + 1], rest_key)
    both = np.concatenate([two, rest])
    wide, _ = _paired(text[both] * size + text[both + 1], rank[both + 2], ranks)
    before += np.searchsorted(wide[: two.size], wide[two.size :])
    out = np.empty(n, dtype=np.int64)
    place = before + np.arange(rest.size)
    out[place] = rest
    free = np.ones(n, dtype=bool)
    free[place] = False
    out[free] = order
    return out


def same_prefix(data: np.ndarray, one: np.ndarray, other: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes (8 or more) from each position of ``one`` equal those of ``other``."""
    words = np.ndarray(max(0, data.size - 7), dtype="<u8", buffer=np.ascontiguousarray(data), strides=(1,))
    same = np.ones(one.size, dtype=bool)
    for at in [*range(0, length - 7, 8), length - 8]:
        same &= words[one + at] == words[other + at]
    return same
