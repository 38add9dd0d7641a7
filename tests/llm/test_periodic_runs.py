"""Periodic runs against a brute-force search of small sequences."""

from __future__ import annotations

import random

import numpy as np

from basketry.llm.periodic_runs import periodic_runs, run_digests
from basketry.llm.recompression import Grammar
from basketry.llm.textarrays import mix64


def runs_by_hand(words: list[str]) -> list[tuple[int, int, int]]:
    n, best = len(words), {}
    for q in range(1, n // 4 + 1):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                best.setdefault((i, j + q), q)
            i = j + 1
    return sorted((s, e - s, q) for (s, e), q in best.items())


def collapsed_by_hand(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for s, length, q in runs for i in range(s + q, s + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_common_extensions_equal_brute_force():
    rng = np.random.default_rng(3)
    for size in range(2, 90):
        s = np.append(np.resize(rng.integers(0, 3, rng.integers(1, size + 1)), size), 9).astype(np.uint64)
        i, j = rng.integers(0, size, 60), rng.integers(0, size + 1, 60)
        i, j = i[i != j], j[i != j]
        want = [next(k for k in range(size + 1) if s[a + k] != s[b + k]) for a, b in zip(i, j)]
        assert Grammar(mix64(s)).common(i, j).tolist() == want


def test_runs_equal_brute_force(spark):
    rng = random.Random(5)
    texts = {}
    for doc in range(300):
        words = []
        while len(words) < rng.randint(0, 80):
            unit = [rng.choice(["a", "b", "é", "D"][: rng.randint(1, 4)]) for _ in range(rng.randint(1, 9))]
            words += (unit * 9)[: rng.randint(1, 9 * len(unit))]
        texts[doc] = words
    gap = [" ", "\n", "\t  ", "\r\n"]
    rows = [(doc, "".join(w + rng.choice(gap) for w in words)) for doc, words in texts.items()]
    got = periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    for row in got:
        want = runs_by_hand(texts[row.doc_id])
        assert [tuple(r) for r in row.runs] == want
        assert row.collapsed == collapsed_by_hand(texts[row.doc_id], want)


def test_long_and_odd_texts(spark):
    long = ["w%d" % (i % 997) for i in range(60_000)]
    rows = [
        (1, None, "x"), (2, "", "x"), (None, " \n ", None), (4, "so " * 50_000, None), (5, " ".join(long), None),
        (5, " ".join(long), None), (6, "one two three", None),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted((tuple(r)[:6] for r in run_digests(docs).collect()), key=str)
    none = (0, None, None, None, None)
    want = [(1, *none), (2, *none), (None, *none), (6, *none), (4, 1, 0, 50_000, 1, 50_000_000)]
    want += [(5, 1, 0, 60_000, 997, 1000 * 60_000 // 997)] * 2
    assert got == sorted(want, key=str)
    assert run_digests(docs.limit(0)).count() == 0
