"""Suffix sorting and the removal of repeated passages against direct search."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from basketry.llm.repeats import RepeatSearch, remove_repeats, removal_digests, repeated_spans
from basketry.llm.suffixes import suffix_order


@pytest.mark.parametrize("letters", [1, 2, 5, 200])
def test_suffixes_are_in_order(letters):
    rng = np.random.default_rng(letters)
    for n in [1, 2, 3, 4, 5, 6, 7, 10, 50, 301]:
        symbols = rng.integers(1, letters + 1, n)
        text = symbols.tolist()
        assert suffix_order(symbols).tolist() == sorted(range(n), key=lambda i: text[i:])


def _expected(rows: list[tuple], length: int) -> dict[int, tuple]:
    seen, out = set(), {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        covered = np.zeros(len(data), dtype=bool)
        for i in range(len(data) - length + 1):
            string = data[i : i + length]
            if string in seen:
                covered[i : i + length] = True
            seen.add(string)
        runs = int((covered & ~np.concatenate(([False], covered[:-1]))).sum()) if len(data) else 0
        kept = bytes(b for b, c in zip(data, covered) if not c)
        out[doc_id] = (len(data), int(covered.sum()), runs, hashlib.sha256(kept).hexdigest())
    return out


def _rows() -> list[tuple]:
    rng = random.Random(11)
    words = ["the", "é", "ring", "of", "ß", "stone", "a", "über", "x1", "\n"]
    make = lambda n: " ".join(rng.choices(words, k=n))
    passages = [make(40) for _ in range(4)]
    texts = [make(rng.randrange(1, 60)) + rng.choice(passages)[rng.randrange(60) :] + make(rng.randrange(1, 60)) for _ in range(60)]
    texts += texts[:10] + ["z" * 400, "z" * 150, "ab" * 200, None, "", "short", passages[0], passages[0][:99]]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_removed_bytes_equal_direct_search(spark, tmp_path):
    rows = _rows()
    spark.createDataFrame([(i, t, "r") for i, t in rows], "doc_id long, text string, row string").repartition(4).write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    for plan in (RepeatSearch(), RepeatSearch(length=30, anchor=12, group_bytes=2000)):
        got = {r.doc_id: tuple(r)[1:] for r in removal_digests(docs, plan).collect()}
        assert got == _expected(rows, plan.length)


def test_documents_without_repeats(spark, tmp_path):
    text = " ".join(f"word{i}" for i in range(60))
    rows = [(1, text, 0), (1, text, 0), (2, "before " + text + " after", 0), (None, text, None), (3, None, None), (None, "", 1)]
    spark.createDataFrame(rows, "doc_id long, text string, n_chars long").coalesce(1).write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    left = remove_repeats(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in left.collect()) == [(0, ""), (1, text), (2, "before  after"), (3, "")]
    assert removal_digests(docs.limit(0)).count() == 0


def test_padding_costs_few_records(spark, tmp_path):
    rows = [(k, k, f"page {k} " + "-" * 20_000) for k in range(3)]
    spark.createDataFrame(rows, "row long, doc_id long, text string").coalesce(1).write.parquet(str(tmp_path / "d"))
    spans, _ = repeated_spans(spark.read.parquet(str(tmp_path / "d")))
    assert sum(len(r.records) for r in spans.collect()) < 1000


def test_long_texts_are_searched_whole(spark):
    """Copies within and across texts of several windows go, also where a window ends."""
    rng = random.Random(11)
    long = "".join(rng.choices("abcdefgh ", k=2_500_000))
    passage = long[(1 << 20) - 150 : (1 << 20) + 150]
    long = long[:2_200_000] + "0" + passage + "1" + long[2_200_000:]
    rows = [(1, long), (2, "2" + long[(2 << 20) - 99 : (2 << 20) + 1] + "3"), (3, "4" + long[1000:1099] + "5")]
    found = removal_digests(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.n_removed, r.n_spans) for r in found) == [(1, 300, 1), (2, 100, 1), (3, 0, 0)]
