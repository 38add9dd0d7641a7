"""Collocations against counts of small texts that the test makes up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from basketry.llm.phrases import PhraseRule, collocations


def by_hand(rows: list[tuple], rule: PhraseRule) -> list[tuple]:
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, rule.longest + 1):
                f[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in f.items():
        phrases = {p: a for p, a in count.items() if len(p) > 1 and a >= rule.least}
        scored = []
        for p, a in phrases.items():
            longer = (b for q, b in phrases.items() if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))))
            if all(100 * b < rule.covered * a for b in longer):
                cuts = [(10**6 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored)[: rule.top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def made_up_rows(seed: int) -> list[tuple]:
    rng = random.Random(seed)
    words = [f"{c}{d}" for c in ["a", "B", "é", "Zz"] for d in range(12)]
    sets = ["new york city", "as well as", "So-called", "New  York", "a0 b1"]
    rows = []
    for doc in range(400):
        parts = [rng.choice(sets) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 30))]
        text = "".join(p + rng.choice([" ", " ", " ", "\t", ", ", ".", "\n"]) for p in parts)
        rows.append((doc, text, rng.choice(["en", "en", "fr", None])))
    return rows + [(400, None, "en"), (401, "", "de"), (None, "new york city " * 30, "en"), (None, "new york city " * 30, "en")]


@pytest.mark.parametrize("rule", [
    PhraseRule(bitmap_bits=16), PhraseRule(least=4, top=7, bitmap_bits=8), PhraseRule(longest=4, sample_of=1000, pack_words=50),
    PhraseRule(longest=2, covered=10, sample_of=1),
])
def test_collocations_equal_counts_by_hand(spark, rule):
    rows = made_up_rows(rule.longest)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").selectExpr("*", "'x' AS words", "1 AS n")
    assert sorted(tuple(r) for r in collocations(docs, rule).collect()) == by_hand(rows, rule)


def test_large_counts_and_empty_table(spark):
    rows = [(1, "ab cd " * 100_000, "en"), (2, "x " * 9, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(tuple(r) for r in collocations(docs).collect()) == by_hand(rows, PhraseRule())
    assert collocations(docs.limit(0)).count() == 0
