"""Classifiers on held-out documents, forward-backward against enumeration, and fingerprints against sets."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from basketry.llm import quality, textarrays, toxicity
from basketry.llm.fingerprints import PART_CELLS, Tables, compare_versions, likeness, paragraph_digests
from basketry.llm.textarrays import text_bytes


def test_tag_odds_equal_enumeration():
    rng = np.random.default_rng(2)
    scores, moves, bounds = rng.normal(size=9), rng.normal(size=(2, 2)), np.array([0, 4, 4, 5, 9])
    odds, _, _ = toxicity.tag_odds(scores, bounds, moves)
    for a, b in zip(bounds[:-1], bounds[1:]):
        for k in range(a, b):
            total = [0.0, 0.0]
            for tags in itertools.product((0, 1), repeat=b - a):
                weight = sum(s * t for s, t in zip(scores[a:b], tags)) + sum(moves[x, y] for x, y in zip(tags, tags[1:]))
                total[tags[k - a]] += np.exp(weight)
            assert abs(odds[k] - np.log(total[1] / total[0])) < 1e-9


def _documents(spark) -> tuple:
    """Made-up documents for the test: some hold insults, some consist of symbols."""
    rng = random.Random(9)
    words = [a + b for a in ("ta", "re", "mo", "shi") for b in ("lan", "ver", "ko", "den", "ru")]
    docs, labels = [(None, None, None, None, 0), (-1, "", "s", "en", None)], []
    for i in range(600):
        text, toxic, good = rng.choices(words, k=rng.randrange(8, 60)), i % 5 == 0, i % 4 != 1
        if toxic:
            text[rng.randrange(len(text))] = rng.choice(["blockhead", "nitwit"])
        docs.append((i, " ".join(text) if good else " ".join(w + "%%$" for w in text), f"s{i % 3}", "en", len(text)))
        labels.append((i, int(good), int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string, source string, lang string, n_chars long"), spark.createDataFrame(
        labels, "doc_id long, quality int, toxic int"
    )


def test_held_out_accuracy_and_odd_rows(spark):
    docs, labels = _documents(spark)
    scored = toxicity.score_toxicity(docs, toxicity.train(docs, labels)).withColumn("held_out", toxicity.is_held_out())
    seen = scored.where("held_out").join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in seen]) > 0.95
    texts = {r.doc_id: r.text for r in docs.collect()}
    spans = {texts[r.doc_id][s.start : s.end].rstrip("%$") for r in seen for s in r.spans}
    assert {"blockhead", "nitwit"} <= spans
    assert scored.where("doc_id is null or doc_id < 0").count() == 2
    model = quality.train(docs, labels)
    judged = quality.score_quality(docs, model).where(toxicity.is_held_out()).join(labels, "doc_id").collect()
    assert np.mean([r.keep == bool(r.quality) for r in judged]) > 0.95
    kept = quality.keep_good(docs, model)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    for none in (toxicity.score_toxicity(docs.limit(0), toxicity.train(docs, labels.limit(0))), quality.score_quality(docs, quality.train(docs, labels.limit(0)))):
        assert none.count() >= 0


def test_likeness_equals_set_difference():
    rng = random.Random(4)
    texts = [" ".join(rng.choices("abcdefghij", k=rng.randrange(0, 300))) for _ in range(60)]
    others = [t[: len(t) * k // 60] + " new words here" for k, t in enumerate(texts)]
    sides = [paragraph_digests(*text_bytes(pa.array(t, pa.large_string()))) for t in (texts, others)]
    near = likeness(*sides, tuple(Tables(*s, PART_CELLS) for s in sides))
    for k, value in enumerate(near):
        one, two = (set(d[b[k] : b[k + 1]].tolist()) for d, b in sides)
        assert abs(value - (1 - len(one ^ two) / max(1, len(one) + len(two)))) < 1e-12


def test_versions_with_nulls(spark):
    rows = [(1, "same text", "same text", None), (None, None, "", "x"), (1, "same text", "other", "same text")]
    versions = spark.createDataFrame(rows, "doc_id long, text string, edited string, next string")
    got = compare_versions(versions).collect()
    assert got[0].fingerprint == got[0].edited_fingerprint == got[2].fingerprint
    assert [(r.near_edited, r.near_next) for r in got] == [(1.0, 0.0), (1.0, 0.0), (0.0, 1.0)]
    assert compare_versions(versions.limit(0)).count() == 0


def test_toxicity_is_learned_from_long_texts_too(spark):
    docs, labels = _documents(spark)
    long = docs.withColumn("text", F.concat("text", F.lit(" taru" * 2500)))
    scored = toxicity.score_toxicity(long, toxicity.train(long, labels)).where(toxicity.is_held_out()).join(labels, "doc_id").collect()
    assert np.mean([r.predicted == r.toxic for r in scored]) > 0.95


def test_span_hashes_do_not_depend_on_windows(monkeypatch):
    rng = np.random.default_rng(5)
    data, starts = rng.integers(0, 3, 5000).astype(np.uint8), rng.integers(0, 4000, 700)
    ends = starts + rng.integers(0, 900, 700)
    whole = textarrays.span_hashes(data, starts, ends)
    monkeypatch.setattr(textarrays, "WINDOW_BYTES", 64)
    for order in (np.arange(700), np.argsort(starts)):
        assert (textarrays.span_hashes(data, starts[order], ends[order]) == whole[order]).all()
