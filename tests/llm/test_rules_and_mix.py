"""URL rules against direct matching, and the source mix against its targets."""

from __future__ import annotations

import re

from basketry.llm.mixing import MixPlan, mix_sources, mixed_documents
from basketry.llm.url_rules import judge_urls, rule_table

RULES = [("com", "/", "allow"), ("b.com", "/en/", "block"), ("www.b.com", "/en/", "allow"), ("net", "/es", "block"), ("x.org", "", "block")]
URLS = [
    None, "", "no scheme", "http://", "http://B.com/en/1?q=/en/", "https://www.b.com/en/", "https://a.www.b.com/en/x#y", "http://b.com/EN/", "http://b.com",
    "http://ab.com/en/", "http://c.net/escape", "http://c.net/e", "ftp://x.org", "http://y.x.org?a=1", "http://É.x.org/ü", "http://x.org./", "a://b://c.com/",
]


def _expected(url: str | None) -> tuple:
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host = re.sub("[A-Z]", lambda m: m[0].lower(), re.match(r"[^/?#]*", rest)[0])
    path = re.match(r"[^?#]*", rest[len(host) :])[0]
    fits = [r for r in RULES if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    best = max(fits, key=lambda r: len(r[0] + r[1]), default=None)
    return host, path, best[0] + best[1] if best else None, best[2] if best else "allow"


def test_verdicts_equal_direct_matching(spark):
    pages = spark.createDataFrame([(i if i else None, u, "h") for i, u in enumerate(URLS + URLS[4:6])], "page_id long, url string, host string")
    rows = judge_urls(pages, rule_table(spark, RULES)).collect()
    expected = [(i if i else None, *_expected(u)) for i, u in enumerate(URLS + URLS[4:6])]
    assert sorted(map(tuple, rows), key=str) == sorted(expected, key=str)
    assert judge_urls(pages.limit(0), rule_table(spark, RULES)).count() == 0
    assert {r.verdict for r in judge_urls(pages, rule_table(spark, [])).collect()} == {"allow"}


def _targets(sizes: dict, weights: list[int], most: int) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    full: set = set()
    while True:
        left = sum(sizes.values()) - sum(most * sizes[s] for s in full)
        free = sum(w for s, w in weight.items() if s not in full)
        target = {s: most * sizes[s] if s in full else left * weight[s] / free for s in sizes}
        over = {s for s in sizes if s not in full and target[s] > most * sizes[s]}
        if not over:
            return target
        full |= over


def test_mix_meets_its_targets(spark, tmp_path):
    rows = [(i, "w " * (i * 7 % 90), ["b", "a", "tiny", None, "é"][0 if i % 3 else i % 5], 1) for i in range(400)]
    rows += [(1, "w w", "tiny", 1)] * 3 + [(None, None, "blank", None), (None, "w", None, 2)]
    spark.createDataFrame(rows, "doc_id long, text string, source string, row long").repartition(3).write.parquet(str(tmp_path / "d"))
    docs = spark.read.parquet(str(tmp_path / "d"))
    plan = MixPlan(block_words=16)
    got = mix_sources(docs, plan).join(docs.selectExpr("monotonically_increasing_id() as row", "source"), "row").collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r["size"] for r in got)
    sizes: dict = {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r["size"]
    for source, target in _targets(sizes, [5, 2, 1], 3).items():
        own = [r for r in got if r.source == source]
        assert abs(own[0].target - target) < 1e-6 and abs(sum(r.taken for r in own) - target) <= 1
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs, plan).join(docs.selectExpr("monotonically_increasing_id() as row", "source"), "row").collect()))
    assert mixed_documents(docs, plan).columns == docs.columns
    assert mix_sources(docs.limit(0)).count() == 0
