"""The shingle join against a comparison of all pairs."""

from __future__ import annotations

import random
import re

from basketry.llm.shingle_join import ShingleJoin, keep_one_of_each, link_documents


def _shingles(text: str | None, width: int = 5) -> set:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + width]) for i in range(len(words) - width + 1)}


def _expected(rows: list[tuple]) -> dict[int, tuple[int, int]]:
    sets = [_shingles(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(x: int) -> int:
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)), key=lambda k: rows[k][0])
                root[b] = a
    return {rows[i][0]: (len(sets[i]), rows[find(i)][0]) for i in range(len(rows))}


def _copies(rng: random.Random, text: str, edits: int) -> str:
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def test_components_equal_all_pairs(spark):
    rng = random.Random(3)
    words = [f"t{i}" for i in range(400)]
    texts = [" ".join(rng.choices(words, k=rng.choice([3, 4, 5, 6, 40, 200]))) for _ in range(60)]
    texts += [_copies(rng, texts[k % 12], e) for k in range(150) for e in (0, rng.randrange(1, 9))]
    hot = " ".join(rng.choices(words, k=120))
    texts += [_copies(rng, hot, rng.randrange(0, 6)) for _ in range(80)]
    texts += [None, "", " \n ", "One two THREE", "one two three", "one  two\tthree four", "x" * 100_000]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    docs = spark.createDataFrame([(i, t, "root") for i, t in rows], "doc_id long, text string, root string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs, ShingleJoin(pack_shingles=2000, range_bytes=20_000)).collect()}
    assert got == _expected(rows)


def _pages(pages: int, own: int) -> list[tuple]:
    """Pages with a template of 300 words in common, each with words of its own that another page has too."""
    template = " ".join(f"t{i}" for i in range(300))
    return [(i, template + " " + " ".join(f"p{i // 2}x{k}" for k in range(own)) + f" e{i}") for i in range(pages)]


def test_pages_of_one_template_link_by_their_own_words(spark):
    for own in (40, 70, 130):
        rows = _pages(60, own)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(docs).collect()} == _expected(rows)


def test_rows_without_id_link_and_name_no_component(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text + " a"), (None, text + " b"), (None, "x " + text), (9, "one two three four five six"), (None, "one two three four five six")]
    found = link_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.n_shingles, r.component_id or 0) for r in found) == [(2, 9), (2, 9), (57, 0), (57, 0), (57, 0)]
    assert len({r.first_row for r in found}) == 2


def test_empty_table_and_repeated_rows(spark):
    docs = spark.createDataFrame([(5, "a b c d e f"), (5, "a b c d e f"), (None, "a b c d e f"), (None, None)], "doc_id long, text string")
    found = sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in link_documents(docs).collect())
    assert found == [(0, 0, 0), (0, 2, 5), (5, 2, 5), (5, 2, 5)]
    assert link_documents(docs.limit(0)).count() == 0


def test_one_document_of_each_component_stays(spark, tmp_path):
    text = "one two three four five six seven eight"
    rows = [(4, text, 1), (2, text, 2), (2, text, 2), (3, text + " nine", 3), (7, "other words", 4), (None, None, 5), (8, "", 6)]
    spark.createDataFrame(rows, "doc_id long, text string, row long").coalesce(1).write.parquet(str(tmp_path / "d"))
    kept = keep_one_of_each(spark.read.parquet(str(tmp_path / "d")))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(r["row"] for r in kept.collect()) == [2, 4, 5, 6]
