"""Fixed expressions: phrases whose words stand together far more often than by chance.

Frequent phrases are found from a sample of the documents. The phrases that are frequent
there, and all others whose parts are (their negative border), are counted in every
document. Where the border turns out to hold a phrase that is frequent after all, its
extensions have not been counted yet, so another pass over the documents counts those. No
such phrase is left at the end, and every count is exact whatever the sample held.

Most phrases of the border stand only once or twice. The first pass therefore adds up its
counts by hashed names, a few bytes each, and only phrases whose name reaches the least
count are counted with their words.

Tasks know the phrases found so far by a bitmap of hashed names, whose size has an upper
bound. A false hit there only means that one phrase more is counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored
from basketry.llm.textarrays import blocks, mix64, scatter, span_hashes, text_bytes, unpack_records, word_spans

# Line ends and the marks between clauses end a piece of text; spaces and tabs separate its words.
PIECE_END = np.zeros(256, dtype=bool)
PIECE_END[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
GAP = PIECE_END.copy()
GAP[[ord(" "), ord("\t")]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = "lang string, text string, words array<long>, n long"
_SCHEMA = pa.schema([("lang", pa.string()), ("text", pa.string()), ("words", pa.list_(pa.int64())), ("n", pa.int64())])


@dataclass(frozen=True)
class PhraseRule:
    """Phrases of 2 to ``longest`` words that stand at least ``least`` times in a language.

    A phrase inside a longer one goes when the longer one has ``covered`` percent of its
    places or more. ``top`` phrases are returned for each language. One document in
    ``sample_of`` proposes phrases, those that stand ``sample_least`` times in the sample.
    The bitmap has a bit for every 32 bytes of text, 2^``bitmap_bits`` bits at most. Tasks count
    up to about ``pack_words`` words together, and hashed names in shares of ``range_bytes`` of text.
    """

    longest: int = 3
    least: int = 10
    covered: int = 50
    top: int = 2000
    sample_of: int = 8
    sample_least: int = 3
    bitmap_bits: int = 27
    pack_words: int = 1 << 20
    range_bytes: int = 12 << 20


# Bytes of a hashed name and of its count between tasks.
_NAME_BYTES = 6, 4


def _has(bitmap: np.ndarray, names: np.ndarray) -> np.ndarray:
    at = names & np.uint64(bitmap.size * 64 - 1)
    return (bitmap[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)


def _cells(names: np.ndarray, bitmap: np.ndarray) -> pa.RecordBatch:
    """The bits that ``names`` set in a bitmap of that size."""
    names = names & np.uint64(bitmap.size * 64 - 1)
    bits = np.uint64(1) << (names & np.uint64(63))
    return pa.RecordBatch.from_arrays([pa.array((names >> np.uint64(6)).astype(np.int32)), pa.array(bits.view(np.int64))], names=["cell", "bits"])


def _gathered(cells: DataFrame, like: np.ndarray) -> np.ndarray:
    """A bitmap from the cells that tasks filled; its size bounds what the driver gets."""
    table = cells.groupBy("cell").agg(F.bit_or("bits").alias("bits")).toArrow()
    bitmap = np.zeros_like(like)
    bitmap[table.column("cell").to_numpy()] = table.column("bits").to_numpy().view(np.uint64)
    return bitmap


def _distinct(names: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values with one place and the number of each."""
    order = np.argsort(names)
    ranked = names[order]
    first = np.flatnonzero(np.concatenate(([ranked.size > 0], ranked[1:] != ranked[:-1])))
    return ranked[first], order[first], np.diff(np.append(first, ranked.size))


def _lists(values: np.ndarray) -> pa.Array:
    """One list for each row of a table of integers."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(np.arange(rows + 1, dtype=np.int32) * width, pa.array(values.reshape(-1).view(np.int64)))


def _batch(words: np.ndarray, n: np.ndarray, lang: list | None = None, text: list | None = None) -> pa.RecordBatch:
    null = pa.nulls(len(n), pa.string())
    columns = [null if lang is None else pa.array(lang, pa.string()), null if text is None else pa.array(text, pa.binary()).cast(pa.string())]
    return pa.RecordBatch.from_arrays([*columns, _lists(words), pa.array(n, pa.int64())], schema=_SCHEMA)


class _Pack:
    """Words of many texts, counted together. A word's number depends on its language too."""

    def __init__(self, with_texts: bool):
        self.with_texts = with_texts
        self.words: list[np.ndarray] = []
        self.linked: list[np.ndarray] = []
        self.about: dict[int, tuple[str, bytes]] = {}
        self.totals: dict[str, int] = {}
        self.size = 0

    def add(self, data: np.ndarray, offsets: np.ndarray, langs: list[str]) -> None:
        data = LOWER[data]
        starts, ends, bounds = word_spans(data, offsets, GAP)
        if not starts.size:
            return
        sizes = np.diff(bounds)
        salts = {lang: int.from_bytes(hashlib.blake2b(lang.encode(), digest_size=8).digest(), "big") for lang in set(langs)}
        words = mix64(span_hashes(data, starts, ends) ^ np.repeat(np.array([salts[lang] for lang in langs], dtype=np.uint64), sizes))
        piece = np.cumsum(PIECE_END[data], dtype=np.int64)[starts]
        linked = np.append(piece[1:] == piece[:-1], False)
        linked[bounds[1:][bounds[1:] > 0] - 1] = False
        self.words.append(words)
        self.linked.append(linked)
        self.size += words.size
        if self.with_texts:
            owner = np.repeat(np.arange(sizes.size), sizes)
            raw = data.tobytes()
            names, first = np.unique(words, return_index=True)
            for name, k, a, b in zip(names.tolist(), owner[first].tolist(), starts[first].tolist(), ends[first].tolist()):
                if name not in self.about:
                    self.about[name] = langs[k], raw[a:b]
            for lang, size in zip(langs, sizes.tolist()):
                self.totals[lang] = self.totals.get(lang, 0) + size

    def phrases(self, longest: int, known: np.ndarray | None, added: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each width from 2 to ``longest``: the width, and the names and places of the pack's phrases.

        With bitmaps, only of those whose parts are all in ``known`` or ``added``, but not all in ``known``.
        """
        self.joined = words = np.concatenate(self.words)
        linked = np.concatenate(self.linked)
        # Names and places of the phrases with one word less.
        names, at = words, np.arange(words.size)
        for width in range(2, longest + 1):
            follows = linked[at + width - 2]
            if width > 2:
                # The rest of the phrase must be a phrase too, at the next place.
                follows[:-1] &= at[1:] == at[:-1] + 1
                follows[-1:] = False
            first = np.flatnonzero(follows)
            longer = mix64(names[first] * _STEP + words[at[first] + width - 1])
            if known is None:
                yield width, longer, at[first]
            else:
                old = _has(known, names)
                every = old | _has(added, names)
                chosen = every[first] & every[first + 1] & ~(old[first] & old[first + 1])
                yield width, longer[chosen], at[first[chosen]]
            names, at = longer, at[first]

    def word_counts(self) -> Iterator[pa.RecordBatch]:
        names, _, n = _distinct(np.concatenate(self.words))
        if self.with_texts:
            yield _batch(names[:, None], n, *zip(*[self.about[name] for name in names.tolist()]))
            yield _batch(np.zeros((len(self.totals), 0), np.uint64), np.array(list(self.totals.values())), list(self.totals))
        else:
            yield _batch(names[:, None], n)


def _packs(batches: Iterator[pa.RecordBatch], size: int, with_texts: bool) -> Iterator[_Pack]:
    pack = _Pack(with_texts)
    for batch in batches:
        data, offsets = text_bytes(batch.column("text"))
        langs = batch.column("lang").to_pylist()
        for a, b in blocks(offsets):
            pack.add(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], langs[a:b])
            if pack.size >= size:
                yield pack
                pack = _Pack(with_texts)
    if pack.size:
        yield pack


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))


def _likely(docs: DataFrame, rule: PhraseRule, added: np.ndarray, ranges: int) -> np.ndarray:
    """A bitmap of all phrases with parts in ``added`` whose hashed names stand ``rule.least`` times or more."""
    none = np.zeros_like(added)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in _packs(batches, rule.pack_words, False):
            for _, names, _ in pack.phrases(rule.longest, none, added):
                names, _, n = _distinct(names & np.uint64((1 << 48) - 1))
                place = (names >> np.uint64(27)) % np.uint64(ranges)
                rows = scatter(place, [names, n.astype(np.uint64)], _NAME_BYTES)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["range", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        names, n = unpack_records(table.column("counts").to_pylist(), _NAME_BYTES)
        order = np.argsort(names)
        names, n = names[order], n[order]
        first = np.flatnonzero(np.concatenate(([True], names[1:] != names[:-1])))
        often = np.add.reduceat(n, first) >= rule.least
        return pa.Table.from_batches([_cells(names[first[often]], added)])

    sent = _texts(docs).mapInArrow(send, "range long, counts binary")
    return _gathered(sent.groupBy("range").applyInArrow(add_up, "cell int, bits long"), added)


def _count(
    docs: DataFrame, rule: PhraseRule, longest: int, known: np.ndarray | None = None, added: np.ndarray | None = None,
    likely: np.ndarray | None = None,
) -> DataFrame:
    """Exact counts, in all of ``docs``, of the phrases that `_Pack.phrases` lets through.

    With ``likely``, only of phrases in that bitmap, and also of all single words with their
    texts, and of each language's words together. Without any bitmap, single words count too.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pack in _packs(batches, rule.pack_words, likely is not None):
            if likely is not None or known is None:
                yield from pack.word_counts()
            for width, names, at in pack.phrases(longest, known, added):
                if likely is not None:
                    chosen = _has(likely, names)
                    names, at = names[chosen], at[chosen]
                _, place, n = _distinct(names)
                if place.size:
                    yield _batch(np.stack([pack.joined[at[place] + k] for k in range(width)], axis=1), n)

    return _texts(docs).mapInArrow(count, _COUNTS).groupBy("words", "lang", "text").agg(F.sum("n").alias("n"))


def _missing(phrases: DataFrame, known: np.ndarray) -> np.ndarray:
    """The phrases that ``known`` lacks, as a bitmap of the same size."""

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("words")
            values, sizes = lists.flatten().to_numpy().view(np.uint64), np.diff(lists.offsets.to_numpy())
            first = np.cumsum(sizes) - sizes
            for width in np.unique(sizes[sizes > 0]).tolist():
                at = first[sizes == width]
                names = values[at]
                for k in range(1, width):
                    names = mix64(names * _STEP + values[at + k])
                yield _cells(names[~_has(known, names)], known)

    return _gathered(phrases.select("words").mapInArrow(cells, "cell int, bits long"), known)


def frequent_phrases(docs: DataFrame, rule: PhraseRule = PhraseRule()) -> DataFrame:
    """``words, lang, text, n``: exact counts of all phrases that stand ``rule.least`` times or more.

    ``words`` holds the numbers of a phrase's words. ``lang`` and ``text`` are given for
    single words only. An empty phrase for each language counts all its words.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(rule.bitmap_bits, max(16, (size // 32).bit_length()))
    known = np.zeros(1 << (bits - 6), dtype=np.uint64)
    sample = docs.where(F.pmod(F.xxhash64("text"), F.lit(rule.sample_of)) == 0)
    added = _missing(_count(sample, rule, rule.longest - 1).where(F.col("n") >= rule.sample_least), known)
    likely = _likely(docs, rule, added, max(8, -(-size // rule.range_bytes)))
    found = None
    while found is None or added.any():
        counted = stored(_count(docs, rule, rule.longest, known, added, likely).where(F.col("n") >= rule.least), "phrases")
        found = counted if found is None else found.union(counted)
        known, likely = known | added, None
        added = _missing(counted.where(F.size("words") < rule.longest), known)
    return found


def _score(a: Column, part: Column, rest: Column) -> Column:
    """Millionths of a*a / (part*rest), rounded down; exact for counts below 10^14."""
    a, part, rest = (c.cast("decimal(14,0)") for c in (a, part, rest))
    return F.call_function("div", a * a * F.lit(1_000_000).cast("decimal(7,0)"), part * rest)


def collocations(docs: DataFrame, rule: PhraseRule = PhraseRule()) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the phrases of each language that hold together best.

    Words are compared with A-Z as a-z and end at spaces, tabs and the ends of pieces of
    text, which phrases do not cross. A phrase that stands ``a`` times is cut in two where
    that gives the lowest score a*a / (l*r), in millionths, for parts that stand ``l`` and
    ``r`` times; ties go to the shortest first part. ``n`` counts the language's words. A
    null language counts as ``und``. Null and empty texts hold no words; repeated rows count
    each time; other columns are not read. Ties in rank go to the larger ``a``, then to the
    phrase that comes first in byte order.
    """
    found = frequent_phrases(docs, rule)
    phrases = found.where(F.size("words") > 1).select("words", F.col("n").alias("a"))
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.expr("slice(words, 1, k)"), "rest": F.expr("slice(words, k + 1, size(words) - k)")})
    parts = cuts.join(found.select(F.col("words").alias("first"), F.col("n").alias("l"), "lang"), "first")
    parts = parts.join(found.select(F.col("words").alias("rest"), F.col("n").alias("r")), "rest")
    lowest = F.min(F.struct(_score(F.col("a"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r"))
    # The first part of the first cut is a word, which knows its language.
    scored = parts.groupBy("words", "a").agg(lowest.alias("cut"), F.max("lang").alias("lang"))

    inside = phrases.select("a", F.explode(F.expr(
        "flatten(transform(sequence(2, greatest(size(words) - 1, 2)), w -> "
        "transform(sequence(1, greatest(size(words) - w + 1, 1)), i -> slice(words, i, w))))"
    )).alias("words"), F.size("words").alias("width")).where(F.size("words") < F.col("width"))
    longer = inside.groupBy("words").agg(F.max("a").alias("longer"))
    own = F.coalesce(100 * F.col("longer") < rule.covered * F.col("a"), F.lit(True))
    kept = scored.join(longer, "words", "left").where(own).select("lang", "words", "a", "cut.l", "cut.r", "cut.score")

    # Texts are looked up for phrases that may be among the first, ties at the end included.
    best = [F.desc("score"), F.desc("a")]
    likely = kept.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("place") <= rule.top)
    texts = found.where(F.size("words") == 1).select(F.col("words")[0].alias("word"), "text")
    spelled = likely.select("words", F.posexplode("words").alias("at", "word")).join(texts, "word").groupBy("words").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "text"))), lambda w: w.text), " ").alias("phrase")
    )
    totals = found.where(F.size("words") == 0).select("lang", "n")
    named = likely.join(spelled, "words").join(totals, "lang")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase"))
    ranked = named.withColumn("rank", rank).where(F.col("rank") <= rule.top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))
