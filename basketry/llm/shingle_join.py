"""Near-duplicate documents by a similarity join on word shingles.

A document's set holds its distinct shingles of five words. Two documents link when their
sets' Jaccard similarity is high enough. Shingles are ordered from rare to common over all
documents; linked documents must then share one of their first few shingles, so only
documents that meet there are compared.

Counting shingles is the large part. Tasks pack the hashes of many documents into one row
for each range of hashes, a few bytes a shingle, and get back only the shingles that other
documents have too. A shingle that many documents of a pack share is counted there and
travels once for all of them, so the most common one costs its range a few bytes a pack.
Documents with too many shingles of their own cannot link and drop out.

In a group that shares a shingle, every document is first compared with one centre, the
document with the smallest share of shingles of its own. Only documents that this leaves in
different components are compared with each other, so a large group of copies costs one
comparison a document. Of two documents that link, at least one has few rarer shingles than
the first they share. So only such light documents meet all others there, and a large group
of pages that have a template in common, but too much text of their own, costs nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components
from basketry.llm.storage import stored, with_row_numbers
from basketry.llm.textarrays import (
    FOLDED_CODES,
    WINDOW_BYTES,
    blocks,
    pack_integers,
    shingle_hashes,
    span_hashes,
    text_bytes,
    unpack_integers,
    word_spans,
)

HASH_BITS = 48
PARTS = 8


@dataclass(frozen=True)
class ShingleJoin:
    """Shingle width, least similarity in percent, and sizes of the exchange between tasks.

    Shingles that ``pack_common`` documents of a pack share are counted inside the pack.
    """

    width: int = 5
    percent: int = 75
    range_bytes: int = 8 << 20
    pack_shingles: int = 1 << 19
    pack_common: int = 4


_PACKED = "range int, pack long, docs binary, hashes binary, counts binary, ids array<long>, rows array<long>, sizes array<long>, digests array<binary>"
_PACKED_SCHEMA = pa.schema(
    [("range", pa.int32()), ("pack", pa.int64()), *[(c, pa.binary()) for c in ("docs", "hashes", "counts")],
     *[(c, pa.list_(pa.int64())) for c in ("ids", "rows", "sizes")], ("digests", pa.list_(pa.binary()))]
)
HASH_BYTES, DOC_BYTES, COUNT_BYTES = HASH_BITS // 8, 3, 5


def _packed_rows(rows: list[tuple]) -> pa.Table:
    """Rows of the exchange; those that end early have nulls in the columns about documents."""
    full = [(*r, *[None] * (len(_PACKED_SCHEMA) - len(r))) for r in rows]
    return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*full), _PACKED_SCHEMA)], schema=_PACKED_SCHEMA)


def _runs(ranked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of equal values."""
    first = np.flatnonzero(np.concatenate(([ranked.size > 0], ranked[1:] != ranked[:-1])))
    return first, np.diff(np.append(first, ranked.size))


def _pack(docs: DataFrame, ranges: int, plan: ShingleJoin) -> DataFrame:
    """Rows of hashes by range, and for each pack one row with its documents and common shingles."""
    edges = np.arange(ranges + 1, dtype=np.uint64) * np.uint64(-(-(1 << HASH_BITS) // ranges))

    def by_range(hashes: np.ndarray) -> Iterator[tuple[int, slice]]:
        cuts = np.searchsorted(hashes, edges)
        return ((k, slice(cuts[k], cuts[k + 1])) for k in np.flatnonzero(np.diff(cuts)).tolist())

    def flush(sets: list[np.ndarray], ids: list, rows_of: list[int]) -> list[pa.RecordBatch]:
        hashes = np.concatenate(sets) >> np.uint64(64 - HASH_BITS)
        owner = np.repeat(np.arange(len(sets), dtype=np.uint64), [s.size for s in sets])
        order = np.argsort(hashes)
        hashes, owner = hashes[order], owner[order]
        first, sizes = _runs(hashes)
        many = sizes >= plan.pack_common
        here = np.repeat(many, sizes)
        pack, rows = rows_of[0], []
        alone, owners = hashes[~here], owner[~here]
        for k, at in by_range(alone):
            rows.append((k, pack, pack_integers(owners[at], DOC_BYTES), pack_integers(alone[at], HASH_BYTES)))
        common, counts = hashes[first[many]], sizes[many].astype(np.uint64)
        for k, at in by_range(common):
            rows.append((k, pack, None, pack_integers(common[at], HASH_BYTES), pack_integers(counts[at], COUNT_BYTES)))
        digests = [hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets]
        own = pack_integers(owner[here], DOC_BYTES), pack_integers(hashes[here], HASH_BYTES)
        rows.append((pack % ranges, pack, *own, None, ids, rows_of, [s.size for s in sets], digests))
        return _packed_rows(rows).to_batches()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets, ids, rows_of, held = [], [], [], 0
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            doc_ids, rows = batch.column("doc_id").to_pylist(), batch.column("row").to_pylist()
            for a, b in blocks(offsets, WINDOW_BYTES):
                part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
                starts, ends, bounds = word_spans(part, own)
                new = list(shingle_hashes(span_hashes(part, starts, ends, FOLDED_CODES), bounds, plan.width))
                sets, ids, rows_of = sets + new, ids + doc_ids[a:b], rows_of + rows[a:b]
                held += sum(s.size for s in new)
                if held >= plan.pack_shingles or len(sets) >= 1 << 16:
                    yield from flush(sets, ids, rows_of)
                    sets, ids, rows_of, held = [], [], [], 0
        if sets:
            yield from flush(sets, ids, rows_of)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "row").mapInArrow(pack, _PACKED)


def _count_range(table: pa.Table) -> pa.Table:
    """Keep the shingles of a range that more than one document has, with their numbers of documents."""
    about = pc.is_valid(table.column("ids"))
    out, sent = [table.filter(about).cast(_PACKED_SCHEMA)], table.filter(pc.invert(about))
    packs, docs, hashes, counts = (sent.column(c).to_pylist() for c in ("pack", "docs", "hashes", "counts"))
    if packs:
        parts = [unpack_integers(h, HASH_BYTES) for h in hashes]
        every = np.concatenate(parts)
        times = np.concatenate([np.ones(p.size, np.uint64) if c is None else unpack_integers(c, COUNT_BYTES) for p, c in zip(parts, counts)])
        order = np.argsort(every)
        first, sizes = _runs(every[order])
        total = np.empty(every.size, dtype=np.uint64)
        total[order] = np.repeat(np.add.reduceat(times[order], first), sizes)
        rows, at = [], 0
        for pack, owners, part in zip(packs, docs, parts):
            of_all = total[at : at + part.size]
            at += part.size
            kept = of_all > 1
            if kept.any():
                owners = owners and pack_integers(unpack_integers(owners, DOC_BYTES)[kept], DOC_BYTES)
                rows.append((0, pack, owners, pack_integers(part[kept], HASH_BYTES), pack_integers(of_all[kept], COUNT_BYTES)))
        if rows:
            out.append(_packed_rows(rows))
    return pa.concat_tables(out)


def _joined(packed: list[bytes], size: int) -> np.ndarray:
    return np.concatenate([np.zeros(0, np.uint64), *[unpack_integers(p, size) for p in packed]])


def _regroup(percent: int):
    def regroup(table: pa.Table) -> pa.Table:
        """The documents of a pack with their shared shingles, rarest first; none for documents that cannot link."""
        rows_in = table.to_pylist()
        about = next(r for r in rows_in if r["ids"] is not None)
        single = [r for r in rows_in if r["ids"] is None and r["docs"] is not None]
        common = [r for r in rows_in if r["docs"] is None]
        names, totals = _joined([r["hashes"] for r in common], HASH_BYTES), _joined([r["counts"] for r in common], COUNT_BYTES)
        by_name = np.argsort(names)
        here = unpack_integers(about["hashes"], HASH_BYTES)
        counts_here = totals[by_name[np.searchsorted(names, here, sorter=by_name)]]
        owner = _joined([r["docs"] for r in [*single, about]], DOC_BYTES).astype(np.int64)
        hashes = np.concatenate([_joined([r["hashes"] for r in single], HASH_BYTES), here])
        count = np.concatenate([_joined([r["counts"] for r in single], COUNT_BYTES), counts_here])
        order = np.lexsort((hashes, count, owner))
        hashes = hashes[order].astype(np.int64)
        sizes = about["sizes"]
        bounds = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(sizes)))))
        shared = [hashes[a:b] if b > a and 100 * (b - a) >= percent * n else None for a, b, n in zip(bounds[:-1], bounds[1:], sizes)]
        columns = [*(pa.array(about[c], pa.int64()) for c in ("rows", "ids", "sizes")), pa.array(about["digests"], pa.binary())]
        return pa.Table.from_arrays([*columns, pa.array(shared, pa.list_(pa.int64()))], names=["row", "doc_id", "n_shingles", "digest", "shingles"])

    return regroup


def shared_shingles(docs: DataFrame, plan: ShingleJoin = ShingleJoin()) -> DataFrame:
    """``row, doc_id, n_shingles, digest, shingles`` of each row of ``row, doc_id, text``.

    ``shingles`` holds the hashes that other documents have too, rarest first. It is null
    where so many are the document's own that it cannot link with any other.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    packed = _pack(docs, max(8, -(-size // plan.range_bytes)), plan)
    counted = packed.groupBy("range").applyInArrow(_count_range, _PACKED)
    schema = "row long, doc_id long, n_shingles long, digest binary, shingles array<long>"
    return stored(counted.groupBy("pack").applyInArrow(_regroup(plan.percent), schema), "shingles")


def _similar(n: Column, m: Column, overlap: Column, percent: int) -> Column:
    return 100 * overlap >= percent * (n + m - overlap)


def _light(n: str, at: str, percent: int) -> Column:
    """Whether so few of ``n`` shingles are rarer than the one at ``at`` that the document may link there.

    The overlap of two documents that first meet at a shingle is at most the mean of what
    both have left from there on. It can only suffice if one of them passes this test.
    """
    return (100 + percent) * F.col(at) <= (100 - percent) * F.col(n)


def _checked(met: DataFrame, nodes: DataFrame, plan: ShingleJoin) -> DataFrame:
    """The pairs ``a, b`` of ``met`` that are similar, each compared once.

    ``met`` has a row for each shingle two documents met at. Their numbers of shingles by
    part of the hash range bound the overlap, and the sets themselves decide.
    """
    near = met.select("a", "b", "n", "m").distinct()
    side = lambda x, *columns: nodes.select(F.col("node").alias(x), *[F.col(c).alias(f"{c}_{x}") for c in columns])
    parted = near.join(side("a", "parts"), "a").join(side("b", "parts"), "b")
    both = F.aggregate(F.zip_with("parts_a", "parts_b", lambda x, y: F.least(x, y)), F.lit(0), lambda s, x: s + x)
    likely = parted.where(_similar(F.col("n"), F.col("m"), both, plan.percent)).select("a", "b", "n", "m")
    sets = likely.join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    overlap = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return sets.where(_similar(F.col("n"), F.col("m"), overlap, plan.percent)).select("a", "b")


def link_documents(docs: DataFrame, plan: ShingleJoin = ShingleJoin()) -> DataFrame:
    """``row, doc_id, n_shingles, component_id, first_row`` of each document row.

    Words end at ASCII white space and A-Z count as a-z. A document with fewer words than a
    shingle has one shingle, of all its words. Two documents link when their sets' Jaccard
    similarity reaches ``plan.percent``; ``component_id`` is the smallest id that can be
    reached by links, the own one included. Null, empty and blank texts have no shingles
    and no links. Repeated rows link like other equal texts; null ids are kept and never
    name a component. ``row`` numbers the rows, and ``first_row`` is the row that stands for
    the component: the first with the smallest id. Other columns are not read.
    """
    return _link_rows(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row")), plan)


def _link_rows(rows: DataFrame, plan: ShingleJoin) -> DataFrame:
    """`link_documents` for rows that have their number in ``row``."""
    sets = shared_shingles(rows, plan)
    share = F.size("shingles") / F.col("n_shingles")
    parts = F.transform(
        F.sequence(F.lit(0), F.lit(PARTS - 1)),
        lambda k: F.size(F.filter("shingles", lambda h: F.shiftright(h, HASH_BITS - 3) == k)),
    )
    # Equal texts are one node, named by its first row with the smallest id, so the smallest node of a component names it.
    name = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    nodes = sets.where("shingles is not null").groupBy("digest").agg(
        F.min(name).alias("node"), F.count("*").alias("copies"), F.first("n_shingles").alias("n"), F.first("shingles").alias("shingles")
    )
    nodes = stored(nodes.withColumnRenamed("n", "n_shingles").withColumns({"share": share, "parts": parts}), "nodes")

    # Shingles of the document's own come first, so the rest of the prefix lies among the shared ones.
    n, own = F.col("n_shingles"), F.col("n_shingles") - F.size("shingles")
    prefix = n - F.ceil(n * plan.percent / 100) + 1 - own
    first = F.slice("shingles", F.lit(1), F.greatest(prefix, F.lit(0)).cast("int"))
    centre = F.struct("share", "copies", "node")
    postings = stored(
        nodes.select("node", n.alias("n"), own.alias("own"), centre.alias("centre"), F.posexplode(first).alias("at", "shingle")).select(
            "shingle", "node", "n", (F.col("own") + F.col("at")).alias("at"), "centre"
        ),
        "postings",
    )
    centres = postings.groupBy("shingle").agg(F.max(F.struct("centre", "n", "at")).alias("c"), F.count("*").alias("met")).where("met > 1")
    centres = centres.select("shingle", F.col("c.centre.node").alias("b"), F.col("c.n").alias("m"), F.col("c.at").alias("j"))
    # At their first common shingle, the rest of both documents bounds the overlap; later ones bound it lower.
    possible = _similar(F.col("n"), F.col("m"), F.least(F.col("n") - F.col("at"), F.col("m") - F.col("j")), plan.percent)
    with_centre = postings.join(centres, "shingle").where((F.col("node") != F.col("b")) & possible)
    star = stored(_checked(with_centre.select(F.col("node").alias("a"), "b", "n", "m"), nodes, plan), "pairs")

    # Documents that share a shingle but not yet a component are compared with each other.
    roots = connected_components(star)
    placed = stored(
        postings.select("shingle", "node", "n", "at").join(roots, "node", "left")
        .join(centres.select("shingle", "b"), "shingle")
        .select("shingle", "node", "n", "at", "b", F.coalesce("root", "node").alias("root"), _light(n="n", at="at", percent=plan.percent).alias("light")),
        "placed",
    )
    centre_roots = placed.where("node = b").select("shingle", F.col("root").alias("centre_root"))
    apart = placed.where("node != b").join(centre_roots, "shingle").where("root != centre_root")
    others = placed.where("node != b").select(
        "shingle", *[F.col(x).alias(y) for x, y in {"node": "b2", "n": "m", "at": "j", "root": "root2", "light": "light2"}.items()]
    )
    meet = lambda some, rest: some.join(rest, "shingle").where((F.col("root") != F.col("root2")) & possible)
    met = meet(apart.where("light"), others).union(meet(apart.where("not light"), others.where("light2")))
    swap = F.col("node") > F.col("b2")
    pick = lambda x, y, name: F.when(swap, F.col(y)).otherwise(F.col(x)).alias(name)
    met = met.select(pick("node", "b2", "a"), pick("b2", "node", "b"), pick("n", "m", "n"), pick("m", "n", "m"))
    rest = stored(_checked(met, nodes, plan), "pairs")
    roots = connected_components(star.union(rest)) if rest.limit(1).count() else roots

    named = nodes.select("digest", "node").join(roots, "node", "left").select("digest", F.coalesce("root", "node").alias("first"))
    named = named.select("digest", F.col("first.doc_id").alias("component_id"), F.col("first.row").alias("first_row"))
    alone = sets.where("shingles is null").withColumns({"component_id": F.col("doc_id"), "first_row": F.col("row")})
    linked = sets.where("shingles is not null").join(named, "digest")
    columns = ["row", "doc_id", "n_shingles", "component_id", "first_row"]
    return alone.select(columns).union(linked.select(columns))


def keep_one_of_each(docs: DataFrame, plan: ShingleJoin = ShingleJoin(), in_files: bool = False) -> DataFrame:
    """The documents with one left of each component, the first with the smallest id, with all columns.

    Blank documents stay. ``in_files`` is as in ``with_row_numbers``.
    """
    held = with_row_numbers(docs, in_files)
    kept = _link_rows(held.select("row", "document.doc_id", "document.text"), plan).where("row = first_row").select("row")
    return held.join(kept, "row").select("document.*")
