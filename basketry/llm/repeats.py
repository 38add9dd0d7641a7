"""Removing passages that repeat across or within documents, byte for byte.

Every byte covered by a string of `length` bytes that also starts earlier goes: earlier in
a document with a smaller id, or in the same one. Strings are judged on the input.

Repeated strings are found by sorting suffixes with a difference cover, but most of a
corpus cannot hold one and never reaches the sort. Each string has an anchor, its part
with the lowest hash, so equal strings have equal anchors. Strings that follow each other
mostly share their anchor; together they form a stretch. By anchor, stretches meet:

* a stretch whose anchor occurs once holds no repeated string;
* a stretch equal to an earlier one is repeated as a whole;
* the others, which differ near the ends of copied passages, are sorted by their suffixes,
  and neighbours with equal prefixes are repeated strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.storage import stored, with_row_numbers
from basketry.llm.suffixes import same_prefix, suffix_order
from basketry.llm.textarrays import BYTE_CODES, WINDOW_BYTES, blocks, mix64, scatter, span_hashes, text_bytes, unpack_records


@dataclass(frozen=True)
class RepeatSearch:
    """Length of the strings and of their anchors in bytes, and bytes of text or stretches per group."""

    length: int = 100
    anchor: int = 40
    group_bytes: int = 16 << 20


# Records: a stretch is (anchor hash, own hash, document id, row, start, strings);
# a marked span is (row, start, end); a wanted stretch is (row, start, strings, anchor hash, id).
STRETCH, SPAN, WANTED = (6, 6, 8, 7, 5, 2), (7, 5, 5), (7, 5, 2, 6, 8)

_LAST = (1 << 64) - 1

# Bytes searched or sorted at a time; the sort needs about 140 times as much memory.
BLOCK_BYTES = 1 << 18


def _stretches(data: np.ndarray, offsets: np.ndarray, plan: RepeatSearch) -> tuple[np.ndarray, ...]:
    """Text number, start, number of strings, anchor hash and own hash of each stretch.

    A long text, which stands alone, is cut into windows that together hold each string
    once. A stretch that a cut divides is two with the same anchor, so both are looked into.
    """
    if data.size <= WINDOW_BYTES or offsets.size != 2:
        return _window_stretches(data, offsets, plan)
    found = []
    for low in range(0, data.size - plan.length + 1, WINDOW_BYTES):
        part = data[low : low + WINDOW_BYTES + plan.length - 1]
        text, start, *rest = _window_stretches(part, np.array([0, part.size]), plan)
        found.append((text, start + low, *rest))
    return tuple(np.concatenate(c) for c in zip(*found))


def _window_stretches(data: np.ndarray, offsets: np.ndarray, plan: RepeatSearch) -> tuple[np.ndarray, ...]:
    n = data.size - plan.length + 1
    if n <= 0:
        return tuple(np.zeros(0, np.int64) for _ in range(3)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    at = np.arange(data.size - plan.anchor + 1)
    anchors = span_hashes(data, at, at + plan.anchor, BYTE_CODES)
    bits = np.uint64(int(data.size).bit_length())
    lowest, reach, window = (anchors >> bits << bits) | at.astype(np.uint64), 1, plan.length - plan.anchor + 1
    while reach < window:
        step = min(reach, window - reach)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        reach += step
    chosen = (lowest & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    text = np.repeat(np.arange(offsets.size - 1), np.diff(offsets))[:n]
    inside = np.arange(n) + plan.length <= offsets[text + 1]
    opens = np.ones(n, dtype=bool)
    opens[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1]) | (inside[1:] != inside[:-1])
    start = np.flatnonzero(opens)
    end = np.append(start[1:], n)
    start, end = start[inside[start]], end[inside[start]]
    seat = chosen[start]
    own = span_hashes(data, start, end + plan.length - 1) ^ mix64((seat - start).astype(np.uint64))
    return text[start], start - offsets[text[start]], end - start, anchors[seat], own


def _order_of(ids: pa.Array) -> np.ndarray:
    """Unsigned numbers in the order of the ids, null last."""
    return np.array([_LAST if i is None else i + (1 << 63) for i in ids.to_pylist()], dtype=np.uint64)


def _packed(rows: list[tuple[int, int, bytes]]) -> pa.Table:
    kinds = [pa.int32(), pa.int32(), pa.binary()]
    return pa.Table.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], names=["kind", "place", "records"])


_PACKED = "kind int, place int, records binary"
_MARKED, _ASKED = 0, 1


def _earliest(columns: list[np.ndarray]) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """The earliest of equal stretches, ordered by anchor, and the spans of the others.

    Spans that touch are joined, so a long run of one character has one span.
    """
    anchor, own, ids, row, start, _ = columns
    order = np.lexsort((start, row, ids, own, anchor))
    first = np.ones(anchor.size, dtype=bool)
    first[1:] = (anchor[order][1:] != anchor[order][:-1]) | (own[order][1:] != own[order][:-1])
    row, start, strings = (c[order[~first]] for c in columns[3:])
    by_place = np.lexsort((start, row))
    row, start, end = row[by_place], start[by_place], (start + strings)[by_place]
    opens = np.ones(row.size, dtype=bool)
    opens[1:] = (row[1:] != row[:-1]) | (start[1:] != end[:-1])
    return [c[order[first]] for c in columns], [row[opens], start[opens], end[np.roll(opens, -1)]]


def _settle(groups: int) -> Callable[[pa.Table], pa.Table]:
    def settle(table: pa.Table) -> pa.Table:
        """Of the stretches with the same anchor: spans repeated as a whole, and stretches to look into.

        Spans that were marked before pass through.
        """
        sent = list(zip(*(table.column(c).to_pylist() for c in ("kind", "place", "records"))))
        rows = [r for r in sent if r[0] == _MARKED]
        if len(rows) == len(sent):
            return _packed(rows)
        (anchor, _, ids, row, start, strings), spans = _earliest(unpack_records([r[2] for r in sent if r[0] == _ASKED], STRETCH))
        group = np.cumsum(np.concatenate(([False], anchor[1:] != anchor[:-1])))
        doubtful = np.bincount(group)[group] > 1
        wanted = [c[doubtful] for c in (row, start, strings, anchor, ids)]
        rows += [(_MARKED, *r) for r in scatter(_group_of(spans[0], groups), spans, SPAN)]
        return _packed(rows + [(_ASKED, *r) for r in scatter(_group_of(wanted[0], groups), wanted, WANTED)])

    return settle


# A row's number holds its partition in the bits from this one on.
_ROW_BITS = 33


def _group_of(row: np.ndarray, groups: int) -> np.ndarray:
    row = row.astype(np.int64)
    return ((row & ((1 << _ROW_BITS) - 1)) + (row >> _ROW_BITS)) % groups


def _group_column(groups: int) -> Column:
    """The same group in SQL."""
    row = F.col("row")
    return ((row.bitwiseAND((1 << _ROW_BITS) - 1) + F.shiftright(row, _ROW_BITS)) % groups).cast("int")


def _look_into(groups: int, length: int) -> Callable[[pa.Table], pa.Table]:
    def look(table: pa.Table) -> pa.Table:
        """Sort the suffixes of stretches with equal anchors and mark the strings that occur earlier."""
        columns = unpack_records(table.column("records").to_pylist(), WANTED)
        data = np.frombuffer(b"".join(table.column("content").to_pylist()), dtype=np.uint8)
        row, start, strings, anchor, ids = columns
        sizes = strings.astype(np.int64) + length - 1
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        order = np.argsort(anchor, kind="stable")
        edges = np.flatnonzero(np.concatenate(([True], anchor[order][1:] != anchor[order][:-1], [True])))
        marked: list[list[np.ndarray]] = [[np.zeros(0, np.uint64)] for _ in SPAN]
        # Some anchors at a time, whole, to keep the arrays small.
        for a, b in blocks(np.concatenate(([0], np.cumsum(sizes[order])))[edges], BLOCK_BYTES):
            part = order[edges[a] : edges[b]]
            for column, found in zip(marked, _repeated(data, offsets, part, row, start, strings.astype(np.int64), ids, length)):
                column.append(found)
        spans = [np.concatenate(c) for c in marked]
        return _packed([(_MARKED, *r) for r in scatter(_group_of(spans[0], groups), spans, SPAN)])

    return look


def _repeated(data, offsets, part, row, start, strings, ids, length) -> list[np.ndarray]:
    """Row, start and end of the runs of string starts in these stretches that occur earlier."""
    sizes = strings[part] + length - 1
    own = np.concatenate(([0], np.cumsum(sizes + 1)))  # one separator after each stretch
    source = np.repeat(offsets[part] - own[:-1], sizes)
    within = np.repeat(own[:-1], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    text = np.zeros(own[-1], dtype=np.int64)
    text[within] = data[within + source]
    symbols = text + 2
    symbols[own[1:] - 1] = 1
    order = suffix_order(symbols)
    stretch = np.searchsorted(own, np.arange(text.size), side="right") - 1
    place = np.arange(text.size) - own[stretch]
    starts = order[place[order] < strings[part][stretch[order]]]
    if not starts.size:
        return [np.zeros(0, np.uint64) for _ in SPAN]
    same = same_prefix(text.astype(np.uint8), starts[1:], starts[:-1], length)
    string = np.concatenate(([0], np.cumsum(~same)))
    owner = part[stretch[starts]]
    begins = start[owner] + place[starts].astype(np.uint64)
    by_age = np.lexsort((begins, row[owner], ids[owner], string))
    later = np.zeros(by_age.size, dtype=bool)
    later[1:] = string[by_age][1:] == string[by_age][:-1]
    at = np.sort(starts[by_age[later]])
    if not at.size:
        return [np.zeros(0, np.uint64) for _ in SPAN]
    first = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1] + 1)))
    last = np.append(first[1:], at.size) - 1
    owner = part[stretch[at[first]]]
    begins = start[owner] + place[at[first]].astype(np.uint64)
    return [row[owner], begins, begins + (at[last] - at[first] + 1).astype(np.uint64)]


def repeated_spans(docs: DataFrame, plan: RepeatSearch = RepeatSearch()) -> tuple[DataFrame, int]:
    """The starts of repeated strings as packed spans by group of rows, and the number of groups.

    ``docs`` must be a stored table with ``row, doc_id, text``.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(8, -(-size // plan.group_bytes))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            ids, rows = _order_of(batch.column("doc_id")), np.array(batch.column("row").to_pylist(), dtype=np.uint64)
            held: list[list[np.ndarray]] = []
            for a, b in [*blocks(offsets, BLOCK_BYTES), (None, None)]:
                if a is not None:
                    text, start, strings, anchor, own = _stretches(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], plan)
                    held.append([anchor >> np.uint64(16), own >> np.uint64(16), ids[a:b][text], rows[a:b][text], start, strings])
                if held and (a is None or len(held) == 32):
                    # Later ones of equal stretches are settled here, so a common anchor's task gets few from each other task.
                    columns, spans = _earliest([np.concatenate(c) for c in zip(*held)])
                    place = (columns[0] % np.uint64(groups)).astype(np.int64)
                    marked = [(_MARKED, *r) for r in scatter(_group_of(spans[0], groups), spans, SPAN)]
                    yield from _packed(marked + [(_ASKED, *r) for r in scatter(place, columns, STRETCH)]).to_batches()
                    held = []

    def fetch(texts: pa.Table, asked: pa.Table) -> pa.Table:
        """The bytes of the wanted stretches of a group of rows."""
        columns = unpack_records(asked.column("records").to_pylist(), WANTED)
        if not texts.num_rows or not columns[0].size:
            return pa.Table.from_arrays([pa.array([], t) for t in (pa.int32(), pa.binary(), pa.binary())], names=["place", "records", "content"])
        data, offsets = text_bytes(texts.column("text"))
        rows = np.array(texts.column("row").to_pylist(), dtype=np.uint64)
        by_row = np.argsort(rows)
        place = columns[3] % np.uint64(groups)
        order = np.argsort(place, kind="stable")
        columns, place = [c[order] for c in columns], place[order]
        begins = offsets[by_row[np.searchsorted(rows[by_row], columns[0])]] + columns[1].astype(np.int64)
        sizes = columns[2].astype(np.int64) + plan.length - 1
        out = []
        for target, records in scatter(place.astype(np.int64), columns, WANTED):
            a, b = np.searchsorted(place, [target, target + 1])
            out.append((target, records, b"".join(data[i : i + n].tobytes() for i, n in zip(begins[a:b], sizes[a:b]))))
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), (pa.int32(), pa.binary(), pa.binary()))], names=["place", "records", "content"])

    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "row")
    settled = stored(numbered.mapInArrow(cut, _PACKED).groupBy("place").applyInArrow(_settle(groups), _PACKED), "stretches")
    texts = numbered.where(F.octet_length("text") >= plan.length).select("row", "text", _group_column(groups).alias("place"))
    asked = settled.where(F.col("kind") == _ASKED)
    wanted = texts.groupBy("place").cogroup(asked.groupBy("place")).applyInArrow(fetch, "place int, records binary, content binary")
    found = wanted.groupBy("place").applyInArrow(_look_into(groups, plan.length), _PACKED)
    return stored(settled.where(F.col("kind") == _MARKED).union(found), "repeats"), groups


def _with_repeats(docs: DataFrame, plan: RepeatSearch, finish: Callable, schema) -> DataFrame:
    """Bring each row of a stored table with ``row, doc_id, text`` together with its spans.

    ``finish`` gets the table, what is left of its texts, and the numbers of bytes and spans removed.
    """
    spans, groups = repeated_spans(docs, plan)

    def meet(rows: pa.Table, packed: pa.Table) -> pa.Table:
        row, start, end = (c.astype(np.int64) for c in unpack_records(packed.column("records").to_pylist(), SPAN))
        order = np.lexsort((start, row))
        row, start, end = row[order], start[order], end[order] + plan.length - 1
        numbers = np.array(rows.column("row").to_pylist(), dtype=np.int64)
        first, last = np.searchsorted(row, numbers), np.searchsorted(row, numbers, side="right")
        kept, removed, runs = [], [], []
        for text, a, b in zip(rows.column("text"), first.tolist(), last.tolist()):
            whole = (text.as_py() or "").encode()
            rest, count = _cut_out(whole, list(zip(start[a:b].tolist(), end[a:b].tolist())))
            kept.append(rest)
            removed.append(len(whole) - len(rest))
            runs.append(count)
        return finish(rows, kept, removed, runs)

    texts = docs.withColumn("place", _group_column(groups))
    return texts.groupBy("place").cogroup(spans.groupBy("place")).applyInArrow(meet, schema)


def removal_digests(docs: DataFrame, plan: RepeatSearch = RepeatSearch()) -> DataFrame:
    """What the removal leaves of each document row, without the texts.

    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``. Texts are UTF-8 bytes, null counts
    as empty, and matches never cross documents. Of rows with the same id the earlier row of
    the table counts as earlier; a null id comes after all others. Other columns are not read.
    """

    def finish(rows: pa.Table, kept: list[bytes], removed: list[int], runs: list[int]) -> pa.Table:
        sizes = [len(k) + r for k, r in zip(kept, removed)]
        digests = [hashlib.sha256(k).hexdigest() for k in kept]
        numbers = [pa.array(c, pa.int64()) for c in (sizes, removed, runs)]
        return pa.Table.from_arrays(
            [rows.column("doc_id").cast(pa.int64()), *numbers, pa.array(digests, pa.string())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
        )

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    rows = with_row_numbers(docs.select("doc_id", "text")).select("row", "document.doc_id", "document.text")
    return _with_repeats(rows, plan, finish, schema)


def remove_repeats(docs: DataFrame, plan: RepeatSearch = RepeatSearch(), in_files: bool = False) -> DataFrame:
    """The documents without their repeated passages, with all columns and ``n_chars`` brought up to date.

    A character that loses a part of its bytes goes as a whole. Documents of which nothing
    but white space is left go, unless they were blank before. ``in_files`` is as in
    ``with_row_numbers``.
    """
    names = docs.columns
    held = with_row_numbers(docs, in_files).select("row", "document.doc_id", "document.text", F.col("document").dropFields("text").alias("document"))

    def finish(rows: pa.Table, kept: list[bytes], removed: list[int], runs: list[int]) -> pa.Table:
        texts = [k.decode("utf-8", "ignore") if r else t.as_py() for k, r, t in zip(kept, removed, rows.column("text"))]
        stays = pa.array([not r or bool(t.strip()) for t, r in zip(texts, removed)], pa.bool_())
        out = pa.Table.from_arrays([rows.column("document"), pa.array(texts, pa.string())], names=["document", "text"])
        return out.filter(stays)

    schema = held.select("document", "text").schema
    left = _with_repeats(held, plan, finish, schema)
    current = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*[current[c].alias(c) if c in current else F.col("document")[c].alias(c) for c in names])


def _cut_out(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The bytes outside the spans, which are in order, and the number of separate spans."""
    kept, at, runs = [], 0, 0
    for start, end in spans:
        if start > at or not runs:
            runs += 1
            kept.append(text[at:start])
        at = max(at, end)
    return b"".join([*kept, text[at:]]), runs
