"""Document fingerprints that tell how far two versions of a text differ.

A fingerprint is an invertible Bloom lookup table of the text's paragraph digests. Taking
one table from another cancels the paragraphs both versions have; peeling cells that hold
a single digest recovers the others. If the versions differ in more paragraphs than the
table can hold, larger tables are tried until one can be peeled.

A paragraph ends at a line end. Inside long lines it also ends at words chosen by their
hash, so that an edit changes only the paragraphs around it.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from basketry.llm.textarrays import blocks, mix64, span_hashes, text_bytes, word_spans

# A fingerprint has this many cells in each of its three parts.
PART_CELLS = 8
PARTS = 3

# One word in this many ends a paragraph.
WORDS_PER_PARAGRAPH = 6


def paragraph_digests(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digests of the paragraphs of each text and n + 1 bounds; repeats in a text get digests of their own."""
    starts, ends, bounds = word_spans(data, offsets)
    words = span_hashes(data, starts, ends)
    lines = np.concatenate(([0], np.cumsum(data == 0x0A)))[starts]
    closes = words % np.uint64(WORDS_PER_PARAGRAPH) == 0
    opens = np.ones(words.size, dtype=bool)
    opens[1:] = closes[:-1] | (lines[1:] != lines[:-1])
    opens[bounds[:-1][bounds[:-1] < words.size]] = True
    first = np.flatnonzero(opens)
    last = np.append(first[1:], words.size)
    # Words one after the other; the white space between them does not matter.
    weight = mix64(np.arange(words.size, dtype=np.uint64) - np.repeat(first, last - first).astype(np.uint64))
    digests = mix64(np.add.reduceat(words * (weight | np.uint64(1)), first)) if first.size else words
    text_bounds = np.searchsorted(first, bounds)
    owner = np.repeat(np.arange(bounds.size - 1), np.diff(text_bounds))
    order = np.lexsort((digests, owner))
    d, o = digests[order], owner[order]
    new = np.ones(d.size, dtype=bool)
    new[1:] = (d[1:] != d[:-1]) | (o[1:] != o[:-1])
    at = np.arange(d.size)
    repeat = at - np.maximum.accumulate(np.where(new, at, 0))
    return np.where(repeat > 0, mix64(d + repeat.astype(np.uint64)), d), text_bounds


class Tables:
    """Lookup tables of many texts, ``cells`` in each of three parts for each text."""

    def __init__(self, digests: np.ndarray, bounds: np.ndarray, cells: int, seed: int = 0):
        self.cells, self.seed = cells, seed
        size = (bounds.size - 1) * PARTS * cells
        self.count = np.zeros(size, dtype=np.int64)
        self.keys = np.zeros(size, dtype=np.uint64)
        self.checks = np.zeros(size, dtype=np.uint64)
        self.change(digests, np.repeat(np.arange(bounds.size - 1), np.diff(bounds)), np.ones(digests.size, dtype=np.int64))

    def change(self, digests: np.ndarray, owner: np.ndarray, by: np.ndarray) -> np.ndarray:
        """Add digests to their texts' tables, or take them out where ``by`` is -1; returns the cells."""
        check = self.check(digests)
        cells = []
        for part in range(PARTS):
            cell = mix64(digests + np.uint64(1 + part + PARTS * self.seed)) % np.uint64(self.cells)
            at = (owner * PARTS + part) * self.cells + cell.astype(np.int64)
            np.add.at(self.count, at, by)
            np.bitwise_xor.at(self.keys, at, digests)
            np.bitwise_xor.at(self.checks, at, check)
            cells.append(at)
        return np.concatenate(cells)

    @staticmethod
    def check(digests: np.ndarray) -> np.ndarray:
        return mix64(digests ^ np.uint64(0x5DEECE66D)) & np.uint64(0xFFFFFFFF)

    def minus(self, other: Tables) -> Tables:
        out = Tables(np.zeros(0, np.uint64), np.zeros(self.count.size // (PARTS * self.cells) + 1, np.int64), self.cells, self.seed)
        out.count, out.keys, out.checks = self.count - other.count, self.keys ^ other.keys, self.checks ^ other.checks
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray]:
        """Per text the number of digests recovered, and whether those were all."""
        n = self.count.size // (PARTS * self.cells)
        found = np.zeros(n, dtype=np.int64)
        single = np.flatnonzero(np.abs(self.count) == 1)
        while True:
            pure = single[self.check(self.keys[single]) == self.checks[single]]
            if not pure.size:
                break
            owner = pure // (PARTS * self.cells)
            # A digest may be alone in more than one of its cells.
            _, once = np.unique(self.keys[pure] ^ mix64(owner.astype(np.uint64)), return_index=True)
            pure, owner = pure[once], owner[once]
            found += np.bincount(owner, minlength=n)
            touched = self.change(self.keys[pure], owner, -self.count[pure])
            single = touched[np.abs(self.count[touched]) == 1]
        left = (self.count != 0) | (self.keys != 0)
        return found, ~left.reshape(n, -1).any(axis=1)

    def written(self) -> list[str]:
        """Each text's table as text: counts, keys and checks of its cells."""
        n = self.count.size // (PARTS * self.cells)
        parts = [self.count.astype("<i4"), self.keys.astype("<u8"), self.checks.astype("<u4")]
        rows = np.concatenate([p.reshape(n, -1).view(np.uint8).reshape(n, -1) for p in parts], axis=1) if n else np.zeros((0, 1), np.uint8)
        return [base64.b64encode(row.tobytes()).decode() for row in rows]


def _chosen(digests: np.ndarray, bounds: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(bounds)[rows]
    out = np.concatenate(([0], np.cumsum(sizes)))
    return digests[np.arange(out[-1]) + np.repeat(bounds[:-1][rows] - out[:-1], sizes)], out


def likeness(one: tuple[np.ndarray, np.ndarray], other: tuple[np.ndarray, np.ndarray], tables: tuple[Tables, Tables]) -> np.ndarray:
    """For each pair of texts the share of their paragraphs that both have; two empty texts are alike."""
    total = np.diff(one[1]) + np.diff(other[1])
    apart, done = tables[0].minus(tables[1]).peel()
    cells, seed, rows = tables[0].cells, 0, np.flatnonzero(~done)
    while rows.size:
        cells, seed = 4 * cells, seed + 1
        again = [Tables(*_chosen(*side, rows), cells, seed) for side in (one, other)]
        found, done = again[0].minus(again[1]).peel()
        apart[rows[done]] = found[done]
        rows = rows[~done]
    return 1.0 - apart / np.maximum(total, 1)


def compare_versions(
    versions: DataFrame, text: str = "text", edited: str = "edited", other: str = "next", keep: dict[str, Column] | None = None
) -> DataFrame:
    """Fingerprints of a text and its edited version, and how near they and another text are.

    ``doc_id``, the columns of ``keep``, then ``fingerprint, edited_fingerprint,
    near_edited, near_next``, one row per row. Null texts count as empty; equal texts have equal fingerprints; repeated rows and null
    ids are kept; other columns are not read.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text_bytes(batch.column(c)) for c in (text, edited, other)]
            sizes = np.concatenate(([0], np.cumsum(sum(np.diff(o) for _, o in texts))))
            prints: list[list[str]] = [[], []]
            near: list[list[np.ndarray]] = [[np.zeros(0)], [np.zeros(0)]]
            for a, b in blocks(sizes, 1 << 21):
                sides = [paragraph_digests(d[o[a] : o[b]], o[a : b + 1] - o[a]) for d, o in texts]
                tables = [Tables(*side, PART_CELLS) for side in sides]
                for k in (0, 1):
                    prints[k] += tables[k].written()
                    near[k].append(likeness(sides[0], sides[k + 1], (tables[0], tables[k + 1])))
            columns = [batch.column(c) for c in kept] + [pa.array(p, pa.string()) for p in prints] + [pa.array(np.concatenate(x)) for x in near]
            yield pa.RecordBatch.from_arrays(columns, [*kept, "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    read = versions.select("doc_id", *[c.alias(name) for name, c in (keep or {}).items()], text, edited, other)
    kept = read.columns[:-3]
    kinds = ", ".join(f"{name} {kind}" for name, kind in read.dtypes[:-3])
    return read.mapInArrow(compare, f"{kinds}, fingerprint string, edited_fingerprint string, near_edited double, near_next double")
