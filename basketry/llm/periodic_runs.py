"""Stretches of a text that repeat a few words over and over, and the text without the repeats.

A run is a stretch of consecutive words in which words ``period`` apart are equal, with the
smallest such period, that cannot be made longer on either side. Any run that repeats often
enough holds, for its period q, a point of the grid 0, 2q, 4q, ... from which q words equal
the next q. Those points are the candidates, in all about n log n of them for n words.
Most differ within a few words. The rest are extended to both sides by comparing places in
a grammar of the words (`recompression`).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.recompression import Grammar
from basketry.llm.textarrays import blocks, mix64, span_hashes, text_bytes, word_spans

_SEPARATOR = np.uint64(0xC2B2AE3D27D4EB4F)
_RUN = pa.struct([(c, pa.int64()) for c in ("start", "length", "period")])
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


@dataclass(frozen=True)
class RunRule:
    """A run has at least ``least_words`` words and ``least_repeats`` times its period.

    ``least_repeats`` must be 4 or more, so that the grid of candidates misses none.
    """

    least_words: int = 6
    least_repeats: int = 4


def _candidates(symbols: np.ndarray, longest: int, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Grid points and periods up to ``longest``, about ``size`` at a time, smallest periods first."""
    period = 1
    while period <= longest:
        last = int(min(longest, period + max(0, 2 * size * period // symbols.size)))
        periods = np.arange(period, last + 1)
        counts = (symbols.size - periods - 1) // (2 * periods) + 1
        q = np.repeat(periods, counts)
        nth = np.arange(q.size) - np.repeat(np.cumsum(counts) - counts, counts)
        yield nth * 2 * q, q
        period = last + 1


def find_runs(symbols: np.ndarray, longest: int, rule: RunRule = RunRule()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of all runs with periods up to ``longest``, by start, then period.

    ``symbols`` must begin and end with a symbol that stands nowhere else.
    """
    n = symbols.size
    forward = backward = None
    found = np.zeros((3, 0), dtype=np.int64)
    covered = np.arange(n)
    for at, q in _candidates(symbols, longest, max(n, 1 << 16)):
        for k in range(4):
            # The first words of the window must equal those one period on; shorter windows end earlier.
            same = (k >= q) | (symbols[np.minimum(at + k, n - 1)] == symbols[np.minimum(at + q + k, n - 1)])
            at, q = at[same], q[same]
        # A window inside a known run has that run's period, or a multiple of it.
        new = covered[at] < np.minimum(at + 2 * q, n)
        at, q = at[new], q[new]
        if not at.size:
            continue
        if forward is None:
            forward, backward = Grammar(symbols), Grammar(symbols[::-1].copy())
        end = at + q + forward.common(at, at + q)
        start = at - backward.common(n - at, n - at - q)
        long = end - start >= np.maximum(rule.least_words, rule.least_repeats * q)
        if not long.any():
            continue
        every = np.concatenate([found, np.stack([start[long], end[long], q[long]])], axis=1)
        every = every[:, np.lexsort(every[::-1])]
        # Of equal stretches the one with the smallest period counts.
        found = every[:, np.concatenate(([True], (every[:2, 1:] != every[:2, :-1]).any(axis=0)))]
        np.maximum.at(covered, found[0], found[1])
        covered = np.maximum.accumulate(covered)
    start, end, period = found
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _runs_of_block(data: np.ndarray, offsets: np.ndarray, rule: RunRule) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text of a block."""
    starts, ends, bounds = word_spans(data, offsets)
    sizes = np.diff(bounds)
    # Texts stand one after the other with a different separator before and after each.
    docs = np.repeat(np.arange(sizes.size), sizes)
    place = np.arange(starts.size) + docs + 1
    symbols = mix64(np.arange(starts.size + sizes.size + 1, dtype=np.uint64) ^ _SEPARATOR)
    symbols[place] = span_hashes(data, starts, ends)
    start, length, period = find_runs(symbols, int(sizes.max(initial=0)) // rule.least_repeats, rule)
    owner = np.searchsorted(bounds[1:] + np.arange(1, sizes.size + 1), start, side="right")
    dropped = np.zeros(starts.size + 1, dtype=np.int64)
    first = start - owner - 1
    np.add.at(dropped, first + period, 1)
    np.add.at(dropped, first + length, -1)
    kept = np.cumsum(dropped)[:-1] == 0
    runs = pa.StructArray.from_arrays([pa.array(c) for c in (first - bounds[owner], length, period)], fields=list(_RUN))
    cuts = np.searchsorted(owner, np.arange(sizes.size + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(cuts, runs), _joined_words(data, starts, ends, bounds, kept)


def _joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    raw, texts = data.tobytes(), []
    whole = np.logical_and.reduceat(np.append(kept, True), np.minimum(bounds[:-1], kept.size)) if bounds.size > 1 else []
    for a, b, all_kept in zip(bounds[:-1].tolist(), bounds[1:].tolist(), whole):
        if a == b:
            texts.append(b"")
        elif all_kept:
            texts.append(b" ".join(raw[starts[a] : ends[b - 1]].split()))
        else:
            at = np.flatnonzero(kept[a:b]) + a
            texts.append(b" ".join([raw[s:e] for s, e in zip(starts[at].tolist(), ends[at].tolist())]))
    return pa.array(texts, pa.binary()).cast(pa.string())


def periodic_runs(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """``doc_id, runs, collapsed`` of each document row.

    Words end at ASCII white space. ``runs`` lists each run's start (words from 0), length
    and period, by start, then period. ``collapsed`` is the text, words joined by one space,
    without the words that any run holds after its first period. Null, empty and blank texts
    have no runs and an empty collapsed text. Repeated rows and null ids are kept; other
    columns are not read. Each text is worked on whole, in one task.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            for a, b in blocks(offsets):
                runs, collapsed = _runs_of_block(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], rule)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id")[a:b], runs, collapsed], schema=_SCHEMA)

    schema = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)


def run_digests(docs: DataFrame, rule: RunRule = RunRule()) -> DataFrame:
    """Of each document: its number of runs, the run that repeats most, and digests of runs and collapsed text.

    ``start, length, period, exponent_milli`` describe the run with the greatest length for
    its period, ties to the smallest start, then period; they are null without a run.
    """
    # Quotients of integers below 2^26 differ by more than the rounding of a double.
    ranked = F.transform("runs", lambda r: F.struct((r.length / r.period).alias("times"), (-r.start).alias("s"), (-r.period).alias("p"), r.length.alias("length")))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    best = periodic_runs(docs, rule).withColumn("best", F.array_max(ranked))
    return best.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("best.s")).alias("start"),
        F.col("best.length").alias("length"),
        (-F.col("best.p")).alias("period"),
        F.expr("1000 * best.length div -best.p").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
