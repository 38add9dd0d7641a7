"""Token counts of whole texts by rank-synchronous merging of arrays.

The distinct pre-tokens of a batch lie end to end in one array of symbols. In each step
every pre-token applies its lowest-ranked pair, all at once; a pre-token without a pair to
merge is finished, and its remaining symbols are its tokens. Counts of pre-tokens met
before are looked up, within a bound on the memory they take.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.pretokens import Splitter, byte_characters

# Pre-tokens whose counts a worker keeps, and characters of text it splits at a time.
MOST_KEPT = 250_000
PART_CHARS = 1 << 20

_NONE = np.iinfo(np.int32).max


class MergeCounter:
    """Counts tokens with the merge ranks of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        self.splitter = Splitter(path)
        model = self.splitter.spec["model"]
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        letters = byte_characters()
        self.inner = np.array([vocab[c] for c in letters], dtype=np.int64)
        self.last = np.array([vocab[c + end] for c in letters], dtype=np.int64)
        self.size = len(vocab) + 1
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys = keys[order]
        self.ranks = order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], dtype=np.int64)
        self.known: dict[str | bytes, int] = {}

    def merge(self, words: list[bytes]) -> np.ndarray:
        """The number of tokens of each pre-token."""
        lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        data = np.frombuffer(b"".join(words), dtype=np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths)
        symbols[ends[lengths > 0] - 1] = self.last[data[ends[lengths > 0] - 1]]
        owner = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        while symbols.size > 1:
            rank = self._pair_ranks(symbols, owner)
            first = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            lowest = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.append(first, owner.size))
            counts[owner[first]] = sizes
            going = np.repeat(lowest < _NONE, sizes)
            chosen = going & (rank == np.repeat(lowest, sizes))
            chosen = _every_other(chosen)
            symbols[chosen] = self.merged[rank[chosen]]
            kept = going.copy()
            kept[1:] &= ~chosen[:-1]
            symbols, owner = symbols[kept], owner[kept]
        if symbols.size:
            counts[owner] = 1
        return counts

    def _pair_ranks(self, symbols: np.ndarray, owner: np.ndarray) -> np.ndarray:
        """For each symbol the rank of the pair it opens; the highest number if there is none."""
        rank = np.full(symbols.size, _NONE, dtype=np.int32)
        pair = symbols[:-1] * self.size + symbols[1:]
        at = np.minimum(np.searchsorted(self.keys, pair), self.keys.size - 1)
        found = (self.keys[at] == pair) & (owner[1:] == owner[:-1])
        rank[:-1][found] = self.ranks[at[found]]
        return rank

    def counts(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text; special strings in a text count as one token."""
        if len(self.known) > MOST_KEPT:
            self.known.clear()
        found, special = [], []
        for text in texts:
            parts = self.splitter.parts(text)
            plain = [p for p in parts if p not in self.splitter.special]
            special.append(len(parts) - len(plain))
            found.append([w for p in plain for w in self.splitter.pieces(p)] if len(plain) != 1 else self.splitter.pieces(plain[0]))
        new = [w for w in set(chain.from_iterable(found)) if w not in self.known]
        if new:
            sizes = self.merge([w if isinstance(w, bytes) else w.encode() for w in new])
            self.known.update(zip(new, sizes.tolist()))
        return [n + sum(map(self.known.__getitem__, words)) for n, words in zip(special, found)]


def _every_other(chosen: np.ndarray) -> np.ndarray:
    """In a run of chosen neighbours, which overlap, keep the first, third and so on."""
    at = np.flatnonzero(chosen)
    if at.size < 2:
        return chosen
    opens = np.concatenate(([True], at[1:] != at[:-1] + 1))
    run_start = np.maximum.accumulate(np.where(opens, at, 0))
    out = np.zeros_like(chosen)
    out[at[(at - run_start) % 2 == 0]] = True
    return out


@lru_cache(maxsize=2)
def _counter(path: str) -> MergeCounter:
    return MergeCounter(path)


def text_parts(column: pa.Array, most_chars: int = PART_CHARS) -> Iterator[list[str]]:
    """The texts of a column in lists of bounded total length; null is an empty text."""
    part, size = [], 0
    for value in column:
        text = value.as_py() or ""
        if part and size + len(text) > most_chars:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` of each document row.

    Counts are those of the tokenizers library for the whole text without added special
    tokens. A null or empty text has 0 bytes and 0 tokens; repeated rows and null ids are
    kept; other columns are not read. The tokenizer file must be readable on every worker.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_path)
        for batch in batches:
            numbers = [n for part in text_parts(batch.column("text")) for n in counter.counts(part)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(numbers, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    read = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    kind = dict(docs.dtypes)["doc_id"]
    counted = read.mapInArrow(count, f"doc_id {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
