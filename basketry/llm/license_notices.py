"""Licenses that texts name, in set phrases or in short notices with typing errors.

A notice may differ from its model wording by a few characters. Cut into one piece more
than the errors allowed, it still holds one piece unaltered, so every notice is found near
an exact occurrence of such a piece. All pieces of all notices are looked for at once.
Around each one found, approximate matching confirms the notice and gives its extent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words of phrases that name a license wherever they follow each other.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]

# Common wording of short notices, without punctuation, by the license that they stand for.
NOTICES = [
    ("mit", "released under the mit license"),
    ("mit", "licensed under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("apache-2", "licensed under the apache license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("gpl-2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "licensed under the gnu general public license version 3"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2 0"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
]

_PLACE = pa.struct([("label", pa.string()), ("word", pa.int64())])
_NOTICE = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("last_word", pa.int64()), ("errors", pa.int64()), ("likeness", pa.float64()), ("text", pa.string())])
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("phrases", pa.list_(_PLACE)), ("notices", pa.list_(_NOTICE))])

# Letters, digits and all characters beyond ASCII form words; A-Z count as a-z.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


@dataclass(frozen=True)
class _Model:
    """A notice, the errors it may have and the pattern that allows them."""

    label: str
    size: int
    errors: int
    pattern: regex.Pattern


class _Finder:
    """Finds notices in texts whose words are joined by one space."""

    def __init__(self, notices: list[tuple[str, str]], letters_per_error: int):
        self.models: list[_Model] = []
        pieces: dict[str, list[tuple[int, int]]] = {}
        for k, (label, notice) in enumerate(notices):
            errors = len(notice) // letters_per_error
            # The spaces at its ends keep a match from taking letters of the words around it.
            spaced = f" {notice} "
            self.models.append(_Model(label, len(notice), errors, regex.compile(f"(?b)(?:{regex.escape(spaced)}){{e<={errors}}}")))
            cuts = [len(spaced) * i // (errors + 1) for i in range(errors + 2)]
            for a, b in zip(cuts, cuts[1:]):
                pieces.setdefault(spaced[a:b], []).append((k, a))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, (len(piece), places))
        self.pieces.make_automaton()
        # Copies of a notice with the same surroundings are matched once.
        self.best = lru_cache(maxsize=1 << 14)(self._best)

    def _best(self, k: int, window: str) -> tuple[int, int, int] | None:
        found = self.models[k].pattern.search(window)
        return found and (*found.span(), sum(found.fuzzy_counts))

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Start, end, errors and number of each notice; of overlapping ones the one with the fewest errors for its length."""
        starts: dict[int, list[int]] = {}
        for end, (size, places) in self.pieces.iter(text):
            for k, at in places:
                starts.setdefault(k, []).append(end + 1 - size - at)
        found = set()
        for k, expected in starts.items():
            model, last = self.models[k], None
            for start in sorted(set(expected)):
                if last is not None and start <= last + model.errors:
                    continue
                # Pieces of one notice expect its start at most as far apart as it has errors.
                last, low = start, max(0, start - model.errors)
                hit = self.best(k, text[low : start + model.size + 2 + 2 * model.errors])
                if hit:
                    found.add((low + hit[0], low + hit[1], hit[2], k))
        kept: list[tuple[int, int, int, int]] = []
        for hit in sorted(found):
            worth = hit[2] / self.models[hit[3]].size
            if kept and hit[0] < kept[-1][1] - 1:
                if worth < kept[-1][2] / self.models[kept[-1][3]].size:
                    kept[-1] = hit
            else:
                kept.append(hit)
        return kept


def _phrase_places(text: str, phrase: str) -> Iterator[int]:
    """Places of the words of ``phrase`` in ``text``, which has a space at both ends."""
    at = text.find(f" {phrase} ")
    while at >= 0:
        yield at
        at = text.find(f" {phrase} ", at + 1)


def find_licenses(
    docs: DataFrame, phrases: list[tuple[str, str]] = PHRASES, notices: list[tuple[str, str]] = NOTICES, letters_per_error: int = 12
) -> DataFrame:
    """``doc_id, n_words, phrases, notices`` of each document row.

    ``phrases`` lists each place where the words of a phrase follow each other exactly, by
    the number of its first word (from 0). ``notices`` lists the notices found with at most
    one error for every ``letters_per_error`` characters: their first and last words, the
    errors, the share of characters without one, and the text as it stands. A notice's text
    is lower-cased and has single spaces between words. Null and empty texts have no words.
    Repeated rows and null ids are kept; other columns are not read.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = _Finder(notices, letters_per_error)
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
                words = (raw.as_py() or b"").translate(_FOLD).split()
                text = f" {b' '.join(words).decode()} "
                places = [(at, label) for label, phrase in phrases for at in _phrase_places(text, phrase)]
                hits = finder.find(text)
                # A space stands before each word, so the spaces up to a place number its word.
                spaces = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), dtype="<u4") == 32) if places or hits else None
                word = lambda at: int(np.searchsorted(spaces, at, side="right")) - 1
                exact = [{"label": label, "word": word(at)} for at, label in sorted(places)]
                near = []
                for start, end, errors, k in hits:
                    model, own = finder.models[k], text[start:end]
                    first, last = start + len(own) - len(own.lstrip()), end - len(own) + len(own.rstrip())
                    near.append({
                        "label": model.label, "first_word": word(first), "last_word": word(last - 1),
                        "errors": errors, "likeness": 1 - errors / model.size, "text": own.strip(),
                    })
                rows.append({"doc_id": doc_id, "n_words": len(words), "phrases": exact, "notices": near})
            yield pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)

    schema = (
        "doc_id long, n_words long, phrases array<struct<label: string, word: long>>, notices array<struct<label: string, "
        "first_word: long, last_word: long, errors: long, likeness: double, text: string>>"
    )
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(scan, schema)


def license_labels(docs: DataFrame) -> DataFrame:
    """Licenses of each document: from set phrases alone, and with the notices that have errors.

    ``score`` is 1 for a set phrase, else the likeness of the best notice, else 0.
    """
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    base, near = F.col("phrases.label"), F.col("notices.label")
    return find_licenses(docs).select(
        "doc_id", "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, near)).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.likeness"), F.lit(0.0))).alias("score"),
        "notices",
    )
