"""BPE encoding and decoding of whole texts by tree concatenation.

A long text is halved until its parts are short. Parts are encoded on their own and put
together again pairwise: around each join, a window that grows until both sides agree is
encoded anew, so the result is that of the whole text. The same is done twice: for the
cut into pre-tokens, and inside a single pre-token of great length, such as a long run of
letters, where encoding in one go would be slow.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.pretokens import Splitter, byte_characters
from basketry.llm.token_counts import text_parts

# A part of this many characters is split in one go, and so many bytes are encoded in one go.
LEAF_CHARS = 8192
LEAF_BYTES = 256

# Pre-tokens whose ids a worker keeps.
MOST_KEPT = 200_000

# Cutting a text can change the two pre-tokens next to the cut, so that many more must agree.
UNSURE = 2


class TreeCodec:
    """Encodes and decodes with a byte-level BPE tokenizer file."""

    def __init__(self, path: str, leaf_chars: int = LEAF_CHARS, leaf_bytes: int = LEAF_BYTES):
        self.splitter = Splitter(path)
        self.leaf_chars, self.leaf_bytes = leaf_chars, leaf_bytes
        self.letters = byte_characters()
        vocab = self.splitter.spec["model"]["vocab"]
        size = 1 + max([*vocab.values(), *self.splitter.special.values()])
        self.ids = list(range(size))
        self.digits = list(map(str, self.ids))
        self.content = [b""] * size
        for token, i in vocab.items():
            self.content[i] = bytes(map(self.splitter.byte_of.__getitem__, token)) if all(c in self.splitter.byte_of for c in token) else token.encode()
        for token, i in self.splitter.special.items():
            self.content[i] = token.encode()
        self.known: dict[str | bytes, tuple[int, ...]] = {}

    # Pre-tokens

    def split(self, text: str) -> list:
        """The pre-tokens of a text without special strings."""
        if not self.splitter.is_common(text):
            return self.splitter.slow_pieces(text)
        return self._split(text)

    def _split(self, text: str) -> list[str]:
        if len(text) <= self.leaf_chars:
            return self.splitter.find(text)
        half = len(text) // 2
        return self._join_pieces(self._split(text[:half]), self._split(text[half:]))

    def _join_pieces(self, left: list[str], right: list[str]) -> list[str]:
        width = 2 * UNSURE
        while width < max(len(left), len(right)):
            here, there = left[-width:], right[:width]
            window = self.splitter.find("".join(here) + "".join(there))
            agreed = there[-UNSURE - 1 :]
            if len(there) == width and window[-UNSURE - 1 :] == agreed and window[0] == here[0]:
                left[-width:] = window
                left.extend(right[width:])
                return left
            width *= 2
        return self.splitter.find("".join(left) + "".join(right))

    # Tokens of one pre-token

    def _encode_bytes(self, data: bytes) -> list[int]:
        return [t.id for t in self.splitter.tokenizer.model.tokenize("".join(map(self.letters.__getitem__, data)))]

    def _encode_piece(self, data: bytes) -> list[int]:
        if len(data) <= self.leaf_bytes:
            return self._encode_bytes(data)
        half = len(data) // 2
        return self._join_tokens(self._encode_piece(data[:half]), self._encode_piece(data[half:]))

    def _agree(self, a: int, b: int) -> bool:
        """Whether two tokens can be neighbours: their joined bytes encode to just them."""
        return self._encode_bytes(self.content[a] + self.content[b]) == [a, b]

    def _join_tokens(self, left: list[int], right: list[int]) -> list[int]:
        if self._agree(left[-1], right[0]):
            return left + right
        width = 2
        while True:
            here, there = left[-width:], right[:width]
            window = self._encode_bytes(b"".join(map(self.content.__getitem__, here + there)))
            before, after = left[:-width], right[width:]
            if (not before or self._agree(before[-1], window[0])) and (not after or self._agree(window[-1], after[0])):
                return before + window + after
            width *= 2

    # Texts

    def encode(self, text: str) -> list[int]:
        """The token ids of a whole text; special strings in it become their own tokens."""
        known, special = self.known, self.splitter.special
        if len(known) > MOST_KEPT:
            known.clear()
        ids: list[int] = []
        for part in self.splitter.parts(text):
            if part in special:
                ids.append(special[part])
                continue
            pieces = self.split(part)
            for piece in set(pieces):
                if piece in known:
                    continue
                data = piece if isinstance(piece, bytes) else piece.encode()
                known[piece] = tuple(map(self.ids.__getitem__, self._encode_piece(data)))
            ids.extend(chain.from_iterable(map(known.__getitem__, pieces)))
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of token ids, special tokens included."""
        return b"".join(map(self.content.__getitem__, ids)).decode("utf-8", "replace")

    def written(self, ids: list[int]) -> str:
        """The ids as decimal numbers joined by commas."""
        return ",".join(map(self.digits.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(path: str) -> TreeCodec:
    return TreeCodec(path)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, token_ids`` of each document row, for whole texts.

    The ids are those of the tokenizers library without added special tokens. A null or
    empty text has no ids; repeated rows and null ids are kept; other columns are not
    read. The tokenizer file must be readable on every worker.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_path)
        for batch in batches:
            at = 0
            for part in text_parts(batch.column("text")):
                ids = pa.array([codec.encode(text) for text in part], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(at, len(part)), ids], ["doc_id", "token_ids"])
                at += len(part)

    kind = dict(docs.dtypes)["doc_id"]
    return docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, token_ids array<int>")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, token_ids``; null or no ids give an empty text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_path)
        for batch in batches:
            texts = pa.array([codec.decode(ids.as_py() or []) for ids in batch.column("token_ids")], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), texts], ["doc_id", "text"])

    kind = dict(encoded.dtypes)["doc_id"]
    return encoded.select("doc_id", "token_ids").mapInArrow(decode, f"doc_id {kind}, text string")


def round_trip_digests(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Encode and decode each text in one pass and return digests of both results.

    ``doc_id, n_tokens, ids_sha256, decoded_sha256``: enough to compare with another
    encoder, without moving the ids. Odd rows are treated as in `encode_documents`.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(tokenizer_path)
        for batch in batches:
            sizes, ids_digests, text_digests = [], [], []
            for text in chain.from_iterable(text_parts(batch.column("text"))):
                ids = codec.encode(text)
                sizes.append(len(ids))
                ids_digests.append(hashlib.sha256(codec.written(ids).encode()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids).encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInArrow(digest, schema)
