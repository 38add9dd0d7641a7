"""Splitting texts into the pieces that a byte-level BPE tokenizer encodes on their own.

Most texts hold only Latin letters and common signs, for which a compiled pattern gives
the same pieces as the tokenizer's own normaliser and splitter at a fraction of the time.
Any other text goes through the tokenizer's own steps.
"""

from __future__ import annotations

import json
import re

import regex
from tokenizers import Tokenizer

# Latin letters, signs and digits whose classes agree in all Unicode versions, and common punctuation.
_COMMON = re.compile(r"[\t-\r\x20-\x7e\xa1-\xac\xae-ɏ‐-‧‰-⁞€]*")


def byte_characters() -> list[str]:
    """The character by which byte-level vocabularies write each of the 256 bytes.

    Printable Latin-1 characters stand for themselves; the others take the characters
    from U+0100 on, in order.
    """
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class Splitter:
    """The pre-tokens of a tokenizer file, as UTF-8 text or raw bytes, and its special strings."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        with open(path, encoding="utf-8") as f:
            self.spec = json.load(f)
        self.special = {t["content"]: t["id"] for t in self.spec.get("added_tokens", [])}
        names = sorted(self.special, key=len, reverse=True)
        self._special = re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None
        self.byte_of = {c: b for b, c in enumerate(byte_characters())}
        steps = self.spec["pre_tokenizer"].get("pretokenizers", [self.spec["pre_tokenizer"]])
        split = next((s for s in steps if s["type"] == "Split"), None)
        # Without a pattern of its own, the byte-level step splits by this public one.
        pattern = split["pattern"]["Regex"] if split else r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
        self.find = regex.compile(pattern).findall
        self.lowers = '"Lowercase"' in json.dumps(self.spec.get("normalizer"))

    def parts(self, text: str) -> list[str]:
        """The text cut at special strings, which stand as parts of their own."""
        if self._special is None or "<" not in text and not any(s in text for s in self.special):
            return [text]
        return [p for p in self._special.split(text) if p]

    def is_common(self, text: str) -> bool:
        return _COMMON.fullmatch(text) is not None

    def slow_pieces(self, text: str) -> list[bytes]:
        """The pieces by the tokenizer's own normaliser and splitter, as bytes."""
        if self.tokenizer.normalizer is not None:
            text = self.tokenizer.normalizer.normalize_str(text)
        found = self.tokenizer.pre_tokenizer.pre_tokenize_str(text)
        return [bytes(map(self.byte_of.__getitem__, piece)) for piece, _ in found if piece]

    def pieces(self, text: str) -> list[str] | list[bytes]:
        """The pieces of a part without special strings: text for common texts, else bytes."""
        if self.is_common(text):
            return self.find(text.lower() if self.lowers else text)
        return self.slow_pieces(text)
