"""Token counts and BPE codes against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from basketry.llm.bpe import TreeCodec, decode_documents, encode_documents, round_trip_digests
from basketry.llm.token_counts import MergeCounter, count_tokens

WORD_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTE_FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

ODD_TEXTS = [
    "",
    " ",
    "  \n\n  two  spaces\t\ttab   nbsp em \x1c\x85 x",
    "It's they'RE we'll 'tis ''' I'd've 12345 ²³ ½ x_y",
    "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa!!!!!!!!!!!!!!!!!!!!!!!!!'s",
    "<|endoftext|> middle<|startoftext|><|endoftext|>",
    "ΑΣ ΣΑΣ İstanbul ßtraße ŒUVRE Å é 日本語テキスト 🙂🙂 नमस्ते",
    "école ñandú\r\n\r\nÜBER",
]


def _random_texts(n: int) -> list[str]:
    rng = random.Random(5)
    signs = ["a", "e", "th", "ing", "Qu", " ", "  ", "\n", "'", "'s", "'re", "!", "--", "7", "42", "é", "ß", "\t", "x" * 30]
    return ["".join(rng.choices(signs, k=rng.randrange(1, 400))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> list[str]:
    return ODD_TEXTS + _random_texts(150) + ["thanedblereation" * 700, "\n" * 3000 + "x" * 5000]


def test_counts_equal_the_library(texts):
    library = Tokenizer.from_file(WORD_FILE)
    expected = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert MergeCounter(WORD_FILE).counts(texts) == expected


@pytest.mark.parametrize(("leaf_chars", "leaf_bytes"), [(8192, 256), (7, 4), (40, 16)])
def test_codes_equal_the_library_for_any_leaf_size(texts, leaf_chars, leaf_bytes):
    library = Tokenizer.from_file(BYTE_FILE)
    codec = TreeCodec(BYTE_FILE, leaf_chars, leaf_bytes)
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        assert codec.encode(text) == expected.ids
        assert codec.decode(expected.ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_document_jobs(spark):
    rows = [(1, "Some text, some more", "en"), (2, None, "en"), (None, "", None), (1, "Some text, some more", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    counted = {(r.doc_id, r.n_bytes, r.over_limit) for r in count_tokens(docs, WORD_FILE, limit=4).collect()}
    assert counted == {(1, 20, True), (2, 0, False), (None, 0, False)}
    encoded = encode_documents(docs, BYTE_FILE)
    assert sorted(r.text for r in decode_documents(encoded, BYTE_FILE).collect()) == ["", "", *[rows[0][1]] * 2]
    digests = round_trip_digests(docs, BYTE_FILE).collect()
    assert len(digests) == 4
    assert {r.decoded_sha256 for r in digests if r.doc_id == 1} == {hashlib.sha256(rows[0][1].encode()).hexdigest()}
    assert count_tokens(docs.limit(0), WORD_FILE).count() == 0
