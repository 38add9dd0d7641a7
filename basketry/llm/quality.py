"""Document quality by co-training two classifiers on different views of a document.

One classifier sees the text's content, the other its metadata: source, language, stated
length and layout. Starting from labelled documents, each labels the unlabelled ones it is
sure of for the other, over a few rounds. Both are then calibrated together on labelled
documents that neither was trained on, and their sum scores every document.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.fitting import fit_logistic, log_odds, predict
from basketry.llm.textarrays import FOLDED_CODES, blocks, span_hashes, text_bytes, word_spans
from basketry.llm.toxicity import is_held_out

# Labelled documents of each class and unlabelled documents that the model is fitted on.
SAMPLE_PER_CLASS = 2000
UNLABELLED = 4000

# Kinds of bytes: every byte has one, and their shares describe a text.
KINDS = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n", ".,;:?", "'\"-()/", "!", "|", "#$%&*+<=>@[\\]^_`{}~"]
KIND_OF = np.full(256, len(KINDS), dtype=np.uint8)  # control bytes and those of other letters
for _kind, _characters in enumerate(KINDS):
    KIND_OF[[ord(c) for c in _characters]] = _kind
KIND_OF[0x80:] = 0

SOURCES, LANGUAGES = 32, 8


@dataclass
class QualityModel:
    """Weights of the content view, the metadata view and their combination."""

    content: np.ndarray
    metadata: np.ndarray
    combined: np.ndarray


def content_view(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text: log shares of the kinds of bytes, of repeated words and the mean word length."""
    n, width = offsets.size - 1, len(KINDS) + 1
    owner = np.repeat(np.arange(n), np.diff(offsets))
    counts = np.bincount(owner * width + KIND_OF[data], minlength=n * width).reshape(n, width)
    size = np.diff(offsets)[:, None]
    starts, ends, bounds = word_spans(data, offsets)
    words = span_hashes(data, starts, ends, FOLDED_CODES)
    again = np.zeros(words.size + 1)
    again[2:] = np.cumsum(words[1:] == words[:-1])
    n_words = np.diff(bounds)
    repeated = again[np.maximum(bounds[1:], 1)] - again[np.minimum(bounds[:-1] + 1, words.size)]
    repeated = np.where(n_words > 1, repeated, 0)
    letters = np.concatenate(([0], np.cumsum(ends - starts)))
    length = (letters[bounds[1:]] - letters[bounds[:-1]]) / np.maximum(n_words, 1)
    return np.column_stack([np.log((counts + 0.1) / (size + 10)), np.log((repeated + 0.1) / (n_words + 5)), np.log1p(length)])


def metadata_view(batch: pa.RecordBatch, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per document: its source and language in hashed places, stated length, lines and length of lines."""
    n = offsets.size - 1
    out = np.zeros((n, SOURCES + LANGUAGES + 3))
    for column, first, places in (("source", 0, SOURCES), ("lang", SOURCES, LANGUAGES)):
        values = batch.column(column).cast(pa.string()).to_pylist()
        out[np.arange(n), [first + zlib.crc32(repr(v).encode()) % places for v in values]] = 1
    stated = np.nan_to_num(np.array(batch.column("n_chars").to_pylist(), dtype=float))
    ends = np.concatenate(([0], np.cumsum(data == 0x0A)))
    lines = ends[offsets[1:]] - ends[offsets[:-1]] + 1
    out[:, -3:] = np.column_stack([np.log1p(np.maximum(stated, 0)), np.log(lines), np.log1p(np.diff(offsets) / lines)])
    return out


def _views(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(batch.column("text"))
    content, metadata = [np.zeros((0, len(KINDS) + 3))], [np.zeros((0, SOURCES + LANGUAGES + 3))]
    for a, b in blocks(offsets):
        part, own = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        content.append(content_view(part, own))
        metadata.append(metadata_view(batch.slice(a, b - a), part, own))
    return np.concatenate(content), np.concatenate(metadata)


def _logits(content: np.ndarray, metadata: np.ndarray, model: QualityModel) -> np.ndarray:
    one = content @ model.content[:-1] + model.content[-1]
    other = metadata @ model.metadata[:-1] + model.metadata[-1]
    return np.clip(np.column_stack([one, other]), -12, 12)


def co_train(content: np.ndarray, metadata: np.ndarray, labels: np.ndarray, rounds: int = 4, sure: float = 0.97) -> QualityModel:
    """Fit on rows with labels 0 and 1; the label -1 marks unlabelled rows."""
    known = np.flatnonzero(labels >= 0)
    for_tests = known[::4]
    base = np.where(np.isin(np.arange(labels.size), for_tests), -1, labels)
    views, taught = (content, metadata), [base.copy(), base.copy()]
    free = labels < 0
    for _ in range(rounds):
        weights = [fit_logistic(v[t >= 0], t[t >= 0]) for v, t in zip(views, taught)]
        for k in (0, 1):
            p = predict(views[k], weights[k])
            told = free & (taught[1 - k] < 0) & ((p > sure) | (p < 1 - sure))
            taught[1 - k][told] = p[told] > 0.5
    weights = [fit_logistic(v[t >= 0], t[t >= 0]) for v, t in zip(views, taught)]
    model = QualityModel(weights[0], weights[1], np.zeros(3))
    model.combined = fit_logistic(_logits(content[for_tests], metadata[for_tests], model), labels[for_tests])
    return model


def train(docs: DataFrame, labels: DataFrame, label: str = "quality") -> QualityModel:
    """Fit a model on bounded samples of labelled and unlabelled documents, chosen by a hash of the id."""
    usable = labels.where(~is_held_out() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.min(label).alias("label"))
    share = usable.agg(F.avg("label")).first()[0]
    order = F.xxhash64("doc_id")
    picked = [usable.where(F.col("label") == k).orderBy(order).limit(SAMPLE_PER_CLASS) for k in (0, 1)]
    others = docs.where(~is_held_out()).select("doc_id", F.lit(-1).alias("label")).orderBy(order).limit(UNLABELLED)
    # The sample has a fixed bound, so the documents need not move to meet it.
    sample = picked[0].union(picked[1]).union(others).groupBy("doc_id").agg(F.max("label").alias("label"))
    rows = docs.select("doc_id", "text", "source", "lang", "n_chars").join(F.broadcast(sample), "doc_id")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, metadata = _views(batch)
            numbers = [pa.array(v.tolist(), pa.list_(pa.float64())) for v in (content, metadata)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *numbers, batch.column("label")], ["doc_id", "content", "metadata", "label"])

    kind = dict(docs.dtypes)["doc_id"]
    described = rows.mapInArrow(describe, f"doc_id {kind}, content array<double>, metadata array<double>, label int")
    seen = described.orderBy("doc_id", "content").limit(2 * SAMPLE_PER_CLASS + UNLABELLED).collect()
    truth = np.array([r.label for r in seen], dtype=np.int64)
    if not {0, 1} <= set(truth.tolist()) or (truth == 0).sum() < 8 or (truth == 1).sum() < 8:
        return QualityModel(np.zeros(len(KINDS) + 4), np.zeros(SOURCES + LANGUAGES + 4), np.array([0.0, 0.0, 4.0]))
    model = co_train(np.array([r.content for r in seen]), np.array([r.metadata for r in seen]), truth)
    model.combined[-1] += log_odds(share) - log_odds(truth[truth >= 0].mean())  # the sample has more poor texts than the corpus
    return model


def score_quality(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """``doc_id, content_score, metadata_score, score, keep`` of each document row.

    ``score`` is the probability of good quality, ``keep`` whether it reaches ``least``.
    Null texts count as empty, null metadata as a value of its own; repeated rows and null
    ids are kept; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            odds = _logits(*_views(batch), shared.value)
            both = predict(odds, shared.value.combined)
            own = 1 / (1 + np.exp(-odds))
            columns = [batch.column("doc_id"), pa.array(own[:, 0]), pa.array(own[:, 1]), pa.array(both), pa.array(both >= least)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "content_score", "metadata_score", "score", "keep"])

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, content_score double, metadata_score double, score double, keep boolean"
    return docs.select("doc_id", "text", "source", "lang", "n_chars").mapInArrow(score, schema)


def keep_good(docs: DataFrame, model: QualityModel, least: float = 0.5) -> DataFrame:
    """The document rows whose score reaches ``least``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(predict(_logits(*_views(batch), shared.value), shared.value.combined) >= least))

    return docs.mapInArrow(keep, docs.schema)
