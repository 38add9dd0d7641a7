"""Toxic spans by a linear-chain conditional random field over the words of a text.

Labels exist for documents only, so the labelled tokens are derived: words of toxic
documents whose spelling (the word, its beginnings and endings) is many times more common
in toxic than in clean documents. The field learns to tag them from hashed spelling
features and the tags of the neighbours. Its marginals give the offending spans, and a
small logistic model turns them into the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.fitting import fit_logistic, log_odds, predict, sigmoid
from basketry.llm.textarrays import FOLDED_CODES, NOT_LETTER, blocks, mix64, span_hashes, text_bytes, word_spans

BUCKETS = 1 << 18
HEADS = (3, 4, 5, 6, 7, 8)
TAILS = (4, 6)

# Documents of each class that the model is fitted on. Texts longer than LONG_CHARS take part,
# shortest first, while the class's texts hold no more than CLASS_CHARS characters.
SAMPLE_PER_CLASS = 1500
LONG_CHARS = 10_000
CLASS_CHARS = 5_000_000


@dataclass
class ToxicityModel:
    """Spelling weights, the tag transitions (from, to) and the document score's weights."""

    spelling: np.ndarray
    bias: float
    moves: np.ndarray
    document: np.ndarray


def _spelling(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Feature numbers of each word, one column per feature; 0 where the word is too short."""
    spans = [(starts, ends, 0 * starts == 0)]
    spans += [(starts, np.minimum(starts + n, ends), ends - starts > n) for n in HEADS]
    spans += [(np.maximum(ends - n, starts), ends, ends - starts > n) for n in TAILS]
    out = np.zeros((starts.size, len(spans)), dtype=np.int32)
    for k, (a, b, fits) in enumerate(spans):
        h = mix64(span_hashes(data, a, b, FOLDED_CODES) + np.uint64(k))
        out[:, k] = np.where(fits, (h % np.uint64(BUCKETS - 1)).astype(np.int32) + 1, 0)
    return out


def _time_major(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word goes when the k-th words of all texts lie together, and how many there are of each k.

    Texts are ordered by length, longest first, so those that still run come first.
    """
    lengths = np.diff(bounds)
    rank = np.empty(lengths.size, dtype=np.int64)
    rank[np.argsort(-lengths, kind="stable")] = np.arange(lengths.size)
    running = lengths.size - np.searchsorted(np.sort(lengths), np.arange(lengths.max(initial=0)), side="right")
    before = np.concatenate(([0], np.cumsum(running)))
    step = np.arange(bounds[-1] - bounds[0]) - np.repeat(bounds[:-1] - bounds[0], lengths)
    return before[step] + np.repeat(rank, lengths), running


def tag_odds(scores: np.ndarray, bounds: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward-backward over many texts at once.

    ``scores`` are the words' log-odds for the toxic tag by spelling alone. Returns per word
    the log-odds by the whole text, and the log-odds that come from the left and from the
    right, without the word's own.
    """
    place, running = _time_major(bounds)
    own = np.empty_like(scores)
    own[place] = scores
    (m00, m01), (m10, m11) = moves
    left, right = np.zeros_like(own), np.zeros_like(own)
    before = np.concatenate(([0], np.cumsum(running)))
    for k in range(1, running.size):
        a, b, n = before[k - 1], before[k], running[k]
        odds = left[a : a + n] + own[a : a + n]
        left[b : b + n] = np.logaddexp(m01, odds + m11) - np.logaddexp(m00, odds + m10)
    for k in range(running.size - 1, 0, -1):
        a, b, n = before[k - 1], before[k], running[k]
        odds = right[b : b + n] + own[b : b + n]
        right[a : a + n] = np.logaddexp(m10, odds + m11) - np.logaddexp(m00, odds + m01)
    return (left + own + right)[place], left[place], right[place]


def _document_features(odds: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per text: the highest log-odds, and the logarithm of one plus the expected toxic words."""
    out = np.zeros((bounds.size - 1, 2))
    out[:, 0] = -12.0
    full = np.flatnonzero(np.diff(bounds) > 0)
    if full.size:
        out[full, 0] = np.clip(np.maximum.reduceat(odds, bounds[full]), -12, 12)
        out[full, 1] = np.log1p(np.add.reduceat(sigmoid(odds), bounds[full]))
    return out


def fit_model(texts: list[str], toxic: np.ndarray, steps: int = 40) -> ToxicityModel:
    """Fit on a sample of documents with their labels."""
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    starts, ends, bounds = word_spans(data, offsets, NOT_LETTER)
    # Features belong to distinct words; ``word`` says which of them each token is.
    _, first, word = np.unique(span_hashes(data, starts, ends, FOLDED_CODES), return_index=True, return_inverse=True)
    features = _spelling(data, starts[first], ends[first])
    tags = _derived_tags(features, word, bounds, toxic)
    spelling, bias, moves = np.zeros(BUCKETS), -3.0, np.array([[0.0, 0.0], [0.0, 0.5]])
    inner = np.ones(starts.size, dtype=bool)
    inner[bounds[:-1][np.diff(bounds) > 0]] = False
    follows = np.flatnonzero(inner)
    state = [np.zeros(BUCKETS + 5), np.zeros(BUCKETS + 5)]
    for step in range(1, steps + 1):
        own = (spelling[features].sum(axis=1) + bias)[word]
        odds, left, right = tag_odds(own, bounds, moves)
        miss = tags - sigmoid(odds)
        per_word = np.bincount(word, miss, len(features))
        slope = np.bincount(features.ravel(), np.repeat(per_word, features.shape[1]), BUCKETS)
        slope[0] = 0.0
        # Pair marginals: tags of a word and the one before it.
        a, b = left[follows - 1] + own[follows - 1], right[follows] + own[follows]
        logs = np.stack([np.full(a.size, moves[0, 0]), moves[0, 1] + b, moves[1, 0] + a, moves[1, 1] + a + b])
        pairs = np.exp(logs - np.logaddexp.reduce(logs, axis=0))
        seen = np.bincount((2 * tags[follows - 1] + tags[follows]).astype(np.int64), minlength=4)
        gradient = np.concatenate([slope - 0.05 * spelling, [miss.sum()], seen - pairs.sum(axis=1) - 0.05 * moves.ravel()])
        state[0] = 0.9 * state[0] + 0.1 * gradient
        state[1] = 0.99 * state[1] + 0.01 * gradient**2
        change = 0.15 * (state[0] / (1 - 0.9**step)) / (np.sqrt(state[1] / (1 - 0.99**step)) + 1e-3)
        spelling, bias, moves = spelling + change[:BUCKETS], bias + change[BUCKETS], moves + change[BUCKETS + 1 :].reshape(2, 2)
    odds, _, _ = tag_odds((spelling[features].sum(axis=1) + bias)[word], bounds, moves)
    return ToxicityModel(spelling.astype(np.float32), bias, moves, fit_logistic(_document_features(odds, bounds), toxic.astype(float)))


def _derived_tags(features: np.ndarray, word: np.ndarray, bounds: np.ndarray, toxic: np.ndarray, times: float = 12.0) -> np.ndarray:
    """1 for tokens of toxic documents with a spelling feature at least ``times`` as common there as in clean ones."""
    document = np.repeat(np.arange(bounds.size - 1), np.diff(bounds))
    n_toxic, n_clean = max(1, int(toxic.sum())), max(1, int((1 - toxic).sum()))
    least = max(3, 0.02 * n_toxic)  # rarer ones are mostly chance
    marked = np.zeros(BUCKETS, dtype=bool)
    for k in range(features.shape[1]):
        seen = np.unique(document * BUCKETS + features[word, k])
        bad = toxic[seen // BUCKETS] == 1
        in_toxic, in_clean = np.bincount(seen[bad] % BUCKETS, minlength=BUCKETS), np.bincount(seen[~bad] % BUCKETS, minlength=BUCKETS)
        marked |= (in_toxic >= least) & (in_toxic / n_toxic > times * (in_clean + 0.5) / n_clean)
    marked[0] = False
    return (marked[features].any(axis=1)[word] & (toxic[document] == 1)).astype(float)


def is_held_out(doc_id: str = "doc_id", folds: int = 5):
    """Whether a document belongs to the fold that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str) -> tuple[list[str], np.ndarray, float]:
    """Texts and labels of at most `SAMPLE_PER_CLASS` documents of each class, chosen by a hash of the id.

    The last value is the share of the label among all usable labels.
    """
    usable = labels.where(~is_held_out() & F.col(label).isin(0, 1)).groupBy("doc_id").agg(F.max(label).alias("label"))
    share = usable.agg(F.avg("label")).first()[0] or 0.0
    order = F.xxhash64("doc_id")
    sample = usable.where("label = 1").orderBy(order).limit(SAMPLE_PER_CLASS).union(
        usable.where("label = 0").orderBy(order).limit(SAMPLE_PER_CLASS)
    )
    # The sample has a fixed bound, so the documents need not move to meet it.
    size = F.length("text")
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(sample), "doc_id")
    held = F.sum(size).over(Window.partitionBy("label").orderBy(size, "doc_id", "text").rowsBetween(Window.unboundedPreceding, 0))
    texts = texts.withColumn("held", held).where((size <= LONG_CHARS) | (F.col("held") <= CLASS_CHARS))
    rows = texts.orderBy("doc_id", "text").select("text", "label").limit(2 * SAMPLE_PER_CLASS).collect()
    return [r.text for r in rows], np.array([r.label for r in rows], dtype=np.int64), float(share)


def train(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> ToxicityModel:
    """Fit a model on a bounded sample of the labelled documents outside the held-out fold."""
    texts, toxic, share = labelled_sample(docs, labels, label)
    if not toxic.size or toxic.min() == toxic.max():
        share = min(max(share, 0.01), 0.99)
        return ToxicityModel(np.zeros(BUCKETS, np.float32), -12.0, np.zeros((2, 2)), np.array([0.0, 0.0, log_odds(share)]))
    model = fit_model(texts, toxic)
    model.document[-1] += log_odds(share) - log_odds(toxic.mean())  # the sample has more toxic texts than the corpus
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score, predicted, spans`` of each document row, from its whole text alone.

    ``spans`` holds the start and end of each offending word in characters and its
    probability. Null and empty texts have no spans and the score of a text without toxic
    words; repeated rows and null ids are kept; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in batches:
            data, offsets = text_bytes(batch.column("text"))
            scores, found = [], []
            for first, last in blocks(offsets):
                part, own_offsets = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
                starts, ends, bounds = word_spans(part, own_offsets, NOT_LETTER)
                own = m.spelling[_spelling(part, starts, ends)].sum(axis=1, dtype=np.float64) + m.bias
                odds, _, _ = tag_odds(own, bounds, m.moves)
                scores.append(predict(_document_features(odds, bounds), m.document))
                found += _spans(part, own_offsets, starts, ends, bounds, odds)
            values = np.concatenate(scores) if scores else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(values), pa.array((values >= 0.5).astype(np.int32)), pa.array(found, pa.list_(span))],
                ["doc_id", "score", "predicted", "spans"],
            )

    kind = dict(docs.dtypes)["doc_id"]
    schema = f"doc_id {kind}, score double, predicted int, spans array<struct<start:int,end:int,probability:double>>"
    return docs.select("doc_id", "text").mapInArrow(score, schema)


def _spans(data, offsets, starts, ends, bounds, odds) -> list[list[dict]]:
    """Per text its words that are more likely toxic than not, with offsets in characters."""
    out: list[list[dict]] = [[] for _ in range(offsets.size - 1)]
    bad = np.flatnonzero(odds > 0)
    if bad.size:
        characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
        owner = np.searchsorted(bounds, bad, side="right") - 1
        base = characters[offsets[owner]]
        rows = zip(owner.tolist(), (characters[starts[bad]] - base).tolist(), (characters[ends[bad]] - base).tolist(), sigmoid(odds[bad]).tolist())
        for text, start, end, p in rows:
            out[text].append({"start": start, "end": end, "probability": p})
    return out
