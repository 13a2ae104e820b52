"""Text quality from learned subword embeddings.

Each word stands for its own hashed vector and those of its character n-grams.
A word that repeats the one before it is read as a ditto mark, so that runs of a
word look alike whatever the word is.
The mean over a text's words goes through a softmax over the two classes. Both
layers are trained together with stochastic gradient descent in numpy.

Since everything after the embeddings is linear, a trained word adds one fixed
number to the log-odds of good text. Scoring therefore looks up one number a
word, so that whole texts of any length are scored in one pass.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.llm.tables import bounded_sample
from worklens.llm.words import mixed, words_of

_FACTOR = np.uint32(0x01000193)
_REMEMBERED = 400_000
_DITTO = b'"'


def read_words(text: str | None) -> list[bytes]:
    """The words of a text, with repetitions of the word before as ditto marks."""
    words = words_of(text)
    return words[:1] + [_DITTO if word == last else word for last, word in pairwise(words)]


@dataclass
class Shape:
    buckets: int = 1 << 17
    dims: int = 12
    grams: tuple[int, ...] = (3, 4, 5)


def features_of(words: list[bytes], shape: Shape) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of each word and its n-grams, flat, with the word each belongs to.

    Words are wrapped in ``<`` and ``>`` first; n-grams run over UTF-8 bytes.
    """
    flat = np.frombuffer(b"".join(b"<%b>" % w for w in words), np.uint8).astype(np.uint32)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    owner = np.repeat(np.arange(len(words)), lengths)
    starts = np.cumsum(lengths) - lengths
    powers = np.cumprod(np.full(int(lengths.max(initial=1)), _FACTOR, np.uint32), dtype=np.uint32)
    place = np.arange(len(flat)) - starts[owner]
    whole = np.add.reduceat((flat + np.uint32(7)) * powers[place], starts) if len(words) else flat
    buckets, owners = [whole.astype(np.uint64)], [np.arange(len(words))]
    for n in shape.grams:
        count = len(flat) - n + 1
        if count <= 0:
            continue
        gram = np.full(count, n, np.uint32)
        for k in range(n):
            gram = gram * _FACTOR + flat[k : k + count]
        inside = owner[:count] == owner[n - 1 :]
        buckets.append(gram[inside].astype(np.uint64) + np.uint64(n << 40))
        owners.append(owner[:count][inside])
    keys = mixed(np.concatenate(buckets) + np.uint64(1))
    return (keys % np.uint64(shape.buckets)).astype(np.int64), np.concatenate(owners)


@dataclass
class QualityModel:
    """``weights`` holds each bucket's share of the log-odds, ``bias`` that of any text."""

    shape: Shape
    weights: np.ndarray
    bias: float

    def word_values(self, words: list[bytes]) -> np.ndarray:
        buckets, owner = features_of(words, self.shape)
        total = np.bincount(owner, self.weights[buckets], len(words))
        return total / np.maximum(np.bincount(owner, minlength=len(words)), 1)

    def scores(self, texts: list[str | None], known: dict[bytes, float]) -> list[float]:
        """Probability of good text; texts without words get the bias alone. ``known`` remembers words."""
        out = []
        cut = [read_words(t) for t in texts]
        for first in range(0, len(cut), 256):
            part = cut[first : first + 256]
            fresh = list({w for words in part for w in words if w not in known})
            if len(known) + len(fresh) > _REMEMBERED:
                known.clear()
                fresh = list({w for words in part for w in words})
            if fresh:
                known.update(zip(fresh, self.word_values(fresh).tolist(), strict=True))
            for words in part:
                mean = sum(map(known.__getitem__, words)) / max(len(words), 1)
                out.append(float(1 / (1 + np.exp(-(self.bias + mean)))))
        return out


def train(texts: list[str | None], labels: np.ndarray, shape: Shape, epochs: int = 4, rate: float = 0.5, group: int = 16) -> QualityModel:
    """Fit embeddings and softmax on whole texts; without both labels only the bias is learned."""
    rng = np.random.default_rng(7)
    share = (labels.sum() + 1) / (len(labels) + 2)
    prior = np.log([1 - share, share])
    vectors = rng.uniform(-1, 1, (shape.buckets, shape.dims)).astype(np.float32) / shape.dims
    output = np.zeros((shape.dims, 2), np.float32)
    documents = []
    for text in texts:
        words, times = np.unique(np.array(read_words(text), object), return_counts=True)
        if not len(words):
            documents.append((np.empty(0, np.int64), np.empty(0, np.float32)))
            continue
        buckets, owner = features_of(words.tolist(), shape)
        weight = (times / times.sum() / np.bincount(owner))[owner]
        own, back = np.unique(buckets, return_inverse=True)
        documents.append((own, np.bincount(back, weight).astype(np.float32)))
    steps = epochs * -(-len(texts) // group) if 0 < labels.sum() < len(labels) else 0
    done = 0
    while done < steps:
        order = rng.permutation(len(texts))
        for first in range(0, len(order), group):
            now = rate * (1 - done / steps)
            done += 1
            gradient = np.zeros_like(output)
            for k in order[first : first + group]:
                own, weight = documents[k]
                mean = weight @ vectors[own]
                raw = mean @ output + prior
                p = np.exp(raw - raw.max())
                wrong = (p / p.sum()).astype(np.float32)
                wrong[int(labels[k])] -= 1
                gradient += np.outer(mean, wrong)
                vectors[own] -= (now * weight * shape.dims)[:, None] * (output @ wrong)
            output -= now * gradient
    weights = vectors @ (output[:, 1] - output[:, 0])
    return QualityModel(shape, weights.astype(np.float32), float(prior[1] - prior[0]))


def fit_quality_model(docs: DataFrame, labels: DataFrame, sample: int = 4000, shape: Shape | None = None) -> QualityModel:
    """Train on at most ``sample`` rows of ``labels`` (doc_id, quality 0 or 1), picked by a hash of the id.

    One task trains on the sampled texts and sends back the weights alone.
    """
    shape = shape or Shape()
    chosen = bounded_sample(
        labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("key"), "quality"), "key", sample
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("key"))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted((r for b in batches for r in zip(*(c.to_pylist() for c in b.columns), strict=True)), key=lambda r: (r[0], r[1] or "", r[2]))
        model = train([r[1] for r in found], np.array([r[2] for r in found], np.int64), shape)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    fitted = rows.select("doc_id", "text", "quality").repartition(1).mapInArrow(fit, "model binary")
    row = fitted.first()
    return pickle.loads(row["model"]) if row else train([], np.empty(0, np.int64), shape)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``doc_id`` and ``score`` for every row; null and empty texts get the share of good ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, float] = {}
        for batch in batches:
            scores = shared.value.scores(batch.column(1).to_pylist(), known)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
