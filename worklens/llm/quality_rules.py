"""Quality rules: fixed limits on a text, then boosted trees over its statistics.

``text_statistics`` measures whole texts. ``fit_trees`` learns a small ensemble
from labelled rows with plain histogram boosting; a constrained feature can only
lower the score as it grows, so adding junk to a text never helps it. The trees
are complete and stored as flat arrays, so one batch is scored level by level
with a few array look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from worklens.llm.tables import bounded_sample
from worklens.llm.words import covered, window_keys, word_keys

SPACES = b" \t\n\v\f\r"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
DIGITS = b"0123456789"
STOPS = b"!?.,;:"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = [
    "symbols_per_char", "capitals_per_char", "digits_per_char", "stops_per_word", "chars_per_word",
    "repeated_words", "repeated_lines", "words_per_line", "log_words", "distinct_words", "exclamations_per_word",
]
#: A text scores no better when one of these grows.
FALLING = ["symbols_per_char", "repeated_words", "repeated_lines", "exclamations_per_word"]


def _count(raw: bytes, among: bytes) -> int:
    return len(raw) - len(raw.translate(None, among))


def text_statistics(text: str | None) -> tuple[list[int], list[float]]:
    """The counts in ``COUNTS`` and the features in ``FEATURES``; a missing text counts as empty."""
    text = text or ""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    n = len(words)
    keys = word_keys(words)
    chars = len(text) - _count(raw, SPACES)
    symbols = _count(raw, SYMBOLS)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    repeated_words = 0
    triples = window_keys(keys, 3)
    if len(triples) > 1:
        _, where, seen = np.unique(triples, return_inverse=True, return_counts=True)
        starts = np.flatnonzero(seen[where] > 1)
        repeated_words = int(covered(starts, 3, n).sum())
    some, letters = max(n, 1), max(chars, 1)
    features = [
        symbols / letters, _count(raw, CAPITALS) / letters, _count(raw, DIGITS) / letters,
        _count(raw, STOPS) / some, chars / some, repeated_words / some, repeated_lines / max(len(lines), 1),
        n / max(len(lines), 1), float(np.log1p(n)), len(set(words)) / some, raw.count(b"!") / some,
    ]
    return [n, chars, symbols, repeated_lines, repeated_words], features


@dataclass
class Trees:
    """Complete binary trees of one depth, a row for each; leaves follow the inner nodes."""

    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray
    start: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of good text for each row of features."""
        total = np.full(len(rows), self.start)
        inner = self.feature.shape[1]
        depth = (inner + 1).bit_length() - 1
        each = np.arange(len(rows))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            at = np.zeros(len(rows), np.int64)
            for _ in range(depth):
                at = 2 * at + 1 + (rows[each, feature[at]] > limit[at])
            total += value[at - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray, labels: np.ndarray, falling: list[int], trees: int = 60, depth: int = 3,
    rate: float = 0.2, bins: int = 48, ridge: float = 5.0,
) -> Trees:
    """Boost ``trees`` trees on the logistic loss.

    ``falling`` lists features that may only lower the score: a split on one must
    have the lower value on its right, and both subtrees stay on their side of the
    middle. Without labels of both kinds every text scores its share of good ones.
    """
    inner, width = 2**depth - 1, rows.shape[1]
    share = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(share / (1 - share)))
    if not 0 < labels.sum() < len(labels):
        return Trees(np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)), start)
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(cuts[f], rows[:, f], side="left") for f in range(width)], 1)
    score = np.full(len(rows), start)
    out_feature, out_limit, out_value = [], [], []
    for _ in range(trees):
        p = 1 / (1 + np.exp(-score))
        slope, bend = labels - p, p * (1 - p)
        feature, limit = np.zeros(inner, np.int64), np.full(inner, np.inf)
        value = np.zeros(inner + 1)
        nodes = {0: (np.arange(len(rows)), -np.inf, np.inf)}
        for node in range(2 * inner + 1):
            member, low, high = nodes.pop(node)
            if node >= inner:
                value[node - inner] = rate * np.clip(slope[member].sum() / (bend[member].sum() + ridge), low, high)
                score[member] += value[node - inner]
                continue
            best = (1e-6, 0, np.inf, low, high, low, high)
            g_all, h_all = slope[member].sum(), bend[member].sum()
            for f in range(width):
                if not len(cuts[f]) or not len(member):
                    continue
                g = np.cumsum(np.bincount(binned[member, f], slope[member], len(cuts[f]) + 1))[:-1]
                h = np.cumsum(np.bincount(binned[member, f], bend[member], len(cuts[f]) + 1))[:-1]
                left = np.clip(g / (h + ridge), low, high)
                right = np.clip((g_all - g) / (h_all - h + ridge), low, high)
                gain = g**2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all**2 / (h_all + ridge)
                if f in falling:
                    gain = np.where(right <= left, gain, 0)
                k = int(gain.argmax())
                if gain[k] > best[0]:
                    middle = (left[k] + right[k]) / 2
                    bounds = (middle, high, low, middle) if f in falling else (low, high, low, high)
                    best = (gain[k], f, cuts[f][k], *bounds)
            _, feature[node], limit[node], *bounds = best
            right = rows[member, feature[node]] > limit[node]
            nodes[2 * node + 1] = (member[~right], *bounds[:2])
            nodes[2 * node + 2] = (member[right], *bounds[2:])
        out_feature.append(feature)
        out_limit.append(limit)
        out_value.append(value)
    return Trees(np.array(out_feature), np.array(out_limit), np.array(out_value), start)


def _measured(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """The counts and features of each text, with ``doc_id`` and the columns in ``carried``."""
    given = docs.select("doc_id", "text", *(c for c in carried if c != "text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_statistics(t) for t in batch.column(1).to_pylist()]
            counts = [pa.array([r[0][k] for r in rows], pa.int64()) for k in range(len(COUNTS))]
            features = pa.array([r[1] for r in rows], pa.list_(pa.float64()))
            kept = [batch.column(c) for c in ("doc_id", *carried)]
            yield pa.RecordBatch.from_arrays([*kept, *counts, features], ["doc_id", *carried, *COUNTS, "features"])

    made = [*(StructField(c, LongType()) for c in COUNTS), StructField("features", ArrayType(DoubleType()))]
    return given.mapInArrow(measure, StructType([*(given.schema[c] for c in ("doc_id", *carried)), *made]))


def fit_quality_trees(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> Trees:
    """Trees learned from ``labels`` (doc_id, quality 0 or 1).

    At most ``sample`` labelled rows are used, picked by a hash of their id; only
    their statistics, a few numbers a row, reach the session's own process.
    """
    chosen = bounded_sample(
        labels.where(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("key"), "quality"), "key", sample
    )
    found = docs.select("doc_id", "text").join(F.broadcast(chosen.select("key").distinct()), F.col("doc_id") == F.col("key"), "left_semi")
    rows = _measured(found).select("doc_id", "features")
    table = rows.join(F.broadcast(chosen), F.col("doc_id") == F.col("key")).select("doc_id", "quality", "features").toPandas()
    table = table.sort_values(["doc_id", "quality"], kind="stable")
    features = np.array(table.features.tolist(), float).reshape(len(table), len(FEATURES))
    return fit_trees(features, table.quality.to_numpy(float), [FEATURES.index(f) for f in FALLING])


def apply_quality_rules(docs: DataFrame, trees: Trees, keep_from: float = 0.5, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``score`` and ``kept``.

    ``base_failed`` marks texts under 50 words and those in which over half of the
    words stand in repeated three-word runs. The rest is kept from a score of
    ``keep_from``. Missing and empty texts fail the base; repeated rows each get
    their own result. Of the other columns of ``docs`` those named in ``carried`` are returned
    too, the rest is not read.
    """
    score = F.pandas_udf(lambda rows: _scored(trees, rows), "double")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        _measured(docs, carried)
        .withColumn("base_failed", failed)
        .withColumn("score", score("features"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= keep_from))
        .drop("features")
    )


def _scored(trees: Trees, rows):
    import pandas as pd

    return pd.Series(trees.score(np.array(rows.tolist(), float).reshape(len(rows), len(FEATURES))))
