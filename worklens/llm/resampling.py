"""Draw the documents that look most like a target collection, with seeded noise.

Every run of one or two terms counts in one of a fixed number of buckets. A bucket's
gain is the logarithm of how much commoner it is in the target than in the corpus, and
a document's weight is the mean gain of its runs. Adding Gumbel noise to the weights
and taking the highest scores draws without replacement in proportion to them.

Scores are ranked by regular sampling: each sorted run of rows gives evenly spaced
samples, these give the borders of segments, every segment is sorted by itself, and the
rows in the segments before it complete its ranks. So the ranks are exact, while no task
holds more than its segment, which Spark sorts on disk if it must.
"""

from __future__ import annotations

import hashlib
import math
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain, repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.tables import saved
from worklens.llm.terms import terms_of

BUCKETS = 10_000
#: Rows in a segment, and the most segments there are. Beyond that segments grow, so that
#: the samples sent to the driver stay few.
SEGMENT_ROWS, SEGMENTS = 1_000_000, 512


def feature_buckets(text: str | None) -> tuple[int, np.ndarray]:
    """The number of terms, and the bucket of every run of one or two terms, repeats included."""
    terms = terms_of(text)
    ones = list(map(crc32, terms))
    # A checksum goes on from the one of what stands before, here the first term and a space.
    twos = map(crc32, terms[1:], map(crc32, repeat(b" "), ones))
    count = max(0, 2 * len(terms) - 1)
    return len(terms), np.fromiter(chain(ones, twos), np.uint32, count) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many runs of all texts (``text``) fall in each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(feature_buckets(text.as_py())[1], minlength=BUCKETS)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "uses"])

    counted = texts.select("text").mapInArrow(count, "bucket bigint, uses bigint").groupBy("bucket").agg(F.sum("uses").alias("uses"))
    out = np.zeros(BUCKETS, np.int64)
    for row in counted.collect():
        out[row["bucket"]] = row["uses"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over that in the corpus, smoothed by one."""
    ours, theirs = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    ratios = (target + 1.0) * ours / ((corpus + 1.0) * theirs)
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios.tolist()], np.int64)


def noise(doc_id, seed: int) -> int:
    """Thousandths of a standard Gumbel value that depends on the id and the seed alone."""
    drawn = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))


def score_by_gains(docs: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """``doc_id``, ``n_terms``, ``n_features``, ``weight`` and ``score`` of every row of ``docs``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((4, batch.num_rows), np.int64)
            for k, (doc_id, text) in enumerate(zip(batch.column(0), batch.column(1), strict=True)):
                n_terms, buckets = feature_buckets(text.as_py())
                weight = int(gains[buckets].sum()) // len(buckets) if len(buckets) else 0
                rows[:, k] = n_terms, len(buckets), weight, weight + noise(doc_id.as_py(), seed)
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, rows)], ["doc_id", "n_terms", "n_features", "weight", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, n_terms bigint, n_features bigint, weight bigint, score bigint")


def _place(score: int, doc_id) -> tuple:
    """Sorts the highest score first, then the smallest id, a missing one last."""
    return -score, doc_id is None, 0 if doc_id is None else doc_id


def _borders(rows: DataFrame, segments: int) -> list[tuple]:
    """Places that cut ``rows`` (score, doc_id) into about equal segments, from regular samples of sorted runs."""

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every ``step``-th row of the run; whenever the samples are too many, every other one goes."""
        step, seen, taken = 1, 0, []
        for batch in batches:
            for k in range(-seen % step, batch.num_rows, step):
                if (seen + k) % step == 0:
                    taken.append((batch.column(0)[k].as_py(), batch.column(1)[k].as_py()))
                if len(taken) == 4 * segments:
                    taken, step = taken[::2], 2 * step
            seen += batch.num_rows
        if taken:
            columns = [pa.array([t[c] for t in taken], batch.schema.types[c]) for c in (0, 1)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array([step] * len(taken), pa.int64())], ["score", "doc_id", "rows"])

    if segments == 1:
        return []
    runs = rows.select("score", "doc_id").sortWithinPartitions(F.desc("score"), F.asc_nulls_last("doc_id"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    samples = sorted((*_place(r["score"], r["doc_id"]), r["rows"]) for r in runs.mapInArrow(sample, f"score bigint, doc_id {kind}, rows bigint").collect())
    before = list(accumulate(s[3] for s in samples))
    return [samples[bisect_left(before, before[-1] * k / segments)][:3] for k in range(1, segments)]


def _in_segments(rows: DataFrame, borders: list[tuple]) -> DataFrame:
    """``rows`` with the number of their ``segment``."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score, doc_id = batch.column("score").to_pylist(), batch.column("doc_id").to_pylist()
            found = [bisect_left(borders, _place(*at)) for at in zip(score, doc_id, strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.int32())], [*batch.schema.names, "segment"])

    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(assign, f"{columns}, segment int")


def highest_ranks(rows: DataFrame, percent: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """``rows`` with a ``rank`` from 1 for the ``percent`` in a hundred with the highest scores, rounded down.

    Equal scores rank by ascending ``doc_id``, a missing one last; rows below have no rank.
    """
    borders = _borders(rows, min(rows.count() // segment_rows + 1, SEGMENTS))
    placed = saved(_in_segments(rows, borders), "ranks")
    sizes = {r["segment"]: r["count"] for r in placed.groupBy("segment").count().collect()}
    before = [0, *accumulate(sizes.get(k, 0) for k in range(len(borders) + 1))]
    drawn = percent * before[-1] // 100
    within = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    last = bisect_left(before, drawn)
    ranked = placed.where(F.col("segment") < last).withColumn("rank", F.get(F.array(*map(F.lit, before)), F.col("segment")).cast("bigint") + within)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    return ranked.unionByName(placed.where(F.col("segment") >= last).withColumn("rank", F.lit(None).cast("bigint"))).drop("segment")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_terms: int = 20, seed: int = 7) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs`` (doc_id, text).

    Of the documents with ``least_terms`` terms or more, ``percent`` in a hundred are drawn; they
    have a rank, the others none. Documents without terms weigh 0. A null text has no terms,
    rows that are equal score the same and get ranks of their own, and rows without an id
    share one noise value. An empty target, or an empty corpus, leaves all gains to the smoothing.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    scored = saved(score_by_gains(docs, gains, seed), "resampling")
    short = scored.where(F.col("n_terms") < least_terms).withColumn("rank", F.lit(None).cast("bigint"))
    ranked = highest_ranks(scored.where(F.col("n_terms") >= least_terms), percent)
    return ranked.unionByName(short).select("doc_id", "n_features", "weight", "score", "rank")
