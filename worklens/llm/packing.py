"""Pack tokenised documents into sequences of a fixed length with little left over.

1. Every document becomes token ids plus an end mark; longer ones are cut.
2. The histogram of piece lengths, one number a length, fixes the whole packing.
   All patterns of up to three lengths that fill a sequence are enumerated,
   repeat counts are fitted to the histogram by non-negative least squares and
   rounded, and best fit places the lengths that remain.
3. Each piece finds its place by its rank among the pieces of its length, which is
   its number within its task plus what earlier tasks hold.

The plan has a size bounded by the sequence length, whatever the corpus.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.tables import saved
from worklens.llm.tokens import PieceEncoder


def patterns(length: int, present: np.ndarray) -> np.ndarray:
    """All ascending triples of lengths that sum to ``length``; 0 stands for none.

    ``present`` tells for each length whether any piece has it.
    """
    first = np.arange(length // 3 + 1)
    a, b = np.meshgrid(first, np.arange(length // 2 + 1), indexing="ij")
    c = length - a - b
    keep = (a <= b) & (b <= c) & present[a] & present[b] & present[np.maximum(c, 0)]
    return np.stack([a[keep], b[keep], c[keep]], 1)


def fit_repeats(rows: np.ndarray, histogram: np.ndarray, steps: int = 100) -> np.ndarray:
    """Repeat counts >= 0 for ``rows`` whose lengths come closest to ``histogram``.

    Least squares by multiplicative steps, which keep every count non-negative.
    """
    width = len(histogram)
    wanted = histogram[rows].sum(1, where=rows > 0)
    repeats = np.full(len(rows), histogram.sum() / max(len(rows), 1) / 3)
    for _ in range(steps):
        used = sum(np.bincount(rows[:, k], repeats, width) for k in range(3))
        used[0] = 0
        repeats *= wanted / np.maximum(used[rows].sum(1), 1e-12)
    return repeats


def plan_packing(histogram: dict[int, int], length: int) -> list[tuple[tuple[int, ...], int]]:
    """Sequences as (lengths in order, how many times), using every piece exactly once."""
    left = np.zeros(length + 1, np.int64)
    for size, count in histogram.items():
        left[size] = count
    plan: Counter[tuple[int, ...]] = Counter()
    plan[(length,)] += int(left[length])
    left[length] = 0
    present = left > 0
    present[0] = True
    rows = patterns(length, present)
    if len(rows):
        repeats = fit_repeats(rows, left.astype(float))
        # Rounding the running total keeps the sum of many small counts.
        whole = np.diff(np.floor(np.cumsum(repeats) + 0.5), prepend=0).astype(np.int64)
        for k in np.flatnonzero(whole):
            sizes = Counter(int(s) for s in rows[k] if s)
            times = min(int(whole[k]), *(int(left[s]) // n for s, n in sizes.items()))
            if times > 0:
                plan[tuple(sorted(sizes.elements(), reverse=True))] += times
                for s, n in sizes.items():
                    left[s] -= times * n
    _best_fit(left, length, plan)
    return [(sizes, times) for sizes, times in sorted(plan.items()) if times]


def _best_fit(left: np.ndarray, length: int, plan: Counter) -> None:
    """Place what is left, longest first, each where the least space stays; equal sequences move together."""
    open_: defaultdict[int, list[list]] = defaultdict(list)
    room = np.zeros(length + 1, bool)
    for size in range(length, 0, -1):
        count = int(left[size])
        while count:
            fits = np.flatnonzero(room[size:])
            if not len(fits):
                # As many of this length as fit share one new sequence.
                each = length // size
                full, rest = divmod(count, each)
                for copies, times in ((each, full), (rest, 1)):
                    if copies and times:
                        space = length - copies * size
                        open_[space].append([(size,) * copies, times])
                        room[space] = True
                count = 0
                continue
            space = size + int(fits[0])
            group = open_[space][-1]
            times = min(count, group[1])
            group[1] -= times
            count -= times
            open_[space - size].append([(*group[0], size), times])
            room[space - size] = True
            if not group[1]:
                open_[space].pop()
                room[space] = bool(open_[space])
    for groups in open_.values():
        for sizes, times in groups:
            plan[sizes] += times


def places(plan: list[tuple[tuple[int, ...], int]]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: first ranks of its runs of places, and the sequence and offset each run begins with.

    Rank r in a run that begins at rank f lies r - f sequences further on.
    """
    runs: defaultdict[int, list[tuple[int, int, int]]] = defaultdict(list)
    taken: Counter[int] = Counter()
    sequence = 0
    for sizes, times in plan:
        offset = 0
        for size in sizes:
            runs[size].append((taken[size], sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    return {size: tuple(np.array(found, np.int64).T) for size, found in runs.items()}


def tokenised_pieces(docs: DataFrame, definition: str, length: int, end: int) -> DataFrame:
    """The pieces of every document with ids, and each piece's number ``nth`` among equal lengths of its task."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    stop = end.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = PieceEncoder(definition), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encoder.encode(text) + stop
                    total = len(ids) // 4
                    start = 0
                    for piece in range(-(-total // length)):
                        size = total - start if total <= length else (total - 1) % length + 1 if not start else length
                        rows.append((doc_id, piece, start, size, ids[4 * start : 4 * (start + size)], task, seen[size]))
                        seen[size] += 1
                        start += size
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [part.schema.field(0).type, *types], strict=True)], names
                )

    names = ["doc_id", "piece", "start", "length", "ids", "task", "nth"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
    return docs.select("doc_id", "text").mapInArrow(
        cut, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, task int, nth bigint"
    )


def pack_documents(docs: DataFrame, definition: str, length: int = 2048, end: int = 0, with_ids: bool = True) -> DataFrame:
    """One row per piece: its document, ids (little-endian unsigned 32-bit), sequence and offset there.

    ``definition`` is the text of a byte-level tokenizer file. Each document (null
    text: empty) ends with the id ``end``. Documents over ``length`` ids are cut
    into full pieces after a first one that may be shorter. Pieces of a sequence
    follow one another from offset 0 without gaps. Repeated rows are packed each
    on their own. ``with_ids=False`` leaves the ids out and keeps their CRC-32.
    """
    pieces = tokenised_pieces(docs, definition, length, end).withColumn("ids_crc32", F.crc32("ids"))
    pieces = saved(pieces if with_ids else pieces.drop("ids"), "packing")
    counts = saved(pieces.groupBy("task", "length").agg(F.count("*").alias("pieces")), "packing")
    histogram = {r["length"]: r["pieces"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("pieces")).collect()}
    where = docs.sparkSession.sparkContext.broadcast(places(plan_packing(histogram, length)))
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = saved(counts.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before")), "packing")

    @F.pandas_udf("sequence_id bigint, offset bigint")
    def place(size, rank):
        import pandas as pd

        found = np.zeros((len(size), 2), np.int64)
        sizes, ranks = size.to_numpy(), rank.to_numpy()
        for s in np.unique(sizes):
            first, sequence, offset = where.value[int(s)]
            own = np.flatnonzero(sizes == s)
            run = np.searchsorted(first, ranks[own], side="right") - 1
            found[own] = np.stack([sequence[run] + ranks[own] - first[run], offset[run]], 1)
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    placed = pieces.join(before, ["task", "length"]).withColumn("place", place("length", F.col("before") + F.col("nth")))
    kept = ["doc_id", "piece", "start", "length", *(["ids"] if with_ids else []), "ids_crc32"]
    return placed.select(*kept, "place.sequence_id", "place.offset")
