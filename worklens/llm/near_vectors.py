"""Near-duplicate embeddings by an exact join of all vectors.

Distinct vectors are gathered into chunks of some thousand, and every two chunks are
compared as matrices. Most pairs are settled on short forms: a unit vector's coordinates
on the first half of the principal axes, and the length of the rest. The product of two
short forms is never below the cosine of their vectors, so only pairs whose product
reaches the threshold are looked at again, with the full vectors in double precision.
No link is lost.

Chunks are read again for each part of the other side and never shuffled in pairs: the time
grows with the square of the number of vectors, but the disk in use only with the number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType

from worklens.llm.components import connected_components
from worklens.llm.tables import saved

_CHUNK = 4096
_CHUNK_BYTES = 2**24
_TILE = 512


def _usable(vectors: DataFrame, kind: type) -> DataFrame:
    """``vec_id`` and ``vector``, its parts as bytes of ``kind``; null where it cannot be compared."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            parts = lists.flatten().to_numpy(zero_copy_only=False)
            ends = np.cumsum(pc.list_value_length(lists).fill_null(0).to_numpy(), dtype=np.int64)
            starts = np.concatenate([[0], ends])[:-1]
            odd, some = (np.concatenate([[0], np.cumsum(x)]) for x in (~np.isfinite(parts), parts != 0))
            fine = (odd[ends] == odd[starts]) & (some[ends] > some[starts])
            rows = [parts[a:b].tobytes() if ok else None for a, b, ok in zip(starts, ends, fine, strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], ["vec_id", "vector"])

    parts = F.col("embedding").cast("array<float>" if kind is np.float32 else "array<double>")
    return vectors.select(F.col("vec_id").cast("bigint"), parts).mapInArrow(convert, "vec_id bigint, vector binary")


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length one; scaled by their largest part first, so that no square overflows."""
    vectors = vectors / np.abs(vectors).max(1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(1, keepdims=True))


def leading_axes(sample: np.ndarray) -> np.ndarray:
    """The first half of the principal axes of ``sample``, as columns."""
    axes = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]
    return axes[:, : (len(axes) + 1) // 2]


def short_forms(units: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Coordinates on ``axes`` and the length of what they leave out."""
    led = units @ axes
    rest = np.sqrt(np.maximum(1 - (led**2).sum(1), 0))
    return np.column_stack([led, rest]).astype(np.float32)


def join_chunks(cosine: float, left: tuple, right: tuple, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Links between two chunks (short forms, unit vectors, rows each): their number by member, and a label by component.

    Members of ``right`` follow those of ``left``; a label is a member's place.
    """
    (short_a, unit_a, rows_a), (short_b, unit_b, rows_b) = left, right
    n = len(unit_a)
    links = np.zeros(n + len(unit_b), np.int64)
    label = np.arange(n + len(unit_b))
    if same:
        label[n:] = label[:n]
    # Sums of float32 products are off by less than this.
    least_product = np.float32(cosine - 1e-5 - 1e-6 * unit_a.shape[1])
    for first in range(0, n, _TILE):
        close = short_a[first : first + _TILE] @ short_b.T >= least_product
        if same:
            close &= np.arange(len(unit_b)) > np.arange(first, first + len(close))[:, None]
        i, j = np.flatnonzero(close.any(1)), np.flatnonzero(close.any(0))
        if not len(i):
            continue
        linked = close[np.ix_(i, j)] & (unit_a[first + i] @ unit_b[j].T >= cosine)
        links[first + i] += linked @ rows_b[j]
        links[n + j] += rows_a[first + i] @ linked
        x, y = np.nonzero(linked)
        x, y = first + i[x], n + j[y]
        while len(x):
            least = np.minimum(label[x], label[y])
            apart = label[x] != label[y]
            x, y, least = x[apart], y[apart], least[apart]
            for side in (x, y):
                np.minimum.at(label, label[side], least)
                np.minimum.at(label, side, least)
            label = label[label]
    while (label[label] != label).any():
        label = label[label]
    return links, label


def near_vectors(vectors: DataFrame, cosine: float = 0.9, sample: int = 8192) -> DataFrame:
    """Per row of ``vectors`` (vec_id, embedding): ``n_links``, ``component_id`` and ``kept``.

    Rows are linked from ``cosine`` on. Null and zero vectors and those with null or
    non-finite parts stay alone. Vectors of different lengths have no cosine and are
    never linked; those of each length are joined by themselves.
    Equal vectors are joined once and count as many times as they occur. The axes
    are fitted to about ``sample`` vectors of a length at most; they affect speed only.
    """
    embedding = vectors.schema["embedding"].dataType
    kind = np.float32 if isinstance(embedding, ArrayType) and isinstance(embedding.elementType, FloatType) else np.float64
    usable = _usable(vectors, kind)
    # Rows are grouped and joined by a digest of their vector; the vectors themselves are moved once.
    read = saved(usable.select("vec_id", F.unhex(F.sha2("vector", 256)).alias("digest"), F.length("vector").alias("bytes")), "near_vectors")
    groups = read.where("digest IS NOT NULL AND vec_id IS NOT NULL").groupBy("digest")
    groups = saved(groups.agg(F.min("vec_id").alias("first"), F.count("*").alias("rows"), F.max("bytes").alias("bytes")), "near_vectors")
    total, size = groups.agg(F.count("*"), F.coalesce(F.sum("bytes"), F.lit(0))).first()
    chunks = saved(_chunks(usable, max(total // _CHUNK, size // _CHUNK_BYTES) + 1), "near_vectors")
    found = vectors.sparkSession.createDataFrame([], "id bigint, links bigint, peer bigint")
    lengths = chunks.groupBy("bytes").agg(F.count("*").alias("chunks"), F.sum("size").alias("members")).where("members > 1").orderBy("bytes")
    for bytes_each, count, _ in lengths.collect():
        alike = chunks.where(F.col("bytes") == bytes_each)
        seen = alike.limit(sample).select(F.substring("vectors", 1, bytes_each * max(1, sample // count))).collect()
        axes = leading_axes(unit(np.frombuffer(b"".join(r[0] for r in seen), kind).reshape(-1, bytes_each // kind().itemsize).astype(np.float64)))
        found = found.unionByName(saved(_joined(alike, axes, kind, cosine), "near_vectors"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("peer").alias("b")))
    links = saved(found.groupBy("id").agg(F.sum("links").alias("links")), "near_vectors")
    out = (
        read.join(groups.drop("bytes"), "digest", "left")
        .join(links.withColumnRenamed("id", "first"), "first", "left")
        .join(parts.withColumnRenamed("id", "first"), "first", "left")
        .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.coalesce(F.col("rows") - 1, F.lit(0)))
        .withColumn("component_id", F.coalesce("component", "first", "vec_id"))
    )
    return out.select("vec_id", "n_links", "component_id", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def _chunks(usable: DataFrame, parts: int) -> DataFrame:
    """Distinct vectors of one length together: ``chunk, bytes`` (of a vector)``, size, ids, rows, vectors``."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple]] = {}

        def chunk(length: int) -> pa.RecordBatch:
            vectors, ids, rows = zip(*held.pop(length), strict=True)
            made = [[length], [len(ids)], [np.array(ids, np.int64).tobytes()], [np.array(rows, np.int64).tobytes()], [b"".join(vectors)]]
            kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip(made, kinds, strict=True)], ["bytes", "size", "ids", "rows", "vectors"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                length = len(row[0])
                held.setdefault(length, []).append(row)
                if len(held[length]) >= min(2 * _CHUNK, max(1, 2 * _CHUNK_BYTES // length)):
                    yield chunk(length)
        for length in list(held):
            yield chunk(length)

    distinct = usable.where("vector IS NOT NULL AND vec_id IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("rows"))
    made = distinct.coalesce(parts).mapInArrow(gather, "bytes int, size bigint, ids binary, rows binary, vectors binary")
    return made.withColumn("chunk", F.monotonically_increasing_id())


def _joined(chunks: DataFrame, axes: np.ndarray, kind: type, cosine: float) -> DataFrame:
    """Links by vector id, with an id from the same component, for each pair of chunks."""
    left, right = (chunks.select(F.col("chunk").alias(f"{side}_chunk"), F.struct("ids", "rows", "vectors").alias(side)) for side in "ab")
    # Each two chunks meet once, in an order drawn by lot so that all tasks get their share.
    lot = F.xxhash64(F.least("a_chunk", "b_chunk"), F.greatest("a_chunk", "b_chunk")) > 0
    same = F.col("a_chunk") == F.col("b_chunk")
    pairs = left.join(right.hint("shuffle_replicate_nl"), same | ((F.col("a_chunk") < F.col("b_chunk")) == lot) & ~same)

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                sides, ids = [], []
                for column in (1, 2):
                    side = batch.column(column)[k].as_py()
                    ids.append(np.frombuffer(side["ids"], np.int64))
                    units = unit(np.frombuffer(side["vectors"], kind).reshape(-1, len(axes)).astype(np.float64))
                    sides.append((short_forms(units, axes), units, np.frombuffer(side["rows"], np.int64)))
                links, label = join_chunks(cosine, *sides, batch.column(0)[k].as_py())
                both = np.concatenate(ids)
                own = np.flatnonzero(links)
                made = [both[own], links[own], both[label[own]]]
                yield pa.RecordBatch.from_arrays([pa.array(m, pa.int64()) for m in made], ["id", "links", "peer"])

    return pairs.select(same.alias("same"), "a", "b").mapInArrow(join, "id bigint, links bigint, peer bigint")
