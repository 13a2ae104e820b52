"""Near-duplicate documents by MinHash with tensored tables.

A document is the set of its distinct runs of five words. Two small collections of
MinHash keys are computed; a table key is a pair with one key from each. So ``n``
keys a side give ``n * n`` tables for the price of ``2 * n`` keys. Only keys that
another document has too are combined, and every link is confirmed on full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from worklens.llm.components import linked_components
from worklens.llm.tables import saved
from worklens.llm.words import mixed, window_keys, word_keys, words_of

SHINGLE = 5
#: MinHash values in a key and keys on each side: links at 0.85 are found with probability 0.9997.
VALUES, KEYS = 4, 12
_SEEDS = mixed(np.arange(1, 2 * KEYS * VALUES + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str | None) -> np.ndarray:
    """Sorted keys of the distinct five-word runs; a shorter text is one run, no words are none."""
    keys = word_keys(words_of(text, lower=True))
    return np.unique(window_keys(keys, min(SHINGLE, len(keys)))) if len(keys) else keys


def table_keys(own: np.ndarray) -> np.ndarray:
    """The keys of both sides for a set of shingles, one after the other."""
    least = np.full(len(_SEEDS), np.iinfo(np.uint64).max, np.uint64)
    for first in range(0, len(own), 2048):
        least = np.minimum(least, (own[first : first + 2048, None] * _SEEDS).min(0))
    return window_keys(mixed(least), VALUES)[::VALUES].view(np.int64)


def _signed(docs: DataFrame) -> DataFrame:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                own = shingles(text.as_py())
                rows.append((len(own), xxh3_128_digest(own.tobytes()), table_keys(own).tolist()) if len(own) else (0, None, None))
            kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64())]
            made = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *made], ["doc_id", "n_shingles", "print", "keys"])

    return docs.select("doc_id", "text").mapInArrow(sign, "doc_id bigint, n_shingles bigint, print binary, keys array<bigint>")


def _sets(docs: DataFrame) -> DataFrame:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([shingles(t.as_py()).view(np.int64) for t in batch.column(1)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], ["id", "items"])

    return docs.select("doc_id", "text").mapInArrow(build, "id bigint, items array<bigint>")


def _table_members(signed: DataFrame) -> DataFrame:
    """(bucket, id, size) for every combined key of two keys that are not a document's own alone."""
    keys = signed.select("doc_id", "n_shingles", F.posexplode("keys").alias("place", "key"))
    common = saved(keys.groupBy("place", "key").count().where("count > 1").select("place", "key"), "near_documents")
    kept = saved(keys.join(common, ["place", "key"]), "near_documents")
    left = kept.where(F.col("place") < KEYS).select("doc_id", F.col("n_shingles").alias("size"), F.xxhash64("place", "key").alias("left"))
    right = kept.where(F.col("place") >= KEYS).select("doc_id", F.xxhash64("place", "key").alias("right"))
    return left.join(right, "doc_id").select(F.xxhash64("left", "right").alias("bucket"), F.col("doc_id").alias("id"), "size")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked from a similarity of ``percent`` / 100 of their shingle sets;
    ``component_id`` is the smallest id reachable and ``kept`` marks its own row.
    Documents without words stay alone, as do rows without an id. Equal sets are
    compared once, so groups of exact copies of any size cost one comparison.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = saved(_signed(docs), "near_documents")
    classes = signed.where("print IS NOT NULL").groupBy("print", "n_shingles").agg(F.min("doc_id").alias("first"))
    classes = saved(classes.where("first IS NOT NULL"), "near_documents")
    leaders = saved(
        signed.join(classes.select("print", F.col("first").alias("doc_id")), ["print", "doc_id"], "left_semi").dropDuplicates(["doc_id"]),
        "near_documents",
    )
    members = saved(_table_members(leaders), "near_documents")
    wanted = saved(members.select(F.col("id").alias("doc_id")).distinct(), "near_documents")
    sets = saved(_sets(docs.join(wanted, "doc_id", "left_semi")).dropDuplicates(["id"]), "near_documents")

    parts = linked_components(members, sets, percent)
    found = (
        signed.join(classes.select("print", "first"), "print", "left")
        .join(parts.select(F.col("id").alias("first"), "component"), "first", "left")
        .withColumn("component_id", F.coalesce("component", "first", "doc_id"))
    )
    return found.select(
        "doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")
    )
