"""Rank all documents for each item of a query set by the terms they share, exactly.

A document is a sparse vector of the impacts of its terms, which grow with their number and
fall with the document's length; an item is the vector of its terms' weights, which fall
with the documents that hold them. The score is the inner product of the two.

Every task puts the documents of a batch in a ball tree: each node has the centroid of its
vectors and the radius of a ball around it that holds them all. No vector in a ball scores more
than the centroid does plus the radius times the item's length. A search
opens the most promising ball first and ends when none can reach the best scores
found so far. A term that no vector in the ball has counts for nothing. Bounds are rounded up and scores are whole numbers, so pruning loses nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from heapq import heappop, heappush, heappushpop
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.tables import saved
from worklens.llm.terms import terms_of

#: Items searched for in one pass over the documents, and documents in a leaf.
ITEMS, LEAF = 1024, 64
#: Share by which bounds are raised, far above what rounding can take from a double.
_MARGIN = 1e-9
#: Stands for a missing id, which comes after all others.
_LAST = np.iinfo(np.int64).max


def term_vectors(docs: DataFrame, terms: list[bytes]) -> DataFrame:
    """``doc_id``, ``n_terms`` (all terms, repeats included), and the places in ``terms`` that a document holds with their ``uses``."""
    place = {term: k for k, term in enumerate(terms)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, held, uses = [], [], []
            for text in batch.column(1):
                own = terms_of(text.as_py())
                known = np.array([k for k in map(place.get, own) if k is not None], np.int32)
                found, times = np.unique(known, return_counts=True)
                totals.append(len(own))
                held.append(found)
                uses.append(times.astype(np.int64))
            columns = [pa.array(totals, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(uses, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_terms", "held", "uses"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(count, "doc_id bigint, n_terms bigint, held array<int>, uses array<bigint>")


def term_weight(documents: int, holding: int) -> int:
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def term_impacts(uses: np.ndarray, n_terms: int, documents: int, all_terms: int) -> np.ndarray:
    """Impacts, up to a million, of terms used ``uses`` times in a document of ``n_terms``."""
    length = 100 - 90 + 90 * n_terms * documents // all_terms
    return 1_000_000_000 * uses // (1000 * uses + 8 * length)


class Items:
    """The items of a search: for each the columns of its terms, and their weights."""

    def __init__(self, columns: list[np.ndarray], weights: np.ndarray):
        self.width = len(weights)
        self.columns, self.weights = columns, [weights[c] for c in columns]
        self._starts = np.cumsum([0, *map(len, columns)])[:-1]
        self._flat = np.concatenate(columns)
        self._real = weights[self._flat].astype(np.float64)

    def bounds(self, centroid: np.ndarray, radius: float) -> np.ndarray:
        """For each item a score that no vector in the ball exceeds.

        Impacts are never negative, so a term that the centroid lacks is in none of the
        vectors, and an item counts with its other terms only.
        """
        middle = centroid[self._flat]
        held = np.where(middle > 0, self._real, 0)
        lengths = np.sqrt(np.add.reduceat(held * held, self._starts))
        return (np.add.reduceat(held * middle, self._starts) + lengths * radius) * (1 + _MARGIN)

    def vector(self, item: int) -> np.ndarray:
        whole = np.zeros(self.width, np.int64)
        whole[self.columns[item]] = self.weights[item]
        return whole


class BallTree:
    """Sparse vectors in nested balls: vector ``k`` has the next ``lengths[k]`` of ``columns`` and ``values``."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray, items: Items):
        self.items = items
        self.children: list[tuple[int, int] | None] = []
        self.leaves: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = {}
        self._bounds: list[np.ndarray] = []
        self._grow(ids, lengths, columns, values)
        self.bounds = np.array(self._bounds).T.tolist()

    def _grow(self, ids: np.ndarray, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray) -> int:
        """Adds the ball of these vectors and those within it."""
        node, count, owner = len(self.children), len(ids), np.repeat(np.arange(len(ids)), lengths)
        real = values.astype(np.float64)
        squares = np.bincount(owner, real * real, count)

        def distances(point: np.ndarray) -> np.ndarray:
            """Squared distances of all vectors from ``point``, rounded up."""
            square = point @ point
            apart = squares - 2 * np.bincount(owner, real * point[columns], count) + square
            return np.maximum(apart, 0) + _MARGIN * (squares + square)

        def vector(k: int) -> np.ndarray:
            return np.bincount(columns[owner == k], real[owner == k], self.items.width)

        centroid = np.bincount(columns, real, self.items.width) / count
        apart = distances(centroid)
        self._bounds.append(self.items.bounds(centroid, math.sqrt(apart.max())))
        self.children.append(None)
        if count <= LEAF:
            self.leaves[node] = ids, np.cumsum(lengths) - lengths, columns, values
            return node
        one = distances(vector(int(apart.argmax())))
        other = distances(vector(int(one.argmax())))
        near = np.zeros(count, bool)
        near[np.argsort(one - other, kind="stable")[: count // 2]] = True
        sides = [(near, near[owner]), (~near, ~near[owner])]
        first, second = (self._grow(ids[own], lengths[own], columns[flat], values[flat]) for own, flat in sides)
        self.children[node] = first, second
        return node

    def search(self, item: int, best: list[tuple[int, int]], size: int) -> None:
        """Adds the vectors that belong there to ``best``, a heap of the ``size`` highest (score, -id)."""
        bounds, weights = self.bounds[item], self.items.vector(item)
        waiting = [(-bounds[0], 0)]
        while waiting:
            bound, node = heappop(waiting)
            least = best[0][0] if len(best) == size else 1
            if -bound < least:
                return
            if self.children[node]:
                for child in self.children[node]:
                    heappush(waiting, (-bounds[child], child))
                continue
            ids, starts, columns, values = self.leaves[node]
            scores = np.add.reduceat(weights[columns] * values, starts)
            for k in np.flatnonzero(scores >= least).tolist():
                (heappush if len(best) < size else heappushpop)(best, (int(scores[k]), -int(ids[k])))


def _best_of_tasks(vectors: DataFrame, items: Items, size: int, documents: int, all_terms: int) -> DataFrame:
    """The best documents of each task for every item: ``item`` (its place), ``doc_id`` and ``score``."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, int]]] = [[] for _ in items.columns]
        for batch in batches:
            if not batch.num_rows:
                continue
            lengths = batch.column("held").value_lengths().to_numpy().astype(np.int64)
            uses = np.split(batch.column("uses").flatten().to_numpy(), np.cumsum(lengths)[:-1])
            values = [term_impacts(own, n, documents, all_terms) for own, n in zip(uses, batch.column("n_terms").to_pylist(), strict=True)]
            ids = batch.column("doc_id").fill_null(_LAST).to_numpy()
            tree = BallTree(ids, lengths, batch.column("held").flatten().to_numpy(), np.concatenate(values), items)
            for item, own in enumerate(best):
                tree.search(item, own, size)
        found = [(item, -doc_id, score) for item, own in enumerate(best) for score, doc_id in own]
        yield pa.RecordBatch.from_arrays([pa.array([f[c] for f in found], pa.int64()) for c in range(3)], ["item", "doc_id", "score"])

    return vectors.where(F.size("held") > 0).select("doc_id", "n_terms", "held", "uses").mapInArrow(search, "item bigint, doc_id bigint, score bigint")


def _search_block(docs: DataFrame, rows: tuple, kind: str, size: int) -> DataFrame:
    """Ranks ``docs`` for the items in ``rows`` (item_id, text)."""
    spark = docs.sparkSession
    item_terms = [sorted(set(terms_of(r["text"]))) for r in rows]
    terms = sorted({term for own in item_terms for term in own})
    vectors = saved(term_vectors(docs, terms), "lexical_search")
    documents, all_terms = vectors.where("n_terms > 0").agg(F.count("*"), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    holding = dict(vectors.select(F.explode("held").alias("term")).groupBy("term").count().collect())

    place = {term: k for k, term in enumerate(terms)}
    searched = [(r["item_id"], np.array([place[t] for t in own])) for r, own in zip(rows, item_terms, strict=True) if own]
    schema = f"item_id {kind}, rank int, doc_id bigint, score bigint"
    if not searched or not documents:
        return spark.createDataFrame([], schema)
    weights = np.array([term_weight(documents, holding.get(k, 0)) for k in range(len(terms))], np.int64)
    found = _best_of_tasks(vectors, Items([c for _, c in searched], weights), size, documents, all_terms)
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= size)
    names = spark.createDataFrame([(k, item_id) for k, (item_id, _) in enumerate(searched)], f"item bigint, item_id {kind}")
    named = ranked.join(F.broadcast(names), "item")
    return named.select("item_id", "rank", F.when(F.col("doc_id") != int(_LAST), F.col("doc_id")).alias("doc_id"), "score")


def rank_documents(docs: DataFrame, items: DataFrame, size: int = 10) -> DataFrame:
    """The ``size`` highest-scoring rows of ``docs`` (doc_id, text) for each row of ``items`` (item_id, text).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``. Equal scores rank by ascending
    ``doc_id``, a missing one last; documents that share no term with an item are not listed, so an item
    without terms has no rows. Equal rows of ``docs`` are documents of their own; equal
    rows of ``items`` are searched for once. Items pass through the driver in blocks.
    """
    kind = items.schema["item_id"].dataType.simpleString()
    rows = items.select("item_id", "text").distinct().toLocalIterator()
    blocks = [saved(_search_block(docs, block, kind, size), "lexical_search") for block in batched(rows, ITEMS)]
    empty = docs.sparkSession.createDataFrame([], f"item_id {kind}, rank int, doc_id bigint, score bigint")
    return reduce(DataFrame.unionAll, blocks, empty)
