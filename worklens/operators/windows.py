"""Fixed-length windows that open at a key's first row after the previous one.

Where such a window opens depends on every earlier one of its key, so a busy key
would have to be walked from its first row to its last. Instead its time is cut into
blocks that are worked on side by side:

1. A **jump table** per block says which row opens its last window, for each row that may
   open the first. Neighbouring first rows that lead to the same last one share an entry.
2. The tables of a key are **chained**: a few look-ups per block tell which window is open
   when the next block begins. Only this step sees a key's blocks one after the other.
3. Every block then opens its own windows, starting from the one carried in.

Tables are made only where a block's first row may fall in an earlier block's window.
They hold distinct times, so a block's table is bounded by its length however many rows it has.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

HOUR_MS = 3_600_000
#: Stands for a missing key, which groups like any other.
_NO_KEY = "\0"


def group_starts(batch: pa.RecordBatch, last: tuple | None) -> np.ndarray:
    """Rows of ``batch`` that begin a new (``_key``, ``_block``), when ``last`` is the pair before the first row."""
    keys, blocks = batch.column("_key"), batch.column("_block")
    new = np.ones(len(keys), bool)
    if len(keys) > 1:
        changed = pc.or_(pc.not_equal(keys[1:], keys[:-1]), pc.not_equal(blocks[1:], blocks[:-1]))
        new[1:] = changed.to_numpy(zero_copy_only=False)
    if len(keys):
        new[0] = (keys[0].as_py(), blocks[0].as_py()) != last
    return np.flatnonzero(new)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches that end where a (``_key``, ``_block``) ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        last = (held[-1].column("_key")[-1].as_py(), held[-1].column("_block")[-1].as_py()) if held else None
        starts = group_starts(batch, last)
        if batch.num_rows and len(starts) and (held or starts[-1]):
            yield from pa.Table.from_batches([*held, batch[: starts[-1]]]).combine_chunks().to_batches()
            held = []
        held.append(batch[starts[-1] if len(starts) else 0 :])
        held = [b for b in held if b.num_rows]
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def jump_table(group: np.ndarray, offset: np.ndarray, length_ms: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that may open a block's first window, and for each the row that opens its last.

    ``group`` numbers the blocks in order and ``offset`` is a row's time since the first of its
    block, ascending. Of neighbouring rows with the same answer only the latest is returned.
    """
    span = int(offset.max(initial=0)) + length_ms + 1
    place = group * span + offset
    rows = np.arange(len(place))
    after = np.searchsorted(place, place + length_ms)
    within = after < len(place)
    within[within] = group[after[within]] == group[within]
    jump = np.where(within, after, rows)
    while not np.array_equal(further := jump[jump], jump):
        jump = further
    first = np.diff(group, prepend=-1) != 0
    entries = np.flatnonzero(first | (np.concatenate([[0], offset[:-1]]) < length_ms))
    same = (np.diff(group[entries]) == 0) & (np.diff(jump[entries]) == 0)
    entries = entries[np.append(~same, True)] if len(entries) else entries
    return entries, jump[entries]


def _tables(ticks: DataFrame, length_ms: int) -> DataFrame:
    """``_key, _block, entry, last``: the jump tables of all blocks in ``ticks`` (_key, _block, ts_ms)."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            times = batch.column("ts_ms").to_numpy()
            starts = group_starts(batch, None)
            group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(times)))
            entries, last = jump_table(group, times - times[starts][group], length_ms)
            columns = [batch.column("_key").take(pa.array(entries)), batch.column("_block").take(pa.array(entries))]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(times[entries]), pa.array(times[last])], ["_key", "_block", "entry", "last"])

    ordered = ticks.repartition("_key", "_block").dropDuplicates().sortWithinPartitions("_key", "_block", "ts_ms")
    return ordered.mapInArrow(build, "_key string, _block bigint, entry bigint, last bigint")


def _chain(tables: DataFrame, length_ms: int) -> DataFrame:
    """``_key, _block, opened``: the window open when ``next_block`` begins, from each block's table."""

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = block = following = opened = None
        done = False
        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:2] != (key, block):
                    if key is not None:
                        found.append((key, following, opened))
                    if row[0] != key:
                        opened = row[5]
                    key, block, following, done = row[0], row[1], row[4], False
                # A window that ended before this block began gives way to the first row.
                if not done and (opened is None or row[2] >= opened + length_ms):
                    opened, done = row[3], True
            yield _markers(found)
        yield _markers([(key, following, opened)] if key is not None else [])

    ordered = tables.repartition("_key").sortWithinPartitions("_key", "_block", "entry")
    return ordered.select("_key", "_block", "entry", "last", "next_block", "carried").mapInArrow(follow, "_key string, _block bigint, opened bigint")


def _markers(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"_key": pa.string(), "_block": pa.int64(), "opened": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], list(kinds))


def with_windows(rows: DataFrame, key: str, length_ms: int, carried: DataFrame | None = None, block_ms: int = HOUR_MS) -> DataFrame:
    """``rows`` with ``window_start_ms``, the time of the row that opened the window each one falls in.

    ``rows`` has a text column ``key`` and ``ts_ms``. ``carried`` (``key``, ``_seed_start``) gives keys
    a window that was open before their first row.
    """
    block_ms = max(block_ms, length_ms)
    tagged = rows.withColumns({"_key": F.coalesce(key, F.lit(_NO_KEY)), "_block": F.floor(F.col("ts_ms") / block_ms).cast("bigint")})
    blocks = tagged.groupBy("_key", "_block").agg(F.min("ts_ms").alias("first"), F.max("ts_ms").alias("last"))
    if carried is None:
        blocks = blocks.withColumn("carried", F.lit(None).cast("bigint"))
    else:
        seeds = carried.select(F.coalesce(key, F.lit(_NO_KEY)).alias("_key"), F.col("_seed_start").alias("carried"))
        blocks = blocks.join(seeds, "_key", "left")
    # One row per key and block: bounded by the time span, not by the rows.
    in_order = Window.partitionBy("_key").orderBy("_block")
    before = F.lag("last").over(in_order)
    blocks = blocks.withColumns({"before": before, "next_block": F.lead("_block").over(in_order), "next_first": F.lead("first").over(in_order)})

    feeding = blocks.where(F.col("next_first") - F.col("last") < length_ms).select("_key", "_block", "next_block", "carried")
    ticks = tagged.select("_key", "_block", "ts_ms").join(feeding.select("_key", "_block"), ["_key", "_block"], "left_semi")
    open_later = _chain(_tables(ticks, length_ms).join(feeding, ["_key", "_block"]), length_ms)
    open_first = blocks.where("before IS NULL AND carried IS NOT NULL").select("_key", "_block", F.col("carried").alias("opened"))
    markers = open_later.unionByName(open_first)
    columns = rows.columns

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, opened = None, None
        for batch in batches:
            if not batch.num_rows:
                continue
            new = set(group_starts(batch, last).tolist())
            last = batch.column("_key")[-1].as_py(), batch.column("_block")[-1].as_py()
            times = batch.column("ts_ms").fill_null(-(2**62)).to_pylist()
            marks = batch.column("opened").to_pylist()
            starts = np.zeros(len(times), np.int64)
            edges = sorted({0, *new, len(times)})
            for at, end in zip(edges, edges[1:], strict=False):
                if at in new:
                    opened = marks[at]
                    at += opened is not None
                while at < end:
                    if opened is None or times[at] >= opened + length_ms:
                        opened = times[at]
                    until = bisect_left(times, opened + length_ms, at, end)
                    starts[at:until] = opened
                    at = until
            table = pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), pa.array(starts)], [*columns, "window_start_ms"])
            yield table.filter(pc.is_null(batch.column("opened")))

    dealt = tagged.withColumn("opened", F.lit(None).cast("bigint")).unionByName(markers, allowMissingColumns=True)
    ordered = dealt.repartition("_key", "_block").sortWithinPartitions("_key", "_block", F.asc_nulls_first("ts_ms"))
    return ordered.mapInArrow(open_windows, StructType([*rows.schema.fields, StructField("window_start_ms", LongType())]))
