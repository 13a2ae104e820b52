"""The state of busy accounts' lockouts as each hour of their log begins.

What an attempt does depends on the failures and the lock left by every earlier one, so
a busy account would have to be walked from its first row to its last. Instead its log
is cut into hours that are worked on side by side:

1. Hours that begin with a row that clears the account whatever came before need nothing
   else: an unlock, or a right password after a quiet gap of the lock's length.
2. For every other hour, the one before it gets a **table of end states**: the failures and
   the lock it leaves, for each row that may be the first to count and for each number of
   failures before it that makes a difference. A table is made without walking the rows:
   each row names the next one that counts, and these steps are doubled until they reach the end.
3. The tables of an account are **chained**: one look-up per hour. Only this step sees an
   account's hours one after the other.

Accounts with few rows are left whole: one task walks them faster than several find their states.
Rows that may count first are those within a lock's length of the hour's start, one for each
distinct time, so tables do not grow with the number of rows beyond that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.operators.windows import HOUR_MS, group_starts, whole_groups

MAX_FAILURES = 3
LOCK_MS = 5 * 60_000
#: Accounts with more rows are cut into hours; this affects speed only.
SPLIT_ABOVE = 100_000
#: Entry time of an unlock, which counts however long the lock still lasts.
_ALWAYS = 2**62


def end_states(group: np.ndarray, offset: np.ndarray, unlock: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """What is left at the end of its group when a row counts first: by row and by failures before it.

    ``group`` numbers the groups in order and ``offset`` is a row's time since the first of its group,
    ascending. Returns the failures added since the last clearing, whether there was one, and
    the row that set the last lock since then (-1 for none).
    """
    n = len(group)
    end, rows = MAX_FAILURES * n, np.arange(n)
    place = group * (int(offset.max(initial=0)) + LOCK_MS + 1) + offset
    next_unlock = np.append(np.minimum.accumulate(np.where(unlock, rows, n)[::-1])[::-1], n)[1:]
    after_lock = np.minimum(np.searchsorted(place, place + LOCK_MS), next_unlock)
    clears = unlock | right

    def step(row: np.ndarray, failures: np.ndarray | int) -> np.ndarray:
        inside = row < n
        inside[inside] = group[row[inside]] == group[inside]
        return np.where(inside, row * MAX_FAILURES + failures, end)

    steps = [step(rows + 1, np.where(clears, 0, before + 1)) for before in range(MAX_FAILURES - 1)]
    steps.append(np.where(clears, step(rows + 1, 0), step(after_lock, MAX_FAILURES - 1)))
    jump = np.append(np.stack(steps, 1).ravel(), end)
    added = np.append(np.repeat(~clears, MAX_FAILURES), False).astype(np.int64)
    cleared = np.append(np.repeat(clears, MAX_FAILURES), False)
    lock = np.full(end + 1, -1)
    lock[MAX_FAILURES - 1 : end : MAX_FAILURES] = np.where(clears, -1, rows)
    while (jump != end).any():
        added = np.where(cleared[jump], added[jump], added + added[jump])
        lock = np.where(cleared[jump] | (lock[jump] >= 0), lock[jump], lock)
        cleared = cleared | cleared[jump]
        jump = jump[jump]
    return tuple(x[:end].reshape(n, MAX_FAILURES) for x in (added, cleared, lock))


def first_to_count(group: np.ndarray, offset: np.ndarray, unlock: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """Rows that may be the first of their group to count, after a lock from before it.

    ``stored`` is the end of a lock that the account had before its log, as an offset; it may lie anywhere.
    """
    first = np.diff(group, prepend=-1) != 0
    before = np.where(first, -1, np.concatenate([[0], offset[:-1]]))
    earlier = np.cumsum(unlock) - unlock
    unlocked = earlier > earlier[first][group]
    in_reach = (offset != before) & ((before < LOCK_MS) | ((before < stored) & (offset >= stored)))
    return np.flatnonzero(~unlocked & (first | unlock | in_reach))


TABLE = "_key bigint, _block bigint, entry bigint, before int, added bigint, cleared boolean, lock bigint"


def _tables(rows: DataFrame) -> DataFrame:
    """``TABLE`` for all hours in ``rows``; of neighbouring entries with the same end only the latest is returned."""
    names = [column.split()[0] for column in TABLE.split(", ")]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_groups(batches):
            seq = batch.column("seq").to_numpy()
            new = np.zeros(len(seq), bool)
            new[group_starts(batch, None)] = True
            # Copies of a row have its time and number, so they follow it.
            batch = batch.filter(pa.array(new | (np.diff(seq, prepend=seq[0] - 1) != 0)))
            times = batch.column("ts_ms").to_numpy()
            starts = group_starts(batch, None)
            group = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(times)))
            offset = times - times[starts][group]
            unlock, right = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("unlock", "_ok"))
            stored = batch.column("_seed_lock").fill_null(-_ALWAYS).to_numpy() - times[starts][group]
            ends = end_states(group, offset, unlock, right)
            entries = first_to_count(group, offset, unlock, stored)
            for before in range(MAX_FAILURES):
                added, cleared, lock = (x[entries, before] for x in ends)
                same = np.append(np.all([np.diff(x.astype(np.int64)) == 0 for x in (group[entries], added, cleared, lock)], axis=0), False)
                rows, added, cleared, lock = (x[~same] for x in (entries, added, cleared, lock))
                made = [
                    np.where(unlock[rows], _ALWAYS, times[rows]), np.full(len(rows), before, np.int32), added, cleared,
                    pa.array(times[lock] + LOCK_MS, pa.int64(), mask=lock < 0),
                ]
                at = pa.array(rows)
                yield pa.RecordBatch.from_arrays([batch.column("_key").take(at), batch.column("_block").take(at), *map(pa.array, made)], names)

    return rows.repartition("_key", "_block").sortWithinPartitions("_key", "_block", "ts_ms", "seq").mapInArrow(build, TABLE)


def _chain(tables: DataFrame) -> DataFrame:
    """``_key, _block, left_failures, left_lock``: what each hour with a table leaves to the next."""
    state = "_key bigint, _block bigint, left_failures bigint, left_lock bigint"

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = block = following = failures = locked = None
        done = False

        def states(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.int64()) for k in range(4)], [c.split()[0] for c in state.split(", ")])

        for batch in batches:
            found = []
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[:2] != (key, block):
                    if key is not None:
                        found.append((key, following, failures, locked))
                    key, block, following, done = row[0], row[1], row[7], False
                    if row[8]:
                        failures, locked = row[9:]
                entry, before, added, cleared, lock = row[2:7]
                if not done and before == min(failures, MAX_FAILURES - 1) and (locked is None or entry >= locked):
                    failures = added if cleared else failures + added
                    locked = lock if cleared or lock is not None else locked
                    done = True
            yield states(found)
        yield states([(key, following, failures, locked)] if key is not None else [])

    columns = [c.split()[0] for c in TABLE.split(", ")] + ["next_block", "opens", "failures", "stored"]
    return tables.select(*columns).repartition("_key").sortWithinPartitions("_key", "_block", "entry").mapInArrow(follow, state)


def with_states(rows: DataFrame) -> DataFrame:
    """``rows`` with ``_segment``, a stretch of an account's log, and the state before it as the ``_seed_*`` columns.

    ``rows`` has ``seq, ts_ms, user_id, kind, _ok`` and each account's stored state in ``_seed_failures`` and ``_seed_lock``.
    """
    tagged = rows.withColumn("_block", F.floor(F.col("ts_ms") / HOUR_MS).cast("bigint"))
    unlock = F.coalesce(F.col("kind") == "unlock", F.lit(False)).alias("unlock")
    keyed = tagged.select(F.col("user_id").alias("_key"), "_block", "ts_ms", "seq", unlock, "_ok", "_seed_failures", "_seed_lock")
    # One row per account and hour: bounded by the time span, not by the rows.
    account = Window.partitionBy("_key")
    in_order = account.orderBy("_block")
    first = F.col("last_before").isNull()
    gap = F.col("first.ts_ms") - F.col("last_before") >= LOCK_MS
    clears = F.col("first.unlock") | (F.col("first._ok") & gap & (F.col("stored").isNull() | (F.col("first.ts_ms") >= F.col("stored"))))
    blocks = (
        keyed.groupBy("_key", "_block")
        .agg(
            F.min(F.struct("ts_ms", "seq", "unlock", "_ok")).alias("first"), F.max("ts_ms").alias("last"), F.count("*").alias("rows"),
            F.max("_seed_failures").alias("failures"), F.max("_seed_lock").alias("stored"),
        )
        .withColumns({"last_before": F.lag("last").over(in_order), "busy": F.sum("rows").over(account) > SPLIT_ABOVE})
        .withColumn("opens", first | clears)
        .withColumns({"next_block": F.lead("_block").over(in_order), "next_opens": F.lead("opens").over(in_order)})
    )
    clean = F.col("busy") & ~first
    blocks = blocks.withColumns({"failures": F.when(clean, 0).otherwise(F.col("failures")), "stored": F.when(~clean, F.col("stored"))})
    feeding = blocks.where(F.col("busy") & ~F.col("next_opens")).select("_key", "_block", "next_block", "opens", "failures", "stored")
    tables = _tables(keyed.join(feeding.select("_key", "_block"), ["_key", "_block"], "left_semi"))
    left = _chain(tables.join(feeding, ["_key", "_block"]))
    known = F.col("opens") | ~F.col("busy")
    states = blocks.join(left, ["_key", "_block"], "left").select(
        F.col("_key").alias("user_id"), "_block", F.when(F.col("busy"), F.col("_block")).otherwise(0).alias("_segment"),
        F.when(known, F.col("failures")).otherwise(F.col("left_failures")).alias("_seed_failures"),
        F.when(known, F.col("stored")).otherwise(F.col("left_lock")).alias("_seed_lock"),
    )
    return tagged.drop("_seed_failures", "_seed_lock").join(states, ["user_id", "_block"]).drop("_block")
