"""Ordered per-key replays of event logs that stay parallel on hot keys.

A lockout counter is a state machine per account: each row's label depends on
every earlier row of the account. Grouping an account's rows into one pandas frame
would put a hot one in one task and in memory at once. Instead its rows come in
segments, each with the state that it starts from. Rows are shuffled by
(key, segment), sorted inside each partition by (key, segment, time, seq), and
streamed through ``mapInPandas``: the state machine sees Arrow batches in order and
carries its state from one batch to the next, so memory is one batch.

The per-row Python is only the transition function; Spark does the
partitioning, the sort and the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType


def ordered_replay(
    rows: DataFrame,
    key: str,
    run: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
    schema: StructType,
    ts: str = "ts_ms",
    tiebreak: str = "seq",
) -> DataFrame:
    """Stream each (key, segment) in (ts, tiebreak) order through ``run``.

    ``run`` receives the partition's Arrow batches in order; a (key,
    segment) may continue from one batch into the next, so ``run`` must
    carry its state across batches and reset it when the pair changes.
    """
    ordered = rows.repartition(key, "_segment").sortWithinPartitions(key, "_segment", ts, tiebreak)
    return ordered.mapInPandas(run, schema)


def groups_in_order(batches: Iterator[pd.DataFrame], key: str, columns: list[str]):
    """Yield ``(batch, rows)`` where rows are tuples ``(new_group, *columns)``.

    ``new_group`` is true on the first row of each (key, segment) run; runs
    may span batches. A row whose ``seq`` equals the previous row's is a
    redelivered copy (copies are identical, so the sort puts them next to
    each other): it is left out of both the batch and the rows, which makes
    an up-front de-duplication shuffle unnecessary.
    """
    current = None
    last_seq = None
    for pdf in batches:
        keys = pdf[key].tolist()
        segs = pdf["_segment"].tolist()
        seqs = pdf["seq"].tolist()
        keep, flags = [], []
        for k, s, q in zip(keys, segs, seqs):
            dup = (k, s) == current and q == last_seq
            keep.append(not dup)
            if not dup:
                flags.append((k, s) != current)
            current, last_seq = (k, s), q
        if not all(keep):
            pdf = pdf[keep].reset_index(drop=True)
        cols = [pdf[c].tolist() for c in columns]
        yield pdf, zip(flags, *cols)
