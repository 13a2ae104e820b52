"""Continuous log replays that tolerate late rows and survive restarts.

Rows of the login and request logs arrive in ``seq`` order, some up to a
known lateness behind rows with later event times, yet each row must be
labelled in event-time order per key. Each micro-batch (``foreachBatch``):

1. sets rows older than the previous watermark aside in ``late``: a new row is at
   most ``lateness_ms`` behind anything seen before, so such a row is either a
   redelivered copy of a labelled row or later than promised (``late_rows`` returns
   the latter);
2. adds the rest to the *pending* rows (deduplicated by ``seq``);
3. advances the watermark to (latest event time seen) − ``lateness_ms`` and
   labels the pending rows behind it with the batch replay, starting each
   key from its *carried* state;
4. writes the labels to ``out/batch_id=<id>`` and the new pending rows,
   carried state and watermark to ``state/<id>``.

Every folder is keyed by the batch id, so a retried batch overwrites its
own output, and a restart resumes from Spark's checkpoint and the latest
complete state folder. ``flush`` labels the rows still pending (those
within the lateness horizon of the end of the log) into ``tail``, which is
replaced on every flush; ``results`` returns the final labels.
State lives in the shared work folder, never on one machine.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worklens.session import list_dirs, path_exists


class LateLogReplay:
    """One continuous replay; see the module docstring for the protocol."""

    def __init__(
        self,
        spark: SparkSession,
        run_dir: str,
        key: str,
        lateness_ms: int,
        rows_schema: StructType,
        carry_schema: StructType,
        prepare: Callable[[DataFrame], DataFrame],
        label: Callable[[DataFrame, DataFrame], DataFrame],
        carry: Callable[[DataFrame], DataFrame],
        prune: Callable[[DataFrame, int], DataFrame],
        output: Callable[[DataFrame], DataFrame],
    ):
        self.spark = spark
        self.run_dir = run_dir.rstrip("/")
        self.key = key
        self.lateness_ms = lateness_ms
        self.rows_schema = rows_schema
        self.carry_schema = carry_schema
        self.prepare = prepare
        self.label = label
        self.carry = carry
        self.prune = prune
        self.output = output

    # ------------------------------------------------------------ state folders

    def _state(self, batch_id: int) -> str:
        return f"{self.run_dir}/state/{batch_id}"

    def _latest_state(self, before: int | None = None) -> int | None:
        ids = []
        for name in list_dirs(self.spark, f"{self.run_dir}/state"):
            if name.isdigit() and (before is None or int(name) < before):
                if path_exists(self.spark, f"{self._state(int(name))}/meta/_SUCCESS"):
                    ids.append(int(name))
        return max(ids) if ids else None

    def _load(self, batch_id: int | None) -> tuple[DataFrame, DataFrame, int | None]:
        if batch_id is None:
            empty_rows = self.spark.createDataFrame([], self.rows_schema)
            return empty_rows, self.spark.createDataFrame([], self.carry_schema), None
        folder = self._state(batch_id)
        pending = self.spark.read.schema(self.rows_schema).parquet(f"{folder}/pending")
        carry = self.spark.read.schema(self.carry_schema).parquet(f"{folder}/carry")
        max_ts = self.spark.read.parquet(f"{folder}/meta").first()["max_ts"]
        return pending, carry, max_ts

    # ------------------------------------------------------------ micro-batches

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """``foreachBatch`` handler."""
        pending, carry, max_ts = self._load(self._latest_state(before=batch_id))
        new = self.prepare(batch).select(*self.rows_schema.fieldNames())
        if max_ts is not None:
            behind = F.col("ts_ms") < F.lit(max_ts - self.lateness_ms)
            new.filter(behind).write.mode("overwrite").parquet(f"{self.run_dir}/late/batch_id={batch_id}")
            new = new.filter(~behind)
        folder = self._state(batch_id)
        pending.unionByName(new).dropDuplicates(["seq"]).write.mode("overwrite").parquet(f"{folder}/all")
        rows = self.spark.read.schema(self.rows_schema).parquet(f"{folder}/all")
        batch_max = rows.agg(F.max("ts_ms")).first()[0]
        seen = [x for x in (max_ts, batch_max) if x is not None]
        max_ts = max(seen) if seen else None
        watermark = None if max_ts is None else max_ts - self.lateness_ms

        ready = rows if watermark is None else rows.filter(F.col("ts_ms") < F.lit(watermark))
        labels = self.label(ready, carry)
        labels.write.mode("overwrite").parquet(f"{folder}/labels")
        labels = self.spark.read.parquet(f"{folder}/labels")
        self.output(labels).write.mode("overwrite").parquet(f"{self.run_dir}/out/batch_id={batch_id}")

        changed = self.carry(labels)
        kept = carry.join(changed.select(self.key), self.key, "left_anti")
        new_carry = kept.unionByName(changed.select(*self.carry_schema.fieldNames()))
        if watermark is not None:
            new_carry = self.prune(new_carry, watermark)
        new_carry.write.mode("overwrite").parquet(f"{folder}/carry")
        still = rows if watermark is None else rows.filter(F.col("ts_ms") >= F.lit(watermark))
        still.write.mode("overwrite").parquet(f"{folder}/pending")
        self.spark.createDataFrame([(max_ts,)], "max_ts long").write.mode("overwrite").parquet(f"{folder}/meta")

    def flush(self) -> None:
        """Label the rows still inside the lateness horizon, replacing the previous tail."""
        latest = self._latest_state()
        if latest is None:
            return
        pending, carry, _ = self._load(latest)
        labels = self.label(pending, carry)
        tail = f"{self.run_dir}/tail/after_batch={latest}"
        self.output(labels).write.mode("overwrite").parquet(tail)

    def late_rows(self) -> DataFrame:
        """Rows that came later than ``lateness_ms`` allows and therefore have no label."""
        if not path_exists(self.spark, f"{self.run_dir}/late"):
            return self.spark.createDataFrame([], self.rows_schema)
        late = self.spark.read.schema(self.rows_schema).parquet(f"{self.run_dir}/late")
        return late.dropDuplicates(["seq"]).join(self.results().select("seq"), "seq", "left_anti")

    def results(self) -> DataFrame:
        """Final labels: every finished batch plus the tail of the latest flush."""
        latest = self._latest_state()
        parts = []
        if path_exists(self.spark, f"{self.run_dir}/out"):
            committed = self.spark.read.parquet(f"{self.run_dir}/out")
            if latest is not None:
                committed = committed.filter(F.col("batch_id") <= latest)
            parts.append(committed.drop("batch_id"))
        tail = f"{self.run_dir}/tail/after_batch={latest}"
        if latest is not None and path_exists(self.spark, tail):
            parts.append(self.spark.read.parquet(tail))
        if not parts:
            raise ValueError("the stream has not processed any batch")
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def run_available(
    spark: SparkSession,
    source: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
) -> None:
    """Process everything the source holds now, then stop (restartable from ``checkpoint``)."""
    query = (
        source.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
