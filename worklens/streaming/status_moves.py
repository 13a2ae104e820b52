"""Board status moves applied continuously to the tasks table.

Acceptance of a move depends only on the stored tables (the task exists,
its project exists, the actor is an admin or the project's owner, the
status is one of the three), so each micro-batch is decided on its own.

The tasks table is kept in buckets by task id. Each row carries the ``seq`` of
the move that it shows, so the highest accepted ``seq`` wins whatever the batch
split. A batch rewrites only the buckets that hold a moved task, under
``state/<batch id>/tasks``, and then writes ``state/<batch id>/current``, which names
the batch that wrote each bucket last. Rejected moves go to
``rejects/batch_id=<id>``. A retried batch starts from the state before it and
rewrites its own folders, so it is applied once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.model import Snapshot
from worklens.operators import changes
from worklens.session import list_dirs, path_exists

#: Tasks in a bucket, on average, when the table is first written.
BUCKET_ROWS = 1_000_000
CURRENT = "bucket int, writer string, buckets int"
_STORED = "stored"


class StatusMoves:
    def __init__(self, spark: SparkSession, run_dir: str, db: Snapshot):
        self.spark = spark
        self.state = f"{run_dir.rstrip('/')}/state"
        self.run_dir = run_dir.rstrip("/")
        self.db = db
        if not path_exists(spark, f"{self.state}/{_STORED}/current/_SUCCESS"):
            self.buckets = db.tasks.count() // BUCKET_ROWS + 1
            self._write(_STORED, db.tasks.withColumn("_moved", F.lit(None).cast("long")), {})
        self.buckets = self._current().first()["buckets"]

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")

    def _current(self, before: int | None = None) -> DataFrame:
        """``CURRENT`` after the latest finished batch, or after the latest one ahead of ``before``."""
        batches = [int(n) for n in list_dirs(self.spark, self.state) if n.isdigit() and (before is None or int(n) < before)]
        for batch in sorted(batches, reverse=True):
            if path_exists(self.spark, f"{self.state}/{batch}/current/_SUCCESS"):
                return self.spark.read.schema(CURRENT).parquet(f"{self.state}/{batch}/current")
        return self.spark.read.schema(CURRENT).parquet(f"{self.state}/{_STORED}/current")

    def _write(self, writer: str, tasks: DataFrame | None, current: dict[int, str]) -> None:
        """Write whole buckets of ``tasks``, then which batch wrote each bucket last."""
        folder = f"{self.state}/{writer}"
        if tasks is not None:
            bucketed = tasks.withColumn("_bucket", self._bucket()).repartition("_bucket")
            bucketed.write.mode("overwrite").partitionBy("_bucket").parquet(f"{folder}/tasks")
            written = [int(name.partition("=")[2]) for name in list_dirs(self.spark, f"{folder}/tasks") if name.startswith("_bucket=")]
            current = current | dict.fromkeys(written, writer)
        # Without any task there is still a row that tells the number of buckets.
        rows = [(bucket, last, self.buckets) for bucket, last in sorted(current.items())] or [(None, None, self.buckets)]
        self.spark.createDataFrame(rows, CURRENT).coalesce(1).write.mode("overwrite").parquet(f"{folder}/current")

    def _read(self, current: dict[int, str]) -> DataFrame:
        schema = f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in self.db.tasks.schema)}, _moved bigint"
        paths = [f"{self.state}/{writer}/tasks/_bucket={bucket}" for bucket, writer in current.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        decided = changes.decide_task_status(self.db, batch)
        decided.write.mode("overwrite").parquet(f"{self.run_dir}/decided/batch_id={batch_id}")
        decided = self.spark.read.parquet(f"{self.run_dir}/decided/batch_id={batch_id}")
        changes.rejects(decided).write.mode("overwrite").parquet(f"{self.run_dir}/rejects/batch_id={batch_id}")

        accepted = decided.filter(F.col("outcome") == "applied")
        current = {r["bucket"]: r["writer"] for r in self._current(before=batch_id).collect() if r["writer"]}
        touched = {r["bucket"] for r in accepted.select(self._bucket().alias("bucket")).distinct().collect()}
        held = {bucket: writer for bucket, writer in current.items() if bucket in touched}
        self._write(str(batch_id), self._moved(self._read(held), accepted) if held else None, current)

    def _moved(self, tasks: DataFrame, accepted: DataFrame) -> DataFrame:
        """``tasks`` with the status of the latest move of each, unless a later one has been applied."""
        latest = accepted.groupBy(F.col("id").alias("_mid")).agg(F.max(F.struct("seq", "status")).alias("_m"))
        later = F.coalesce(F.col("_m.seq") > F.coalesce("_moved", F.lit(-(2**63))), F.lit(False))
        return tasks.join(latest, F.col("id") == F.col("_mid"), "left").select(
            *(F.when(later, F.col("_m.status")).otherwise(F.col(c)).alias(c) if c == "status" else F.col(c) for c in self.db.tasks.columns),
            F.when(later, F.col("_m.seq")).otherwise(F.col("_moved")).alias("_moved"),
        )

    def tasks(self) -> DataFrame:
        """The tasks table after the latest finished batch (the stored table before any)."""
        current = {r["bucket"]: r["writer"] for r in self._current().collect() if r["writer"]}
        return self._read(current).drop("_moved")
