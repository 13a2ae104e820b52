"""Continuous jobs: lockout and rate-limit replays over log streams, board status moves.

Each job reads its log or change table as a file stream with a declared
schema, processes what is available, and returns the final result. Run
again with the same ``run_dir`` it resumes from its checkpoint; new files
in the source folder are processed exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from worklens.operators import lockouts, ratelimits
from worklens.session import list_dirs, new_run_dir, use_utc
from worklens.sources import schemas
from worklens.sources.snapshot import read_snapshot, read_users, table_path
from worklens.streaming.log_replay import LateLogReplay, run_available
from worklens.streaming.status_moves import StatusMoves

# Rows may arrive up to four hours behind rows with later event times.
LATENESS_MS = 4 * 3_600_000

LOCKOUT_CARRY = StructType(
    [
        StructField("user_id", LongType()),
        StructField("_seed_failures", LongType()),
        StructField("_seed_lock", LongType()),
    ]
)
WINDOW_CARRY = StructType(
    [
        StructField("ip", StringType()),
        StructField("_seed_start", LongType()),
        StructField("_seed_count", LongType()),
    ]
)


def _stream(
    spark: SparkSession, folder: str, table: str, source: str | None, schema: StructType, max_files: int | None
) -> DataFrame:
    """The table as a file stream: every file of ``source``, or ``<table>.parquet`` in ``folder``, a file or a folder of files."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source is None and f"{table}.parquet" in list_dirs(spark, folder):
        source = table_path(folder, table)
    if source is None:
        # A stream reads folders only, so a table in one file is picked out of its folder.
        reader = reader.option("pathGlobFilter", f"{table}.parquet")
    return reader.parquet(source or folder)


def _window_expired(window_ms: int):
    def prune(carry: DataFrame, watermark: int) -> DataFrame:
        # a window that ended before the watermark cannot hold a future row
        return carry.filter(F.col("_seed_start") + F.lit(window_ms) > F.lit(watermark))

    return prune


def account_lockouts_stream(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    run_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Lockout labels of the login stream, equal to the batch replay of the whole log."""
    use_utc(spark)
    users = read_users(spark, folder)
    run = run_dir or new_run_dir(spark, "account_lockouts_stream")

    def prune(carry: DataFrame, watermark: int) -> DataFrame:
        # a clean account is the state every account starts from
        return carry.filter((F.col("_seed_failures") != 0) | F.col("_seed_lock").isNotNull())

    replay = LateLogReplay(
        spark, run, "user_id", LATENESS_MS, schemas.LOGIN_ATTEMPTS, LOCKOUT_CARRY,
        prepare=lambda batch: batch,
        label=lambda rows, carry: lockouts.replay_lockouts(rows, users, carry),
        carry=lockouts.lockout_carry,
        prune=prune,
        output=lambda labels: labels.select(
            "seq", "user_id", "outcome", "attempts",
            F.timestamp_millis(F.col("locked_until_ms")).alias("locked_until"), "attempts_left", "minutes_left",
        ),
    )
    stream = _stream(spark, folder, "login_attempts", source, schemas.LOGIN_ATTEMPTS, max_files)
    run_available(spark, stream, replay.process, f"{run}/checkpoint")
    replay.flush()
    return replay.results()


def login_rate_limits_stream(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    run_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per-address login limit labels of the login stream, equal to the batch job."""
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "login_rate_limits_stream")
    window, limit = ratelimits.LOGIN_WINDOW_MS, ratelimits.LOGIN_LIMIT
    replay = LateLogReplay(
        spark, run, "ip", LATENESS_MS, schemas.LOGIN_ATTEMPTS, WINDOW_CARRY,
        prepare=lambda batch: batch.filter(F.col("kind") == "login"),
        label=lambda rows, carry: ratelimits.label_windows(ratelimits.login_rows(rows), window, limit, True, carry),
        carry=ratelimits.window_carry,
        prune=_window_expired(window),
        output=ratelimits.login_labels,
    )
    stream = _stream(spark, folder, "login_attempts", source, schemas.LOGIN_ATTEMPTS, max_files)
    run_available(spark, stream, replay.process, f"{run}/checkpoint")
    replay.flush()
    return replay.results()


def request_rate_limits_stream(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    run_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Per-address request limit labels of the request stream, equal to the batch job."""
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "request_rate_limits_stream")
    window, limit = ratelimits.REQUEST_WINDOW_MS, ratelimits.REQUEST_LIMIT
    replay = LateLogReplay(
        spark, run, "ip", LATENESS_MS, schemas.REQUESTS, WINDOW_CARRY,
        prepare=lambda batch: batch.filter(ratelimits.is_metered(F.col("url"))),
        label=lambda rows, carry: ratelimits.label_windows(ratelimits.metered_rows(rows), window, limit, False, carry),
        carry=ratelimits.window_carry,
        prune=_window_expired(window),
        output=lambda labels: ratelimits.request_labels(labels, limit),
    )
    stream = _stream(spark, folder, "requests", source, schemas.REQUESTS, max_files)
    run_available(spark, stream, replay.process, f"{run}/checkpoint")
    replay.flush()
    return replay.results()


def task_status_stream(
    spark: SparkSession,
    folder: str,
    source: str | None = None,
    run_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Board status moves applied continuously; returns ``id, status`` of the latest tasks table."""
    use_utc(spark)
    run = run_dir or new_run_dir(spark, "task_status_stream")
    moves = StatusMoves(spark, run, read_snapshot(spark, folder))
    stream = _stream(spark, folder, "task_changes", source, schemas.TASK_CHANGES, max_files)
    run_available(spark, stream, moves.process, f"{run}/checkpoint")
    return moves.tasks().select("id", "status")
