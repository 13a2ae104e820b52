"""Typed reads and writes of the tracker's tables.

``read_raw`` reads one export with its declared schema (an absent export is an
empty table). ``type_users``/``type_projects``/``type_tasks`` convert the
time encodings to UTC timestamps and fill the defaults an older export lacks.
``write_snapshot`` persists a new state to a fresh folder: Parquet tables
cannot be updated in place, so a change produces a new snapshot.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from worklens.functions.times import from_epoch_ms, parse_iso_ms, parse_sql_time
from worklens.model import Snapshot
from worklens.session import path_exists
from worklens.sources import schemas


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """One raw export or log with its declared schema; empty when it does not exist."""
    schema = schemas.RAW[name]
    path = table_path(folder, name) if fmt == "parquet" else f"{folder.rstrip('/')}/{name}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).format(fmt).load(path)


def type_users(raw: DataFrame) -> DataFrame:
    """Typed users: ISO lock text and SQL creation text to timestamps, null failures to 0."""
    if "failed_login_attempts" not in raw.columns:
        raw = raw.withColumn("failed_login_attempts", F.lit(None).cast("int"))
    if "locked_until" not in raw.columns:
        raw = raw.withColumn("locked_until", F.lit(None).cast("string"))
    return raw.select(
        "id",
        "name",
        "email",
        "password_hash",
        "role",
        F.coalesce(F.col("failed_login_attempts"), F.lit(0)).cast("int").alias("failed_login_attempts"),
        parse_iso_ms(F.col("locked_until")).alias("locked_until"),
        parse_sql_time(F.col("created_at")).alias("created_at"),
    )


def type_projects(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id",
        "name",
        "description",
        "owner_id",
        parse_sql_time(F.col("created_at")).alias("created_at"),
    )


def type_tasks(raw: DataFrame) -> DataFrame:
    return raw.select(
        "id",
        "project_id",
        "title",
        "description",
        "status",
        from_epoch_ms(F.col("due_date")).alias("due_date"),
        parse_sql_time(F.col("created_at")).alias("created_at"),
    )


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return type_users(read_raw(spark, folder, "users"))


def read_projects(spark: SparkSession, folder: str) -> DataFrame:
    return type_projects(read_raw(spark, folder, "projects"))


def read_tasks(spark: SparkSession, folder: str, created_since: _dt.datetime | None = None) -> DataFrame:
    """Typed tasks; with ``created_since``, only those created at or after it may be kept.

    The cut is applied to the raw text as well: ``YYYY-MM-DD HH:MM:SS`` text
    sorts like the instant it names, and text of another shape parses to
    null (never kept by a time filter), so comparing the text drops nothing
    the typed filter keeps, and the comparison reaches the Parquet reader,
    which skips row groups whose statistics lie before the cut.
    """
    raw = read_raw(spark, folder, "tasks")
    if created_since is not None:
        raw = raw.filter(F.col("created_at") >= F.lit(created_since.strftime("%Y-%m-%d %H:%M:%S")))
    return type_tasks(raw)


def read_snapshot(spark: SparkSession, folder: str) -> Snapshot:
    """The three typed tables of an export folder."""
    return Snapshot(
        users=read_users(spark, folder),
        projects=read_projects(spark, folder),
        tasks=read_tasks(spark, folder),
    )


def read_typed(spark: SparkSession, folder: str) -> Snapshot:
    """A snapshot previously written by ``write_snapshot``."""
    return Snapshot(
        users=spark.read.schema(schemas.USERS).parquet(f"{folder}/users"),
        projects=spark.read.schema(schemas.PROJECTS).parquet(f"{folder}/projects"),
        tasks=spark.read.schema(schemas.TASKS).parquet(f"{folder}/tasks"),
    )


MONTH = "created_month"


def write_tasks_by_month(tasks: DataFrame, path: str) -> None:
    """Write typed tasks partitioned by creation month (``YYYY-MM``), clustered by time in each file.

    Rows are dealt by ranges of time first, so that a task writes to few months and a busy
    month is written by several tasks.
    """
    dated = tasks.withColumn(MONTH, F.date_format(F.col("created_at"), "yyyy-MM"))
    dated.repartitionByRange(MONTH, "created_at", "id").sortWithinPartitions(MONTH, "created_at").write.mode("overwrite").partitionBy(MONTH).parquet(path)


def read_tasks_by_month(spark: SparkSession, path: str, created_since: _dt.datetime | None = None) -> DataFrame:
    """Typed tasks written by ``write_tasks_by_month``; with ``created_since`` only later ones.

    The month partition filter prunes whole folders and the time filter
    prunes row groups, before any row is read.
    """
    schema = StructType(schemas.TASKS.fields + [StructField(MONTH, StringType())])
    df = spark.read.schema(schema).parquet(path)
    if created_since is not None:
        df = df.filter(
            (F.col(MONTH) >= F.lit(created_since.strftime("%Y-%m")))
            & (F.col("created_at") >= F.to_timestamp(F.lit(created_since.strftime("%Y-%m-%d %H:%M:%S") + "Z"),
                                                     "yyyy-MM-dd HH:mm:ssXXX"))
        )
    return df.select(*schemas.TASKS.fieldNames())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_snapshot(snapshot: Snapshot, folder: str, only: tuple[str, ...] = ("users", "projects", "tasks")) -> None:
    """Persist the named tables of a snapshot under ``folder``."""
    for name in only:
        write_table(getattr(snapshot, name), f"{folder}/{name}")
