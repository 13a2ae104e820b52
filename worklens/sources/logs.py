"""Event logs: declared-schema reads, redelivery removal, typed day-partitioned tables.

Both logs arrive dirty: some rows late (their ``seq`` follows rows with later
event times) and some delivered twice as identical rows with the same
``seq``. Redelivered rows are dropped by ``seq``; late rows are kept, since
every consumer orders by event time, not by arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from worklens.functions.emails import canonical_email, is_valid_email
from worklens.functions.times import day_text, from_epoch_ms
from worklens.functions.web import is_metered
from worklens.sources.snapshot import read_raw

LOGINS_TABLE = StructType(
    [
        StructField("seq", LongType()),
        StructField("ts", TimestampType()),
        StructField("day", StringType()),
        StructField("email", StringType()),
        StructField("canonical_email", StringType()),
        StructField("email_valid", BooleanType()),
        StructField("ip", StringType()),
        StructField("kind", StringType()),
        StructField("password_ok", BooleanType()),
    ]
)
REQUESTS_TABLE = StructType(
    [
        StructField("seq", LongType()),
        StructField("ts", TimestampType()),
        StructField("day", StringType()),
        StructField("ip", StringType()),
        StructField("url", StringType()),
        StructField("origin", StringType()),
        StructField("metered", BooleanType()),
    ]
)


def once_per_seq(log: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows sharing a ``seq`` are identical, keep one."""
    return log.dropDuplicates(["seq"])


def read_login_attempts(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_seq(read_raw(spark, folder, "login_attempts"))


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return once_per_seq(read_raw(spark, folder, "requests"))


def typed_logins(log: DataFrame) -> DataFrame:
    """Login log with event time, day and canonical e-mail (null when malformed)."""
    ts = from_epoch_ms(F.col("ts_ms"))
    valid = is_valid_email(F.col("email"))
    return log.select(
        "seq",
        ts.alias("ts"),
        day_text(ts).alias("day"),
        "email",
        F.when(valid, canonical_email(F.col("email"))).alias("canonical_email"),
        valid.alias("email_valid"),
        "ip",
        "kind",
        "password_ok",
    )


def typed_requests(log: DataFrame) -> DataFrame:
    """Request log with event time, day and the metering flag."""
    ts = from_epoch_ms(F.col("ts_ms"))
    return log.select(
        "seq", ts.alias("ts"), day_text(ts).alias("day"), "ip", "url", "origin", is_metered(F.col("url")).alias("metered")
    )


def write_by_day(df: DataFrame, path: str, parts: int | None = None) -> None:
    """Write a typed log, redelivered rows once, partitioned by ``day`` with ``parts`` files a day.

    One shuffle by day and a hash of ``seq`` brings copies together and fills each
    file from one task. By default a month of days takes about as many files as the
    session has shuffle partitions.
    """
    parts = parts or 1 + int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 30
    dealt = df.withColumn("_part", F.pmod(F.xxhash64("seq"), F.lit(parts))).repartition("day", "_part")
    once = dealt.dropDuplicates(["day", "_part", "seq"]).drop("_part")
    once.sortWithinPartitions("day", "seq").write.mode("overwrite").partitionBy("day").parquet(path)


def read_by_day(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a day-partitioned log back with its declared schema (``day`` stays text)."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
