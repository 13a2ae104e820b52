"""Skew-safe positions equal plain row_number() positions."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from worklens.operators.ranking import hour_tile, newest_first, number_all, rank_within, top_n_per_key


def _rows(spark):
    # made-up rows: one hot key holding most rows, null keys, null times and ties
    base = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(3000):
        key = 7 if i % 3 else (None if i % 10 == 0 else i % 17)
        ts = None if i % 97 == 0 else base + dt.timedelta(minutes=(i * 37) % 5000)
        rows.append((i, key, ts, (i * 13) % 9))
    return spark.createDataFrame(rows, "id long, owner_id long, created_at timestamp, value long")


def test_positions_per_key_match_row_number(spark):
    df = _rows(spark)
    got = rank_within(df, ["owner_id"], newest_first(), [hour_tile("created_at")])
    want = df.withColumn(
        "position", F.row_number().over(Window.partitionBy("owner_id").orderBy(*newest_first())).cast("long")
    )
    assert got.count() == df.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_global_positions_with_nested_tiles_match_row_number(spark):
    df = _rows(spark)
    order = [F.col("value").desc(), F.col("id").asc()]
    tiles = [(F.col("value"), False), (F.floor(F.col("id") / 100), True)]
    got = rank_within(df, [], order, tiles)
    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert sorted(r.position for r in got.collect()) == list(range(1, 3001))


def test_top_n_per_key(spark):
    df = _rows(spark)
    got = top_n_per_key(df, ["owner_id"], newest_first(), 3)
    assert got.groupBy("owner_id").count().agg(F.max("count")).first()[0] == 3


def test_positions_over_all_rows_split_one_busy_second(spark):
    # made-up rows, nearly all created in the same second, and some without a time
    busy = F.to_timestamp(F.lit("2024-05-01 10:00:00"))
    created = F.when(F.col("id") % 50 == 0, None).when(F.col("id") % 40 == 0, busy + F.expr("INTERVAL 1 HOUR")).otherwise(busy)
    df = spark.range(5000).withColumn("created_at", created).repartition(6)
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    got = number_all(df, newest_first())
    spark.conf.set(name, "true")
    want = df.withColumn("position", F.row_number().over(Window.orderBy(*newest_first())).cast("long"))
    assert got.count() == 5000 and got.exceptAll(want.select(*got.columns)).count() == 0
    assert len(got.inputFiles()) > 4
    assert number_all(df.limit(0), newest_first()).count() == 0
