"""Positions within a key that stay parallel when one key holds a third of the rows.

``row_number().over(Window.partitionBy(key).orderBy(...))`` sorts every row
of a key inside one task, so a hot owner or a busy project serialises the
whole job. (A position over all rows has no key; see ``number_all``.) Here the
order is cut into *tiles*: coarse values that sort the same way as the order
(for a newest-first order, the hour of creation). Three steps:

1. count rows per (key, tile) with a partial aggregate;
2. turn those counts into offsets with a window over the small count table
   (a key has at most one row per tile, bounded by the time span, not by
   the data size);
3. number rows inside each (key, tile) group and add the offset.

Every step runs in JVM code. A tile group holds one key's rows of one hour,
so no task receives more than that; tiles can be nested (coarse to fine) when
one level is not selective enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from worklens.session import new_run_dir

Tile = tuple[Column, bool]  # (expression, ascending)


def _dir(c: str, ascending: bool) -> Column:
    return F.col(c).asc() if ascending else F.col(c).desc()


def _lowest(dtype: T.DataType) -> Column:
    """A value of ``dtype`` that sorts before every real value (where nulls sort by default)."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.lit("0001-01-01 00:00:00").cast(dtype)
    if isinstance(dtype, T.DateType):
        return F.lit("0001-01-01").cast(dtype)
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        return F.lit(float("-inf")).cast(dtype)
    if isinstance(dtype, T.IntegerType):
        return F.lit(-(2**31)).cast(dtype)
    return F.lit(-(2**63)).cast(dtype)


def rank_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    tiles: Sequence[Tile],
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = row_number over (partition by ``keys`` order by ``order``).

    ``tiles`` must be monotone with ``order``: sorting by the tiles (in their
    directions, nulls placed as Spark places them by default) never
    contradicts sorting by ``order``. ``order`` must be total within a key
    (end it with a unique column) for positions to be deterministic.
    """
    # non-null stand-ins for keys and tiles, so that every join below is a
    # plain equi-join on the columns the numbering window is partitioned by
    # (no second shuffle of the rows); a null key or tile becomes a value
    # that sorts where Spark sorts nulls by default
    helpers, part = {}, []
    for i, k in enumerate(keys):
        dtype = df.schema[k].dataType
        helpers[f"_kv{i}"] = F.coalesce(F.col(k), _lowest(dtype))
        helpers[f"_kn{i}"] = F.col(k).isNull()
        part += [f"_kv{i}", f"_kn{i}"]
    tile_cols = [f"_tile{i}" for i in range(len(tiles))]
    typed = df.select(*[expr.alias(c) for c, (expr, _) in zip(tile_cols, tiles)]).schema
    for c, (expr, _) in zip(tile_cols, tiles):
        helpers[c] = F.coalesce(expr, _lowest(typed[c].dataType))
    tiled = df.withColumns(helpers)

    # 1. rows per finest group (partial aggregation happens before the shuffle)
    counts = tiled.groupBy(*part, *tile_cols).agg(F.count(F.lit(1)).alias("_n"))

    # 2. offsets: for each tile level, rows of earlier tiles under the same prefix
    def level_offsets(level: int, level_counts: DataFrame) -> DataFrame:
        prefix = part + tile_cols[:level]
        w = Window.partitionBy(*prefix).orderBy(_dir(tile_cols[level], tiles[level][1]))
        frame = w.rowsBetween(Window.unboundedPreceding, -1)
        return level_counts.select(
            *prefix, tile_cols[level], F.coalesce(F.sum("_n").over(frame), F.lit(0)).alias(f"_off{level}")
        )

    last = len(tiles) - 1
    offsets = level_offsets(last, counts)
    for level in range(last - 1, -1, -1):
        prefix = part + tile_cols[: level + 1]
        coarse = counts.groupBy(*prefix).agg(F.sum("_n").alias("_n"))
        offsets = offsets.join(level_offsets(level, coarse), prefix, "inner")
    offsets = offsets.select(
        *part, *tile_cols, sum((F.col(f"_off{i}") for i in range(len(tiles))), F.lit(0)).alias("_off")
    )

    # 3. number rows within each (key, tile) group and shift by the offset
    local = Window.partitionBy(*part, *tile_cols).orderBy(*order)
    numbered = tiled.withColumn("_local", F.row_number().over(local))
    out = numbered.join(offsets, part + tile_cols, "inner")
    return out.withColumn(name, (F.col("_local") + F.col("_off")).cast("long")).drop(
        "_local", "_off", *part, *tile_cols
    )


def number_all(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Add ``name`` = row_number over all rows in ``order``, which must be total to be deterministic.

    A global sort deals the rows into ranges whose borders Spark takes from a sample of the order's own
    values, so any number of equal times is split by what follows them in ``order``. The sorted rows are written once with
    their range and place in it; the rows in earlier ranges complete the position.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "positions")
    df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = spark.read.parquet(path).withColumn("_range", F.shiftright("_place", 33))
    # one row per range, as many as the sort has partitions
    counts = placed.groupBy("_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    within = F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    numbered = placed.join(F.broadcast(offsets), "_range").withColumn(name, F.col("_offset") + within + 1)
    return numbered.select(*df.columns, name)


def hour_tile(ts: str, ascending: bool = False) -> Tile:
    """Tile for an order that starts with timestamp ``ts``."""
    return (F.date_trunc("hour", F.col(ts)), ascending)


def newest_first(ts: str = "created_at", tiebreak: str = "id") -> list[Column]:
    """Newest first: time descending, ties to the higher id."""
    return [F.col(ts).desc(), F.col(tiebreak).desc()]


def top_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows per key.

    With a ``row_number() <= n`` filter Spark plans a ``WindowGroupLimit``
    that keeps only ``n`` rows per key on the map side, before the shuffle,
    so a hot key sends at most ``n`` rows per input partition.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)
