"""Per-address rate limits replayed over the logs.

A key's window opens at its first counted row and lasts a fixed length; the
first row at or after its end opens the next one. This is not a tumbling or
sliding window (its start depends on the data): ``worklens.operators.windows``
finds the windows, also those of one busy address, in many tasks. Inside a
window the counts are running sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.web import is_metered
from worklens.operators.windows import with_windows

# Configured limits.
REQUEST_LIMIT = 200
REQUEST_WINDOW_MS = 60_000
LOGIN_LIMIT = 5
LOGIN_WINDOW_MS = 5 * 60_000


def label_windows(
    rows: DataFrame, window_ms: int, limit: int, refund: bool, seeds: DataFrame | None = None
) -> DataFrame:
    """``seq, ts_ms, ip, window_start_ms, hits, throttled, count_after`` for rows ``seq, ts_ms, ip, _ok``.

    Every row counts on arrival and throttled rows stay counted. With ``refund`` a row
    that was not throttled and whose password was right stops counting for later rows
    (it still opened its window). Each distinct ``seq`` is labelled once.
    ``seeds`` (``ip, _seed_start, _seed_count``) carries each address's open
    window in from an earlier run; without it every address starts fresh.
    """
    placed = with_windows(rows, "ip", window_ms, seeds)
    if seeds is None:
        placed = placed.withColumn("_before", F.lit(0).cast("long"))
    else:
        carried = seeds.select("ip", F.col("_seed_start").alias("window_start_ms"), F.col("_seed_count").alias("_before"))
        placed = placed.join(carried, ["ip", "window_start_ms"], "left").fillna(0, ["_before"])
    return count_hits(placed, limit, refund).select("seq", "ts_ms", "ip", "window_start_ms", "hits", "throttled", "count_after")


def count_hits(placed: DataFrame, limit: int, refund: bool, succeeded: str = "_ok") -> DataFrame:
    """Rows ``seq, ts_ms, ip, window_start_ms, _before`` and ``succeeded`` with ``hits, throttled, count_after``, once per distinct ``seq``.

    ``_before`` is what the window had counted before its first row here. While refunds
    last, a row's hits are one more than the earlier failures. The failure that
    brings the count to the limit ends them: every row after it is throttled and counts.
    """
    window = Window.partitionBy("ip", "window_start_ms").orderBy("ts_ms", "seq")
    once = placed.withColumn("_copy", F.lag("seq").over(window).eqNullSafe(F.col("seq"))).filter(~F.col("_copy"))
    if refund:
        earlier = F.sum(F.when(F.col(succeeded), 0).otherwise(1)).over(window.rowsBetween(Window.unboundedPreceding, -1))
        counted = once.withColumn("_count", F.col("_before") + F.coalesce(earlier, F.lit(0)))
        refunding = F.sum((F.col("_count") < limit).cast("long")).over(window.rowsBetween(Window.unboundedPreceding, 0))
        beyond = F.greatest(F.col("_before"), F.lit(limit)) + F.row_number().over(window) - refunding
        labelled = counted.withColumn("hits", F.when(F.col("_count") < limit, F.col("_count") + 1).otherwise(beyond))
    else:
        labelled = once.withColumn("hits", F.col("_before") + F.row_number().over(window))
    over = F.col("hits") > limit
    refunded = F.lit(refund) & F.col(succeeded) & ~over
    return labelled.select(
        *placed.columns,
        F.col("hits").cast("long").alias("hits"),
        over.alias("throttled"),
        (F.col("hits") - refunded.cast("long")).cast("long").alias("count_after"),
    )


def window_carry(labels: DataFrame) -> DataFrame:
    """``ip, _seed_start, _seed_count``: each address's window after its last labelled row."""
    last = labels.groupBy("ip").agg(F.max(F.struct("ts_ms", "seq", "window_start_ms", "count_after")).alias("_l"))
    return last.select("ip", F.col("_l.window_start_ms").alias("_seed_start"), F.col("_l.count_after").alias("_seed_count"))


def metered_rows(requests: DataFrame) -> DataFrame:
    return requests.filter(is_metered(F.col("url"))).select("seq", "ts_ms", "ip", F.lit(False).alias("_ok"))


def login_rows(logins: DataFrame) -> DataFrame:
    return logins.filter(F.col("kind") == "login").select(
        "seq", "ts_ms", "ip", F.coalesce(F.col("password_ok"), F.lit(False)).alias("_ok")
    )


def request_labels(labels: DataFrame, limit: int = REQUEST_LIMIT) -> DataFrame:
    return labels.select(
        "seq",
        "ip",
        "window_start_ms",
        "hits",
        F.greatest(F.lit(limit) - F.col("hits"), F.lit(0)).cast("long").alias("remaining"),
        "throttled",
    )


def login_labels(labels: DataFrame) -> DataFrame:
    return labels.select("seq", "ip", "window_start_ms", "hits", "throttled")


def request_rate_limits(requests: DataFrame, limit: int = REQUEST_LIMIT, window_ms: int = REQUEST_WINDOW_MS) -> DataFrame:
    """``seq, ip, window_start_ms, hits, remaining, throttled`` for every metered request."""
    return request_labels(label_windows(metered_rows(requests), window_ms, limit, refund=False), limit)


def login_rate_limits(logins: DataFrame, limit: int = LOGIN_LIMIT, window_ms: int = LOGIN_WINDOW_MS) -> DataFrame:
    """``seq, ip, window_start_ms, hits, throttled`` for every login attempt; successes refunded."""
    return login_labels(label_windows(login_rows(logins), window_ms, limit, refund=True))
