"""Windows of busy keys, found in many tasks, against a plain loop over made-up logs."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.test_replays import brute_windows
from worklens.operators.ratelimits import label_windows
from worklens.operators.windows import with_windows

MINUTE = 60_000


def _log(rng, addresses, hours, most_ms):
    """Rows (seq, ts_ms, ip, _ok) without a gap of ``most_ms``, with ties in time and some rows delivered twice."""
    rows, seq = [], 0
    for ip in addresses:
        at = rng.randrange(3_600_000)
        while at < hours * 3_600_000:
            seq += 1
            rows.append((seq, at, ip, rng.random() < 0.4))
            at += rng.choice([0, 1, rng.randrange(most_ms), most_ms - 1])
    return rows + rng.sample(rows, 50)


def _expected(rows, window_ms, limit, refund):
    log = pd.DataFrame(rows, columns=["seq", "ts_ms", "ip", "ok"]).drop_duplicates("seq")
    return brute_windows(log.fillna({"ip": "none"}), window_ms, limit, refund)


@pytest.fixture
def separate_partitions(spark):
    """Keeps small partitions apart, as large ones are."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, "true")


@pytest.mark.parametrize("refund", [False, True])
def test_addresses_without_gaps_equal_a_plain_loop(spark, refund):
    rows = _log(random.Random(5), ["203.0.113.7", "198.51.100.1", None], 9, 4 * MINUTE)
    table = spark.createDataFrame(rows, "seq long, ts_ms long, ip string, _ok boolean")
    found = label_windows(table, 5 * MINUTE, 5, refund).collect()
    expected = _expected(rows, 5 * MINUTE, 5, refund)
    assert {r.seq: (r.ip or "none", r.window_start_ms, r.hits, r.throttled) for r in found} == expected
    assert len(found) == len(expected)


def test_one_address_is_spread_over_tasks(spark, separate_partitions):
    rows = _log(random.Random(6), ["203.0.113.7"], 12, MINUTE)
    table = spark.createDataFrame(rows, "seq long, ts_ms long, ip string, _ok boolean")
    placed = with_windows(table, "ip", MINUTE, block_ms=5 * MINUTE)
    assert placed.select(F.spark_partition_id()).distinct().count() > 4
    expected = {seq: start for seq, (_, start, _, _) in _expected(rows, MINUTE, 1, False).items()}
    assert {r.seq: r.window_start_ms for r in placed.collect()} == expected


@pytest.mark.parametrize("refund", [False, True])
def test_a_window_can_be_carried_in(spark, refund):
    rows = _log(random.Random(7), ["203.0.113.7", "198.51.100.1"], 3, MINUTE)
    log = sorted({r[0]: r for r in rows}.values(), key=lambda r: (r[1], r[0]))
    schema = "seq long, ts_ms long, ip string, _ok boolean"
    whole = {r.seq: r for r in label_windows(spark.createDataFrame(log, schema), 5 * MINUTE, 5, refund).collect()}
    earlier, later = log[: len(log) // 2], log[len(log) // 2 :]
    last = {r[2]: whole[r[0]] for r in earlier}
    seeds = spark.createDataFrame([(ip, r.window_start_ms, r.count_after) for ip, r in last.items()], "ip string, _seed_start long, _seed_count long")
    found = label_windows(spark.createDataFrame(later, schema), 5 * MINUTE, 5, refund, seeds).collect()
    assert {r.seq: r for r in found} == {r[0]: whole[r[0]] for r in later}


def test_no_rows_have_no_windows(spark):
    assert label_windows(spark.createDataFrame([], "seq long, ts_ms long, ip string, _ok boolean"), MINUTE, 5, True).count() == 0
