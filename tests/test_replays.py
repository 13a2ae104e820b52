"""Replays of the logs checked against plain per-key loops over the whole tables."""

import math
import os
import random

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from worklens.operators import lockouts, lockstates, login_route, ratelimits
from worklens.plans import jobs

FOLDERS = ["sf0.01", "odd"]


def _log(folder, name):
    df = pq.read_table(os.path.join(data_root(), folder, f"{name}.parquet")).to_pandas()
    return df.drop_duplicates("seq")


def brute_windows(df, window_ms, limit, refund):
    out = {}
    for ip, g in df.sort_values(["ts_ms", "seq"]).groupby("ip", sort=False):
        end = start = None
        count = 0
        for seq, t, ok in zip(g.seq, g.ts_ms, g.ok):
            if end is None or t >= end:
                start, end, count = t, t + window_ms, 0
            count += 1
            hits = count
            throttled = hits > limit
            if refund and ok and not throttled:
                count -= 1
            out[seq] = (ip, start, hits, throttled)
    return out


def canonical(email):
    import re

    if email is None or re.search(r"[\s   -     　﻿\x0b]", email):
        return None
    if not re.fullmatch(r"[^@]+@[^@]+\.[^\W\d_]{2,}", email):
        return None
    low = email.lower()
    local, domain = low.split("@")
    if domain in ("gmail.com", "googlemail.com"):
        return local.split("+")[0].replace(".", "") + "@gmail.com"
    if domain in ("outlook.com", "hotmail.com", "live.com", "icloud.com"):
        return local.split("+")[0] + "@" + domain
    if domain == "yahoo.com":
        return local.split("-")[0] + "@" + domain
    return low


def brute_lockouts(logins, users, seeds=None):
    by_email = dict(zip(users.email, users.id))
    out = {}
    logins = logins.assign(canon=[canonical(e) for e in logins.email])
    logins = logins.assign(uid=[by_email.get(c) if c is not None else None for c in logins.canon])
    for seq, c, uid in zip(logins.seq, logins.canon, logins.uid):
        if c is None:
            out[seq] = (None, "malformed", None, None, None, None)
        elif uid is None or pd.isna(uid):
            out[seq] = (None, "unknown_user", None, None, None, None)
    final = {}
    known = logins[logins.uid.notna()].sort_values(["ts_ms", "seq"])
    for uid, g in known.groupby("uid", sort=False):
        failures, lock = (seeds or {}).get(uid, (0, None))
        for seq, t, kind, ok in zip(g.seq, g.ts_ms, g.kind, g.password_ok):
            left = minutes = None
            if kind == "unlock":
                outcome, failures, lock = "unlocked", 0, None
            elif lock is not None and lock > t:
                outcome = "blocked"
                minutes = math.ceil((lock - t) / 60000)
            elif ok is True:
                outcome, failures, lock = "success", 0, None
            else:
                failures += 1
                if failures >= 3:
                    outcome, lock = "locked_now", t + 300000
                else:
                    outcome, left = "invalid", 3 - failures
            out[seq] = (int(uid), outcome, failures, lock, left, minutes)
        final[int(uid)] = (failures, lock)
    return out, final


def brute_responses(logins, users):
    by_email = dict(zip(users.email, users.id))
    windows, accounts, out = {}, {}, {}
    logins = logins.sort_values(["ts_ms", "seq"])
    for seq, t, email, ip, kind, ok in zip(logins.seq, logins.ts_ms, logins.email, logins.ip, logins.kind, logins.password_ok):
        canon = canonical(email)
        uid = None if canon is None else by_email.get(canon)
        if kind == "unlock":
            accounts[uid] = 0, 0
            continue
        start, hits = windows.get(ip, (t, 0))
        start, hits = (start, hits + 1) if t < start + 300000 else (t, 1)
        failures, lock = accounts.get(uid, (0, 0))
        if hits > 5:
            out[seq] = 429
        elif canon is None or uid is None:
            out[seq] = 400 if canon is None else 401
        elif lock > t:
            out[seq] = 423
        elif ok is True:
            out[seq], accounts[uid], hits = 200, (0, 0), hits - 1
        else:
            out[seq] = 423 if failures >= 2 else 401
            accounts[uid] = failures + 1, t + 300000 if failures >= 2 else lock
        windows[ip] = start, hits
    return out


def _ms(ts):
    return None if ts is None or pd.isna(ts) else int(pd.Timestamp(ts).value // 1_000_000)


@pytest.mark.parametrize("folder", FOLDERS)
def test_request_rate_limits_match_brute_force(spark, folder):
    req = _log(folder, "requests")
    url = req.url.fillna("")
    metered = url.str.startswith("/api") & ~url.str.contains(r"\.(?:css|js|png|jpg|jpeg|gif|ico|svg)\Z", regex=True)
    expect = brute_windows(req[metered].assign(ok=False), 60000, 200, refund=False)
    got = jobs.request_rate_limits(spark, os.path.join(data_root(), folder)).collect()
    assert len(got) == len(expect)
    for r in got:
        ip, start, hits, throttled = expect[r.seq]
        assert (r.ip, r.window_start_ms, r.hits, r.throttled, r.remaining) == (ip, start, hits, throttled, max(0, 200 - hits))


@pytest.mark.parametrize("folder", FOLDERS)
def test_login_rate_limits_match_brute_force(spark, folder):
    log = _log(folder, "login_attempts")
    log = log[log.kind == "login"]
    expect = brute_windows(log.assign(ok=[v is True for v in log.password_ok]), 300000, 5, refund=True)
    got = jobs.login_rate_limits(spark, os.path.join(data_root(), folder)).collect()
    assert len(got) == len(expect)
    for r in got:
        assert (r.ip, r.window_start_ms, r.hits, r.throttled) == expect[r.seq]


@pytest.mark.parametrize("folder", FOLDERS)
def test_account_lockouts_match_brute_force(spark, folder):
    logins = _log(folder, "login_attempts")
    users = pq.read_table(os.path.join(data_root(), folder, "users.parquet")).to_pandas()
    expect, _ = brute_lockouts(logins, users)
    got = jobs.account_lockouts(spark, os.path.join(data_root(), folder)).collect()
    assert len(got) == len(expect)
    for r in got:
        row = (r.user_id, r.outcome, r.attempts, _ms(r.locked_until), r.attempts_left, r.minutes_left)
        assert row == expect[r.seq], (r.seq, row, expect[r.seq])


@pytest.mark.parametrize("folder", FOLDERS)
def test_login_responses_match_a_row_by_row_replay(spark, folder):
    logins = _log(folder, "login_attempts")
    users = pq.read_table(os.path.join(data_root(), folder, "users.parquet")).to_pandas()
    got = jobs.login_responses(spark, os.path.join(data_root(), folder)).collect()
    assert {r.seq: r.status for r in got} == brute_responses(logins, users)
    assert len(got) == (logins.kind == "login").sum()


def test_limit_and_lockout_decide_each_other_in_turn(spark):
    # made-up rows: each account's lock depends on who the shared address had refused before
    users = pd.DataFrame({"id": range(40), "email": [f"u{k}@example.com" for k in range(40)]})
    rows, rng = [], random.Random(3)
    for seq in range(3000):
        user = rng.randrange(40)
        rows.append((seq, seq * 4000, f"u{user}@example.com", f"10.0.0.{(user + rng.randrange(2)) % 12}", "login", rng.random() < 0.5))
    schema = "seq long, ts_ms long, email string, ip string, kind string, password_ok boolean"
    got = login_route.login_responses(spark.createDataFrame(rows, schema), spark.createDataFrame(users)).collect()
    logins = pd.DataFrame(rows, columns=["seq", "ts_ms", "email", "ip", "kind", "password_ok"]).astype({"password_ok": object})
    expected = brute_responses(logins, users)
    assert {r.seq: r.status for r in got} == expected and set(expected.values()) == {200, 401, 423, 429}


@pytest.mark.parametrize("folder", FOLDERS)
def test_refresh_login_state_matches_brute_force(spark, folder):
    logins = _log(folder, "login_attempts")
    users = pq.read_table(os.path.join(data_root(), folder, "users.parquet")).to_pandas()
    lock_ms = [
        None if v is None else int(pd.Timestamp(v.replace("Z", "")).value // 1_000_000) for v in users.locked_until
    ]
    seeds = {
        uid: (0 if pd.isna(f) else int(f), lk) for uid, f, lk in zip(users.id, users.failed_login_attempts, lock_ms)
    }
    _, final = brute_lockouts(logins, users, seeds)
    got = jobs.refresh_login_state(spark, os.path.join(data_root(), folder)).collect()
    assert len(got) == len(users)
    for r in got:
        want = final.get(r.id, seeds[r.id])
        assert (r.failed_login_attempts, _ms(r.locked_until)) == want, r


def test_hot_address_is_split_and_still_exact(spark):
    # made-up log: one address sends most rows in bursts separated by quiet
    # gaps, with ties in time, a redelivered row and a late row
    rows = []
    seq = 0
    for burst in range(40):
        base = burst * 7_200_000 + 1_800_000
        for i in range(300):
            seq += 1
            rows.append((seq, base + i * 50, "203.0.113.7", "/api/tasks"))
        seq += 1
        rows.append((seq, base + 10, "10.0.0.1", "/api/users"))
    rows.append((seq + 1, 1_800_000 + 25, "203.0.113.7", "/api/late"))
    rows.append(rows[5])
    df = spark.createDataFrame(rows, "seq long, ts_ms long, ip string, url string")
    got = {r.seq: (r.ip, r.window_start_ms, r.hits, r.throttled) for r in ratelimits.request_rate_limits(df.dropDuplicates(["seq"])).collect()}
    pdf = pd.DataFrame(rows, columns=["seq", "ts_ms", "ip", "url"]).drop_duplicates("seq").assign(ok=False)
    assert got == brute_windows(pdf, 60000, 200, refund=False)


@pytest.mark.parametrize("wait_ms, right, unlocks", [(20_000, 0, 0), (90_000, 0.1, 0.02), (400_000, 0.3, 0.01)])
def test_busy_account_is_split_by_the_hour_and_still_exact(spark, monkeypatch, wait_ms, right, unlocks):
    monkeypatch.setattr(lockstates, "SPLIT_ABOVE", 200)
    # made-up log: one account without quiet gaps, with ties in time, repeated rows and locks stored beforehand
    rng = random.Random(wait_ms)
    rows, t = [], 0
    for seq in range(3000):
        t += rng.choice([0, rng.randrange(wait_ms)])
        kind = "unlock" if rng.random() < unlocks else "login"
        user = 1 if rng.random() < 0.9 else rng.randrange(2, 6)
        rows.append((seq, t, f"u{user}@example.com", kind, None if kind == "unlock" else rng.random() < right))
    schema = "seq long, ts_ms long, email string, kind string, password_ok boolean"
    users = pd.DataFrame({"id": range(1, 6), "email": [f"u{k}@example.com" for k in range(1, 6)]})
    seeds = {1: (0, t // 3), 2: (2, None), 3: (7, t // 2), 4: (1, 1000)}
    table = spark.createDataFrame(rows + rows[::50], schema)
    stored = spark.createDataFrame([(k, *v) for k, v in seeds.items()], "user_id long, _seed_failures long, _seed_lock long")
    expect, _ = brute_lockouts(pd.DataFrame(rows, columns=table.columns).astype({"password_ok": object}), users, seeds)
    got = lockouts.replay_lockouts(table, spark.createDataFrame(users), stored).collect()
    ready = lockouts.resolve_accounts(table, spark.createDataFrame(users)).join(stored, "user_id").withColumn("_ok", F.coalesce("password_ok", F.lit(False)))
    stretches = lockstates.with_states(ready).filter("user_id = 1").select("_segment").distinct().count()
    assert stretches == len({t // 3_600_000 for _, t, email, *_ in rows if email == "u1@example.com"}) > 1
    assert {r.seq: (r.user_id, r.outcome, r.attempts, r.locked_until_ms, r.attempts_left, r.minutes_left) for r in got} == expect
    assert len(got) == len(rows)


def test_lockout_rules_on_made_up_rows(spark):
    # made-up accounts and login rows covering every transition
    users = spark.createDataFrame(
        [(1, "A", "a@example.com", "h", "user", 0, None, None)],
        "id long, name string, email string, password_hash string, role string, "
        "failed_login_attempts int, locked_until timestamp, created_at timestamp",
    )
    m = 60_000
    rows = [
        (1, 0, "a@example.com", "1.1.1.1", "login", False),
        (2, 1 * m, "A@Example.com", "1.1.1.1", "login", False),
        (3, 2 * m, "a@example.com", "1.1.1.1", "login", False),
        (4, 3 * m, "a@example.com", "1.1.1.1", "login", True),
        (5, 8 * m, "a@example.com", "1.1.1.1", "login", False),
        (6, 9 * m, "a@example.com", "1.1.1.1", "unlock", None),
        (7, 10 * m, "a@example.com", "1.1.1.1", "login", True),
        (8, 11 * m, " a@example.com", "1.1.1.1", "login", True),
        (9, 12 * m, "b@example.com", "1.1.1.1", "login", True),
    ]
    logins = spark.createDataFrame(rows, "seq long, ts_ms long, email string, ip string, kind string, password_ok boolean")
    got = {r.seq: (r.outcome, r.attempts, r.attempts_left, r.minutes_left) for r in lockouts.account_lockouts(logins, users).collect()}
    assert got == {
        1: ("invalid", 1, 2, None),
        2: ("invalid", 2, 1, None),
        3: ("locked_now", 3, None, None),
        4: ("blocked", 3, None, 4),
        5: ("locked_now", 4, None, None),
        6: ("unlocked", 0, None, None),
        7: ("success", 0, None, None),
        8: ("malformed", None, None, None),
        9: ("unknown_user", None, None, None),
    }


def test_login_limit_worked_example(spark):
    # made-up login rows of one address, times in seconds
    s = 1000
    rows = [(1, 100 * s, True), (2, 110 * s, False), (3, 120 * s, False), (4, 130 * s, False),
            (5, 140 * s, False), (6, 150 * s, False), (7, 350 * s, True), (8, 400 * s, False)]
    logins = spark.createDataFrame(
        [(q, t, "x@example.com", "198.51.100.9", "login", ok) for q, t, ok in rows],
        "seq long, ts_ms long, email string, ip string, kind string, password_ok boolean",
    )
    got = {r.seq: (r.window_start_ms, r.hits, r.throttled) for r in ratelimits.login_rate_limits(logins).collect()}
    assert got == {
        1: (100 * s, 1, False), 2: (100 * s, 1, False), 3: (100 * s, 2, False), 4: (100 * s, 3, False),
        5: (100 * s, 4, False), 6: (100 * s, 5, False), 7: (100 * s, 6, True), 8: (400 * s, 1, False),
    }
