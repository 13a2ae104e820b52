"""Account lockouts replayed over the login log.

Rules, first match wins, per account in (time, seq) order:

* an admin ``unlock`` row clears the failures and the lock (``unlocked``);
* while ``locked_until`` is after the attempt it is ``blocked``, even with
  the right password, and nothing changes;
* a right password clears failures and lock (``success``);
* otherwise failures grow by one; at three or more the account is locked
  for five minutes from the attempt (``locked_now``), else ``invalid``.

A lock that expires keeps the count, so one more failure locks again.
Attempts whose e-mail is malformed, or matches no stored account, are
labelled ``malformed`` / ``unknown_user`` and change no state.

Accounts are matched by the canonical form of the typed address equal to
the stored address. The replay runs on ``worklens.operators.replay``, each hour
of a busy account by itself from the state that ``worklens.operators.lockstates`` finds for it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from worklens.functions.emails import login_email
from worklens.functions.times import day_text, from_epoch_ms
from worklens.operators.lockstates import LOCK_MS, MAX_FAILURES, with_states
from worklens.operators.replay import groups_in_order, ordered_replay

REPLAY_LABELS = StructType(
    [
        StructField("seq", LongType()),
        StructField("ts_ms", LongType()),
        StructField("user_id", LongType()),
        StructField("outcome", StringType()),
        StructField("attempts", IntegerType()),
        StructField("locked_until_ms", LongType()),
        StructField("attempts_left", IntegerType()),
        StructField("minutes_left", IntegerType()),
    ]
)

# Daily report names of the replay outcomes.
OUTCOME_NAMES = {
    "success": "success",
    "invalid": "invalid",
    "locked_now": "locked",
    "blocked": "blocked",
    "unknown_user": "unknown",
    "malformed": "malformed",
    "unlocked": "unlocked",
}


def _lockout_run(batches: Iterator[pd.DataFrame], keep: tuple[str, ...] = ()) -> Iterator[pd.DataFrame]:
    """Labels the rows of each account in order; columns named in ``keep`` are passed on."""
    failures, lock = 0, None
    cols = ["ts_ms", "kind", "_ok", "_seed_failures", "_seed_lock"]
    for pdf, rows in groups_in_order(batches, "user_id", cols):
        out_outcome, out_attempts, out_lock, out_left, out_minutes = [], [], [], [], []
        for new_group, t, kind, ok, seed_failures, seed_lock in rows:
            if new_group:
                failures = int(seed_failures)
                lock = int(seed_lock) if seed_lock is not None and seed_lock == seed_lock else None
            left = minutes = None
            if kind == "unlock":
                outcome, failures, lock = "unlocked", 0, None
            elif lock is not None and lock > t:
                outcome = "blocked"
                minutes = math.ceil((lock - t) / 60000)
            elif ok:
                outcome, failures, lock = "success", 0, None
            else:
                failures += 1
                if failures >= MAX_FAILURES:
                    outcome, lock = "locked_now", t + LOCK_MS
                else:
                    outcome = "invalid"
                    left = MAX_FAILURES - failures
            out_outcome.append(outcome)
            out_attempts.append(failures)
            out_lock.append(lock)
            out_left.append(left)
            out_minutes.append(minutes)
        yield pd.DataFrame(
            {
                "seq": pdf["seq"],
                "ts_ms": pdf["ts_ms"],
                "user_id": pdf["user_id"],
                "outcome": out_outcome,
                "attempts": pd.Series(out_attempts, dtype="Int32"),
                "locked_until_ms": pd.Series(out_lock, dtype="Int64"),
                "attempts_left": pd.Series(out_left, dtype="Int32"),
                "minutes_left": pd.Series(out_minutes, dtype="Int32"),
                **{name: pdf[name] for name in keep},
            }
        )


def resolve_accounts(logins: DataFrame, users: DataFrame) -> DataFrame:
    """Login rows with ``user_id`` (null when unknown) and ``_malformed``."""
    accounts = users.select(F.col("id").alias("user_id"), F.col("email").alias("_stored"))
    keyed = logins.withColumn("_canonical", login_email(F.col("email")))
    return keyed.join(accounts, F.col("_canonical") == F.col("_stored"), "left").withColumn(
        "_malformed", F.col("_canonical").isNull()
    )


def seeds_from_users(users: DataFrame) -> DataFrame:
    """``user_id, _seed_failures, _seed_lock``: the stored login state of every account."""
    return users.select(
        F.col("id").alias("user_id"),
        F.coalesce(F.col("failed_login_attempts"), F.lit(0)).cast("long").alias("_seed_failures"),
        F.unix_millis(F.col("locked_until")).alias("_seed_lock"),
    )


def lockout_carry(labels: DataFrame) -> DataFrame:
    """``user_id, _seed_failures, _seed_lock``: each account's state after its last labelled row."""
    last = (
        labels.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.max(F.struct("ts_ms", "seq", "attempts", "locked_until_ms")).alias("_l"))
    )
    return last.select(
        "user_id", F.col("_l.attempts").cast("long").alias("_seed_failures"), F.col("_l.locked_until_ms").alias("_seed_lock")
    )


def replay_accounts(rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``REPLAY_LABELS`` and the columns in ``keep`` for rows of known accounts.

    ``rows`` has ``seq, ts_ms, user_id, kind, _ok, _seed_failures, _seed_lock``.
    """
    schema = StructType([*REPLAY_LABELS.fields, *(rows.schema[name] for name in keep)])
    return ordered_replay(with_states(rows), "user_id", partial(_lockout_run, keep=keep), schema)


def replay_lockouts(logins: DataFrame, users: DataFrame, seeds: DataFrame | None = None) -> DataFrame:
    """Label every distinct login row (``REPLAY_LABELS`` columns, lock as epoch ms).

    ``logins`` may hold redelivered copies (same ``seq``); each seq is labelled once.

    ``seeds`` (``user_id, _seed_failures, _seed_lock``) gives accounts a
    starting state; accounts without one start clean.
    """
    resolved = resolve_accounts(logins, users)
    known = resolved.filter(F.col("user_id").isNotNull())
    if seeds is not None:
        known = known.join(seeds, "user_id", "left").withColumn(
            "_seed_failures", F.coalesce(F.col("_seed_failures"), F.lit(0).cast("long"))
        )
    else:
        known = known.withColumns({"_seed_failures": F.lit(0).cast("long"), "_seed_lock": F.lit(None).cast("long")})
    known = known.select(
        "seq", "ts_ms", "user_id", "kind", F.coalesce(F.col("password_ok"), F.lit(False)).alias("_ok"),
        "_seed_failures", "_seed_lock",
    )
    labelled = replay_accounts(known)
    # replayed rows drop redelivered copies in the ordered scan; the others here
    unresolved = resolved.filter(F.col("user_id").isNull()).dropDuplicates(["seq"]).select(
        "seq",
        "ts_ms",
        F.lit(None).cast("long").alias("user_id"),
        F.when(F.col("_malformed"), "malformed").otherwise("unknown_user").alias("outcome"),
        F.lit(None).cast("int").alias("attempts"),
        F.lit(None).cast("long").alias("locked_until_ms"),
        F.lit(None).cast("int").alias("attempts_left"),
        F.lit(None).cast("int").alias("minutes_left"),
    )
    return labelled.unionByName(unresolved)


def account_lockouts(logins: DataFrame, users: DataFrame) -> DataFrame:
    """``seq, user_id, outcome, attempts, locked_until, attempts_left, minutes_left`` from a clean state."""
    return replay_lockouts(logins, users).select(
        "seq",
        "user_id",
        "outcome",
        "attempts",
        from_epoch_ms(F.col("locked_until_ms")).alias("locked_until"),
        "attempts_left",
        "minutes_left",
    )


def login_outcomes_daily(logins: DataFrame, users: DataFrame) -> DataFrame:
    """``day, outcome, attempts``: each UTC day's login rows by lockout outcome."""
    names = F.create_map(*[F.lit(x) for kv in OUTCOME_NAMES.items() for x in kv])
    return (
        replay_lockouts(logins, users)
        .groupBy(day_text(from_epoch_ms(F.col("ts_ms"))).alias("day"), F.try_element_at(names, F.col("outcome")).alias("outcome"))
        .agg(F.count(F.lit(1)).cast("long").alias("attempts"))
    )


def refresh_login_state(logins: DataFrame, users: DataFrame) -> DataFrame:
    """``id, failed_login_attempts, locked_until`` per account after replaying the log on the stored state."""
    final = lockout_carry(replay_lockouts(logins, users, seeds_from_users(users)))
    joined = users.join(final, F.col("id") == F.col("user_id"), "left")
    has_rows = F.col("user_id").isNotNull()
    return joined.select(
        "id",
        F.when(has_rows, F.col("_seed_failures"))
        .otherwise(F.coalesce(F.col("failed_login_attempts"), F.lit(0)))
        .cast("int")
        .alias("failed_login_attempts"),
        F.when(has_rows, from_epoch_ms(F.col("_seed_lock")))
        .otherwise(F.col("locked_until"))
        .alias("locked_until"),
    )


def upsert_login_state(users: DataFrame, state: DataFrame) -> DataFrame:
    """The users table with the two login-state columns replaced by id; other columns unchanged."""
    new = state.select(
        F.col("id").alias("_sid"),
        F.col("failed_login_attempts").alias("_f"),
        F.col("locked_until").alias("_l"),
    )
    joined = users.join(new, F.col("id") == F.col("_sid"), "left")
    hit = F.col("_sid").isNotNull()
    cols = []
    for c in users.columns:
        if c == "failed_login_attempts":
            cols.append(F.when(hit, F.col("_f")).otherwise(F.col(c)).cast("int").alias(c))
        elif c == "locked_until":
            cols.append(F.when(hit, F.col("_l")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)
