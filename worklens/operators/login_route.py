"""The answers of the login route: address limit and account lockout acting on each other.

The address limit refuses logins before an account is looked at, so a refused login
neither counts against its account nor clears it. A login that succeeds stops counting
for its address, and whether it succeeds depends on its account. So neither rule can be
replayed without the other.

Both are decided in turn for all rows: who is refused if these logins succeed, then who
succeeds if those are refused, until nothing changes. An answer depends on earlier rows
alone, so each turn settles at least the earliest rows that were still open, and
the result is the one that a row-by-row replay gives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.operators.lockouts import replay_accounts, resolve_accounts
from worklens.operators.ratelimits import LOGIN_LIMIT, LOGIN_WINDOW_MS, count_hits
from worklens.operators.windows import with_windows
from worklens.session import new_run_dir

#: Status of a login that the address limit let through, by what its account makes of it.
STATUS = {"success": 200, "invalid": 401, "locked_now": 423, "blocked": 423}


def _next_turn(rows: DataFrame, unlocks: DataFrame, judged_path: str) -> DataFrame:
    """``rows`` with the ``status`` that follows from ``_succeeds``, and ``_succeeds`` as that status has it.

    ``_changed`` marks the logins for which the two differed.
    """
    spark = rows.sparkSession
    counted = count_hits(rows.withColumn("_before", F.lit(0).cast("long")), LOGIN_LIMIT, refund=True, succeeded="_succeeds")
    counted.select(*rows.columns, "throttled").write.parquet(judged_path)
    judged = spark.read.parquet(judged_path)

    admitted = ~F.col("throttled") & F.col("user_id").isNotNull()
    clean = {"_seed_failures": F.lit(0).cast("long"), "_seed_lock": F.lit(None).cast("long")}
    live = judged.filter(admitted).unionByName(unlocks, allowMissingColumns=True).withColumns(clean)
    kept = tuple(c for c in rows.columns if c not in ("seq", "ts_ms", "user_id"))
    replayed = replay_accounts(live, kept).filter(F.col("kind") == "login")
    names = F.create_map(*(F.lit(x) for pair in STATUS.items() for x in pair))
    decided = replayed.withColumn("status", F.element_at(names, F.col("outcome")))
    success = F.col("status") == 200
    decided = decided.withColumns({"_changed": F.col("_succeeds") != success, "_succeeds": success})

    refused = F.when(F.col("throttled"), 429).when(F.col("_malformed"), 400).otherwise(401)
    others = judged.filter(~admitted).withColumns({"status": refused, "_changed": F.lit(False)})
    columns = [*rows.columns, "status", "_changed"]
    return decided.select(columns).unionByName(others.select(columns))


def login_responses(logins: DataFrame, users: DataFrame) -> DataFrame:
    """``seq, status`` of every distinct login row, all accounts starting clean.

    429: the address had used up its window. 400: the e-mail is malformed. 401: no such account, or a
    wrong password. 423: the account is locked, or this failure locks it. 200: logged in.
    """
    spark = logins.sparkSession
    run = new_run_dir(spark, "login_responses")
    resolved = resolve_accounts(logins, users).select(
        "seq", "ts_ms", "ip", "kind", "user_id", "_malformed", F.coalesce("password_ok", F.lit(False)).alias("_ok")
    )
    resolved.filter((F.col("kind") == "unlock") & F.col("user_id").isNotNull()).write.parquet(f"{run}/unlocks")
    unlocks = spark.read.parquet(f"{run}/unlocks")
    placed = with_windows(resolved.filter(F.col("kind") == "login"), "ip", LOGIN_WINDOW_MS)
    first = placed.withColumn("_succeeds", F.col("_ok") & F.col("user_id").isNotNull())
    first.write.parquet(f"{run}/turn=0")

    turn, changed = 0, True
    while changed:
        rows = spark.read.parquet(f"{run}/turn={turn}").select(*first.columns)
        turn += 1
        _next_turn(rows, unlocks, f"{run}/judged={turn}").write.parquet(f"{run}/turn={turn}")
        changed = not spark.read.parquet(f"{run}/turn={turn}").filter("_changed").isEmpty()
    return spark.read.parquet(f"{run}/turn={turn}").select("seq", "status")
