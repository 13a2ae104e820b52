"""Account requests applied one after another, each judged on what earlier ones left.

A request's outcome depends on the actor's role, the target's existence, the
holder of a mailbox and the number of administrators at its ``seq``. These are
kept as time spans built from the requests that count as applied. Deciding all
requests on such spans gives new outcomes and so new spans; this repeats until no
outcome changes. Each request depends on earlier ones only, so every pass settles
at least the next link of each chain, and the end is what a plain loop would give.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.emails import canonical_email, is_valid_email
from worklens.functions.text import trim_white
from worklens.model import AS_OF, Snapshot
from worklens.operators import changes as ch

CREATING = ("insert", "first_admin")
#: Before every request.
START = -(2**63)
#: Requests per block of the running count of administrators.
BLOCK = 1 << 16


def _within(since: str = "since", until: str = "until"):
    """Whether a span holds for a request: it began earlier and was not ended by an earlier one."""
    return (F.col(since) < F.col("seq")) & (F.col(until).isNull() | (F.col("seq") <= F.col(until)))


def _admin_turns(accounts: DataFrame, applied: DataFrame, gone: DataFrame) -> DataFrame:
    """``who, since, admin, was, until``: when stored accounts became administrators or ceased to be."""
    roles = applied.where(F.col("op").isin("update", "set_role") & F.col("role").isNotNull())
    roles = roles.join(accounts.select("who"), F.col("id") == F.col("who"), "left_semi")
    events = accounts.select("who", F.lit(START).alias("since"), "role").union(roles.select("id", "seq", "role"))
    events = events.join(gone, "who", "left").where("gone IS NULL OR since < gone").select("who", "since", "role")
    events = events.union(gone.select("who", "gone", F.lit(None).cast("string")))
    order = Window.partitionBy("who").orderBy("since")
    events = events.withColumn("admin", F.coalesce(F.col("role") == "admin", F.lit(False)))
    turns = events.withColumn("was", F.lag("admin").over(order)).where("was IS NULL OR was != admin")
    return turns.withColumn("until", F.lead("since").over(order))


def _mailbox_spans(holders: DataFrame, applied: DataFrame, gone: DataFrame) -> DataFrame:
    """``box, holder, since, until``: which account holds a mailbox when; new accounts have no holder id."""
    claims = applied.where((F.col("op") == "update") & F.col("_mailbox").isNotNull())
    events = holders.select("_holder", F.lit(START).alias("since"), F.col("_mailbox").alias("box"))
    events = events.union(claims.select("id", "seq", "_mailbox")).union(gone.select("who", "gone", F.lit(None).cast("string")))
    order = Window.partitionBy("_holder").orderBy("since")
    spans = events.withColumn("until", F.lead("since").over(order)).where("box IS NOT NULL")
    new = applied.where(F.col("op").isin(*CREATING))
    none = F.lit(None).cast("long")
    return spans.select("box", F.col("_holder").alias("holder"), "since", "until").union(new.select("_mailbox", none, "seq", none))


def _admin_counts(rows: DataFrame, turns: DataFrame, applied: DataFrame, at_start: DataFrame) -> DataFrame:
    """``asked, _admins``: the administrators there are when each ``first_admin`` request comes."""
    new = applied.where((F.col("op") == "first_admin") | ((F.col("op") == "insert") & (F.col("role") == "admin")))
    steps = turns.where("was IS NOT NULL").select(F.col("since").alias("at"), F.when(F.col("admin"), 1).otherwise(-1).alias("step"))
    steps = steps.union(new.select("seq", F.lit(1)))
    asked = rows.where("op = 'first_admin'").select(F.col("seq").alias("at"), F.lit(0).alias("step"), F.lit(True).alias("asks"))
    steps = steps.withColumn("asks", F.lit(False)).union(asked).withColumn("block", F.floor(F.col("at") / BLOCK))
    blocks = steps.groupBy("block").agg(F.sum("step").alias("total"))
    before = F.sum("total").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
    inside = F.sum("step").over(Window.partitionBy("block").orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    counted = steps.withColumn("inside", inside).where("asks").join(blocks.select("block", before.alias("before")), "block")
    total = F.col("at_start") + F.coalesce("before", F.lit(0)) + F.coalesce("inside", F.lit(0))
    return counted.crossJoin(at_start).select(F.col("at").alias("asked"), total.alias("_admins"))


def _decide(rows: DataFrame, applied: DataFrame, accounts: DataFrame, holders: DataFrame, at_start: DataFrame) -> DataFrame:
    gone = applied.where("op = 'delete'").groupBy(F.col("id").alias("who")).agg(F.min("seq").alias("gone"))
    turns = _admin_turns(accounts, applied, gone)
    spans = turns.where("admin").select(F.col("who").alias("_admin"), "since", "until")
    judged = rows.join(
        rows.join(spans, (F.col("actor_id") == F.col("_admin")) & _within()).select("seq", F.lit(True).alias("_acts")).distinct(),
        "seq", "left",
    ).withColumn("actor_is_admin", F.coalesce("_acts", F.lit(False)))
    lives = accounts.select("who").join(gone, "who", "left")
    judged = judged.join(lives, F.col("id") == F.col("who"), "left")
    judged = judged.withColumn("_uid", F.when(F.col("gone").isNull() | (F.col("seq") <= F.col("gone")), F.col("who")))
    other = (F.col("op") != "update") | F.col("holder").isNull() | (F.col("holder") != F.col("id"))
    held = rows.join(_mailbox_spans(holders, applied, gone), (F.col("_mailbox") == F.col("box")) & _within() & other)
    judged = judged.join(held.select("seq", F.lit(True).alias("_held")).distinct(), "seq", "left").withColumn("_taken", F.col("_held"))
    judged = judged.join(_admin_counts(rows, turns, applied, at_start), F.col("seq") == F.col("asked"), "left")
    outcome = F.lit("invalid")
    for op, rule in ch.USER_RULES.items():
        outcome = F.when(F.col("op") == op, rule()).otherwise(outcome)
    return judged.select(*rows.columns, outcome.alias("outcome"))


def decide_account_sequence(
    db: Snapshot, changes: DataFrame, used_ids: DataFrame, write: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """All account changes with ``outcome`` and, for new accounts, ``new_id`` above every one of ``used_ids``.

    ``write`` stores a table under a name and reads it back.
    """
    mailbox = F.when(is_valid_email(F.col("email")), canonical_email(F.col("email")))
    rows = write(changes.withColumn("_mailbox", mailbox), "requests")
    named = rows.select("id").union(rows.select("actor_id")).distinct()
    accounts = write(db.users.join(named, "id", "left_semi").select(F.col("id").alias("who"), "role"), "accounts")
    # accounts whose stored mailbox is asked for; others cannot stand in anyone's way
    holders = write(ch._stored_mailboxes(db.users).join(rows.select("_mailbox").distinct(), "_mailbox", "left_semi"), "holders")
    at_start = write(db.users.agg(F.count_if(F.col("role") == "admin").alias("at_start")), "admins")
    decided, turn = rows.withColumn("outcome", F.lit(None).cast("string")), 0
    while True:
        again = write(_decide(rows, decided.where("outcome = 'applied'"), accounts, holders, at_start), f"pass-{turn}")
        if again.select("seq", "outcome").exceptAll(decided.select("seq", "outcome")).isEmpty():
            break
        decided, turn = again, turn + 1
    creates = F.coalesce(F.col("op").isin(*CREATING), F.lit(False))
    new = ch._assign_ids(again.where(creates), used_ids)
    return new.unionByName(again.where(~creates).withColumn("new_id", F.lit(None).cast("long")))


def build_account_sequence(db: Snapshot, decided: DataFrame, as_of: _dt.datetime = AS_OF) -> Snapshot:
    """The three tables after all applied account changes."""
    edits = decided.where(F.col("op").isin("update", "set_role") & (F.col("outcome") == "applied"))
    name, edited = trim_white(F.col("name")), F.col("op") == "update"
    fields = {
        "name": F.when(edited & (name != ""), name),
        "email": F.when(edited, F.col("_mailbox")),
        "role": F.col("role"),
        "password_hash": F.when(edited, F.col("password_hash")),
    }
    db = ch.build_unlocks(db.replace(users=ch._merge(db.users, edits, fields)), decided.where("op = 'unlock'"))
    db = ch.build_user_deletes(db, decided.where("op = 'delete'"))
    db = ch.build_user_inserts(db, decided.where("op = 'insert'"), as_of)
    return ch.build_first_admin(db, decided.where("op = 'first_admin'"), as_of)
