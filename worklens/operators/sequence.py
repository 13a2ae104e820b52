"""All three change sets applied as one sequence, each request seeing earlier ones.

``seq`` orders requests within each change table; the tables share no
order, so they are applied in dependency order: accounts, then projects,
then tasks (an owner exists before its projects, a project before its
tasks).

* **Accounts** are decided in ``worklens.operators.account_sequence``.
* **Projects and tasks** are applied in ``seq`` order exactly. Within these
  phases the only state a request can change for a later one is whether
  its target exists: inserts create rows (with new ids), deletes remove
  them, edits never change an owner or a task's project. So a target exists
  for a request when it was stored or created by an applied insert with a
  lower ``seq``, and no applied delete has a lower ``seq``. The first
  applied delete of each target is a ``min(seq)`` over deletes that are
  valid, authorised and come after the target's creation; every outcome
  follows from that, with aggregates and joins and no per-row loop. Field
  edits merge as usual (the highest-seq applied non-null value wins);
  status moves and edits write the same status field.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.isodates import parse_iso_datetime
from worklens.model import AS_OF, TASK_STATUSES, Snapshot
from worklens.operators import changes as ch
from worklens.operators.quality import with_actor

PROJECT_OPS = ("insert", "update", "delete")
TASK_OPS = ("insert", "update", "set_status", "delete")


def used_ids(*places: tuple[DataFrame, Column]) -> DataFrame:
    """The highest ``id`` in each of the given columns."""
    return reduce(DataFrame.union, (df.agg(F.max(column).cast("long").alias("id")) for df, column in places))


def _exists_then(decided_deletes: DataFrame) -> DataFrame:
    """``id, _first_delete``: the lowest seq of an applicable delete per target."""
    return (
        decided_deletes.filter(F.col("_deletes"))
        .groupBy("id")
        .agg(F.min("seq").alias("_first_delete"))
    )


def _timeline_outcome(invalid, forbidden_cond, is_delete):
    """Outcome from validity, the target's life span at this seq, and access."""
    alive = (
        F.col("_known")
        & (F.col("_created_seq").isNull() | (F.col("_created_seq") < F.col("seq")))
        & (
            F.col("_first_delete").isNull()
            | F.when(is_delete, F.col("seq") <= F.col("_first_delete")).otherwise(F.col("seq") < F.col("_first_delete"))
        )
    )
    return ch._first((invalid, "invalid"), (~alive, "not_found"), (forbidden_cond, "forbidden"))


# ---------------------------------------------------------------- projects


def decide_project_sequence(db: Snapshot, changes: DataFrame, used_ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decided changes of every op, created projects ``id, owner_id, _created_seq``).

    New ids are above every one of ``used_ids``.
    """
    inserts = ch._assign_ids(ch.decide_project_inserts(db, changes, with_ids=False), used_ids)
    created = inserts.filter(F.col("outcome") == "applied").select(
        F.col("new_id").alias("_pid"), F.col("actor_id").alias("_owner"), F.col("seq").alias("_created_seq")
    )
    known = db.projects.select(
        F.col("id").alias("_pid"), F.col("owner_id").alias("_owner"), F.lit(None).cast("long").alias("_created_seq")
    ).unionByName(created)
    rest = with_actor(changes.filter(F.col("op") != "insert"), db.users).join(
        known.withColumn("_known", F.lit(True)), F.col("id") == F.col("_pid"), "left"
    ).withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))
    forbidden = ~ch._may_act(F.col("_owner"))
    after_creation = F.col("_created_seq").isNull() | (F.col("_created_seq") < F.col("seq"))
    deletes = rest.withColumn(
        "_deletes",
        (F.col("op") == "delete") & F.col("id").isNotNull() & F.col("_known") & after_creation & ~forbidden,
    )
    rest = deletes.join(_exists_then(deletes), "id", "left")
    name = F.col("name")
    invalid = (
        ~F.col("op").isin(*PROJECT_OPS)
        | F.col("id").isNull()
        | ((F.col("op") == "update") & name.isNotNull() & ch._short(name))
    )
    decided = rest.withColumn("outcome", _timeline_outcome(invalid, forbidden, F.col("op") == "delete"))
    keep = ["seq", "op", "actor_id", "id", "name", "description", "outcome"]
    out = inserts.select(*keep[:-1], "outcome", "new_id").unionByName(
        decided.select(*keep, F.lit(None).cast("long").alias("new_id"))
    )
    return out, created


def build_project_sequence(db: Snapshot, decided: DataFrame, as_of: _dt.datetime = AS_OF) -> Snapshot:
    with_new = ch.build_project_inserts(db, decided.filter(F.col("op") == "insert"), as_of)
    applied_updates = decided.filter((F.col("op") == "update") & (F.col("outcome") == "applied"))
    merged = ch._merge(with_new.projects, applied_updates, {"name": F.col("name"), "description": F.col("description")})
    after = with_new.replace(projects=merged)
    return ch.build_project_deletes(after, decided.filter(F.col("op") == "delete"))


# ---------------------------------------------------------------- tasks


def decide_task_sequence(db: Snapshot, changes: DataFrame, used_ids: DataFrame) -> DataFrame:
    """Decided changes of every op; new ids are above every one of ``used_ids``."""
    inserts = ch._assign_ids(ch.decide_task_inserts(db, changes, with_ids=False), used_ids)
    created = inserts.filter(F.col("outcome") == "applied").select(
        F.col("new_id").alias("_tid"), F.col("_project").alias("_tproject"), F.col("seq").alias("_created_seq")
    )
    known = db.tasks.select(
        F.col("id").alias("_tid"), F.col("project_id").alias("_tproject"), F.lit(None).cast("long").alias("_created_seq")
    ).unionByName(created)
    projects = db.projects.select(F.col("id").alias("_pid"), F.col("owner_id").alias("_owner"))
    rest = (
        with_actor(changes.filter(F.col("op") != "insert"), db.users)
        .join(known.withColumn("_known", F.lit(True)), F.col("id") == F.col("_tid"), "left")
        .withColumn("_known", F.coalesce(F.col("_known"), F.lit(False)))
        .join(projects, F.col("_tproject") == F.col("_pid"), "left")
    )
    forbidden = F.col("_pid").isNull() | ~ch._may_act(F.col("_owner"))
    after_creation = F.col("_created_seq").isNull() | (F.col("_created_seq") < F.col("seq"))
    deletes = rest.withColumn(
        "_deletes",
        (F.col("op") == "delete") & F.col("id").isNotNull() & F.col("_known") & after_creation & ~forbidden,
    )
    rest = deletes.join(_exists_then(deletes), "id", "left")
    op = F.col("op")
    invalid = (
        ~op.isin(*TASK_OPS)
        | F.col("id").isNull()
        | ((op == "update") & ch._bad_fields(False))
        | ((op == "set_status") & ~F.coalesce(F.col("status").isin(*TASK_STATUSES), F.lit(False)))
    )
    decided = rest.withColumn("outcome", _timeline_outcome(invalid, forbidden, op == "delete"))
    cols = ["seq", "op", "actor_id", "id", "project_id", "title", "description", "status", "due_date", "outcome"]
    return inserts.select(*cols, "new_id", "_project").unionByName(
        decided.select(*cols, F.lit(None).cast("long").alias("new_id"), F.lit(None).cast("long").alias("_project"))
    )


def build_task_sequence(db: Snapshot, decided: DataFrame, as_of: _dt.datetime = AS_OF) -> Snapshot:
    with_new = ch.build_task_inserts(db, decided.filter(F.col("op") == "insert"), as_of)
    edits = decided.filter(F.col("op").isin("update", "set_status") & (F.col("outcome") == "applied"))
    fields = {
        "title": F.col("title"),
        "description": F.col("description"),
        "status": F.col("status"),
        "due_date": parse_iso_datetime(F.col("due_date")),
    }
    merged = with_new.replace(tasks=ch._merge(with_new.tasks, edits, fields))
    return ch.build_task_deletes(merged, decided.filter(F.col("op") == "delete"))


def outcomes(decided: DataFrame, table: str) -> DataFrame:
    """``table_name, seq, op, outcome, id`` (the new id for inserts)."""
    if "new_id" not in decided.columns:
        decided = decided.withColumn("new_id", F.lit(None).cast("long"))
    return decided.select(
        F.lit(table).alias("table_name"),
        "seq",
        "op",
        "outcome",
        F.when(F.col("op").isin("insert", "first_admin"), F.col("new_id")).otherwise(F.col("id")).cast("long").alias("id"),
    )
