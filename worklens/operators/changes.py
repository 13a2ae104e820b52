"""Bulk changes: decide every requested change, then build the new tables.

Each change kind has two steps:

* ``decide_*(db, changes, ...)`` returns the changes of that op with an
  ``outcome`` (``applied``, ``invalid``, ``forbidden``, ``not_found`` or
  ``conflict``, first failing check wins) and, for inserts, the ``new_id``.
  Every change is judged against the starting snapshot, never against other
  changes of the set (except where a rule says so: duplicate mailboxes among
  new accounts, and the single first administrator).
* ``build_*(db, decided, ...)`` returns the new snapshot from the applied
  rows: inserts are a ``unionByName``, deletes ``left_anti`` joins, patches
  a field-by-field merge where, per target and field, the non-null value of
  the applied change with the highest ``seq`` wins (``max`` over a
  ``struct(seq, value)``, which a hot target reduces with partial
  aggregation).

New ids are the table's high-water mark plus the change's rank by ``seq``
among the applied inserts (computed from one-row aggregates and a
seq-ordered rank), so they are distinct, above every stored id and
deterministic across retries.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.emails import canonical_email, is_valid_email
from worklens.functions.isodates import is_iso_datetime, parse_iso_datetime
from worklens.functions.text import char_length, integer_of, is_integer_text, trim_white
from worklens.functions.times import ts_literal
from worklens.model import AS_OF, ROLES, TASK_STATUSES, Snapshot
from worklens.operators.quality import with_actor
from worklens.operators.ranking import rank_within

OUTCOMES = ("applied", "invalid", "forbidden", "not_found", "conflict")


def _first(*cases: tuple[Column, str], default: str = "applied") -> Column:
    """The outcome of the first condition that holds."""
    out = None
    for cond, outcome in cases:
        c = F.coalesce(cond, F.lit(False))
        out = F.when(c, F.lit(outcome)) if out is None else out.when(c, F.lit(outcome))
    return out.otherwise(F.lit(default))


def _short(c: Column) -> Column:
    return char_length(c) < 2


def _bad_enum(c: Column, values) -> Column:
    return c.isNotNull() & ~c.isin(*values)


def _may_act(owner: Column) -> Column:
    return F.col("actor_exists") & (F.col("actor_is_admin") | F.coalesce(owner == F.col("actor_id"), F.lit(False)))


def _assign_ids(decided: DataFrame, table: DataFrame) -> DataFrame:
    """``new_id`` for applied inserts: max stored id plus the rank by seq among them."""
    mark = table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_mark"))
    applied = decided.filter(F.col("outcome") == "applied")
    ranked = rank_within(applied.select("seq"), [], [F.col("seq").asc()],
                         [(F.floor(F.col("seq") / F.lit(1 << 16)), True)], name="_rank")
    ids = ranked.crossJoin(mark).select("seq", (F.col("_mark") + F.col("_rank")).cast("long").alias("new_id"))
    return decided.join(ids, "seq", "left")


def outcomes(decided: DataFrame, id_col: str = "id") -> DataFrame:
    """``seq, outcome, id``: one row per change of the op."""
    return decided.select("seq", "outcome", F.col(id_col).cast("long").alias("id"))


def rejects(decided: DataFrame) -> DataFrame:
    """``seq, reason`` of the changes that were not applied."""
    return decided.filter(F.col("outcome") != "applied").select("seq", F.col("outcome").alias("reason"))


def _merge(table: DataFrame, applied: DataFrame, fields: dict[str, Column], key: str = "id") -> DataFrame:
    """Per target and field, the highest-seq non-null value of ``fields`` replaces the stored one."""
    latest = applied.groupBy(F.col(key).alias("_key")).agg(
        *[F.max(F.when(expr.isNotNull(), F.struct(F.col("seq"), expr.alias("v")))).alias(f"_new_{name}")
          for name, expr in fields.items()]
    )
    merged = table.join(latest, F.col(key) == F.col("_key"), "left")
    cols = [
        F.coalesce(F.col(f"_new_{c}.v"), F.col(c)).alias(c) if c in fields else F.col(c)
        for c in table.columns
    ]
    return merged.select(*cols)


# ---------------------------------------------------------------- projects


def _project_targets(db: Snapshot) -> DataFrame:
    return db.projects.select(F.col("id").alias("_pid"), F.col("owner_id").alias("_owner"))


def decide_project_inserts(db: Snapshot, changes: DataFrame, with_ids: bool = True) -> DataFrame:
    rows = with_actor(changes.filter(F.col("op") == "insert"), db.users)
    name = F.col("name")
    decided = rows.withColumn(
        "outcome", _first((name.isNull() | _short(name), "invalid"), (~F.col("actor_exists"), "forbidden"))
    )
    return _assign_ids(decided, db.projects) if with_ids else decided


def build_project_inserts(db: Snapshot, decided: DataFrame, as_of: _dt.datetime = AS_OF) -> Snapshot:
    new = decided.filter(F.col("outcome") == "applied").select(
        F.col("new_id").alias("id"),
        trim_white(F.col("name")).alias("name"),
        F.coalesce(trim_white(F.col("description")), F.lit("")).alias("description"),
        F.col("actor_id").alias("owner_id"),
        ts_literal(as_of).alias("created_at"),
    )
    return db.replace(projects=db.projects.unionByName(new))


def decide_project_updates(db: Snapshot, changes: DataFrame) -> DataFrame:
    rows = with_actor(changes.filter(F.col("op") == "update"), db.users)
    rows = rows.join(_project_targets(db), F.col("id") == F.col("_pid"), "left")
    name = F.col("name")
    return rows.withColumn(
        "outcome",
        _first(
            (F.col("id").isNull() | (name.isNotNull() & _short(name)), "invalid"),
            (F.col("_pid").isNull(), "not_found"),
            (~_may_act(F.col("_owner")), "forbidden"),
        ),
    ).drop("_pid", "_owner")


def build_project_updates(db: Snapshot, decided: DataFrame) -> Snapshot:
    applied = decided.filter(F.col("outcome") == "applied")
    fields = {"name": F.col("name"), "description": F.col("description")}
    return db.replace(projects=_merge(db.projects, applied, fields))


def decide_project_deletes(db: Snapshot, changes: DataFrame) -> DataFrame:
    rows = with_actor(changes.filter(F.col("op") == "delete"), db.users)
    rows = rows.join(_project_targets(db), F.col("id") == F.col("_pid"), "left")
    return rows.withColumn(
        "outcome",
        _first(
            (F.col("id").isNull(), "invalid"),
            (F.col("_pid").isNull(), "not_found"),
            (~_may_act(F.col("_owner")), "forbidden"),
        ),
    ).drop("_pid", "_owner")


def build_project_deletes(db: Snapshot, decided: DataFrame) -> Snapshot:
    gone = decided.filter(F.col("outcome") == "applied").select(F.col("id").alias("_gone")).distinct()
    projects = db.projects.join(gone, F.col("id") == F.col("_gone"), "left_anti")
    tasks = db.tasks.join(gone, F.col("project_id") == F.col("_gone"), "left_anti")
    return db.replace(projects=projects, tasks=tasks)


# ---------------------------------------------------------------- tasks


def _task_targets(db: Snapshot, changes: DataFrame) -> DataFrame:
    """The tasks that ``changes`` name, with their projects' owners; other tasks are dropped before the join."""
    wanted = changes.select(F.col("id").alias("_tid")).distinct()
    projects = db.projects.select(F.col("id").alias("_pid"), F.col("owner_id").alias("_owner"))
    tasks = db.tasks.select(F.col("id").alias("_tid"), F.col("project_id").alias("_tproject"))
    return tasks.join(wanted, "_tid", "left_semi").join(projects, F.col("_tproject") == F.col("_pid"), "left")


def _bad_fields(op_title_required: bool) -> Column:
    title, status, due = F.col("title"), F.col("status"), F.col("due_date")
    title_bad = (title.isNull() | _short(title)) if op_title_required else (title.isNotNull() & _short(title))
    return (
        title_bad
        | _bad_enum(status, TASK_STATUSES)
        | (due.isNotNull() & ~is_iso_datetime(due))
    )


def decide_task_inserts(db: Snapshot, changes: DataFrame, with_ids: bool = True) -> DataFrame:
    rows = with_actor(changes.filter(F.col("op") == "insert"), db.users)
    rows = rows.withColumn("_project", integer_of(F.col("project_id")))
    projects = db.projects.select(F.col("id").alias("_pid"), F.col("owner_id").alias("_owner"))
    rows = rows.join(projects, F.col("_project") == F.col("_pid"), "left")
    decided = rows.withColumn(
        "outcome",
        _first(
            (~F.coalesce(is_integer_text(F.col("project_id")), F.lit(False)) | _bad_fields(True), "invalid"),
            (F.col("_pid").isNull() | ~_may_act(F.col("_owner")), "forbidden"),
        ),
    ).drop("_pid", "_owner")
    return _assign_ids(decided, db.tasks) if with_ids else decided


def build_task_inserts(db: Snapshot, decided: DataFrame, as_of: _dt.datetime = AS_OF) -> Snapshot:
    new = decided.filter(F.col("outcome") == "applied").select(
        F.col("new_id").alias("id"),
        F.col("_project").alias("project_id"),
        trim_white(F.col("title")).alias("title"),
        F.coalesce(trim_white(F.col("description")), F.lit("")).alias("description"),
        F.coalesce(F.col("status"), F.lit("todo")).alias("status"),
        parse_iso_datetime(F.col("due_date")).alias("due_date"),
        ts_literal(as_of).alias("created_at"),
    )
    return db.replace(tasks=db.tasks.unionByName(new))


def _decide_task_target_op(db: Snapshot, changes: DataFrame, op: str, invalid: Column) -> DataFrame:
    rows = with_actor(changes.filter(F.col("op") == op), db.users)
    rows = rows.join(_task_targets(db, rows), F.col("id") == F.col("_tid"), "left")
    return rows.withColumn(
        "outcome",
        _first(
            (invalid, "invalid"),
            (F.col("_tid").isNull(), "not_found"),
            (F.col("_pid").isNull() | ~_may_act(F.col("_owner")), "forbidden"),
        ),
    ).drop("_tid", "_tproject", "_pid", "_owner")


def decide_task_updates(db: Snapshot, changes: DataFrame) -> DataFrame:
    return _decide_task_target_op(db, changes, "update", F.col("id").isNull() | _bad_fields(False))


def build_task_updates(db: Snapshot, decided: DataFrame) -> Snapshot:
    applied = decided.filter(F.col("outcome") == "applied")
    fields = {
        "title": F.col("title"),
        "description": F.col("description"),
        "status": F.col("status"),
        "due_date": parse_iso_datetime(F.col("due_date")),
    }
    return db.replace(tasks=_merge(db.tasks, applied, fields))


def decide_task_status(db: Snapshot, changes: DataFrame) -> DataFrame:
    invalid = F.col("id").isNull() | ~F.coalesce(F.col("status").isin(*TASK_STATUSES), F.lit(False))
    return _decide_task_target_op(db, changes, "set_status", invalid)


def build_task_status(db: Snapshot, decided: DataFrame) -> Snapshot:
    applied = decided.filter(F.col("outcome") == "applied")
    return db.replace(tasks=_merge(db.tasks, applied, {"status": F.col("status")}))


def decide_task_deletes(db: Snapshot, changes: DataFrame) -> DataFrame:
    return _decide_task_target_op(db, changes, "delete", F.col("id").isNull())


def build_task_deletes(db: Snapshot, decided: DataFrame) -> Snapshot:
    gone = decided.filter(F.col("outcome") == "applied").select(F.col("id").alias("_gone")).distinct()
    return db.replace(tasks=db.tasks.join(gone, F.col("id") == F.col("_gone"), "left_anti"))


# ---------------------------------------------------------------- accounts


def _stored_mailboxes(users: DataFrame) -> DataFrame:
    """``_mailbox, _holder``: canonical form of each stored address and its account."""
    return users.select(canonical_email(F.col("email")).alias("_mailbox"), F.col("id").alias("_holder"))


def _new_account_rows(decided: DataFrame, role: Column, name: Column, as_of: _dt.datetime) -> DataFrame:
    return decided.filter(F.col("outcome") == "applied").select(
        F.col("new_id").alias("id"),
        name.alias("name"),
        F.col("_mailbox").alias("email"),
        F.col("password_hash"),
        role.alias("role"),
        F.lit(0).cast("int").alias("failed_login_attempts"),
        F.lit(None).cast("timestamp").alias("locked_until"),
        ts_literal(as_of).alias("created_at"),
    )


def _insert_rule() -> Column:
    """Outcome of a new account, given whether its mailbox is ``_taken``."""
    name, email, pw, role = (F.col(c) for c in ("name", "email", "password_hash", "role"))
    return _first(
        ((F.col("actor_id").isNotNull() & ~F.col("actor_is_admin"))
         | ((role == "admin") & ~F.col("actor_is_admin")), "forbidden"),
        (name.isNull() | _short(name) | ~is_valid_email(email) | pw.isNull() | (pw == "")
         | _bad_enum(role, ROLES), "invalid"),
        (F.col("_taken"), "conflict"),
    )


def decide_user_inserts(db: Snapshot, changes: DataFrame, with_ids: bool = True) -> DataFrame:
    """Registrations and admin-created accounts; the lowest seq wins a new mailbox."""
    rows = with_actor(changes.filter(F.col("op") == "insert"), db.users)
    email = F.col("email")
    rows = rows.withColumn("_mailbox", F.when(is_valid_email(email), canonical_email(email)))
    taken = _stored_mailboxes(db.users).select("_mailbox").distinct().withColumn("_taken", F.lit(True))
    rows = rows.join(taken, "_mailbox", "left")
    pre = _insert_rule()
    rows = rows.withColumn("outcome", pre)
    winners = (
        rows.filter(F.col("outcome") == "applied")
        .groupBy("_mailbox")
        .agg(F.min("seq").alias("_winner"))
    )
    rows = rows.join(winners, "_mailbox", "left").withColumn(
        "outcome",
        F.when((F.col("outcome") == "applied") & (F.col("seq") != F.col("_winner")), F.lit("conflict"))
        .otherwise(F.col("outcome")),
    ).drop("_winner", "_taken")
    return _assign_ids(rows, db.users) if with_ids else rows


def build_user_inserts(db: Snapshot, decided: DataFrame, as_of: _dt.datetime = AS_OF) -> Snapshot:
    new = _new_account_rows(decided, F.coalesce(F.col("role"), F.lit("user")), trim_white(F.col("name")), as_of)
    return db.replace(users=db.users.unionByName(new))


def _first_admin_rule() -> Column:
    """Outcome of a first administrator, given the number of ``_admins`` and whether the mailbox is ``_taken``."""
    name, email, pw = F.col("name"), F.col("email"), F.col("password_hash")
    return _first(
        (F.col("_admins") > 0, "conflict"),
        (name.isNull() | (name == "") | email.isNull() | (email == "") | pw.isNull() | (pw == "")
         | ~is_valid_email(email), "invalid"),
        (F.col("_taken"), "conflict"),
    )


def decide_first_admin(db: Snapshot, changes: DataFrame, with_ids: bool = True) -> DataFrame:
    """Only while no admin exists: the lowest-seq acceptable request creates the first admin."""
    rows = changes.filter(F.col("op") == "first_admin")
    has_admin = db.users.agg(F.count_if(F.col("role") == "admin").alias("_admins"))
    email = F.col("email")
    rows = rows.crossJoin(has_admin).withColumn("_mailbox", F.when(is_valid_email(email), canonical_email(email)))
    taken = _stored_mailboxes(db.users).select("_mailbox").distinct().withColumn("_taken", F.lit(True))
    rows = rows.join(taken, "_mailbox", "left")
    pre = _first_admin_rule()
    rows = rows.withColumn("outcome", pre)
    winner = rows.filter(F.col("outcome") == "applied").agg(F.min("seq").alias("_winner"))
    rows = rows.crossJoin(winner).withColumn(
        "outcome",
        F.when((F.col("outcome") == "applied") & (F.col("seq") != F.col("_winner")), F.lit("conflict"))
        .otherwise(F.col("outcome")),
    ).drop("_winner", "_taken", "_admins")
    return _assign_ids(rows, db.users) if with_ids else rows


def build_first_admin(db: Snapshot, decided: DataFrame, as_of: _dt.datetime = AS_OF) -> Snapshot:
    new = _new_account_rows(decided, F.lit("admin"), F.col("name"), as_of)
    return db.replace(users=db.users.unionByName(new))


def _update_rule() -> Column:
    """Outcome of an edit, given the target ``_uid`` and whether another account has the mailbox (``_held``)."""
    name, email, role, pw = (F.col(c) for c in ("name", "email", "role", "password_hash"))
    trimmed_name = trim_white(name)
    nothing = (trimmed_name.isNull() | (trimmed_name == "")) & email.isNull() & role.isNull() & pw.isNull()
    return _first(
        (~F.col("actor_is_admin"), "forbidden"),
        (F.col("id").isNull() | (name.isNotNull() & _short(name)) | (email.isNotNull() & ~is_valid_email(email))
         | _bad_enum(role, ROLES), "invalid"),
        (F.col("_uid").isNull(), "not_found"),
        ((F.col("id") == F.col("actor_id")) & role.isNotNull() & (role != "admin"), "invalid"),
        (F.col("_held"), "conflict"),
        (nothing, "invalid"),
    )


def decide_user_updates(db: Snapshot, changes: DataFrame) -> DataFrame:
    """Admin edits with guards; a new mailbox goes to the lowest-seq update that claims it."""
    rows = with_actor(changes.filter(F.col("op") == "update"), db.users)
    email = F.col("email")
    targets = db.users.select(F.col("id").alias("_uid"))
    rows = rows.join(targets, F.col("id") == F.col("_uid"), "left")
    rows = rows.withColumn("_mailbox", F.when(email.isNotNull() & is_valid_email(email), canonical_email(email)))
    holders = _stored_mailboxes(db.users)
    other_holder = (
        rows.select("seq", "id", "_mailbox")
        .join(holders, "_mailbox", "inner")
        .filter(F.col("_holder") != F.col("id"))
        .select("seq")
        .distinct()
        .withColumn("_held", F.lit(True))
    )
    rows = rows.join(other_holder, "seq", "left")
    pre = _update_rule()
    rows = rows.withColumn("outcome", pre)
    # among updates still applicable that claim one mailbox, the lowest seq fixes its account
    claims = (
        rows.filter((F.col("outcome") == "applied") & F.col("_mailbox").isNotNull())
        .groupBy("_mailbox")
        .agg(F.min(F.struct("seq", "id")).alias("_first_claim"))
    )
    rows = rows.join(claims, "_mailbox", "left").withColumn(
        "outcome",
        F.when(
            (F.col("outcome") == "applied") & F.col("_mailbox").isNotNull() & (F.col("_first_claim.id") != F.col("id")),
            F.lit("conflict"),
        ).otherwise(F.col("outcome")),
    )
    return rows.drop("_uid", "_held", "_first_claim")


def build_user_updates(db: Snapshot, decided: DataFrame) -> Snapshot:
    applied = decided.filter(F.col("outcome") == "applied")
    trimmed = trim_white(F.col("name"))
    fields = {
        "name": F.when(trimmed != "", trimmed),
        "email": F.col("_mailbox"),
        "role": F.col("role"),
        "password_hash": F.col("password_hash"),
    }
    return db.replace(users=_merge(db.users, applied, fields))


def _role_rule() -> Column:
    """Outcome of a role change."""
    return _first(
        (~F.col("actor_is_admin"), "forbidden"),
        (F.col("id").isNull() | ~F.coalesce(F.col("role").isin(*ROLES), F.lit(False)), "invalid"),
    )


def decide_user_roles(db: Snapshot, changes: DataFrame) -> DataFrame:
    rows = with_actor(changes.filter(F.col("op") == "set_role"), db.users)
    return rows.withColumn(
        "outcome",
        _role_rule(),
    )


def build_user_roles(db: Snapshot, decided: DataFrame) -> Snapshot:
    applied = decided.filter(F.col("outcome") == "applied")
    return db.replace(users=_merge(db.users, applied, {"role": F.col("role")}))


def _unlock_rule() -> Column:
    """Outcome of an unlock."""
    return _first((~F.col("actor_is_admin"), "forbidden"), (F.col("id").isNull(), "invalid"))


def decide_unlocks(db: Snapshot, changes: DataFrame) -> DataFrame:
    rows = with_actor(changes.filter(F.col("op") == "unlock"), db.users)
    return rows.withColumn("outcome", _unlock_rule())


def build_unlocks(db: Snapshot, decided: DataFrame) -> Snapshot:
    unlocked = decided.filter(F.col("outcome") == "applied").select(F.col("id").alias("_unlocked")).distinct()
    users = db.users.join(unlocked, F.col("id") == F.col("_unlocked"), "left")
    hit = F.col("_unlocked").isNotNull()
    users = users.withColumns(
        {
            "failed_login_attempts": F.when(hit, F.lit(0)).otherwise(F.col("failed_login_attempts")).cast("int"),
            "locked_until": F.when(hit, F.lit(None).cast("timestamp")).otherwise(F.col("locked_until")),
        }
    ).drop("_unlocked")
    return db.replace(users=users)


def _delete_rule() -> Column:
    """Outcome of a deletion, given the target ``_uid``."""
    return _first(
        (~F.col("actor_is_admin"), "forbidden"),
        (F.col("id").isNull() | (F.col("id") == F.col("actor_id")), "invalid"),
        (F.col("_uid").isNull(), "not_found"),
    )


def decide_user_deletes(db: Snapshot, changes: DataFrame) -> DataFrame:
    rows = with_actor(changes.filter(F.col("op") == "delete"), db.users)
    rows = rows.join(db.users.select(F.col("id").alias("_uid")), F.col("id") == F.col("_uid"), "left")
    return rows.withColumn(
        "outcome",
        _delete_rule(),
    ).drop("_uid")


def build_user_deletes(db: Snapshot, decided: DataFrame) -> Snapshot:
    gone = decided.filter(F.col("outcome") == "applied").select(F.col("id").alias("_gone")).distinct()
    users = db.users.join(gone, F.col("id") == F.col("_gone"), "left_anti")
    gone_projects = db.projects.join(gone, F.col("owner_id") == F.col("_gone"), "left_semi").select(
        F.col("id").alias("_gp")
    )
    projects = db.projects.join(gone, F.col("owner_id") == F.col("_gone"), "left_anti")
    tasks = db.tasks.join(gone_projects, F.col("project_id") == F.col("_gp"), "left_anti")
    return db.replace(users=users, projects=projects, tasks=tasks)


USER_RULES = {
    "first_admin": _first_admin_rule,
    "insert": _insert_rule,
    "update": _update_rule,
    "set_role": _role_rule,
    "unlock": _unlock_rule,
    "delete": _delete_rule,
}


# ---------------------------------------------------------------- catalogue

# (change table, op) -> (decide, build, tables written, output id column)
APPLIERS = {
    ("project_changes", "insert"): (decide_project_inserts, build_project_inserts, ("projects",), "new_id"),
    ("project_changes", "update"): (decide_project_updates, build_project_updates, ("projects",), "id"),
    ("project_changes", "delete"): (decide_project_deletes, build_project_deletes, ("projects", "tasks"), "id"),
    ("task_changes", "insert"): (decide_task_inserts, build_task_inserts, ("tasks",), "new_id"),
    ("task_changes", "update"): (decide_task_updates, build_task_updates, ("tasks",), "id"),
    ("task_changes", "set_status"): (decide_task_status, build_task_status, ("tasks",), "id"),
    ("task_changes", "delete"): (decide_task_deletes, build_task_deletes, ("tasks",), "id"),
    ("user_changes", "insert"): (decide_user_inserts, build_user_inserts, ("users",), "new_id"),
    ("user_changes", "first_admin"): (decide_first_admin, build_first_admin, ("users",), "new_id"),
    ("user_changes", "update"): (decide_user_updates, build_user_updates, ("users",), "id"),
    ("user_changes", "set_role"): (decide_user_roles, build_user_roles, ("users",), "id"),
    ("user_changes", "unlock"): (decide_unlocks, build_unlocks, ("users",), "id"),
    ("user_changes", "delete"): (decide_user_deletes, build_user_deletes, ("users", "projects", "tasks"), "id"),
}


def reject_summary(db: Snapshot, change_sets: dict[str, DataFrame]) -> DataFrame:
    """``table_name, op, outcome, changes``: applied and rejected counts per change table and op.

    Every op is decided against the same starting snapshot; requests with an
    op the table does not know count as ``invalid``.
    """
    parts = []
    for (table, op), (decide, _, _, _) in APPLIERS.items():
        decided = decide(db, change_sets[table], with_ids=False) if op in ("insert", "first_admin") else decide(
            db, change_sets[table]
        )
        parts.append(decided.select(F.lit(table).alias("table_name"), F.lit(op).alias("op"), "outcome"))
    for table, changes in change_sets.items():
        known = [op for (t, op) in APPLIERS if t == table]
        parts.append(
            changes.filter(~F.col("op").isin(*known) | F.col("op").isNull()).select(
                F.lit(table).alias("table_name"), F.col("op"), F.lit("invalid").alias("outcome")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("table_name", "op", "outcome").agg(F.count(F.lit(1)).cast("long").alias("changes"))
