"""Request validation, access decisions, integrity checks and e-mail audits.

Validation lists *every* broken rule of a requested change, in a fixed order,
as an array built from ``when`` expressions (no Python per row). Access
decisions join each change to its actor, target and target's project and
pick the first matching outcome. Integrity checks find what the stored
schema forbids (duplicate keys, missing values, bad enums, dangling
references) with aggregates and anti joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.emails import canonical_email, is_strict_email, is_valid_email
from worklens.functions.isodates import is_iso_datetime, parse_iso_datetime
from worklens.functions.passwords import policy_violations
from worklens.functions.text import char_length, has_white, integer_of, is_integer_text, trim_white
from worklens.model import ROLES, TASK_STATUSES, Snapshot

PROJECT_OPS = ("insert", "update", "delete")
TASK_OPS = ("insert", "update", "set_status", "delete")
USER_OPS = ("insert", "update", "delete", "set_role", "unlock", "first_admin")


def _errors(checks: Sequence[tuple[str, Column]]) -> Column:
    """Array of the codes whose condition holds, in the given order; never null."""
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]))


def _with_errors(changes: DataFrame, checks: Sequence[tuple[str, Column]]) -> DataFrame:
    errors = _errors(checks)
    return changes.select("seq", (F.size(errors) == 0).alias("is_valid"), errors.alias("errors"))


def _short(c: Column) -> Column:
    return char_length(c) < 2


# ---------------------------------------------------------------- validation


def project_change_checks(op: Column | None = None) -> list[tuple[str, Column]]:
    op = F.col("op") if op is None else op
    name = F.col("name")
    return [
        ("bad_op", ~op.isin(*PROJECT_OPS)),
        ("bad_id", op.isin("update", "delete") & F.col("id").isNull()),
        ("name_too_short", ((op == "insert") & (name.isNull() | _short(name)))
         | ((op == "update") & name.isNotNull() & _short(name))),
    ]


def validate_project_changes(changes: DataFrame) -> DataFrame:
    """``seq, is_valid, errors`` for every requested project change."""
    return _with_errors(changes, project_change_checks())


def task_change_checks() -> list[tuple[str, Column]]:
    op, title, status, due = F.col("op"), F.col("title"), F.col("status"), F.col("due_date")
    insert_or_update = op.isin("insert", "update")
    bad_status_value = ~F.coalesce(status.isin(*TASK_STATUSES), F.lit(False))
    return [
        ("bad_op", ~op.isin(*TASK_OPS)),
        ("bad_id", (op != "insert") & F.col("id").isNull()),
        ("bad_project_id", (op == "insert") & ~F.coalesce(is_integer_text(F.col("project_id")), F.lit(False))),
        ("title_too_short", ((op == "insert") & (title.isNull() | _short(title)))
         | ((op == "update") & title.isNotNull() & _short(title))),
        ("bad_status", (insert_or_update & status.isNotNull() & bad_status_value)
         | ((op == "set_status") & bad_status_value)),
        ("bad_due_date", insert_or_update & due.isNotNull() & ~is_iso_datetime(due)),
    ]


def validate_task_changes(changes: DataFrame) -> DataFrame:
    """``seq, is_valid, errors`` for every requested task change."""
    return _with_errors(changes, task_change_checks())


def user_change_checks() -> list[tuple[str, Column]]:
    op, name, email, pw, role = (F.col(c) for c in ("op", "name", "email", "password_hash", "role"))
    bad_role_value = ~F.coalesce(role.isin(*ROLES), F.lit(False))
    creating = op.isin("insert", "first_admin")
    return [
        ("bad_op", ~op.isin(*USER_OPS)),
        ("bad_id", ~op.isin("insert", "first_admin") & F.col("id").isNull()),
        ("bad_name", ((op == "insert") & (name.isNull() | _short(name)))
         | ((op == "update") & name.isNotNull() & _short(name))
         | ((op == "first_admin") & (name.isNull() | (name == "")))),
        ("bad_email", (creating & ~is_valid_email(email))
         | ((op == "update") & email.isNotNull() & ~is_valid_email(email))),
        ("bad_password", creating & (pw.isNull() | (pw == ""))),
        ("bad_role", (op.isin("insert", "update") & role.isNotNull() & bad_role_value)
         | ((op == "set_role") & bad_role_value)),
    ]


def validate_user_changes(changes: DataFrame) -> DataFrame:
    """``seq, is_valid, errors`` for every requested account change."""
    return _with_errors(changes, user_change_checks())


def clean_task_inserts(changes: DataFrame) -> DataFrame:
    """Requested task inserts as they would be stored: typed, trimmed, defaulted."""
    return changes.filter(F.col("op") == "insert").select(
        "seq",
        integer_of(F.col("project_id")).alias("project_id"),
        trim_white(F.col("title")).alias("title"),
        F.coalesce(trim_white(F.col("description")), F.lit("")).alias("description"),
        F.coalesce(F.col("status"), F.lit("todo")).alias("status"),
        parse_iso_datetime(F.col("due_date")).alias("due_date"),
    )


# ---------------------------------------------------------------- access


def _actors(users: DataFrame) -> DataFrame:
    return users.select(F.col("id").alias("_actor"), F.col("role").alias("actor_role"))


def with_actor(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Adds ``actor_exists`` and ``actor_is_admin`` from the stored roles."""
    joined = changes.join(_actors(users), F.col("actor_id") == F.col("_actor"), "left")
    return joined.withColumns(
        {
            "actor_exists": F.col("_actor").isNotNull(),
            "actor_is_admin": F.coalesce(F.col("actor_role") == "admin", F.lit(False)),
        }
    ).drop("_actor", "actor_role")


def _may_act(owner: Column) -> Column:
    """Admins act on anything that exists; others on what they own."""
    return F.col("actor_exists") & (F.col("actor_is_admin") | F.coalesce(owner == F.col("actor_id"), F.lit(False)))


def project_access(changes: DataFrame, db: Snapshot) -> DataFrame:
    """Changes with ``decision``: ok, not_found or forbidden."""
    projects = db.projects.select(F.col("id").alias("_pid"), F.col("owner_id").alias("_owner"))
    joined = with_actor(changes, db.users).join(projects, F.col("id") == F.col("_pid"), "left")
    op = F.col("op")
    decision = (
        F.when(op == "insert", F.when(F.col("actor_exists"), "ok").otherwise("forbidden"))
        .when(op.isin("update", "delete"),
              F.when(F.col("_pid").isNull(), "not_found")
              .when(~_may_act(F.col("_owner")), "forbidden")
              .otherwise("ok"))
        .otherwise("forbidden")
    )
    return joined.withColumn("decision", decision).drop("_pid", "_owner")


def lookup_projects(changes: DataFrame, db: Snapshot) -> DataFrame:
    """The project each change names, as its actor may see it: the record, ``not_found`` or ``forbidden``.

    Changes without an id are left out. Without access all of the project's values are null.
    """
    shown = ["name", "description", "owner_id", "created_at"]
    projects = db.projects.select(F.col("id").alias("_pid"), *(F.col(c).alias(f"_{c}") for c in shown))
    asked = changes.filter(F.col("id").isNotNull()).select("seq", "id", "actor_id")
    rows = with_actor(asked, db.users).join(projects, F.col("id") == F.col("_pid"), "left")
    decision = F.when(F.col("_pid").isNull(), "not_found").when(~_may_act(F.col("_owner_id")), "forbidden").otherwise("ok")
    rows = rows.withColumn("decision", decision)
    return rows.select("seq", "id", "decision", *(F.when(F.col("decision") == "ok", F.col(f"_{c}")).alias(c) for c in shown))


def authorize_project_changes(changes: DataFrame, db: Snapshot) -> DataFrame:
    return project_access(changes, db).select("seq", "decision")


def task_access(changes: DataFrame, db: Snapshot) -> DataFrame:
    """Task changes with ``decision``; inserts are judged on the project they name."""
    tasks = db.tasks.select(F.col("id").alias("_tid"), F.col("project_id").alias("_task_project"))
    projects = db.projects.select(F.col("id").alias("_pid"), F.col("owner_id").alias("_owner"))
    op = F.col("op")
    target_project = F.when(op == "insert", integer_of(F.col("project_id"))).otherwise(F.col("_task_project"))
    joined = (
        with_actor(changes, db.users)
        .join(tasks, F.col("id") == F.col("_tid"), "left")
        .withColumn("_target_project", target_project)
        .join(projects, F.col("_target_project") == F.col("_pid"), "left")
    )
    decision = (
        F.when(op == "insert",
               F.when(F.col("_pid").isNull() | ~_may_act(F.col("_owner")), "forbidden").otherwise("ok"))
        .when(op.isin("update", "set_status", "delete"),
              F.when(F.col("_tid").isNull(), "not_found")
              .when(F.col("_pid").isNull() | ~_may_act(F.col("_owner")), "forbidden")
              .otherwise("ok"))
        .otherwise("forbidden")
    )
    return joined.withColumn("decision", decision).drop("_tid", "_task_project", "_target_project", "_pid", "_owner")


def authorize_task_changes(changes: DataFrame, db: Snapshot) -> DataFrame:
    return task_access(changes, db).select("seq", "decision")


# ---------------------------------------------------------------- integrity


def _rule_rows(df: DataFrame, table: str, rule: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.col("id").cast("long").alias("id"), F.lit(rule).alias("rule"))


def _duplicate_ids(df: DataFrame, table: str) -> DataFrame:
    dup = df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1)
    return _rule_rows(dup, table, "duplicate_id")


def _nulls(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return _rule_rows(df.filter(cond), table, "null_required")


def constraint_violations(db: Snapshot) -> DataFrame:
    """``table_name, id, rule`` for every distinct rule broken by a row; empty when consistent."""
    users, projects, tasks = db.users, db.projects, db.tasks
    shared_emails = (
        users.filter(F.col("email").isNotNull())
        .groupBy("email")
        .agg(F.count_distinct("id").alias("n"))
        .filter(F.col("n") > 1)
        .select("email")
    )
    user_ids = users.select(F.col("id").alias("_uid"))
    project_ids = projects.select(F.col("id").alias("_pid"))
    parts = [
        _duplicate_ids(users, "users"),
        _rule_rows(users.join(shared_emails, "email", "left_semi"), "users", "duplicate_email"),
        _nulls(users, "users", ["name", "email", "password_hash", "role", "created_at"]),
        _rule_rows(users.filter(~F.col("role").isin(*ROLES)), "users", "bad_role"),
        _duplicate_ids(projects, "projects"),
        _nulls(projects, "projects", ["name", "owner_id", "created_at"]),
        _rule_rows(
            projects.filter(F.col("owner_id").isNotNull()).join(user_ids, F.col("owner_id") == F.col("_uid"), "left_anti"),
            "projects",
            "orphan_owner",
        ),
        _duplicate_ids(tasks, "tasks"),
        _nulls(tasks, "tasks", ["project_id", "title", "status", "created_at"]),
        _rule_rows(tasks.filter(~F.col("status").isin(*TASK_STATUSES)), "tasks", "bad_status"),
        _rule_rows(
            tasks.filter(F.col("project_id").isNotNull()).join(project_ids, F.col("project_id") == F.col("_pid"), "left_anti"),
            "tasks",
            "orphan_project",
        ),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


# ---------------------------------------------------------------- e-mail audits


def normalize_emails(users: DataFrame) -> DataFrame:
    """``id, email, is_valid``: the canonical address under the directory rule, null when invalid."""
    valid = is_strict_email(F.col("email"))
    return users.select("id", F.when(valid, canonical_email(F.col("email"))).alias("email"), valid.alias("is_valid"))


def _one_at(c: Column) -> Column:
    return F.size(F.split(c, "@", -1)) == 2


def with_mailbox(users: DataFrame) -> DataFrame:
    """Accounts whose address can be reached, with its ``canonical_email``."""
    usable = users.filter(F.col("email").isNotNull() & ~has_white(F.col("email")) & _one_at(F.col("email")))
    return usable.withColumn("canonical_email", canonical_email(F.col("email")))


def duplicate_accounts(users: DataFrame) -> DataFrame:
    """Accounts whose canonical mailbox is shared, with group size and the earliest account flagged.

    Group sizes and the earliest account come from aggregates (partial per
    input partition), not from a window, so a huge group of copies does not
    land in one task.
    """
    keyed = with_mailbox(users).select("id", "email", "created_at", "canonical_email")
    groups = (
        keyed.groupBy("canonical_email")
        .agg(
            F.count(F.lit(1)).alias("group_size"),
            F.min(F.struct("created_at", "id")).alias("_first"),
        )
        .filter(F.col("group_size") >= 2)
    )
    return keyed.join(groups, "canonical_email", "inner").select(
        "canonical_email",
        "id",
        "email",
        "created_at",
        F.col("group_size").cast("long"),
        (F.col("id") == F.col("_first.id")).alias("is_first"),
    )


def lookup_login_accounts(attempts: DataFrame, users: DataFrame) -> DataFrame:
    """Each distinct typed login e-mail with its canonical form and the account it reaches."""
    per_email = attempts.groupBy(F.col("email").alias("typed_email")).agg(
        F.count_distinct("seq").cast("long").alias("attempts")
    )
    valid = is_valid_email(F.col("typed_email"))
    keyed = per_email.select(
        "typed_email",
        F.when(valid, canonical_email(F.col("typed_email"))).alias("canonical_email"),
        valid.alias("is_valid"),
        "attempts",
    )
    accounts = users.select(F.col("id").alias("user_id"), F.col("email").alias("_stored"))
    return keyed.join(accounts, F.col("canonical_email") == F.col("_stored"), "left").select(
        "typed_email", "canonical_email", "is_valid", "user_id", "attempts"
    )


def string_policy_audit(df: DataFrame, column: str, key: str = "seq") -> DataFrame:
    """``key, is_valid, violations`` for the non-null values of ``column``; the value is never output."""
    violations = policy_violations(F.col(column))
    return df.filter(F.col(column).isNotNull()).select(
        key, (F.size(violations) == 0).alias("is_valid"), violations.alias("violations")
    )
