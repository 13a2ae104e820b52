"""Sorted listings, per-account previews, task boards and display renderings.

"Newest first" means creation time descending with ties to the higher id.
Positions come from ``rank_within`` so that neither a global listing nor a
hot owner's listing is numbered inside a single task.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.functions.text import escape_html
from worklens.functions.times import french_date, iso_text, ts_literal
from worklens.model import AS_OF, TASK_STATUSES, Snapshot
from worklens.operators.ranking import hour_tile, newest_first, number_all, rank_within, top_n_per_key
from worklens.operators.rollup import owned_by_accounts, per_owner
from worklens.operators.reports import owner_task_counts
from worklens.operators.scope import tasks_with_owner


def list_projects(db: Snapshot) -> DataFrame:
    """Admin project listing: projects with an existing owner, with the owner's name."""
    owners = db.users.select(F.col("id").alias("_uid"), F.col("name").alias("owner_name"))
    rows = db.projects.join(owners, F.col("owner_id") == F.col("_uid"), "inner").drop("_uid")
    ranked = number_all(rows, newest_first())
    return ranked.select("position", "id", "name", "description", "owner_id", "owner_name", "created_at")


def list_projects_by_owner(db: Snapshot) -> DataFrame:
    """Every account's own project listing, numbered per owner."""
    rows = owned_by_accounts(db.projects, db.users)
    ranked = rank_within(rows, ["owner_id"], newest_first(), [hour_tile("created_at")])
    return ranked.select("owner_id", "position", "id", "name", "description", "created_at")


def list_tasks(tasks: DataFrame) -> DataFrame:
    """Every task, newest first, numbered globally."""
    ranked = number_all(tasks, newest_first())
    return ranked.select("position", "id", "project_id", "title", "description", "status", "due_date", "created_at")


def project_task_lists(db: Snapshot) -> DataFrame:
    """Each existing project's tasks, numbered newest first within the project."""
    rows = tasks_with_owner(db)
    ranked = rank_within(rows, ["project_id"], newest_first(), [hour_tile("created_at")])
    return ranked.select("project_id", "owner_id", "id", "title", "status", "created_at", "position")


def user_tasks(db: Snapshot) -> DataFrame:
    """Every account's tasks with project names, numbered newest first per owner."""
    rows = owned_by_accounts(tasks_with_owner(db, ("name",)), db.users)
    ranked = rank_within(rows, ["owner_id"], newest_first(), [hour_tile("created_at")])
    return ranked.select(
        "owner_id", "position", "id", "title", "status", "created_at", F.col("project_name")
    )


def list_users(db: Snapshot, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Admin directory: accounts with project and task counts, lock flag and ISO times; no hash."""
    counts = per_owner(db.users, owner_task_counts(db), ["projects", "tasks"])
    rows = db.users.join(counts, F.col("id") == F.col("owner_id"), "left")
    ranked = number_all(rows, newest_first())
    return ranked.select(
        "position",
        "id",
        "name",
        "email",
        "role",
        F.coalesce(F.col("failed_login_attempts"), F.lit(0)).cast("int").alias("failed_login_attempts"),
        iso_text(F.col("locked_until")).alias("locked_until"),
        iso_text(F.col("created_at")).alias("created_at"),
        F.coalesce(F.col("projects"), F.lit(0)).cast("long").alias("project_count"),
        F.coalesce(F.col("tasks"), F.lit(0)).cast("long").alias("task_count"),
        F.coalesce(F.col("locked_until") > ts_literal(as_of), F.lit(False)).alias("is_locked"),
    )


def recent_tasks_per_user(db: Snapshot, n: int = 5) -> DataFrame:
    """Each account's ``n`` newest tasks with the project name."""
    rows = owned_by_accounts(tasks_with_owner(db, ("name",)), db.users)
    top = top_n_per_key(rows, ["owner_id"], newest_first(), n)
    return top.select(
        "owner_id", F.col("rank").cast("int"), "id", "title", "status", "created_at", "project_name"
    )


def project_preview_per_user(db: Snapshot, n: int = 5) -> DataFrame:
    """Each account's first ``n`` projects by id (the order they were stored in)."""
    rows = owned_by_accounts(db.projects, db.users)
    top = top_n_per_key(rows, ["owner_id"], [F.col("id").asc()], n)
    return top.select("owner_id", F.col("rank").cast("int"), "id", "name", "created_at")


def status_board(db: Snapshot, project_ids: DataFrame | None = None) -> DataFrame:
    """Per project and lane (todo, in progress, done): lane count and tasks newest first.

    An empty lane yields one row with a null task. ``project_ids`` (a one-column
    frame of ids) restricts the board to some projects.
    """
    projects = db.projects.select(F.col("id").alias("project_id"))
    if project_ids is not None:
        projects = projects.join(project_ids.toDF("project_id"), "project_id", "left_semi")
    spark = db.tasks.sparkSession
    # the three lanes: a fixed three-row table
    lanes = spark.createDataFrame([(s,) for s in TASK_STATUSES], "status string")
    grid = projects.crossJoin(F.broadcast(lanes))

    tasks = db.tasks.filter(F.col("status").isin(*TASK_STATUSES)).join(
        projects, "project_id", "left_semi"
    )
    ranked = rank_within(tasks, ["project_id", "status"], newest_first(), [hour_tile("created_at")])
    counts = tasks.groupBy("project_id", "status").agg(F.count(F.lit(1)).cast("long").alias("lane_count"))
    filled = ranked.select("project_id", "status", F.col("id").alias("task_id"), "position").join(
        counts, ["project_id", "status"], "inner"
    )
    empty = grid.join(counts, ["project_id", "status"], "left_anti").select(
        "project_id",
        "status",
        F.lit(0).cast("long").alias("lane_count"),
        F.lit(None).cast("long").alias("task_id"),
        F.lit(None).cast("long").alias("position"),
    )
    return filled.select("project_id", "status", "lane_count", "task_id", "position").unionByName(empty)


def task_dates_display(tasks: DataFrame) -> DataFrame:
    """Creation and due times as ISO text with milliseconds and as French dates."""
    return tasks.select(
        "id",
        iso_text(F.col("created_at")).alias("created_iso"),
        french_date(F.col("created_at")).alias("created_fr"),
        iso_text(F.col("due_date")).alias("due_iso"),
        F.coalesce(french_date(F.col("due_date")), F.lit("")).alias("due_fr"),
    )


def escape_task_text(tasks: DataFrame) -> DataFrame:
    """Task titles and descriptions escaped for HTML."""
    return tasks.select(
        "id",
        escape_html(F.col("title")).alias("title_html"),
        escape_html(F.col("description")).alias("description_html"),
    )


def overdue_tasks(db: Snapshot, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Unfinished tasks due before the day of ``as_of``, with their project and the account to remind.

    A missing project or owner leaves its columns null; a task due today is not overdue.
    """
    today = F.to_date(ts_literal(as_of))
    due = F.to_date("due_date")
    late = db.tasks.filter((F.col("status") != "done") & (F.col("due_date") < F.date_trunc("day", ts_literal(as_of))))
    late = late.select("id", "title", "status", due.alias("due_day"), F.date_diff(today, due).alias("days_overdue"), "project_id")
    projects = db.projects.select(F.col("id").alias("project_id"), F.col("name").alias("project_name"), "owner_id")
    owners = db.users.select(F.col("id").alias("owner_id"), F.col("name").alias("owner_name"), F.col("email").alias("owner_email"))
    rows = late.join(projects, "project_id", "left").join(owners, "owner_id", "left")
    return rows.select(
        "id", "title", "status", "due_day", "days_overdue", "project_id", "project_name", "owner_id", "owner_name", "owner_email"
    )
