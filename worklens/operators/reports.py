"""Counts, distributions and activity series behind the dashboard and charts.

Each report exists in two forms. The single-viewer form takes a snapshot
already scoped to one viewer (``worklens.operators.scope.scoped``); the
``*_by_owner`` form computes every account's own report in one job by adding
``owner_id`` to the grouping, with accounts that own nothing zero-filled
where the report promises a row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.functions.times import day_text, month_text, thirty_day_cutoff, ts_literal, twelve_month_cutoff
from worklens.model import AS_OF, Snapshot
from worklens.operators.ranking import rank_within, top_n_per_key
from worklens.operators.rollup import (
    label_project_status,
    owned_by_accounts,
    per_owner,
    project_rollup,
    project_status,
    status_counts,
    status_of,
)


def _count_if(cond: Column, name: str) -> Column:
    return F.count_if(cond).cast("long").alias(name)


# ---------------------------------------------------------------- accounts


def user_summary(users: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """``total, admins, locked, regular`` in one row; locked accounts also count as admin or regular."""
    agg = users.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        _count_if(F.col("role") == "admin", "admins"),
        _count_if(F.col("locked_until") > ts_literal(as_of), "locked"),
    )
    return agg.select("total", "admins", "locked", (F.col("total") - F.col("admins")).alias("regular"))


def account_status(users: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Per account: locked at ``as_of``? minutes until unlock (rounded up), display state."""
    now = ts_literal(as_of)
    locked = F.coalesce(F.col("locked_until") > now, F.lit(False))
    failures = F.coalesce(F.col("failed_login_attempts"), F.lit(0))
    millis_left = F.unix_millis(F.col("locked_until")) - F.unix_millis(now)
    return users.select(
        "id",
        locked.alias("is_locked"),
        F.when(locked, F.ceil(millis_left / F.lit(60000.0)).cast("int")).alias("minutes_left"),
        F.when(locked, "locked").when(failures > 0, "warning").otherwise("active").alias("state"),
        failures.cast("int").alias("failed_login_attempts"),
    )


# ---------------------------------------------------------------- projects and tasks


def project_summary(db: Snapshot) -> DataFrame:
    """``total, completed, in_progress, no_tasks``: always one zero-filled row."""
    return project_status(db).agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        _count_if(F.col("status") == "completed", "completed"),
        _count_if(F.col("status") == "in_progress", "in_progress"),
        _count_if(F.col("status") == "no_tasks", "no_tasks"),
    )


def project_summary_by_owner(db: Snapshot) -> DataFrame:
    counts = (
        project_status(db)
        .groupBy("owner_id")
        .agg(
            F.count(F.lit(1)).alias("total"),
            F.count_if(F.col("status") == "completed").alias("completed"),
            F.count_if(F.col("status") == "in_progress").alias("in_progress"),
            F.count_if(F.col("status") == "no_tasks").alias("no_tasks"),
        )
    )
    return per_owner(db.users, counts, ["total", "completed", "in_progress", "no_tasks"])


def task_summary(tasks: DataFrame) -> DataFrame:
    """``total, todo, in_progress, done``: always one zero-filled row."""
    return tasks.agg(
        F.count(F.lit(1)).cast("long").alias("total"),
        _count_if(F.col("status") == "todo", "todo"),
        _count_if(F.col("status") == "in_progress", "in_progress"),
        _count_if(F.col("status") == "done", "done"),
    )


def overview_counts(db: Snapshot) -> DataFrame:
    """``project_summary`` and ``task_summary`` in one zero-filled row, tasks read once.

    Projects and tasks meet in one aggregate by project, where tasks without a
    project, or of a missing one, count for the tasks alone.
    """
    projects = db.projects.select(F.col("id").alias("project_id"), F.lit(1).alias("projects"), F.lit(None).cast("string").alias("status"))
    both = projects.unionAll(db.tasks.select("project_id", F.lit(0), "status"))
    task = F.col("projects") == 0
    per_project = both.groupBy("project_id").agg(
        F.sum("projects").alias("projects"),
        F.count_if(task).alias("total"),
        F.count_if(task & (F.col("status") != "done")).alias("not_done"),
        *[F.count_if(task & (F.col("status") == s)).alias(f"tasks_{s}") for s in ("todo", "in_progress", "done")],
    )
    state = status_of(F.col("total"), F.col("not_done"))
    sums = {
        "projects_total": F.sum("projects"),
        **{f"projects_{s}": F.sum(F.when(state == s, F.col("projects"))) for s in ("completed", "in_progress", "no_tasks")},
        "tasks_total": F.sum("total"),
        **{f"tasks_{s}": F.sum(f"tasks_{s}") for s in ("todo", "in_progress", "done")},
    }
    return per_project.agg(*[F.coalesce(c, F.lit(0)).cast("long").alias(name) for name, c in sums.items()])


def overview_counts_by_owner(db: Snapshot) -> DataFrame:
    """``project_summary_by_owner`` and ``task_summary_by_owner`` in one row per account, tasks read once."""
    names = ("todo", "in_progress", "done")
    joined = db.projects.select("id", "owner_id").join(project_rollup(db.tasks), F.col("id") == F.col("project_id"), "left")
    state = status_of(F.col("total"), F.col("not_done"))
    counts = joined.groupBy("owner_id").agg(
        F.count(F.lit(1)).alias("projects_total"),
        *[F.count_if(state == s).alias(f"projects_{s}") for s in ("completed", "in_progress", "no_tasks")],
        F.sum("total").alias("tasks_total"),
        *[F.sum(s).alias(f"tasks_{s}") for s in names],
    )
    return per_owner(db.users, counts, counts.columns[1:])


def owner_task_counts(db: Snapshot) -> DataFrame:
    """``owner_id, projects, tasks, todo, in_progress, done`` per owner that has projects.

    Tasks are first reduced to one row per project, so the join to projects
    is project-sized, and a hot owner is summed by partial aggregation.
    """
    rollup = project_rollup(db.tasks)
    return (
        db.projects.select("id", "owner_id")
        .join(rollup, F.col("id") == F.col("project_id"), "left")
        .groupBy("owner_id")
        .agg(
            F.count(F.lit(1)).alias("projects"),
            F.sum(F.coalesce("total", F.lit(0))).alias("tasks"),
            F.sum(F.coalesce("todo", F.lit(0))).alias("todo"),
            F.sum(F.coalesce("in_progress", F.lit(0))).alias("in_progress"),
            F.sum(F.coalesce("done", F.lit(0))).alias("done"),
        )
    )


def task_summary_by_owner(db: Snapshot) -> DataFrame:
    counts = owner_task_counts(db).withColumnRenamed("tasks", "total")
    return per_owner(db.users, counts, ["total", "todo", "in_progress", "done"])


def dashboard_counters(db: Snapshot) -> DataFrame:
    """Listed projects (owner exists), all tasks and tasks to do, in one row."""
    projects = owned_by_accounts(db.projects, db.users).agg(F.count(F.lit(1)).cast("long").alias("projects"))
    tasks = db.tasks.agg(
        F.count(F.lit(1)).cast("long").alias("tasks"),
        _count_if(F.col("status") == "todo", "todo"),
    )
    # both sides are single-row aggregates
    return projects.crossJoin(tasks)


def dashboard_counters_by_owner(db: Snapshot) -> DataFrame:
    return per_owner(db.users, owner_task_counts(db), ["projects", "tasks", "todo"])


def user_task_stats(db: Snapshot) -> DataFrame:
    """Workload per account: projects, tasks, done, to do ('pending') and in progress."""
    counts = owner_task_counts(db)
    out = per_owner(db.users, counts, ["projects", "tasks", "done", "todo", "in_progress"])
    return out.select(
        F.col("owner_id").alias("user_id"),
        F.col("projects").alias("project_count"),
        F.col("tasks").alias("task_count"),
        F.col("done").alias("completed_tasks"),
        F.col("todo").alias("pending_tasks"),
        F.col("in_progress").alias("in_progress_tasks"),
    )


# ---------------------------------------------------------------- distributions


def project_status_distribution(db: Snapshot) -> DataFrame:
    """``label, value`` per project status present, French labels."""
    return (
        project_status(db)
        .groupBy("status")
        .agg(F.count(F.lit(1)).cast("long").alias("value"))
        .select(label_project_status(F.col("status")).alias("label"), "value")
    )


def project_status_distribution_by_owner(db: Snapshot) -> DataFrame:
    return (
        owned_by_accounts(project_status(db), db.users)
        .groupBy("owner_id", "status")
        .agg(F.count(F.lit(1)).cast("long").alias("value"))
        .select("owner_id", label_project_status(F.col("status")).alias("label"), "value")
    )


def task_status_distribution(tasks: DataFrame) -> DataFrame:
    """``label, value`` per raw status value present."""
    return tasks.groupBy(F.col("status").alias("label")).agg(F.count(F.lit(1)).cast("long").alias("value"))


def task_status_distribution_by_owner(db: Snapshot) -> DataFrame:
    per_project = status_counts(db.tasks)
    owners = owned_by_accounts(db.projects.select("id", "owner_id"), db.users)
    return (
        per_project.join(owners, F.col("project_id") == F.col("id"), "inner")
        .groupBy("owner_id", F.col("status").alias("label"))
        .agg(F.sum("n").cast("long").alias("value"))
    )


# ---------------------------------------------------------------- activity over time


def recent_tasks(tasks: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Tasks created at or after ``as_of`` minus 30 days (no upper bound)."""
    return tasks.filter(F.col("created_at") >= ts_literal(thirty_day_cutoff(as_of)))


def year_tasks(tasks: DataFrame, as_of: _dt.datetime) -> DataFrame:
    """Tasks created at or after the 12-month cutoff (no upper bound)."""
    return tasks.filter(F.col("created_at") >= ts_literal(twelve_month_cutoff(as_of)))


def daily_activity(tasks: DataFrame, as_of: _dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """``date, count``: tasks per UTC day of the trailing window, the 30 newest days."""
    return (
        recent_tasks(tasks, as_of)
        .groupBy(day_text(F.col("created_at")).alias("date"))
        .agg(F.count(F.lit(1)).cast("long").alias("count"))
        .orderBy(F.col("date").desc())
        .limit(days)
    )


def daily_activity_by_owner(db: Snapshot, as_of: _dt.datetime = AS_OF, days: int = 30) -> DataFrame:
    """``owner_id, date, count``: each account's 30 newest active days in the window."""
    per_project_day = (
        recent_tasks(db.tasks, as_of)
        .groupBy("project_id", day_text(F.col("created_at")).alias("date"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    owners = owned_by_accounts(db.projects.select("id", "owner_id"), db.users)
    per_owner_day = (
        per_project_day.join(owners, F.col("project_id") == F.col("id"), "inner")
        .groupBy("owner_id", "date")
        .agg(F.sum("n").cast("long").alias("count"))
    )
    return top_n_per_key(per_owner_day, ["owner_id"], [F.col("date").desc()], days, "_r").drop("_r")


def monthly_progress(tasks: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """``month, tasks_created, tasks_completed`` over the trailing 12 months; done means done now."""
    return (
        year_tasks(tasks, as_of)
        .groupBy(month_text(F.col("created_at")).alias("month"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("tasks_created"),
            _count_if(F.col("status") == "done", "tasks_completed"),
        )
    )


def monthly_progress_by_owner(db: Snapshot, as_of: _dt.datetime = AS_OF) -> DataFrame:
    per_project_month = (
        year_tasks(db.tasks, as_of)
        .groupBy("project_id", month_text(F.col("created_at")).alias("month"))
        .agg(F.count(F.lit(1)).alias("c"), F.count_if(F.col("status") == "done").alias("d"))
    )
    owners = owned_by_accounts(db.projects.select("id", "owner_id"), db.users)
    return (
        per_project_month.join(owners, F.col("project_id") == F.col("id"), "inner")
        .groupBy("owner_id", "month")
        .agg(F.sum("c").cast("long").alias("tasks_created"), F.sum("d").cast("long").alias("tasks_completed"))
    )


def time_buckets(tasks: DataFrame, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Per task: creation day and month, and membership of the 30-day and 12-month windows."""
    created = F.col("created_at")
    return tasks.select(
        "id",
        day_text(created).alias("date"),
        month_text(created).alias("month"),
        (created >= ts_literal(thirty_day_cutoff(as_of))).alias("in_30_days"),
        (created >= ts_literal(twelve_month_cutoff(as_of))).alias("in_12_months"),
    )


def ratio_to_peak(monthly: DataFrame, floor: int = 10) -> DataFrame:
    """Scale created and completed counts by their shared peak (at least ``floor``).

    ``monthly`` has one row per month, so the peak is a one-row aggregate
    over a table bounded by the time span; it is joined back as one row.
    """
    peak = monthly.agg(
        F.greatest(F.max("tasks_created"), F.max("tasks_completed"), F.lit(floor)).cast("long").alias("peak")
    )
    return monthly.crossJoin(peak).select(
        "month",
        "tasks_created",
        "tasks_completed",
        "peak",
        F.try_divide(F.col("tasks_created"), F.col("peak")).cast("double").alias("created_ratio"),
        F.try_divide(F.col("tasks_completed"), F.col("peak")).cast("double").alias("completed_ratio"),
    )


# ---------------------------------------------------------------- rankings


def owner_task_totals(db: Snapshot) -> DataFrame:
    """``owner_id, value``: tasks in the projects of each owner (owners with projects)."""
    rollup = project_rollup(db.tasks).select("project_id", "total")
    return (
        db.projects.select("id", "owner_id")
        .join(rollup, F.col("id") == F.col("project_id"), "inner")
        .groupBy("owner_id")
        .agg(F.sum("total").cast("long").alias("value"))
    )


def top_users(db: Snapshot, k: int = 10) -> DataFrame:
    """The ``k`` accounts owning the most tasks, zeros excluded, ties to the lower id."""
    ranked = (
        owner_task_totals(db)
        .filter(F.col("value") > 0)
        .join(db.users.select(F.col("id").alias("user_id"), F.col("name").alias("label")),
              F.col("owner_id") == F.col("user_id"), "inner")
        .select("user_id", "label", "value")
        .orderBy(F.col("value").desc(), F.col("user_id").asc())
        .limit(k)
    )
    # at most k rows remain, so one window over them is cheap
    w = Window.orderBy(F.col("value").desc(), F.col("user_id").asc())
    return ranked.select(F.row_number().over(w).cast("int").alias("position"), "user_id", "label", "value")


def project_activity(db: Snapshot) -> DataFrame:
    """Per owner: each project with its task count (zeros kept), largest first, ties to the lower id."""
    rollup = project_rollup(db.tasks).select("project_id", "total")
    projects = owned_by_accounts(db.projects.select("id", "name", "owner_id"), db.users)
    rows = projects.join(rollup, F.col("id") == F.col("project_id"), "left").select(
        "owner_id",
        F.col("id").alias("project_id"),
        F.col("name").alias("label"),
        F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("value"),
    )
    ranked = rank_within(
        rows,
        ["owner_id"],
        [F.col("value").desc(), F.col("project_id").asc()],
        tiles=[(F.col("value"), False), (F.floor(F.col("project_id") / F.lit(1 << 20)), True)],
    )
    return ranked.select("owner_id", "project_id", "label", "value", F.col("position").cast("int"))


# ---------------------------------------------------------------- pie shares

PROJECT_PIE = [("completed", "Terminés"), ("in_progress", "En cours"), ("no_tasks", "Pas de tâches")]
TASK_PIE = [("done", "Terminées"), ("in_progress", "En cours"), ("todo", "À faire")]


def share_of_total_by_owner(db: Snapshot) -> DataFrame:
    """Each account's two pies: share and running share per status, in display order."""
    status = project_status(db)
    proj = status.groupBy("owner_id").agg(
        *[F.count_if(F.col("status") == s).alias(f"p_{s}") for s, _ in PROJECT_PIE]
    )
    tasks = owner_task_counts(db).select("owner_id", *[F.col(s).alias(f"t_{s}") for s, _ in TASK_PIE])
    owners = db.users.select(F.col("id").alias("owner_id"))
    wide = owners.join(proj, "owner_id", "left").join(tasks, "owner_id", "left")
    entries = [
        F.struct(F.lit("projects").alias("series"), F.lit(i).alias("ord"), F.lit(label).alias("label"),
                 F.col(f"p_{s}").cast("long").alias("value"))
        for i, (s, label) in enumerate(PROJECT_PIE)
    ] + [
        F.struct(F.lit("tasks").alias("series"), F.lit(i).alias("ord"), F.lit(label).alias("label"),
                 F.col(f"t_{s}").cast("long").alias("value"))
        for i, (s, label) in enumerate(TASK_PIE)
    ]
    long = wide.select("owner_id", F.explode(F.array(*entries)).alias("e")).select("owner_id", "e.*")
    long = long.filter(F.col("value") > 0)
    # at most three rows per (owner, series)
    w_all = Window.partitionBy("owner_id", "series")
    w_run = w_all.orderBy("ord").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("value").over(w_all)
    return long.select(
        "owner_id",
        "series",
        "label",
        "value",
        F.try_divide(F.col("value"), total).cast("double").alias("share"),
        F.try_divide(F.sum("value").over(w_run), total).cast("double").alias("cumulative_share"),
    )
