"""Nested reports: dashboard overview, chart series, user profiles, JSON documents.

Each document is assembled from the flat reports in
``worklens.operators.reports``: one-row aggregates are joined as one row;
per-owner lists are built with ``collect_list`` over rows that are already
aggregated (at most 30 days, 13 months or 3 statuses per owner), except
where a document promises every project or task of an account.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.times import ts_literal
from worklens.model import AS_OF, Snapshot
from worklens.operators import reports
from worklens.operators.rollup import per_owner
from worklens.operators.scope import tasks_with_owner

ACTIVITY = "array<struct<date:string,count:bigint>>"

# Chart colours, assigned by position within a series: status series cycle
# green, orange, red; activity series cycle blue, violet, cyan, lime, orange.
STATUS_COLOURS = ["#10b981", "#f59e0b", "#ef4444"]
ACTIVITY_COLOURS = ["#3b82f6", "#8b5cf6", "#06b6d4", "#84cc16", "#f97316"]


def _activity_list(daily: DataFrame, keys: list[str]) -> DataFrame:
    """(date, count) rows to one newest-first list per key."""
    items = F.sort_array(F.collect_list(F.struct("date", "count")), asc=False)
    if keys:
        return daily.groupBy(*keys).agg(items.alias("recent_activity"))
    return daily.agg(items.alias("recent_activity"))


def _empty_if_null(c: str, type_: str) -> Column:
    return F.coalesce(F.col(c), F.array().cast(type_)).alias(c)


# ---------------------------------------------------------------- overview


def overview_report(db: Snapshot, as_of: _dt.datetime = AS_OF, recent: DataFrame | None = None) -> DataFrame:
    """The administrator's overview in one row.

    ``recent`` may hold just the tasks of the trailing 30 days (read with the cut
    pushed to the scan); by default they are filtered from ``db.tasks``.
    """
    users = reports.user_summary(db.users, as_of).select(
        *[F.col(c).alias(f"users_{c}") for c in ("total", "admins", "locked", "regular")]
    )
    activity = _activity_list(reports.daily_activity(db.tasks if recent is None else recent, as_of), [])
    # three single-row frames
    return users.crossJoin(reports.overview_counts(db)).crossJoin(activity)


def overview_report_by_owner(db: Snapshot, as_of: _dt.datetime = AS_OF, recent: DataFrame | None = None) -> DataFrame:
    """Every account's own overview (projects, tasks, recent activity), one row each."""
    counts = reports.overview_counts_by_owner(db)
    recent_db = db if recent is None else db.replace(tasks=recent)
    activity = _activity_list(reports.daily_activity_by_owner(recent_db, as_of), ["owner_id"])
    return counts.join(activity, "owner_id", "left").select(*counts.columns, _empty_if_null("recent_activity", ACTIVITY))


def _overview_json(row_cols: dict[str, Column], with_users: Column | None) -> Column:
    users = (
        F.struct(
            row_cols["users_total"].alias("total"),
            row_cols["users_admins"].alias("admins"),
            row_cols["users_locked"].alias("locked"),
            row_cols["users_regular"].alias("regular"),
        )
        if with_users is not None
        else None
    )
    projects = F.struct(
        row_cols["projects_total"].alias("total"),
        F.struct(
            row_cols["projects_completed"].alias("completed"),
            row_cols["projects_in_progress"].alias("in_progress"),
            row_cols["projects_no_tasks"].alias("no_tasks"),
        ).alias("byStatus"),
    )
    tasks = F.struct(
        row_cols["tasks_total"].alias("total"),
        F.struct(
            row_cols["tasks_todo"].alias("todo"),
            row_cols["tasks_in_progress"].alias("in_progress"),
            row_cols["tasks_done"].alias("done"),
        ).alias("byStatus"),
        row_cols["recent_activity"].alias("recentActivity"),
    )
    fields = ([F.when(with_users, users).alias("users")] if users is not None else []) + [
        projects.alias("projects"),
        tasks.alias("tasks"),
    ]
    # null sections (no "users" for non-administrators) are left out
    return F.to_json(F.struct(*fields))


def overview_documents(db: Snapshot, as_of: _dt.datetime = AS_OF, recent: DataFrame | None = None) -> DataFrame:
    """``viewer_id, report``: each account's dashboard JSON, global for administrators.

    ``recent`` is as for ``overview_report``.
    """
    admin_report = overview_report(db, as_of, recent)
    admins = db.users.filter(F.col("role") == "admin").select(F.col("id").alias("viewer_id"))
    admin_docs = admins.crossJoin(admin_report).select(
        "viewer_id", _overview_json({c: F.col(c) for c in admin_report.columns}, F.lit(True)).alias("report")
    )
    own = overview_report_by_owner(db, as_of, recent)
    non_admins = db.users.filter(~F.coalesce(F.col("role") == "admin", F.lit(False))).select(
        F.col("id").alias("owner_id")
    )
    own_docs = own.join(non_admins, "owner_id", "left_semi").select(
        F.col("owner_id").alias("viewer_id"), _overview_json({c: F.col(c) for c in own.columns}, None).alias("report")
    )
    return admin_docs.unionByName(own_docs)


# ---------------------------------------------------------------- chart series


def _series_rows(series: str, df: DataFrame, label: str, value: str, extra: dict[str, Column]) -> DataFrame:
    return df.select(F.lit(series).alias("series"), F.col(label).alias("label"), F.col(value).alias("value"),
                     *[c.alias(n) for n, c in extra.items()])


def series_report(db: Snapshot, as_of: _dt.datetime = AS_OF, k: int = 10, year: DataFrame | None = None) -> DataFrame:
    """The administrator's chart data as labelled rows of four series.

    ``year`` may hold just the tasks of the trailing 12 months (read with the cut
    pushed to the scan); by default they are filtered from ``db.tasks``.
    """
    none = F.lit(None).cast("long")
    parts = [
        _series_rows("projectsStatus", reports.project_status_distribution(db), "label", "value",
                     {"user_id": none, "completed": none}),
        _series_rows("tasksStatus", reports.task_status_distribution(db.tasks), "label", "value",
                     {"user_id": none, "completed": none}),
        _series_rows("userActivity", reports.top_users(db, k), "label", "value",
                     {"user_id": F.col("user_id"), "completed": none}),
        _series_rows("monthlyProgress", reports.monthly_progress(db.tasks if year is None else year, as_of),
                     "month", "tasks_created",
                     {"user_id": none, "completed": F.col("tasks_completed")}),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("series", "label", "user_id", "value", "completed")


def series_report_by_owner(db: Snapshot, as_of: _dt.datetime = AS_OF, year: DataFrame | None = None) -> DataFrame:
    """Every account's own chart data as labelled rows."""
    none = F.lit(None).cast("long")
    activity = reports.project_activity(db)
    parts = [
        reports.project_status_distribution_by_owner(db).select(
            "owner_id", F.lit("projectsStatus").alias("series"), "label", none.alias("project_id"), "value",
            none.alias("completed")),
        reports.task_status_distribution_by_owner(db).select(
            "owner_id", F.lit("tasksStatus").alias("series"), "label", none.alias("project_id"), "value",
            none.alias("completed")),
        activity.select(
            "owner_id", F.lit("projectActivity").alias("series"), "label", "project_id", "value",
            none.alias("completed")),
        reports.monthly_progress_by_owner(db if year is None else db.replace(tasks=year), as_of).select(
            "owner_id", F.lit("monthlyProgress").alias("series"), F.col("month").alias("label"),
            none.alias("project_id"), F.col("tasks_created").alias("value"), F.col("tasks_completed").alias("completed")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _coloured(items: Column, colours: list[str]) -> Column:
    """Adds ``color`` to each (label, value) item by its position in the list."""
    palette = F.array(*[F.lit(c) for c in colours])
    return F.transform(
        items,
        lambda x, i: F.struct(
            x["label"].alias("label"), x["value"].alias("value"),
            F.element_at(palette, (i % len(colours)) + 1).alias("color"),
        ),
    )


def series_documents(db: Snapshot, as_of: _dt.datetime = AS_OF, k: int = 10) -> DataFrame:
    """``viewer_id, report``: each account's chart JSON; administrators get the global series.

    Status series are ordered by label, activity series by value (largest
    first, ties to the lower id), months ascending; colours follow the
    position in each series.
    """
    rows = series_report(db, as_of, k)
    by_label = lambda s: F.sort_array(F.collect_list(F.when(F.col("series") == s, F.struct("label", "value"))))
    activity = F.transform(
        F.sort_array(F.collect_list(F.when(F.col("series") == "userActivity",
                                           F.struct((-F.col("value")).alias("k1"), F.col("user_id").alias("k2"),
                                                    "label", "value")))),
        lambda x: F.struct(x["label"].alias("label"), x["value"].alias("value")),
    )
    months = F.sort_array(F.collect_list(F.when(F.col("series") == "monthlyProgress", F.struct(
        F.col("label").alias("month"), F.col("value").alias("tasks_created"), F.col("completed").alias("tasks_completed")))))
    admin_doc = rows.agg(
        F.to_json(F.struct(
            _coloured(by_label("projectsStatus"), STATUS_COLOURS).alias("projectsStatus"),
            _coloured(by_label("tasksStatus"), STATUS_COLOURS).alias("tasksStatus"),
            _coloured(activity, ACTIVITY_COLOURS).alias("userActivity"),
            months.alias("monthlyProgress"),
        )).alias("report")
    )
    admins = db.users.filter(F.col("role") == "admin").select(F.col("id").alias("viewer_id"))
    admin_docs = admins.crossJoin(admin_doc)

    own = series_report_by_owner(db, as_of)
    own_activity = F.transform(
        F.sort_array(F.collect_list(F.when(F.col("series") == "projectActivity",
                                           F.struct((-F.col("value")).alias("k1"), F.col("project_id").alias("k2"),
                                                    "label", "value")))),
        lambda x: F.struct(x["label"].alias("label"), x["value"].alias("value")),
    )
    own_docs = (
        own.groupBy("owner_id")
        .agg(
            F.to_json(F.struct(
                _coloured(by_label("projectsStatus"), STATUS_COLOURS).alias("projectsStatus"),
                _coloured(by_label("tasksStatus"), STATUS_COLOURS).alias("tasksStatus"),
                _coloured(own_activity, ACTIVITY_COLOURS).alias("projectActivity"),
                months.alias("monthlyProgress"),
            )).alias("report")
        )
    )
    non_admins = db.users.filter(~F.coalesce(F.col("role") == "admin", F.lit(False))).select(
        F.col("id").alias("viewer_id")
    )
    empty = '{"projectsStatus":[],"tasksStatus":[],"projectActivity":[],"monthlyProgress":[]}'
    own_docs = non_admins.join(own_docs, F.col("viewer_id") == F.col("owner_id"), "left").select(
        "viewer_id", F.coalesce(F.col("report"), F.lit(empty)).alias("report")
    )
    return admin_docs.unionByName(own_docs)


# ---------------------------------------------------------------- profiles

PROJECT_ITEMS = "array<struct<id:bigint,name:string,description:string,created_at:timestamp>>"
TASK_ITEMS = "array<struct<id:bigint,title:string,status:string,created_at:timestamp,project_name:string>>"


def user_profiles(db: Snapshot, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Every account with its public fields, lock flag, owned projects, their tasks and workload.

    The lists hold every project and task of the account, as the profile
    promises; they are built by partial ``collect_list`` aggregation per owner.
    """
    projects = db.projects.groupBy("owner_id").agg(
        F.sort_array(F.collect_list(F.struct("id", "name", "description", "created_at"))).alias("projects")
    )
    tasks = (
        tasks_with_owner(db, ("name",))
        .groupBy("owner_id")
        .agg(F.sort_array(F.collect_list(F.struct("created_at", "id", "title", "status", "project_name")), asc=False)
             .alias("_tasks"))
        .select(
            "owner_id",
            F.transform(
                "_tasks",
                lambda x: F.struct(x["id"].alias("id"), x["title"].alias("title"), x["status"].alias("status"),
                                   x["created_at"].alias("created_at"), x["project_name"].alias("project_name")),
            ).alias("tasks"),
        )
    )
    counts = per_owner(db.users, reports.owner_task_counts(db), ["done", "todo", "in_progress"])
    out = (
        db.users.join(projects, F.col("id") == F.col("owner_id"), "left").drop("owner_id")
        .join(tasks, F.col("id") == F.col("owner_id"), "left").drop("owner_id")
    )
    return out.select(
        "id",
        "name",
        "email",
        "role",
        F.coalesce(F.col("failed_login_attempts"), F.lit(0)).cast("int").alias("failed_login_attempts"),
        "locked_until",
        "created_at",
        F.coalesce(F.col("locked_until") > ts_literal(as_of), F.lit(False)).alias("is_locked"),
        _empty_if_null("projects", PROJECT_ITEMS),
        _empty_if_null("tasks", TASK_ITEMS),
    ).select(
        "*",
        F.size("projects").cast("long").alias("project_count"),
        F.size("tasks").cast("long").alias("task_count"),
    ).join(
        counts.select(
            F.col("owner_id").alias("_oid"),
            F.col("done").alias("completed_tasks"),
            F.col("todo").alias("pending_tasks"),
            F.col("in_progress").alias("in_progress_tasks"),
        ),
        F.col("id") == F.col("_oid"),
        "left",
    ).drop("_oid")
