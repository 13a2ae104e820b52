"""Viewer scope, look-ups and one project's task list."""

import os

from pyspark.sql import functions as F

from tests.conftest import data_root
from worklens.model import Viewer
from worklens.operators import reports
from worklens.operators.scope import lookup_rows, project_tasks, public_users, scoped
from worklens.sources.snapshot import read_snapshot


def test_owner_reports_sum_to_the_admin_report(spark):
    db = read_snapshot(spark, os.path.join(data_root(), "sf0.01"))
    by_owner = reports.task_summary_by_owner(db).agg(*[F.sum(c).alias(c) for c in ("total", "todo", "in_progress", "done")])
    owned = db.tasks.join(
        db.projects.join(db.users.select(F.col("id").alias("uid")), F.col("owner_id") == F.col("uid"), "left_semi")
        .select(F.col("id").alias("pid")),
        F.col("project_id") == F.col("pid"),
        "left_semi",
    )
    assert by_owner.first().asDict() == reports.task_summary(owned).first().asDict()


def test_single_viewer_equals_by_owner_row(spark):
    db = read_snapshot(spark, os.path.join(data_root(), "sf0.01"))
    owner = db.projects.groupBy("owner_id").count().orderBy(F.desc("count")).first()["owner_id"]
    single = reports.project_summary(scoped(db, Viewer(owner))).first().asDict()
    row = reports.project_summary_by_owner(db).filter(F.col("owner_id") == owner).drop("owner_id").first().asDict()
    assert single == row


def test_no_report_exposes_the_password_hash(spark):
    db = read_snapshot(spark, os.path.join(data_root(), "sf0.001"))
    assert "password_hash" not in public_users(db.users).columns


def test_lookup_and_project_tasks(spark):
    db = read_snapshot(spark, os.path.join(data_root(), "sf0.01"))
    first = db.projects.orderBy("id").first()
    keys = spark.createDataFrame([(first["id"],), (-1,)], "k long")
    found = {r["_key"]: r["found"] for r in lookup_rows(db.projects, keys, "id").collect()}
    assert found == {first["id"]: True, -1: False}
    rows = project_tasks(db, Viewer(first["owner_id"]), keys).collect()
    assert {r["reason"] for r in rows if r["project_id"] == -1} == {"forbidden"}
    mine = [r for r in rows if r["project_id"] == first["id"]]
    assert all(r["reason"] is None for r in mine)
    assert len(mine) == max(1, db.tasks.filter(F.col("project_id") == first["id"]).count())
    stranger = project_tasks(db, Viewer(-5), keys).filter(F.col("project_id") == first["id"]).collect()
    assert [r["reason"] for r in stranger] == ["forbidden"]


def test_no_report_or_listing_has_a_password_column(spark):
    from worklens.plans import jobs

    folder = os.path.join(data_root(), "sf0.001")
    lazy = [
        "overview_report", "overview_report_by_owner", "user_summary", "account_status", "project_summary_by_owner",
        "task_summary_by_owner", "top_users", "series_report", "series_report_by_owner", "list_projects",
        "list_projects_by_owner", "list_tasks", "project_task_lists", "user_tasks", "list_users",
        "recent_tasks_per_user", "project_preview_per_user", "status_board", "user_profiles", "user_task_stats",
        "share_of_total_by_owner", "dashboard_counters_by_owner", "project_activity", "normalize_emails",
        "duplicate_accounts", "lookup_login_accounts", "password_policy_audit", "validate_user_changes",
        "account_lockouts", "constraint_violations",
    ]
    for name in lazy:
        columns = getattr(jobs, name)(spark, folder).schema.simpleString()
        assert "password" not in columns.replace("password_policy", ""), name
