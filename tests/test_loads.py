"""Typed loads: older exports, missing exports, time encodings."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from worklens.plans import jobs


def test_older_users_export_gets_login_state_defaults(spark):
    folder = tempfile.mkdtemp(prefix="worklens-old-export-")
    # made-up accounts from an export written before the login-state columns existed
    table = pa.table({
        "id": pa.array([1, 2], pa.int64()),
        "name": ["Ana", " Bo "],
        "email": ["ana@example.com", "bo@example.com"],
        "password_hash": ["h1", "h2"],
        "role": ["admin", "user"],
        "created_at": ["2024-02-29 23:59:59", "2024-13-01 00:00:00"],
    })
    pq.write_table(table, os.path.join(folder, "users.parquet"))
    rows = {r.id: r for r in jobs.load_users(spark, folder, out_dir=tempfile.mkdtemp(prefix="worklens-out-")).collect()}
    assert rows[1].failed_login_attempts == 0 and rows[1].locked_until is None
    assert rows[1].created_at == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert rows[2].created_at is None and rows[2].name == " Bo "


def test_missing_export_is_an_empty_typed_table(spark):
    folder = tempfile.mkdtemp(prefix="worklens-empty-export-")
    out = jobs.load_projects(spark, folder, out_dir=tempfile.mkdtemp(prefix="worklens-out-"))
    assert out.count() == 0
    assert out.columns == ["id", "name", "description", "owner_id", "created_at"]
    assert jobs.project_summary(spark, folder).first().asDict() == {"total": 0, "completed": 0, "in_progress": 0, "no_tasks": 0}


def test_typed_tasks_prune_by_month(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = tempfile.mkdtemp(prefix="worklens-tasks-")
    loaded = jobs.load_tasks(spark, folder, out_dir=out)
    assert loaded.count() == 15000 and "created_month" not in loaded.columns
    from worklens.sources.snapshot import read_tasks, read_tasks_by_month

    since = dt.datetime(2024, 12, 2)
    recent = read_tasks_by_month(spark, f"{out}/tasks", created_since=since)
    want = read_tasks(spark, folder).filter(f"created_at >= TIMESTAMP '2024-12-02 00:00:00'")
    assert recent.exceptAll(want).count() == 0 and want.exceptAll(recent).count() == 0
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(created_month" in plan
