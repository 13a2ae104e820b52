"""Streams equal their batch jobs for any split into micro-batches and across a restart."""

import os
import shutil
import tempfile
import time

import pyarrow.parquet as pq
import pytest

from tests.conftest import data_root
from worklens.plans import jobs
from worklens.sources import schemas
from worklens.sources.snapshot import read_snapshot
from worklens.streaming import jobs as streams
from worklens.streaming import status_moves


def _split_by_arrival(table: str, parts: int, source: str = "sf0.01") -> list[str]:
    """Files holding the table's rows in arrival (seq) order, ``parts`` slices."""
    folder = tempfile.mkdtemp(prefix=f"worklens-{table}-")
    data = pq.read_table(os.path.join(data_root(), source, f"{table}.parquet"))
    data = data.take(data.column("seq").to_numpy().argsort(kind="stable"))
    size = -(-data.num_rows // parts)
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(data.slice(i * size, size), path)
        files.append(path)
    return files


def _deliver(files, source, start):
    """Copy files into the source folder; the file source takes them in modification-time order."""
    now = time.time() - 1000
    for i, f in enumerate(files, start):
        dest = shutil.copy(f, source)
        os.utime(dest, (now + i, now + i))


def _run_in_two_goes(spark, job, table, first, parts=5, folder="sf0.01"):
    files = _split_by_arrival(table, parts, folder)
    source = tempfile.mkdtemp(prefix="worklens-source-")
    run = tempfile.mkdtemp(prefix="worklens-run-")
    _deliver(files[:first], source, 0)
    job(spark, os.path.join(data_root(), folder), source=source, run_dir=run, max_files=1).count()
    _deliver(files[first:], source, first)
    return job(spark, os.path.join(data_root(), folder), source=source, run_dir=run, max_files=1)


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "stream, batch, table",
    [
        (streams.account_lockouts_stream, jobs.account_lockouts, "login_attempts"),
        (streams.login_rate_limits_stream, jobs.login_rate_limits, "login_attempts"),
        (streams.request_rate_limits_stream, jobs.request_rate_limits, "requests"),
    ],
)
def test_stream_equals_batch_across_restart(spark, stream, batch, table, folder):
    got = _run_in_two_goes(spark, stream, table, first=2, folder=folder)
    _same(got, batch(spark, os.path.join(data_root(), folder)))


def _write_tables(spark, folder, **tables):
    """Made-up rows, each table a folder of several files."""
    for name, rows in tables.items():
        schema = schemas.RAW[name]
        whole = [tuple(row.get(f.name) for f in schema) for row in rows]
        spark.createDataFrame(whole, schema).repartition(2).write.parquet(f"{folder}/{name}.parquet")


LOGINS = [{"seq": k, "ts_ms": k * 1000, "ip": "10.0.0.1", "kind": "login", "email": "a@example.com", "password_ok": False} for k in range(1, 8)]


def test_lockout_stream_reads_a_table_of_several_files(spark, tmp_path):
    user = {"id": 1, "name": "A", "email": "a@example.com", "role": "user", "created_at": "2024-01-01 00:00:00"}
    _write_tables(spark, tmp_path, login_attempts=LOGINS, users=[user])
    found = streams.account_lockouts_stream(spark, str(tmp_path)).orderBy("seq").collect()
    assert [r["outcome"] for r in found] == ["invalid", "invalid", "locked_now"] + ["blocked"] * 4


def test_login_limit_stream_reads_a_table_of_several_files(spark, tmp_path):
    _write_tables(spark, tmp_path, login_attempts=LOGINS)
    found = streams.login_rate_limits_stream(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r["hits"], r["throttled"]) for r in found] == [(k, k > 5) for k in range(1, 8)]


def test_request_limit_stream_reads_a_table_of_several_files(spark, tmp_path):
    _write_tables(spark, tmp_path, requests=[{"seq": k, "ts_ms": k * 100, "ip": "10.0.0.1", "url": "/api/tasks"} for k in range(1, 203)])
    found = streams.request_rate_limits_stream(spark, str(tmp_path)).orderBy("seq").collect()
    assert [(r["hits"], r["throttled"]) for r in found] == [(k, k > 200) for k in range(1, 203)]


def test_status_moves_equal_batch_apply(spark, monkeypatch):
    monkeypatch.setattr(status_moves, "BUCKET_ROWS", 5000)
    got = _run_in_two_goes(spark, streams.task_status_stream, "task_changes", first=3)
    out = tempfile.mkdtemp(prefix="worklens-apply-")
    jobs.apply_changes(spark, os.path.join(data_root(), "sf0.01"), "task_changes", "set_status", out_dir=out)
    want = spark.read.parquet(f"{out}/tasks").select("id", "status")
    _same(got, want)


def test_one_move_rewrites_one_bucket(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(status_moves, "BUCKET_ROWS", 300)
    db = read_snapshot(spark, os.path.join(data_root(), "sf0.001"))
    owned = db.tasks.join(db.projects.selectExpr("id AS project_id", "owner_id AS owner"), "project_id").join(db.users.selectExpr("id AS owner"), "owner")
    task = owned.orderBy("id").first()

    def move(seq, status):
        # a made-up move by the project's owner
        row = {"seq": seq, "op": "set_status", "actor_id": task["owner"], "id": task["id"], "status": status}
        return spark.createDataFrame([tuple(row.get(f.name) for f in schemas.TASK_CHANGES)], schemas.TASK_CHANGES)

    def status(moves):
        return moves.tasks().filter(f"id = {task['id']}").first()["status"]

    moves = status_moves.StatusMoves(spark, str(tmp_path), db)
    moves.process(move(5, "done"), 0)
    assert status(moves) == "done" and moves.tasks().count() == db.tasks.count()
    restarted = status_moves.StatusMoves(spark, str(tmp_path), db)
    for _ in range(2):  # the second time is a retry
        restarted.process(move(9, "todo"), 1)
    restarted.process(move(7, "in_progress"), 2)  # earlier than what the task shows
    assert status(restarted) == "todo" and restarted.tasks().count() == db.tasks.count()
    written = {batch: [n for n in os.listdir(tmp_path / "state" / batch / "tasks") if n.startswith("_bucket=")] for batch in ("stored", "0", "1")}
    assert len(written["stored"]) > 1 and len(written["0"]) == 1 and written["0"] == written["1"]
