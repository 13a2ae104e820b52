"""Sketches against exact counts; summaries against the rows they summarise; chart documents."""

import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from worklens.plans import jobs


def _pd(folder, name):
    return pq.read_table(os.path.join(data_root(), folder, f"{name}.parquet")).to_pandas()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_ips_per_day_within_five_percent(spark, folder):
    req = _pd(folder, "requests")
    req["day"] = pd.to_datetime(req.ts_ms, unit="ms").dt.strftime("%Y-%m-%d")
    exact = req.groupby("day").ip.nunique().to_dict()
    got = {r.day: r.distinct_ips for r in jobs.approx_distinct_ips_daily(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_emails_per_ip_within_five_percent(spark, folder):
    log = _pd(folder, "login_attempts")
    log = log[log.kind == "login"]
    tried = log.email.str.strip().str.lower()
    exact = log.assign(e=tried).groupby("ip").e.nunique().to_dict()
    got = {r.ip: r.emails_tried for r in jobs.approx_emails_per_ip(spark, os.path.join(data_root(), folder)).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[ip] - exact[ip]) <= 0.05 * exact[ip] for ip in exact)


def test_top_ips_respect_the_share_rule(spark):
    req = _pd("sf0.01", "requests").drop_duplicates("seq")
    share = (req.groupby("ip").size() / len(req)).to_dict()
    got = {r.ip: r.share for r in jobs.approx_top_ips(spark, os.path.join(data_root(), "sf0.01")).collect()}
    assert {ip for ip, s in share.items() if s >= 0.01} <= set(got)
    assert all(share[ip] >= 0.005 and abs(got[ip] - share[ip]) <= 0.05 * share[ip] for ip in got)


def test_daily_outcomes_add_up_to_the_replay(spark):
    folder = os.path.join(data_root(), "sf0.01")
    daily = jobs.login_outcomes_daily(spark, folder)
    labels = jobs.account_lockouts(spark, folder)
    assert daily.agg(F.sum("attempts")).first()[0] == labels.count()
    names = {"locked_now": "locked", "unknown_user": "unknown"}
    per_outcome = {names.get(r.outcome, r.outcome): r["count"] for r in labels.groupBy("outcome").count().collect()}
    summed = {r.outcome: r.total for r in daily.groupBy("outcome").agg(F.sum("attempts").alias("total")).collect()}
    assert summed == per_outcome


def test_reject_summary_counts_every_request(spark):
    folder = os.path.join(data_root(), "sf0.01")
    summary = jobs.change_reject_summary(spark, folder)
    for table in ("user_changes", "project_changes", "task_changes"):
        total = spark.read.parquet(os.path.join(folder, f"{table}.parquet")).count()
        assert summary.filter(F.col("table_name") == table).agg(F.sum("changes")).first()[0] == total
    updates = jobs.update_tasks(spark, folder).groupBy("outcome").count().collect()
    want = {r.outcome: r["count"] for r in updates}
    got = {r.outcome: r.changes for r in summary.filter("table_name = 'task_changes' AND op = 'update'").collect()}
    assert got == want


def test_chart_documents(spark):
    folder = os.path.join(data_root(), "sf0.01")
    docs = {r.viewer_id: json.loads(r.report) for r in jobs.export_series_json(spark, folder).collect()}
    users = _pd("sf0.01", "users")
    projects = _pd("sf0.01", "projects")
    assert set(docs) == set(users.id)
    for uid, role in zip(users.id, users.role):
        doc = docs[uid]
        if role == "admin":
            assert list(doc) == ["projectsStatus", "tasksStatus", "userActivity", "monthlyProgress"]
            assert sum(x["value"] for x in doc["projectsStatus"]) == len(projects)
        else:
            assert list(doc) == ["projectsStatus", "tasksStatus", "projectActivity", "monthlyProgress"]
            assert sum(x["value"] for x in doc["projectsStatus"]) == int((projects.owner_id == uid).sum())
            assert len(doc["projectActivity"]) == int((projects.owner_id == uid).sum())
        for series in ("projectsStatus", "tasksStatus"):
            labels = [x["label"] for x in doc[series]]
            assert labels == sorted(labels)
            assert [x["color"] for x in doc[series]] == ["#10b981", "#f59e0b", "#ef4444"][: len(labels)]
