"""Properties of the bulk change appliers on whole change sets."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from worklens.operators.changes import APPLIERS
from worklens.operators.quality import constraint_violations
from worklens.plans import jobs
from worklens.sources.snapshot import read_raw, read_snapshot


def _apply(spark, folder, table, op):
    out = tempfile.mkdtemp(prefix="worklens-apply-")
    outcomes = jobs.apply_changes(spark, folder, table, op, out_dir=out)
    return outcomes, out


@pytest.mark.parametrize("table, op", sorted(APPLIERS))
def test_every_change_has_one_outcome_and_rejects_match(spark, table, op):
    folder = os.path.join(data_root(), "sf0.01")
    outcomes, out = _apply(spark, folder, table, op)
    requested = read_raw(spark, folder, table).filter(F.col("op") == op)
    assert outcomes.count() == requested.count() == outcomes.select("seq").distinct().count()
    assert {r[0] for r in outcomes.select("outcome").distinct().collect()} <= {
        "applied", "invalid", "forbidden", "not_found", "conflict"
    }
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() == outcomes.filter(F.col("outcome") != "applied").count()
    assert rejects.join(outcomes, "seq").filter(F.col("reason") != F.col("outcome")).count() == 0


@pytest.mark.parametrize("table, op, name", [
    ("project_changes", "insert", "projects"), ("task_changes", "insert", "tasks"), ("user_changes", "insert", "users"),
])
def test_new_ids_are_new_and_distinct(spark, table, op, name):
    folder = os.path.join(data_root(), "sf0.01")
    outcomes, out = _apply(spark, folder, table, op)
    before = read_snapshot(spark, folder)
    mark = getattr(before, name).agg(F.max("id")).first()[0]
    applied = outcomes.filter(F.col("outcome") == "applied")
    assert applied.filter(F.col("id") <= mark).count() == 0
    assert applied.select("id").distinct().count() == applied.count()
    new_table = spark.read.parquet(f"{out}/{name}")
    assert new_table.count() == getattr(before, name).count() + applied.count()
    assert new_table.select("id").distinct().count() == new_table.count()


@pytest.mark.parametrize("table, op", [("project_changes", "delete"), ("user_changes", "delete"), ("task_changes", "delete")])
def test_deletes_cascade_without_new_violations(spark, table, op):
    folder = os.path.join(data_root(), "sf0.01")
    _, out = _apply(spark, folder, table, op)
    before = read_snapshot(spark, folder)
    after = before
    for name in APPLIERS[(table, op)][2]:
        after = after.replace(**{name: spark.read.parquet(f"{out}/{name}")})
    old = {tuple(r) for r in constraint_violations(before).collect()}
    new = {tuple(r) for r in constraint_violations(after).collect()}
    assert new <= old


def test_task_patches_take_the_highest_seq_value(spark):
    folder = os.path.join(data_root(), "sf0.01")
    outcomes, out = _apply(spark, folder, "task_changes", "update")
    changes = read_raw(spark, folder, "task_changes")
    applied = changes.join(outcomes.filter(F.col("outcome") == "applied").select("seq"), "seq")
    latest = applied.filter(F.col("title").isNotNull()).groupBy("id").agg(F.max_by("title", "seq").alias("want"))
    new_tasks = spark.read.parquet(f"{out}/tasks")
    mismatch = latest.join(new_tasks.select("id", "title"), "id").filter(F.col("want") != F.col("title"))
    assert mismatch.count() == 0
    untouched = read_snapshot(spark, folder).tasks.join(applied.select("id"), "id", "left_anti")
    assert untouched.exceptAll(new_tasks.join(applied.select("id"), "id", "left_anti")).count() == 0
