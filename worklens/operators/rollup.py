"""Per-project task counts and derived project status.

Tasks are the largest snapshot table, so every report that needs task counts
by project or by owner starts from one partial aggregate of tasks by
``(project_id, status)`` and joins that (at most a few rows per project)
instead of joining raw tasks. Owner-level numbers are then one more
aggregate over the project rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions import label_codes
from worklens.model import Snapshot

# French chart labels of the derived project status.
PROJECT_STATUS_LABELS = {"in_progress": "En cours", "completed": "Terminé", "no_tasks": "Pas de tâches"}


def status_counts(tasks: DataFrame) -> DataFrame:
    """``project_id, status, n``: tasks per project and raw status."""
    return tasks.groupBy("project_id", "status").agg(F.count(F.lit(1)).alias("n"))


def project_rollup(tasks: DataFrame) -> DataFrame:
    """``project_id, total, todo, in_progress, done, not_done`` per project that has tasks."""
    return tasks.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("status") == "todo").alias("todo"),
        F.count_if(F.col("status") == "in_progress").alias("in_progress"),
        F.count_if(F.col("status") == "done").alias("done"),
        F.count_if(F.col("status") != "done").alias("not_done"),
    )


def status_of(total: Column, not_done: Column) -> Column:
    """A project is in progress when any task is not done, completed when all are."""
    return (
        F.when(F.coalesce(not_done, F.lit(0)) > 0, F.lit("in_progress"))
        .when(F.coalesce(total, F.lit(0)) > 0, F.lit("completed"))
        .otherwise(F.lit("no_tasks"))
    )


def project_status(db: Snapshot) -> DataFrame:
    """``id, owner_id, status`` for every project; tasks of missing projects are ignored."""
    rollup = project_rollup(db.tasks)
    return (
        db.projects.select("id", "owner_id")
        .join(rollup, F.col("id") == F.col("project_id"), "left")
        .select("id", "owner_id", status_of(F.col("total"), F.col("not_done")).alias("status"))
    )


def label_project_status(c: Column) -> Column:
    """French chart label of a derived project status."""
    return label_codes(c, PROJECT_STATUS_LABELS)


def owned_by_accounts(df: DataFrame, users: DataFrame, owner_col: str = "owner_id") -> DataFrame:
    """Rows whose owner is an existing account (a semi join: no row is repeated)."""
    return df.join(users.select(F.col("id").alias("_acct")), F.col(owner_col) == F.col("_acct"), "left_semi")


def per_owner(users: DataFrame, per_owner_counts: DataFrame, count_cols: list[str]) -> DataFrame:
    """One row per account with its counts, zero-filled for accounts with nothing."""
    joined = users.select(F.col("id").alias("owner_id")).join(per_owner_counts, "owner_id", "left")
    return joined.select(
        "owner_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in count_cols]
    )
