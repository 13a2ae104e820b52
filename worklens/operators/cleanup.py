"""Repairs of the raw exports: rows that break a rule set apart, and accounts of one mailbox merged."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from worklens.functions.times import parse_iso_ms, parse_sql_time
from worklens.model import ROLES, TASK_STATUSES
from worklens.operators.quality import with_mailbox

SQL_TIME = r"^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
ISO_TIME = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def _first_reason(*rules: tuple[Column, str]) -> Column:
    return F.coalesce(*(F.when(broken, F.lit(reason)) for broken, reason in rules))


def _missing(*columns: str) -> Column:
    return F.array_contains(F.array(*(F.col(c).isNull() for c in columns)), True)


def _bad_created() -> Column:
    return ~F.col("created_at").rlike(SQL_TIME) | parse_sql_time(F.col("created_at")).isNull()


def judge_users(users: DataFrame) -> DataFrame:
    """Raw accounts with ``reason``, the first rule that each breaks, or null.

    An address goes to the lowest id among accounts that break no other rule.
    """
    lock = F.col("locked_until")
    bad_lock = lock.isNotNull() & (~lock.rlike(ISO_TIME) | parse_iso_ms(lock).isNull())
    judged = users.withColumn(
        "reason",
        _first_reason(
            (_missing("created_at", "name", "email", "password_hash", "role"), "null_required"),
            (_bad_created() | bad_lock, "bad_time"),
            (~F.col("role").isin(*ROLES), "bad_role"),
        ),
    )
    first = judged.where("reason IS NULL").groupBy(F.col("email").alias("_email")).agg(F.min("id").alias("_first"), F.count("*").alias("_n"))
    shared = judged.join(first.where("_n > 1"), F.col("email") == F.col("_email"), "left")
    late = F.when(F.col("id") > F.col("_first"), F.lit("duplicate_email"))
    return shared.withColumn("reason", F.coalesce("reason", late)).select(*judged.columns)


def _judge_children(rows: DataFrame, parents: DataFrame, key: str, orphan: str, *rules: tuple[Column, str]) -> DataFrame:
    """Rows with ``reason``; those whose ``key`` is no id of ``parents`` are orphans."""
    joined = rows.join(parents.select(F.col("id").alias("_parent")), F.col(key) == F.col("_parent"), "left")
    return joined.withColumn("reason", _first_reason(*rules, (F.col("_parent").isNull(), orphan))).drop("_parent")


def judge_projects(projects: DataFrame, published_users: DataFrame) -> DataFrame:
    """Raw projects with ``reason``; the owner must be a published account."""
    rules = (_missing("created_at", "name", "owner_id"), "null_required"), (_bad_created(), "bad_time")
    return _judge_children(projects, published_users, "owner_id", "orphan_owner", *rules)


def judge_tasks(tasks: DataFrame, published_projects: DataFrame) -> DataFrame:
    """Raw tasks with ``reason``; the project must be a published one."""
    rules = (
        (_missing("created_at", "project_id", "title", "status"), "null_required"),
        (_bad_created(), "bad_time"),
        (~F.col("status").isin(*TASK_STATUSES), "bad_status"),
    )
    return _judge_children(tasks, published_projects, "project_id", "orphan_project", *rules)


def mailbox_merges(users: DataFrame) -> DataFrame:
    """``id, kept_id, mailbox`` of every account in a group that reaches one mailbox; the oldest is kept.

    Creation times are compared as text, ties go to the lowest id.
    """
    keyed = with_mailbox(users).select("id", "created_at", F.col("canonical_email").alias("mailbox"))
    groups = keyed.groupBy("mailbox").agg(F.min(F.struct("created_at", "id")).alias("kept"), F.count("*").alias("n")).where("n > 1")
    return keyed.join(groups, "mailbox").select("id", F.col("kept.id").alias("kept_id"), "mailbox")


def merge_users(users: DataFrame, merges: DataFrame) -> DataFrame:
    """Accounts without the merged ones; a kept account gets the mailbox as its address."""
    joined = users.join(merges.withColumnRenamed("id", "_id"), F.col("id") == F.col("_id"), "left")
    left = joined.where("_id IS NULL OR id = kept_id").withColumn("email", F.coalesce("mailbox", "email"))
    return left.select(*users.columns)


def merge_owners(projects: DataFrame, merges: DataFrame) -> DataFrame:
    """Projects of merged accounts handed to the kept one."""
    moved = merges.select(F.col("id").alias("_id"), "kept_id")
    joined = projects.join(moved, F.col("owner_id") == F.col("_id"), "left")
    return joined.withColumn("owner_id", F.coalesce("kept_id", "owner_id")).select(*projects.columns)


def merge_report(projects: DataFrame, merges: DataFrame) -> DataFrame:
    """``id, kept_id, projects_moved`` for every merged account."""
    owned = projects.groupBy("owner_id").agg(F.count("*").alias("owned"))
    joined = merges.where("id != kept_id").join(owned, F.col("id") == F.col("owner_id"), "left")
    return joined.select("id", "kept_id", F.coalesce("owned", F.lit(0)).cast("long").alias("projects_moved"))
