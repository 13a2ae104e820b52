"""Row-level scope: what one viewer may see.

Admins see every project and task; other accounts see the projects they own
and the tasks of those projects. The admin branch adds no join at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from worklens.model import Snapshot, Viewer


def visible_projects(db: Snapshot, viewer: Viewer) -> DataFrame:
    if viewer.is_admin:
        return db.projects
    return db.projects.filter(F.col("owner_id") == F.lit(viewer.id))


def visible_tasks(db: Snapshot, viewer: Viewer) -> DataFrame:
    if viewer.is_admin:
        return db.tasks
    own = visible_projects(db, viewer).select(F.col("id").alias("_pid"))
    return db.tasks.join(own, F.col("project_id") == F.col("_pid"), "left_semi")


def scoped(db: Snapshot, viewer: Viewer) -> Snapshot:
    """The snapshot as ``viewer`` sees it."""
    return db.replace(projects=visible_projects(db, viewer), tasks=visible_tasks(db, viewer))


def tasks_with_owner(db: Snapshot, project_cols: tuple[str, ...] = ()) -> DataFrame:
    """Tasks of existing projects with the project's ``owner_id`` (and ``project_cols``)."""
    projects = db.projects.select(
        F.col("id").alias("_pid"), "owner_id", *[F.col(c).alias(f"project_{c}") for c in project_cols]
    )
    return db.tasks.join(projects, F.col("project_id") == F.col("_pid"), "inner").drop("_pid")


# Account columns that may be shown; the password hash never is.
PUBLIC_USER_COLUMNS = ["id", "name", "email", "role", "failed_login_attempts", "locked_until", "created_at"]


def public_users(users: DataFrame) -> DataFrame:
    """Every account without its password hash (an allow-list, so new columns stay hidden)."""
    return users.select(*PUBLIC_USER_COLUMNS)


def lookup_rows(table: DataFrame, keys: DataFrame, on: str, key_col: str | None = None) -> DataFrame:
    """Rows of ``table`` for a table of look-up keys, with ``found``.

    ``keys`` has one column (``key_col``, default its first column) holding
    values of ``table``'s column ``on`` (an id, or an e-mail). Every key
    yields at least one row; ``found`` is false when nothing matched.
    """
    key_col = key_col or keys.columns[0]
    left = keys.select(F.col(key_col).alias("_key"))
    right = table.withColumn("_hit", F.lit(True))
    out = left.join(right, F.col("_key") == F.col(on), "left")
    return out.withColumn("found", F.coalesce(F.col("_hit"), F.lit(False))).drop("_hit")


def project_tasks(db: Snapshot, viewer: Viewer, project_ids: DataFrame) -> DataFrame:
    """Tasks of the requested projects the viewer may list, and why the others have none.

    ``project_ids`` holds one column of project ids. Listing the tasks of a
    project that does not exist, or that the viewer does not own, is
    ``forbidden`` (even for an admin when it does not exist); allowed
    projects give their tasks with ``reason`` null, or one row with a null
    task when they have none.
    """
    wanted = project_ids.select(F.col(project_ids.columns[0]).alias("project_id")).distinct()
    projects = db.projects.select(F.col("id").alias("project_id"), "owner_id")
    known = wanted.join(projects, "project_id", "left")
    allowed = F.col("owner_id").isNotNull() & (F.lit(viewer.is_admin) | (F.col("owner_id") == F.lit(viewer.id)))
    decided = known.withColumn("reason", F.when(allowed, F.lit(None).cast("string")).otherwise(F.lit("forbidden")))
    tasks = db.tasks.withColumnRenamed("id", "task_id")
    ok = decided.filter(F.col("reason").isNull()).join(tasks, "project_id", "left")
    refused = decided.filter(F.col("reason").isNotNull())
    return ok.unionByName(refused, allowMissingColumns=True)
