"""Core value types shared by every module."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame

# Reports are computed "as of" one explicit instant instead of the wall clock.
AS_OF = _dt.datetime(2025, 1, 1, 0, 0, 0)

# Closed vocabularies of the stored tables.
TASK_STATUSES = ("todo", "in_progress", "done")
ROLES = ("admin", "user")
PROJECT_STATES = ("in_progress", "completed", "no_tasks")


@dataclass(frozen=True)
class Viewer:
    """Who is looking: admins see every row, other accounts only their own."""

    id: int
    role: str = "user"

    @property
    def is_admin(self) -> bool:
        return self.role == "admin"


@dataclass(frozen=True)
class Snapshot:
    """The three typed tables of one consistent state of the tracker."""

    users: DataFrame
    projects: DataFrame
    tasks: DataFrame

    def replace(self, **tables: DataFrame) -> "Snapshot":
        return Snapshot(
            users=tables.get("users", self.users),
            projects=tables.get("projects", self.projects),
            tasks=tables.get("tasks", self.tasks),
        )
