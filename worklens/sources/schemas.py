"""Declared schemas of the raw exports, change sets and logs, and of the typed tables.

Every read uses one of these instead of inferring, so a file with a missing
column still loads (the column reads as null) and a type drift fails loudly.
"""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# Raw exports: times are text or epoch milliseconds as exported.
USERS_RAW = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("password_hash", StringType()),
    ("role", StringType()),
    ("failed_login_attempts", IntegerType()),
    ("locked_until", StringType()),
    ("created_at", StringType()),
)
PROJECTS_RAW = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("owner_id", LongType()),
    ("created_at", StringType()),
)
TASKS_RAW = _schema(
    ("id", LongType()),
    ("project_id", LongType()),
    ("title", StringType()),
    ("description", StringType()),
    ("status", StringType()),
    ("due_date", LongType()),
    ("created_at", StringType()),
)

# Typed tables: one UTC timestamp type for every time.
USERS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("password_hash", StringType()),
    ("role", StringType()),
    ("failed_login_attempts", IntegerType()),
    ("locked_until", TimestampType()),
    ("created_at", TimestampType()),
)
PROJECTS = _schema(
    ("id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
    ("owner_id", LongType()),
    ("created_at", TimestampType()),
)
TASKS = _schema(
    ("id", LongType()),
    ("project_id", LongType()),
    ("title", StringType()),
    ("description", StringType()),
    ("status", StringType()),
    ("due_date", TimestampType()),
    ("created_at", TimestampType()),
)

# Change sets: one row per requested change; a null field means "not supplied".
USER_CHANGES = _schema(
    ("seq", LongType()),
    ("op", StringType()),
    ("actor_id", LongType()),
    ("id", LongType()),
    ("name", StringType()),
    ("email", StringType()),
    ("password_hash", StringType()),
    ("role", StringType()),
)
PROJECT_CHANGES = _schema(
    ("seq", LongType()),
    ("op", StringType()),
    ("actor_id", LongType()),
    ("id", LongType()),
    ("name", StringType()),
    ("description", StringType()),
)
TASK_CHANGES = _schema(
    ("seq", LongType()),
    ("op", StringType()),
    ("actor_id", LongType()),
    ("id", LongType()),
    ("project_id", StringType()),
    ("title", StringType()),
    ("description", StringType()),
    ("status", StringType()),
    ("due_date", StringType()),
)

# Event logs.
LOGIN_ATTEMPTS = _schema(
    ("seq", LongType()),
    ("ts_ms", LongType()),
    ("email", StringType()),
    ("ip", StringType()),
    ("kind", StringType()),
    ("password_ok", BooleanType()),
)
REQUESTS = _schema(
    ("seq", LongType()),
    ("ts_ms", LongType()),
    ("ip", StringType()),
    ("url", StringType()),
    ("origin", StringType()),
)

# Passwords typed into an account form.
PASSWORD_CANDIDATES = _schema(("seq", LongType()), ("password", StringType()))

RAW = {
    "users": USERS_RAW,
    "projects": PROJECTS_RAW,
    "tasks": TASKS_RAW,
    "user_changes": USER_CHANGES,
    "project_changes": PROJECT_CHANGES,
    "task_changes": TASK_CHANGES,
    "login_attempts": LOGIN_ATTEMPTS,
    "requests": REQUESTS,
    "password_candidates": PASSWORD_CANDIDATES,
}
TYPED = {"users": USERS, "projects": PROJECTS, "tasks": TASKS}
