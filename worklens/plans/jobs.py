"""Job entry points: each takes a session and the folder holding the exports.

A job reads the tables it needs with their declared schemas, runs one
operator pipeline and returns the result DataFrame (lazy unless the job's
purpose is to write tables, in which case it writes them under the shared
work folder and returns what it wrote). Reports are computed as of
``worklens.model.AS_OF`` unless a caller passes another instant.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from worklens.functions.text import integer_of
from worklens.functions.times import thirty_day_cutoff, twelve_month_cutoff
from worklens.model import AS_OF
from worklens.operators import account_sequence, activity, changes, cleanup, listings, lockouts, login_route, quality, ratelimits, reports, sequence
from worklens.plans import documents
from worklens.sources import logs, schemas
from worklens.session import new_run_dir, use_utc
from worklens.sources.snapshot import (
    read_tasks_by_month,
    write_tasks_by_month,
    read_projects,
    read_raw,
    read_snapshot,
    read_tasks,
    read_users,
    type_projects,
    type_tasks,
    type_users,
    write_snapshot,
)


def _snapshot(spark: SparkSession, folder: str):
    use_utc(spark)
    return read_snapshot(spark, folder)


# ---------------------------------------------------------------- reports


def user_summary(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Account counts: total, admins, locked at ``as_of``, regular."""
    use_utc(spark)
    return reports.user_summary(read_users(spark, folder), as_of)


def account_status(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Per account: lock flag, minutes until unlock and display state."""
    use_utc(spark)
    return reports.account_status(read_users(spark, folder), as_of)


def project_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's status derived from its tasks."""
    from worklens.operators.rollup import project_status as op

    return op(_snapshot(spark, folder))


def project_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All projects by derived status, one zero-filled row."""
    return reports.project_summary(_snapshot(spark, folder))


def project_summary_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's projects by derived status, zero-filled."""
    return reports.project_summary_by_owner(_snapshot(spark, folder))


def task_summary(spark: SparkSession, folder: str) -> DataFrame:
    """All tasks by status, one zero-filled row."""
    use_utc(spark)
    return reports.task_summary(read_tasks(spark, folder))


def task_summary_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's tasks (through its projects) by status, zero-filled."""
    return reports.task_summary_by_owner(_snapshot(spark, folder))


def project_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Projects per derived status with French chart labels; empty statuses absent."""
    return reports.project_status_distribution(_snapshot(spark, folder))


def project_status_distribution_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's projects per derived status with French chart labels."""
    return reports.project_status_distribution_by_owner(_snapshot(spark, folder))


def task_status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Tasks per raw status value."""
    use_utc(spark)
    return reports.task_status_distribution(read_tasks(spark, folder))


def task_status_distribution_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's tasks per raw status value."""
    return reports.task_status_distribution_by_owner(_snapshot(spark, folder))


def _recent(spark: SparkSession, folder: str, as_of: _dt.datetime) -> DataFrame:
    use_utc(spark)
    return read_tasks(spark, folder, created_since=thirty_day_cutoff(as_of))


def _last_year(spark: SparkSession, folder: str, as_of: _dt.datetime) -> DataFrame:
    use_utc(spark)
    return read_tasks(spark, folder, created_since=twelve_month_cutoff(as_of))


def daily_activity(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Tasks per day over the trailing 30 days, the 30 newest days."""
    return reports.daily_activity(_recent(spark, folder, as_of), as_of)


def daily_activity_by_owner(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Each account's tasks per day over the trailing 30 days, its 30 newest days."""
    db = _snapshot(spark, folder).replace(tasks=_recent(spark, folder, as_of))
    return reports.daily_activity_by_owner(db, as_of)


def monthly_progress(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Tasks per month over the trailing 12 months, with those done now."""
    return reports.monthly_progress(_last_year(spark, folder, as_of), as_of)


def monthly_progress_by_owner(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Each account's tasks per month over the trailing 12 months, with those done now."""
    db = _snapshot(spark, folder).replace(tasks=_last_year(spark, folder, as_of))
    return reports.monthly_progress_by_owner(db, as_of)


def ratio_to_peak(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Monthly created and completed counts scaled by their shared peak."""
    return reports.ratio_to_peak(reports.monthly_progress(_last_year(spark, folder, as_of), as_of))


def time_buckets(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Every task's creation day and month and its report-window membership."""
    use_utc(spark)
    return reports.time_buckets(read_tasks(spark, folder), as_of)


def top_users(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts owning the most tasks, zeros excluded, ties to the lower id."""
    return reports.top_users(_snapshot(spark, folder), k)


def project_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's projects with their task counts, largest first, zeros kept."""
    return reports.project_activity(_snapshot(spark, folder))


def dashboard_counters(spark: SparkSession, folder: str) -> DataFrame:
    """The administrator's headline counts: listed projects, all tasks, tasks to do."""
    return reports.dashboard_counters(_snapshot(spark, folder))


def dashboard_counters_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's own headline counts."""
    return reports.dashboard_counters_by_owner(_snapshot(spark, folder))


def user_task_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Workload per account: projects, tasks, and tasks done, to do and in progress."""
    return reports.user_task_stats(_snapshot(spark, folder))


def share_of_total_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Each account's status shares of its projects and tasks, with running shares."""
    return reports.share_of_total_by_owner(_snapshot(spark, folder))


# ---------------------------------------------------------------- listings


def list_projects(spark: SparkSession, folder: str) -> DataFrame:
    """The administrator's project listing with owner names, newest first."""
    return listings.list_projects(_snapshot(spark, folder))


def list_projects_by_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's own project listing, newest first."""
    return listings.list_projects_by_owner(_snapshot(spark, folder))


def list_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Every task, newest first, with its global position."""
    use_utc(spark)
    return listings.list_tasks(read_tasks(spark, folder))


def project_task_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each project's task list, newest first, for all projects at once."""
    return listings.project_task_lists(_snapshot(spark, folder))


def user_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's task listing with project names, newest first."""
    return listings.user_tasks(_snapshot(spark, folder))


def list_users(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The administrator's user directory with counts, lock flag and ISO times; no password hash."""
    return listings.list_users(_snapshot(spark, folder), as_of)


def recent_tasks_per_user(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each account's ``n`` newest tasks with project names."""
    return listings.recent_tasks_per_user(_snapshot(spark, folder), n)


def project_preview_per_user(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """Each account's first ``n`` projects by id."""
    return listings.project_preview_per_user(_snapshot(spark, folder), n)


def status_board(spark: SparkSession, folder: str) -> DataFrame:
    """Every project's three lanes with counts and tasks newest first; empty lanes as one row."""
    return listings.status_board(_snapshot(spark, folder))


def task_dates_display(spark: SparkSession, folder: str) -> DataFrame:
    """Task creation and due times as ISO text and French dates."""
    use_utc(spark)
    return listings.task_dates_display(read_tasks(spark, folder))


def escape_task_text(spark: SparkSession, folder: str) -> DataFrame:
    """Task titles and descriptions escaped for HTML export."""
    use_utc(spark)
    return listings.escape_task_text(read_tasks(spark, folder))


# ---------------------------------------------------------------- validation, access, integrity


def _changes(spark: SparkSession, folder: str, table: str) -> DataFrame:
    use_utc(spark)
    return read_raw(spark, folder, table)


def validate_project_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken request rule of each project change."""
    return quality.validate_project_changes(_changes(spark, folder, "project_changes"))


def validate_task_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken request rule of each task change."""
    return quality.validate_task_changes(_changes(spark, folder, "task_changes"))


def validate_user_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every broken request rule of each account change."""
    return quality.validate_user_changes(_changes(spark, folder, "user_changes"))


def clean_task_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Requested task inserts as they would be stored: typed, trimmed, defaulted."""
    return quality.clean_task_inserts(_changes(spark, folder, "task_changes"))


def authorize_project_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each project change's actor may act: ok, not_found or forbidden."""
    return quality.authorize_project_changes(_changes(spark, folder, "project_changes"), _snapshot(spark, folder))


def authorize_task_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each task change's actor may act on its target: ok, not_found or forbidden."""
    return quality.authorize_task_changes(_changes(spark, folder, "task_changes"), _snapshot(spark, folder))


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Rules of the stored schema broken by the snapshot, one row per table, id and rule."""
    return quality.constraint_violations(_snapshot(spark, folder))


def normalize_emails(spark: SparkSession, folder: str) -> DataFrame:
    """Every account's address checked and canonicalised so one mailbox compares equal."""
    use_utc(spark)
    return quality.normalize_emails(read_users(spark, folder))


def duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts whose addresses reach the same mailbox, with the earliest flagged."""
    use_utc(spark)
    return quality.duplicate_accounts(read_users(spark, folder))


def lookup_login_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each address typed at login with its canonical form and the account it reaches."""
    use_utc(spark)
    return quality.lookup_login_accounts(read_raw(spark, folder, "login_attempts"), read_users(spark, folder))


def password_policy_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Policy violations of every password typed into an account form (values never output; a missing one is empty)."""
    typed = read_raw(spark, folder, "password_candidates").withColumn("password", F.coalesce("password", F.lit("")))
    return quality.string_policy_audit(typed, "password", "seq")


def lookup_projects(spark: SparkSession, folder: str) -> DataFrame:
    """The project each project change names, as its actor may see it: the record, not found, or forbidden."""
    return quality.lookup_projects(_changes(spark, folder, "project_changes"), _snapshot(spark, folder))


def overdue_tasks(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Unfinished tasks whose due day has passed, with their project and the account to remind."""
    return listings.overdue_tasks(_snapshot(spark, folder), as_of)


# ---------------------------------------------------------------- bulk changes


def apply_changes(
    spark: SparkSession,
    folder: str,
    table: str,
    op: str,
    as_of: _dt.datetime = AS_OF,
    out_dir: str | None = None,
) -> DataFrame:
    """Decide and apply the ``op`` requests of change table ``table``.

    Writes under ``out_dir`` (a fresh folder in the shared work folder by
    default): ``decided`` (every change with its outcome), the new versions
    of the tables the op changes, ``rejects`` (seq, reason) and ``outcomes``
    (seq, outcome, id), and returns the outcomes as written.
    """
    use_utc(spark)
    decide, build, written, id_col = changes.APPLIERS[(table, op)]
    db = read_snapshot(spark, folder)
    run = out_dir or new_run_dir(spark, f"{table}-{op}")
    decided = decide(db, read_raw(spark, folder, table))
    decided.write.mode("overwrite").parquet(f"{run}/decided")
    decided = spark.read.parquet(f"{run}/decided")
    new_db = build(db, decided, as_of) if op in ("insert", "first_admin") else build(db, decided)
    write_snapshot(new_db, run, written)
    changes.rejects(decided).write.mode("overwrite").parquet(f"{run}/rejects")
    changes.outcomes(decided, id_col).write.mode("overwrite").parquet(f"{run}/outcomes")
    return spark.read.parquet(f"{run}/outcomes")


def insert_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Applies project creations; writes the new projects table and the rejects."""
    return apply_changes(spark, folder, "project_changes", "insert")


def update_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Applies project edits field by field; writes the new projects table and the rejects."""
    return apply_changes(spark, folder, "project_changes", "update")


def delete_projects(spark: SparkSession, folder: str) -> DataFrame:
    """Applies project deletions with their tasks; writes the new tables and the rejects."""
    return apply_changes(spark, folder, "project_changes", "delete")


def insert_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Applies task creations; writes the new tasks table and the rejects."""
    return apply_changes(spark, folder, "task_changes", "insert")


def update_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Applies task edits field by field; writes the new tasks table and the rejects."""
    return apply_changes(spark, folder, "task_changes", "update")


def set_task_status(spark: SparkSession, folder: str) -> DataFrame:
    """Applies board status moves; writes the new tasks table and the rejects."""
    return apply_changes(spark, folder, "task_changes", "set_status")


def delete_tasks(spark: SparkSession, folder: str) -> DataFrame:
    """Applies task deletions; writes the new tasks table and the rejects."""
    return apply_changes(spark, folder, "task_changes", "delete")


def insert_users(spark: SparkSession, folder: str) -> DataFrame:
    """Applies registrations and admin-created accounts; writes the new users table and the rejects."""
    return apply_changes(spark, folder, "user_changes", "insert")


def insert_first_admin(spark: SparkSession, folder: str) -> DataFrame:
    """Creates the first administrator while none exists; writes the users table and the rejects."""
    return apply_changes(spark, folder, "user_changes", "first_admin")


def update_users(spark: SparkSession, folder: str) -> DataFrame:
    """Applies administrator edits of accounts; writes the new users table and the rejects."""
    return apply_changes(spark, folder, "user_changes", "update")


def set_user_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Applies role grants and removals; writes the new users table and the rejects."""
    return apply_changes(spark, folder, "user_changes", "set_role")


def unlock_users(spark: SparkSession, folder: str) -> DataFrame:
    """Applies administrator unlocks; writes the new users table and the rejects."""
    return apply_changes(spark, folder, "user_changes", "unlock")


def delete_users(spark: SparkSession, folder: str) -> DataFrame:
    """Applies account deletions with their projects and tasks; writes the three tables and the rejects."""
    return apply_changes(spark, folder, "user_changes", "delete")


# ---------------------------------------------------------------- logs


def _logins(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return logs.read_login_attempts(spark, folder)


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return logs.read_requests(spark, folder)


def load_login_attempts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated login log written partitioned by day; returns the written table."""
    path = out_dir or new_run_dir(spark, "login_attempts")
    use_utc(spark)
    logs.write_by_day(logs.typed_logins(read_raw(spark, folder, "login_attempts")), path)
    return logs.read_by_day(spark, path, logs.LOGINS_TABLE)


def load_requests(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed, de-duplicated request log written partitioned by day; returns the written table."""
    path = out_dir or new_run_dir(spark, "requests")
    use_utc(spark)
    logs.write_by_day(logs.typed_requests(read_raw(spark, folder, "requests")), path)
    return logs.read_by_day(spark, path, logs.REQUESTS_TABLE)


def metered_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests that count against the API rate limit."""
    return logs.once_per_seq(activity.metered_requests(read_raw(spark, folder, "requests")))


def classify_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request's origin and whether the cross-origin rule allows it."""
    return logs.once_per_seq(activity.classify_origins(read_raw(spark, folder, "requests")))


def ip_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per address across both logs: requests, API calls, refused origins, logins, failures, accounts tried."""
    return activity.ip_activity_summary(_requests(spark, folder), _logins(spark, folder))


def approx_distinct_ips_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct addresses per day (HyperLogLog++, 1% relative error)."""
    use_utc(spark)
    return activity.approx_distinct_ips_daily(read_raw(spark, folder, "requests"))


def approx_top_ips(spark: SparkSession, folder: str) -> DataFrame:
    """Addresses sending at least 0.75% of distinct requests, with their estimated share."""
    return activity.top_ips(read_raw(spark, folder, "requests"))


def api_route_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct requests and client addresses per day and route of the API."""
    use_utc(spark)
    return activity.api_route_usage(read_raw(spark, folder, "requests"))


def approx_emails_per_ip(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct accounts tried per address (HyperLogLog++, 1% relative error)."""
    use_utc(spark)
    return activity.approx_emails_per_ip(read_raw(spark, folder, "login_attempts"))


def _raw_log(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A log with its redelivered copies: the ordered replays skip them in their scan."""
    use_utc(spark)
    return read_raw(spark, folder, name)


def request_rate_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Per-address request limit labels of every distinct metered request."""
    return ratelimits.request_rate_limits(_raw_log(spark, folder, "requests"))


def login_rate_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Per-address login limit labels of every distinct login attempt."""
    return ratelimits.login_rate_limits(_raw_log(spark, folder, "login_attempts"))


def login_responses(spark: SparkSession, folder: str) -> DataFrame:
    """HTTP status of every login, address limit and account lockout acting on each other."""
    return login_route.login_responses(_raw_log(spark, folder, "login_attempts"), read_users(spark, folder))


def account_lockouts(spark: SparkSession, folder: str) -> DataFrame:
    """Lockout outcome of every distinct login row, replayed from a clean state."""
    return lockouts.account_lockouts(_raw_log(spark, folder, "login_attempts"), read_users(spark, folder))


def login_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Login rows per UTC day and lockout outcome."""
    return lockouts.login_outcomes_daily(_raw_log(spark, folder, "login_attempts"), read_users(spark, folder))


def refresh_login_state(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Replays the login log on the stored account state and writes the upserted users table.

    Returns ``id, failed_login_attempts, locked_until`` as written.
    """
    users = read_users(spark, folder)
    state = lockouts.refresh_login_state(_raw_log(spark, folder, "login_attempts"), users)
    run = out_dir or new_run_dir(spark, "refresh_login_state")
    state.write.mode("overwrite").parquet(f"{run}/login_state")
    state = spark.read.parquet(f"{run}/login_state")
    lockouts.upsert_login_state(users, state).write.mode("overwrite").parquet(f"{run}/users")
    return state


# ---------------------------------------------------------------- nested reports and documents


def overview_report(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The administrator's dashboard overview in one row."""
    return documents.overview_report(_snapshot(spark, folder), as_of, recent=_recent(spark, folder, as_of))


def overview_report_by_owner(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Every account's own dashboard overview, one row each."""
    return documents.overview_report_by_owner(_snapshot(spark, folder), as_of, recent=_recent(spark, folder, as_of))


def series_report(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """The administrator's chart series as labelled rows."""
    return documents.series_report(_snapshot(spark, folder), as_of, year=_last_year(spark, folder, as_of))


def series_report_by_owner(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Every account's own chart series as labelled rows."""
    return documents.series_report_by_owner(_snapshot(spark, folder), as_of, year=_last_year(spark, folder, as_of))


def user_profiles(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF) -> DataFrame:
    """Every account's profile with all owned projects, their tasks and workload counts."""
    return documents.user_profiles(_snapshot(spark, folder), as_of)


def _write_documents(spark: SparkSession, docs: DataFrame, run: str) -> DataFrame:
    """Write ``viewer_id, report`` as a table and as one JSON document per line; return the table."""
    docs.write.mode("overwrite").parquet(f"{run}/table")
    table = spark.read.parquet(f"{run}/table")
    lines = F.concat(F.lit('{"viewer_id":'), F.col("viewer_id").cast("string"), F.lit(',"report":'), F.col("report"), F.lit("}"))
    table.select(lines.alias("value")).write.mode("overwrite").text(f"{run}/json")
    return table


def export_overview_json(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Each account's dashboard document, written under ``out_dir``/json."""
    docs = documents.overview_documents(_snapshot(spark, folder), as_of, recent=_recent(spark, folder, as_of))
    return _write_documents(spark, docs, out_dir or new_run_dir(spark, "overview_json"))


def export_series_json(spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF, out_dir: str | None = None) -> DataFrame:
    """Each account's chart document, written under ``out_dir``/json."""
    docs = documents.series_documents(_snapshot(spark, folder), as_of)
    return _write_documents(spark, docs, out_dir or new_run_dir(spark, "series_json"))


# ---------------------------------------------------------------- typed table loads


def _load(spark: SparkSession, folder: str, name: str, out_dir: str | None) -> DataFrame:
    use_utc(spark)
    typed = {"users": read_users, "projects": read_projects, "tasks": read_tasks}[name](spark, folder)
    path = f"{out_dir or new_run_dir(spark, 'load_' + name)}/{name}"
    if name == "tasks":
        # the largest table: partitioned by creation month so windowed reports prune it
        write_tasks_by_month(typed, path)
        return read_tasks_by_month(spark, path)
    typed.write.mode("overwrite").parquet(path)
    return spark.read.schema(schemas.TYPED[name]).parquet(path)


def load_users(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed users table (times as UTC timestamps, failures defaulted) written and read back."""
    return _load(spark, folder, "users", out_dir)


def load_projects(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed projects table (creation times as UTC timestamps) written and read back."""
    return _load(spark, folder, "projects", out_dir)


def load_tasks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Typed tasks table (due and creation times as UTC timestamps), written partitioned by creation month."""
    return _load(spark, folder, "tasks", out_dir)


def change_reject_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Applied and rejected counts (by reason) per change table and op, against the starting snapshot."""
    db = _snapshot(spark, folder)
    sets = {t: read_raw(spark, folder, t) for t in ("user_changes", "project_changes", "task_changes")}
    return changes.reject_summary(db, sets)


def apply_change_sets(
    spark: SparkSession, folder: str, as_of: _dt.datetime = AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Applies account, project and task changes in that order, each request seeing earlier ones.

    Writes every step's decisions and tables under ``out_dir`` (``steps/``),
    the final snapshot (``final/``), all rejects (``rejects``: table, seq,
    reason) and all outcomes (``outcomes``), and returns the outcomes
    ``table_name, seq, op, outcome, id``.
    """
    use_utc(spark)
    run = out_dir or new_run_dir(spark, "apply_change_sets")
    db = read_snapshot(spark, folder)
    parts = []

    def checkpoint(df: DataFrame, path: str) -> DataFrame:
        df.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def settle(new_db, step: str, names) -> object:
        write_snapshot(new_db, f"{run}/steps/{step}", names)
        return new_db.replace(**{n: spark.read.schema(schemas.TYPED[n]).parquet(f"{run}/steps/{step}/{n}") for n in names})

    asked = {t: read_raw(spark, folder, f"{t}_changes") for t in ("user", "project", "task")}
    id_ = F.col("id")
    actors = [(requests, F.col("actor_id")) for requests in asked.values()]
    used = {
        "user": [(db.users, id_), (db.projects, F.col("owner_id")), (asked["user"], id_), *actors],
        "project": [(db.projects, id_), (db.tasks, F.col("project_id")), (asked["project"], id_), (asked["task"], integer_of(F.col("project_id")))],
        "task": [(db.tasks, id_), (asked["task"], id_)],
    }
    used = {t: checkpoint(sequence.used_ids(*places), f"{run}/steps/used_ids/{t}") for t, places in used.items()}

    decided_u = account_sequence.decide_account_sequence(
        db, asked["user"], used["user"], lambda df, name: checkpoint(df, f"{run}/steps/accounts/{name}")
    )
    decided_u = checkpoint(decided_u, f"{run}/steps/accounts/decided")
    db = settle(account_sequence.build_account_sequence(db, decided_u, as_of), "accounts", ("users", "projects", "tasks"))
    parts.append(sequence.outcomes(decided_u, "user_changes"))

    decided_p, _ = sequence.decide_project_sequence(db, asked["project"], used["project"])
    decided_p = checkpoint(decided_p, f"{run}/steps/projects/decided")
    db = settle(sequence.build_project_sequence(db, decided_p, as_of), "projects", ("projects", "tasks"))
    parts.append(sequence.outcomes(decided_p, "project_changes"))

    decided_t = checkpoint(
        sequence.decide_task_sequence(db, asked["task"], used["task"]), f"{run}/steps/tasks/decided"
    )
    db = settle(sequence.build_task_sequence(db, decided_t, as_of), "tasks", ("tasks",))
    parts.append(sequence.outcomes(decided_t, "task_changes"))

    write_snapshot(db, f"{run}/final")
    all_outcomes = parts[0]
    for p in parts[1:]:
        all_outcomes = all_outcomes.unionByName(p)
    all_outcomes = checkpoint(all_outcomes, f"{run}/outcomes")
    all_outcomes.filter(F.col("outcome") != "applied").select(
        "table_name", "seq", F.col("outcome").alias("reason")
    ).write.mode("overwrite").parquet(f"{run}/rejects")
    return all_outcomes


# ---------------------------------------------------------------- repairs


def publish_snapshot(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Splits the raw exports into a consistent typed snapshot and the rows that break a stored rule.

    Writes ``published`` (typed users, projects and tasks) and ``quarantined`` (raw
    rows with ``reason``) under ``out_dir``, and returns the quarantined
    ``table_name, id, reason``. What hangs on a quarantined row is quarantined too.
    """
    use_utc(spark)
    run = out_dir or new_run_dir(spark, "publish_snapshot")
    judges = {"users": cleanup.judge_users, "projects": cleanup.judge_projects, "tasks": cleanup.judge_tasks}
    types = {"users": type_users, "projects": type_projects, "tasks": type_tasks}
    parents, found = [], []
    for name, judge in judges.items():
        judge(read_raw(spark, folder, name), *parents).write.parquet(f"{run}/judged/{name}")
        judged = spark.read.parquet(f"{run}/judged/{name}")
        kept = judged.where("reason IS NULL").drop("reason")
        types[name](kept).write.parquet(f"{run}/published/{name}")
        judged.where("reason IS NOT NULL").write.parquet(f"{run}/quarantined/{name}")
        parents = [kept]
        found.append(spark.read.parquet(f"{run}/quarantined/{name}").select(F.lit(name).alias("table_name"), "id", "reason"))
    return found[0].union(found[1]).union(found[2])


def merge_duplicate_accounts(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Merges accounts that reach one mailbox into the oldest, which gets their projects.

    Writes the new ``users`` and ``projects`` under ``out_dir`` and returns each
    merged account's ``id, kept_id, projects_moved``.
    """
    run = out_dir or new_run_dir(spark, "merge_duplicate_accounts")
    users, projects = read_raw(spark, folder, "users"), read_raw(spark, folder, "projects")
    cleanup.mailbox_merges(users).write.parquet(f"{run}/merges")
    merges = spark.read.parquet(f"{run}/merges")
    cleanup.merge_users(users, merges).write.parquet(f"{run}/users")
    cleanup.merge_owners(projects, merges).write.parquet(f"{run}/projects")
    return cleanup.merge_report(projects, merges)
