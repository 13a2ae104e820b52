"""Tables written by the repairs of the raw exports; all rows are made up for the tests."""

from worklens.plans import jobs

USERS = "id long, name string, email string, password_hash string, role string, failed_login_attempts int, locked_until string, created_at string"
PROJECTS = "id long, name string, description string, owner_id long, created_at string"
TASKS = "id long, project_id long, title string, description string, status string, due_date long, created_at string"
T = "2024-01-01 00:00:00"


def _write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_publishing_sets_a_broken_row_apart_with_what_hangs_on_it(spark, tmp_path):
    users = [
        (1, "a", "a@x.org", "h", "user", None, None, T),
        (2, "b", "a@x.org", "h", "user", 1, None, T),
        (3, "c", "c@x.org", "h", "owner", 1, None, T),
        (4, "d", "d@x.org", "h", "user", 1, "2024-02-30T00:00:00.000Z", T),
        (5, "e", None, "h", "bad", 1, None, "never"),
    ]
    projects = [(1, "p", None, 1, T), (2, "q", None, 2, T), (3, "r", None, 1, "2024-1-01 00:00:00")]
    tasks = [(1, 1, "t", None, "todo", 0, T), (2, 2, "t", None, "todo", 0, T), (3, 1, "t", None, "open", 0, T), (4, 3, None, None, "open", 0, T)]
    folder = _write(spark, tmp_path, users=(users, USERS), projects=(projects, PROJECTS), tasks=(tasks, TASKS))
    found = {tuple(r) for r in jobs.publish_snapshot(spark, folder, f"{folder}/out").collect()}
    assert found == {
        ("users", 2, "duplicate_email"), ("users", 3, "bad_role"), ("users", 4, "bad_time"), ("users", 5, "null_required"),
        ("projects", 2, "orphan_owner"), ("projects", 3, "bad_time"),
        ("tasks", 2, "orphan_project"), ("tasks", 3, "bad_status"), ("tasks", 4, "null_required"),
    }
    published = spark.read.parquet(f"{folder}/out/published/users").collect()
    assert [(u.id, u.failed_login_attempts) for u in published] == [(1, 0)]
    assert [t.id for t in spark.read.parquet(f"{folder}/out/published/tasks").collect()] == [1]


def test_merged_accounts_hand_over_their_projects(spark, tmp_path):
    users = [
        (1, "a", "A.b+x@Gmail.com", "h", "user", 0, None, "2024-01-02 00:00:00"),
        (2, "b", "ab@googlemail.com", "h", "admin", 0, None, T),
        (3, "c", "Alone@x.org", "h", "user", 0, None, T),
        (4, "d", "ab@gmail.com ", "h", "user", 0, None, T),
    ]
    projects = [(1, "p", None, 1, T), (2, "q", None, 2, T), (3, "r", None, 3, T), (4, "s", None, 77, T)]
    folder = _write(spark, tmp_path, users=(users, USERS), projects=(projects, PROJECTS))
    assert [tuple(r) for r in jobs.merge_duplicate_accounts(spark, folder, f"{folder}/out").collect()] == [(1, 2, 1)]
    left = {u.id: u.email for u in spark.read.parquet(f"{folder}/out/users").collect()}
    assert left == {2: "ab@gmail.com", 3: "Alone@x.org", 4: "ab@gmail.com "}
    assert {p.id: p.owner_id for p in spark.read.parquet(f"{folder}/out/projects").collect()} == {1: 2, 2: 2, 3: 3, 4: 77}
