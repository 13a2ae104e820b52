"""Changes applied in arrival order equal a plain sequential loop."""

import os
import random
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_root
from worklens.functions.emails import canonical_email
from worklens.model import Snapshot
from worklens.operators import account_sequence
from worklens.plans import jobs
from worklens.sources import schemas


def _account_loop(accounts, requests):
    """Outcome per seq, and the accounts left (id: [role, mailbox]; new ones have negative ids)."""
    outcomes = {}
    for c in sorted(requests, key=lambda r: r.seq):
        admin = c.actor_id in accounts and accounts[c.actor_id][0] == "admin"
        held = {k for k, (_, box) in accounts.items() if box == c._mailbox}
        short = c.name is not None and len(c.name) < 2
        bad_role = c.role is not None and c.role not in ("admin", "user")
        bad_new = not c.name or not c._mailbox or not c.password_hash
        if c.op == "first_admin":
            some = any(role == "admin" for role, _ in accounts.values())
            found = "conflict" if some else "invalid" if bad_new else "conflict" if held else "applied"
        elif c.op == "insert":
            forbidden = not admin and (c.actor_id is not None or c.role == "admin")
            found = "forbidden" if forbidden else "invalid" if bad_new or short or bad_role else "conflict" if held else "applied"
        elif c.op not in ("update", "set_role", "unlock", "delete"):
            found = "invalid"
        elif not admin:
            found = "forbidden"
        elif c.id is None or (c.op == "delete" and c.id == c.actor_id) or (c.op == "set_role" and (bad_role or c.role is None)):
            found = "invalid"
        elif c.op == "update" and (short or bad_role or (c.email is not None and not c._mailbox)):
            found = "invalid"
        elif c.op in ("update", "delete") and c.id not in accounts:
            found = "not_found"
        elif c.op == "update" and c.id == c.actor_id and c.role == "user":
            found = "invalid"
        elif c.op == "update" and c.email is not None and held - {c.id}:
            found = "conflict"
        elif c.op == "update" and not (c.name or "").strip() and c.email is None and c.role is None and c.password_hash is None:
            found = "invalid"
        else:
            found = "applied"
        outcomes[c.seq] = found
        if found != "applied":
            continue
        if c.op in ("insert", "first_admin"):
            accounts[-1 - c.seq] = ["admin" if c.op == "first_admin" else c.role or "user", c._mailbox]
        elif c.op == "delete":
            del accounts[c.id]
        elif c.op in ("update", "set_role") and c.id in accounts:
            role, box = accounts[c.id]
            accounts[c.id] = [c.role or role, c._mailbox if c.op == "update" and c.email is not None else box]
    return outcomes, accounts


def test_contended_account_requests_match_a_sequential_loop(spark, tmp_path):
    """Made-up requests in which few accounts keep changing roles, addresses and each other."""
    draw = random.Random(23)
    users = [(k, f"user {k}", f"box{k}@example.com", "hash", "admin" if k < 4 else "user", 0, None, None) for k in range(1, 9)]
    ops = ["insert", "update", "update", "set_role", "set_role", "unlock", "delete", "first_admin"]
    rows = []
    for seq in range(160):
        op, new = draw.choice(ops), None
        id_ = None if op in ("insert", "first_admin") else draw.choice([None, *range(1, 9), 99])
        if op != "update" or draw.random() < 0.5:
            new = f"box{draw.randrange(1, 14)}@example.com"
        role = draw.choice([None, "user"] if op == "insert" else ["admin", "user", "user"] if op == "set_role" else [None, "admin", "user"])
        rows.append((seq, op, draw.choice([None, *range(1, 9)]), id_, "name", new, "hash", role))
    db = Snapshot(spark.createDataFrame(users, schemas.TYPED["users"]), None, None)
    requests = spark.createDataFrame(rows, "seq long, op string, actor_id long, id long, name string, email string, password_hash string, role string")

    def write(df, name):
        df.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    used = spark.createDataFrame([(99,)], "id long")
    decided = account_sequence.decide_account_sequence(db, requests, used, write).collect()
    want, _ = _account_loop({u[0]: [u[4], u[2]] for u in users}, decided)
    assert {r.seq: r.outcome for r in decided} == want
    assert {"applied", "conflict", "forbidden", "not_found", "invalid"} == set(want.values())
    assert any(r.op == "first_admin" and r.outcome == "applied" for r in decided)
    made = [r.new_id for r in decided if r.new_id is not None]
    assert len(set(made)) == len(made) and min(made) > 99


def _sorted_rows(spark, folder, table):
    return sorted(spark.read.parquet(os.path.join(folder, f"{table}.parquet")).dropDuplicates(["seq"]).collect(),
                  key=lambda r: r.seq)


def test_project_and_task_phases_match_a_sequential_loop(spark):
    folder = os.path.join(data_root(), "sf0.01")
    out = tempfile.mkdtemp(prefix="worklens-sequence-")
    got = {(r.table_name, r.seq): (r.outcome, r.id) for r in jobs.apply_change_sets(spark, folder, out_dir=out).collect()}

    stored = spark.read.parquet(os.path.join(folder, "users.parquet")).select("id", "email", "role")
    requests = spark.read.parquet(f"{out}/steps/accounts/requests").collect()
    boxes = stored.select("id", canonical_email(F.col("email")).alias("box"), "role").collect()
    want, accounts = _account_loop({a.id: [a.role, a.box] for a in boxes}, requests)
    assert {seq: got[("user_changes", seq)][0] for seq in want} == want

    users = spark.read.parquet(f"{out}/steps/accounts/users").collect()
    assert sorted((u.role, u.email) for u in users if u.id not in accounts) == sorted(map(tuple, (a for k, a in accounts.items() if k < 0)))
    assert {u.id: u.role for u in users if u.id in accounts} == {k: a[0] for k, a in accounts.items() if k > 0}
    roles = {u.id: u.role for u in users}
    projects = {p.id: p.owner_id for p in spark.read.parquet(f"{out}/steps/accounts/projects").collect()}

    def may_act(actor, owner):
        return actor in roles and (roles[actor] == "admin" or owner == actor)

    valid_p = {r.seq: r.is_valid for r in jobs.validate_project_changes(spark, folder).collect()}
    mark, made = spark.read.parquet(f"{out}/steps/used_ids/project").agg({"id": "max"}).first()[0], 0
    assert mark >= max(projects)
    for c in _sorted_rows(spark, folder, "project_changes"):
        if c.op == "insert":
            if not valid_p[c.seq]:
                want = ("invalid", None)
            elif c.actor_id not in roles:
                want = ("forbidden", None)
            else:
                made += 1
                projects[mark + made] = c.actor_id
                want = ("applied", mark + made)
        elif c.op in ("update", "delete"):
            if not valid_p[c.seq]:
                want = ("invalid", c.id)
            elif c.id not in projects:
                want = ("not_found", c.id)
            elif not may_act(c.actor_id, projects[c.id]):
                want = ("forbidden", c.id)
            else:
                want = ("applied", c.id)
                if c.op == "delete":
                    del projects[c.id]
        else:
            want = ("invalid", c.id)
        assert got[("project_changes", c.seq)] == want, (c, want)

    owners = {p.id: p.owner_id for p in spark.read.parquet(f"{out}/steps/projects/projects").collect()}
    assert owners == projects
    tasks = {t.id: t.project_id for t in spark.read.parquet(f"{out}/steps/projects/tasks").collect()}
    valid_t = {r.seq: r.is_valid for r in jobs.validate_task_changes(spark, folder).collect()}
    target = {r.seq: r.project_id for r in jobs.clean_task_changes(spark, folder).collect()}
    mark, made = spark.read.parquet(f"{out}/steps/used_ids/task").agg({"id": "max"}).first()[0], 0
    assert mark >= max(tasks)
    for c in _sorted_rows(spark, folder, "task_changes"):
        if c.op == "insert":
            pid = target[c.seq]
            if not valid_t[c.seq]:
                want = ("invalid", None)
            elif pid not in owners or not may_act(c.actor_id, owners[pid]):
                want = ("forbidden", None)
            else:
                made += 1
                tasks[mark + made] = pid
                want = ("applied", mark + made)
        elif c.op in ("update", "set_status", "delete"):
            if not valid_t[c.seq]:
                want = ("invalid", c.id)
            elif c.id not in tasks:
                want = ("not_found", c.id)
            elif tasks[c.id] not in owners or not may_act(c.actor_id, owners[tasks[c.id]]):
                want = ("forbidden", c.id)
            else:
                want = ("applied", c.id)
                if c.op == "delete":
                    del tasks[c.id]
        else:
            want = ("invalid", c.id)
        assert got[("task_changes", c.seq)] == want, (c, want)
    final = {t.id for t in spark.read.parquet(f"{out}/final/tasks").collect()}
    assert final == set(tasks)
