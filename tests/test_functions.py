"""Column functions on small made-up values, including odd ones."""

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from tests.conftest import data_root
from worklens.functions.emails import canonical_email, is_strict_email, is_valid_email
from worklens.functions.isodates import parse_iso_datetime
from worklens.functions.passwords import policy_violations
from worklens.functions.text import escape_html, integer_of, trim_white, utf16_length
from worklens.functions.web import is_metered, origin_allowed
from worklens.plans import jobs


def _one(spark, values, expr, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_email_rules(spark):
    # made-up addresses
    values = ["A.B+x@GMail.com", "a@googlemail.com", "x+1@outlook.com", "y-2@yahoo.com", " p@q.com", "a@b", "a@@b.com",
              "é@exämple.fr", None, "a@b.c", "a.@b.com"]
    assert _one(spark, values, is_valid_email) == [True, True, True, True, False, False, False, True, False, False, True]
    assert _one(spark, values, is_strict_email) == [True, True, True, True, False, False, False, True, False, False, False]
    canon = _one(spark, values[:4], canonical_email)
    assert canon == ["ab@gmail.com", "a@gmail.com", "x@outlook.com", "y@yahoo.com"]
    # laws: letter case never matters and canonicalising twice changes nothing
    assert _one(spark, [v.upper() for v in values[:4]], canonical_email) == canon
    assert _one(spark, canon, canonical_email) == canon


def test_iso_dates(spark):
    values = ["2025-01-08", "2025-01-09T17:00:00.000Z", "2025-01-09T17:00+02:00", "2024-02-30", "2025-13-01",
              "2025-01-09 17:00", "20250109", "2025-01-09T25:00", None, "2024-02-29T23:59:59.500Z", "2024-02-29T23:59:59.5Z"]
    got = _one(spark, values, parse_iso_datetime)
    assert got == [
        dt.datetime(2025, 1, 8), dt.datetime(2025, 1, 9, 17), dt.datetime(2025, 1, 9, 15), None, None, None, None,
        None, None, dt.datetime(2024, 2, 29, 23, 59, 59, 500000), None,
    ]


def test_text_helpers(spark):
    values = ["  a b\t", " x　", "", None, "<a href=\"x\">&lt;'</a>"]
    assert _one(spark, values, trim_white) == ["a b", "x", "", None, values[4]]
    escaped = _one(spark, values[4:], escape_html)[0]
    assert escaped == "&lt;a href=&quot;x&quot;&gt;&amp;lt;&#39;&lt;/a&gt;"
    undone = escaped.replace("&#39;", "'").replace("&quot;", '"').replace("&gt;", ">").replace("&lt;", "<").replace("&amp;", "&")
    assert undone == values[4]
    assert _one(spark, ["ab", "😀", None], utf16_length) == [2, 2, None]
    assert _one(spark, ["12", "+7", "-3", " 1", "1e3", "", None], integer_of) == [12, 7, -3, None, None, None, None]


def test_request_rules(spark):
    urls = ["/api/tasks", "/api/a.js?v=1", "/api/x.js\n", "/API/tasks", "/api/logo.svg", "/apiary", None]
    assert _one(spark, urls, is_metered) == [True, True, True, False, False, True, False]
    origins = [None, "", "http://localhost:3000", "https://10.4.2.9:8443", "http://172.32.0.1", "HTTP://LOCALHOST",
               "null", "http://localhost/", "http://192.168.1.20"]
    assert _one(spark, origins, origin_allowed) == [True, True, True, True, False, False, False, False, True]


def test_password_policy(spark):
    # made-up candidate passwords
    got = _one(spark, ["abc", "abcdefgh1!", "ABCDEFGH1", "12345678!", "abcdefgh1~"], policy_violations)
    assert got == [["too_short", "no_digit", "no_symbol"], [], ["no_symbol"], ["no_letter"], ["no_symbol"]]


def test_overview_json_round_trip(spark):
    out = tempfile.mkdtemp(prefix="worklens-json-")
    table = jobs.export_overview_json(spark, os.path.join(data_root(), "sf0.01"), out_dir=out)
    docs = {}
    for name in os.listdir(f"{out}/json"):
        if name.startswith("part-"):
            with open(f"{out}/json/{name}", encoding="utf-8") as fh:
                for line in fh:
                    doc = json.loads(line)
                    docs[doc["viewer_id"]] = doc["report"]
    rows = {r.viewer_id: json.loads(r.report) for r in table.collect()}
    assert docs == rows
    roles = {r.id: r.role for r in spark.read.parquet(os.path.join(data_root(), "sf0.01", "users.parquet")).collect()}
    for viewer, report in docs.items():
        keys = list(report)
        assert keys == (["users", "projects", "tasks"] if roles[viewer] == "admin" else ["projects", "tasks"])
        assert isinstance(report["tasks"]["recentActivity"], list)
