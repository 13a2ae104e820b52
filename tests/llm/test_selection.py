"""Ranking, resampling and mixing of documents, against plain versions over small made-up tables."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, sentence
from worklens.llm.lexical_search import LEAF, BallTree, Items, rank_documents
from worklens.llm.mixing import mix_sources, route_words, source_targets
from worklens.llm.resampling import highest_ranks, resample


def terms(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def items(spark):
    """Texts to look for, with copies, a null, an empty one, unknown terms and other letters."""
    texts = [sentence(1, 30), sentence(3, 300), None, "", "nowhere", "École 日本 ONE one", "x", sentence(9, 5)]
    return spark.createDataFrame([(k, text, "clash") for k, text in enumerate(texts)] + [(0, texts[0], "again")], "item_id bigint, text string, score string")


def test_search_matches_scores_of_all_documents(spark):
    docs = documents(spark)
    held = [(r["doc_id"], Counter(terms(r["text"]))) for r in docs.collect()]
    held = [(d, c) for d, c in held if c]
    count, total = len(held), sum(sum(c.values()) for _, c in held)
    holding = Counter(t for _, c in held for t in c)
    expected = []
    for item_id, text, _ in items(spark).dropDuplicates(["item_id"]).collect():
        scored = []
        for doc_id, own in held:
            length = 10 + 90 * sum(own.values()) * count // total
            shared = [(math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))), own[t]) for t in set(terms(text)) if t in own]
            score = sum(w * (1_000_000_000 * n // (1000 * n + 8 * length)) for w, n in shared)
            scored += [(-score, doc_id is None, doc_id)] if score else []
        best = sorted(scored, key=lambda s: (s[0], s[1], s[2] or 0))[:10]
        expected += [(item_id, k, d, -s) for k, (s, _, d) in enumerate(best, 1)]
    found = [tuple(r) for r in rank_documents(docs, items(spark)).collect()]
    assert sorted(found, key=lambda r: r[:2]) == expected
    assert rank_documents(docs.limit(0), items(spark)).count() == 0
    assert rank_documents(docs, items(spark).limit(0)).count() == 0


def test_ball_tree_finds_the_best_and_skips_far_leaves():
    rng = np.random.default_rng(3)
    groups, width = 16, 160
    columns = [np.sort(rng.choice(10, 6, replace=False)) + 10 * (k % groups) for k in range(4 * groups * LEAF)]
    columns += columns[:100]
    values = rng.integers(1, 1_000_000, (len(columns), 6))
    values[-100:] = values[:100]
    searched = Items([np.arange(10 * k, 10 * k + 10) for k in range(groups)], rng.integers(0, 9000, width))
    tree = BallTree(np.arange(len(columns)), np.full(len(columns), 6), np.concatenate(columns), values.ravel(), searched)
    opened = Counter()
    tree.leaves = type("Opened", (dict,), {"__getitem__": lambda self, node: (opened.update([node]), dict.__getitem__(self, node))[1]})(tree.leaves)
    for item in range(groups):
        best = []
        tree.search(item, best, 10)
        weights = searched.vector(item)
        scores = [(int(weights[c] @ v), -k) for k, (c, v) in enumerate(zip(columns, values, strict=True))]
        assert sorted(best) == sorted(s for s in scores if s[0] > 0)[-10:]
    assert sum(opened.values()) < groups * len(tree.leaves) / 2


def test_resampling_matches_a_plain_version(spark):
    docs, target = documents(spark), items(spark)

    def buckets(text):
        own = terms(text)
        return [crc32(f.encode()) % 10_000 for f in own + [f"{a} {b}" for a, b in zip(own, own[1:], strict=False)]]

    rows = docs.collect()
    ours, theirs = Counter(b for r in rows for b in buckets(r["text"])), Counter(b for r in target.collect() for b in buckets(r["text"]))
    all_ours, all_theirs = sum(ours.values()) + 10_000, sum(theirs.values()) + 10_000
    expected = {}
    for row in rows:
        own = buckets(row["text"])
        gains = [math.floor(1000 * math.log((theirs[b] + 1) * all_ours / ((ours[b] + 1) * all_theirs))) for b in own]
        weight = sum(gains) // len(gains) if gains else 0
        drawn = int(hashlib.sha256(f"7:{'' if row['doc_id'] is None else row['doc_id']}".encode()).hexdigest()[:8], 16)
        expected[row["doc_id"]] = len(own), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2**32)))
    long = sorted(((-expected[r["doc_id"]][2], r["doc_id"] is None, r["doc_id"]) for r in rows if len(terms(r["text"])) >= 20))
    found = resample(docs, target, percent=50).collect()
    assert len(found) == len(rows)
    assert all((r["n_features"], r["weight"], r["score"]) == expected[r["doc_id"]] for r in found)
    assert sorted((r["rank"], r["doc_id"]) for r in found if r["rank"]) == [(k, d) for k, (_, _, d) in enumerate(long[: len(long) // 2], 1)]
    assert resample(docs.limit(0), target).count() == 0
    assert resample(docs, target.limit(0)).count() == len(rows)


def test_ranks_are_exact_over_many_segments(spark):
    rng = random.Random(4)
    rows = [(k, rng.choice([7, 7, rng.randrange(1000)])) for k in range(3000)]
    table = spark.createDataFrame(rows, "doc_id bigint, score bigint").repartition(7)
    found = highest_ranks(table, 40, segment_rows=150).collect()
    best = [d for d, _ in sorted(rows, key=lambda r: (-r[1], r[0]))[:1200]]
    assert len(found) == 3000 and {r["doc_id"]: r["rank"] for r in found if r["rank"]} == {d: k for k, d in enumerate(best, 1)}


def test_targets_stop_at_what_sources_can_repeat():
    found = source_targets({"b": 100, "a": 10, None: 500, "c": 390}, 1500, (3, 1, 2), 2)
    # In order a, b, c and the nameless one weigh 3, 1, 2 and 3: a stops at 20, c at 780 once b has stopped at 200.
    assert found == pytest.approx({"a": 20, "b": 200, "c": 512, None: 768})
    assert source_targets({}, 0, (3, 1, 2), 2) == {} and source_targets({"a": 0}, 0, (1,), 2) == {"a": 0}


def test_words_are_repeated_only_where_no_fresh_ones_are_left():
    flow = route_words({("a",): 10, ("a", "b"): 10, ("b",): 2}, {"a": 15, "b": 8}, 2)
    assert {s: sum(f.get(s, 0) for f in flow.values()) for s in "ab"} == {"a": 15, "b": 8}
    # 22 words are there and 23 are asked for: one is repeated.
    assert sum(max(0, sum(flow[p].values()) - size) for p, size in {("a",): 10, ("a", "b"): 10, ("b",): 2}.items()) == 1
    assert route_words({("a",): 3}, {"a": 100}, 2) == {("a",): {"a": 6}}


def test_mix_gives_each_source_its_target(spark, monkeypatch):
    monkeypatch.setattr("worklens.llm.mixing.STRETCH", 40)
    rng = random.Random(8)
    rows = [(k, sentence(k, rng.randrange(1, 60)), rng.choice([["a"], ["b", "a"], ["b"], ["c", None], [None], ["a"]])) for k in range(400)]
    rows += [(400, None, ["a"]), (401, " \n", ["b"]), (402, "no source", None), (403, "no source", []), (None, "no id", ["b", "b"]), (5, *rows[5][1:])]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, sources array<string>").withColumn("size", F.lit("clash"))
    found = mix_sources(docs, F.col("sources"), percent=100).collect()
    assert len(found) == len(rows)
    given, targets = Counter(), {}
    for row in found:
        assert sum(t["words"] for t in row["taken"]) <= 2 * row["size"]
        assert {t["source"] for t in row["taken"]} == set(row["sources"])
        for part in row["taken"]:
            given[part["source"]] += part["words"]
            targets[part["source"]] = part["target"]
    assert given == {s: round(t) for s, t in targets.items()}
    assert Counter(map(str, found)) == Counter(map(str, mix_sources(docs.repartition(5), F.col("sources"), percent=100).collect()))
    assert mix_sources(docs.limit(0), F.col("sources")).count() == 0
