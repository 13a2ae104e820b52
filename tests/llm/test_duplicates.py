import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import WORDS, documents
from worklens.llm import passages
from worklens.llm.components import connected_components
from worklens.llm.line_dedup import line_bands, remove_repeated_lines, shingle_hashes
from worklens.llm.near_documents import near_duplicates
from worklens.llm.near_vectors import near_vectors
from worklens.llm.passages import duplicate_spans, passage_digests, texts_without_repeats


def grouped(links, ids):
    """Smallest id reachable, by a plain search."""
    near = {i: {i} for i in ids}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    out = {}
    for start in sorted(near):
        stack = [] if start in out else [start]
        while stack:
            i = stack.pop()
            if i not in out:
                out[i] = start
                stack += near[i]
    return out


def test_components_match_a_plain_search(spark):
    rng = random.Random(5)
    links = [(k, k + 1) for k in range(60)] + [(100, k) for k in range(101, 180)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]
    found = connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    expected = grouped(links, {i for a, b in links if a != b for i in (a, b)})
    assert {r["id"]: r["component"] for r in found} == expected
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_near_documents_match_all_pairs(spark):
    docs = documents(spark)
    sets = {}
    for row in docs.where("doc_id IS NOT NULL").collect():
        words = (row["text"] or "").encode().lower().split()
        sets[row["doc_id"]] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    expected = grouped(links, sets)
    for row in found:
        if row["doc_id"] is not None:
            assert (row["n_shingles"], row["component_id"]) == (len(sets[row["doc_id"]]), expected[row["doc_id"]])
            assert row["kept"] == (row["doc_id"] == row["component_id"])
    assert near_duplicates(docs.limit(0)).count() == 0


def test_passages_match_a_window_search(spark, monkeypatch):
    monkeypatch.setattr(passages, "_CHUNK_CHARS", 3000)
    monkeypatch.setattr(passages, "_BLOCK_CHARS", 5000)
    docs = documents(spark).where("doc_id IS NOT NULL")
    rows = [(r["doc_id"], (r["text"] or "").encode().split()) for r in docs.collect()]
    first = {}
    for i, words in rows:
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            first[window] = min(first.get(window, i), i)
    expected = []
    for i, words in rows:
        kept = [True] * len(words)
        for k in range(len(words) - 12):
            if first[tuple(words[k : k + 13])] < i:
                kept[k : k + 13] = [False] * 13
        left = [w for w, keep in zip(words, kept, strict=True) if keep]
        expected.append((i, len(words), len(words) - len(left), hashlib.sha256(b" ".join(left)).hexdigest()))
    assert sorted(map(tuple, passage_digests(docs).collect())) == sorted(expected)
    texts = {r["doc_id"]: r["text"] for r in texts_without_repeats(docs).collect()}
    assert texts[6] is None and texts[1] == "" and texts[3].encode().split() == rows[3][1]
    assert passage_digests(docs.limit(0)).count() == 0


def test_duplicate_spans_reach_to_the_end_of_their_last_window():
    assert duplicate_spans(np.array([0, 1, 1, 0, 0, 1], bool), 3) == [(1, 5), (5, 8)]


def test_lines_keep_their_first_copy(spark):
    line = "the ferry leaves the northern harbour every morning except on public holidays and during heavy storms in winter months"
    near = line.replace("heavy", "heavier")
    rows = [(1, f"alone here\n{line}\n\n{line}"), (2, f"{near}\nsecond text"), (3, line), (4, None), (5, ""), (None, line), (2, f"{near}\nsecond text")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    texts = {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in found}
    assert len(found) == len(rows)
    assert texts[1] == (f"alone here\n{line}\n", 4, 1)
    assert texts[2] == ("second text", 2, 1)
    assert texts[3] == ("", 1, 1)
    assert texts[4] == (None, 0, 0) and texts[5] == ("", 1, 0)


@pytest.mark.parametrize("spread", [0.05, 0.6])
def test_vectors_match_all_pairs(spark, monkeypatch, spread):
    from worklens.llm import near_vectors as module

    monkeypatch.setattr(module, "_CHUNK", 40)
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 16))
    vectors = (centres[rng.integers(0, 12, 150)] + spread * rng.normal(size=(150, 16))).astype(np.float32)
    vectors[7] = vectors[3]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(200, None), (201, [0.0] * 16), (202, [float("nan")] * 16), (203, [None] * 16), (204, [1.0])]
    found = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    expected = grouped(np.argwhere(linked).tolist(), range(150))
    for row in found:
        k = row["vec_id"]
        assert (row["n_links"], row["component_id"]) == ((linked[k].sum() - 1, expected[k]) if k < 150 else (0, k))


def test_vectors_are_linked_at_every_length(spark):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0, 2.1]), (4, [1.0, 2.0, 0.0]), (5, [2.0, 4.0, 0.1]), (6, [0.0, 0.0, 1.0]), (7, [3.0]), (8, [3.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(table).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (2, 1), 4: (1, 4), 5: (1, 4), 6: (0, 6), 7: (1, 7), 8: (1, 7)}
    assert near_vectors(table.where("vec_id < 0")).collect() == []


def test_vectors_are_not_shuffled_for_each_comparison(spark, monkeypatch):
    from worklens.llm import near_vectors as module

    plans, write = [], module.saved

    def saved(df, job):
        if df.columns == ["id", "links", "peer"]:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, job)

    monkeypatch.setattr(module, "saved", saved)
    monkeypatch.setattr(module, "_CHUNK", 10)
    rows = [(k, [1.0, k / 1000]) for k in range(100)]
    found = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert {(r["n_links"], r["component_id"]) for r in found} == {(99, 0)}
    assert len(plans) == 1 and "Exchange" not in plans[0]


def test_shingles_of_a_line_begin_at_every_character(spark):
    texts = ["one two three", "short", "日本語😀 の長い行です", "a" * 40]
    runs = [{t[k : k + 9] for k in range(max(1, len(t) - 8))} for t in texts]
    lines = spark.createDataFrame([(t, [r.encode("utf-32-be") for r in sorted(own)]) for t, own in zip(texts, runs, strict=True)], "line string, runs array<binary>")
    expected = F.sort_array(F.transform("runs", lambda run: F.xxhash64(run)))
    assert lines.where(shingle_hashes("line") == expected).count() == len(texts)


def test_near_lines_share_a_band(spark):
    # 200 lines of 120 to 430 letters, each with a copy that has another letter in the middle or two more at the end.
    letters = random.Random(1)
    lines = ["".join(letters.choices("abcdefghijklmnopqrstuvwxyz", k=120 + k * 31 % 311)) for k in range(200)]
    near = [t[: len(t) // 2] + "#" + t[len(t) // 2 + 1 :] if k % 2 else t + "##" for k, t in enumerate(lines)]
    rows = [(k, t) for k, t in enumerate(lines)] + [(1000 + k, t) for k, t in enumerate(near)] + [(0, lines[0])]
    frame = line_bands(spark.createDataFrame(rows, "id bigint, line string"))
    assert "lambdafunction" not in frame._jdf.queryExecution().optimizedPlan().toString()
    found = {r["id"]: r for r in frame.collect()}
    assert len(found) == 400 and {k for k, r in found.items() if r["copies"] != 1} == {0}
    assert all(set(found[k]["bands"]) & set(found[1000 + k]["bands"]) for k in range(200))
    assert len({band for k in range(200) for band in found[k]["bands"]}) > 1700


def test_lines_that_only_begin_alike_both_stay(spark):
    # Made up for the test: unspaced lines, addresses and dates with the same first nine characters.
    pairs = [
        ("東京都の天気予報は明日の朝から晴れるでしょう", "東京都の天気予報で大雪の注意が出されました"),
        ("https://www.example.org/harbour/ferries", "https://www.example.org.invalid/a/list/of/garden/plants"),
        ("2024-01-02", "2024-01-0356789"),
    ]
    rows = [(k, line) for k, line in enumerate(line for pair in pairs for line in pair)]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {(r["doc_id"], r["text"]) for r in found} == set(rows)


def test_near_lines_are_judged_on_all_their_characters(spark):
    # The long words differ from their tenth character on, or only in one letter.
    long = "".join(WORDS)
    rows = [(1, long), (2, long[:-1] + "x"), (3, long[:9] + long[:8:-1])]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r["doc_id"]: r["n_removed"] for r in found} == {1: 0, 2: 1, 3: 0}
