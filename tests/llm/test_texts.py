import base64
import hashlib
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, sentence
from worklens.llm.archives import normalise_archives, read_archives, records_of, write_archives
from worklens.llm.bpe import WordBpe, encode_and_decode
from worklens.llm.packing import pack_documents, plan_packing
from worklens.llm.quality_model import fit_quality_model, score_quality
from worklens.llm.quality_rules import apply_quality_rules, fit_quality_trees, fit_trees
from worklens.llm.queries import tokenizer_file
from worklens.llm.render import page_text, visible_text
from worklens.llm.tables import saved
from worklens.llm.tokens import PieceEncoder, load_tokenizer

ODD = ["", "a  b", " lead", "trail ", "x\x1cy \x1f", "\x85a b", "aaaa aaaaaa AAAA'S", "<|endoftext|>a b<|endoftext|>", "ΑΣ İ ß ﬁ", "é ́x", "日本語 12３ ²", "a\n\n b\t"]


def test_encoders_match_the_tokenizers_library():
    for name, encode in (("byte_bpe_50k.json", lambda d: map(PieceEncoder(d).encode, ODD)), ("word_bpe_49k.json", lambda d: WordBpe(d).encode(ODD))):
        definition = tokenizer_file(name)
        library = load_tokenizer(definition)
        for text, ids in zip(ODD, encode(definition), strict=True):
            assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_decoding_matches_the_tokenizers_library(spark):
    definition = tokenizer_file("word_bpe_49k.json")
    library = load_tokenizer(definition)
    docs = documents(spark)
    rows = encode_and_decode(docs, definition).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row["decoded"] == library.decode(np.frombuffer(row["ids"], "<u4").tolist(), skip_special_tokens=False)


def test_packing_keeps_every_token_in_its_place(spark):
    definition = tokenizer_file("byte_bpe_50k.json")
    library = load_tokenizer(definition)
    docs = documents(spark).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"])
    rows = pack_documents(docs, definition, length=128).collect()
    texts, sequences = {}, {}
    for row in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(row["ids"], "<u4").tolist()
        assert row["start"] == len(texts.setdefault(row["doc_id"], [])) and row["length"] == len(ids) <= 128
        assert row["piece"] == 0 or len(ids) == 128
        texts[row["doc_id"]] += ids
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], len(ids)))
    assert texts == {r["doc_id"]: [*library.encode(r["text"] or "", add_special_tokens=False).ids, 0] for r in docs.collect()}
    for places in sequences.values():
        ends = [a + n for a, n in sorted(places)]
        assert [a for a, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert pack_documents(docs.limit(0), definition).count() == 0


@pytest.mark.parametrize("count", [0, 1, 3000])
def test_packing_plan_uses_every_piece_and_little_space(count):
    sizes = np.clip(np.random.default_rng(2).lognormal(4, 1, count).astype(int), 1, 256)
    histogram = dict(zip(*(x.tolist() for x in np.unique(sizes, return_counts=True)), strict=True))
    plan = plan_packing(histogram, 256)
    used = {}
    for lengths, times in plan:
        assert sum(lengths) <= 256
        for n in lengths:
            used[n] = used.get(n, 0) + times
    assert used == histogram
    assert sum(times for _, times in plan) <= -(-sizes.sum() // 256) + 2


def test_archives_round_trip(spark, tmp_path):
    rows = [(1, "http://a/", "<p>é</p>"), (2, None, "x\r\n\r\ny\r\n"), (3, "http://c/ d", "<p>é</p>"), (4, "u", None), (5, "u", ""), (6, "u", "z" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    write_archives(pages, f"{tmp_path}/streams", partial(saved, job="archives"))
    index = normalise_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/records").toPandas()
    found = {int(r["record_id"]): r for r in read_archives(spark, f"{tmp_path}/records").collect()}
    for page, _, html in rows:
        raw = (html or "").encode()
        source = max(p for p, _, other in rows if (other or "") == (html or ""))
        row = found[page]
        assert row["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode() and row["payload_bytes"] == len(raw)
        assert (row["record_type"], row["refers_to"]) == (("response", None) if source == page else ("revisit", str(source)))
        assert row["payload"] == (raw if source == page else None)
    # Each indexed stretch of an archive is one record by itself.
    import gzip

    for row in index.itertuples():
        with open(row.archive, "rb") as file:
            file.seek(row.offset)
            member = gzip.decompress(file.read(row.length))
        assert [f["warc-record-id"] for f, _, _ in records_of(member.split(b"\r\n\r\n"))] == [f"<urn:page:{row.record_id}>"]


def test_archives_of_no_pages_are_empty(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    write_archives(pages, f"{tmp_path}/streams", partial(saved, job="archives"))
    assert normalise_archives(spark, f"{tmp_path}/streams", f"{tmp_path}/records").collect() == []
    assert read_archives(spark, f"{tmp_path}/records").collect() == []


def test_pages_are_laid_out():
    html = "<title>no</title><p>Two <b>words<p>next<ul><li>a<li>b<ol><li>c</ol></ul><table><tr><th>Name<th>N<tr><td>pie<td>3</table><div hidden>no</div>end"
    assert page_text(html) == "Two words\n\nnext\n\n- a\n- b\n  1. c\n\nName  N\npie   3\n\nend"
    assert page_text(None) == page_text("") == ""
    assert page_text("<div>" * 3000 + "deep<![odd]>") == "deep"


def test_all_visible_text_is_kept():
    assert page_text("<p>a</p><table>one<tbody>two <b>three</b><tr>four<td>cell</table>end") == "a\n\nonetwo threefour\n\ncell\n\nend"
    assert page_text("<table><tr><b>bold<td>x<td>y</table>") == "bold\n\nx  y"
    assert page_text("<table><tr><td><table>inner<tr><td>x</table></table>") == "inner\nx"
    assert page_text("<svg><title>no</title><defs/><desc>no</desc><text>Up</text><text>Down</text></svg> <math><mi>x</mi><mo>=</mo><mn>2</mn></math>") == "Up Down x=2"
    assert page_text("<head><title>no</title>\n<meta name=a>Hello <b>you</b><p>next") == "Hello you\n\nnext"
    assert page_text("<head><style>no</style><a href=x>link</a> text<div>block</div>") == "link text\nblock"


@pytest.mark.parametrize("depth", [0, 198, 199, 200, 205, 20_000])
def test_hidden_parts_stay_hidden_at_any_depth(depth):
    hidden = "<script>no</script><style>no</style><div hidden>no<p>no</p>no</div><i style='visibility:hidden'>no<p>no</p>no</i>"
    page = "<div>" * depth + f"a {hidden} b<p>c <b>d</b> e</p><ul><li>f<li>g<p>h</p></ul><div style='display:none'><table><tr><td>no</table></div><img alt=i>"
    text = page_text(page)
    assert "no" not in text
    assert text.split() == "a b c d e - f - g h i".split()
    assert "c d e" in text.split("\n")


def test_only_values_that_browsers_show_are_text():
    # The values are made up for the test.
    unseen = "".join(f"<input type={kind} value=no>" for kind in ("password", "Checkbox", "radio", "file", "range", "color", "hidden", "image"))
    assert page_text(unseen + "<input value=a> <input type=submit value=b> <input type=image alt=c value=no>") == "a b c"


def test_lists_count_from_any_number():
    assert page_text("<ol start=1998><li>a<li>b<li value=3000>c</ol>") == "1998. a\n1999. b\n3000. c"
    assert page_text("<ol start=-1><li>a<li>b<li>c</ol>") == "-1. a\n0. b\n1. c"
    assert page_text("<ol start=x><li>a</ol><ul><li value=4>b</ul>") == "1. a\n\n- b"


def test_pages_table(spark):
    pages = spark.createDataFrame([(1, None, None, 0), (1, "u", "<p>x", 1)], "page_id bigint, url string, html string, text int")
    assert sorted(r["text"] for r in visible_text(pages).collect()) == ["", "x"]


def quality_tables(spark):
    """Plain prose, labelled 1, and shouted symbols, labelled 0; made up for the test."""
    rows = [(k, sentence(k, 80) if k % 2 else " ".join(f"{w.upper()}$$#" for w in sentence(k, 80).split())) for k in range(300)]
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id bigint, text string")
    return docs, docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))


def test_quality_is_learned_and_held_out_rows_are_right(spark):
    docs, labels = quality_tables(spark)
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, fit_quality_model(docs, labels)).collect()}
    rules = {r["doc_id"]: r["kept"] for r in apply_quality_rules(docs, fit_quality_trees(docs, labels)).collect()}
    assert all((scores[k] >= 0.5) == rules[k] == bool(k % 2) for k in range(200, 300))
    assert 0 <= scores[900] == scores[901] <= 1 and not rules[900] and not rules[901]
    nothing = fit_quality_model(docs, labels.limit(0))
    assert score_quality(docs, nothing).where("score = 0.5").count() == docs.count()


def test_constrained_features_never_raise_the_score():
    rng = np.random.default_rng(4)
    rows = rng.random((2000, 3))
    labels = (rows[:, 0] + 0.5 * np.sin(9 * rows[:, 1]) + 0.3 * rng.random(2000) < 0.9).astype(float)
    trees = fit_trees(rows, labels, falling=[0])
    probe = np.repeat(rng.random((50, 3)), 40, axis=0)
    probe[:, 0] = np.tile(np.linspace(0, 1, 40), 50)
    assert (np.diff(trees.score(probe).reshape(50, 40), axis=1) <= 1e-12).all()


