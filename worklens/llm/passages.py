"""Remove passages that an earlier document already has.

Every window of 13 words is looked up by itself in an index of the windows of all
documents. Words in a window that a document with a smaller id also has are removed.

The index holds window keys in blocks of bounded size. A key is sent
once for each chunk of documents that has it, however many do, and an answer goes
back only where a smaller document lies in another chunk. So a passage shared by a
third of all documents costs one entry a chunk.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from worklens.llm.words import covered, window_keys, word_keys, words_of

WINDOW = 13
_CHUNK_CHARS = 8_000_000
_BLOCK_CHARS = 24_000_000
_LAST = np.iinfo(np.int64).max


def _documents(table: pa.Table, size: int):
    """Id, words and window keys of each document, smallest id first; a null id counts as the largest."""
    ids = table.column("doc_id").fill_null(_LAST).to_numpy()
    texts = table.column("text")
    for k in np.argsort(ids, kind="stable").tolist():
        words = words_of(texts[k].as_py())
        yield k, int(ids[k]), words, window_keys(word_keys(words), size)


def _first_owners(ids: list[int], keys: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the smallest id that has each; ``ids`` ascend."""
    found, first = np.unique(np.concatenate([*keys, np.empty(0, np.uint64)]), return_index=True)
    return found, np.repeat(np.array(ids, np.int64), [len(k) for k in keys])[first]


def duplicate_spans(found: np.ndarray, size: int) -> list[tuple[int, int]]:
    """Factors as (first word, word after the last) from ``found``, which tells for each window if it is copied."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], found.astype(np.int8), [0]])))
    return [(int(a), int(b) + size - 1) for a, b in edges.reshape(-1, 2)]


def remove_repeated_passages(docs: DataFrame, finish, columns: str, size: int = WINDOW, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, the columns in ``carried`` and the values of ``finish(text, words, kept)`` for every row of ``docs``.

    ``kept`` marks the words outside duplicate spans, and ``columns`` names and types
    what ``finish`` returns. Windows are judged on the texts as given. Rows with equal
    ids do not count as earlier than each other; null texts have no words.
    """
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    chunks, blocks = chars // _CHUNK_CHARS + 1, chars // _BLOCK_CHARS + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    dealt = docs.select(F.col("doc_id").cast("bigint"), "text", *carried).withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")
    ).repartition(chunks, "chunk")

    def index(key, table):
        """Each distinct window key of a chunk, with its first document, to the key's block."""
        ids, keys = [], []
        for _, doc_id, _, own in _documents(table, size):
            ids.append(doc_id)
            keys.append(np.unique(own))
        found, owner = _first_owners(ids, keys)
        block = (found % np.uint64(blocks)).astype(np.int64)
        order = np.lexsort((owner, block))
        found, owner, block = found[order], owner[order], block[order]
        starts = np.flatnonzero(np.diff(block, prepend=-1))
        rows = []
        for a, b in zip(starts.tolist(), [*starts[1:].tolist(), len(block)], strict=False):
            first = np.flatnonzero(np.diff(owner[a:b], prepend=owner[a] - 1))
            counts = np.diff(first, append=b - a)
            rows.append((int(block[a]), key[0].as_py(), found[a:b].tobytes(), owner[a:b][first].tobytes(), counts.astype(np.int32).tobytes()))
        kinds = [pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
        return pa.table([pa.array([r[k] for r in rows], t) for k, t in enumerate(kinds)], ["block", "chunk", "keys", "owners", "counts"])

    def answer(table):
        """For each chunk the keys of this block that start in a smaller document elsewhere."""
        keys = [np.frombuffer(k.as_py(), np.uint64) for k in table.column("keys")]
        owners = [
            np.repeat(np.frombuffer(o.as_py(), np.int64), np.frombuffer(c.as_py(), np.int32))
            for o, c in zip(table.column("owners"), table.column("counts"), strict=True)
        ]
        lengths = [len(k) for k in keys]
        flat, owner = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(flat, kind="stable")
        starts = np.flatnonzero(np.diff(flat[order], prepend=flat[order][:1] + np.uint64(1))) if len(flat) else order
        later = np.zeros(len(flat), bool)
        if len(flat):
            smallest = np.minimum.reduceat(owner[order], starts)
            later[order] = owner[order] > np.repeat(smallest, np.diff(starts, append=len(flat)))
        parts = np.split(later, np.cumsum(lengths)[:-1])
        back = [k[p].tobytes() for k, p in zip(keys, parts, strict=True)]
        return pa.table([table.column("chunk"), pa.array(back, pa.binary())], ["chunk", "keys"])

    def judge(texts, answers):
        foreign = np.sort(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(k.as_py(), np.uint64) for k in answers.column("keys"))]))
        documents = list(_documents(texts, size))
        known, owner = _first_owners([d[1] for d in documents], [d[3] for d in documents])
        rows = [()] * len(documents)
        for k, doc_id, words, keys in documents:
            found = np.zeros(len(keys), bool)
            if len(keys):
                found = owner[np.searchsorted(known, keys)] < doc_id
                if len(foreign):
                    found |= foreign[np.minimum(np.searchsorted(foreign, keys), len(foreign) - 1)] == keys
            gone = covered(np.flatnonzero(found), size, len(words))
            rows[k] = finish(texts.column("text")[k].as_py(), words, ~gone)
        kinds = {"bigint": pa.int64(), "string": pa.string()}
        made = [pa.array([r[k] for r in rows], kinds[c.split()[1]]) for k, c in enumerate(columns.split(", "))]
        kept = ["doc_id", *carried]
        return pa.table([*(texts.column(c) for c in kept), *made], [*kept, *(c.split()[0] for c in columns.split(", "))])

    schema = StructType([dealt.schema["doc_id"], *(dealt.schema[c] for c in carried), *StructType.fromDDL(columns).fields])
    sent = dealt.groupBy("chunk").applyInArrow(index, "block int, chunk int, keys binary, owners binary, counts binary")
    answers = sent.groupBy("block").applyInArrow(answer, "chunk int, keys binary")
    judged = dealt.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(judge, schema)
    return judged.withColumn("doc_id", F.col("doc_id").cast(kind))


def _digest(text: str | None, words: list[bytes], kept: np.ndarray) -> tuple[int, int, str]:
    left = [words[k] for k in np.flatnonzero(kept)]
    return len(words), len(words) - len(left), hashlib.sha256(b" ".join(left)).hexdigest()


def passage_digests(docs: DataFrame) -> DataFrame:
    """Per document: words, words removed, and SHA-256 of the kept words joined by spaces."""
    return remove_repeated_passages(docs, _digest, "n_words bigint, n_removed bigint, kept_sha256 string")


def _cut(text: str | None, words: list[bytes], kept: np.ndarray) -> tuple[str | None]:
    """The text without its removed words; the white space around kept words stays."""
    if text is None or kept.all():
        return (text,)
    raw, at, out = text.encode("utf-8", "surrogatepass"), 0, []
    for word, keep in zip(words, kept.tolist(), strict=True):
        begin = raw.index(word, at)
        end = begin + len(word)
        if keep:
            out.append(raw[at:end])
        elif b"\n" in raw[at:begin]:
            out.append(b"\n")
        at = end
    return (b"".join(out).decode("utf-8", "surrogatepass").strip(),)


def texts_without_repeats(docs: DataFrame, carried: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``text`` without passages that an earlier document has, and the columns in ``carried``."""
    return remove_repeated_passages(docs, _cut, "text string", carried=carried)
