"""Byte-pair encoding with word ends, many words at a time in numpy.

The symbols of a batch of words stand in one flat array. Each round looks every
neighbouring pair up by binary search among the sorted keys of known merges and
applies, in every word at once, the merge of lowest rank. Words are cut, composed
and lower-cased as the tokenizer file's own rules say.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from worklens.llm.tokens import byte_letters

_END = "</w>"
_NEVER = np.iinfo(np.int64).max
_REMEMBERED = 600_000
#: Separators that Python counts as white space and the tokenizer does not.
_CONTROLS = regex.compile("[\x1c-\x1f]")
_SPACES = regex.compile(r"\p{White_Space}+")


class WordBpe(dict):
    """Remembers for each run of non-space characters its ids as an array."""

    def __init__(self, definition: str):
        super().__init__()
        rules = json.loads(definition)
        vocab, merges = rules["model"]["vocab"], rules["model"]["merges"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in merges]
        self.special = {t["content"]: t["id"] for t in rules["added_tokens"]}
        self.width = max([*vocab.values(), *self.special.values()]) + 1
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        letters = {b: c for c, b in byte_letters().items()}
        self.inner = np.array([vocab[letters[b]] for b in range(256)], np.int64)
        self.last = np.array([vocab[letters[b] + _END] for b in range(256)], np.int64)
        self.names = np.full(self.width, "", object)
        for token, k in [*vocab.items(), *self.special.items()]:
            self.names[k] = token
        split = next(p["pattern"]["Regex"] for p in rules["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.words = regex.compile(split.replace(r"\s", r"\p{White_Space}"))
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many words in one array, and how many each word has."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        flat = np.frombuffer(b"".join(words), np.uint8)
        symbols = self.inner[flat]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[flat[ends]]
        owner = np.repeat(np.arange(len(words)), lengths)
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols) > 1:
            pairs = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            rank = np.where((self.keys[at] == pairs) & (owner[:-1] == owner[1:]), self.ranks[at], _NEVER)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.minimum.reduceat(np.append(rank, _NEVER), starts)
            sizes = np.diff(starts, append=len(owner))
            each = np.repeat(lowest, sizes)
            going = each < _NEVER
            hits = np.flatnonzero((rank == each[:-1]) & going[:-1])
            if len(hits):
                # Of overlapping pairs (one symbol three times) only every other one merges.
                run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
                begun = np.repeat(hits[run], np.diff(run, append=len(hits)))
                hits = hits[(hits - begun) % 2 == 0]
                symbols[hits] = self.merged[rank[hits]]
            done.append((owner[~going], symbols[~going]))
            going[hits + 1] = False
            symbols, owner = symbols[going], owner[going]
        done.append((owner, symbols))
        owner, symbols = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.bincount(owner, minlength=len(words))

    def learn(self, runs: list[str]) -> None:
        """Encode runs of non-space characters and remember them."""
        parts: list[tuple[int, bytes | int]] = []
        for k, run in enumerate(runs):
            for text in self.marks.split(run) if "<|" in run else [run]:
                if text in self.special:
                    parts.append((k, self.special[text]))
                    continue
                text = unicodedata.normalize("NFC", text)
                # One character at a time: a capital sigma has one lower-case form here.
                text = text.lower() if "Σ" not in text else "".join(map(str.lower, text))
                parts += [(k, word.encode("utf-8", "surrogatepass")) for word in self.words.findall(text)]
        words = [w for _, w in parts if isinstance(w, bytes)]
        ids, counts = self.merge(words) if words else (np.empty(0, np.int64), np.empty(0, np.int64))
        ids = ids.astype("<u4").tobytes()
        found = [b""] * len(runs)
        ends = iter((4 * np.cumsum(counts)).tolist())
        start = 0
        for k, word in parts:
            if isinstance(word, bytes):
                end = next(ends)
                found[k] += ids[start:end]
                start = end
            else:
                found[k] += word.to_bytes(4, "little")
        self.update(zip(runs, found, strict=True))

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Each whole text's ids as little-endian unsigned 32-bit integers; null counts as empty."""
        cut = [(_SPACES.split(t) if _CONTROLS.search(t) else t.split()) if t else [] for t in texts]
        fresh = list({run for runs in cut for run in runs if run not in self})
        if len(self) + len(fresh) > _REMEMBERED:
            self.clear()
            fresh = list({run for runs in cut for run in runs})
        self.learn(fresh)
        return [b"".join(map(self.__getitem__, runs)) for runs in cut]

    def decode(self, ids: bytes) -> str:
        """The tokens' own text with one space between tokens, special tokens included."""
        return " ".join(self.names[np.frombuffer(ids, "<u4")].tolist())


def encode_and_decode(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded`` text for every row, from the text of a tokenizer file."""
    return _coded(docs, definition, "ids binary, decoded string", lambda ids, text: (ids, text))


def encoding_digests(docs: DataFrame, definition: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and SHA-256 of the ids and of the decoded text, without moving either."""

    def digest(ids: bytes, text: str) -> tuple[int, str, str]:
        raw = text.encode("utf-8", "surrogatepass")
        return len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(raw).hexdigest()

    return _coded(docs, definition, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", digest)


def _coded(docs: DataFrame, definition: str, columns: str, finish) -> DataFrame:
    types = {"binary": pa.binary(), "string": pa.string(), "bigint": pa.int64()}
    names, kinds = zip(*(c.split() for c in columns.split(", ")), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(definition)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                rows = [finish(ids, bpe.decode(ids)) for ids in bpe.encode(part.column(1).to_pylist())]
                made = [pa.array([r[k] for r in rows], types[kind]) for k, kind in enumerate(kinds)]
                yield pa.RecordBatch.from_arrays([part.column(0), *made], ["doc_id", *names])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {columns}")
