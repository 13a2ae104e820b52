"""Whole texts to token ids with a published byte-level tokenizer file.

The tokenizer's split rule always cuts before a single space between two other
characters. Texts are therefore encoded piece by piece, cut at such spaces, and
the ids of each piece are remembered: repeated words cost one look-up.
"""

from __future__ import annotations

import json
import re
import struct

import tiktoken
from tokenizers import Tokenizer

_BEFORE_PLAIN_SPACE = re.compile(r"(?<=\S)(?= \S)")
_REMEMBERED = 600_000
#: The split rule of the byte-level vocabulary.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters and signs that every Unicode version classes alike.
_SETTLED = re.compile(r"[\t\n\r -~¡-ſ]*")


def load_tokenizer(definition: str) -> Tokenizer:
    """A tokenizer from the text of its JSON file, without truncation or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the other bytes in order
    for the characters from 256 on.
    """
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(others)}


class _Uneven(Exception):
    """A piece borders on more white space than one plain space."""


class PieceEncoder(dict):
    """Maps each piece to the ids of a space and that piece, as little-endian unsigned 32-bit integers.

    Pieces of settled characters go through a faster encoder with the same
    vocabulary and split rule; special tokens and all other pieces go through the
    tokenizer itself.
    """

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = load_tokenizer(definition)
        letters = byte_letters()
        special = {t["content"] for t in json.loads(definition)["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): k for token, k in json.loads(definition)["model"]["vocab"].items() if token not in special}
        self.fast = tiktoken.Encoding("pieces", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def ids(self, piece: str) -> bytes:
        if _SETTLED.fullmatch(piece) and not self.special.search(piece):
            ids = self.fast.encode_ordinary(piece)
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        return struct.pack(f"<{len(ids)}I", *ids)

    def __missing__(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise _Uneven
        if len(self) >= _REMEMBERED:
            self.clear()
        self[piece] = found = self.ids(" " + piece)
        return found

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text; a missing text has none."""
        if not text:
            return b""
        first, *rest = text.split(" ")
        try:
            if not first or first[-1].isspace():
                raise _Uneven
            return self.ids(first) + b"".join(map(self.__getitem__, rest))
        except _Uneven:
            return b"".join(map(self.ids, _BEFORE_PLAIN_SPACE.split(text)))
