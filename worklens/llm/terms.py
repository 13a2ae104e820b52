"""Lower-case terms of a text: runs of ASCII letters and digits and of all characters beyond ASCII."""

from __future__ import annotations

_TERM = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(0x80, 0x100))
_TO_TERMS = bytes(b if b in _TERM else 0x20 for b in bytes(range(256)).lower())


def terms_of(text: str | None) -> list[bytes]:
    """The terms as UTF-8, in order, repeats included. Only A-Z change case; no text has no terms."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TO_TERMS).split()
