"""Text cleaning, lengths and HTML escaping as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed by trimming: ASCII white space, Unicode space and
# line/paragraph separators, and the byte-order mark.
WHITE = r"[\s\x{0B}\p{Z}\x{FEFF}]"
LEADING_OR_TRAILING_WHITE = rf"^{WHITE}+|{WHITE}+\z"


def trim_white(c: Column) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    return F.regexp_replace(c, LEADING_OR_TRAILING_WHITE, "")


def has_white(c: Column) -> Column:
    return c.rlike(WHITE)


def char_length(c: Column) -> Column:
    """Length in characters (Unicode code points)."""
    return F.char_length(c)


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, as browsers count it (an emoji counts 2)."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")


# HTML special characters and their entities; the ampersand goes first so
# that entities produced by later replacements are not escaped again.
HTML_ENTITIES = [("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ('"', "&quot;"), ("'", "&#39;")]


def escape_html(c: Column) -> Column:
    out = c
    for raw, entity in HTML_ENTITIES:
        out = F.replace(out, F.lit(raw), F.lit(entity))
    return out


def is_integer_text(c: Column) -> Column:
    """An optional sign followed by ASCII digits only (no spaces)."""
    return c.rlike(r"^[+-]?[0-9]+\z")


def integer_of(c: Column) -> Column:
    """The integer value of integer text, else null (also on overflow)."""
    return F.when(is_integer_text(c), c.try_cast("long"))
