"""Password policy as a column audit that never outputs the value.

Policy: at least 8 characters (counted as UTF-16 units, as the sign-up form
counts them), an ASCII letter, a digit and a symbol. Violations are listed in
that order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.functions.text import utf16_length

MIN_LENGTH = 8
# ASCII punctuation accepted as a symbol (tilde and backtick are not).
SYMBOLS = r"""[!"#$%&'()*+,\-./:;<=>?@\[\\\]^_{|}]"""


def policy_violations(c: Column) -> Column:
    """Codes of the broken rules: too_short, no_letter, no_digit, no_symbol."""
    checks = [
        ("too_short", utf16_length(c) < MIN_LENGTH),
        ("no_letter", ~c.rlike("[A-Za-z]")),
        ("no_digit", ~c.rlike("[0-9]")),
        ("no_symbol", ~c.rlike(SYMBOLS)),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(True)), F.lit(code)) for code, cond in checks]))
