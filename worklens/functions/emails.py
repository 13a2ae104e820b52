"""E-mail validation and canonical mailbox form.

Two validity rules exist. The request rule (``is_valid_email``) is what
login, registration and change requests apply: no white space, one ``@``, a
non-empty local part and a dotted domain whose last label is two or more
letters. The stricter directory rule (``is_strict_email``) also bounds the
local part and checks every domain label.

The canonical form lower-cases the address (Unicode) and folds provider
aliases so that addresses reaching the same mailbox compare equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from worklens.functions.text import WHITE

REQUEST_EMAIL = r"^[^@]+@[^@]+\.\p{L}{2,}\z"
STRICT_LOCAL = r"^(?!\.)(?!.*\.\.)[^@]{1,64}(?<!\.)\z"
STRICT_DOMAIN = r"^([\p{L}\p{N}]([\p{L}\p{N}-]*[\p{L}\p{N}])?\.)+\p{L}{2,}\z"

# Providers whose aliases reach the same mailbox.
GMAIL_DOMAINS = ["gmail.com", "googlemail.com"]
PLUS_TAG_DOMAINS = ["outlook.com", "hotmail.com", "live.com", "icloud.com"]
DASH_TAG_DOMAINS = ["yahoo.com"]


def is_valid_email(c: Column) -> Column:
    """The request rule; null is not valid."""
    return F.coalesce(~c.rlike(WHITE) & c.rlike(REQUEST_EMAIL), F.lit(False))


def is_strict_email(c: Column) -> Column:
    local = F.substring_index(c, "@", 1)
    domain = F.substring_index(c, "@", -1)
    return F.coalesce(
        ~c.rlike(WHITE)
        & (F.size(F.split(c, "@", -1)) == 2)
        & local.rlike(STRICT_LOCAL)
        & domain.rlike(STRICT_DOMAIN),
        F.lit(False),
    )


def canonical_email(c: Column) -> Column:
    """Lower-cased address with provider aliases folded (assumes exactly one ``@``)."""
    lower = F.lower(c)
    local = F.substring_index(lower, "@", 1)
    domain = F.substring_index(lower, "@", -1)
    no_plus = F.substring_index(local, "+", 1)
    no_dash = F.substring_index(local, "-", 1)
    return (
        F.when(domain.isin(*GMAIL_DOMAINS), F.concat(F.replace(no_plus, F.lit("."), F.lit("")), F.lit("@gmail.com")))
        .when(domain.isin(*PLUS_TAG_DOMAINS), F.concat(no_plus, F.lit("@"), domain))
        .when(domain.isin(*DASH_TAG_DOMAINS), F.concat(no_dash, F.lit("@"), domain))
        .otherwise(lower)
    )


def login_email(c: Column) -> Column:
    """Canonical form of a request-valid address, else null."""
    return F.when(is_valid_email(c), canonical_email(c))
