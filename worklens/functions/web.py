"""Request-log rules: which URLs are metered and which origins are allowed."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Static-file endings that are never metered.
STATIC_SUFFIXES = ["css", "js", "png", "jpg", "jpeg", "gif", "ico", "svg"]
STATIC_FILE = r"\.(" + "|".join(STATIC_SUFFIXES) + r")\z"

# Origins allowed to call the API: local and private addresses, optional port.
ALLOWED_ORIGIN = (
    r"^https?://(localhost|127\.0\.0\.1|192\.168\.[0-9]+\.[0-9]+|10\.[0-9]+\.[0-9]+\.[0-9]+"
    r"|172\.(1[6-9]|2[0-9]|3[01])\.[0-9]+\.[0-9]+)(:[0-9]+)?\z"
)


def is_metered(url: Column) -> Column:
    """API paths (``/api`` prefix, case-sensitive) that are not static files."""
    return F.coalesce(url.startswith("/api") & ~url.rlike(STATIC_FILE), F.lit(False))


def is_api(url: Column) -> Column:
    return F.coalesce(url.startswith("/api"), F.lit(False))


def origin_allowed(origin: Column) -> Column:
    """No origin, an empty one, or http(s) on localhost or a private address."""
    return F.when(origin.isNull() | (origin == ""), F.lit(True)).otherwise(
        F.coalesce(origin.rlike(ALLOWED_ORIGIN), F.lit(False))
    )
