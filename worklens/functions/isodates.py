"""ISO 8601 calendar dates and times as typed in forms.

Accepted: ``YYYY-MM-DD``, optionally followed by ``T`` and ``hh:mm``, an
optional ``:ss`` with optional milliseconds ``.fff``, and an optional ``Z`` or ``±hh:mm``
offset. The text must name a real calendar date and time; without an offset
it is UTC. Anything else is invalid (null).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(T([0-9]{2}:[0-9]{2})(:([0-9]{2})(\.([0-9]{3}))?)?(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def parse_iso_datetime(c: Column) -> Column:
    """The instant named by ISO text, or null when the text is not a real date and time."""
    def part(i: int) -> Column:
        return F.regexp_extract(c, ISO_DATE_TIME, i)

    hhmm = F.when(part(3) == "", F.lit("00:00")).otherwise(part(3))
    ss = F.when(part(5) == "", F.lit("00")).otherwise(part(5))
    frac = F.rpad(part(7), 3, "0")
    zone = F.when((part(8) == "") | (part(8) == "Z"), F.lit("+00:00")).otherwise(part(8))
    text = F.concat(part(1), F.lit(" "), hhmm, F.lit(":"), ss, F.lit("."), frac, zone)
    return F.when(
        c.rlike(ISO_DATE_TIME),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss.SSSXXX")),
    )


def is_iso_datetime(c: Column) -> Column:
    return parse_iso_datetime(c).isNotNull()
