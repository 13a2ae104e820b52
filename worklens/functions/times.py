"""Time encodings of the exports, report windows and display formats.

The exports hold three encodings of one UTC instant: ``YYYY-MM-DD HH:MM:SS``
text, ISO ``YYYY-MM-DDTHH:MM:SS.sssZ`` text and epoch milliseconds. Parsing
appends or reads an explicit zone so the result never depends on the
session time zone; rendering assumes the session runs in UTC
(``worklens.session.use_utc``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SQL_TIME_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"
ISO_MS_SHAPE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}Z$"


def parse_sql_time(c: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` UTC text to a timestamp; other shapes give null."""
    return F.when(
        c.rlike(SQL_TIME_SHAPE),
        F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssXXX")),
    )


def parse_iso_ms(c: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.sssZ`` text to a timestamp; other shapes give null."""
    return F.when(
        c.rlike(ISO_MS_SHAPE),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
    )


def from_epoch_ms(c: Column) -> Column:
    """Epoch milliseconds to a timestamp; null stays null."""
    return F.timestamp_millis(c)


def iso_text(c: Column) -> Column:
    """Timestamp to ``YYYY-MM-DDTHH:MM:SS.sssZ`` (UTC session)."""
    return F.date_format(c, "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'")


def french_date(c: Column) -> Column:
    """Timestamp to the ``dd/MM/yyyy`` day shown in the French interface."""
    return F.date_format(c, "dd/MM/yyyy")


def day_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM-dd")


def month_text(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def ts_literal(value: _dt.datetime) -> Column:
    """A UTC instant as a timestamp literal, independent of the session zone."""
    text = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ss.SSSSSSXXX")


def thirty_day_cutoff(as_of: _dt.datetime) -> _dt.datetime:
    """Start of the trailing 30-day window: ``as_of`` minus 30 days."""
    return as_of - _dt.timedelta(days=30)


def twelve_month_cutoff(as_of: _dt.datetime) -> _dt.datetime:
    """``as_of`` one year earlier, same month, day and time; 29 February gives 1 March."""
    try:
        return as_of.replace(year=as_of.year - 1)
    except ValueError:
        return as_of.replace(year=as_of.year - 1, month=3, day=1)
