"""Parsing of the text columns the extracts deliver.

Timestamps are first matched against whole-string patterns (which fix the
digit counts, one-digit fields allowed) and only then parsed with the matching
layout; impossible dates such as month 13 or ``00/00/0000`` become NULL
instead of failing the job.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from martcraft.functions.text import col

# The three event-time layouts of the order extract, in the order they are
# tried: ISO date and time with seconds, US month-first date with minutes,
# and a bare ISO date (read as midnight).  Each field may have one digit.
ISO_DATETIME = r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$"
US_DATETIME = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{1,2})$"
ISO_DATE = r"^(\d{4})-(\d{1,2})-(\d{1,2})$"


def _guarded(text: Column, pattern: str, layout: str) -> Column:
    """Parse ``text`` with ``layout`` only when it fits ``pattern`` whole.

    The pattern fixes the digit counts; the layout parser then rejects
    impossible dates and times.  Parsing happens in the session time zone,
    which ``martcraft.session`` pins to UTC, so the wall-clock value is kept
    exactly when cast to ``timestamp_ntz``.
    """
    return F.when(text.rlike(pattern),
                  F.try_to_timestamp(text, F.lit(layout)).cast("timestamp_ntz"))


def parse_iso_datetime(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` (one-digit fields allowed) as timestamp_ntz, else NULL."""
    return _guarded(F.trim(col(c)), ISO_DATETIME, "yyyy-M-d H:m:s")


def parse_us_datetime(c: str | Column) -> Column:
    """``MM/dd/yyyy HH:mm`` (one-digit fields allowed) as timestamp_ntz, else NULL."""
    return _guarded(F.trim(col(c)), US_DATETIME, "M/d/yyyy H:m")


def parse_iso_date_midnight(c: str | Column) -> Column:
    """``yyyy-MM-dd`` (one-digit fields allowed) as midnight timestamp_ntz, else NULL."""
    return _guarded(F.trim(col(c)), ISO_DATE, "yyyy-M-d")


def parse_event_time(c: str | Column) -> Column:
    """Event time read by the first of the three layouts that fits; NULL otherwise."""
    return F.coalesce(parse_iso_datetime(c), parse_us_datetime(c), parse_iso_date_midnight(c))


def parse_iso_date(c: str | Column) -> Column:
    """``yyyy-MM-dd`` text as a date, NULL when unreadable."""
    return parse_iso_date_midnight(c).cast("date")


def wall_clock(value: str | dt.datetime | dt.date) -> Column:
    """A given time as timestamp_ntz, exactly as it reads.

    A datetime passed to Spark as it is becomes a moment in the machine's own time zone,
    which shifts it wherever that zone is not the session's.  One with a zone is read in UTC.
    """
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return F.lit(str(value)).cast("timestamp_ntz")


def strip_money_symbols(c: str | Column) -> Column:
    """Remove every dollar sign and every thousands comma from a price text."""
    return F.regexp_replace(col(c), r"[$,]", "")
