"""Parsing of the browser-sent time text and derived calendar columns.

The accepted grammar is a wall-clock time: a four-digit-year date Y-M-D
(separator ``-`` or ``/``, one- or two-digit month and day, a real calendar
date), optionally followed by a space or ``T`` and H:M with optional :S and a
fraction (hour 0-23), then an optional ``Z`` or ``+hh:mm`` offset that is
ignored. Anything else gives NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TS_PATTERN = (
    r"\A\d{4}[-/]\d{1,2}[-/]\d{1,2}"
    r"(?:[ T]\d{1,2}:\d{1,2}(?::\d{1,2}(?:\.\d+)?)?(?:Z|[+-]\d{2}:\d{2})?)?\z"
)


def parse_event_ts(c: Column) -> Column:
    """Parse time text to TIMESTAMP_NTZ, or NULL when it does not follow the grammar.

    One pattern checks the form; the offset goes before the cast, which would
    reject unusual ones, and the cast checks that date and time exist.
    """
    has_offset = F.substring(c, -6, 1).isin("+", "-") & (F.substring(c, -3, 1) == ":")
    clock = F.when(has_offset, F.left(c, F.length(c) - 6)).otherwise(F.rtrim(c, F.lit("Z")))
    return F.when(c.rlike(TS_PATTERN), F.translate(clock, "/", "-").try_cast("timestamp_ntz"))


def utc_instant(ntz: Column) -> Column:
    """Read a wall-clock TIMESTAMP_NTZ as UTC and return the zoned TIMESTAMP.

    Independent of the session time zone.
    """
    return F.make_timestamp(
        F.year(ntz), F.month(ntz), F.dayofmonth(ntz), F.hour(ntz), F.minute(ntz),
        F.date_part(F.lit("SECOND"), ntz), F.lit("UTC"),
    )


def wall_clock(micros: Column) -> Column:
    """Microseconds since 1970 as the UTC wall-clock time (TIMESTAMP_NTZ), whatever the session's time zone."""
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01").cast("timestamp_ntz"))


def event_date(ntz: Column) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(ntz)


def monday_of(d: Column) -> Column:
    """The Monday on or before a date."""
    return F.date_sub(d, F.weekday(d))
