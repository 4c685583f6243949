"""Time-of-day keys.

Session rows carry the time of day as text (``HH:mm:ss`` plus, when the
fraction of a second is not zero, a dot and up to six digits without trailing
zeros), the form the login exports have always used.  The keys below read
hour and minute straight from that text so that no date is invented for it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def time_of_day_text(ts: Column) -> Column:
    """``12:43:30.770000`` as ``12:43:30.77``; null for a null timestamp.

    Casting a timestamp without time zone to text gives ``yyyy-MM-dd HH:mm:ss``
    followed by the fraction with trailing zeros dropped; the time is the part
    after the space.
    """
    return F.get(F.split(ts.cast("string"), " "), 1)


def hour_from_time_text(t: Column) -> Column:
    """Hour 0-23 of a time-of-day text; null when the text is null or malformed."""
    return F.substring(t, 1, 2).try_cast("int")


def minute_from_time_text(t: Column) -> Column:
    """Minute of the day, hour x 60 + minute, 0-1439; null stays null."""
    return hour_from_time_text(t) * 60 + F.substring(t, 4, 2).try_cast("int")


def day_of_year(d: Column) -> Column:
    """Day number 1-366 of a date; different years merge (2020-02-29 and 2021-03-01 are 60)."""
    return F.dayofyear(d)


def micros_of(ts: Column) -> Column:
    """Microseconds from 1970-01-01 to a timestamp without time zone, whatever the session's zone."""
    days, hours, minutes = (c.cast("bigint") for c in (F.unix_date(F.to_date(ts)), F.hour(ts), F.minute(ts)))
    seconds = F.extract(F.lit("SECOND"), ts)
    return ((days * 24 + hours) * 60 + minutes) * 60_000_000 + (seconds * 1_000_000).cast("bigint")
