"""Parsing ride times from text and deriving calendar fields.

Ride exports carry times as text without a zone.  They are read as wall-clock
times in the session time zone (run the jobs with
``spark.sql.session.timeZone=UTC`` so no clock change applies).  Text that does
not have the expected form, or names an impossible date, becomes NULL and never
raises, even with ANSI mode on.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# History exports: month/day/year hour:minute with optional seconds, unpadded.
HISTORY_TIME_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}(:\d{2})?$"
HISTORY_TIME_FORMAT = "M/d/yyyy H:mm[:ss]"
# Current exports: ISO date and time with an optional fraction of up to six digits.
CURRENT_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
CURRENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

WEEKEND_DAYS = (1, 7)  # dayofweek(): Sunday is 1, Saturday is 7


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def _parse(text: Column, pattern: str, fmt: str) -> Column:
    # The regex guard keeps look-alike text (two-digit years, ISO text in the
    # other layout) out; try_to_timestamp turns impossible dates into NULL.
    return F.when(text.rlike(pattern), F.try_to_timestamp(text, F.lit(fmt)))


def parse_history_time(c) -> Column:
    """``M/d/yyyy H:mm[:ss]`` text to a timestamp, else NULL."""
    return _parse(_col(c), HISTORY_TIME_PATTERN, HISTORY_TIME_FORMAT)


def parse_current_time(c) -> Column:
    """``yyyy-MM-dd HH:mm:ss[.f]`` text to a timestamp, else NULL."""
    return _parse(_col(c), CURRENT_TIME_PATTERN, CURRENT_TIME_FORMAT)


def parse_any_ride_time(c) -> Column:
    """Either export layout, whichever form matches."""
    return F.coalesce(parse_history_time(c), parse_current_time(c))


def ride_hour(ts) -> Column:
    """Hour of day 0-23 of a wall-clock timestamp."""
    return F.hour(_col(ts)).cast("int")


def ride_weekday(ts) -> Column:
    """English day name with a capital first letter, e.g. ``Saturday``."""
    return F.date_format(_col(ts), "EEEE")


def ride_is_weekend(ts) -> Column:
    """True on Saturday and Sunday, NULL when the time is NULL."""
    return F.dayofweek(_col(ts)).isin(*WEEKEND_DAYS)


def minutes_between(start, end) -> Column:
    """Elapsed minutes from ``start`` to ``end`` with fractions of seconds kept.

    Negative when the ride ends before it starts; NULL if either is NULL.
    """
    micros = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    return micros.cast("double") / F.lit(60_000_000.0)
