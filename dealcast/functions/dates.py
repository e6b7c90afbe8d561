"""Calendar features of dates: holiday flag, weekday and day of year."""

from __future__ import annotations

import datetime as _dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Russian public holidays and transferred days off of 2017, the calendar of the
# listing data: January 1 to 7, February 23 and 24, March 8, May 1, 8 and 9,
# June 12, November 4, 6 and 26.
HOLIDAYS_2017 = (
    "2017-01-01", "2017-01-02", "2017-01-03", "2017-01-04", "2017-01-05", "2017-01-06",
    "2017-01-07", "2017-02-23", "2017-02-24", "2017-03-08", "2017-05-01", "2017-05-08",
    "2017-05-09", "2017-06-12", "2017-11-04", "2017-11-06", "2017-11-26",
)


def parse_date(c: Column | str, fmt: str = "yyyy-MM-dd", lenient: bool = False) -> Column:
    """Text to date. Strict parsing fails the job on a malformed value (ANSI
    mode); lenient parsing gives null instead."""
    c = F.col(c) if isinstance(c, str) else c
    return F.try_to_date(c, fmt) if lenient else F.to_date(c, fmt)


def _date_literals(calendar: Iterable[str]) -> list[Column]:
    return [F.lit(_dt.date.fromisoformat(d)) for d in calendar]


def is_holiday(c: Column | str, calendar: Iterable[str] = HOLIDAYS_2017) -> Column:
    """1 when the date is in ``calendar``, else 0; a null date gives 0."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.isin(*_date_literals(calendar)), F.lit(1)).otherwise(F.lit(0))


def weekday(c: Column | str) -> Column:
    """Weekday with Monday 0 to Sunday 6; null for a null date."""
    return F.weekday(c)


def day_of_year(c: Column | str) -> Column:
    """Day of year from 1; null for a null date."""
    return F.dayofyear(c)


def calendar_parts(c: Column | str, prefix: str, calendar: Iterable[str] = HOLIDAYS_2017) -> list[Column]:
    """``<prefix>_isholiday``, ``<prefix>_wday`` and ``<prefix>_yday`` of a date."""
    return [
        is_holiday(c, calendar).alias(f"{prefix}_isholiday"),
        weekday(c).alias(f"{prefix}_wday"),
        day_of_year(c).alias(f"{prefix}_yday"),
    ]
