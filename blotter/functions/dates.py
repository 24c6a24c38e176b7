"""Date parsing and calendar-key expressions.

Incident dates arrive as text such as ``03/01/2020 12:00:00 AM``: month, day
and four-digit year, then a 12-hour clock with AM/PM.  Parsing is written
with built-in expressions so it runs inside whole-stage code generation, and
it never fails a job: text that does not fit, or names an impossible date,
parses to null.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/year hour:minute:second AM|PM with one- or two-digit month, day
# and hour; the hour runs 1-12 and minutes and seconds 0-59.
INCIDENT_TIMESTAMP_PATTERN = (
    r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} (?:1[0-2]|0?[1-9]):[0-5][0-9]:[0-5][0-9] [AaPp][Mm]\z"
)
# The same form, exactly at midnight (12:00:00 AM).
INCIDENT_MIDNIGHT_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} 12:00:00 [Aa][Mm]\z"
DATE_FORMAT = "M/d/yyyy"

# The warehouse calendar covers these years, inclusive.
DEFAULT_FIRST_YEAR = 2020
DEFAULT_LAST_YEAR = 2023


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _date_token(t: Column) -> Column:
    """The calendar date named by the text's first token (null if impossible)."""
    return F.try_to_date(F.substring_index(t, " ", 1), DATE_FORMAT)


# The expressions below are kept small on purpose: filters on their results
# are pushed into the scan, where Spark evaluates the inlined expression
# without sharing repeated subexpressions.


def parse_incident_date(text: Column | str) -> Column:
    """The calendar date of an incident timestamp text, time ignored; null when the text is invalid."""
    t = _col(text)
    return F.when(t.rlike(INCIDENT_TIMESTAMP_PATTERN), _date_token(t))


def parse_incident_timestamp(text: Column | str) -> Column:
    """Parse ``M/d/yyyy h:mm:ss AM`` text to ``timestamp_ntz``; null when invalid.

    ``12:00:00 AM`` is midnight and ``12:00:00 PM`` noon; hours outside 1-12,
    minutes or seconds above 59, and impossible dates such as 02/30 give null.
    """
    t = _col(text)
    clock = F.split(F.substring_index(t, " ", -2), "[: ]")
    hour12 = F.get(clock, F.lit(0)).try_cast("int")
    minute = F.get(clock, F.lit(1)).try_cast("int")
    second = F.get(clock, F.lit(2)).try_cast("int")
    pm = F.upper(F.get(clock, F.lit(3))) == F.lit("PM")
    seconds = (
        (F.pmod(hour12, F.lit(12)) + F.when(pm, F.lit(12)).otherwise(F.lit(0))) * F.lit(3600)
        + minute * F.lit(60)
        + second
    )
    day_start = F.to_timestamp_ntz(_date_token(t))
    return F.when(
        t.rlike(INCIDENT_TIMESTAMP_PATTERN),
        F.timestamp_add("SECOND", seconds, day_start),
    )


def calendar_first_day(first_year: int = DEFAULT_FIRST_YEAR) -> _dt.date:
    return _dt.date(first_year, 1, 1)


def calendar_days(first_year: int = DEFAULT_FIRST_YEAR, last_year: int = DEFAULT_LAST_YEAR) -> int:
    return (_dt.date(last_year, 12, 31) - calendar_first_day(first_year)).days + 1


def calendar_day_key(
    ts: Column | str,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
) -> Column:
    """Key of the calendar day a timestamp falls on, or null.

    The key counts days from the calendar's first day (which is 1).  Only an
    exact midnight inside the calendar's years resolves; the value is not
    truncated to a date first, so any other time of day gives null.
    """
    t = _col(ts)
    key = F.datediff(F.to_date(t), F.lit(calendar_first_day(first_year))) + F.lit(1)
    is_midnight = t == F.date_trunc("day", t)
    return F.when(
        is_midnight & key.between(1, calendar_days(first_year, last_year)), key.cast("long")
    )


def calendar_day_key_of_text(
    text: Column | str,
    first_year: int = DEFAULT_FIRST_YEAR,
    last_year: int = DEFAULT_LAST_YEAR,
) -> Column:
    """``calendar_day_key(parse_incident_timestamp(text))`` as a much smaller expression.

    Only midnight texts resolve, so the time of day is checked by pattern and
    only the date token is parsed.
    """
    t = _col(text)
    key = F.datediff(_date_token(t), F.lit(calendar_first_day(first_year))) + F.lit(1)
    return F.when(
        t.rlike(INCIDENT_MIDNIGHT_PATTERN) & key.between(1, calendar_days(first_year, last_year)),
        key.cast("long"),
    )


def quarter_of_month(month: Column) -> Column:
    """Quarter 1-4 of a month number 1-12."""
    return (F.floor((month - F.lit(1)) / F.lit(3)) + F.lit(1)).cast("long")


def weekday_name(d: Column | str) -> Column:
    """Full English weekday name (``Monday``) of a date."""
    return F.date_format(_col(d), "EEEE")


def date_part_columns(d: Column | str) -> dict[str, Column]:
    """Year, Month, Day, Weekday and Quarter of a date column, null-propagating."""
    c = _col(d)
    month = F.month(c).cast("long")
    return {
        "Year": F.year(c).cast("long"),
        "Month": month,
        "Day": F.dayofmonth(c).cast("long"),
        "Weekday": weekday_name(c),
        "Quarter": quarter_of_month(month),
    }
