"""Report times: the 12-hour text form ``MM/dd/yyyy hh:mm:ss AM``.

Times are wall-clock values with no zone, so they are parsed straight into
TIMESTAMP_NTZ from their fixed-width fields. No session time zone or daylight
saving rule can move them, and text that does not fit the form exactly
(padded, unpadded, 24-hour, impossible days, words) gives NULL.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
REPORT_TIME_TEXT = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M\z"
REPORT_DAY_FORMAT = "%m/%d/%Y"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _field(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def parse_report_time(c: str | Column) -> Column:
    """Parse report time text into TIMESTAMP_NTZ, NULL when it does not fit."""
    c = _col(c)
    month, day, year = _field(c, 1, 2), _field(c, 4, 2), _field(c, 7, 4)
    hour12, minute, second = _field(c, 12, 2), _field(c, 15, 2), _field(c, 18, 2)
    pm = F.substring(c, 21, 2) == "PM"
    hour24 = (hour12 % 12) + F.when(pm, 12).otherwise(0)
    fits = (
        c.rlike(REPORT_TIME_TEXT)
        & hour12.between(1, 12)
        & (minute < 60)
        & (second < 60)
    )
    return F.when(
        fits, F.try_make_timestamp_ntz(year, month, day, hour24, minute, second)
    )


def format_report_time(ts: str | Column) -> Column:
    """Render a timestamp back as ``MM/dd/yyyy hh:mm:ss AM`` without any zone shift."""
    ts = _col(ts)
    hour = F.hour(ts)
    return F.when(
        ts.isNotNull(),
        F.format_string(
            "%02d/%02d/%04d %02d:%02d:%02d %s",
            F.month(ts), F.dayofmonth(ts), F.year(ts),
            ((hour + 11) % 12) + 1, F.minute(ts), F.second(ts),
            F.when(hour < 12, "AM").otherwise("PM"),
        ),
    )


def report_day(day: str | _dt.date) -> _dt.date:
    """A ``MM/dd/yyyy`` range bound as a date."""
    if isinstance(day, _dt.date):
        return day
    return _dt.datetime.strptime(day.strip(), REPORT_DAY_FORMAT).date()


def day_start(day: str | _dt.date) -> _dt.datetime:
    """Midnight at the start of a range bound."""
    d = report_day(day)
    return _dt.datetime(d.year, d.month, d.day)
