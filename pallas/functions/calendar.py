"""Calendar expressions on wall-clock (time-zone free) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# MM/dd/yyyy hh:mm:ss AM|PM, the 12-hour export format of the incident data.
_TWELVE_HOUR = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2}):(\d{2}) ([AP]M)\z"


def parse_12h_timestamp(col: Column) -> Column:
    """Parse ``MM/dd/yyyy hh:mm:ss AM`` text into ``timestamp_ntz``.

    12 AM is hour 0 and 12 PM hour 12.  Anything that does not have exactly
    this shape or names an impossible date or time (month 13, day 45, hour 25)
    becomes null; nothing throws and the session time zone plays no part.
    One regular-expression test checks the shape; the fields are then read
    at fixed positions.
    """
    def part(pos: int, length: int) -> Column:
        return F.substring(col, pos, length).try_cast("int")

    h12 = part(12, 2)
    sec = part(18, 2)
    hour = (h12 % 12) + F.when(F.substring(col, 21, 2) == "PM", 12).otherwise(0)
    return F.when(
        col.rlike(_TWELVE_HOUR) & h12.between(1, 12) & sec.between(0, 59),
        F.try_make_timestamp_ntz(part(7, 4), part(1, 2), part(4, 2), hour, part(15, 2), sec),
    )


def wall_seconds(ts: Column) -> Column:
    """Whole seconds from 1970 to a wall-clock time, in any session time zone."""
    days = F.datediff(ts.cast("date"), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)


def wall_micros(ts: Column) -> Column:
    """Microseconds from 1970 to a wall-clock time, in any session time zone."""
    fraction = (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint") % 1_000_000
    return wall_seconds(ts) * 1_000_000 + fraction


def iso_week(ts: Column) -> Column:
    """ISO-8601 week number (1-53)."""
    return F.weekofyear(ts)


def iso_week_year(ts: Column) -> Column:
    """ISO-8601 week-numbering year (2014-12-29 belongs to 2015)."""
    return F.extract(F.lit("YEAROFWEEK"), ts).cast("int")


def day_name(ts: Column) -> Column:
    """English three-letter weekday name, 'Sun' .. 'Sat'."""
    return F.date_format(ts, "E")


def iso_week_thursday(week_year: Column, week: Column) -> Column:
    """Date of the Thursday of an ISO week.

    January 4th is always in ISO week 1; step back to that week's Monday and
    forward ``week - 1`` weeks plus three days.
    """
    jan4 = F.make_date(week_year, F.lit(1), F.lit(4))
    # dayofweek: 1 = Sunday .. 7 = Saturday; ISO weekday: 1 = Monday .. 7 = Sunday.
    iso_dow = ((F.dayofweek(jan4) + 5) % 7) + 1
    monday_week1 = F.date_sub(jan4, (iso_dow - 1).cast("int"))
    return F.date_add(monday_week1, ((week - 1) * 7 + 3).cast("int"))
